import random

import pytest

from telegrid.llm.periodic_runs import RunThresholds, find_runs
from telegrid.llm.queries import periodic_run_digests
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    collect_by_doc_id,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples


def stuttering(seed):
    """Generate synthetic text with a small vocabulary and nested repetitions."""
    rng = random.Random(seed)

    def generate_segment(depth):
        if not depth:
            return rng.choices("abc"[: 1 + seed % 3] + "dé", k=rng.randrange(1, 4))
        pattern = [
            word
            for _ in range(rng.randrange(1, 3))
            for word in generate_segment(rng.randrange(depth))
        ]
        return (pattern * 7)[: int(len(pattern) * rng.uniform(1, 6.5))]

    return " ".join(word for _ in range(3) for word in generate_segment(3))


def fibonacci_words(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@pytest.mark.parametrize(
    "rule",
    [
        RunThresholds(),
        RunThresholds(words=2, repeats=3),
        RunThresholds(words=20, repeats=5),
    ],
    ids=str,
)
def test_runs_match_brute_force(spark, rule):
    # Cover periods on both sides of each band boundary, at the minimum run length and one word below it.
    boundary_texts = [
        " ".join(
            [
                "x",
                *(list(map(str, range(period))) * 30)[
                    : period + rule.overlap(period) - shortfall
                ],
                "y",
            ]
        )
        for period in range(1, 64)
        for shortfall in (0, 1)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *map(stuttering, range(400)),
        fibonacci_words(900),
        "a a a",
        "a a a",
        "A a a a a a",
    ]
    actual = collect_by_doc_id(
        find_runs(documents_from_texts(spark, texts), rule),
        "runs",
        "collapsed",
        "n_words",
        "n_dropped",
    )
    for text, (runs, collapsed, n_words, n_dropped) in zip(texts, actual, strict=True):
        words = plain.split_on_whitespace(text)
        expected_runs, retained_words = plain.find_periodic_runs(
            words, rule.words, rule.repeats
        )
        assert (runs, collapsed, n_words, n_dropped) == (
            expected_runs,
            " ".join(retained_words),
            len(words),
            len(words) - len(retained_words),
        )


def test_handles_nested_runs_and_ties_for_longest_run(spark):
    nested = "go " + "ha ha ha ha ha ha stop " * 4 + "end"
    tied = "a b " * 4 + "c " * 8
    runs, collapsed = collect_by_doc_id(
        find_runs(documents_from_texts(spark, [nested])), "runs", "collapsed"
    )[0]
    assert runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert collapsed == "go ha stop end"
    assert collect_sorted_tuples(
        periodic_run_digests(documents_from_texts(spark, [tied, None]))
    ) == [
        (
            0,
            2,
            0,
            8,
            2,
            4_000,
            plain.sha256("0,8,2\n8,8,1\n"),
            plain.sha256("a b c"),
            16,
            13,
        ),
        (1, 0, None, None, None, None, plain.sha256(""), plain.sha256(""), 0, 0),
    ]


def test_handles_very_long_runs_and_periods(spark):
    texts = ["la " * 1_000_000, f"{generate_prose('refrain', 50_000)} " * 4]
    assert collect_by_doc_id(find_runs(documents_from_texts(spark, texts)), "runs") == [
        [(0, 1_000_000, 1)],
        [(0, 200_000, 50_000)],
    ]


def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark):
    result = find_runs(
        with_conflicting_columns(
            documents_from_rows(spark, make_edge_case_rows()), "runs", "longest"
        )
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == collect_sorted_tuples(
        documents_from_rows(spark, make_edge_case_rows())
    )
    assert collect_sorted_tuples(
        result.filter("doc_id IS NULL"), "collapsed", "runs", "longest"
    ) == [("no id", [], "mine")]
    assert (
        collect_sorted_tuples(
            find_runs(documents_from_texts(spark, [None, " "], 1)),
            "collapsed",
            "n_words",
        )
        == [("", 0)] * 2
    )
    assert find_runs(documents_from_rows(spark, [])).count() == 0
