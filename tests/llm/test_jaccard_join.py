import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from telegrid.llm import chosen_paths, queries, set_links
from telegrid.llm.jaccard_join import (
    deduplicate_by_similarity,
    assign_similarity_classes,
)
from telegrid.workspace import materialize, create_local_df
from tests.compare import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    make_edge_case_rows,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

SETS_SCHEMA = "cluster binary, key binary, weight bigint, elements array<bigint>, buckets array<bigint>"


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_corpus_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = plain.cluster_by_similarity(corpus_rows("documents", "doc_id", "text"))
    assert any(n_links for *_, n_links in expected)
    assert_rows(queries.near_duplicate_classes(spark, corpus_dir).toArrow(), expected)


def test_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    # Pairs at the threshold share 80 of 100 shingles; pairs just below it share 79.
    at_threshold = [
        make_numbered_words(f"a{i}", 0, end) for i in range(100) for end in (84, 104)
    ]
    below_threshold = [
        make_numbered_words(f"b{i}", 0, end) for i in range(100) for end in (83, 104)
    ]
    chain = [
        make_numbered_words("chain", start, start + 104) for start in range(0, 200, 10)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *chain[:3],
        "Short one",
        "short, ONE!",
        "?!",
        "!?",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (99, generate_prose("long", 199_000)),
    ]
    result = assign_similarity_classes(
        with_conflicting_columns(
            documents_from_rows(spark, rows), "class_id", "n_links", "weight"
        )
    )
    assert_rows(result.toArrow(), plain.cluster_by_similarity(rows))


@pytest.mark.usefixtures("no_broadcasts")
def test_bucket_splitting_and_group_tiling_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "BRUTE_FORCE_SETS", 24)
    monkeypatch.setattr(set_links, "BLOCK_SETS", 16)
    base = generate_prose("base", 200)
    passage = generate_prose("passage", 40)
    near_duplicates = [apply_random_edits(base, i % 7, i) for i in range(140)]
    overlapping_texts = [f"{passage} {generate_prose(i, 80)}" for i in range(160)]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *near_duplicates,
                *(apply_random_edits(text, 1, 0) for text in overlapping_texts[:30]),
            ]
        )
    )
    assert_rows(
        assign_similarity_classes(documents_from_rows(spark, rows)).toArrow(),
        plain.cluster_by_similarity(rows),
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    monkeypatch.setattr(set_links, "_compare", None)
    rows = [
        (b"c", bytes([i]), 1 + i % 2, [*range(100), 1_000 + i], [0]) for i in range(200)
    ]
    links = (
        set_links.find_exact_links(
            materialize(create_local_df(spark, rows, SETS_SCHEMA)), 0.8
        )
        .groupBy("key")
        .agg(F.sum("n_links"))
    )
    assert collect_sorted_tuples(links) == [
        (key, 300 - weight) for _, key, weight, *_ in rows
    ]


def test_templated_pages_are_compared_once_per_unique_content_length(
    spark, monkeypatch
):
    compare = set_links._compare
    monkeypatch.setattr(
        set_links,
        "_compare",
        lambda tile, threshold: len(tile) <= 4 and compare(tile, threshold),
    )
    unique_counts = [12, 13, 14, 30] * 50
    element_sets = (
        [*range(100), *range(-100 * i - n_unique, -100 * i)]
        for i, n_unique in enumerate(unique_counts)
    )
    rows = [
        (b"c", bytes([i]), 1, elements, [0]) for i, elements in enumerate(element_sets)
    ]
    links = (
        set_links.find_exact_links(
            materialize(create_local_df(spark, rows, SETS_SCHEMA)), 0.8
        )
        .groupBy("key")
        .agg(F.sum("n_links"))
    )
    assert collect_sorted_tuples(links) == [
        (bytes([i]), 99 if n_unique == 12 else 50)
        for i, n_unique in enumerate(unique_counts)
        if n_unique < 14
    ]


def test_long_revision_chain_is_compared_per_bucket(spark, monkeypatch):
    compare = set_links._compare
    n_compared = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        set_links,
        "_compare",
        lambda tile, threshold: n_compared.add(len(tile) ** 2)
        or compare(tile, threshold),
    )
    chain = [
        make_numbered_words("chain", start, start + 104)
        for start in range(0, 15_000, 5)
    ]
    rows = list(
        enumerate(
            [
                *chain,
                *chain[:5],
                *(apply_random_edits(chain[9], 1, i) for i in range(40)),
            ]
        )
    )
    assert_rows(
        assign_similarity_classes(documents_from_rows(spark, rows)).toArrow(),
        plain.cluster_by_similarity(rows),
    )
    assert 0 < n_compared.value < 600 * len(rows)


def test_higher_recall_and_lower_thresholds_require_more_runs():
    assert chosen_paths.num_runs_for_recall(1, 0.99) == 1
    assert (
        1
        < chosen_paths.num_runs_for_recall(0.8, 0.9)
        < chosen_paths.num_runs_for_recall(0.8, 0.99)
        < chosen_paths.num_runs_for_recall(0.5, 0.99)
    )


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_prose(0, 200)
    rows = [
        (7, text),
        (7, text),
        (9, text),
        (8, apply_random_edits(text, 1, 0)),
        (None, text),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, "Alike"),
        (5, "alike"),
        (None, "alone"),
        (6, "tied"),
        (6, "but different"),
    ]
    documents = with_conflicting_columns(
        documents_from_rows(spark, rows), "class_id", "is_first"
    )
    deduplicated = deduplicate_by_similarity(documents)
    assert deduplicated.columns == documents.columns
    expected = [
        (3, None),
        (5, "alike"),
        (6, "but different"),
        (6, "tied"),
        (7, text.lower()),
        (None, "alone"),
    ]
    assert collect_sorted_tuples(deduplicated, "doc_id", lower("text"), "class_id") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert assign_similarity_classes(documents_from_texts(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        assign_similarity_classes(documents_from_texts(spark, []), threshold=0)
