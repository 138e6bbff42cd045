import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from telegrid.llm import queries
from telegrid.llm.fill_in_middle import Sentinels, restore, transform
from telegrid.llm.wavelet_matrix import WaveletMatrix
from tests.llm.plain import sha256
from tests.llm.texts import (
    make_edge_case_rows,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
FIM_EDGE_CASES = [
    "\n",
    "\n\n\n",
    "a\n",
    "\na",
    " a b ",
    "é\n🛰\n東",
    "<\n<P\nS>\n<M\n>",
    "has <S> in it\nand more",
    "a\r\nb\rc",
]


def reference_fill_in_middle(
    doc_id, text, unit="line", percent=100, marks=("<P>", "<S>", "<M>")
):
    text, digest = text or "", sha256(f"7:{'' if doc_id is None else doc_id}")
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in marks) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = [marks[0] + prefix, marks[1] + suffix]
    form = "spm" if draws[3] % 100 < 50 else "psm"
    output = "".join(segments[::-1] if form == "spm" else segments) + marks[2] + middle
    return len(units), form, len(prefix), len(middle), output


@given(
    st.lists(st.integers(0, 4), max_size=200), st.sets(st.integers(0, 4), min_size=1)
)
def test_rank_and_select_match_brute_force(sequence, classes):
    matrix = WaveletMatrix(np.array(sequence, np.uint8), 5)
    positions = np.arange(len(sequence) + 1)
    assert matrix.rank(classes, positions).tolist() == [
        sum(symbol in classes for symbol in sequence[:i]) for i in positions
    ]
    ends = [i + 1 for i, symbol in enumerate(sequence) if symbol in classes]
    counts = np.arange(len(ends) + 2)
    actual = matrix.select(
        list(classes), counts, 0 * counts, 0 * counts + len(sequence)
    )
    assert actual.tolist() == [0, *ends, len(sequence)]


@pytest.mark.parametrize(
    ("unit", "percent", "marks"),
    [
        ("line", 100, ("<P>", "<S>", "<M>")),
        ("word", 60, ("<|pre|>", "<|suf|>", "<|mid|>")),
        ("character", 90, "⟦⟧⟪"),
    ],
)
def test_transform_matches_reference_and_round_trips(spark, unit, percent, marks):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*FIM_EDGE_CASES, generate_prose(1, 3_000).replace(". ", ".\n")] * 30, -150
        ),
    ]
    documents = with_conflicting_columns(
        documents_from_rows(spark, rows), "form", "n_units", "draws"
    )
    sentinels = Sentinels(*marks)
    result = transform(documents, unit, percent, sentinels=sentinels)
    actual = result.withColumn(
        "restored", restore(col("output"), col("form"), sentinels)
    ).collect()
    assert len(actual) == len(rows)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    for row in actual:
        assert tuple(row[name] for name in COLUMNS) == reference_fill_in_middle(
            row.doc_id, row.text, unit, percent, marks
        )
        assert (row.restored, row.draws) == (row.text or "", "mine")


def test_handles_empty_input_and_empty_texts(spark):
    assert transform(documents_from_rows(spark, [])).count() == 0
    assert (
        collect_sorted_tuples(
            transform(documents_from_rows(spark, [(1, None), (2, "")], 1)), *COLUMNS
        )
        == [(0, "plain", None, None, "")] * 2
    )


@pytest.mark.parametrize(
    "marks",
    [("", "b", "c"), ("<a>", "<a>", "<b>"), ("##", "<S>", "<M>"), ("ab", "bc", "d")],
)
def test_rejects_empty_or_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_corpus_query_matches_reference_without_shuffle(
    spark, corpus_dir, corpus_rows, plans
):
    expected = []
    for doc_id, text in corpus_rows("documents", "doc_id", "text"):
        *metadata, output = reference_fill_in_middle(doc_id, text)
        expected.append((doc_id, *metadata, sha256(output), sha256(text or "")))
    assert (
        collect_sorted_tuples(queries.middle_last_digests(spark, corpus_dir))
        == expected
    )
    assert "Exchange" not in plans()
