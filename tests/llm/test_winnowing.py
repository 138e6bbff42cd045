import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from telegrid.llm import winnowing
from telegrid.llm.words import rolling_hashes
from telegrid.workspace import create_local_df
from tests.llm.texts import (
    make_edge_case_rows,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=150
)


def reference_winnow(text, ngram_size, window_size):
    code_points = np.array(list(map(ord, text)), np.uint32)
    ngrams = [
        code_points[start : start + ngram_size]
        for start in range(len(text) - ngram_size + 1)
    ]
    hashes = [
        int(rolling_hashes(ngram, [0], [ngram_size])[0]) >> 32 for ngram in ngrams
    ]
    starts = range(max(len(ngrams) - window_size + 1, 1))
    windows = (range(start, min(start + window_size, len(ngrams))) for start in starts)
    return sorted(
        {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
    )


def get_fingerprints(text):
    fingerprint = winnowing.winnow(pa.array([text]), winnowing.GRAM, winnowing.WINDOW)[
        0
    ].as_py()
    return set(zip(fingerprint["hashes"], fingerprint["positions"], strict=True))


@deterministic_settings
@given(
    st.lists(st.text("aab🛰", max_size=30), min_size=1, max_size=4),
    st.integers(1, 5),
    st.integers(1, 7),
)
def test_selects_rightmost_minimum_hash_per_window(texts, ngram_size, window_size):
    for text, actual in zip(
        texts,
        winnowing.winnow(pa.array(texts), ngram_size, window_size).to_pylist(),
        strict=True,
    ):
        expected = (
            reference_winnow(text, ngram_size, window_size)
            if len(text) >= ngram_size
            else [0] * bool(text)
        )
        assert actual["positions"] == expected


@deterministic_settings
@given(
    st.text(min_size=40, max_size=40),
    st.lists(st.text(max_size=60), min_size=4, max_size=4),
)
def test_shared_passage_at_guarantee_threshold_matches_at_same_relative_offset(
    passage, affixes
):
    left, right = (
        {
            (hash_value, pos - len(prefix))
            for hash_value, pos in get_fingerprints(prefix + passage + suffix)
        }
        for prefix, suffix in (affixes[:2], affixes[2:])
    )
    assert any(0 <= pos <= len(passage) - winnowing.GRAM for _, pos in left & right)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, 900)
    unrelated_text = generate_prose(2, 900)
    pairs = [
        (0, text, text),
        (1, text, text[: len(text) // 2]),
        (2, text, unrelated_text),
        (3, None, ""),
        (4, text, None),
    ]
    fingerprints = winnowing.fingerprint(
        create_local_df(spark, pairs, "no int, a string, b string"),
        {"a": "a", "b": "b"},
    )
    left, right = col("a"), col("b")
    digests_match = winnowing.fingerprint_digest(left) == winnowing.fingerprint_digest(
        right
    )
    actual = sorted(
        fingerprints.select(
            "no", winnowing.jaccard_similarity(left, right), digests_match
        ).collect()
    )
    assert [row[1] for row in actual] == pytest.approx([1, 0.5, 0, 1, 0], abs=0.04)
    assert [row[2] for row in actual] == [True, False, False, True, False]


def test_matched_positions_align_shifted_passage(spark):
    passage = " ".join(f"word{i}" for i in range(100))
    pair_df = create_local_df(
        spark, [(f"🛰{passage}", "x" * 30 + passage)], "a string, b string"
    )
    fingerprints = winnowing.fingerprint(pair_df, {"a": "a", "b": "b"})
    (matches,) = fingerprints.select(
        winnowing.matched_positions(fingerprints.a, fingerprints.b)
    ).first()
    assert {right_pos - left_pos for left_pos, right_pos in matches} == {29}
    assert (
        np.diff([1, *(left_pos for left_pos, _ in matches)]).max() <= winnowing.WINDOW
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    actual = winnowing.fingerprint(
        with_conflicting_columns(
            documents_from_rows(spark, make_edge_case_rows()), "fingerprint"
        )
    ).collect()
    assert [row.key for row in actual] == ["mine"] * len(make_edge_case_rows())
    for row in actual:
        assert set(zip(*row.fingerprint, strict=True)) == get_fingerprints(
            row.text or ""
        )
    longest = max(actual, key=lambda row: len(row.text or ""))
    assert len(longest.fingerprint.hashes) / len(longest.text) == pytest.approx(
        2 / (winnowing.WINDOW + 1), rel=0.05
    )
    assert winnowing.fingerprint(documents_from_texts(spark, [])).collect() == []
