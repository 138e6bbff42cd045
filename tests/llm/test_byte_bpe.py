import base64
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telegrid.llm import byte_bpe, queries
from telegrid.llm.encoding import resolve_tokenizer_path
from telegrid.workspace import create_local_df
from tests.compare import assert_rows
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    collect_by_doc_id,
    documents_from_texts,
    documents_from_rows,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [
        *EDGE_CASE_TEXTS[-2],
        *EDGE_CASE_TEXTS[-1],
        "<|endoftext|>",
        "'s",
        "'LL",
        " the",
        "  ",
        "\x1c",
        "\u180e",
        "aaa",
    ]
)


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def codec(rank_file):
    return byte_bpe.Codec(Path(rank_file).read_bytes())


@pytest.fixture(scope="module")
def by_rank(rank_file):
    return plain.load_tiktoken_encoding(rank_file).encode_ordinary


@settings(derandomize=True, database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1, max_size=4
    )
)
def test_ids_match_tiktoken_and_offsets_match_tokenizer(codec, by_rank, texts):
    ids, offsets = codec.encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(by_rank, texts)
    )
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]
    expected = [
        span for text in texts for span in codec.encoder.tokenizer.encode(text).offsets
    ]
    assert list(zip(*codec.spans(ids, offsets), strict=True)) == expected


def test_trailing_spaces_do_not_merge_into_next_text():
    tokens = [*(bytes([byte]) for byte in range(256)), b"  "]
    ranks = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    assert byte_bpe.Codec(ranks).encoder.encode(pa.array(["a  ", "b"]))[0].tolist() == [
        97,
        256,
        98,
    ]


def test_code_point_classification_matches_tiktoken(codec, by_rank):
    # Whether the contraction is split off shows if the preceding character was classified as a letter, digit or space.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        sys.maxunicode,
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert codec.encoder.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in by_rank(text)
    ]


def test_edge_case_rows_round_trip(spark, rank_file, by_rank):
    documents = with_conflicting_columns(
        documents_from_rows(spark, make_edge_case_rows()),
        "token_ids",
        "token_ends",
        "decoded_text",
    )
    results = (
        byte_bpe.decode(byte_bpe.encode(documents, rank_file), rank_file)
        .toArrow()
        .to_pylist()
    )
    assert [row["key"] for row in results] == ["mine"] * len(make_edge_case_rows())
    for row in results:
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded_text"]) == (by_rank(text), text)
        assert max(row["token_ends"], default=0) == len(text)
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents_from_texts(spark, []), rank_file), rank_file
        ).collect()
        == []
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, rank_file, by_rank
):
    ids = by_rank("a🛰")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], None, [ids[0], None, -5, 10**6]]
    df = create_local_df(spark, enumerate(id_lists), "doc_id int, token_ids array<int>")
    decoded = collect_by_doc_id(
        byte_bpe.decode(df, rank_file), "decoded_text", "decoded_bytes"
    )
    assert [text for text, _ in decoded] == ["a🛰", "a\ufffd", "", "a\ufffd\ufffd\ufffd"]
    assert "a🛰".encode().startswith(decoded[1][1])


def test_custom_split_pattern_applies_to_whole_text(rank_file, by_rank):
    ids, _ = byte_bpe.Codec(Path(rank_file).read_bytes(), r"[\s\S]").encoder.encode(
        pa.array(["the cat"])
    )
    assert ids.tolist() == [by_rank(char)[0] for char in "the cat"]


def test_corpus_encoding_matches_tiktoken(spark, corpus_dir, corpus_rows, by_rank):
    expected = [
        (
            doc_id,
            len(ids := by_rank(text)),
            plain.sha256(plain.pack_token_ids(ids)),
            plain.sha256(text),
            len(text),
        )
        for doc_id, text in corpus_rows("documents", "doc_id", "text")
    ]
    assert_rows(queries.byte_token_digests(spark, corpus_dir).toArrow(), expected)
