import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from telegrid.errors import StorageError
from telegrid.llm import encoding, queries, seekable
from telegrid.llm.token_store import read_token_store, write_token_store
from tests.compare import assert_rows
from tests.llm.plain import pack_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

FRAGMENTS = st.sampled_from(
    [
        *EDGE_CASE_TEXTS[-2],
        *EDGE_CASE_TEXTS[-1],
        "<|endoftext|>",
        "'s",
        "'LL",
        "Σ",
        "word",
    ]
)


@pytest.fixture(scope="module")
def vocabulary():
    return encoding.resolve_tokenizer_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def expected_store_rows(tokenizer, rows, end_id):
    """Return the expected ``(doc_id, start, n_tokens, packed_ids)`` rows by encoding full texts in sorted order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, ids, start in zip(rows, token_ids, starts, strict=False)
    ]


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = encoding.Encoder(tokenizer, by_word=True).encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_for_all_latin_character_pairs(name):
    tokenizer = Tokenizer.from_file(encoding.resolve_tokenizer_path(name))
    assert {ord("a"), ord("É"), ord(" ")} < set(
        encoding.probe_char_normalization(tokenizer)
    )
    text = " ".join(
        map("".join, itertools.product(map(chr, range(0x41, 0x180)), repeat=2))
    )
    ids, _ = encoding.Encoder(tokenizer, by_word=True).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: tokenizer.add_tokens(["melCa"]),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex(" ?[A-Z]?[a-z]+"), "isolated"),
        ),
    ],
)
def test_words_split_by_tokenizer_do_not_bypass_pre_tokenization(alter):
    tokenizer = Tokenizer.from_file(
        encoding.resolve_tokenizer_path("byte_bpe_50k.json")
    )
    text = "camelCase iPhone words"
    alter(tokenizer)
    assert ord("C") not in encoding.probe_char_normalization(tokenizer)
    ids, _ = encoding.Encoder(tokenizer, by_word=True).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hash_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(
        encoding,
        "rolling_hashes",
        lambda data, starts, ends: (ends - starts).astype(np.uint64),
    )
    encoder = encoding.Encoder(tokenizer, by_word=True)
    for text in (
        generate_prose(1, 500),
        generate_prose(2, 500),
        "",
        generate_prose(1, 500),
    ):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 1_000)
    encoder = encoding.Encoder(tokenizer, by_word=True)
    for text in (generate_prose(1, 500), generate_prose(2, 5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(encoder._memo) < 10


@pytest.mark.parametrize(("end_id", "by_word"), [(1, True), (70_000, False)])
def test_edge_case_rows_round_trip(
    spark, folder, vocabulary, tokenizer, end_id, by_word
):
    documents = with_conflicting_columns(
        documents_from_rows(spark, make_edge_case_rows()), "start", "n_tokens", "file"
    )
    manifest = write_token_store(documents, vocabulary, folder, end_id, by_word=by_word)
    Path(folder, "shards", "lost-attempt.zst").write_bytes(
        b"made-up remains of a lost task"
    )
    assert collect_sorted_tuples(manifest.select("id_bytes").distinct()) == [
        (2 if end_id < 2**16 else 4,)
    ]
    assert_rows(
        read_token_store(spark, folder).toArrow(),
        expected_store_rows(tokenizer, make_edge_case_rows(), end_id),
    )


def test_reads_only_frames_of_requested_documents(spark, folder, vocabulary, tokenizer):
    rows = [(3 * i, generate_prose(i, 80)) for i in range(120)]
    manifest = write_token_store(
        documents_from_rows(spark, rows), vocabulary, folder, 1, frame_bytes=256
    )
    assert manifest.count() > 1
    first_shard = Path(folder, "shards", manifest.filter("start = 0").first().file)
    # Corrupt the first frame so that any read of it fails.
    content = bytearray(first_shard.read_bytes())
    content[40] ^= 1
    first_shard.write_bytes(content)

    requested_df = documents_from_rows(
        spark, [(doc_id, None) for doc_id in (9, 9, 10, 180, 357, 999, -1, None)]
    )
    expected = [
        row
        for row in expected_store_rows(tokenizer, rows, 1)
        if row[0] in (9, 180, 357)
    ]
    assert_rows(read_token_store(spark, folder, requested_df).toArrow(), expected)
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        read_token_store(spark, folder).collect()


def test_seekable_file_is_valid_zstandard_and_truncation_is_rejected():
    content = np.arange(5_000, dtype="<u2").tobytes()
    sink = pa.BufferOutputStream()
    writer = seekable.SeekableWriter(sink, frame_bytes=700)
    writer.write(content[:50])
    writer.write(content[50:])
    writer.finish()
    compressed = sink.getvalue().to_pybytes()
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        == content
    )
    actual = seekable.SeekableReader(pa.BufferReader(compressed)).read(
        np.array([9_000, 699]), np.array([1_000, 1_500])
    )
    assert actual == content[9_000:] + content[699:2_199]
    for truncated in (compressed[:-1], b""):
        with pytest.raises(StorageError, match="seek table"):
            seekable.SeekableReader(pa.BufferReader(truncated))


def test_empty_input_writes_empty_store(spark, folder, vocabulary):
    assert (
        write_token_store(
            documents_from_texts(spark, []), vocabulary, folder, 1
        ).collect()
        == []
    )
    assert read_token_store(spark, folder).collect() == []
    assert (
        read_token_store(spark, folder, documents_from_texts(spark, ["x"])).collect()
        == []
    )


def test_stored_corpus_tokens_match_reference_tokenizer(
    spark, corpus_dir, corpus_rows, tokenizer
):
    documents = corpus_rows("documents", "doc_id", "text")
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_store_rows(tokenizer, documents, 1)
    ]
    assert_rows(queries.stored_tokens(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "hot",
    [
        [(7, "again")] * 300,
        [(7, f"text {i}") for i in range(300)],
        [(None, f"text {i}") for i in range(300)],
    ],
)
def test_skewed_doc_id_is_split_across_shards_and_fully_read(
    spark, folder, vocabulary, tokenizer, hot
):
    rows = [*hot, *((i, generate_prose(i, 5)) for i in range(15))]
    manifest = write_token_store(
        documents_from_rows(spark, rows, partitions=12), vocabulary, folder, 1
    )
    assert max(shard.n_documents for shard in manifest.collect()) < len(rows) / 2
    expected = expected_store_rows(tokenizer, rows, 1)
    assert (
        sorted(read_token_store(spark, folder).collect(), key=lambda row: row.start)
        == expected
    )
    selected_df = read_token_store(
        spark,
        folder,
        documents_from_rows(
            spark, [(doc_id, None) for doc_id in (0, 6, 7, 8, 99, None)]
        ),
    )
    assert sorted(selected_df.collect(), key=lambda row: row.start) == [
        row for row in expected if row[0] in (0, 6, 7, 8)
    ]


@pytest.mark.parametrize("bound", [{"shard_bytes": 2_000}, {"shard_documents": 7}])
def test_task_rolls_over_to_new_shard_at_size_limit(
    spark, folder, vocabulary, tokenizer, monkeypatch, bound
):
    monkeypatch.setattr("telegrid.llm.token_store.ENCODING_SLICE_BYTES", 1)
    rows = [
        *((i, generate_prose(i, 40)) for i in range(100, 220)),
        *[(150, generate_prose(150, 40))] * 30,
        (None, "no id"),
    ]
    manifest = write_token_store(
        documents_from_rows(spark, rows), vocabulary, folder, 1, **bound
    )
    shards = manifest.orderBy("start").collect()
    expected = expected_store_rows(tokenizer, rows, 1)
    assert [shard.number for shard in shards] == list(range(len(shards))) and len(
        shards
    ) > 8
    max_doc_tokens = max(row[2] for row in expected)
    assert max(2 * (shard.n_tokens - max_doc_tokens) for shard in shards) < bound.get(
        "shard_bytes", np.inf
    )
    assert max(shard.n_documents for shard in shards) <= bound.get(
        "shard_documents", np.inf
    )

    assert (
        sorted(read_token_store(spark, folder).collect(), key=lambda row: row.start)
        == expected
    )
    requested_ids = (100, 149, 150, 151, 219, 500)
    selected_df = read_token_store(
        spark,
        folder,
        documents_from_rows(spark, [(doc_id, None) for doc_id in requested_ids]),
    )
    assert sorted(selected_df.collect(), key=lambda row: row.start) == [
        row for row in expected if row[0] in requested_ids
    ]
