import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telegrid.llm import decontamination, queries, sharing
from telegrid.llm.decontamination import decontaminate, find_contamination
from telegrid.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from telegrid.workspace import create_local_df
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

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)
symbol_lists = st.lists(st.sampled_from([1, 1, 2, 3, 9]), max_size=150)

SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"Quéstion{i}" for i in range(20))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "東京は晴れ"),
    (3, "same " * 40),
    (4, None),
    (5, "?!"),
]
BENCHMARK_ITEMS += [(None, "no id"), (6, "ends here starts there")]


@deterministic_settings
@given(symbol_lists)
def test_suffix_array_and_wavelet_ranks_match_brute_force(text):
    text = np.array([*text, 0])
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tolist()
    )
    symbols, ranks = WaveletTree(text, int(text.max()) + 1).read(np.arange(len(text)))
    assert symbols.tolist() == text.tolist()
    assert ranks.tolist() == [
        (text[:pos] == symbol).sum() for pos, symbol in enumerate(text)
    ]


@deterministic_settings
@given(
    symbol_lists,
    st.lists(st.sampled_from([1, 1, 2, 3, 9]), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_fm_index_locates_all_phrase_occurrences(text, phrase, sample_interval):
    index = FMIndex(np.array(text, int), sample_interval)
    query = np.array([symbol if symbol in text else -1 for symbol in phrase])
    positions = index.locate(
        *index.search(query, np.array([0]), np.array([len(phrase)]))
    )
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_find_contamination_matches_reference(
    spark, request, monkeypatch, large_benchmark
):
    if large_benchmark:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(sharing, "BLOCK_ROWS", 2)
    words = QUESTION.split()
    texts = [
        f"🛰 é {'--'.join(words[2:15]).replace('Q', 'q')} and {' '.join(words[5:])}",
        " ".join(words[:12]),
        QUESTION.upper(),
        f"{generate_prose(0, 247)} {' '.join(words[:13])}",
        f"{generate_prose(0, 248)} {' '.join(words[:13])}",
        "it ends here",
        "starts there",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    documents = with_conflicting_columns(
        documents_from_rows(spark, rows, 1), "spans", "n_hit"
    )
    benchmark = create_local_df(spark, BENCHMARK_ITEMS, SCHEMA)
    results = find_contamination(
        documents, benchmark, shard_bytes=300 if large_benchmark else 2**20
    ).collect()
    assert [row.key for row in results] == ["mine"] * len(rows)
    for row in results:
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            list(map(tuple, row.spans)),
            row.contaminated,
        )
        assert actual == plain.measure_contamination(
            row.text, *plain.build_benchmark_index(BENCHMARK_ITEMS)
        )
    assert {row.doc_id for row in results if row.contaminated} == {6, 7, None, 100, 103}


def test_drops_contaminated_documents_and_removes_matches_below_threshold(spark):
    long_text = generate_prose(1, 500)
    documents = with_conflicting_columns(
        documents_from_texts(
            spark, [QUESTION, f"{long_text} {QUESTION}! End", long_text, None]
        ),
        "contaminated",
    )
    clean_df = decontaminate(documents, create_local_df(spark, BENCHMARK_ITEMS, SCHEMA))
    assert clean_df.columns == documents.columns
    expected = [
        (1, f"{long_text} ! End", "mine"),
        (2, long_text, "mine"),
        (3, None, "mine"),
    ]
    assert collect_sorted_tuples(clean_df, "doc_id", "text", "contaminated") == expected


def test_rescans_text_joined_by_span_removal(spark):
    nested = "ends here ends here no id starts there starts there"
    texts = [
        f"{generate_prose(1, 200)} {nested} End",
        f"{generate_prose(2, 150)} {nested} End",
    ]
    benchmark = create_local_df(spark, BENCHMARK_ITEMS, SCHEMA)
    clean_df = decontaminate(documents_from_texts(spark, texts), benchmark)
    assert collect_sorted_tuples(
        find_contamination(clean_df, benchmark), "text", "n_hit"
    ) == [(f"{generate_prose(1, 200)}  End", 0)]


def test_anchor_prefilter_keeps_all_matches_and_skips_absent_items(spark, monkeypatch):
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in range(1, 42)
    ]
    texts = [
        " ".join(ngram)
        for _, text in items
        for ngram in sorted(plain.word_ngrams(text, 13))
    ]
    absent_items = [(100 + i, f"item41word0 absent{i} " * 30) for i in range(500)]
    original_windows = decontamination.windows
    monkeypatch.setattr(
        decontamination,
        "windows",
        lambda offsets, width: np.diff(offsets).max() < 60
        and original_windows(offsets, width),
    )
    result_df = find_contamination(
        documents_from_texts(spark, texts),
        create_local_df(spark, items + absent_items, SCHEMA),
        shard_bytes=1,
    )
    benchmark_index = plain.build_benchmark_index(items)
    for row in result_df.collect():
        assert (row.n_words, row.n_hit, row.item_ids) == plain.measure_contamination(
            row.text, *benchmark_index
        )[:3]


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents_from_texts(spark, [QUESTION]), create_local_df(spark, [], SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents_from_texts(spark, []),
            create_local_df(spark, BENCHMARK_ITEMS, SCHEMA),
        ).collect()
        == []
    )


def test_corpus_benchmark_overlap_matches_reference(spark, corpus_dir, corpus_rows):
    benchmark_index = plain.build_benchmark_index(
        corpus_rows("benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in corpus_rows("documents", "doc_id", "text"):
        n_words, n_hit, item_ids, _, contaminated = plain.measure_contamination(
            text, *benchmark_index
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                plain.sha256(",".join(item_ids)),
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, corpus_dir).drop("spans").toArrow(), expected
    )
