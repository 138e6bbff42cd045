"""The credential and the insults in these tests are synthetic."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from telegrid.llm import queries
from telegrid.llm.corpus import SCHEMAS
from telegrid.llm.encoding import resolve_tokenizer_path
from telegrid.sources.files import write_table
from telegrid.workspace import create_local_df
from tests.llm import plain
from tests.llm.texts import (
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

BENCHMARK_ITEM = generate_prose("item", 30)
TEXTS = {
    i: f"{generate_prose(i, 70)} {'you sour turnip' * (i % 5 == 0)} {generate_prose(-i - 1, 9)}"
    for i in range(300)
} | {
    301: generate_prose("copied", 200),
    302: generate_prose("copied", 200),
    303: generate_prose("copied", 200) + " And more.",
    304: f"{generate_prose('short', 50)} {BENCHMARK_ITEM}",
    305: f"{generate_prose('long', 900)} {BENCHMARK_ITEM}",
    306: f"{generate_prose('leaky', 50)} password=made-up-value",
}


def make_documents_table(spark, rows):
    return create_local_df(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("corpus")
    make_documents_table(spark, TEXTS.items()).write.parquet(
        f"{corpus_path}/documents.parquet"
    )
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(250)]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_path}/labels.parquet"
    )
    create_local_df(
        spark, [("item-1", BENCHMARK_ITEM)], "item_id string, text string"
    ).write.parquet(f"{corpus_path}/benchmark.parquet")
    return str(corpus_path)


def test_tokenized_output_reflects_all_stages(spark, root):
    expected = {
        doc_id: text for doc_id, text in TEXTS.items() if doc_id % 5 and doc_id < 300
    } | {
        301: TEXTS[301],
        305: f"{generate_prose('long', 900)} .",
        306: f"{generate_prose('leaky', 50)} password=<secret>",
    }
    decode = plain.load_tiktoken_encoding(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    ).decode
    result = corpus_pipeline.run(spark, root).collect()
    assert {row.doc_id: decode(row.token_ids) for row in result} == expected
    assert all(
        row.decodes_exactly and row.n_chars == len(expected[row.doc_id])
        for row in result
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, root, folder, rows
):
    docs = with_conflicting_columns(
        make_documents_table(spark, rows),
        "score",
        "class_id",
        "spans",
        "secrets",
        "token_ids",
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, root), f"{folder}/{name}")
    # The empty text counts as a duplicate of the null text, and the repeated row is deduplicated.
    expected = [0, *range(2, 10), 50, 50, None] if rows else []
    assert collect_sorted_tuples(docs.filter(col("decodes_exactly")), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
