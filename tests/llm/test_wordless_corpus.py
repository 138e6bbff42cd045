"""Test that queries return one row per document for a corpus with null or empty texts and null metadata."""

import pytest

from telegrid.llm import queries
from telegrid.llm.corpus import SCHEMAS
from telegrid.workspace import create_local_df
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wordless")
    tables = {
        "documents": [(0, None, None, None, None), (1, "", None, None, None)],
        "labels": [(0, None, None), (1, None, 0)],
        "pages": [(0, None, None), (1, None, "")],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    create_local_df(spark, [(None, None)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "values"),
    [
        (queries.toxicity_scores, "predicted", [0, 0]),
        (queries.near_duplicate_classes, "class_id", [0, 0]),
        (queries.quality_scores, "keep", [False, False]),
        (queries.archived_pages, "payload_bytes", [0, 0]),
        (queries.pseudonymized_documents, "text", [None, ""]),
        (queries.stored_tokens, "start", [0, 1]),
        (queries.secret_spans, "spans", ["", ""]),
        (queries.byte_token_digests, "n_tokens", [0, 0]),
        (queries.benchmark_overlap, "contaminated", [False, False]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_every_document_has_a_defined_result(spark, root, query, column, values):
    result = query(spark, root)
    assert collect_sorted_tuples(result, result.columns[0], column) == list(
        enumerate(values)
    )
