"""Helpers for comparing actual and expected tables, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from telegrid.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match. Floats use ``tolerance`` (at least 1e-6 for float32)."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def assert_rows(
    actual: pa.Table, expected_rows: list[tuple], tolerance: float = 1e-9
) -> None:
    """Like ``assert_same_rows``, but with the expected rows as tuples in the column order of ``actual``."""
    records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), tolerance)


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, column: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {column}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {column}"
        _assert_same_values(actual.flatten(), expected.flatten(), column, tolerance)
        return
    assert actual.type == expected.type, f"types differ in {column}"
    actual_np, expected_np = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tol = max(tolerance, 1e-6) if actual.type == pa.float32() else tolerance
        np.testing.assert_allclose(
            actual_np, expected_np, rtol=tol, atol=tol, equal_nan=False, err_msg=column
        )
    else:
        np.testing.assert_array_equal(actual_np, expected_np, err_msg=column)
