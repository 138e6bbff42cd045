"""Tests that every query with a DuckDB equivalent returns exactly the same rows as that SQL statement."""

import re

import pytest

from telegrid.plans import (
    anomalies,
    anomalies_sql,
    charts,
    charts_sql,
    checkpoints,
    checkpoints_sql,
    datasets,
    datasets_sql,
    grid,
    grid_sql,
    learning,
    learning_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    upserts,
    upserts_sql,
)
from tests.compare import assert_same_rows, run_sql

# Each SQL constant is named after its query function, in uppercase.
SQL_MODULES = {
    anomalies: anomalies_sql,
    charts: charts_sql,
    checkpoints: checkpoints_sql,
    datasets: datasets_sql,
    grid: grid_sql,
    learning: learning_sql,
    profiles: profiles_sql,
    streams: streams_sql,
    upserts: upserts_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, mission_dir, query, sql, plans):
    result = query(spark, mission_dir)
    expected = run_sql(mission_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(result.toArrow(), expected)
    result.explain()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans())
