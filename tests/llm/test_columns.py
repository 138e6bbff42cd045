import itertools
from bisect import bisect_left

import pytest
from pyspark.sql.functions import col, lit

from telegrid.llm.columns import count_below, find_matches, replace_spans, prefix_sums
from telegrid.workspace import create_local_df


def test_prefix_sums_for_varying_array_lengths(spark):
    rows = [(list(range(3, 3 + size)),) for size in range(19)]
    for values, sums in (
        create_local_df(spark, rows, "v array<int>")
        .select("v", prefix_sums(col("v")))
        .collect()
    ):
        assert sums == list(itertools.accumulate(values))


@pytest.mark.parametrize("bounds", [[], [4], [-2, 0, 0, 3, 5, 8, 9]])
def test_count_below_matches_bisect_left(spark, bounds):
    results = spark.range(-4, 12).select("id", count_below(bounds, col("id"))).collect()
    assert dict(results) == {
        value: bisect_left(bounds, value) for value in range(-4, 12)
    }


def test_match_offsets_are_in_code_points(spark):
    row = (
        spark.range(1)
        .select(
            find_matches(lit("12🛰é3 45"), "[0-9]+"), find_matches(lit("none"), "[0-9]+")
        )
        .first()
    )
    assert [list(map(tuple, matches)) for matches in row] == [
        [("12", 2), ("3", 5), ("45", 8)],
        [],
    ]


def test_overlapping_nested_and_adjacent_spans_are_replaced_once(spark):
    cases = {
        "ab\ufeff🛰efgh": [],
        "_\ufeff🛰efg_": [(0, 2), (7, 8)],
        "a_h": [(1, 6), (2, 3), (4, 5), (6, 7)],
        "_": [(0, 8), (0, 3)],
    }
    df = create_local_df(
        spark,
        cases.items(),
        "expected string, spans array<struct<start: int, end: int>>",
    )
    text = lit(next(iter(cases)))
    for expected, actual in df.select(
        "expected", replace_spans(text, df.spans, "_")
    ).collect():
        assert actual == expected
