"""Expressions that build and reshape rows and windows of readings."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)


def array_literal(values: Iterable[float | None], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    total = aggregate(values, lit(0.0), lambda acc, value: coalesce(acc + value, acc))
    return try_divide(total, size(array_compact(values)))


def collect_in_order(value: Column, sort_key: Column) -> Column:
    """Collect a bounded group into an array sorted by ``sort_key``, preserving nulls."""
    return sort_array(
        collect_list(struct(sort_key.alias("order"), value.alias("value")))
    )["value"]


def transpose(matrix: Column) -> Column:
    """Transpose a nested array from ``[row][channel]`` to ``[channel][row]``."""
    return transform(
        get(matrix, 0), lambda _, col_idx: transform(matrix, lambda row: row[col_idx])
    )
