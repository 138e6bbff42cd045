"""Running sums and maxima over ordered rows, without sending all rows of a key to one task.

A plain window function sorts all rows of a key in one task. Here each key is split into ordered slices:
one window runs within each slice, and a second window over the per-slice summaries supplies the aggregate of
the preceding slices. Row numbers, time gaps, interval sweeps, quantiles and AUROC all build on this.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from telegrid.workspace import materialize, get_parallelism

# Slices up to this size are cheap to sort and never count as skewed, regardless of their share of the input.
COMFORTABLE_SLICE_ROWS = 500_000


def aggregate_slices(
    rows: DataFrame, keys: Sequence[str], slice_by: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per key and slice, with its row count ``_size`` and the given ``aggregates``."""
    return (
        rows.withColumn("_slice", slice_by)
        .groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), *aggregates)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    bounded: bool = False,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` over the preceding rows of each key, and ``totals`` over all its rows.

    ``slice_by`` must be non-decreasing along ``order``, and neither it nor any key may be null. Set ``bounded``
    when slices are small by construction. Otherwise slice sizes are checked and skewed slices are split
    further. ``rows`` is read twice, so it should be a scan or a checkpoint. To compute extra aggregates in
    the first pass, call ``aggregate_slices`` yourself and pass the checkpointed result as ``summary``. It must
    contain the per-slice aggregate of each added column, under that column's name.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    slice_aggs = [
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    ]
    sliced = rows.withColumn("_slice", slice_by)
    slice_cols = ["_slice"]
    if summary is None:
        summary = aggregate_slices(rows, keys, slice_by, *slice_aggs)
        summary = summary if bounded else materialize(summary)
    if not bounded and (is_hot := _hot_slices(summary)) is not None:
        slice_cols = ["_slice", "_part"]
        default_part = lit(0)
        regular_rows, hot_rows = _divide(
            sliced, summary.filter(is_hot).select(*keys, "_slice"), [*keys, *order]
        )
        sliced = regular_rows.withColumn("_part", default_part).unionByName(hot_rows)
        hot_summary = aggregate_slices(
            hot_rows, [*keys, "_part"], col("_slice"), *slice_aggs
        )
        summary = (
            summary.filter(~is_hot)
            .withColumn("_part", default_part)
            .select(hot_summary.columns)
            .union(hot_summary)
        )

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(slice_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_slices = preceding_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = summary.select(
        *keys,
        *slice_cols,
        *(
            F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.max(name).over(preceding_slices).alias(f"_carried_{name}")
            for name in maxima
        ),
        *(F.sum(name).over(all_slices).alias(name) for name in totals),
    )
    preceding_rows = (
        Window.partitionBy(*slice_cols, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_slice = sliced.select(
        "*",
        *(
            F.sum(value).over(preceding_rows).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(value).over(preceding_rows).alias(name)
            for name, value in maxima.items()
        ),
    )
    # The window leaves the rows partitioned and sorted by the join keys, so the sort-merge join does not reshuffle them.
    return within_slice.join(slice_offsets.hint("merge"), [*slice_cols, *keys]).select(
        *rows.columns,
        *(
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(greatest(name, f"_carried_{name}").alias(name) for name in maxima),
        *totals,
    )


def _hot_slices(summary: DataFrame) -> Column | None:
    """Return a predicate matching the hot (skewed) slices in ``summary``, or None if there are none."""
    max_size, total_size = summary.agg(F.max("_size"), F.sum("_size")).first()
    threshold = max(
        COMFORTABLE_SLICE_ROWS,
        (total_size or 0) / get_parallelism(summary.sparkSession),
    )
    return col("_size") > threshold if (max_size or 0) > threshold else None


def _divide(
    sliced: DataFrame, hot: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows outside the ``hot`` slices, and the rows inside them with their range partition id ``_part``.

    There are fewer hot slices than tasks, so they are safe to broadcast. The input partition id is the tiebreaker:
    it splits even a run of identical rows and, unlike a random salt, is stable across task retries. The
    range-partitioned rows are checkpointed because the sampled boundaries must be the same on every read.
    """
    hot_rows, regular_rows = (
        sliced.join(broadcast(hot), hot.columns, how)
        for how in ("left_semi", "left_anti")
    )
    repartitioned = hot_rows.withColumn(
        "_source", spark_partition_id()
    ).repartitionByRange(get_parallelism(sliced.sparkSession), *order, "_source")
    return regular_rows, materialize(
        repartitioned.drop("_source").withColumn("_part", spark_partition_id())
    )
