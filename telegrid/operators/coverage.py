"""Large-scale point-in-interval joins on non-null ``ts`` that avoid row explosion from overlapping intervals.

Each lookup has two exact strategies. If the intervals' measured size and overlap are small enough, they are
broadcast to avoid shuffling the points. Otherwise, points and interval bounds are sorted together for a single
sweep-line pass, whose cost does not depend on the overlap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    stack,
    struct,
    when,
)

from telegrid.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    tumbling_window_start,
    floor_div,
    micros_between,
    to_micros,
)
from telegrid.operators.intervals import (
    split_by_min_rank,
    merge_intervals,
    filter_valid_intervals,
)
from telegrid.operators.ordered import with_running_aggregates
from telegrid.workspace import materialize

MAX_INDEXED_BYTES = 96 * 2**20
MAX_INTERVALS_PER_CELL = 256

_CELLS_PER_INTERVAL = 8


@dataclass(frozen=True)
class _Index:
    """A broadcast index with one entry for each time bin (cell) that an interval overlaps."""

    entries: DataFrame
    keys: Sequence[str]
    cell_micros: int

    @classmethod
    def build(cls, intervals_df: DataFrame, keys: Sequence[str]) -> "_Index | None":
        """Build the index, or return None if it is too large to broadcast or a cell has too many intervals."""
        count, row_bytes, mean_length = intervals_df.agg(
            F.count("*"),
            F.max(octet_length(struct("*").cast("string"))),
            avg(micros_between(col("start_time"), col("end_time"))),
        ).first()
        # With n cells per mean interval length, an interval has at most n + 2 entries on average.
        cells_per_interval = min(
            _CELLS_PER_INTERVAL,
            MAX_INDEXED_BYTES // max(count * (row_bytes or 0), 1) - 2,
        )
        if cells_per_interval < 1:
            return None
        width = max(MICROS_PER_SECOND, int(mean_length or 0) // cells_per_interval)
        first_cell, last_cell = (
            floor_div(to_micros(col(bound)), width)
            for bound in ("start_time", "end_time")
        )
        entries_df = intervals_df.withColumn(
            "cell", explode(sequence(first_cell, last_cell))
        )
        if (
            not entries_df.groupBy(*keys, "cell")
            .count()
            .filter(col("count") > MAX_INTERVALS_PER_CELL)
            .isEmpty()
        ):
            return None
        renamed_df = entries_df.withColumnsRenamed(
            {name: f"entry_{name}" for name in (*keys, "cell")}
        )
        return cls(broadcast(renamed_df), keys, width)

    def place(self, df: DataFrame) -> DataFrame:
        """Add each point's join keys, timestamp and cell, prefixed so that an interval subquery cannot shadow them."""
        cell = floor_div(to_micros(col("ts")), self.cell_micros)
        return df.withColumns(
            {"point_cell": cell}
            | {f"point_{name}": col(name) for name in (*self.keys, "ts")}
        )

    def holds(self, point_col: Callable[[str], Column] = col) -> Column:
        """Build the point-in-interval join condition. ``point_col`` resolves the columns added by ``place``."""
        key_conditions = (
            col(f"entry_{name}") == point_col(f"point_{name}")
            for name in (*self.keys, "cell")
        )
        return reduce(
            and_,
            key_conditions,
            point_col("point_ts").between(col("start_time"), col("end_time")),
        )


def flag_covered(
    points_df: DataFrame, intervals_df: DataFrame, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a boolean column ``name`` that is true if the point falls within an interval with matching ``keys``."""
    intervals_df = filter_valid_intervals(intervals_df).select(
        *keys, "start_time", "end_time"
    )
    if not (index := _Index.build(intervals_df, keys)):
        intervals_df = materialize(merge_intervals(intervals_df, keys))
        index = _Index.build(intervals_df, keys)
    if index:
        matches_df = index.entries.filter(
            index.holds(lambda column: col(column).outer())
        )
        return index.place(points_df).select(
            *points_df.columns, matches_df.exists().alias(name)
        )
    starts_df = intervals_df.select(
        *keys, col("start_time").alias("ts"), "end_time", lit(-1).alias("side")
    )
    sweep_df = _sweep_line(
        points_df, starts_df, keys, maxima={"reach": col("end_time")}
    ).filter(col("side") == 0)
    return sweep_df.select(
        *points_df.columns, coalesce(col("reach") >= col("ts"), lit(False)).alias(name)
    )


def count_points(
    points_df: DataFrame,
    intervals_df: DataFrame,
    id_col: str,
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count the points in each interval as column ``name``, grouped by ``id_col``. Intervals with none are omitted."""
    points_df = points_df.select(*keys, "ts").dropna()
    intervals_df = filter_valid_intervals(intervals_df).select(
        *keys, id_col, "start_time", "end_time"
    )
    if index := _Index.build(intervals_df, keys):
        return (
            index.place(points_df)
            .join(index.entries, index.holds())
            .groupBy(id_col)
            .agg(F.count("*").alias(name))
        )
    bounds = stack(lit(2), "start_time", lit(-1), "end_time", lit(1)).alias(
        "ts", "side"
    )
    is_point = (col("side") == 0).cast("int")
    return (
        _sweep_line(
            points_df,
            intervals_df.select(*keys, id_col, bounds),
            keys,
            sums={"passed": is_point},
        )
        .filter(col("side") != 0)
        .groupBy(id_col)
        .agg(F.sum(col("side") * col("passed")).alias(name))
        .filter(col(name) > 0)
    )


class MinRankIntervalLookup:
    """Enriches each point with the unique ``rank`` and ``detail_cols`` of the lowest-ranked interval containing it.

    The intervals are made disjoint once, so the lookup is cheap to apply to every micro-batch of a stream.
    """

    def __init__(
        self, intervals_df: DataFrame, rank: str, detail_cols: Sequence[str]
    ) -> None:
        self._columns = [rank, *detail_cols]
        intervals_df = materialize(
            intervals_df.select(*self._columns, "start_time", "end_time")
        )
        details_df = intervals_df.select(self._columns)
        self._use(split_by_min_rank(intervals_df, rank).join(details_df, rank))
        if not self._index:
            self._use(merge_intervals(self._spans, [rank]).join(details_df, rank))

    def _use(self, spans: DataFrame) -> None:
        self._spans = materialize(spans)
        self._index = _Index.build(self._spans, [])

    def apply(self, points_df: DataFrame) -> DataFrame:
        """Add the rank and detail columns to the points, with nulls where no interval matches."""
        if self._index:
            joined_df = self._index.place(points_df).join(
                self._index.entries, self._index.holds(), "left"
            )
            return joined_df.select(*points_df.columns, *self._columns)
        span = struct("end_time", *self._columns).alias("span")
        starts_df = self._spans.select(
            col("start_time").alias("ts"), span, lit(-1).alias("side")
        )
        sweep_df = _sweep_line(
            points_df, starts_df, [], maxima={"latest": col("span")}
        ).filter(col("side") == 0)
        matched_span = when(col("latest.end_time") >= col("ts"), col("latest"))
        return sweep_df.select(
            *points_df.columns,
            *(matched_span[column].alias(column) for column in self._columns),
        )


def _sweep_line(
    points_df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    **aggs: dict[str, Column],
) -> DataFrame:
    """Compute running aggregates over points and interval bounds in time order.

    A bound's ``side`` sorts it before (-1) or after (1) points with the same timestamp.
    """
    events_df = points_df.withColumn("side", lit(0)).unionByName(
        bounds_df, allowMissingColumns=True
    )
    return with_running_aggregates(
        events_df, keys, ["ts", "side"], tumbling_window_start("ts", HOUR), **aggs
    )
