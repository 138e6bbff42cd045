"""Merge and join closed time intervals defined by ``start_time`` and ``end_time``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from telegrid.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    tumbling_window_start,
    duration,
    floor_div,
    microsecond,
    to_micros,
)
from telegrid.operators.ordered import with_running_aggregates
from telegrid.workspace import (
    fits_broadcast,
    with_join_hint,
    materialize,
    estimate_row_bytes,
)

# Range join cells start at 2**28 microseconds (4.5 minutes) and grow by a factor of 2**6 per level.
_FINEST_CELL_BITS = 28
_JOIN_LEVEL_BITS = 6

# Points that require a shuffle are partitioned into time buckets of 2**31 microseconds (36 minutes).
_TIME_BUCKET_BITS = 31

# Each segment tree node has 2**4 cells.
_NODE_BITS = 4
_LAST_CELL = 2**_NODE_BITS - 1


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals with non-null bounds and ``start_time <= end_time``."""
    return intervals.filter(col("start_time") <= col("end_time"))


def with_episodes(
    intervals: DataFrame,
    keys: Sequence[str] = (),
    gap_seconds: float = 0,
    *,
    sparse: bool = False
) -> DataFrame:
    """Sessionize intervals per key, allowing gaps of up to ``gap_seconds``, and add their ``episode_start``.

    Set ``sparse`` to skip the size check when each key is known to have few intervals per day.
    """
    start = col("start_time")
    day = tumbling_window_start("start_time", DAY)
    with_max_end = with_running_aggregates(
        filter_valid_intervals(intervals),
        keys,
        [start],
        day,
        maxima={"reach": col("end_time")},
        bounded=sparse,
    )
    is_new_episode = coalesce(start > col("reach") + duration(gap_seconds), lit(True))
    flagged = materialize(
        with_max_end.withColumn("opening", when(is_new_episode, start)).drop("reach")
    )
    order_cols = [start, col("opening").asc_nulls_last()]
    sessionized = with_running_aggregates(
        flagged,
        keys,
        order_cols,
        day,
        maxima={"opened": col("opening")},
        bounded=sparse,
    )
    return sessionized.select(
        *intervals.columns, coalesce("opening", "opened").alias("episode_start")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping and adjacent intervals per key."""
    sessionized = with_episodes(
        intervals.select(*keys, "start_time", "end_time"),
        keys,
        gap_seconds=1 / MICROS_PER_SECOND,
    )
    return sessionized.groupBy(*keys, col("episode_start").alias("start_time")).agg(
        F.max("end_time").alias("end_time")
    )


def _cell_id(value: Column, level: Column) -> Column:
    return call_function("shiftright", value, level)


def join_points(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join points (``ts``) to the intervals that contain them and match on ``keys``.

    The range join runs as an equi-join on time cells. Cell size scales with interval length, so a ten-year
    interval explodes into about as few rows as a one-hour interval, and points probe only the sizes in use.
    If the intervals are too large to broadcast, the points are read twice so that they are shuffled only once.
    """
    start = to_micros(col("start_time"))
    end = to_micros(col("end_time"))
    level = col("_level")
    level_idx = floor((log2(end - start + 1) - _FINEST_CELL_BITS) / _JOIN_LEVEL_BITS)
    cells = (
        filter_valid_intervals(intervals)
        .withColumn(
            "_level",
            (_FINEST_CELL_BITS + _JOIN_LEVEL_BITS * greatest(level_idx, lit(0))).cast(
                "int"
            ),
        )
        .withColumn(
            "_cell", explode(sequence(_cell_id(start, level), _cell_id(end, level)))
        )
    )
    bytes_per_level = dict(
        cells.groupBy("_level").agg(F.sum(estimate_row_bytes(cells))).collect()
    )
    levels = explode(lit(sorted(bytes_per_level)).cast("array<int>"))
    n_bytes = sum(bytes_per_level.values())
    points_with_micros = points.withColumn("_at", to_micros(col("ts")))
    if fits_broadcast(n_bytes) or len(bytes_per_level) < 2:
        probes = points_with_micros.withColumn("_level", levels).withColumn(
            "_cell", _cell_id(col("_at"), level)
        )
        candidates = probes.join(
            with_join_hint(cells, n_bytes), [*keys, "_level", "_cell"]
        )
    else:
        candidates = _join_by_time_bucket(points_with_micros, cells, keys, levels)
    matches = candidates.filter(col("ts").between(col("start_time"), col("end_time")))
    return matches.drop("_at", "_level", "_cell", "_stretch")


def _join_by_time_bucket(
    points: DataFrame, cells: DataFrame, keys: Sequence[str], levels: Column
) -> DataFrame:
    """Join points to intervals that overlap their time bucket. Only distinct buckets are replicated per level."""
    first_bucket, last_bucket = (
        shiftright(to_micros(col(bound)), _TIME_BUCKET_BITS)
        for bound in ("start_time", "end_time")
    )
    level, bucket = col("_level"), col("_stretch")
    points = points.withColumn("_stretch", shiftright("_at", _TIME_BUCKET_BITS))
    short_intervals = cells.filter(
        (level < _TIME_BUCKET_BITS)
        & (col("_cell") == _cell_id(to_micros(col("start_time")), level))
    )
    long_intervals = (
        points.select(*keys, bucket)
        .distinct()
        .withColumn("_level", levels)
        .filter(level >= _TIME_BUCKET_BITS)
        .withColumn("_cell", _cell_id(bucket, level - _TIME_BUCKET_BITS))
        .join(
            cells.filter(level >= _TIME_BUCKET_BITS).hint("merge"),
            [*keys, "_level", "_cell"],
        )
        .filter(bucket.between(first_bucket, last_bucket))
    )
    bucketed_intervals = short_intervals.withColumn(
        "_stretch", explode(sequence(first_bucket, last_bucket))
    ).unionByName(long_intervals)
    return points.join(
        bucketed_intervals.drop("_level", "_cell").hint("merge"), [*keys, "_stretch"]
    )


def join_overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join overlapping intervals that match on ``keys`` and drop their bounds.

    When two intervals overlap, one contains the other's start, so two point joins find each pair exactly once.
    """

    def to_start_points(intervals: DataFrame) -> DataFrame:
        return (
            filter_valid_intervals(intervals)
            .withColumnRenamed("start_time", "ts")
            .drop("end_time")
        )

    left_first = join_points(to_start_points(right), left, keys)
    right_first = join_points(to_start_points(left), right, keys).filter(
        col("ts") > col("start_time")
    )
    return left_first.unionByName(right_first).drop("ts", "start_time", "end_time")


def min_covering_rank(
    timestamps: DataFrame, intervals: DataFrame, rank_col: str, tick_micros: int = 1
) -> DataFrame:
    """Return the minimum ``rank_col`` of the intervals containing each distinct ``ts``, omitting uncovered ones.

    Timestamps must be multiples of ``tick_micros``. Intervals are indexed in a segment tree of time cells: at
    each level, an interval emits the cell ranges it fully covers in its first and last node. Identical ranges
    are aggregated before the shuffle, so a node stores at most 136 regardless of how many intervals overlap
    it, and each timestamp probes only one node per level.
    """
    first_tick = floor_div(to_micros(col("start_time")) - 1, tick_micros) + 1
    last_tick = floor_div(to_micros(col("end_time")), tick_micros)
    tick_ranges = filter_valid_intervals(intervals).select(
        rank_col, first_tick.alias("first"), last_tick.alias("last")
    )
    max_length = tick_ranges.agg(F.max(col("last") - col("first") + 1)).first()[0] or 1
    levels = explode(
        sequence(lit(0), lit(max_length.bit_length() - 1), lit(_NODE_BITS))
    )

    level = col("level")
    low = col("low")
    high = col("high")
    boundary_ranges = array(
        struct(low.alias("low"), least(high, low.bitwiseOR(_LAST_CELL)).alias("high")),
        struct(
            greatest(low, high.bitwiseAND(~_LAST_CELL)).alias("low"), high.alias("high")
        ),
    )
    cell_ranges = (
        tick_ranges.withColumn("level", levels)
        .withColumns(
            {
                "low": _cell_id(col("first") - 1, level) + 1,
                "high": _cell_id(col("last") + 1, level) - 1,
            }
        )
        .filter(low <= high)
        .select(rank_col, level, inline(boundary_ranges))
        .groupBy(level, low, high)
        .agg(F.min(rank_col).alias(rank_col))
        .withColumn("node", shiftright(low, _NODE_BITS))
    )
    probes = (
        timestamps.select(
            "ts", floor_div(to_micros(col("ts")), tick_micros).alias("tick")
        )
        .withColumn("level", levels)
        .withColumn("cell", _cell_id(col("tick"), level))
        .withColumn("node", shiftright("cell", _NODE_BITS))
    )
    return (
        probes.join(cell_ranges, ["node", "level"])
        .filter(col("cell").between(low, high))
        .groupBy("ts")
        .agg(F.min(rank_col).alias(rank_col))
    )


def split_by_min_rank(intervals: DataFrame, rank_col: str) -> DataFrame:
    """Split intervals into disjoint segments, each with the minimum ``rank_col`` of the intervals covering it."""
    bounds = explode(array("start_time", col("end_time") + microsecond()))
    split_points = materialize(
        filter_valid_intervals(intervals).select(bounds.alias("ts")).distinct()
    )
    segments = with_running_aggregates(
        split_points,
        [],
        ["ts"],
        tumbling_window_start("ts", DAY),
        maxima={"start_time": col("ts")},
    )
    min_ranks = min_covering_rank(split_points, intervals, rank_col).withColumnRenamed(
        "ts", "start_time"
    )
    ranked_segments = segments.join(min_ranks, "start_time")
    return ranked_segments.select(
        rank_col, "start_time", (col("ts") - microsecond()).alias("end_time")
    )
