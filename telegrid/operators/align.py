"""Alignment of channels by timestamp."""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_position,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    first,
    get,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from telegrid.functions.arrays import array_literal
from telegrid.functions.channels import feature_name
from telegrid.functions.times import MINUTE, Bins, floor_div
from telegrid.operators.resample import frame_cells
from telegrid.operators.samples import list_channels, filter_channels, clean_samples
from telegrid.workspace import broadcast_if_small, run_in_parallel, materialize, spread

COPIES_PER_CHUNK = 10_000
COMBINATIONS_PER_TILE = 100_000

# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Frame:
    """A time series of numbered rows, each with a ``readings`` array ordered by ``channel_ids``.

    ``n_rows`` is the row count, and ``checksum`` identifies the source samples. ``observations`` holds the
    ``row_pos``, ``channel_id`` and ``reading`` of each original value and is unaffected by changes to ``rows``.
    """

    rows: DataFrame
    channel_ids: tuple[int, ...]
    n_rows: int = 0
    checksum: int = 0
    observations: DataFrame | None = None

    def channel_id(self) -> Column:
        """Look up the ``channel_id`` for ``channel_no``, the index into ``readings``."""
        return array_literal(self.channel_ids, "bigint")[col("channel_no")].alias(
            "channel_id"
        )

    def times(self) -> DataFrame:
        """Return only the timestamps."""
        return self.rows.select("ts")

    def materialize(self) -> "Frame":
        """Return the frame with its rows checkpointed for reuse."""
        return replace(self, rows=materialize(self.rows))


def collect_readings_by_time(
    points_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Group by ``ts`` and ``keys``, collecting ``readings`` as a map from channel ID to value.

    ``points_df`` must have at most one row per channel and timestamp, so the channel count bounds the group size.
    This single aggregation replaces one outer join per channel.
    """
    return (
        points_df.repartition(*keys, "ts").groupBy("ts", *keys).agg(_readings_map_agg())
    )


def _readings_map_agg() -> Column:
    return map_from_entries(
        collect_list(struct(col("channel_id").cast("bigint"), "reading"))
    ).alias("readings")


def to_readings_array(df: DataFrame, channel_ids: Column) -> DataFrame:
    """Convert the ``readings`` map to an array in ``channel_ids`` order, with nulls for missing channels."""
    channel_map = map_from_arrays(channel_ids, channel_ids)
    aligned_map = map_zip_with(
        channel_map, "readings", lambda _key, _value, reading: reading
    )
    return df.withColumn("readings", map_values(aligned_map))


def build_frame(samples_df: DataFrame, bins: Bins | None = MINUTE) -> Frame:
    """Resample, align and number the samples with one scan and one checkpoint, so later steps never read raw data."""
    return align_cells(frame_cells(samples_df, bins))


def align_cells(cells_df: DataFrame) -> Frame:
    """Build a frame from cells with at most one ``reading`` and ``checksum`` per ``channel_id`` and ``ts``.

    The checkpoint is range-partitioned by time, so a row's global position is its index within its partition plus
    the row counts of all preceding partitions.
    """
    checksum = bit_xor(xxhash64("channel_id", "ts", "checksum")).alias("checksum")
    row_id = col("serial")
    grouped_df = materialize(
        cells_df.repartitionByRange(asc_nulls_last("ts"))
        .groupBy("ts")
        .agg(_readings_map_agg(), checksum)
        .sortWithinPartitions(asc_nulls_last("ts"))
        .withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright(row_id, _ROW_BITS).cast("int")
    partition_stats, channel_ids = run_in_parallel(
        cells_df.sparkSession,
        grouped_df.groupBy(partition_id).agg(count("ts"), bit_xor("checksum")).collect,
        lambda: list_channels(
            grouped_df.select(explode(map_keys("readings")).alias("channel_id"))
        ),
    )
    sizes = {partition: size for partition, size, _ in partition_stats}
    offsets = list(
        itertools.accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    numbered_df = grouped_df.filter(col("ts").isNotNull()).select(
        "ts",
        "readings",
        (
            array_literal(offsets, "bigint")[partition_id]
            + row_id.bitwiseAND(2**_ROW_BITS - 1)
        ).alias("row_pos"),
        lit(offsets[-1]).cast("bigint").alias("n_rows"),
    )
    rows = to_readings_array(numbered_df, array_literal(channel_ids, "bigint"))
    exploded_df = numbered_df.select(
        "row_pos", explode("readings").alias("channel_id", "reading")
    )
    observations_df = exploded_df.filter(col("reading").isNotNull())
    return Frame(
        rows,
        channel_ids,
        offsets[-1],
        reduce(xor, (row[2] for row in partition_stats), 0),
        observations_df,
    )


def select_channels(frame: Frame, channel_ids: tuple[int, ...]) -> Frame:
    """Return the frame with exactly the given channels, filling missing ones with nulls."""
    if channel_ids == frame.channel_ids:
        return frame
    channel_indices = {channel: i for i, channel in enumerate(frame.channel_ids)}
    readings = transform(
        array_literal(map(channel_indices.get, channel_ids), "int"),
        lambda i: get("readings", i),
    )
    return replace(
        frame, rows=frame.rows.withColumn("readings", readings), channel_ids=channel_ids
    )


def to_long_format(rows: DataFrame) -> DataFrame:
    """Explode ``readings`` into one row per element, with columns ``channel_no`` and ``reading``."""
    return rows.select("*", posexplode("readings").alias("channel_no", "reading")).drop(
        "readings"
    )


def to_wide_format(rows: DataFrame, channel_ids: Sequence[int]) -> DataFrame:
    """Replace ``readings`` with one ``channel_N`` column per channel."""
    columns = (
        f"readings[{i}] AS `{feature_name(channel)}`"
        for i, channel in enumerate(channel_ids)
    )
    return rows.selectExpr("*", *columns).drop("readings")


def align_exact(samples_df: DataFrame, channel_ids: Sequence[int]) -> DataFrame:
    """Outer-join raw channels on ``ts`` into ``channel_N`` columns. Duplicate timestamps fan out, as in any join.

    Uses one scan and one aggregation for any number of channels. Identical samples are deduplicated into one row
    with a count and expanded again at the end, in chunks distributed across tasks. To handle skew, a timestamp
    with many distinct readings has its Cartesian product split into tiles that run in different tasks.
    """
    names = [feature_name(channel) for channel in channel_ids]
    channel_index = (
        array_position(array_literal(channel_ids, "bigint"), col("channel_id")) - 1
    ).cast("int")
    cleaned_df = clean_samples(filter_channels(samples_df, channel_ids))
    distinct_df = materialize(
        cleaned_df.groupBy("ts", channel_index.alias("place"), "reading").count()
    )
    reading_with_count = struct("reading", "count")
    aggs = (
        collect_list(when(col("place") == i, reading_with_count)).alias(name)
        for i, name in enumerate(names)
    )
    # An empty hash bucket does not mean the channel has no samples, so its tiles must produce no rows.
    is_complete = (
        F.size(array_except(first("crowded"), collect_set("place"))) == 0
    ).alias("complete")
    tiles_df = (
        spread(_in_tiles(distinct_df, len(names)), "ts", "tile")
        .groupBy("ts", "tile")
        .agg(*aggs, is_complete)
    )
    tiles_df = tiles_df.filter("complete")
    combinations_df = reduce(
        lambda df, name: df.withColumn(name, explode_outer(name)), names, tiles_df
    )
    n_copies = _product(
        array(*(coalesce(col(name)["count"], lit(1)) for name in names))
    )
    chunks_df = combinations_df.select(
        "ts",
        *(col(name)["reading"].alias(name) for name in names),
        explode(sequence(n_copies, lit(1), lit(-COPIES_PER_CHUNK))).alias("due"),
    )
    return (
        spread(chunks_df, *chunks_df.columns)
        .withColumn(
            "copy", explode(sequence(lit(1), least("due", lit(COPIES_PER_CHUNK))))
        )
        .select("ts", *names)
    )


def _in_tiles(distinct: DataFrame, n_channels: int) -> DataFrame:
    """Hash-bucket readings of skewed (``crowded``) channels per timestamp. Each ``tile`` has one bucket per channel."""
    bucket_size = max(2, int(COMBINATIONS_PER_TILE ** (1 / n_channels)))
    skewed_df = (
        distinct.groupBy("ts", "place")
        .agg(ceil(count("*") / bucket_size).alias("n_groups"))
        .filter(col("n_groups") > 1)
        .groupBy("ts")
        .agg(collect_list(struct("place", "n_groups")).alias("axes"))
    )

    def count_tiles(predicate: Callable[[Column], Column]) -> Column:
        return coalesce(
            _product(
                F.filter("axes", lambda axis: predicate(axis["place"]))["n_groups"]
            ),
            lit(1),
        )

    # A tile ID is a mixed-radix number with one digit per channel. A reading's bucket sets its channel's digit,
    # and the reading is replicated across all values of the other digits.
    channel_index, stride, n_buckets, other_digits = map(
        col, ("place", "below", "own", "others")
    )
    bucket = pmod(xxhash64("reading"), n_buckets)
    return (
        distinct.join(broadcast_if_small(skewed_df), "ts", "left")
        .withColumns(
            {
                "below": count_tiles(lambda i: i < channel_index),
                "own": count_tiles(lambda i: i == channel_index),
            }
        )
        .withColumn(
            "others",
            explode(sequence(lit(0), count_tiles(lambda i: i != channel_index) - 1)),
        )
        .withColumn(
            "tile",
            (floor_div(other_digits, stride) * n_buckets + bucket) * stride
            + other_digits % stride,
        )
        .select(
            *distinct.columns, "tile", coalesce("axes.place", array()).alias("crowded")
        )
    )


def _product(numbers: Column) -> Column:
    return aggregate(numbers, lit(1).cast("bigint"), lambda acc, x: acc * x)
