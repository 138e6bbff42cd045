"""Filtering and downsampling of samples: rows of ``channel_id``, ``ts`` and ``reading``."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, greatest, lit, row_number

from telegrid.functions.times import (
    HOUR,
    tumbling_window_start,
    floor_div,
    from_micros,
    time_literal,
    to_micros,
)
from telegrid.functions.values import finite_or_null, is_finite
from telegrid.operators.ordered import with_running_aggregates
from telegrid.workspace import create_local_df

BY_CHANNEL = ("channel_id",)

# A window stores all channels in one row, which limits how many can be aligned at once.
CHANNEL_LIMIT_SETTING = "spark.telegrid.maxAlignedChannels"
DEFAULT_CHANNEL_LIMIT = 100_000


def is_usable() -> Column:
    """Return a predicate matching samples with a non-null timestamp and a finite reading."""
    return col("ts").isNotNull() & is_finite(col("reading"))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a null timestamp, and replace NaN and infinite readings with null."""
    return samples.filter(col("ts").isNotNull()).withColumn(
        "reading", finite_or_null(col("reading"))
    )


def filter_channels(samples: DataFrame, channel_ids: Sequence[int] | None) -> DataFrame:
    """Filter samples to ``channel_ids``, or return all samples if it is None."""
    return (
        samples
        if channel_ids is None
        else samples.filter(col("channel_id").isin(list(channel_ids)))
    )


def stored_time() -> Column:
    """Return the ``ts`` column for a table that stores it as the integer ``ts_micros``."""
    return from_micros(col("ts_micros")).alias("ts")


def filter_time_range(
    samples: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Return the samples between ``start`` and ``end``, inclusive. A null bound matches no rows.

    If the table has ``ts_micros``, the filter is pushed down so that only matching row groups are read.
    """
    start_ts = time_literal(start)
    end_ts = time_literal(end)
    if "ts_micros" in samples.columns:
        return samples.filter(
            col("ts_micros").between(to_micros(start_ts), to_micros(end_ts))
        )
    return samples.filter(col("ts").between(start_ts, end_ts))


def filter_time_range_keep_channels(
    samples: DataFrame, start: datetime | str | None, end: datetime | str | None
) -> DataFrame:
    """Apply ``filter_time_range``, adding a null-timestamp placeholder row per channel so that none is dropped.

    The placeholders only require a scan of ``channel_id``.
    """
    return filter_time_range(samples, start, end).unionByName(
        samples.select("channel_id").distinct(), allowMissingColumns=True
    )


def with_missing_channels(
    samples: DataFrame, channel_ids: Collection[int]
) -> DataFrame:
    """Add an id-only placeholder row for each of ``channel_ids`` that has no samples. Reads ``samples`` twice."""
    requested_channels = create_local_df(
        samples.sparkSession, zip(set(channel_ids)), "channel_id bigint"
    )
    missing_channels = requested_channels.join(
        samples.select("channel_id").distinct(), "channel_id", "left_anti"
    )
    return samples.unionByName(missing_channels, allowMissingColumns=True)


def list_channels(samples: DataFrame) -> tuple[int, ...]:
    """Return the distinct channel ids in ascending order, which is the column order of every wide result.

    Raises ValueError if there are more ids than the session's ``CHANNEL_LIMIT_SETTING`` allows.
    """
    limit = int(
        samples.sparkSession.conf.get(CHANNEL_LIMIT_SETTING, str(DEFAULT_CHANNEL_LIMIT))
    )
    channel_rows = (
        samples.select("channel_id")
        .distinct()
        .orderBy("channel_id")
        .limit(limit + 1)
        .collect()
    )
    if len(channel_rows) > limit:
        raise ValueError(
            f"There are more than {limit} channels; choose some or raise {CHANNEL_LIMIT_SETTING}."
        )
    return tuple(row.channel_id for row in channel_rows)


def decimate(
    samples: DataFrame,
    step: Column | int,
    keys: Sequence[str] = BY_CHANNEL,
    *,
    resampled: bool = False,
) -> DataFrame:
    """Add ``sample_no`` per series, ordered by timestamp then reading, and keep every ``step``-th sample from the first."""
    numbered = with_running_aggregates(
        clean_samples(samples),
        keys,
        ["ts", col("reading").asc_nulls_last()],
        tumbling_window_start("ts", HOUR),
        sums={"sample_no": lit(1)},
        bounded=resampled,
    )
    return numbered.filter(col("sample_no") % greatest(lit(step), lit(1)) == 0)


def min_max_envelope(samples: DataFrame, n_buckets: int) -> DataFrame:
    """Return each channel's min and max reading in ``n_buckets`` equal-width buckets over the overall time range.

    With one bucket per chart column, this plots the same as the full data. Unlike decimation, it preserves spikes.
    """
    usable = samples.filter(is_usable())
    start_micros, end_micros = (
        usable.agg(to_micros(F.min("ts")), to_micros(F.max("ts"))).fillna(0).first()
    )
    bucket_width = (end_micros - start_micros) // n_buckets + 1
    return (
        usable.withColumn(
            "column_no", floor_div(to_micros(col("ts")) - start_micros, bucket_width)
        )
        .groupBy("channel_id", "column_no")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("reading").alias("low_reading"),
            F.max("reading").alias("high_reading"),
            count("*").alias("n_readings"),
        )
    )


def get_earliest_samples(samples: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` samples per channel, numbered by ``row_no``. Each task shuffles only its local top N."""
    channel_window = Window.partitionBy("channel_id").orderBy(
        asc_nulls_last("ts"), asc_nulls_last("reading")
    )
    return (
        samples.withColumn("reading", finite_or_null(col("reading")))
        .select(
            "channel_id",
            row_number().over(channel_window).alias("row_no"),
            "ts",
            "reading",
        )
        .filter(col("row_no") <= limit)
    )
