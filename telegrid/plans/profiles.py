"""Queries that profile the raw telemetry of all channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, shiftright

from telegrid.functions.times import MICROS_PER_SECOND, time_literal
from telegrid.operators.clipping import sigma_clip
from telegrid.operators.labels import label_span
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.profile import (
    approx_gap_quantiles,
    approx_grid_sizes,
    summarise_series,
    find_duplicate_timestamps,
    sample_gaps,
    sampling_rates,
)
from telegrid.operators.samples import get_earliest_samples
from telegrid.plans.standard import CANDIDATE_WIDTHS
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, time range and feature index of every channel that has samples or metadata."""
    tables = Tables(spark, data_dir)
    channel_stats = with_running_aggregates(
        materialize(summarise_series(tables.samples)),
        [],
        ["channel_id"],
        shiftright("channel_id", 16),
        sums={"feature_index": lit(1)},
        bounded=True,
    )
    listed_channels = tables.channels.select("channel_id", lit(True).alias("listed"))
    count_columns = ["n_rows", "n_null_times", "n_bad_readings"]
    return (
        channel_stats.join(listed_channels, "channel_id", "full")
        .fillna({"listed": False} | dict.fromkeys(count_columns, 0))
        .select(
            "channel_id",
            "listed",
            col("feature_index").cast("int"),
            *count_columns,
            "first_ts",
            "last_ts"
        )
    )


def channel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest samples of each channel."""
    return get_earliest_samples(Tables(spark, data_dir).samples)


def sample_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds between consecutive samples of each channel."""
    gaps = sample_gaps(Tables(spark, data_dir).samples)
    return gaps.withColumn("gap_seconds", col("gap_micros") / MICROS_PER_SECOND).drop(
        "gap_micros"
    )


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's sampling frequency from its sample gaps, excluding the longest 1%."""
    return sampling_rates(Tables(spark, data_dir).samples).select(
        "channel_id", "n_rows", "q99_seconds", "sampling_hz"
    )


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 99th percentile of each channel's sample gaps."""
    return approx_gap_quantiles(Tables(spark, data_dir).samples)


def approx_timeline_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of how many timeline rows and observed cells each candidate resample rule would give."""
    return approx_grid_sizes(Tables(spark, data_dir).samples, CANDIDATE_WIDTHS)


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps, which cause join fan-out when channels are aligned without resampling."""
    return find_duplicate_timestamps(Tables(spark, data_dir).samples)


def label_span_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's samples inside, before and after the default time range (the span of the labels)."""
    tables, ts = Tables(spark, data_dir), col("ts")
    start, end = map(time_literal, label_span(tables.labels))
    return tables.samples.groupBy("channel_id").agg(
        start.alias("range_start"),
        end.alias("range_end"),
        count_if(ts.between(start, end)).alias("n_inside"),
        count_if(ts < start).alias("n_before"),
        count_if(ts > end).alias("n_after"),
    )


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's mean and standard deviation after iterating 3-sigma clipping to convergence."""
    return sigma_clip(Tables(spark, data_dir).samples)
