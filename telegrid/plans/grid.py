"""Queries that resample, align and gap-fill all channels onto a common time grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, size, transform

from telegrid.functions.arrays import array_literal
from telegrid.functions.times import MINUTE
from telegrid.jobs.frames import export_feature_matrix
from telegrid.operators.align import (
    align_exact,
    build_frame,
    collect_readings_by_time,
    to_readings_array,
    to_long_format,
)
from telegrid.operators.fill import fill_hold, fill_linear, gap_summary
from telegrid.operators.resample import resample, resample_by_rules
from telegrid.operators.samples import filter_time_range, list_channels
from telegrid.operators.timeline import split_timeline, with_splits
from telegrid.plans.standard import ROUTINE_END, ROUTINE_START, minute_start
from telegrid.sources.tables import Tables
from telegrid.workspace import new_run_path


def resample_minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of finite readings per channel and minute."""
    means = resample(Tables(spark, data_dir).samples, MINUTE)
    return means.select(
        "channel_id", minute_start(), col("reading").alias("mean_reading"), "n_readings"
    )


def resample_day_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the routine phase to seven-minute means.

    Seven minutes does not divide a day evenly, so bin edges depend on each channel's first day.
    """
    means = resample(
        filter_time_range(Tables(spark, data_dir).samples, ROUTINE_START, ROUTINE_END),
        7 * MINUTE,
    )
    return means.select("channel_id", "ts", "reading", "n_readings").withColumnsRenamed(
        {"ts": "bin_start", "reading": "mean_reading"}
    )


def resample_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each channel to 500 ms, weekly (labelled by the ending Sunday) and monthly means in a single scan."""
    means = resample_by_rules(Tables(spark, data_dir).samples, ["500ms", "W", "MS"])
    return means.select(
        "resample_rule", "channel_id", "ts", "reading", "n_readings"
    ).withColumnsRenamed({"ts": "bin_label", "reading": "mean_reading"})


def timeline_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the minutes that have a reading and split them chronologically into train, val and test."""
    return split_timeline(Tables(spark, data_dir).samples).select(
        minute_start(), "row_pos", "split", "split_pos"
    )


def align_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the one-minute means of all channels into one array per minute, without filling gaps."""
    samples = Tables(spark, data_dir).samples
    minute_readings = collect_readings_by_time(resample(samples, MINUTE)).withColumn(
        "n_present", size("readings")
    )
    aligned = to_readings_array(
        minute_readings, array_literal(list_channels(samples), "bigint")
    )
    return aligned.select(minute_start(), "readings", "n_present")


def align_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align channels 12, 13 and 15 on their exact sample timestamps, one column per channel."""
    return align_exact(Tables(spark, data_dir).samples, [12, 13, 15])


def gap_fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each channel's missing timeline minutes by row position and flag the observed values."""
    frame = build_frame(Tables(spark, data_dir).samples)
    filled = to_long_format(
        fill_linear(frame.rows.withColumn("seen", transform("readings", isnotnull)))
    )
    observed = col("seen")[col("channel_no")].alias("observed")
    return filled.select(
        frame.channel_id(),
        minute_start(),
        col("reading").alias("filled_reading"),
        observed,
    )


def gap_fill_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each channel's missing timeline minutes and record the source minute of every value."""
    frame = build_frame(Tables(spark, data_dir).samples)
    source_minute = col("source_times")[col("channel_no")].alias("source_minute")
    filled = to_long_format(fill_hold(frame.rows))
    return filled.select(
        frame.channel_id(),
        minute_start(),
        col("reading").alias("filled_reading"),
        source_minute,
    )


def gap_fill_split_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps by elapsed time within each split, to avoid data leakage between splits."""
    frame = build_frame(Tables(spark, data_dir).samples)
    filled = to_long_format(
        fill_linear(with_splits(frame.rows), ["split"], by_time=True)
    )
    return filled.select(
        frame.channel_id(),
        minute_start(),
        "split",
        col("reading").alias("filled_reading"),
    )


def fill_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing value count, gap count and longest gap per split and channel."""
    frame = build_frame(Tables(spark, data_dir).samples)
    gaps = gap_summary(with_splits(frame.rows))
    return gaps.select(
        "split", frame.channel_id(), "n_rows", "n_missing", "n_gaps", "longest_gap"
    )


def feature_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled frame as a wide single-precision table and read its channel columns back as one array."""
    matrix = export_feature_matrix(
        Tables(spark, data_dir).samples, new_run_path(spark, "feature-matrix")
    )
    features = (
        array(matrix.drop("ts", "row_pos").columns)
        .cast("array<float>")
        .alias("features")
    )
    return matrix.select(minute_start(), "row_pos", features)
