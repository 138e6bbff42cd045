"""Chart-ready extracts of the telemetry."""

from pyspark.sql import DataFrame, SparkSession

from telegrid.jobs.extracts import (
    write_chart_extract,
    overlapping_labels,
    serve_requests,
)
from telegrid.operators.samples import decimate, min_max_envelope
from telegrid.plans.standard import ROUTINE_END, ROUTINE_START
from telegrid.sources.tables import Tables
from telegrid.workspace import new_run_path

CHART_COLUMNS = 1920


def plot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every third one-minute mean of channels 12, 13 and 16 in the routine phase, with anomaly shading."""
    tables = Tables(spark, data_dir)
    output_dir = new_run_path(spark, "chart")
    chart = write_chart_extract(
        tables.samples,
        tables.labels,
        [12, 13, 16],
        ROUTINE_START,
        ROUTINE_END,
        output_dir,
        "1min",
        3,
    )
    return chart.table.withColumnRenamed("ts", "minute_start")


def decimate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each channel's full history to every tenth raw sample."""
    samples = Tables(spark, data_dir).samples.select("channel_id", "ts", "reading")
    return decimate(samples, 10).select("channel_id", "sample_no", "ts", "reading")


def channel_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's min and max raw reading per pixel column for a full-mission overview chart."""
    return min_max_envelope(Tables(spark, data_dir).samples, CHART_COLUMNS)


def requested_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of all chart requests, each with its own channels, range, resample rule and thinning step."""
    tables = Tables(spark, data_dir)
    return serve_requests(
        tables.samples, tables.requests, new_run_path(spark, "extracts")
    )


def requested_label_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels on each chart request's channels that overlap its time range."""
    tables = Tables(spark, data_dir)
    return overlapping_labels(tables.requests, tables.labels)
