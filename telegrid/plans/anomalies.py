"""Queries that analyze the anomaly labels and apply them to the telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, stddev_pop, when

from telegrid.functions.values import MIN_STD, clip_lower
from telegrid.operators.coverage import count_points, flag_covered
from telegrid.operators.incidents import group_overlapping_anomalies
from telegrid.operators.intervals import with_episodes
from telegrid.operators.labels import (
    mark_anomalies,
    mark_classes,
    with_channel_id,
    build_vocabulary,
    resolve_classes,
    with_classes,
)
from telegrid.operators.samples import BY_CHANNEL, is_usable, clean_samples
from telegrid.operators.timeline import occupied_bins
from telegrid.plans.standard import minute_start
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize


def labels_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the class and subclass of every catalogue entry for its anomaly."""
    tables = Tables(spark, data_dir)
    return with_classes(tables.labels, tables.catalogue).select(
        "label_seq",
        "type_seq",
        "anomaly_id",
        "channel_name",
        "start_time",
        "end_time",
        "class_name",
        "subclass_name",
    )


def class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an index to each class and subclass name used by the labels."""
    tables = Tables(spark, data_dir)
    return build_vocabulary(tables.labels, tables.catalogue)


def timeline_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each timeline minute with 1 if its start falls within a labelled interval on any channel."""
    tables = Tables(spark, data_dir)
    labelled = mark_anomalies(materialize(occupied_bins(tables.samples)), tables.labels)
    return labelled.select(minute_start(), "is_anomaly")


def timeline_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timeline minute's class and subclass index. If labels overlap, use the first in file order."""
    tables = Tables(spark, data_dir)
    timeline = materialize(occupied_bins(tables.samples))
    resolved_classes = resolve_classes(timeline, tables.labels, tables.catalogue)
    labelled = mark_classes(
        timeline,
        resolved_classes,
        materialize(build_vocabulary(tables.labels, tables.catalogue)),
    )
    return labelled.select(minute_start(), "label_seq", "class_idx", "subclass_idx")


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timeline minutes and same-channel samples covered by each label.

    A label that covers no timeline minute is invisible to models.
    """
    tables = Tables(spark, data_dir)
    start = col("start_time")
    end = col("end_time")
    minute_counts = count_points(
        materialize(occupied_bins(tables.samples)),
        tables.labels,
        "label_seq",
        "n_minutes",
    )
    sample_counts = count_points(
        tables.samples,
        with_channel_id(tables.labels),
        "label_seq",
        "n_own_samples",
        BY_CHANNEL,
    )
    status = (
        when(start.isNull() | end.isNull(), "no_bounds")
        .when(end < start, "reversed")
        .when(col("n_minutes") == 0, "invisible")
        .otherwise("visible")
    )
    return (
        tables.labels.join(minute_counts, "label_seq", "left")
        .join(sample_counts, "label_seq", "left")
        .fillna(0, ["n_minutes", "n_own_samples"])
        .select("label_seq", status.alias("status"), "n_minutes", "n_own_samples")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping label intervals into disjoint episodes and count the labels and anomalies in each."""
    labels = Tables(spark, data_dir).labels.select(
        "anomaly_id", "start_time", "end_time"
    )
    return (
        with_episodes(labels)
        .groupBy("episode_start")
        .agg(
            F.max("end_time").alias("episode_end"),
            count("*").alias("n_labels"),
            count_distinct("anomaly_id").alias("n_anomalies"),
        )
    )


def linked_anomaly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies that overlap on a channel, directly or transitively, to find incidents with multiple ids."""
    return group_overlapping_anomalies(Tables(spark, data_dir).labels)


def _flag_channel_anomalies(samples: DataFrame, labels: DataFrame) -> DataFrame:
    return flag_covered(
        samples.select("channel_id", "ts", "reading"),
        with_channel_id(labels),
        "in_anomaly",
        BY_CHANNEL,
    )


def sample_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw sample, flagged if it falls within a labelled interval on the same channel."""
    tables = Tables(spark, data_dir)
    return _flag_channel_anomalies(clean_samples(tables.samples), tables.labels)


def channel_anomaly_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each channel's readings inside and outside its labelled anomalies."""
    tables = Tables(spark, data_dir)
    return (
        _flag_channel_anomalies(tables.samples.filter(is_usable()), tables.labels)
        .groupBy("channel_id", "in_anomaly")
        .agg(
            count("*").alias("n_readings"),
            avg("reading").alias("mean_reading"),
            clip_lower(stddev_pop("reading"), MIN_STD).alias("std_reading"),
            F.min("reading").alias("low_reading"),
            F.max("reading").alias("high_reading"),
        )
    )
