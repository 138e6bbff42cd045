"""Queries that upsert new and late-arriving data into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from telegrid.jobs.updates import (
    Catalogue,
    MinuteMeans,
    SampleStore,
    WindowLabels,
    is_late,
)
from telegrid.operators.labels import mark_anomalies
from telegrid.operators.timeline import split_timeline
from telegrid.operators.windows import aggregate_windows, majority_label
from telegrid.sources.archives import archive_samples, open_archives
from telegrid.sources.side_tables import (
    LABEL_COLUMNS,
    LABEL_FILE,
    label_records,
    open_side_files,
)
from telegrid.sources.sorted_store import SortedStore
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize, new_run_path


def catalogue_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered catalogue files into the anomaly catalogue, keeping one current entry per anomaly."""
    tables = Tables(spark, data_dir)
    catalogue = Catalogue(spark, new_run_path(spark, "catalogue"))
    catalogue.create(tables.catalogue)
    catalogue.apply(tables.side_files, "deliveries")
    return catalogue.read()


def delivery_sample_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered archives into the sample store, keeping one current reading per channel and timestamp."""
    tables = Tables(spark, data_dir)
    store = SampleStore(spark, new_run_path(spark, "sample-store"))
    store.create(tables.samples)
    store.apply(archive_samples(open_archives(tables.archives)), "deliveries")
    return store.read()


def compact_sample_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all telemetry into a store sorted by timestamp within each channel, and return its daily index."""
    store = SortedStore(spark, new_run_path(spark, "sorted-store"))
    store.compact(Tables(spark, data_dir).samples)
    return store.index().drop("first_shard", "last_shard")


def late_sample_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute means of on-time samples, upsert the late samples, and return each mean with its outcome."""
    samples = Tables(spark, data_dir).samples
    means = MinuteMeans(spark, new_run_path(spark, "minute-means"))
    means.add(samples.filter(~is_late()), "timely")
    means.add(samples.filter(is_late()), "late")
    n_late = col("n_late")
    outcome = (
        when(n_late == 0, "kept")
        .when(n_late == col("n_readings"), "inserted")
        .otherwise("updated")
    )
    return means.read().select(
        "channel_id",
        col("ts").alias("minute_start"),
        "n_readings",
        col("reading").alias("mean_reading"),
        outcome.alias("outcome"),
    )


def relabel_cached_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's stored label before and after applying the delivered label files."""
    tables = Tables(spark, data_dir)
    label_store = WindowLabels(spark, new_run_path(spark, "window-labels"))
    timeline = split_timeline(tables.samples)
    delivered_labels = label_records(
        open_side_files(tables.side_files, LABEL_FILE, LABEL_COLUMNS)
    )
    existing_intervals = tables.labels.select("start_time", "end_time")
    all_intervals = existing_intervals.union(
        materialize(delivered_labels.select(existing_intervals.columns))
    )
    label_store.create(
        aggregate_windows(
            mark_anomalies(timeline, existing_intervals), majority_label()
        )
    )
    label_store.apply(
        aggregate_windows(mark_anomalies(timeline, all_intervals), majority_label()),
        "deliveries",
    )
    labels = label_store.read().withColumnsRenamed(
        {"first_label": "old_label", "label": "new_label"}
    )
    return labels.withColumn("changed", col("old_label") != col("new_label"))
