"""Queries that build sliding-window datasets for models, along with their labels, batches and statistics.

The standard dataset has one-minute rows, a 70/15/15 chronological split and 60-row windows with a stride of 30.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    flatten,
    lit,
    pmod,
    stack,
)

from telegrid.functions.arrays import array_mean
from telegrid.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    duration,
    from_micros,
    time_literal,
    to_micros,
)
from telegrid.jobs.dataset import (
    DatasetSpec,
    MemoryCache,
    WindowCache,
    build_mission_dataset,
)
from telegrid.jobs.feed import TrainingFeed
from telegrid.jobs.frames import (
    build_normalized_dataset,
    fit_sampled_scaling,
    build_split_frame,
    fit_training_scaling,
)
from telegrid.jobs.ingest import ingest_deliveries
from telegrid.jobs.refresh import RefreshableCache
from telegrid.models.descent import EPOCHS
from telegrid.operators.align import build_frame
from telegrid.operators.labels import mark_anomalies, resolve_classes
from telegrid.operators.scaling import split_drift
from telegrid.operators.timeline import (
    SPLITS,
    number_timeline,
    occupied_bins,
    split_timeline,
    with_splits,
)
from telegrid.operators.windows import (
    WINDOW_KEYS,
    WindowShape,
    channel_first,
    class_balance,
    most_frequent,
    count_by_shape,
    build_forecast_pairs,
    aggregate_windows,
    sample_training_batches,
    majority_label,
    stacked_readings,
    with_batches,
)
from telegrid.plans.standard import (
    CANDIDATE_WIDTHS,
    MINUTE_COLUMN_RENAMES,
    ROUTINE_START,
)
from telegrid.sources import files
from telegrid.sources.deliveries import DeliveryFolders
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize, new_run_path, create_local_df

CANDIDATE_SHAPES = (
    WindowShape(60, 30),
    WindowShape(60, 60),
    WindowShape(45, 20),
    WindowShape(30, 45),
)

# Number of shuffled training batches used for the sampled estimates.
NORM_STATS_BATCHES = 80
CLASS_WEIGHT_BATCHES = 200

# The initial load of the refreshable cache holds samples received before this date and at most this many days late.
FIRST_CACHED_BEFORE = "2024-01-01"
FIRST_CACHED_WITHIN_DAYS = 60


def _build_dataset_cache(
    spark: SparkSession, data_dir: str, spec: DatasetSpec
) -> WindowCache:
    return build_mission_dataset(
        spark, Tables(spark, data_dir), spec, new_run_path(spark, "dataset")
    )


def build_window_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and cache windows of all channels over the full mission, with binary labels."""
    return (
        _build_dataset_cache(spark, data_dir, DatasetSpec(full_span=True))
        .windows()
        .withColumnsRenamed(MINUTE_COLUMN_RENAMES)
    )


def build_class_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and cache windows over the time range of the labels, labelled by anomaly class."""
    return (
        _build_dataset_cache(spark, data_dir, DatasetSpec(label_mode="class"))
        .windows()
        .select(*WINDOW_KEYS, "x", "label")
    )


def build_selected_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and cache windows of selected channels from the routine phase to the last label, labelled by subclass."""
    spec = DatasetSpec(
        channel_ids=[*range(12, 47), 76, 99], start=ROUTINE_START, label_mode="subclass"
    )
    return (
        _build_dataset_cache(spark, data_dir, spec)
        .windows()
        .select(*WINDOW_KEYS, "x", "label")
    )


def build_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and cache windows over the exact sample timestamps of all channels, without resampling."""
    return _build_dataset_cache(
        spark, data_dir, DatasetSpec(full_span=True, rule=None)
    ).windows()


def build_dataset_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries into a store, then build z-scored, channel-first windows from it."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_path(spark, "store-dataset")
    deliveries = DeliveryFolders.restore(
        f"{run_dir}/deliveries", tables.archives, tables.side_files
    )
    spec = DatasetSpec(full_span=True, z_scored=True, channel_first=True)
    cache = build_mission_dataset(
        spark,
        ingest_deliveries(deliveries, f"{run_dir}/store"),
        spec,
        f"{run_dir}/dataset",
    )
    return cache.windows().drop("last_ts").withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def dataset_cache_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard dataset's resumable cache and summarize its contents per split."""
    return _build_dataset_cache(spark, data_dir, DatasetSpec(full_span=True)).summary()


def refresh_window_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache an initial load of the standard dataset, then refresh it with new and late-arriving samples.

    Return the refreshed windows with their change status relative to the initial load.
    """
    tables = Tables(spark, data_dir)
    cache = RefreshableCache(spark, new_run_path(spark, "refreshed-dataset"))
    received = col("received_at")
    deadline = col("ts") + duration(FIRST_CACHED_WITHIN_DAYS * DAY)
    in_initial_load = coalesce(
        (received < time_literal(FIRST_CACHED_BEFORE)) & (received <= deadline),
        lit(False),
    )
    cache.create(tables.samples.filter(in_initial_load), tables.labels)
    cache.refresh(tables.samples.filter(~in_initial_load), "new and late samples")
    return cache.compared_with(1).withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def epoch_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-epoch training feed and return each z-scored window's position, batch, weight and mean per epoch."""
    tables = Tables(spark, data_dir)
    spec = DatasetSpec(full_span=True, z_scored=True)
    with MemoryCache(tables.samples, tables.labels, None, spec) as dataset:
        feed = TrainingFeed(dataset, new_run_path(spark, "training-feed"))
        feed.deliver(range(1, EPOCHS + 1))
    epoch_windows = feed.delivered().withColumn(
        "feature_mean", array_mean(col("features"))
    )
    return epoch_windows.select(
        "epoch_no",
        "window_id",
        "order_no",
        "batch_id",
        "label",
        "weight",
        "feature_mean",
    )


def window_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's time range, anomalous row count and majority label, without aligning any readings."""
    tables = Tables(spark, data_dir)
    n_anomalous = F.sum("is_anomaly").cast("int").alias("n_anomalous")
    timeline = mark_anomalies(split_timeline(tables.samples), tables.labels)
    return aggregate_windows(
        timeline, n_anomalous, majority_label()
    ).withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous windows per split and compute balanced class weights."""
    return class_balance(window_binary_labels(spark, data_dir))


def sampled_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class counts and weights from the first shuffled training batches, one row per label."""
    sampled_windows = sample_training_batches(
        materialize(window_binary_labels(spark, data_dir)), CLASS_WEIGHT_BATCHES
    )
    per_label = stack(
        lit(2),
        lit(0),
        "n_normal",
        "weight_normal",
        lit(1),
        "n_anomalous",
        "weight_anomalous",
    )
    return (
        class_balance(sampled_windows)
        .filter(col("split") == "train")
        .select("*", per_label.alias("label", "n_windows", "weight"))
        .select(
            "label",
            (col("n_normal") + col("n_anomalous")).alias("n_drawn"),
            "n_windows",
            "weight",
        )
    )


def class_split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows per anomaly class and split, to identify classes missing from the training split."""
    tables = Tables(spark, data_dir)
    timeline = split_timeline(tables.samples)
    anomalous = timeline.join(
        resolve_classes(timeline, tables.labels, tables.catalogue), "ts"
    )
    windows = aggregate_windows(
        anomalous, most_frequent(col("class_name")).alias("class_name")
    )
    return windows.groupBy("class_name").agg(
        *(count_if(col("split") == s).alias(f"n_{s}") for s in SPLITS)
    )


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window a deterministic position and batch, shuffling only the training windows."""
    batched = with_batches(
        aggregate_windows(split_timeline(Tables(spark, data_dir).samples))
    )
    return batched.select(
        *WINDOW_KEYS, "first_ts", "order_no", "batch_id"
    ).withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def window_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dataset size and class balance for every candidate bin width and window shape in a single scan."""
    tables = Tables(spark, data_dir)
    min_width = min(CANDIDATE_WIDTHS)
    micros = to_micros(col("ts"))
    bins = (
        occupied_bins(tables.samples, min_width)
        .withColumn("bin_seconds", explode(lit(list(CANDIDATE_WIDTHS))))
        .withColumn(
            "ts",
            from_micros(
                micros
                - pmod(micros, col("bin_seconds").cast("bigint") * MICROS_PER_SECOND)
            ),
        )
        .distinct()
    )
    timelines = materialize(with_splits(number_timeline(bins, ["bin_seconds"])))
    counts = count_by_shape(
        mark_anomalies(timelines, tables.labels, min_width),
        CANDIDATE_SHAPES,
        ["bin_seconds"],
    )
    combinations = product(CANDIDATE_WIDTHS, CANDIDATE_SHAPES, SPLITS)
    settings = create_local_df(
        spark,
        [
            (width, shape.rows, shape.stride, split)
            for width, shape, split in combinations
        ],
        "bin_seconds int, window_rows int, stride int, split string",
    )
    return settings.join(counts, settings.columns, "left").fillna(0)


def channel_first_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled windows transposed to ``x[channel][row]``."""
    tables = Tables(spark, data_dir)
    rows = build_split_frame(tables.samples, tables.labels).rows
    return channel_first(
        aggregate_windows(rows, stacked_readings(), majority_label())
    ).select(*WINDOW_KEYS, "x", "label")


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecasting training pairs: 60 input rows of all channels, with the next 30 rows as the target."""
    pairs = build_forecast_pairs(
        build_split_frame(Tables(spark, data_dir).samples).rows
    )
    return pairs.select(*WINDOW_KEYS, "target_ts", "x", "y").withColumnsRenamed(
        MINUTE_COLUMN_RENAMES
    )


def norm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's mean and standard deviation over all training windows and save them for inference."""
    scaling = fit_training_scaling(build_frame(Tables(spark, data_dir).samples))
    return files.write_table(scaling.to_table(spark), new_run_path(spark, "norm-stats"))


def sampled_norm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's mean and standard deviation from the first shuffled training batches."""
    scaling, n_windows = fit_sampled_scaling(
        build_frame(Tables(spark, data_dir).samples), NORM_STATS_BATCHES
    )
    stats = scaling.known_only().to_table(spark)
    return stats.select(
        "channel_id", lit(n_windows).cast("bigint").alias("n_windows"), "mean", "std"
    )


def normalized_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window as a row-major feature vector, z-scored with the training statistics."""
    tables = Tables(spark, data_dir)
    windows, _ = build_normalized_dataset(tables.samples, tables.labels)
    return windows.select(*WINDOW_KEYS, flatten("x").alias("features"), "label")


def split_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift from the training statistics as the z-score mean and standard deviation per split and channel."""
    return split_drift(build_split_frame(Tables(spark, data_dir).samples).materialize())
