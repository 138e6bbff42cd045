"""Resolve anomaly label classes and apply labels to timelines and logged scores."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    stack,
    struct,
    substring,
)

from telegrid.functions.channels import exact_channel_id
from telegrid.functions.times import MINUTE, Bins, duration
from telegrid.operators.coverage import flag_covered
from telegrid.operators.intervals import min_covering_rank, merge_intervals
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.timeline import tick_micros
from telegrid.workspace import broadcast_if_small, materialize, spread

UNKNOWN = "Unknown"
NORMAL = -1
CLASS_MODES = ("class", "subclass")


def label_span(labels: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the earliest start and latest end across all labels, the default time range of a dataset."""
    return tuple(labels.agg(F.min("start_time"), F.max("end_time")).first())


def with_channel_id(labels: DataFrame) -> DataFrame:
    """Add ``channel_id`` and drop labels whose ``channel_name`` is not an exact channel name."""
    parsed = labels.withColumn("channel_id", exact_channel_id(col("channel_name")))
    return parsed.filter(col("channel_id").isNotNull())


def deduplicate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Keep the first catalogue entry for each ``anomaly_id``."""
    first_entry = F.min(struct("type_seq", "class_name", "subclass_name")).alias(
        "entry"
    )
    return (
        catalogue.groupBy("anomaly_id").agg(first_entry).select("anomaly_id", "entry.*")
    )


def with_classes(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join labels to all catalogue entries on ``anomaly_id`` (null-safe). Missing names become ``Unknown``."""
    entries = catalogue.select(
        col("anomaly_id").alias("entry_id"), "type_seq", "class_name", "subclass_name"
    )
    joined = labels.join(entries, col("anomaly_id").eqNullSafe(col("entry_id")), "left")
    return joined.drop("entry_id").fillna(UNKNOWN, ["class_name", "subclass_name"])


def build_vocabulary(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Assign each distinct label ``name`` a ``name_idx`` in code point order, per ``label_mode``."""
    stacked_modes = stack(
        lit(2), lit("class"), "class_name", lit("subclass"), "subclass_name"
    )
    names = (
        with_classes(labels.select("anomaly_id").distinct(), catalogue)
        .select(stacked_modes.alias("label_mode", "name"))
        .distinct()
    )
    vocabulary = with_running_aggregates(
        names,
        ["label_mode"],
        ["name"],
        substring("name", 1, 1),
        sums={"name_idx": lit(1)},
    )
    return vocabulary.withColumn("name_idx", col("name_idx").cast("int"))


def mark_anomalies(
    timeline: DataFrame, labels: DataFrame, bins: Bins | None = MINUTE
) -> DataFrame:
    """Add ``is_anomaly``: 1 if a label on any channel covers the row's ``ts`` (the start of its bin), else 0."""
    if bins is None:
        # Without binning there is one timestamp per sample, and each would probe about a dozen segment tree levels.
        flagged = flag_covered(
            timeline, materialize(merge_intervals(labels)), "is_anomaly"
        )
        return flagged.withColumn("is_anomaly", col("is_anomaly").cast("int"))
    anomalous_times = min_covering_rank(
        timeline,
        labels.withColumn("is_anomaly", lit(1)),
        "is_anomaly",
        tick_micros(bins),
    )
    return timeline.join(anomalous_times, "ts", "left").fillna(0, ["is_anomaly"])


def resolve_classes(
    timeline: DataFrame,
    labels: DataFrame,
    catalogue: DataFrame,
    bins: Bins | None = MINUTE,
) -> DataFrame:
    """Return the first covering label in file order for each anomalous ``ts``, with its class and subclass names."""
    first_labels = min_covering_rank(timeline, labels, "label_seq", tick_micros(bins))
    labels_with_id = first_labels.join(
        labels.select("label_seq", "anomaly_id"), "label_seq"
    )
    return with_classes(labels_with_id, deduplicate_catalogue(catalogue)).select(
        "ts", "label_seq", "class_name", "subclass_name"
    )


def mark_classes(
    timeline: DataFrame,
    resolved_labels: DataFrame,
    vocabulary: DataFrame,
    modes: tuple[str, ...] = CLASS_MODES,
) -> DataFrame:
    """Add the resolved ``label_seq`` and a vocabulary index ``<mode>_idx`` per mode. Normal rows get index -1."""
    index_cols = [f"{mode}_idx" for mode in modes]
    for mode, index_col in zip(modes, index_cols, strict=True):
        mode_vocabulary = (
            vocabulary.filter(col("label_mode") == mode)
            .select("name", "name_idx")
            .toDF(f"{mode}_name", index_col)
        )
        resolved_labels = resolved_labels.join(mode_vocabulary, f"{mode}_name")
    return timeline.join(
        resolved_labels.select("ts", "label_seq", *index_cols), "ts", "left"
    ).fillna(NORMAL, index_cols)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``score`` is a probability in [0, 1]."""
    return scores.filter(col("score").between(0, 1))


def with_ground_truth(
    scores: DataFrame, labels: DataFrame, window_minutes: int = 60
) -> DataFrame:
    """Add ``positive`` to valid scores: true if labels cover at least half of the window's minutes.

    A window spans ``window_minutes`` from ``window_start``. Each distinct window is evaluated once,
    regardless of how many checkpoints scored it.
    """
    scores = filter_valid_scores(scores)
    start = col("window_start")
    timestamps = (
        spread(materialize(scores.select(start).distinct()), "window_start")
        .withColumn("minute", explode(sequence(lit(0), lit(window_minutes - 1))))
        .select(start, (start + duration(MINUTE) * col("minute")).alias("ts"))
    )
    ground_truth = (
        flag_covered(timestamps, labels, "covered")
        .groupBy(start)
        .agg((2 * count_if("covered") >= window_minutes).alias("positive"))
    )
    return scores.join(broadcast_if_small(ground_truth), "window_start")
