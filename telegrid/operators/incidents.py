"""Incident-level analysis: anomaly grouping, alarm reports and detection recall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)

from telegrid.functions.times import HOUR, tumbling_window_start, duration, microsecond
from telegrid.operators.components import connected_components
from telegrid.operators.intervals import (
    join_points,
    merge_intervals,
    filter_valid_intervals,
    with_episodes,
)
from telegrid.operators.labels import (
    deduplicate_catalogue,
    mark_anomalies,
    filter_valid_scores,
    with_classes,
)
from telegrid.operators.metrics import ALARM_THRESHOLD
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.windows import explode_windows
from telegrid.workspace import broadcast_if_small, materialize

_MASK_BITS = 64
_WINDOWS_PER_SLICE = 10_000


def group_overlapping_anomalies(labels: DataFrame) -> DataFrame:
    """Return each anomaly's ``group_id`` and ``group_size``, grouping anomalies that overlap on a channel.

    All anomalies in a channel's episode are connected, so each needs only one edge, to the episode's minimum
    ``anomaly_id``, rather than an edge to every label it overlaps.
    """
    labels_with_id = labels.filter(col("anomaly_id").isNotNull()).select(
        "anomaly_id", "channel_name", "start_time", "end_time"
    )
    episode_keys = ["channel_name", "episode_start"]
    members = materialize(
        with_episodes(
            labels_with_id.filter(col("channel_name").isNotNull()), ["channel_name"]
        ).select(*episode_keys, "anomaly_id")
    )
    min_ids = broadcast_if_small(
        members.groupBy(episode_keys).agg(F.min("anomaly_id").alias("other"))
    )
    edges = members.join(min_ids, episode_keys).select(
        col("anomaly_id").alias("node"), "other"
    )
    components = materialize(
        connected_components(
            labels_with_id.select(col("anomaly_id").alias("node")).distinct(), edges
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    grouped = components.join(broadcast_if_small(groups), "component")
    return grouped.select(col("node").alias("anomaly_id"), "group_id", "group_size")


def alarm_report(
    scores: DataFrame, timeline: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per run of consecutive anomalous windows, with its time range, peak score and matching labels.

    ``scores`` must contain every window of the unsplit minute ``timeline``. Windows belong to the same alarm if
    they are preceded by the same number of normal windows (gaps and islands). Each anomaly's label intervals
    are merged before they are joined to the rows.
    """

    def with_running_sums(df: DataFrame, **sums: Column) -> DataFrame:
        slice_id = floor(col("window_id") / _WINDOWS_PER_SLICE)
        return with_running_aggregates(
            df, [], ["window_id"], slice_id, sums=sums, bounded=True
        )

    is_normal = col("score") <= ALARM_THRESHOLD
    alarm_windows = materialize(
        with_running_sums(materialize(scores), alarm=is_normal.cast("int")).filter(
            ~is_normal
        )
    )
    alarm_rows = materialize(
        explode_windows(timeline)
        .join(alarm_windows, "window_id")
        .select("alarm", "ts")
        .distinct()
    )
    alarm_stats = alarm_windows.groupBy("alarm").agg(
        F.min("window_id").alias("window_id"),
        count("*").alias("n_windows"),
        F.max("score").alias("peak_score"),
    )
    time_ranges = (
        mark_anomalies(alarm_rows, labels)
        .groupBy("alarm")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("is_anomaly").alias("n_labelled_rows"),
        )
    )
    anomalies = materialize(
        merge_intervals(labels.filter(col("anomaly_id").isNotNull()), ["anomaly_id"])
    )
    matched_ids = (
        join_points(alarm_rows, anomalies)
        .groupBy("alarm")
        .agg(sort_array(collect_set("anomaly_id")).alias("ids"))
    )
    return (
        with_running_sums(alarm_stats, alarm_no=lit(1))
        .join(time_ranges, "alarm")
        .join(matched_ids, "alarm", "left")
        .select(
            *(
                "alarm_no",
                "first_ts",
                "last_ts",
                "n_windows",
                "peak_score",
                "n_labelled_rows",
            ),
            (col("n_labelled_rows") == 0).alias("false_alarm"),
            coalesce("ids", array()).alias("anomaly_ids"),
        )
    )


def detection_recall(
    scores: DataFrame,
    labels: DataFrame,
    catalogue: DataFrame,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Compute recall per checkpoint and class over the anomalies that overlap a scored window.

    An anomaly is detected if any of those windows raised an alarm. Both sides are pre-aggregated before the
    range join: each window's epochs are packed into bitmasks, and an anomaly's labels that start in the same
    window-length bucket are merged, since they overlap one contiguous run of windows.
    """
    epoch = col("epoch_no")
    epoch_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch, lit(_MASK_BITS))
    )
    mask_aggs = [bit_or("seen").alias("seen"), bit_or("caught").alias("caught")]
    windows = (
        filter_valid_scores(scores)
        .withColumns(
            {
                "seen": epoch_bit,
                "caught": when(col("score") > ALARM_THRESHOLD, epoch_bit).otherwise(0),
            }
        )
        .withColumn("first_epoch", epoch - pmod(epoch, lit(_MASK_BITS)))
        .groupBy("run_id", "first_epoch", col("window_start").alias("ts"))
        .agg(*mask_aggs)
    )
    min_window_start = F.min("start_time") - duration(window_seconds) + microsecond()
    window_start_ranges = (
        filter_valid_intervals(labels)
        .filter(col("anomaly_id").isNotNull())
        .groupBy(
            "anomaly_id",
            tumbling_window_start("start_time", window_seconds).alias("stretch"),
        )
        .agg(min_window_start.alias("start_time"), F.max("end_time").alias("end_time"))
    )
    anomalies = (
        join_points(windows, window_start_ranges)
        .groupBy("run_id", "first_epoch", "anomaly_id")
        .agg(*mask_aggs)
    )
    return (
        with_classes(anomalies, deduplicate_catalogue(catalogue))
        .withColumn("bit", explode(sequence(lit(0), lit(_MASK_BITS - 1))))
        .filter(getbit("seen", "bit") == 1)
        .groupBy(
            "run_id", (col("first_epoch") + col("bit")).alias("epoch_no"), "class_name"
        )
        .agg(
            count("*").alias("n_seen"), F.sum(getbit("caught", "bit")).alias("n_caught")
        )
        .withColumn("recall", col("n_caught") / col("n_seen"))
    )
