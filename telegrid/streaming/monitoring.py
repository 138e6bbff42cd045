"""Streaming monitoring jobs: channel status, threshold alarms and labeling of known anomalies."""

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from telegrid.functions.times import (
    MINUTE,
    tumbling_window_start,
    duration,
    period_number,
)
from telegrid.functions.values import is_finite, z_score
from telegrid.jobs.updates import PERIOD_DAYS
from telegrid.operators.coverage import MinRankIntervalLookup
from telegrid.operators.intervals import with_episodes
from telegrid.operators.labels import deduplicate_catalogue, with_classes
from telegrid.operators.samples import BY_CHANNEL, is_usable, clean_samples
from telegrid.sources.store import KeyedTable, PartTable
from telegrid.streaming.base import StreamJob
from telegrid.workspace import broadcast_if_small, materialize


class ChannelStatus(StreamJob):
    """Maintain one row per channel with running counts and the latest reading by sample timestamp."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "channel_id bigint, n_samples bigint, n_usable bigint,"
            " newest struct<ts: timestamp_ntz, received_at: timestamp_ntz, reading: double>"
        )
        self.status = KeyedTable(spark, f"{folder}/status", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def merge_status(df: DataFrame) -> DataFrame:
            counts = (F.sum(name).alias(name) for name in ("n_samples", "n_usable"))
            return df.groupBy("channel_id").agg(
                *counts, F.max("newest").alias("newest")
            )

        # max() over a struct requires a sort, so first filter to the samples at each channel's latest timestamp.
        usable_ts = when(is_usable(), col("ts"))
        channel = col("channel_id")
        counts = count("*").alias("n_samples"), count(usable_ts).alias("n_usable")
        totals = materialize(
            batch.groupBy(channel).agg(*counts, F.max(usable_ts).alias("last_ts"))
        )
        latest_times = broadcast_if_small(totals.select(channel.alias("of"), "last_ts"))
        latest_samples = (
            batch.join(
                latest_times,
                channel.eqNullSafe(col("of")) & (usable_ts == col("last_ts")),
                "left_semi",
            )
            .groupBy(channel, "ts", "received_at")
            .agg(F.max("reading").alias("reading"))
            .select(channel, struct("ts", "received_at", "reading").alias("newest"))
        )
        updates = totals.drop("last_ts").unionByName(
            latest_samples, allowMissingColumns=True
        )
        self.status.upsert(updates, merge_status, "stream", batch_id)

    def result(self) -> DataFrame:
        latest_cols = [
            col("newest.ts").alias("last_ts"),
            col("newest.reading").alias("last_reading"),
        ]
        return self.status.read().select(
            "channel_id", "n_samples", "n_usable", *latest_cols
        )


class AlarmEpisodes(StreamJob):
    """Group readings whose absolute z-score exceeds ``limit`` into episodes with gaps of at most ``gap_seconds``.

    Episodes are partitioned by start and end period. A batch can only extend or merge episodes near its alarms,
    so no other partitions are read or rewritten, regardless of how old an alarm is.
    """

    def __init__(
        self,
        channels: DataFrame,
        folder: str,
        limit: float = 3.0,
        gap_seconds: int = 5 * MINUTE,
    ) -> None:
        super().__init__(channels.sparkSession, folder)
        self.limit, self.gap_seconds = limit, gap_seconds
        valid_channels = channels.filter(
            is_finite(col("nominal")) & is_finite(col("spread"))
        )
        self.data_sheets = broadcast_if_small(
            valid_channels.select("channel_id", "nominal", "spread")
        )
        schema = (
            "channel_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, n_samples bigint, peak_z double,"
            " first_period bigint, last_period bigint"
        )
        self.episodes = KeyedTable(
            self.spark, f"{folder}/episodes", schema, ["first_period", "last_period"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.episodes.has_applied("stream", batch_id):
            return
        z = F.abs(z_score(col("reading"), col("nominal"), col("spread")))
        alarms = (
            batch.filter(is_usable())
            .join(self.data_sheets, "channel_id")
            .withColumns(
                {
                    "start_time": col("ts"),
                    "end_time": col("ts"),
                    "n_samples": lit(1),
                    "peak_z": z,
                }
            )
            .filter(col("peak_z") > self.limit)
        )
        # Alarms in the same gap-sized window always share an episode, so pre-aggregate them to reduce the shuffle.
        new_spans = materialize(
            _merge_spans(alarms, tumbling_window_start("ts", self.gap_seconds))
        )
        start = col("start_time")
        end = col("end_time")
        gap = duration(self.gap_seconds)
        nearby_period = explode(
            sequence(
                period_number(start - gap, PERIOD_DAYS),
                period_number(end + gap, PERIOD_DAYS),
            )
        )
        if not (
            affected_periods := sorted(
                row[0] for row in new_spans.select(nearby_period).distinct().collect()
            )
        ):
            return
        affected_partitions = [
            name
            for name in self.episodes.pieces()
            if _overlaps_any_period(name, affected_periods)
        ]
        spans = (
            self.episodes.read(affected_partitions)
            .select(new_spans.columns)
            .union(new_spans)
        )
        merged = _merge_spans(
            with_episodes(spans, BY_CHANNEL, self.gap_seconds, sparse=True),
            col("episode_start"),
        )
        periods = {
            "first_period": period_number(start, PERIOD_DAYS),
            "last_period": period_number(end, PERIOD_DAYS),
        }
        self.episodes.replace(
            affected_partitions, merged.withColumns(periods), "stream", batch_id
        )

    def result(self) -> DataFrame:
        episodes = self.episodes.read().drop(*self.episodes.partition_by)
        return episodes.withColumnsRenamed(
            {"start_time": "first_ts", "end_time": "last_ts"}
        )


def _overlaps_any_period(partition: str, periods: list[int]) -> bool:
    first, last = map(int, re.findall(r"=(-?\d+)", partition))
    return bisect_left(periods, first) < bisect_right(periods, last)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("channel_id", group_key.alias("group"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_samples").alias("n_samples"),
            F.max("peak_z").alias("peak_z"),
        )
        .drop("group")
    )


class LabeledSamples(StreamJob):
    """Tag each sample with the first label, in file order, that covers its timestamp, and with that label's class."""

    def __init__(self, labels: DataFrame, catalogue: DataFrame, folder: str) -> None:
        super().__init__(labels.sparkSession, folder)
        self.in_force = MinRankIntervalLookup(
            with_classes(labels, deduplicate_catalogue(catalogue)),
            "label_seq",
            ["class_name"],
        )
        schema = "channel_id bigint, ts timestamp_ntz, reading double, label_seq bigint, class_name string"
        self.samples = PartTable(self.spark, f"{folder}/tagged_samples", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.samples.put(
            f"batch-{batch_id}",
            self.in_force.apply(clean_samples(batch).drop("received_at")),
        )

    def result(self) -> DataFrame:
        return self.samples.read()
