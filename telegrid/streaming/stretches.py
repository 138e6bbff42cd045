"""Detect gaps in each channel's readings in real time using event-time session windows."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, session_window, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from telegrid.functions.times import MINUTE, to_micros
from telegrid.jobs.updates import LATE_AFTER_SECONDS, timestamp_rejection_reason
from telegrid.operators.samples import is_usable
from telegrid.sources.store import PartTable
from telegrid.streaming.event_time import EventTimeJob, to_event_time
from telegrid.workspace import run_in_parallel, materialize

_SESSIONS_SCHEMA = (
    "channel_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint,"
    " min_reading double, max_reading double"
)
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class StreamingSessions(EventTimeJob):
    """Group each channel's finite readings into sessions with gaps of at most ``gap_seconds``.

    Any values filled in between sessions are synthetic. A session is appended once the watermark passes its end and
    is never updated. The state is one row per open session, regardless of its length. Samples that lack a timestamp
    or a finite reading, or were received before their timestamp or more than an hour after it, are only counted.
    In a stream ordered by ``received_at``, all other samples arrive while their session is open, so neither batching
    nor a restart changes the result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 5 * MINUTE
    ) -> None:
        if gap_seconds < 1:
            raise ValueError(
                f"A stretch must allow gaps of at least a second, not {gap_seconds}."
            )
        # The extra second keeps a session open for a sample at both the maximum gap and the maximum lateness.
        super().__init__(spark, folder, LATE_AFTER_SECONDS + 1)
        self.gap_seconds = gap_seconds
        self._stretches = PartTable(spark, f"{folder}/stretches", _SESSIONS_SCHEMA)
        self._tallies = PartTable(
            spark, f"{folder}/tallies", "verdict string, n_samples bigint"
        )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query, merging sessions per partition before the shuffle to avoid skew from hot channels."""
        previous_value = self.spark.conf.get(_MERGE_BEFORE_SHUFFLE)
        self.spark.conf.set(_MERGE_BEFORE_SHUFFLE, "true")
        try:
            return super().start(stream, **trigger)
        finally:
            self.spark.conf.set(_MERGE_BEFORE_SHUFFLE, previous_value)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the closed sessions, plus one row per incoming sample with only its ``verdict`` set."""
        verdict = coalesce(
            timestamp_rejection_reason(),
            when(is_usable(), "timely").otherwise("no_reading"),
        )
        on_time = stream.filter(verdict == "timely")
        closed_sessions = (
            self._watermarked(
                on_time.select(
                    "channel_id", "ts", "reading", to_event_time(to_micros(col("ts")))
                )
            )
            .groupBy(
                session_window("event_time", f"{self.gap_seconds} seconds"),
                "channel_id",
            )
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n_readings"),
                F.min("reading").alias("min_reading"),
                F.max("reading").alias("max_reading"),
            )
            .drop("session_window")
        )
        return closed_sessions.unionByName(
            stream.select(verdict.alias("verdict")), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = materialize(batch.groupBy(batch.columns).count())
        part = f"batch-{batch_id}"
        run_in_parallel(
            self.spark,
            lambda: self._tallies.put(
                part,
                counts.dropna(subset="verdict").withColumnRenamed("count", "n_samples"),
            ),
            lambda: self._stretches.put(part, counts.filter(col("verdict").isNull())),
        )

    def result(self) -> DataFrame:
        return self._stretches.read()

    def report(self) -> dict[str, int]:
        """Return the sample count per ``verdict`` and the number of on-time samples that are ``unpublished``.

        Unpublished samples are either in open sessions or arrived so far out of order that the watermark dropped them.
        """
        verdict_counts = dict(
            self._tallies.read().groupBy("verdict").agg(F.sum("n_samples")).collect()
        )
        n_published = self.result().agg(zeroifnull(F.sum("n_readings"))).first()[0]
        return verdict_counts | {
            "unpublished": verdict_counts.get("timely", 0) - n_published
        }
