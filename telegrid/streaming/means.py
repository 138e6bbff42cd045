"""Streaming resampling, with means that are either updated continuously or finalized after a lateness threshold."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from telegrid.errors import StorageError
from telegrid.functions.times import (
    MINUTE,
    tumbling_window_start,
    duration,
    time_literal,
)
from telegrid.jobs.updates import (
    LATE_AFTER_SECONDS,
    MinuteMeans,
    timestamp_rejection_reason,
)
from telegrid.operators.samples import is_usable
from telegrid.sources.store import KeyedTable, PartTable
from telegrid.sources.tables import SCHEMAS
from telegrid.streaming.base import StreamJob
from telegrid.workspace import run_in_parallel, materialize

_BINS_SCHEMA = (
    "channel_id bigint, bin_start timestamp_ntz, mean_reading double, n_readings bigint"
)
_OPEN_BINS_SCHEMA = "channel_id bigint, bin_start timestamp_ntz, total double, n_readings bigint, last_ts timestamp_ntz"


class StreamingMeans(StreamJob):
    """Maintain per-minute means, updating them for every incoming sample regardless of lateness."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.means = MinuteMeans(spark, f"{folder}/minute_means")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.means.add(batch, "stream", batch_id)

    def result(self) -> DataFrame:
        return self.means.read()


class FinalizedMeans(StreamJob):
    """Publish final, append-only bin means for a stream ordered by ``received_at``.

    Lateness is computed from each sample's ``ts`` and ``received_at``, so it does not depend on batching. A bin is
    published once the latest on-time sample is past its end by the lateness threshold. In an ordered stream, all of
    the bin's on-time samples have arrived by then. An out-of-order sample for a published bin is quarantined. Open
    bins are stored in a table for that reason: Spark's watermark would drop such a sample without identifying it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seconds: int = 5 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.seconds = seconds
        self._published = PartTable(spark, f"{folder}/bins", _BINS_SCHEMA)
        self._open = KeyedTable(spark, f"{folder}/open_bins", _OPEN_BINS_SCHEMA)
        self._quarantine = PartTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['telemetry']}, reason string"
        )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        if "closing" in self._published.pieces():
            raise StorageError(
                f"The stream in {self.folder} is closed; more samples would revise published bins."
            )
        return super().start(stream, **trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._open.has_applied("stream", batch_id):
            return
        reason = timestamp_rejection_reason().when(
            col("ts") < self._first_open_start(self._open.read()), "out_of_order"
        )
        increments = batch.filter(reason.isNull() & is_usable()).select(
            "channel_id",
            tumbling_window_start("ts", self.seconds),
            "reading",
            lit(1),
            "ts",
        )
        sums = (F.sum(name).alias(name) for name in ("total", "n_readings"))
        bins = self._open.read().union(increments).groupBy("channel_id", "bin_start")
        bins = materialize(bins.agg(*sums, F.max("last_ts").alias("last_ts")))
        is_closed = col("bin_start") < self._first_open_start(bins)
        part = f"batch-{batch_id}"
        run_in_parallel(
            self.spark,
            lambda: self._quarantine.put(
                part, batch.withColumn("reason", reason).dropna(subset="reason")
            ),
            lambda: self._publish(part, bins.filter(is_closed)),
        )
        self._open.replace(
            self._open.pieces(), bins.filter(~is_closed), "stream", batch_id
        )

    def close(self) -> None:
        """Close the stopped stream permanently and publish its open bins, which no later sample will finalize."""
        parts = self._published.pieces()
        if "closing" in parts:
            return
        if not all(
            self._open.has_applied("stream", int(part.removeprefix("batch-")))
            for part in parts[-1:]
        ):
            raise StorageError(
                f"The stream in {self.folder} was stopped within a batch; catch up before closing it."
            )
        self._publish("closing", self._open.read())

    def quarantine(self) -> DataFrame:
        """Return the quarantined samples with their rejection ``reason``."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        return self._published.read()

    def _publish(self, part: str, bins: DataFrame) -> None:
        self._published.put(
            part, bins.withColumn("mean_reading", col("total") / col("n_readings"))
        )

    def _first_open_start(self, bins: DataFrame) -> Column:
        """Return the bin start for the latest timestamp minus the lateness threshold, or null if ``bins`` is empty."""
        cutoffs = bins.select(
            tumbling_window_start(
                col("last_ts") - duration(LATE_AFTER_SECONDS), self.seconds
            ).alias("start")
        )
        return time_literal(cutoffs.agg(F.max("start")).first()[0])
