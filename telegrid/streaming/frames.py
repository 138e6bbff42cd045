"""Stream time-aligned frames of all channels using watermarked event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
    when,
    window,
    zeroifnull,
)

from telegrid.functions.times import (
    DAY,
    MINUTE,
    tumbling_window_start,
    from_micros,
    time_literal,
    to_micros,
)
from telegrid.jobs.updates import LATE_AFTER_SECONDS
from telegrid.operators.samples import is_usable
from telegrid.sources.store import PartTable
from telegrid.streaming.event_time import EventTimeJob, to_event_time, to_sample_micros
from telegrid.workspace import run_in_parallel, materialize

_FRAMES_SCHEMA = "ts timestamp_ntz, channel_ids array<bigint>, n_readings array<bigint>, mean_readings array<double>"


class StreamingFrames(EventTimeJob):
    """Append one final row per tumbling window (bin) of ``seconds`` once the watermark passes its end.

    Each row lists the channels with a finite reading in the bin, in ascending order, with their counts and means.
    The state is one sum and count per channel and open bin, pre-aggregated before the shuffle. Samples for a closed
    bin are dropped. Spark's dropped-row metric counts partial aggregates, so the job counts incoming samples itself
    to report an exact number.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = MINUTE,
        lateness_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        if DAY % seconds:
            raise ValueError(
                f"Live bins must divide a day, which {seconds} seconds do not."
            )
        super().__init__(spark, folder, lateness_seconds)
        self.seconds = seconds
        self._frames = PartTable(spark, f"{folder}/frames", _FRAMES_SCHEMA)
        self._arrivals = PartTable(
            spark, f"{folder}/arrivals", "ts timestamp_ntz, n_arrived bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return each channel's closed bins, plus one row per usable incoming sample with only its bin start set."""
        usable = stream.filter(is_usable())
        closed_bins = (
            self._watermarked(
                usable.select(
                    "channel_id", "reading", to_event_time(to_micros(col("ts")))
                )
            )
            .groupBy(window("event_time", f"{self.seconds} seconds"), "channel_id")
            .agg(count("*").alias("n_readings"), avg("reading").alias("mean_reading"))
            .withColumn("ts", from_micros(to_sample_micros(col("window.start"))))
            .drop("window")
        )
        return closed_bins.unionByName(
            usable.select(tumbling_window_start("ts", self.seconds).alias("ts")),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_closed = col("n_readings").isNotNull()
        part = f"batch-{batch_id}"
        stats = sort_array(
            collect_list(
                when(is_closed, struct("channel_id", "n_readings", "mean_reading"))
            )
        )
        # Count arrivals in a separate aggregation; alongside collect_list, Spark would sort them just to count them.
        bins = materialize(
            batch.groupBy(batch.columns)
            .count()
            .groupBy("ts")
            .agg(
                stats["channel_id"].alias("channel_ids"),
                stats["n_readings"].alias("n_readings"),
                stats["mean_reading"].alias("mean_readings"),
                F.sum(when(~is_closed, col("count"))).alias("n_arrived"),
            )
        )
        run_in_parallel(
            self.spark,
            lambda: self._arrivals.put(part, bins.filter(col("n_arrived") > 0)),
            lambda: self._frames.put(part, bins.filter(size("channel_ids") > 0)),
        )

    def result(self) -> DataFrame:
        return self._frames.read()

    def dropped(self) -> DataFrame:
        """Return ``ts`` and ``n_dropped`` for each bin with dropped late samples, up to the latest published bin."""
        latest_ts = time_literal(self.result().agg(F.max("ts")).first()[0])
        negated_counts = (
            self.result()
            .select("ts", explode("n_readings").alias("n"))
            .select("ts", -col("n"))
        )
        deltas = (
            self._arrivals.read().filter(col("ts") <= latest_ts).union(negated_counts)
        )
        return (
            deltas.groupBy("ts")
            .agg(F.sum("n_arrived").alias("n_dropped"))
            .filter(col("n_dropped") > 0)
        )

    def report(self) -> dict[str, int]:
        """Count the usable samples that ``arrived``, broken down into ``counted``, ``dropped`` and ``open``."""
        count_dfs = (
            self._arrivals.read().select("n_arrived"),
            self.result().select(explode("n_readings")),
            self.dropped().select("n_dropped"),
        )
        totals = run_in_parallel(
            self.spark,
            *(df.toDF("n").agg(zeroifnull(F.sum("n"))).first for df in count_dfs),
        )
        arrived, counted, dropped = (total for (total,) in totals)
        return {
            "arrived": arrived,
            "counted": counted,
            "dropped": dropped,
            "open": arrived - counted - dropped,
        }
