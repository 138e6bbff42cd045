"""Stateful streaming jobs that use Spark's state store with an event-time watermark on the sample timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from telegrid.functions.times import ALL_TIME_SECONDS, DAY, MICROS_PER_SECOND
from telegrid.jobs.updates import LATE_AFTER_SECONDS
from telegrid.sources import files
from telegrid.streaming.base import StreamJob

# The initial watermark is 1970 and would drop older rows, so shift event time forward by the whole days since year 0.
EVENT_SHIFT_MICROS = 719_528 * DAY * MICROS_PER_SECOND


def to_event_time(micros: Column) -> Column:
    """Convert a sample timestamp in microseconds to ``event_time``, independent of the session time zone."""
    return timestamp_micros(micros + EVENT_SHIFT_MICROS).alias("event_time")


def to_sample_micros(event_time: Column) -> Column:
    """Convert an event time back to a sample timestamp in microseconds; the inverse of ``to_event_time``."""
    return unix_micros(event_time) - EVENT_SHIFT_MICROS


class EventTimeJob(StreamJob):
    """A job that finalizes an event time once a sample ``lateness_seconds`` newer arrives or the stream is closed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self.lateness_seconds = lateness_seconds
        self._end_folder = f"{folder}/end_of_stream"

    def close(self, query: StreamingQuery) -> None:
        """Close the stream permanently: the running ``query`` processes pending input and flushes all open state.

        An end-of-stream marker advances the watermark past every timestamp. The marker is a regular input, so it
        survives a restart. Any sample that arrives afterwards is late.
        """
        query.processAllAvailable()
        if not files.exists(self.spark, marker_path := f"{self._end_folder}/mark.json"):
            files.write_json(self.spark, marker_path, "closed")
            query.processAllAvailable()

    def _watermarked(self, events: DataFrame) -> DataFrame:
        """Union in the end-of-stream marker, a row with only ``event_time`` set, and watermark on that column."""
        files.make_folder(self.spark, self._end_folder)
        end_marker = self.spark.readStream.text(self._end_folder).select(
            to_event_time(lit(ALL_TIME_SECONDS * MICROS_PER_SECOND))
        )
        with_marker = events.unionByName(end_marker, allowMissingColumns=True)
        return with_marker.withWatermark(
            "event_time", f"{self.lateness_seconds} seconds"
        )
