"""Real-time anomaly detection with a saved linear or boosted classifier trained on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from telegrid.errors import ModelError
from telegrid.functions.times import DAY, MICROS_PER_SECOND
from telegrid.jobs.updates import timestamp_rejection_reason
from telegrid.models.detectors import Detector
from telegrid.operators.samples import is_usable
from telegrid.sources import files
from telegrid.sources.store import PartTable
from telegrid.sources.tables import SCHEMAS
from telegrid.streaming.event_time import EventTimeJob
from telegrid.streaming.row_windows import RowWindows
from telegrid.workspace import run_in_parallel, materialize

_SCORED_WINDOWS_SCHEMA = "window_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, x array<array<float>>, score double"


class StreamingDetector(EventTimeJob):
    """Appends each window with its ``score`` from the model in ``model_dir`` as soon as the window's last bin closes.

    Windows use the bins, length, stride and channels that the model was trained on. Labels are not used. A sample is
    quarantined if it has no timestamp, or was received before its timestamp or more than an hour after it. When
    processed in arrival order, all other samples arrive before their bin closes, so windows are unaffected by batch
    boundaries and restarts.
    """

    def __init__(self, spark: SparkSession, model_dir: str, folder: str) -> None:
        super().__init__(spark, folder)
        self.detector = Detector.load(spark, model_dir)
        bins = self.detector.bins
        if bins is None or isinstance(bins, str) or DAY % bins:
            raise ModelError(
                f"The model in {model_dir} cannot run live: its resample rule does not divide a day."
            )
        self._rows = RowWindows(
            self.detector.scaling.channel_ids,
            int(bins * MICROS_PER_SECOND),
            self.detector.shape,
        )
        self._scored = PartTable(spark, f"{folder}/windows", _SCORED_WINDOWS_SCHEMA)
        self._quarantine = PartTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['telemetry']}, reason string"
        )
        self._dropped = PartTable(
            spark,
            f"{folder}/dropped",
            "channel_id bigint, ts timestamp_ntz, n_dropped bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the per-channel columns of completed windows, unioned with the samples to quarantine.

        A retrained model can be swapped in on restart, provided that it uses the same window settings.
        """
        files.record(
            self.spark, f"{self.folder}/window_settings.json", self.detector.settings
        )
        flagged_df = stream_df.withColumn("reason", timestamp_rejection_reason())
        channel_windows_df = self._rows.cut(
            flagged_df.filter(col("reason").isNull() & is_usable()), self._watermarked
        )
        return channel_windows_df.unionByName(
            flagged_df.dropna(subset="reason"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, part = materialize(batch_df), f"batch-{batch_id}"
        scored_df = self.detector.apply(
            self._rows.windows(batch_df).withColumn("unscaled", col("x"))
        )
        run_in_parallel(
            self.spark,
            lambda: self._scored.put(
                part, scored_df.withColumnRenamed("unscaled", "x")
            ),
            lambda: self._quarantine.put(part, batch_df.dropna(subset="reason")),
            lambda: self._dropped.put(part, self._rows.dropped(batch_df)),
        )

    def result(self) -> DataFrame:
        return self._scored.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined samples with their rejection ``reason``."""
        return self._quarantine.read()

    def dropped(self) -> DataFrame:
        """Return counts per channel and bin of on-time samples that landed out of order, after their row had closed."""
        return self._dropped.read()
