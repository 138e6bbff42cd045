"""Readers with explicit schemas for the Parquet tables in a mission's data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "telemetry": "channel_id bigint, ts timestamp_ntz, reading double, received_at timestamp_ntz",
    "anomaly_labels": (
        "label_seq bigint, anomaly_id string, channel_name string, start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "anomaly_types": "type_seq bigint, anomaly_id string, class_name string, subclass_name string, remark string",
    "channels": "channel_id bigint, subsystem string, physical_unit string, nominal double, spread double",
    "channel_archives": "delivery_id bigint, file_name string, payload binary",
    "side_files": "delivery_id bigint, file_name string, file_text string",
    "extract_requests": (
        "request_id bigint, channel_list string, range_start timestamp_ntz, range_end timestamp_ntz,"
        " resample_rule string, every_nth int"
    ),
    "detector_scores": "run_id bigint, epoch_no int, window_start timestamp_ntz, score double",
    "model_layers": "layer_name string, kernel_shape array<int>, kernel array<float>, bias array<float>",
}


@dataclass(frozen=True)
class Tables:
    """The tables in ``data_dir``, each stored as the file or folder ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @property
    def samples(self) -> DataFrame:
        """Raw telemetry samples for all channels."""
        return self.read("telemetry")

    @property
    def labels(self) -> DataFrame:
        """Labelled anomaly intervals, numbered in file order."""
        return self.read("anomaly_labels")

    @property
    def catalogue(self) -> DataFrame:
        """The class and subclass of each anomaly."""
        return self.read("anomaly_types")

    @property
    def channels(self) -> DataFrame:
        """Sensor metadata for each channel."""
        return self.read("channels")

    @property
    def archives(self) -> DataFrame:
        """Binary payloads of the delivered archives."""
        return self.read("channel_archives")

    @property
    def side_files(self) -> DataFrame:
        """Delivered side files, with their text cast to a binary ``payload`` to match files read from a folder."""
        return (
            self.read("side_files")
            .withColumn("payload", col("file_text").cast("binary"))
            .drop("file_text")
        )

    @property
    def requests(self) -> DataFrame:
        """Requests for chart extracts."""
        return self.read("extract_requests")

    @property
    def scores(self) -> DataFrame:
        """Window scores that a detector logged at each training epoch."""
        return self.read("detector_scores")

    @property
    def layers(self) -> DataFrame:
        """Layer weights of the saved neural networks."""
        return self.read("model_layers")
