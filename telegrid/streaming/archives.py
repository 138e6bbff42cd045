"""Streaming ingestion of channel archives as they land in delivery folders."""

import math
import time
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from telegrid.functions.channels import parse_archive_channel_id
from telegrid.jobs.ingest import ArchiveStore
from telegrid.sources import files
from telegrid.sources.deliveries import ARCHIVE_FOLDER, DeliveryFolders, filter_archives
from telegrid.sources.store import KeyedTable
from telegrid.streaming.base import BATCH_BYTES, StreamJob, file_source_options
from telegrid.workspace import materialize

RECONCILE_SECONDS = 3_600

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_INDEX = "path string, n_bytes bigint"
_PATHS_PER_FILE = 100_000
_ARCHIVE_PATH_PATTERN = rf"/(delivery_-?\d+/{ARCHIVE_FOLDER}/[^/]+)\z"


def read_archive_stream(
    landing: DeliveryFolders, index_dir: str | None = None, **options: Any
) -> DataFrame:
    """Stream the listing of new channel archives. As with any file stream, files must be moved into place atomically.

    By default Spark's file source monitors the folders continuously, but collects the full listing on the driver.
    With ``index_dir``, executors instead append the files that landed since the last call to an index, which the
    stream reads. This mode suits ``catch_up`` over any number of files and supports only ``maxBytesPerTrigger``.
    """
    paths_df = (
        _indexed_paths(landing, index_dir, options)
        if index_dir
        else _watched_paths(landing, options)
    )
    return landing.locate(paths_df).filter(
        col("delivery_id").isNotNull() & _is_streamed()
    )


def _watched_paths(landing: DeliveryFolders, options: dict[str, Any]) -> DataFrame:
    reader = landing.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        landing.root, pathGlobFilter="channel_*.zip", **file_source_options(**options)
    )
    return files_df.select(
        regexp_extract("path", _ARCHIVE_PATH_PATTERN, 1).alias("path"),
        col("length").alias("n_bytes"),
    )


def _indexed_paths(
    landing: DeliveryFolders, index_dir: str, options: dict[str, Any]
) -> DataFrame:
    if unknown := options.keys() - {"maxBytesPerTrigger"}:
        raise ValueError(
            f"A stream that follows an index has no option {', '.join(sorted(unknown))}."
        )
    files.make_folder(spark := landing.spark, index_dir)
    index_df = spark.read.schema(_INDEX).parquet(index_dir, recursiveFileLookup=True)
    listing_df = (
        filter_archives(landing.listing())
        .filter(_is_streamed())
        .select(index_df.columns)
    )
    new_df = materialize(listing_df.join(index_df.hint("merge"), "path", "left_anti"))
    name = f"listed-{uuid.uuid4().hex}"
    n_paths, n_bytes = new_df.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_batches = max(
        1, math.ceil(n_bytes / int(options.get("maxBytesPerTrigger", BATCH_BYTES)))
    )
    files_per_batch = max(1, math.ceil(n_paths / n_batches / _PATHS_PER_FILE))
    new_df.repartitionByRange(
        n_batches * files_per_batch, xxhash64("path")
    ).write.parquet(f"{index_dir}/_{name}")
    files.publish(spark, f"{index_dir}/_{name}", f"{index_dir}/{name}")
    return (
        spark.readStream.schema(_INDEX)
        .options(**file_source_options(maxFilesPerTrigger=files_per_batch))
        .parquet(index_dir)
    )


def _is_streamed() -> Column:
    """Match the files the stream emits: non-empty channel archives. Spark's file source skips empty files."""
    return (col("n_bytes") > 0) & parse_archive_channel_id(col("file_name")).isNotNull()


class ArchiveTotals(StreamJob):
    """Appends each archive's samples to a store and tracks archive count, sample count and time range per channel.

    Files that the stream does not emit are also quarantined or listed. Finding them requires a full recursive listing,
    so reconciliation runs only in the first batch after startup, and then once every ``RECONCILE_SECONDS``.
    """

    def __init__(self, landing: DeliveryFolders, folder: str) -> None:
        super().__init__(spark := landing.spark, folder)
        self.landing = landing
        self.store = ArchiveStore(spark, folder)
        schema = "channel_id bigint, n_archives bigint, n_samples bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
        self.totals = KeyedTable(spark, f"{folder}/totals", schema)
        self._reconcile_at = time.monotonic()

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        self._reconcile_at = time.monotonic()
        return super().start(stream_df, **trigger)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_totals(df: DataFrame) -> DataFrame:
            counts = (F.sum(name).alias(name) for name in ("n_archives", "n_samples"))
            time_range = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
                "last_ts"
            )
            return df.groupBy("channel_id").agg(*counts, *time_range)

        part = f"batch-{batch_id}"
        if time.monotonic() >= self._reconcile_at:
            skipped_df = self.store.unseen(
                filter_archives(self.landing.listing()).filter(~_is_streamed()), part
            )
            batch_df, self._reconcile_at = (
                skipped_df.unionByName(batch_df),
                time.monotonic() + RECONCILE_SECONDS,
            )
        archive_stats_df = (
            self.store.load(part, materialize(batch_df))
            .groupBy("channel_id", "delivery_id")
            .agg(
                count("*").alias("n_samples"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .withColumn("n_archives", lit(1))
        )
        self.totals.upsert(
            archive_stats_df.drop("delivery_id"), merge_totals, "stream", batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()
