"""Base class and helpers for streaming jobs: startup, catch-up and backfill from a stored table."""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from telegrid.sources import files
from telegrid.sources.tables import SCHEMAS
from telegrid.workspace import get_parallelism

# Approximate maximum input size per micro-batch, and the minimum number of batches in a backfill.
BATCH_BYTES = 16 * 2**30
LEAST_BATCHES = 3

# Maximum input split size. A task that sorts its samples needs over 20x their Parquet size.
SPLIT_BYTES = 2**24

_SAMPLE_BYTES, _TASK_BYTES = 32, 2**28


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint, state and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches reach ``process``. Stateful Spark operations belong here."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a background query from the last checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.process)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/batches")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_sample_stream(spark: SparkSession, landing: str, **options: Any) -> DataFrame:
    """Stream telemetry from the Parquet files under ``landing``. ``options`` are passed to Spark's file source."""

    def read(session: SparkSession) -> DataFrame:
        return (
            session.readStream.schema(SCHEMAS["telemetry"])
            .options(**file_source_options(**options))
            .parquet(landing)
        )

    return read_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}, read
    )


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, Any],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return a stream in ``spark`` that lists and splits files using ``settings``, without affecting other queries.

    On every batch, a file source reads these settings from the session that created it, so a cloned session is used.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    view_name = f"files_{uuid.uuid4().hex}"
    for key, value in settings.items():
        session.conf.set(key, str(value))
    read(session).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def file_source_options(**options: Any) -> dict[str, Any]:
    """Return file source options that bound the batch size and prevent files from being skipped due to age."""
    limit = (
        {} if "maxFilesPerTrigger" in options else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return {"recursiveFileLookup": True, "maxFileAge": "36500d", **limit, **options}


def backfill(
    samples_df: DataFrame,
    job: StreamJob,
    batch_bytes: int = BATCH_BYTES,
    finish: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Backfill ``job`` from stored samples in arrival order, about ``batch_bytes`` at a time.

    The samples are split into equal-sized chunks regardless of arrival skew, and staged under the job's ``landing``
    in a hidden folder that Spark does not list. A single query runs throughout. Each chunk is visible to it only
    until its batch is committed, so a batch lists only its own files. The ``finish`` callback then receives the
    still-running query. Calling this again resumes an interrupted backfill.
    """
    spark = job.spark
    landing = f"{job.folder}/landing"
    if not files.exists(spark, plan_path := f"{landing}/_stretches.json"):
        files.write_json(
            spark, plan_path, _write_backfill_chunks(samples_df, landing, batch_bytes)
        )
    staging_dir, n_chunks = files.read_json(spark, plan_path)
    files.make_folder(spark, f"{landing}/_replayed")
    query = job.start(read_sample_stream(spark, landing, maxBytesPerTrigger=2**62))
    try:
        for chunk_id in range(n_chunks):
            staged_path, active_path = (
                f"{landing}/{staging_dir}/stretch={chunk_id}",
                f"{landing}/stretch-{chunk_id}",
            )
            if files.exists(spark, staged_path):
                files.publish(spark, staged_path, active_path)
            if files.exists(spark, active_path):
                query.processAllAvailable()
                files.publish(
                    spark, active_path, f"{landing}/_replayed/stretch-{chunk_id}"
                )
        if finish:
            finish(query)
    finally:
        query.stop()


def _write_backfill_chunks(
    samples_df: DataFrame, landing: str, batch_bytes: int
) -> tuple[str, int]:
    """Stage the samples in a new hidden folder, chunked by arrival time. Return the folder name and chunk count."""
    n_bytes = samples_df.count() * _SAMPLE_BYTES
    staging_dir = f"_pending-{uuid.uuid4().hex}"
    n_batches = max(LEAST_BATCHES, math.ceil(n_bytes / batch_bytes))
    tasks_per_batch = math.ceil(
        max(get_parallelism(samples_df.sparkSession), n_bytes / _TASK_BYTES) / n_batches
    )
    # The extra keys break ties to avoid skew when many samples share the same ``received_at``.
    range_keys = ("received_at", F.hash(*samples_df.columns), "source")
    partitioned_df = samples_df.withColumn(
        "source", spark_partition_id()
    ).repartitionByRange(n_batches * tasks_per_batch, *range_keys)
    chunks_df = partitioned_df.drop("source").withColumn(
        "stretch", floor(spark_partition_id() / tasks_per_batch)
    )
    # Keep row groups small, since a Parquet file can only be split at row group boundaries.
    chunks_df.write.option("parquet.block.size", SPLIT_BYTES // 4).partitionBy(
        "stretch"
    ).parquet(f"{landing}/{staging_dir}")
    return staging_dir, n_batches
