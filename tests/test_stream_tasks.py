"""Tests that streaming task sizes stay bounded as micro-batches grow."""

from pyspark.sql.functions import col, lit, sin, spark_partition_id, timestamp_add

from telegrid.streaming import base
from tests.rows import at


def test_large_batch_is_split_across_tasks_without_changing_session_config(
    spark, folder, monkeypatch
):
    class PartitionSizeRecorder(base.StreamJob):
        def process(self, batch, batch_id):
            partition_sizes.extend(
                size
                for _, size in batch.groupBy(spark_partition_id()).count().collect()
            )

        def result(self):
            return partition_sizes

    monkeypatch.setattr(base, "SPLIT_BYTES", 2**15, raising=False)
    partition_sizes = []
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    ts = timestamp_add("SECOND", "id", lit(str(at(0))).cast("timestamp_ntz"))
    columns = {
        "channel_id": col("id") % 3,
        "ts": ts,
        "reading": sin("id"),
        "received_at": ts,
    }
    base.backfill(
        spark.range(120_000).withColumns(columns).drop("id"),
        PartitionSizeRecorder(spark, folder),
    )
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 4_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
