"""Spark helpers for the models: mapping over a tensor column and summing vectors across partitions."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from telegrid.functions.tensors import from_tensor, to_tensor

# Approximate limit on the number of partial vectors summed by a single task or by the driver.
FAN_IN = 32


def to_input_tensor(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of z-scores to a tensor, filling missing and non-finite values with 0 (the channel mean)."""
    return np.nan_to_num(to_tensor(column), copy=False, posinf=0, neginf=0)


def map_tensors(
    func: Callable[[np.ndarray], np.ndarray],
    tensors: Column,
    return_type: str,
    batch_size: int = 256,
) -> Column:
    """Apply ``func`` to a tensor column in batches of at most ``batch_size`` rows."""

    @arrow_udf(return_type)
    def apply_model(column: pa.Array) -> pa.Array:
        offsets = range(0, len(column), batch_size)
        return from_tensor(
            np.concatenate(
                [func(to_input_tensor(column.slice(i, batch_size))) for i in offsets]
            )
        )

    return apply_model(tensors)


def sum_over_partitions(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Sum the 1-D vectors that ``partition_func`` yields for each partition of a checkpoint, using tree aggregation."""

    def sum_and_serialize(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(vectors)
        if np.ndim(total):
            yield pa.record_batch(
                [pa.array([total.astype(np.float64).tobytes()])], names=["vector"]
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(vector.as_buffer())
            for batch in batches
            for vector in batch["vector"]
        )

    partials_df = rows.mapInArrow(
        lambda batches: sum_and_serialize(partition_func(batches)), "vector binary"
    )
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled_df = partials_df.withColumn(
            "source", spark_partition_id()
        ).repartition(n_partitions, "source")
        partials_df = shuffled_df.mapInArrow(
            lambda batches: sum_and_serialize(deserialize(batches)), "vector binary"
        )
    return sum(deserialize(partials_df.toArrow().to_batches()))
