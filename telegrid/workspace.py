"""Cluster execution helpers. Intermediate results are written to a shared directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from telegrid.errors import StorageError

BROADCAST_BYTES = 48 * 2**20

# Spark's fixed overhead per value in a row, and per row in a hash table.
_SLOT_BYTES, _ROW_BYTES = 8, 24


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise StorageError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="telegrid-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint. Use this for results that are read more than once."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""

    def size_of(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            n_bytes = sum(size_of(value[field.name], field.dataType) for field in dtype)
        elif isinstance(dtype, ArrayType):
            n_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + size_of(x, dtype.elementType),
            )
        elif isinstance(dtype, StringType | BinaryType):
            n_bytes = octet_length(value)
        else:
            return lit(_SLOT_BYTES)
        return zeroifnull(n_bytes) + _SLOT_BYTES

    return sum(
        (size_of(rows[field.name], field.dataType) for field in rows.schema),
        lit(_ROW_BYTES).cast("long"),
    )


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether a join side of this size is below the broadcast threshold. None means it has no rows."""
    return (size_bytes or 0) < BROADCAST_BYTES


def with_join_hint(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint to a join side of known size, or a sort-merge hint if it is too large."""
    return rows.hint("broadcast" if fits_broadcast(size_bytes) else "merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate a join side's size in bytes and add a broadcast hint, or a sort-merge hint if it is too large.

    Once checkpointed, it enters the shuffle with no partitioning of its own, which lets Spark split skewed keys.
    """
    rows = materialize(rows)
    return with_join_hint(rows, rows.agg(F.sum(estimate_row_bytes(rows))).first()[0])


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Drop size statistics so Spark does not underestimate data expanded from a few rows, such as directory paths."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the session's shuffle partitions if set, otherwise its default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``rows`` to full parallelism before work that is expensive relative to the input size."""
    return rows.repartition(get_parallelism(rows.sparkSession), *columns)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not idle the cluster, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report. Reading it does not need a Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    ).coalesce(1)
