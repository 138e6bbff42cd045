"""Utilities for distributing models and lookup tables to Spark tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from telegrid import workspace
from telegrid.sources import files

BLOCK_ROWS = 4_096

# Maximum Bloom filter size in 64-bit words (40 MB when broadcast). Each key sets three bits in a single word.
FILTER_WORDS = 2**20
_BIT_SHIFTS = (46, 52, 58)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in this context finishes, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder and clean up the upstream shuffle files."""
    with discarding_shuffles(rows.sparkSession):
        return files.write_table(
            rows, workspace.new_run_path(rows.sparkSession, "table")
        )


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a task-side getter that calls ``build`` once per Python worker and caches the result.

    The closure of ``build`` is broadcast, so its size must not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["result"]

    return get_or_build


def share_as_blocks(
    rows: DataFrame,
) -> tuple[Callable[[], Iterator[pa.RecordBatch]], int]:
    """Return a task-side function that iterates over all ``rows`` in batches, and their estimated size in bytes.

    Data below the broadcast threshold is broadcast. Larger data is written to the shared folder and streamed.
    """
    spark, block_rows = rows.sparkSession, BLOCK_ROWS
    size_bytes = rows.agg(F.sum(workspace.estimate_row_bytes(rows))).first()[0] or 0
    if size_bytes < workspace.BROADCAST_BYTES:
        table = spark.sparkContext.broadcast(rows.toArrow().combine_chunks())
        return lambda: iter(table.value.to_batches(block_rows)), size_bytes

    folder = workspace.new_run_path(spark, "blocks")
    files.write_table(rows, folder)
    (file_system, path), names = files.resolve_arrow_path(
        spark, folder
    ), files.glob_paths(spark, folder, "part-*")

    def iter_blocks() -> Iterator[pa.RecordBatch]:
        for name in names:
            with pq.ParquetFile(f"{path}/{name}", filesystem=file_system) as file:
                yield from file.iter_batches(block_rows, use_threads=False)

    return iter_blocks, size_bytes


def prefiltered_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner join the large ``rows`` table with a smaller ``lookup`` table that matches only some of its rows.

    If ``lookup`` is below the broadcast threshold, it is broadcast. Otherwise a Bloom filter of its keys is broadcast
    and only rows that pass it are shuffled. The filter rejects 95% of non-matching rows at ten million keys, and its
    false positive rate keeps rising beyond that.
    """
    lookup = workspace.materialize(lookup)
    size_bytes = lookup.agg(F.sum(workspace.estimate_row_bytes(lookup))).first()[0] or 0
    if size_bytes >= workspace.BROADCAST_BYTES:
        rows = bloom_prefilter(rows, lookup, *keys)
    return rows.join(workspace.with_join_hint(lookup, size_bytes), list(keys))


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``lookup``, plus some false positives, without shuffling ``rows``."""
    # Cast keys to a common type, because equal numbers of different types hash differently.
    key_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    positions = (
        (shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in _BIT_SHIFTS
    )
    mask = reduce(
        lambda acc, position: acc.bitwiseOR(_bit_mask(position)),
        positions,
        lit(0).cast("bigint"),
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (bloom_filter["filter_word"] == word_index) & (
        bloom_filter["filter_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)
