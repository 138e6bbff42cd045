"""Decode delivered files into rows.

The task that reads a file also parses it into fields with Arrow, because Spark's readers can neither open zip
archives nor accept or reject a CSV as a whole. Column selection, timestamp and number parsing, and all downstream
steps use column expressions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.types import StructType

from telegrid.functions.times import parse_time
from telegrid.functions.values import finite_or_null, parse_number
from telegrid.sources.deliveries import LOCATION, distribute_files, open_files
from telegrid.sources.formats import (
    DAMAGE,
    Chunk,
    Content,
    list_archive,
    nest,
    read_archive,
    read_csv,
)

REJECTED_FILES_SCHEMA = "delivery_id bigint, file_name string, reason string"

_DECODED_SCHEMA = (
    "status string, column_names array<string>, n_rows bigint, first_record bigint,"
    " records array<array<string>>, times array<array<timestamp_ntz>>, numbers array<array<double>>"
)
_BATCH_BYTES = 16 * 2**20


def decode_csv(files: DataFrame) -> DataFrame:
    """Replace each file's payload or location with its ``status`` (``ok`` or ``unreadable``), header and records.

    Each file produces one row per chunk of ``records``; ``first_record`` is the chunk's starting record number.
    Every file has at least one chunk, and each chunk repeats the file's ``status``, ``column_names`` and ``n_rows``.
    """
    return _decode(files, read_csv)


def decode_archives(files: DataFrame, *, allow_pickle: bool = False) -> DataFrame:
    """Decode the first member of each zip archive as in ``decode_csv``, with the additional status ``no_member``.

    The member may also be Parquet or, with ``allow_pickle``, a pickled pandas DataFrame. Unpickling can execute
    arbitrary code, so enable it only for trusted archives.
    """
    return _decode(files, partial(read_archive, allow_pickle=allow_pickle))


def one_row_per_file(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded file, containing its first chunk of records."""
    return decoded.where(col("first_record") == 1)


def explode_records(decoded: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode records into ``fields`` and a 1-based ``record_no``. ``keep_empty`` keeps a row for files with none."""
    explode = posexplode_outer if keep_empty else posexplode
    records = decoded.select("*", explode("records").alias("in_chunk", "fields"))
    return records.withColumn("record_no", col("first_record") + col("in_chunk")).drop(
        "records"
    )


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the unusable decoded files with their rejection ``reason``."""
    rejected = one_row_per_file(decoded).where(col("status") != "ok")
    return rejected.select("delivery_id", "file_name", col("status").alias("reason"))


def column_index(name: Column | str) -> Column:
    """Return the 0-based index of column ``name`` in a decoded file, or null if it is missing."""
    return (nullif(array_position("column_names", name), lit(0)) - 1).cast("int")


def parse_time_field(index: Column) -> Column:
    """Parse the record's field at column ``index`` as a timestamp, returning null if it is invalid."""
    return coalesce(
        get(get("times", index), "in_chunk"), parse_time(get("fields", index))
    )


def parse_number_field(index: Column) -> Column:
    """Parse the record's field at column ``index`` as a number, returning null if it is invalid or non-finite."""
    return coalesce(
        finite_or_null(get(get("numbers", index), "in_chunk")),
        parse_number(get("fields", index)),
    )


def list_zip_members(payload: Column) -> Column:
    """Return the ``member_name`` and uncompressed ``n_bytes`` of each file in a zip, or null if it cannot be opened."""

    @arrow_udf("array<struct<member_name: string, n_bytes: bigint>>")
    def list_members(payloads: pa.Array) -> pa.Array:
        member_type = pa.struct([("member_name", pa.string()), ("n_bytes", pa.int64())])
        return pa.array(
            [list_archive(content) for content in payloads.to_pylist()],
            pa.list_(member_type),
        )

    return list_members(payload)


def _decode(files: DataFrame, read_file: Callable[[BinaryIO], Content]) -> DataFrame:
    passthrough_schema = files.drop("payload", *LOCATION).schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_DECODED_SCHEMA)]
    )

    def iter_chunk_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file_index, stream in enumerate(open_files(batch)):
            try:
                *metadata, chunks = read_file(stream)
            except DAMAGE:
                *metadata, chunks = Content("unreadable")
            first_record = 1
            for chunk in chunks:
                yield file_index, *metadata, first_record, chunk
                first_record += len(chunk.records)
            if first_record == 1:
                yield file_index, *metadata, first_record, Chunk()

    def build_output_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        file_indices, *metadata, chunks = zip(*rows, strict=True)
        columns = [
            *batch.select(passthrough_schema.names).take(list(file_indices)).columns,
            *map(
                pa.array,
                metadata,
                (pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()),
            ),
            *map(nest, zip(*chunks, strict=True)),
        ]
        return pa.record_batch(columns, names=output_schema.names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered_rows, buffered_bytes = [], 0
            for row in iter_chunk_rows(batch):
                buffered_rows.append(row)
                buffered_bytes += sum(part.get_total_buffer_size() for part in row[-1])
                if buffered_bytes > _BATCH_BYTES:
                    yield build_output_batch(batch, buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
            if buffered_rows:
                yield build_output_batch(batch, buffered_rows)

    return distribute_files(files).mapInArrow(decode, output_schema)
