"""Executor-side readers for a single delivered file: a CSV, or a zip whose first member is CSV, Parquet or pickle."""

import io
import itertools
import lzma
import pickle
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from telegrid.sources.csv_blocks import read_blocks
from telegrid.sources.members import Member, ParquetMember

RECORDS_PER_CHUNK = 10_000

# A CSV larger than this is read a second time instead of being buffered during validation.
KEPT_BYTES = 2**24

# Exceptions the readers raise for a corrupt file.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    pickle.UnpicklingError,
    pa.ArrowException,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_TEXTS = pa.list_(pa.string())
_TIME = pa.timestamp("us")


class Chunk(NamedTuple):
    """A batch of consecutive records, stored as strings in ``records[record][column]``.

    Columns that are typed in the source file are not cast to string, but stored in ``times[column][record]`` or
    ``numbers[column][record]``.
    """

    records: pa.Array = pa.array([], _TEXTS)
    times: pa.Array = pa.array([], pa.list_(_TIME))
    numbers: pa.Array = pa.array([], pa.list_(pa.float64()))


class Content(NamedTuple):
    """The parsed content of a file. ``header`` is set only when the status is ``ok``."""

    status: str
    header: list[str] | None = None
    n_rows: int | None = None
    chunks: Iterable[Chunk] = ()


def nest(arrays: Sequence[pa.Array]) -> pa.Array:
    """Build a list array with one element per input array."""
    offsets = pa.array([0, *itertools.accumulate(map(len, arrays))], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays))


def read_csv(stream: BinaryIO) -> Content:
    """Parse a CSV with ``csv_blocks``. The whole file is validated first, since any error makes it unreadable."""
    buffered_blocks, n_rows = [], 0
    try:
        for block in read_blocks(stream):
            header, n_rows = block.column_names, n_rows + len(block)
            buffered_blocks = (
                [*buffered_blocks, block] if stream.tell() <= KEPT_BYTES else []
            )
    except ValueError:
        return Content("unreadable")
    if not buffered_blocks:
        stream.seek(0)
    return Content(
        "ok", header, n_rows, _chunks(buffered_blocks or read_blocks(stream))
    )


def read_archive(stream: BinaryIO, allow_pickle: bool) -> Content:
    """Read a zip's first member, detecting the format from its content. An empty zip has the status ``no_member``."""
    archive = zipfile.ZipFile(stream)
    if not archive.infolist():
        return Content("no_member")
    member = Member(archive)
    if parquet := member.as_parquet():
        return _read_parquet(parquet)
    if member.is_pickle and allow_pickle:
        table = member.unpickled()
        return Content("ok", table.column_names, len(table), list(_chunks([table])))
    return read_csv(member.stream())


def list_archive(payload: bytes) -> list[tuple[str, int]] | None:
    """Return the name and uncompressed size of each zip member, or None if the zip cannot be opened."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            return [
                (member.orig_filename, member.file_size)
                for member in archive.infolist()
            ]
    except DAMAGE:
        return None


def _read_parquet(parquet: ParquetMember) -> Content:
    """Read a Parquet member without loading it fully: as for CSV, one pass validates and a second yields the chunks."""

    def iter_chunks() -> Iterator[Chunk]:
        return _chunks(
            parquet.tables(range(parquet.n_row_groups), range(len(parquet.header)))
        )

    return Content(
        "ok",
        parquet.header,
        sum(len(chunk.records) for chunk in iter_chunks()),
        iter_chunks(),
    )


def _chunks(tables: Iterable[pa.Table]) -> Iterator[Chunk]:
    return (
        _typed_chunk(batch)
        for table in tables
        for batch in table.to_batches(RECORDS_PER_CHUNK)
        if len(batch)
    )


def _typed_chunk(batch: pa.RecordBatch) -> Chunk:
    strings, times, numbers = [], [], []
    for column in batch.columns:
        is_timestamp = pa.types.is_timestamp(column.type)
        is_numeric = (
            pa.types.is_floating(column.type)
            or pa.types.is_integer(column.type)
            or column.type == pa.bool_()
        )
        # Arrow stores timezone-aware timestamps as UTC, so dropping the timezone leaves UTC values.
        times.append(
            column.cast(_TIME, safe=False) if is_timestamp else pa.nulls(0, _TIME)
        )
        numbers.append(
            column.cast(pa.float64(), safe=False)
            if is_numeric
            else pa.nulls(0, pa.float64())
        )
        strings.append(
            pa.nulls(len(batch), pa.string())
            if is_timestamp or is_numeric
            else column.cast(pa.string())
        )
    row_major_indices = (
        np.arange(len(strings) * len(batch)).reshape(len(strings), -1).T.ravel()
    )
    records = pa.FixedSizeListArray.from_arrays(
        pa.concat_arrays(strings).take(row_major_indices), len(strings)
    )
    return Chunk(records.cast(_TEXTS), nest(times), nest(numbers))
