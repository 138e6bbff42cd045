"""Delivery folder source: ``delivery_<id>/channels/channel_<N>.zip`` plus top-level side files such as ``labels.csv``.

Files are listed and read on the executors. Unlike Spark's binary file source, this detects empty files, keeps
the file listing distributed, and lets a job filter out already ingested files before reading any content.
"""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    format_string,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    url_encode,
    when,
)

from telegrid.errors import MissingDataError, StorageError
from telegrid.sources import files
from telegrid.workspace import spread, get_parallelism, without_size_estimate

ARCHIVE_FOLDER = "channels"
TASK_BYTES = 64 * 2**20

# Each file is represented by a row with either a binary ``payload`` column or these location columns.
LOCATION = ("root_uri", "path")

_ENTRIES = "path string, is_file boolean, n_bytes bigint"
_PLAIN_NAME = r"^[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"
_BUFFER_BYTES = 2**20


class DeliveryFolders:
    """The delivery folders under ``root``. With ``single``, ``root`` itself is treated as delivery 0."""

    def __init__(self, spark: SparkSession, root: str, *, single: bool = False) -> None:
        self.spark = spark
        self.root = root
        self.single = single
        self._uri = files.to_arrow_uri(spark, root)
        self._file_system, self._path = fs.FileSystem.from_uri(self._uri)

    @classmethod
    def restore(
        cls,
        root: str,
        archives: DataFrame | None = None,
        side_files: DataFrame | None = None,
    ) -> "DeliveryFolders":
        """Restore delivery folders from table rows, sanitizing each file name with ``stored_name``."""
        dfs = (
            []
            if archives is None
            else [archives.withColumn("folder", lit(ARCHIVE_FOLDER))]
        )
        dfs += [] if side_files is None else [side_files.withColumn("folder", lit(""))]
        folders = cls(dfs[0].sparkSession, root)
        folders._file_system.create_dir(folders._path)
        for df in dfs:
            folders._write(df.withColumn("file_name", stored_name(col("file_name"))))
        return folders

    def listing(self) -> DataFrame:
        """List all files with ``delivery_id``, delivery-relative ``folder``, ``file_name``, ``n_bytes`` and location."""
        if self._file_system.get_file_info(self._path).type != fs.FileType.Directory:
            raise MissingDataError(f"There is no folder {self.root}.")
        folders_df = without_size_estimate(
            self.spark.range(1, numPartitions=1).select(lit("").alias("path"))
        )
        if not self.single:
            top_level_df = self._entries(folders_df, recursive=False)
            folders_df = spread(
                top_level_df.filter(
                    ~col("is_file") & _delivery_id(col("path")).isNotNull()
                ),
                "path",
            )
        return self.locate(
            self._entries(folders_df, recursive=True).filter("is_file").drop("is_file")
        )

    def locate(self, paths_df: DataFrame) -> DataFrame:
        """Derive the remaining listing columns from each file's root-relative ``path``."""
        parts = split("path", "/")
        start = 0 if self.single else 1
        return paths_df.withColumns(
            {
                "delivery_id": (
                    lit(0).cast("bigint") if self.single else _delivery_id(parts[0])
                ),
                "folder": array_join(
                    F.filter(parts, lambda _, i: i.between(start, size(parts) - 2)), "/"
                ),
                "file_name": element_at(parts, -1),
                "root_uri": lit(self._uri),
            }
        )

    def _entries(self, folders: DataFrame, *, recursive: bool) -> DataFrame:
        file_system, root = self._file_system, self._path

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = [
                    {
                        "path": entry.path[len(root) + 1 :],
                        "is_file": entry.is_file,
                        "n_bytes": entry.size or 0,
                    }
                    for folder in batch["path"].to_pylist()
                    for entry in file_system.get_file_info(
                        fs.FileSelector(f"{root}/{folder}", recursive=recursive)
                    )
                ]
                if entries:
                    yield pa.RecordBatch.from_pylist(entries)

        return folders.mapInArrow(list_folders, _ENTRIES)

    def _write(self, rows: DataFrame) -> None:
        file_system, root = self._file_system, self._path

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    folder = f"{root}/delivery_{file['delivery_id']}/{file['folder']}".rstrip(
                        "/"
                    )
                    file_system.create_dir(folder)
                    with file_system.open_output_stream(
                        f"{folder}/{file['file_name']}", compression=None
                    ) as stream:
                        stream.write(file["payload"])
                yield batch.select(["delivery_id"])

        rows.mapInArrow(write_files, "delivery_id bigint").write.format("noop").mode(
            "append"
        ).save()


def _delivery_id(folder_name: Column) -> Column:
    return regexp_extract(folder_name, r"^delivery_(-?\d+)\z", 1).try_cast("bigint")


def stored_name(name: Column) -> Column:
    """Return a path-safe file name: unchanged if already safe, otherwise its truncated URL encoding plus a hash."""
    escaped = format_string("~%.150s~%.32s", url_encode(name), sha2(name, 256))
    return when(name.rlike(_PLAIN_NAME), name).otherwise(escaped)


def distribute_files(listed: DataFrame) -> DataFrame:
    """Repartition a file listing by path, unless it is already distributed or contains the payloads."""
    return (
        listed if {"payload", "dealt"} & set(listed.columns) else spread(listed, "path")
    )


def distribute_files_in_order(
    listed: DataFrame, *order_cols: Column | str
) -> DataFrame:
    """Range-partition a checkpointed file listing by ``order_cols``, scaling the task count with total file size."""
    n_bytes = listed.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(get_parallelism(listed.sparkSession), math.ceil(n_bytes / TASK_BYTES))
    return listed.repartitionByRange(n_tasks, *order_cols).withColumn(
        "dealt", lit(True)
    )


def open_files(batch: pa.RecordBatch) -> Iterator[BinaryIO]:
    """Yield each file in a batch as a seekable stream, open until the next is requested. Runs on executors."""
    if "payload" in batch.column_names:
        yield from (io.BytesIO(payload.as_buffer()) for payload in batch["payload"])
        return
    roots = {
        uri: fs.FileSystem.from_uri(uri)
        for uri in batch["root_uri"].unique().to_pylist()
    }
    for file in batch.select(LOCATION).to_pylist():
        file_system, root = roots[file["root_uri"]]
        with opened_file(file_system, f"{root}/{file['path']}") as stream:
            yield stream


@contextmanager
def opened_file(file_system: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Open a file as a buffered, seekable stream. Runs on executors."""
    with _open(file_system, path) as native_file:
        yield io.BufferedReader(_StoredFile(native_file), _BUFFER_BYTES)


def _open(file_system: fs.FileSystem, path: str) -> pa.NativeFile:
    return file_system.open_input_file(path)


class _StoredFile(io.RawIOBase):
    """Raises ``StorageError`` on read failures, so the task is retried instead of treating the file as corrupt."""

    def __init__(self, native_file: pa.NativeFile) -> None:
        self._stored, self._position = native_file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._stored.size())[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            content = self._stored.read_at(
                len(buffer), min(self._position, self._stored.size())
            )
        except OSError as error:
            raise StorageError(
                f"A delivered file could not be read: {error}"
            ) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def with_payloads(listed: DataFrame) -> DataFrame:
    """Replace the location columns with each file's bytes as ``payload``, unless that column already exists."""
    if "payload" in listed.columns:
        return listed

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, stream in enumerate(open_files(batch)):
                yield batch.drop_columns(LOCATION).slice(i, 1).append_column(
                    "payload", pa.array([stream.read()])
                )

    return distribute_files(listed).mapInArrow(
        read_files, listed.drop(*LOCATION).withColumn("payload", lit(b"")).schema
    )


def filter_archives(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to the files in each delivery's archive folder."""
    return listing_df.filter(col("folder") == ARCHIVE_FOLDER)


def filter_side_files(listing_df: DataFrame, *names: str) -> DataFrame:
    """Filter a listing to each delivery's top-level files with the given names."""
    return listing_df.filter((col("folder") == "") & col("file_name").isin(*names))
