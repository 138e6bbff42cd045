"""Versioned Parquet tables with atomic, idempotent commits.

A commit writes to a new folder under ``data/`` and then publishes the next numbered manifest under ``_versions/``,
which references that folder. Readers see the previous version until the manifest exists, so partial writes are
never visible and a retried commit is never applied twice. Nothing is overwritten or deleted. Concurrent writers
are not supported.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from telegrid.sources import files
from telegrid.workspace import create_local_df


def _new_write_folder() -> str:
    return f"write=w{uuid.uuid4().hex}"


class _VersionedTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._fields = StructType.fromDDL(schema)
        self._version = 0

    @abstractmethod
    def _folders(self) -> dict[str, str]:
        """Map each current part or partition to its data folder."""

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _latest(self) -> int:
        """Find the latest version by exponential search from the last one seen. Version numbers are contiguous."""
        step = 1
        while step:
            found = files.exists(self.spark, self._version_file(self._version + step))
            self._version, step = (
                (self._version + step, 2 * step)
                if found
                else (self._version, step // 2)
            )
        return self._version

    def _publish(self, base_version: int, **manifest: Any) -> None:
        files.write_json(self.spark, self._version_file(base_version + 1), manifest)

    def _write(self, rows: DataFrame, *, arranged: bool = False) -> str:
        folder = _new_write_folder()
        rows = rows.select(
            [col(field.name).cast(field.dataType) for field in self._fields]
        )
        if self.partition_by and not arranged:
            # Rebalance to avoid small files and split skewed partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(self.partition_by).parquet(f"{self.path}/data/{folder}")
        return folder

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self._fields).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(self._fields.names)

    def pieces(self) -> list[str]:
        """Return the names of the table's current parts or partitions."""
        return list(self._folders())

    def superseded(self) -> list[str]:
        """List folders the current version does not use. A retention job may delete them while no writer is active."""
        active_folders = {
            folder.partition("/")[0] for folder in self._folders().values()
        }
        all_folders = files.glob_paths(self.spark, f"{self.path}/data", "write=*")
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the parts or partitions in ``names``."""
        folders = self._folders()
        return self._read(
            [
                folders[name]
                for name in (folders if names is None else names)
                if name in folders
            ]
        )


class PartTable(_VersionedTable):
    """A table appended to in named parts, such as loads or micro-batches. Each manifest lists only its own part."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._parts: dict[str, str] = {}
        self._versions_read = 0

    def _folders(self) -> dict[str, str]:
        for version in range(self._versions_read + 1, self._latest() + 1):
            self._parts |= files.read_json(self.spark, self._version_file(version))[
                "folders"
            ]
            self._versions_read = version
        return self._parts

    def put(self, part: str, rows: DataFrame) -> None:
        """Commit ``rows`` as ``part``, replacing any data that an interrupted run committed under that name."""
        self._publish(self._latest(), folders={part: self._write(rows)})

    def adopt(self, part: str, staging_path: str) -> None:
        """Like ``put``, but move in data this run already wrote to ``staging_path``. A missing folder means no rows."""
        folder = _new_write_folder()
        for required_path in (staging_path, f"{self.path}/data"):
            files.make_folder(self.spark, required_path)
        files.publish(self.spark, staging_path, f"{self.path}/data/{folder}")
        self._publish(self._latest(), folders={part: folder})


class KeyedTable(_VersionedTable):
    """A table with one current row per key. A commit rewrites only the affected partitions.

    Each commit is identified by a ``source`` and an increasing ``sequence`` number, and is applied at most once.
    Partitions are named by their Hive-style paths, such as ``channel_id=12/period=3``.
    """

    def _current(self) -> dict[str, Any]:
        if version := self._latest():
            return files.read_json(self.spark, self._version_file(version)) | {
                "version": version
            }
        return {"version": 0, "folders": {}, "applied": {}}

    def _folders(self) -> dict[str, str]:
        return self._current()["folders"]

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._latest()

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``."""
        folders = (
            files.read_json(self.spark, self._version_file(version))["folders"]
            if version
            else {}
        )
        return self._read(folders.values())

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether the commit identified by ``source`` and ``sequence`` has already been applied."""
        return self._current()["applied"].get(source, -1) >= sequence

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        partition_values = rows.select(self.partition_by).distinct().collect()
        return [
            "/".join(f"{column}={row[column]}" for column in self.partition_by)
            for row in partition_values
        ]

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        source: str,
        sequence: int = 0,
        *,
        arranged: bool = False,
    ) -> None:
        """Drop ``partitions`` and write ``rows``, which must be the full contents of every partition they belong to.

        Set ``arranged`` to skip the shuffle when the rows are already evenly range-partitioned by the partition columns.
        """
        if self.has_applied(source, sequence):
            return
        manifest = self._current()
        dropped = set(partitions)
        folders = {
            name: folder
            for name, folder in manifest["folders"].items()
            if name not in dropped
        }
        new_folder = self._write(rows, arranged=arranged)
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        for name in (
            files.glob_paths(self.spark, f"{self.path}/data/{new_folder}", pattern)
            if pattern
            else [""]
        ):
            folders[name] = f"{new_folder}/{name}"
        self._publish(
            manifest["version"],
            folders=folders,
            applied={**manifest["applied"], source: sequence},
        )

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        source: str,
        sequence: int = 0,
    ) -> None:
        """Upsert ``rows``. ``merge`` reduces the union of existing and new rows to one row per key.

        ``rows`` is evaluated twice, first to find the affected partitions, so it should be a scan or a checkpoint.
        """
        if self.has_applied(source, sequence):
            return
        affected = self.pieces()
        if affected and self.partition_by:
            affected = self.partitions_of(rows)
        self.replace(
            affected,
            merge(self.read(affected).unionByName(rows) if affected else rows),
            source,
            sequence,
        )
