"""Helpers for small metadata files and plain outputs on any file system available to the Spark session."""

import json
import re
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from telegrid.errors import StorageError


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host that Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an Arrow-compatible URI."""
    return re.sub("^s3[an]:", "s3:", quote(qualify_path(spark, path), safe=":/@"))


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to an Arrow file system and the path within it, for use on executors."""
    return fs.FileSystem.from_uri(to_arrow_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_unused(spark: SparkSession, path: str) -> None:
    """Raise ``StorageError`` if ``path`` already exists."""
    if exists(spark, path):
        raise StorageError(f"{path} exists already; choose a new output folder.")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically. Never overwrites an existing file."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def is_recorded(spark: SparkSession, path: str, content: Any) -> bool:
    """Return whether ``record`` has written the JSON file. Raises ``StorageError`` if it differs from ``content``."""
    file_exists, (folder, _, name) = exists(spark, path), path.removesuffix(
        ".json"
    ).rpartition("/")
    if file_exists and read_json(spark, path) != json.loads(
        json.dumps(content, default=str)
    ):
        raise StorageError(
            f"The work in {folder} was begun with other {name}; choose a new folder."
        )
    return file_exists


def record(spark: SparkSession, path: str, content: Any) -> None:
    """Save ``content`` as JSON on the first run, and validate that later runs on the same folder match it."""
    if not is_recorded(spark, path, content):
        write_json(spark, path, content)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit a staged file or folder by renaming it to its final path, which must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise StorageError(
            f"{path} exists already; another run has written to this folder."
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back. Never overwrites an existing folder."""
    require_unused(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
