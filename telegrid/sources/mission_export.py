"""Export samples as a mission folder, one ``channels/channel_N.zip`` per channel, for tools that expect that layout.

A zip has a single writer, so each channel is written by one task, which streams it one row group at a time.
"""

import itertools
import pickle
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from telegrid.functions.channels import feature_name
from telegrid.sources import files
from telegrid.sources.deliveries import ARCHIVE_FOLDER
from telegrid.workspace import spread

# Spark's Arrow batches have 10,000 rows by default.
BATCHES_PER_ROW_GROUP = 25


def export_mission_folder(
    samples_df: DataFrame, root: str, pickle_condition: Column | None = None
) -> None:
    """Write each channel's ``ts`` and ``reading``, unchanged and sorted by time, to a single-member archive.

    The member is an uncompressed zip entry holding a Parquet file, which allows partial reads. Channels whose
    ``channel_id`` matches ``pickle_condition`` are written as a pickled pandas DataFrame indexed by time instead.
    Each archive is written atomically.
    """
    spark = samples_df.sparkSession
    folder = f"{root}/{ARCHIVE_FOLDER}"
    files.require_unused(spark, folder)
    files.make_folder(spark, folder)
    file_system, path = files.resolve_arrow_path(spark, folder)

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (channel_id, as_pickle), chunks in itertools.groupby(
            _split_by_channel(batches), itemgetter(0)
        ):
            name, temp_path = (
                feature_name(channel_id),
                f"{path}/.draft-{uuid.uuid4().hex}",
            )
            row_groups = itertools.batched(
                map(itemgetter(1), chunks), BATCHES_PER_ROW_GROUP
            )
            tables = (
                pa.Table.from_batches(group).rename_columns(["time", name])
                for group in row_groups
            )
            write, suffix = (
                (_write_pickle, "pkl") if as_pickle else (_write_parquet, "parquet")
            )
            with (
                file_system.open_output_stream(temp_path, compression=None) as stream,
                zipfile.ZipFile(stream, "w") as archive,
                archive.open(f"{name}.{suffix}", "w", force_zip64=True) as member,
            ):
                write(tables, member)
            file_system.move(temp_path, f"{path}/{name}.zip")
            yield pa.record_batch({"channel_id": [channel_id]})

    export_df = samples_df.select(
        "channel_id",
        "ts",
        "reading",
        coalesce(lit(pickle_condition), lit(False)).alias("pickled"),
    )
    sorted_df = spread(export_df, "channel_id").sortWithinPartitions("channel_id", "ts")
    sorted_df.mapInArrow(write_archives, "channel_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _split_by_channel(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches at channel boundaries, yielding each chunk keyed by ``(channel_id, pickled)``."""
    for batch in batches:
        _, starts, counts = np.unique(
            batch["channel_id"], return_index=True, return_counts=True
        )
        for chunk in map(batch.slice, starts, counts):
            yield (
                chunk["channel_id"][0].as_py(),
                chunk["pickled"][0].as_py(),
            ), chunk.select(["ts", "reading"])


def _write_parquet(tables: Iterator[pa.Table], member: BinaryIO) -> None:
    first = next(tables)
    with pq.ParquetWriter(
        member, first.schema, compression="zstd", use_dictionary=False
    ) as writer:
        for table in itertools.chain([first], tables):
            writer.write_table(table)


class _PickleProxy:
    """A proxy that unpickles as the object described by the given ``__reduce__`` tuple."""

    def __init__(self, *reduce_value: object) -> None:
        self.recipe = reduce_value

    def __reduce__(self) -> tuple:
        return self.recipe


def _write_pickle(tables: Iterator[pa.Table], member: BinaryIO) -> None:
    """Write a pickle whose parts are concatenated on load, so the writer never holds the full DataFrame in memory."""
    parts = _PickleProxy(
        list, (), None, (table.to_pandas().set_index("time") for table in tables)
    )
    pickler = pickle.Pickler(member, protocol=4)
    pickler.fast = True
    pickler.dump(_PickleProxy(pd.concat, (parts,)))
