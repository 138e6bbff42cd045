"""Store web pages in indexed WARC files so that readers fetch only the records they select.

The ``index`` Parquet table holds each record's ``file``, ``offset`` and ``length`` along with its page id, URL and
payload digest. Spark commits the index, so orphaned files from failed task attempts are never listed or read.
"""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sha1,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telegrid.llm.batches import sizes_to_offsets, run_starts, slice_by_size, text_bytes
from telegrid.llm.columns import null_to_empty
from telegrid.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from telegrid.sources import files
from telegrid.workspace import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    estimate_row_bytes,
    spread,
    get_parallelism,
)

MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 2**30

# Records at most GAP_BYTES apart are coalesced into a single read of up to about READ_BYTES.
GAP_BYTES, READ_BYTES = 2**16, 2**21

# Revisits of the same payload are resolved in slices of about this size, distributed across tasks.
SLICE_BYTES = 2**24

_PAGE_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string"
_INDEX_SCHEMA = (
    f"{_PAGE_SCHEMA}, payload_bytes bigint, file string, offset bigint, length bigint"
)
_WRITE_BYTES = 2**21


class WarcArchive:
    """Reads and writes the WARC files and their index in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._location = files.resolve_arrow_path(spark, f"{folder}/records")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        captured_at: datetime | None = None,
    ) -> DataFrame:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to an unused folder and return the index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
        response and the others as revisits. Rows tied for that id are all responses, and null ids sort lowest.
        Null HTML is treated as empty. Other columns are ignored. URLs are stored unchanged in the index and
        percent-encoded in records, where an empty URL reads back as null.
        """
        files.require_unused(self.spark, self.folder)
        (file_system, path), timestamp = self._location, (
            captured_at or datetime.now(UTC)
        ).astimezone(UTC)
        date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
        file_system.create_dir(path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[span]
                for batch in batches
                for span in slice_by_size(text_bytes(batch["payload"]), _WRITE_BYTES)
            )
            for first_chunk in chunks:
                name = f"{uuid.uuid4().hex}.warc.gz"
                with file_system.open_output_stream(
                    f"{path}/{name}", compression=None
                ) as file:
                    file.write(build_warcinfo_record(name, date))
                    for chunk in itertools.chain([first_chunk], chunks):
                        yield _append_records(file, name, chunk, date)
                        if file.tell() >= file_bytes:
                            break

        index = _with_record_types(pages, min_revisit_bytes).mapInArrow(
            write_files, _INDEX_SCHEMA
        )
        return files.write_table(index, f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return the index, with one row per record. Filter or join it to select the records to read."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, selected: DataFrame) -> DataFrame:
        """Read and parse the record for each selected index row. Revisit records have an empty ``payload``."""
        (file_system, path), schema = self._location, StructType.fromDDL(
            f"{_PAGE_SCHEMA}, payload binary"
        )
        arrow_schema = to_arrow_schema(schema)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, offsets, lengths = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                for start, end in itertools.pairwise([*run_starts(names), len(names)]):
                    with file_system.open_input_file(f"{path}/{names[start]}") as file:
                        for members in read_ranges(
                            file, offsets[start:end], lengths[start:end]
                        ):
                            yield pa.RecordBatch.from_pylist(
                                list(map(parse_record, members)), arrow_schema
                            )

        locations = selected.select(
            "file",
            "offset",
            "length",
            floor(col("offset") / READ_BYTES).alias("stretch"),
        )
        ordered = (
            spread(locations, "file", "stretch")
            .drop("stretch")
            .sortWithinPartitions("file", "offset")
        )
        return ordered.mapInArrow(read_files, schema)

    def pages(self, selected: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
        """Read the selected records, resolving each revisit to the payload of its original response.

        Each original is read once for all its revisits, whether or not it is selected. Revisit rows are tiny before
        the join, so Spark cannot detect the skew from a frequently revisited payload. Hot keys are found from the
        index instead and salted, replicating the payload to one slice of its revisits per ``slice_bytes`` of output.
        """
        is_revisit = col("record_type") == "revisit"
        join_keys = ["payload_digest", "slice"]
        n_slices_agg = ceil(F.sum("payload_bytes") / slice_bytes).alias("n_slices")
        revisited = (
            selected.where(is_revisit).groupBy("payload_digest").agg(n_slices_agg)
        )
        hot_keys = broadcast_if_small(revisited.where(col("n_slices") > 1))
        n_slices = coalesce("n_slices", lit(1))

        originals = (
            self.index()
            .where(~is_revisit)
            .join(revisited, "payload_digest")
            .dropDuplicates(["payload_digest"])
        )
        payloads = self.records(originals).join(hot_keys, "payload_digest", "left")
        payloads = payloads.withColumn(
            "slice", explode(sequence(lit(0), n_slices - 1))
        ).select(*join_keys, "payload")
        revisits = (
            self.records(selected.where(is_revisit))
            .drop("payload")
            .join(hot_keys, "payload_digest", "left")
        )
        revisits = revisits.withColumn(
            "slice", pmod(xxhash64("page_id", "url", spark_partition_id()), n_slices)
        )
        # Force a sort-merge join: Spark would estimate payload sizes from the small index rows and broadcast them.
        resolved = (
            spread(revisits, *join_keys)
            .join(payloads.hint("merge"), join_keys, "left")
            .drop("slice", "n_slices")
        )
        return self.records(selected.where(~is_revisit)).unionByName(resolved)


def read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[list[memoryview]]:
    """Read byte ranges sorted by offset, coalescing nearby ranges and yielding one list of buffers per read."""
    ends = offsets + lengths
    starts_new_read = (offsets[1:] - ends[:-1] > GAP_BYTES) | (
        np.diff(offsets // READ_BYTES) > 0
    )
    for ranges in np.split(
        np.column_stack([offsets, ends]), np.flatnonzero(starts_new_read) + 1
    ):
        read_start, read_end = int(ranges[0, 0]), int(ranges[-1, 1])
        content = memoryview(file.read_at(read_end - read_start, read_start))
        yield [content[start:end] for start, end in (ranges - read_start).tolist()]


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": length("payload").cast("bigint"),
        }
    )
    is_revisit = col("original.page_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return _with_originals(hashed_pages, min_revisit_bytes).select(
        "page_id",
        "url",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        col("original.url").alias("referred_url"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Attach the ``original`` page to each page whose payload is duplicated and at least ``min_revisit_bytes`` long.

    If the originals are too large to broadcast, fall back to a shuffle join on the digest. Small pages skip the
    shuffle, as do hot keys, whose total payload size exceeds one task's share. There are fewer hot keys than tasks,
    so they are safe to broadcast.
    """
    is_large = col("payload_bytes") >= min_revisit_bytes
    join_key = "payload_digest"
    latest = F.max(struct("page_id", "url")).alias("original")
    weight = F.sum("payload_bytes").alias("weight")
    groups = (
        pages.where(is_large)
        .groupBy(join_key)
        .agg(latest, weight, count("*").alias("n_pages"))
    )
    originals = materialize(groups.where(col("n_pages") > 1).drop("n_pages"))
    size_bytes, total_weight = originals.agg(
        F.sum(estimate_row_bytes(originals)), zeroifnull(F.sum("weight"))
    ).first()
    if fits_broadcast(size_bytes):
        return pages.join(broadcast(originals.drop("weight")), join_key, "left")

    is_hot = col("weight") > total_weight / get_parallelism(pages.sparkSession)
    hot_keys, regular_keys = (
        originals.where(condition).drop("weight") for condition in (is_hot, ~is_hot)
    )
    broadcast_joined = pages.join(broadcast(hot_keys), join_key, "left")
    skip_shuffle = ~is_large | col("original").isNotNull()
    shuffle_joined = (
        broadcast_joined.where(~skip_shuffle)
        .drop("original")
        .join(regular_keys.hint("merge"), join_key, "left")
    )
    return broadcast_joined.where(skip_shuffle).unionByName(shuffle_joined)


def _append_records(
    file: pa.NativeFile, name: str, pages: pa.RecordBatch, date: str
) -> pa.RecordBatch:
    """Write the pages' records and return their index rows."""
    members = [build_page_record(page, date) for page in pages.to_pylist()]
    offsets = file.tell() + sizes_to_offsets(list(map(len, members)))
    file.write(b"".join(members))
    metadata = pages.drop_columns(["referred_url", "payload"])
    locations = {
        "file": [name] * len(pages),
        "offset": offsets[:-1],
        "length": np.diff(offsets),
    }
    return pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns, strict=True)) | locations
    )
