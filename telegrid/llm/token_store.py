"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each task writes one sorted range partition to size-bounded seekable Zstandard files in ``shards``. A shard contains
token ids as two- or four-byte little-endian integers, followed by an index that starts on a new frame: an Arrow IPC
stream of each document's ``doc_id`` and ``n_tokens``. The ``manifest`` Parquet table lists the shards in order.
Spark commits it last, so orphaned files from failed task attempts are never listed or read.
"""

import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    left,
    lit,
    rank,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from telegrid.llm import seekable
from telegrid.llm.batches import (
    sizes_to_offsets,
    run_starts,
    slice_by_size,
    split_text_batches,
    to_binary,
)
from telegrid.llm.columns import count_below, null_to_empty
from telegrid.llm.encoding import ENCODING_SLICE_BYTES, Encoder
from telegrid.llm.sharing import cache_per_worker
from telegrid.sources import files
from telegrid.workspace import broadcast_if_small, spread, get_parallelism

# Roll over to a new shard at either limit. The document limit bounds the shard index, which a task holds in memory.
SHARD_BYTES, SHARD_DOCUMENTS = 2**30, 2**21

_SHARDS_SCHEMA = (
    "file string, number bigint, first_doc_id bigint, last_doc_id bigint, "
    "n_documents bigint, n_tokens bigint, id_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
_TOKENS_PER_READ = 2**20
_SORT_PREFIX_LENGTH = 32


def write_token_store(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    eos_id: int,
    *,
    by_word: bool = False,
    frame_bytes: int = seekable.FRAME_BYTES,
    shard_bytes: int = SHARD_BYTES,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write to a new folder in ``doc_id`` order and return the manifest.

    ``by_word`` is passed to ``Encoder``. Null or empty text is stored as just ``eos_id``. No rows are dropped:
    duplicate ids are ordered by text prefix and then text hash, and null ids sort first. Other columns are ignored.
    Documents are never split across shards, so a shard may exceed its limits by up to one encoded chunk.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    files.require_unused(spark, folder)
    file_system, path = files.resolve_arrow_path(spark, f"{folder}/shards")
    file_system.create_dir(path)
    get_encoder = cache_per_worker(
        spark, lambda: Encoder(Tokenizer.from_str(tokenizer_json), by_word=by_word)
    )
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )

    def write_shard(
        writer: seekable.SeekableWriter, chunks: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        """Write chunks until the shard is full, then append and return its index."""
        index_batches, n_bytes, n_documents = [], 0, 0
        for chunk in chunks:
            ids, offsets = get_encoder().encode(chunk["text"])
            writer.write(
                content := np.insert(
                    ids.astype(f"<u{id_bytes}"), offsets[1:], eos_id
                ).tobytes()
            )
            # Copy the document ids, because a slice would keep all of the batch's text in memory.
            doc_ids = pa.concat_arrays([chunk["doc_id"]])
            index_batches.append(
                pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1})
            )
            n_bytes = n_bytes + len(content)
            n_documents = n_documents + len(chunk)
            if n_bytes >= shard_bytes or n_documents >= shard_documents:
                break
        writer.end_frame()
        writer.write(_serialize_batch(index := pa.concat_batches(index_batches)))
        writer.finish()
        return index

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_text_batches(batches, ENCODING_SLICE_BYTES)
        for shard_number, first_chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            name = f"{uuid.uuid4().hex}.zst"
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None
            ) as file:
                index = write_shard(
                    seekable.SeekableWriter(file, frame_bytes),
                    itertools.chain([first_chunk], chunks),
                )
            yield _manifest_row(name, shard_number, index, id_bytes)

    shards = _range_partition(documents).mapInArrow(write_shards, _SHARDS_SCHEMA)
    # An unpartitioned window is safe here because there is only one row per shard.
    window = Window.orderBy("number")
    positions = {
        "start": F.sum("n_tokens").over(window) - col("n_tokens"),
        "number": rank().over(window) - 1,
    }
    manifest = shards.withColumns(
        {name: position.cast("bigint") for name, position in positions.items()}
    )
    return files.write_table(manifest, f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``requested_ids``. Each is returned once.

    The output columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids`` (little-endian
    32-bit integers). Only frames containing the documents are read, and a corrupt frame raises an error.
    Requested ids that are null or not in the store are ignored.
    """
    file_system, path = files.resolve_arrow_path(spark, f"{folder}/shards")
    manifest = spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in itertools.pairwise(
                [*run_starts(batch["start"].to_numpy()), len(batch)]
            ):
                shard = batch[start : start + 1].to_pylist()[0]
                with file_system.open_input_file(f"{path}/{shard['file']}") as file:
                    doc_ids = batch["doc_id"][start:end] if "doc_id" in shard else None
                    yield from _read_shard(
                        seekable.SeekableReader(file), shard, doc_ids
                    )

    if requested_ids is None:
        return spread(manifest).mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
    shards_with_ids = manifest.dropna(subset="last_doc_id")
    bounds = sorted(shards_with_ids.select("last_doc_id").toArrow()[0].to_pylist())
    # Duplicate ids can span shards, so a shard starting with the previous shard's last id maps to that range too.
    range_ids = array(
        *(count_below(bounds, col(name)) for name in ("first_doc_id", "last_doc_id"))
    )
    shards = shards_with_ids.withColumn("range", explode(array_distinct(range_ids)))
    distinct_ids = (
        requested_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    lookups = (
        distinct_ids.withColumn("range", count_below(bounds, col("doc_id")))
        .join(broadcast_if_small(shards), "range")
        .filter(col("doc_id").between(col("first_doc_id"), col("last_doc_id")))
    )
    return (
        spread(lookups, "number")
        .sortWithinPartitions("number", "doc_id")
        .mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
    )


def _range_partition(documents: DataFrame) -> DataFrame:
    """Range-partition and sort rows into storage order, keeping partitions even despite skewed ids or duplicates.

    Range boundaries are sampled from the sort keys, so the keys must be short. The input partition id splits up
    identical rows and, unlike a random salt, is deterministic across task retries.
    """
    rows = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_keys = "doc_id", left("text", lit(_SORT_PREFIX_LENGTH)), xxhash64("text")
    partitioned = rows.withColumn("source", spark_partition_id()).repartitionByRange(
        get_parallelism(documents.sparkSession), *sort_keys, "source"
    )
    return partitioned.drop("source").sortWithinPartitions(*sort_keys)


def _manifest_row(
    name: str, shard_number: int, index: pa.RecordBatch, id_bytes: int
) -> pa.RecordBatch:
    sizes = {
        "n_documents": [len(index)],
        "n_tokens": [pc.sum(index["n_tokens"])],
        "id_bytes": [id_bytes],
    }
    id_range = {
        "first_doc_id": pa.repeat(pc.min(index["doc_id"]), 1),
        "last_doc_id": index["doc_id"][-1:],
    }
    return pa.record_batch(
        {"file": [name], "number": [shard_number], **id_range, **sizes}
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read_shard(
    reader: seekable.SeekableReader, shard: dict, doc_ids: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    id_bytes = shard["id_bytes"]
    index_offset = np.array([shard["n_tokens"] * id_bytes])
    index = pa.ipc.open_stream(
        reader.read(index_offset, reader.size - index_offset)
    ).read_next_batch()
    index = index.add_column(
        1, "start", pa.array(shard["start"] + sizes_to_offsets(index["n_tokens"])[:-1])
    )
    if doc_ids is not None:
        index = index.filter(pc.is_in(index["doc_id"], doc_ids))
    starts = index["start"].to_numpy() - shard["start"]
    sizes = index["n_tokens"].to_numpy()
    for chunk in slice_by_size(sizes, _TOKENS_PER_READ):
        ids = np.frombuffer(
            reader.read(starts[chunk] * id_bytes, sizes[chunk] * id_bytes),
            f"<u{id_bytes}",
        )
        yield index[chunk].append_column(
            "packed_ids", to_binary(ids.astype("<u4"), sizes_to_offsets(sizes[chunk]))
        )
