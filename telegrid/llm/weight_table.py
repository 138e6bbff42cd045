"""Sum the weights of each text's keys using a lookup table that may far exceed a task's memory.

The table is stored in the shared directory. Its most frequent entries are cached for every task, so hot keys are
never shuffled. The rest are hash-partitioned into shards of bounded size. Each text sends one request row per shard
with its cache misses and gets a partial sum back, so neither the texts nor the table are shuffled. Weights are
stored in fixed point, which makes sums independent of aggregation order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    rint,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from telegrid.llm.batches import (
    flat_bytes,
    parent_indices,
    lookup_sorted,
    iter_with_memory_release,
    run_starts,
    slice_by_size,
    segment_sums,
    text_bytes,
    split_text_batches,
    to_binary,
)
from telegrid.llm.sharing import discarding_shuffles, cache_per_worker
from telegrid.sources import files
from telegrid.workspace import new_run_path, spread, get_parallelism

# Maximum cached entries per task, and target entries per shard. An entry with two weights takes 16 bytes.
HELD_ENTRIES, SHARD_ENTRIES = 2**20, 2**21

# A key packs two 32-bit hashes into one integer.
HALF_BITS = 32
HALF_MASK = 2**HALF_BITS - 1

_HELD = -1
_UNITS = 2**24
# Keys are shortened to this many bytes within a shard. The false positive rate is about 1 in 500,000.
_SHORT_KEY_BYTES = 5
_SHORT_KEY_SHIFT = 8 * _SHORT_KEY_BYTES - HALF_BITS
# Cached entries are selected by whole frequency buckets to avoid a sort.
_BANDS_PER_DOUBLING = 8
_SHARDS_PER_TASK = 4
_REQUEST_BYTES = 2**21
_READ_ENTRIES, _PAGE_BUFFER_BYTES = 2**16, 2**20

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class _Shard(NamedTuple):
    """Sorted ``keys`` and one array per weight column, each with a trailing zero for missing keys."""

    keys: np.ndarray
    weights: dict[str, np.ndarray]

    def totals(self, indices: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: segment_sums(weights[indices], offsets)
            for name, weights in self.weights.items()
        }


@dataclass(frozen=True)
class WeightTable:
    """A handle to a stored table: its location, weight column ``names`` and shard layout."""

    file_system: fs.FileSystem
    path: str
    names: tuple[str, ...]
    n_held: int
    n_rare: int
    n_shards: int

    @classmethod
    def write(
        cls, entries: DataFrame, frequencies: DataFrame, max_cached: int = HELD_ENTRIES
    ) -> "WeightTable":
        """Write ``entries``, which have a unique ``key``, its frequency ``n``, and weights of magnitude below 128.

        ``frequencies`` contains only their ``n`` column, which is often much cheaper to compute.
        """
        spark = entries.sparkSession
        names = tuple(entries.drop("key", "n").columns)
        bucket = floor(log2("n") * _BANDS_PER_DOUBLING)
        n_entries = 0
        n_cached = 0
        min_hot_bucket = math.inf
        for bucket_id, size in sorted(
            frequencies.groupBy(bucket).count().collect(), reverse=True
        ):
            n_entries += size
            if n_entries <= max_cached:
                n_cached, min_hot_bucket = n_entries, bucket_id
        n_shards = math.ceil((n_entries - n_cached) / SHARD_ENTRIES)

        upper = shiftrightunsigned("key", HALF_BITS)
        lower = col("key").bitwiseAND(HALF_MASK)
        short_key = shiftleft(upper, _SHORT_KEY_SHIFT).bitwiseXOR(lower)
        is_hot = bucket >= min_hot_bucket
        sharded_df = entries.select(
            when(is_hot, _HELD)
            .otherwise((upper + lower) % max(n_shards, 1))
            .alias("shard"),
            when(is_hot, col("key")).otherwise(short_key).alias("key"),
            *(rint(col(name) * _UNITS).cast("int").alias(name) for name in names),
        )
        output_dir = new_run_path(spark, "weights")
        with discarding_shuffles(spark):
            sorted_df = spread(sharded_df, "shard").sortWithinPartitions(
                "shard", "key", *names
            )
            sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
        return cls(
            *files.resolve_arrow_path(spark, output_dir),
            names,
            n_cached,
            n_entries - n_cached,
            n_shards,
        )

    def totals(self, texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Count (``n_entries``) and sum the weights of the keys that ``extract_keys`` finds in each ``text``.

        Returns one row per binary ``key``. Rows that share a ``key`` must have the same ``text``.
        """
        spark = texts.sparkSession
        sums_ddl = ", ".join(f"{name} double" for name in ("n_entries", *self.names))
        probe = partial(
            self._ask, cache_per_worker(spark, partial(self._read, _HELD)), extract_keys
        )
        partials = texts.select("key", "text").mapInArrow(
            probe, f"key binary, {sums_ddl}, shard bigint, wanted binary"
        )
        if self.n_shards:
            # Salt the partition key so that several tasks share each shard when there are few shards.
            salt = pmod(
                xxhash64("key"),
                lit(
                    math.ceil(_SHARDS_PER_TASK * get_parallelism(spark) / self.n_shards)
                ),
            )
            by_shard = partials.repartition(
                get_parallelism(spark), "shard", salt
            ).sortWithinPartitions("shard")
            partials = by_shard.mapInArrow(self._answer, f"key binary, {sums_ddl}")
        n_copies = count_if(col("n_entries") > 0)
        weights = (
            (F.sum(name) / greatest(n_copies, lit(1)) / _UNITS).alias(name)
            for name in self.names
        )
        return partials.groupBy("key").agg(
            F.max("n_entries").alias("n_entries"), *weights
        )

    def _read(self, shard: int) -> _Shard:
        if shard == _HELD and not self.n_held:
            return _Shard(
                np.zeros(0, np.int64), dict.fromkeys(self.names, np.zeros(1, np.int32))
            )
        file_infos = self.file_system.get_file_info(
            fs.FileSelector(f"{self.path}/shard={shard}")
        )
        paths = sorted(
            info.path for info in file_infos if info.base_name.startswith("part-")
        )
        n_rows = sum(
            pq.read_metadata(path, filesystem=self.file_system).num_rows
            for path in paths
        )
        end = 0
        # Fill preallocated arrays batch by batch to avoid having two copies of the shard in memory.
        columns = {"key": np.empty(n_rows, np.int64)} | {
            name: np.zeros(n_rows + 1, np.int32) for name in self.names
        }
        for path in paths:
            with pq.ParquetFile(
                path, filesystem=self.file_system, buffer_size=_PAGE_BUFFER_BYTES
            ) as file:
                for batch in file.iter_batches(_READ_ENTRIES, use_threads=False):
                    start, end = end, end + len(batch)
                    for name, values in columns.items():
                        values[start:end] = batch[name].to_numpy()
        return _Shard(columns.pop("key"), columns)

    def _ask(
        self,
        get_cache: Callable[[], _Shard],
        extract_keys: KeyExtractor,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each text, yield one row of cached weight sums and one request row per shard that its misses map to."""
        for batch in split_text_batches(batches):
            keys, offsets = extract_keys(batch["text"])
            indices = lookup_sorted(get_cache().keys, keys)
            sums = {
                "n_entries": np.diff(offsets).astype(float),
                **get_cache().totals(indices, offsets),
            }
            shard_ids = [
                int.from_bytes(key) % max(self.n_shards, 1)
                for key in batch["key"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    **sums,
                    "shard": shard_ids,
                    "wanted": [b""] * len(batch),
                }
            )
            if self.n_shards:
                yield self._requests(
                    batch["key"],
                    parent_indices(offsets)[indices < 0],
                    keys[indices < 0],
                )

    def _requests(
        self, text_keys: pa.Array, text: np.ndarray, keys: np.ndarray
    ) -> pa.RecordBatch:
        upper = keys >> HALF_BITS & HALF_MASK
        lower = keys & HALF_MASK
        request_ids = text * self.n_shards + (upper + lower) % self.n_shards
        order = np.argsort(request_ids)
        starts = run_starts(request_ids[order])
        text, shard = np.divmod(request_ids[order[starts]], self.n_shards)
        short_keys = (
            (upper << _SHORT_KEY_SHIFT ^ lower)[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        payload = to_binary(
            short_keys[:, :_SHORT_KEY_BYTES].flatten(),
            np.append(starts, len(keys)) * _SHORT_KEY_BYTES,
        )
        zero_sums = dict.fromkeys(("n_entries", *self.names), np.zeros(len(starts)))
        return pa.record_batch(
            {
                "key": text_keys.take(text),
                **zero_sums,
                "shard": shard,
                "wanted": payload,
            }
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the weights of the ``wanted`` keys to each row. The input must be sorted by shard."""
        for shard_id, requests in groupby(
            _split_by_shard(iter_with_memory_release(batches)),
            lambda batch: batch["shard"][0].as_py(),
        ):
            yield from self._looked_up(self._read(shard_id), requests)

    def _looked_up(
        self, shard: _Shard, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in requests:
            payload, offsets = flat_bytes(batch["wanted"])
            keys = (
                np.pad(
                    payload.reshape(-1, _SHORT_KEY_BYTES),
                    ((0, 0), (0, 8 - _SHORT_KEY_BYTES)),
                )
                .view("<i8")
                .ravel()
            )
            shard_sums = shard.totals(
                lookup_sorted(shard.keys, keys), offsets // _SHORT_KEY_BYTES
            )
            sums = {
                name: batch[name].to_numpy() + shard_sums[name] for name in self.names
            }
            yield pa.record_batch(
                {"key": batch["key"], "n_entries": batch["n_entries"], **sums}
            )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            shard_rows = batch[start:end]
            yield from (
                shard_rows[chunk]
                for chunk in slice_by_size(
                    text_bytes(shard_rows["wanted"]), _REQUEST_BYTES
                )
            )
