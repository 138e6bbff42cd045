"""Finding which sets may be similar by the chosen-path recursion (Christiani, Pagh and Sivertsen, 2018).

A set is stood in for by ``TOKENS`` of its elements, one chosen by each of as many hash orders; two sets agree on a
share of them that is about their Jaccard similarity. A bucket is split by sampling 1/threshold of those places on
average, and the sets that hold the same token in a sampled place go on together. A pair at the threshold so
expects to share one child. Small buckets are searched by brute force. Buckets of sets that are all alike cannot
be made small, and become clusters as they are. Enough independent runs go through the same jobs side by side
to reach the recall that is asked for.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from telegrid.llm.batches import flat_bytes, parent_indices, to_binary, rebatch_by_key
from telegrid.llm.sharing import bloom_prefilter
from telegrid.llm.words import splitmix64
from telegrid.operators.components import connected_components, min_reachable_nodes
from telegrid.workspace import (
    fits_broadcast,
    with_join_hint,
    materialize,
    estimate_row_bytes,
)

TOKENS = 128
BRUTE_FORCE_SETS = 512
MAX_DEPTH = 12

_TOKEN_BYTES = 4
# A pair stays a candidate unless its tokens agree less than the threshold by this many standard deviations.
_SLACK_DEVIATIONS = 4
# A large bucket is dense if this many random pairs of its sets are all candidates.
_DENSITY_PROBES = 3
_MEMBERS_PER_TASK = 100_000


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """For non-empty lists of 64-bit hashes: their tokens, and a sketch of one byte per token for comparing them."""
    multipliers = splitmix64(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.column_stack(
        [np.minimum.reduceat(elements * one, offsets[:-1]) for one in multipliers]
    )
    tokens = splitmix64(least.ravel())
    bounds = np.arange(len(offsets)) * TOKENS
    return to_binary(tokens.astype(np.uint32), bounds), to_binary(
        tokens.astype(np.uint8), bounds
    )


def num_runs_for_recall(threshold: float, recall: float) -> int:
    """How many runs find a pair at the threshold with probability ``recall``, even at the greatest depth."""
    certain, extra = divmod(1 / threshold, 1)
    survives = 1.0
    for _ in range(MAX_DEPTH):
        child_lost = 1 - threshold * survives
        survives = 1 - child_lost**certain * (1 - extra + extra * child_lost)
    return (
        1 if survives == 1 else math.ceil(math.log(1 - recall) / math.log(1 - survives))
    )


def find_candidate_clusters(
    sets: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """The ``key``, ``cluster`` and ascending ``buckets`` of every set that may have a similar one.

    Similar sets share a bucket, and a cluster is all that buckets connect. ``sets`` is a checkpoint with a unique
    binary ``key`` and the ``tokens`` and ``sketch`` of ``signatures``. Candidate pairs are never listed: a bucket
    passes on only enough of them to connect its sets, and each connected part counts as a bucket of its own.
    """
    least_agreeing = math.ceil(
        TOKENS * threshold
        - _SLACK_DEVIATIONS * math.sqrt(TOKENS * threshold * (1 - threshold))
    )
    small, dense = _build_leaf_buckets(
        sets, threshold, num_runs_for_recall(threshold, recall), max(least_agreeing, 1)
    )
    found = (
        small.groupBy("path")
        .agg(collect_list("key").alias("keys"))
        .filter(F.size("keys") > 1)
        .select("path", explode("keys").alias("key"))
        .join(sets.select("key", "sketch"), "key")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(
            partial(_brute_force_links, least_agreeing),
            "node binary, other binary, path bigint",
        )
    )
    edges = materialize(reduce(DataFrame.union, dense, found))
    ends = edges.select(
        explode(array("node", "other")).alias("node"),
        xxhash64("path", "other").alias("bucket"),
    )
    nodes = materialize(
        ends.groupBy("node").agg(sort_array(collect_set("bucket")).alias("buckets"))
    )
    return (
        connected_components(nodes, edges.drop("path"))
        .join(nodes, "node")
        .toDF("key", "cluster", "buckets")
    )


def _build_leaf_buckets(
    sets: DataFrame, threshold: float, runs: int, least_agreeing: int
) -> tuple[DataFrame, list[DataFrame]]:
    """The ``path`` and ``key`` of small buckets' members, and edges from dense buckets' members to one of them."""
    members = sets.select(
        "key", "tokens", explode(sequence(lit(1), lit(runs))).alias("path")
    )
    small = []
    dense = []
    cores = sets.sparkSession.sparkContext.defaultParallelism
    for depth in range(1, MAX_DEPTH + 1):
        children = members.withColumn("path", explode(_child_paths(threshold)))
        large = materialize(_find_large_buckets(children, depth, least_agreeing))
        size, n_members, n_open = large.agg(
            F.sum(estimate_row_bytes(large)),
            F.sum("size"),
            count_if(col("hub").isNull()),
        ).first()
        if not n_members:
            small.append(children.select("path", "key"))
            break
        # Members carry their tokens, so where a shuffle is due it takes only those that may be in a large bucket.
        probably_crowded = (
            children
            if fits_broadcast(size)
            else bloom_prefilter(children, large, "path")
        )
        large = with_join_hint(large.drop("size"), size)
        small.append(children.select("path", "key").join(large, "path", "left_anti"))
        n_tasks = max(cores, n_members // _MEMBERS_PER_TASK)
        crowded = materialize(probably_crowded.join(large, "path")).coalesce(n_tasks)
        dense.append(
            crowded.filter(col("hub").isNotNull()).select("key", "hub", "path")
        )
        if not n_open:
            break
        members = crowded.filter(col("hub").isNull()).drop("hub")
    return reduce(DataFrame.union, small), dense


def _child_paths(threshold: float) -> Column:
    """The buckets that a member goes on to. All members of a bucket sample the same places."""
    path = col("path")

    def draw(number: Column | int, choices: int) -> Column:
        return pmod(xxhash64(path, lit(number)), lit(choices)).cast("int")

    def child(number: Column) -> Column:
        token = substring(
            "tokens", draw(number, TOKENS) * _TOKEN_BYTES + 1, lit(_TOKEN_BYTES)
        )
        return xxhash64(path, number, token)

    return transform(
        sequence(lit(1), (1 / threshold + draw(0, 2**30) / 2**30).cast("int")), child
    )


def _find_large_buckets(
    members: DataFrame, depth: int, least_agreeing: int
) -> DataFrame:
    """The ``path`` and ``size`` of buckets too large for brute force; if one is not to be split, a ``hub`` member."""
    aggregates = [F.min("key").alias("hub")]
    hub = col("hub")
    if depth == 1:
        # Nearly every set is alone at this depth, so probing would shuffle all tokens once per run.
        aggregates, hub = [], lit(None).cast("binary")
    elif depth < MAX_DEPTH:
        draws = [
            xxhash64("path", "key", lit(probe)) for probe in range(_DENSITY_PROBES)
        ]
        agreeing = array(
            *(
                _count_sketch_matches(min_by("tokens", draw), max_by("tokens", draw))
                for draw in draws
            )
        )
        aggregates.append(
            when(count("*") > BRUTE_FORCE_SETS, array_min(agreeing)).alias("agreeing")
        )
        hub = when(col("agreeing") >= least_agreeing, hub)
    buckets = members.groupBy("path").agg(count("*").alias("size"), *aggregates)
    return buckets.filter(col("size") > BRUTE_FORCE_SETS).select(
        "path", "size", hub.alias("hub")
    )


def _count_sketch_matches(one: Column, other: Column) -> Column:
    starts = sequence(lit(1), lit(TOKENS * _TOKEN_BYTES), lit(_TOKEN_BYTES))
    width = lit(_TOKEN_BYTES)
    return F.size(
        F.filter(
            starts, lambda at: substring(one, at, width) == substring(other, at, width)
        )
    )


def _brute_force_links(
    least_agreeing: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the sketches within each bucket, and link every member to the first one that candidates lead to."""
    for members, offsets in rebatch_by_key(batches, "path"):
        sketches = flat_bytes(members["sketch"])[0].reshape(-1, TOKENS)
        everyone = np.arange(len(members))
        bucket_end = offsets[1:][parent_indices(offsets)]
        root = one = everyone
        for distance in range(1, np.diff(offsets).max()):
            one = one[one + distance < bucket_end[one]]
            apart = one[root[one] != root[one + distance]]
            alike = apart[
                np.count_nonzero(sketches[apart] == sketches[apart + distance], axis=1)
                >= least_agreeing
            ]
            if len(alike):
                root = min_reachable_nodes(
                    len(root), root[alike], root[alike + distance]
                )[root]
        linked = np.flatnonzero(root != everyone)
        ends = {
            "node": members["key"].take(linked),
            "other": members["key"].take(root[linked]),
        }
        yield pa.record_batch({**ends, "path": members["path"].take(linked)})
