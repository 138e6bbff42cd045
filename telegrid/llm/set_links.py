"""Count exact Jaccard similarity links per set within each cluster, without materializing the pairs.

Sets in a large cluster are delta-encoded against its centre, the elements found in a majority of its sets. Elements
unique to one set only need to be counted, so sets that are otherwise identical, such as pages from one template,
collapse into one *profile*. By the triangle inequality, all profiles within half the maximum Jaccard distance of the
centre (the *core*) are linked to each other and need no comparison. Pairs involving the other profiles (the *rim*) are
compared in tiles, each pairing two size-bounded blocks. A dense cluster is compared as a whole. A sparse one, such as
a chain of revisions, is compared per bucket: each pair is counted only in its first shared bucket, and the cost
scales with the number of candidate pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from telegrid.llm.batches import (
    flatten_lists,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    rebatch_by_key,
)
from telegrid.operators.components import min_reachable_nodes
from telegrid.workspace import broadcast_if_small, materialize, spread, get_parallelism

CENTRED_FROM = 16
BLOCK_SETS, BLOCK_ELEMENTS = 1_024, 2**18

_LEAST_BLOCK_SETS = 64
_MATRIX_CELLS = 2**22
# Approximate cost of replicating a profile to one more tile, in pairwise comparisons.
_HANDOVER_PAIRS = 64


def find_exact_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``key``, ``n_links`` and ``other`` rows for sets with at least one similar set in their cluster.

    ``sets`` must be checkpointed and have ``cluster``, ascending ``buckets``, a unique ``key``, distinct ``elements``
    and a ``weight``. Two profiles are guaranteed to be compared if their lowest-key sets share a bucket. Summing
    ``n_links`` per key gives the total weight of its linked sets. The edges from ``key`` to ``other`` have the same
    connected components as the full link graph.
    """
    members = materialize(_build_set_profiles(sets, threshold))
    by_profile = members.groupBy(
        "cluster", "profile", "size", "n_changes", "changes", "in_core"
    )
    representative_aggs = F.min("key").alias("key"), min_by("buckets", "key").alias(
        "buckets"
    )
    profiles = materialize(
        by_profile.agg(*representative_aggs, F.sum("weight").alias("weight"))
    )
    links = materialize(_find_profile_links(profiles, threshold))
    totals = links.groupBy("profile", col("key").alias("other")).agg(
        F.sum("n_links").alias("n_links")
    )

    # A self-linked profile counts each of its sets as its own match, so subtract that set's weight.
    size = col("size")
    n_unique = col("n_changes") - F.size("changes")
    self_weight = when(
        (size - n_unique) / (size + n_unique) >= threshold, col("weight")
    ).otherwise(0)
    return (
        members.join(broadcast_if_small(totals), "profile")
        .select("key", (col("n_links") - self_weight).alias("n_links"), "other")
        .filter(col("n_links") > 0)
        .union(links.filter(col("key") != col("other")).select("key", lit(0), "other"))
    )


def _build_set_profiles(sets: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's ``size``, ``n_changes`` from the centre, non-unique ``changes`` and ``profile``."""
    large_clusters = (
        sets.groupBy("cluster")
        .agg(count("*").alias("n_sets"))
        .filter(col("n_sets") >= CENTRED_FROM)
    )
    sets = sets.withColumn("holder", xxhash64("key"))
    frequency = col("n_holders")
    element_counts = materialize(
        sets.join(broadcast_if_small(large_clusters), "cluster")
        .select("cluster", "n_sets", "holder", explode("elements").alias("element"))
        .groupBy("cluster", "n_sets", "element")
        .agg(count("*").alias("n_holders"), F.min("holder").alias("holder"))
    )
    # Each centre element occurs in more than half the sets, so a centre is smaller than twice the mean set size.
    centres = (
        element_counts.filter(2 * frequency > col("n_sets"))
        .groupBy("cluster")
        .agg(_collect_elements("centre"))
    )
    singletons = (
        element_counts.filter(frequency == 1)
        .groupBy("cluster", "holder")
        .agg(_collect_elements("private"))
    )

    changes = concat(
        array_except("elements", "centre"), array_except("centre", "elements")
    )
    non_unique_changes = sort_array(
        coalesce(array_except("changes", "private"), "changes")
    )
    distance = (
        2 * col("n_changes") / (col("size") + col("centre_size") + col("n_changes"))
    )
    profile_hash = unhex(
        sha2(to_json(struct("cluster", "size", "n_changes", "changes")), 256)
    )
    has_centre = col("centre_size").isNotNull()
    return (
        sets.join(broadcast_if_small(centres), "cluster", "left")
        .withColumns({"size": F.size("elements"), "centre_size": array_size("centre")})
        .withColumn("changes", coalesce(changes, "elements"))
        .join(singletons.hint("merge"), ["cluster", "holder"], "left")
        .withColumns({"changes": non_unique_changes, "n_changes": F.size("changes")})
        .select(
            *("cluster", "buckets", "key", "weight", "size", "n_changes", "changes"),
            (has_centre & (distance < (1 - threshold) / 2)).alias("in_core"),
            when(has_centre, profile_hash).otherwise(col("key")).alias("profile"),
        )
    )


def _collect_elements(name: str) -> Column:
    return collect_list("element").alias(name)


def _find_profile_links(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return profile-level links as in ``find_exact_links``, with a ``profile`` column and including self-links."""
    in_core, cost = col("in_core"), col("cost")
    ordered_pairs = count("*") ** 2 - count_if(in_core) ** 2
    cost_agg = (
        when(ordered_pairs > 0, ordered_pairs + _HANDOVER_PAIRS * count("*"))
        .otherwise(0)
        .alias("cost")
    )
    bucket_costs = (
        profiles.withColumn("bucket", explode("buckets"))
        .groupBy("cluster", "bucket")
        .agg(cost_agg)
    )
    core_aggs = (
        F.sum(when(in_core, col("weight"))).alias("core_weight"),
        F.min(when(in_core, col("key"))).alias("core_hub"),
    )
    bucket_totals = bucket_costs.groupBy("cluster").agg(
        F.sum(cost).alias("bucket_cost")
    )
    clusters = broadcast_if_small(
        profiles.groupBy("cluster")
        .agg(cost_agg, *core_aggs)
        .join(bucket_totals, "cluster")
    )
    n_pairs = clusters.agg(F.sum(least(cost, "bucket_cost"))).first()[0] or 0
    # Size blocks to give about two tiles per task, so that even a single cluster uses the full parallelism.
    block_size = min(
        max(
            math.sqrt(n_pairs / get_parallelism(profiles.sparkSession)) / 2,
            _LEAST_BLOCK_SETS,
        ),
        BLOCK_SETS,
    )

    buckets = when(col("bucket_cost") < cost, col("buckets")).otherwise(lit([0]))
    profiles = profiles.join(clusters, "cluster").withColumn("buckets", buckets)
    members = profiles.select("*", posexplode("buckets").alias("place", "bucket"))
    block_counts = members.groupBy("cluster", "bucket").agg(
        _count_blocks(~in_core, block_size).alias("rim_blocks"),
        _count_blocks(in_core, block_size).alias("core_blocks"),
    )
    members = members.join(broadcast_if_small(block_counts), ["cluster", "bucket"])
    tile_links = (
        spread(
            _in_tiles(
                members.withColumn("earlier", F.slice("buckets", 1, col("place")))
            ),
            "tile",
        )
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, threshold),
            "profile binary, key binary, n_links bigint, other binary",
        )
        .filter(col("n_links") > 0)
    )
    return tile_links.union(
        profiles.filter(in_core).select("profile", "key", "core_weight", "core_hub")
    )


def _count_blocks(chosen: Column, block_size: float) -> Column:
    block_fraction = greatest(F.size("changes") / BLOCK_ELEMENTS, lit(1 / block_size))
    return ceil(F.sum(when(chosen, least(block_fraction, lit(1))).otherwise(0)))


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles: core blocks pair with rim blocks, and rim blocks pair with all blocks."""
    in_core = col("in_core")
    n_rim = col("rim_blocks")
    n_core = col("core_blocks")
    block = when(in_core, n_rim + pmod(xxhash64("key"), n_core)).otherwise(
        pmod(xxhash64("key"), n_rim)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_rim).otherwise(n_rim + n_core) - 1
    )
    block_pair = (func("block", "partner").cast("string") for func in (least, greatest))
    return (
        members.filter(n_rim > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            concat_ws(":", F.hex("cluster"), F.hex("bucket"), *block_pair).alias(
                "tile"
            ),
            (col("block") <= col("partner")).alias("is_row"),
            (col("block") >= col("partner")).alias("is_column"),
            *("profile", "key", "weight", "size", "n_changes", "changes", "earlier"),
        )
    )


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, offsets in rebatch_by_key(batches, "tile"):
        tile_results = [
            _compare(members[start:end], threshold) for start, end in pairwise(offsets)
        ]
        n_links, roots = map(np.concatenate, zip(*tile_results, strict=True))
        root_keys = members["key"].take(roots + offsets[parent_indices(offsets)])
        key_columns = {name: members[name] for name in ("profile", "key")}
        yield pa.record_batch({**key_columns, "n_links": n_links, "other": root_keys})


def _compare(tile: pa.RecordBatch, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's total linked weight within the tile and the lowest index in its connected component."""
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_row", "is_column")
    )
    weight, size, n_changes = (
        tile[name].to_numpy() for name in ("weight", "size", "n_changes")
    )
    sym_diff_sizes = (
        n_changes[rows, None]
        + n_changes[columns]
        - 2 * _intersection_sizes(*flatten_lists(tile["changes"]), rows, columns)
    )
    size_sums = size[rows, None] + size[columns]
    is_first_bucket = (
        _intersection_sizes(*flatten_lists(tile["earlier"]), rows, columns) == 0
    )
    linked = is_first_bucket & (
        (size_sums - sym_diff_sizes) / (size_sums + sym_diff_sizes) >= threshold
    )
    n_links = np.zeros(len(tile), np.int64)
    n_links[rows], n_links[columns] = linked @ weight[columns], weight[rows] @ linked
    row_indices, column_indices = np.nonzero(linked)
    return n_links, min_reachable_nodes(
        len(tile), rows[row_indices], columns[column_indices]
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between row and column lists using incidence matrix products."""
    order = np.argsort(values)
    counts = np.diff(run_starts(values[order]), append=len(values))
    list_indices = parent_indices(offsets)[order][np.repeat(counts > 1, counts)]
    shared_offsets = sizes_to_offsets(counts[counts > 1])
    overlaps = np.zeros((len(rows), len(columns)))
    chunk_size = _MATRIX_CELLS // len(offsets)
    for start in range(0, len(shared_offsets) - 1, chunk_size):
        bounds = shared_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(offsets) - 1, len(bounds) - 1), np.float32)
        incidence[list_indices[bounds[0] : bounds[-1]], parent_indices(bounds)] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    return np.where(rows[:, None] == columns, np.diff(offsets)[columns], overlaps)
