"""Connected components by iterative graph contraction.

In each iteration, every partition merges the nodes connected by its local edges. A node that appears in several
partitions is assigned the candidate root with the smallest hash. This removes at least a constant fraction of the
nodes, so a chain of any length takes a logarithmic number of iterations, each on a smaller graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from telegrid.workspace import materialize

# Coalesce small partitions up to this size, since a task with more edges can contract more of them.
EDGES_PER_TASK = 250_000


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given undirected edges (``node``, ``other``)."""
    contractions = []
    node_type = dict(nodes_df.dtypes)["node"]
    edges_df = materialize(edges_df.filter(col("node") != col("other")).distinct())
    while n_tasks := math.ceil(edges_df.count() / EDGES_PER_TASK):
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(len(contractions)))
            for endpoint in ("node", "other")
        }
        mapping_df = materialize(
            edges_df.coalesce(n_tasks)
            .withColumns(ranks)
            .mapInArrow(
                _merge_locally, f"source {node_type}, target {node_type}, rank bigint"
            )
            .groupBy("source")
            .agg(F.min(struct("rank", "target"))["target"].alias("target"))
        )
        contractions.append(mapping_df)
        if n_tasks == 1:
            break
        remapped_df = edges_df.join(mapping_df.toDF("node", "left"), "node").join(
            mapping_df.toDF("other", "right"), "other"
        )
        edges_df = materialize(
            remapped_df.filter(col("left") != col("right"))
            .select(
                least("left", "right").alias("node"),
                greatest("left", "right").alias("other"),
            )
            .distinct()
        )

    # Compose the mappings in reverse order, smallest first, to keep the total work linear.
    *mappings, labels_df = [
        nodes_df.select(col("node").alias("source"), col("node").alias("target")),
        *contractions,
    ]
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("target", "further"), "target", "left"
        )
        labels_df = joined_df.select(
            "source", coalesce("further", "target").alias("target")
        )
    return labels_df.toDF("node", "component")


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of the nodes 0 to ``n_nodes - 1`` in a task-local graph."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its candidate root, the lowest-ranked node reachable through local edges."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.Table.from_batches(edge_batches)
    tables = (
        edges.select([column, f"{column}_rank"]).rename_columns(["id", "rank"])
        for column in ("node", "other")
    )
    endpoints = pa.concat_tables(tables)
    distinct_nodes = endpoints.group_by(["rank", "id"], use_threads=False).aggregate([])
    ranked_nodes = distinct_nodes.sort_by([("rank", "ascending"), ("id", "ascending")])
    src, dst = (
        pc.index_in(endpoints["id"], ranked_nodes["id"]).to_numpy().reshape(2, -1)
    )
    roots = ranked_nodes.take(min_reachable_nodes(len(ranked_nodes), src, dst))
    yield from pa.table(
        {"source": ranked_nodes["id"], "target": roots["id"], "rank": roots["rank"]}
    ).to_batches()
