"""Near-duplicate detection using a Jaccard similarity self-join on word n-grams.

Exact duplicates are collapsed first, so a duplicate group costs the same as a single text. ``chosen_paths`` generates
candidate buckets, and ``set_links`` verifies every pair in them on the full shingle sets, so there are no false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    first,
    struct,
    when,
    zeroifnull,
)

from telegrid.llm.batches import map_texts, to_lists, to_structs
from telegrid.llm.chosen_paths import find_candidate_clusters, compute_signatures
from telegrid.llm.columns import null_to_empty, nest_columns, text_key
from telegrid.llm.set_links import find_exact_links
from telegrid.llm.sharing import prefiltered_join
from telegrid.llm.words import Words, rolling_hashes, windows
from telegrid.operators.components import connected_components
from telegrid.workspace import broadcast_if_small, materialize

SHINGLE_WORDS, THRESHOLD, RECALL = 5, 0.8, 0.99


def assign_similarity_classes(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row. Only ``text`` is compared.

    Two rows are linked if their texts are identical or their shingle sets have a Jaccard similarity of at
    least ``threshold``; each link is found with a probability of about ``recall`` or more. ``n_links`` counts
    the other rows that a row is linked to. ``class_id`` is the minimum ``doc_id`` in the row's connected component.

    A text shorter than ``shingle_words`` forms a single shingle. A text without words is linked only to identical
    texts, with null treated as empty. Duplicate rows count like any other exact duplicates. ``class_id`` is null
    only if every id in the class is null.
    """
    linked_df = broadcast_if_small(
        _find_linked_texts(documents, threshold, shingle_words, recall).drop("is_first")
    )
    class_id = when(col("n_links").isNull(), col("doc_id")).otherwise(col("class_id"))
    return (
        documents.select("doc_id", text_key())
        .join(linked_df, "key", "left")
        .select(
            "doc_id", class_id.alias("class_id"), zeroifnull("n_links").alias("n_links")
        )
    )


def deduplicate_by_similarity(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per class from ``assign_similarity_classes``, with its columns unchanged."""
    linked_df = broadcast_if_small(
        _find_linked_texts(documents, threshold, shingle_words, recall)
    )
    is_representative = col("is_first") & col("row.doc_id").eqNullSafe(col("class_id"))
    joined_df = (
        nest_columns(documents).select("row", text_key()).join(linked_df, "key", "left")
    )
    unmatched_df = joined_df.filter(col("is_first").isNull())
    return unmatched_df.union(
        joined_df.filter(is_representative).dropDuplicates(["key"])
    ).select("row.*")


def _find_linked_texts(
    documents: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    """Return ``key``, ``class_id`` and ``n_links`` for each linked text, with ``is_first`` marking class representatives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    keyed_df = documents.select(
        "doc_id", text_key(), null_to_empty("text").alias("text")
    )
    signatures = map_texts(
        partial(_compute_text_signatures, shingle_words),
        col("text"),
        "tokens binary, sketch binary",
    )
    distinct_texts_df = materialize(
        keyed_df.select("doc_id", "key", signatures.alias("signed"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("weight"),
            first("signed").alias("signed"),
        )
        .select("key", "first_id", "weight", "signed.*")
    )
    text_counts_df = distinct_texts_df.select("key", "first_id", "weight")

    candidates_df = find_candidate_clusters(
        distinct_texts_df.filter(col("tokens").isNotNull()), threshold, recall
    ).join(text_counts_df, "key")
    shingles = map_texts(
        lambda batch: to_lists(*_hash_shingles(shingle_words, batch)),
        col("text"),
        "array<bigint>",
    )
    shingle_sets_df = (
        prefiltered_join(keyed_df, candidates_df, "key")
        .filter(col("doc_id").eqNullSafe(col("first_id")))
        .dropDuplicates(["key"])
        .select(
            "cluster",
            "buckets",
            "key",
            "weight",
            array_distinct(shingles).alias("elements"),
        )
    )
    links_df = materialize(find_exact_links(materialize(shingle_sets_df), threshold))

    n_links = zeroifnull("n_links") + col("weight") - 1
    nodes_df = materialize(
        text_counts_df.join(
            links_df.groupBy("key").agg(F.sum("n_links").alias("n_links")),
            "key",
            "left",
        )
        .select(col("key").alias("node"), "first_id", n_links.alias("n_links"))
        .filter(col("n_links") > 0)
    )
    edges_df = links_df.select(col("key").alias("node"), "other")
    members_df = materialize(
        nodes_df.join(connected_components(nodes_df, edges_df), "node")
    )
    sort_key = struct(col("first_id").isNull(), "first_id", "node")
    representatives_df = broadcast_if_small(
        members_df.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    return members_df.join(representatives_df, "component").select(
        col("node").alias("key"),
        col("first.first_id").alias("class_id"),
        "n_links",
        (col("node") == col("first.node")).alias("is_first"),
    )


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    starts, ends, offsets = windows(words.offsets, width)
    return rolling_hashes(words.hashes(), starts, ends).view(np.int64), offsets


def _compute_text_signatures(width: int, texts: pa.Array) -> pa.Array:
    """Compute ``tokens`` and ``sketch`` for each text. Both are null for texts without words."""
    shingles, offsets = _hash_shingles(width, texts)
    has_words = np.diff(offsets) > 0
    tokens, sketch = compute_signatures(shingles.view(np.uint64), np.unique(offsets))
    signature_idx = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
    return to_structs(
        tokens=tokens.take(signature_idx), sketch=sketch.take(signature_idx)
    )
