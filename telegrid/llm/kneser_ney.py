"""Two interpolated Kneser-Ney bigram models, one per class, that back off to pooled counts.

Models fitted independently on imbalanced classes disagree on every rare n-gram, and that noise masks the few
informative ones. Each count and its discount are therefore split between the classes by a smoothed *share*. A
bigram's share backs off to that of its token's continuation counts, and a token's to that of the whole corpus; the
weaker the evidence of a class difference, the stronger the backoff. Evidence is measured in distinct preceding tokens,
so duplicated passages add none. Both models include every bigram seen in either class.

In backoff form, a text's log-likelihood is the sum of one weight per token and one per bigram. ``fit`` computes
those weights with Spark, and ``weight_table`` stores and sums them regardless of model size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
)

from telegrid.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    split_text_batches,
)
from telegrid.llm.sharing import materialize
from telegrid.llm.weight_table import HALF_BITS, HALF_MASK, HELD_ENTRIES, WeightTable
from telegrid.llm.words import Words, rolling_hashes, splitmix64
from telegrid.workspace import broadcast_if_small

DISCOUNT = 0.75
PIECE_BYTES = 5

# Prior probability that the classes differ on an n-gram. A value of 1 fits the models independently.
DIFFERENCE_PRIOR = 1e-7

# The lowest-order model distributes its backoff mass uniformly over this many tokens.
VOCAB_SIZE = 2**24

CLASSES = ("ordinary", "marked")

_BOUNDARY_TOKEN = 0
# Sentinel in the upper half of a key that identifies a unigram weight.
_ANY_CONTEXT = -1 << HALF_BITS


@dataclass(frozen=True)
class LanguageModelPair:
    """Per-class log-probability of an ``unseen`` token, plus additive ``weights`` for known tokens and bigrams."""

    unseen: dict[str, float]
    weights: WeightTable

    def log_likelihoods(self, texts: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and the mean token log-probability of ``text`` under each class, per binary ``key``.

        Texts must be non-null, and rows with the same key must have the same text.
        """
        n_tokens = (col("n_entries") / 2).cast("bigint")
        means = (
            (self.unseen[name] + col(name) / n_tokens).alias(name) for name in CLASSES
        )
        return self.weights.totals(texts, _entries).select(
            "key", *means, n_tokens.alias("n_tokens")
        )


def hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bigram keys (two 32-bit token hashes, the preceding token in the upper half) and per-text offsets.

    Words are split into subword pieces, so words with the same stem share counts and scripts without spaces are
    tokenized. Every text, even an empty one, ends in a boundary token, which is also the context of its first token.
    """
    words = Words.of(texts)
    piece_offsets = sizes_to_offsets(-(-(words.ends - words.starts) // PIECE_BYTES))
    word_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(len(word_idx)) - piece_offsets[word_idx]
    starts = words.starts[word_idx] + piece_idx * PIECE_BYTES
    hashes = rolling_hashes(
        words.data, starts, np.minimum(starts + PIECE_BYTES, words.ends[word_idx])
    )

    counts = np.diff(piece_offsets[words.offsets])
    offsets = sizes_to_offsets(counts + 1)
    tokens = np.full(offsets[-1], _BOUNDARY_TOKEN, np.int64)
    tokens[concat_ranges(offsets[:-1], counts)] = (
        hashes.view(np.int64) + (piece_idx > 0)
    ) & HALF_MASK
    return np.roll(tokens, 1) << HALF_BITS | tokens, offsets


def fit(
    examples: DataFrame,
    max_entries: int = HELD_ENTRIES,
    prior: float = DIFFERENCE_PRIOR,
) -> LanguageModelPair:
    """Fit both models on all rows. The ``text`` and boolean ``marked`` columns must be non-null.

    Bigrams are deduplicated within each text, so repeated lines do not inflate the counts. Counting is distributed
    and exact, with no pruning: ``max_entries`` only limits how many weights each task holds in memory.
    """
    n = col("n")
    context = shiftrightunsigned("key", HALF_BITS)
    token = col("key").bitwiseAND(HALF_MASK)
    occurrences = examples.select("text", "marked").mapInArrow(
        _distinct_bigrams, "key bigint, marked boolean, after bigint"
    )
    class_masks = (
        when(col("marked") == is_marked, col("after")).otherwise(0)
        for is_marked in (False, True)
    )
    context_diversity = array(*(bit_count(bit_or(mask)) for mask in class_masks)).alias(
        "variety"
    )
    counts = materialize(
        occurrences.groupBy("key").agg(
            count("*").alias("n"),
            count_if("marked").alias("n_marked"),
            context_diversity,
        )
    )
    bigrams = counts.withColumns({"context": context, "token": token})

    tokens, unseen = _compute_continuation_probs(bigrams, prior)
    bigrams = bigrams.join(broadcast_if_small(tokens), "token").withColumn(
        "share", _bigram_share(col("share"), prior)
    )
    discount_sums = (
        F.sum(share * DISCOUNT).alias(f"{name}_discounts")
        for name, share in _class_shares().items()
    )
    count_sums = (
        F.sum(share * n).alias(f"{name}_count")
        for name, share in _class_shares().items()
    )
    contexts = materialize(
        bigrams.groupBy("context").agg(F.sum(n).alias("n"), *discount_sums, *count_sums)
    )

    def compute_bigram_weight(name: str, share: Column) -> Column:
        return log1p(
            share * (n - DISCOUNT) / (col(f"{name}_discounts") * col(name))
        ).alias(name)

    def compute_unigram_weight(name: str) -> Column:
        # Each token is the context of the next, so its weight also includes its backoff weight.
        return log(
            col(name) / unseen[name] * col(f"{name}_discounts") / col(f"{name}_count")
        ).alias(name)

    discounts = broadcast_if_small(
        contexts.select("context", *(f"{name}_discounts" for name in CLASSES))
    )
    bigram_weights = bigrams.join(discounts, "context").select(
        "key", n, *(compute_bigram_weight(*item) for item in _class_shares().items())
    )
    unigram_weights = tokens.join(
        contexts.withColumnRenamed("context", "token").hint("merge"), "token"
    ).select(
        col("token").bitwiseOR(_ANY_CONTEXT), n, *map(compute_unigram_weight, CLASSES)
    )
    weights = WeightTable.write(
        bigram_weights.union(unigram_weights),
        counts.select(n).union(contexts.select(n)),
        max_entries,
    )
    return LanguageModelPair(
        {name: math.log(unseen[name]) for name in CLASSES}, weights
    )


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram and unigram lookup keys for every token, and per-text offsets."""
    keys, offsets = hash_bigrams(texts)
    return np.column_stack([keys, keys | _ANY_CONTEXT]).ravel(), 2 * offsets


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams. ``after`` is a 64-bit mask with a bit set per preceding token's hash."""
    for batch in split_text_batches(batches):
        keys, offsets = hash_bigrams(batch["text"])
        text_idx = parent_indices(offsets)
        dedup_keys = keys + splitmix64(text_idx.view(np.uint64)).view(np.int64)
        order = np.argsort(dedup_keys)
        starts = run_starts(dedup_keys[order])
        prev_tokens = np.roll(keys, 1) >> HALF_BITS
        prev_tokens[offsets[:-1]] = _BOUNDARY_TOKEN
        unique_idx = order[starts]
        context_masks = np.bitwise_or.reduceat(1 << prev_tokens[order] % 64, starts)
        yield pa.record_batch(
            {
                "key": keys[unique_idx],
                "marked": batch["marked"].take(text_idx[unique_idx]),
                "after": context_masks,
            }
        )


def _class_shares() -> dict[str, Column]:
    return dict(zip(CLASSES, (1 - col("share"), col("share")), strict=True))


def _bigram_share(token_share: Column, prior: float) -> Column:
    """Estimate a bigram's share, deviating from its token's only as far as both count and context diversity support."""
    context_diversity = col("variety")[0] + col("variety")[1]
    observed = col("n_marked") / col("n"), col("variety")[1] / context_diversity
    clamped_share = greatest(least(*observed), least(greatest(*observed), token_share))
    return _smoothed_share(clamped_share, context_diversity, token_share, prior)


def _smoothed_share(
    observed: Column, sample_size: Column, backoff: Column, prior: float
) -> Column:
    """Estimate the marked class's share by interpolating from ``backoff`` towards ``observed``.

    The step is weighted by the posterior probability that the two differ given ``sample_size``, using the Schwarz
    (BIC) approximation of the Bayes factor.
    """
    outcomes = (observed, backoff), (1 - observed, 1 - backoff)
    kl_divergence = sum(
        when(actual > 0, actual * log(actual / expected)).otherwise(0)
        for actual, expected in outcomes
    )
    posterior = 1 / (
        1 + (1 / prior - 1) * sqrt(sample_size) * exp(-sample_size * kl_divergence)
    )
    return backoff + posterior * (observed - backoff) * sample_size / (sample_size + 1)


def _compute_continuation_probs(
    bigrams: DataFrame, prior: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return each ``token``'s ``share`` and per-class continuation probability, plus the unseen-token probabilities.

    Each distinct bigram counts as one continuation of its token, split between the classes by relative frequency.
    """
    n = col("n")
    tokens = materialize(
        bigrams.groupBy("token").agg(
            count("*").alias("n"), F.sum(col("n_marked") / n).alias("n_marked")
        )
    )
    n_total, n_marked = tokens.agg(F.sum(n), F.sum("n_marked")).fillna(0).first()
    corpus_share = lit((n_marked + 0.5) / (n_total + 1))
    tokens = tokens.withColumn(
        "share", _smoothed_share(col("n_marked") / n, n, corpus_share, prior)
    )
    class_totals = tokens.agg(
        *(
            struct(F.sum(share), F.sum(share * n)).alias(name)
            for name, share in _class_shares().items()
        )
    )

    unseen, probabilities = {}, []
    for (name, share), (n_types, n_continuations) in zip(
        _class_shares().items(), class_totals.first(), strict=True
    ):
        unseen[name] = (
            DISCOUNT * n_types / n_continuations if n_continuations else 1
        ) / VOCAB_SIZE
        probabilities.append(
            (share * (n - DISCOUNT) / (n_continuations or 1) + unseen[name]).alias(name)
        )
    return tokens.select("token", "share", *probabilities), unseen
