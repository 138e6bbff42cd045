"""A weakly supervised document quality classifier that needs no labelled data.

The heuristics in ``labellers`` vote on every document, and their accuracies are estimated from the counts of the
distinct vote patterns. The resulting probabilities serve as soft labels for a logistic regression on hashed
features, which also learns quality signals that no heuristic covers.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, stack, xxhash64
from pyspark.sql.types import StructType

from telegrid.llm.batches import (
    map_texts,
    parent_indices,
    run_starts,
    segment_sums,
    split_text_batches,
    to_lists,
    to_structs,
)
from telegrid.llm.columns import null_to_empty, with_fields
from telegrid.llm.labellers import SCRIPTS, LabelModel, TextProfile
from telegrid.llm.sharing import cache_per_worker
from telegrid.llm.words import rolling_hashes, splitmix64
from telegrid.workspace import materialize

FEATURE_BITS = 16
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5

# Minimum fraction of training examples a script needs for the classifier to be trusted on it.
MIN_SCRIPT_SHARE = 0.01

_REGULARISATION, _ITERATIONS = 1e-5, 30
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class QualityModel:
    """The label model, the classifier trained on its posterior, and the scripts underrepresented in training."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float
    unfamiliar: tuple[int, ...] = ()


def train(
    documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Fit the label model on every ``text``, and the classifier on about ``training_documents`` rows sampled by hash.

    Rows are not deduplicated. If the input is empty, the returned classifier always predicts 0.5.
    """
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    vote_pattern = map_texts(
        lambda batch: pa.array(TextProfile(batch).ballots()), col("text"), "bigint"
    )
    # Safe to collect: the row count is bounded by the number of possible vote combinations.
    pattern_counts = (
        texts.select(vote_pattern.alias("ballot"))
        .groupBy("ballot")
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    vote_patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    label_model = LabelModel.fit(vote_patterns, counts)
    if not len(counts):
        return QualityModel(label_model, np.zeros(2**FEATURE_BITS), 0.0)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for profile in (
            TextProfile(batch["text"]) for batch in split_text_batches(batches)
        ):
            soft_labels = label_model.posterior(profile.ballots())
            yield pa.record_batch(
                {
                    "features": _to_sparse_vectors(profile),
                    "good": soft_labels,
                    "script": profile.scripts,
                }
            )

    sampled = texts.filter(
        pmod(xxhash64("doc_id", "text"), lit(int(counts.sum()))) < training_documents
    )
    sampled = sampled.repartition(
        math.ceil(min(counts.sum(), training_documents) / _EXAMPLES_PER_TASK)
    )
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("good", "double")
        .add("script", "long")
    )
    labelled = materialize(sampled.mapInArrow(build_examples, schema))
    script_counts = Counter(dict(labelled.groupBy("script").count().collect()))
    rare_scripts = tuple(
        script
        for script in range(len(SCRIPTS))
        if script_counts[script] < MIN_SCRIPT_SHARE * script_counts.total()
    )
    weighted_labels = stack(lit(2), lit(1.0), "good", lit(0.0), 1 - col("good")).alias(
        "label", "weight"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARISATION,
        maxIter=_ITERATIONS,
        standardization=False,
        family="binomial",
    )
    classifier = regression.fit(labelled.select("features", weighted_labels))
    return QualityModel(
        label_model,
        classifier.coefficients.toArray(),
        classifier.intercept,
        rare_scripts,
    )


def score(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the label model's ``posterior``, the classifier's quality ``score`` for ``text``, and a ``keep`` flag.

    Existing columns with those names are overwritten. Rows are scored independently. Null text is treated as empty,
    and text without words scores 0. Scripts underrepresented in training fall back to the posterior.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> pa.Array:
        profile = TextProfile(texts)
        indices, values, offsets = _extract_features(profile)
        margins = (
            segment_sums(get_model().weights[indices] * values, offsets)
            + get_model().intercept
        )
        posterior = get_model().label_model.posterior(profile.ballots())
        scores = np.where(
            np.isin(profile.scripts, get_model().unfamiliar),
            posterior,
            (1 + np.tanh(margins / 2)) / 2,
        )
        return to_structs(
            posterior=posterior, score=np.where(profile.n_words > 0, scores, 0)
        )

    predictions = map_texts(
        score_batch, null_to_empty("text"), "posterior double, score double"
    )
    return with_fields(documents, predictions, "posterior", "score").withColumn(
        "keep", col("score") >= threshold
    )


def _extract_features(
    profile: TextProfile,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR layout: indices (sorted within each text), values and per-text offsets.

    The features are words, word shapes, the separator after each word, phrase frequencies, and text length in
    half-steps of log2. Each value is the square root of the feature's count divided by the text's word count.
    """
    words = profile.words
    word_rows = profile.text_of_word
    case_flags = (
        2 * profile.is_capital[words.starts] + profile.is_capital[words.ends - 1]
    )
    feature_groups = (
        (word_rows, profile.hashes),
        (word_rows, 4 * np.minimum(profile.lengths, 24) + case_flags),
        (word_rows, rolling_hashes(words.data, words.ends, profile.gap_ends)),
        (parent_indices(profile.phrase_offsets), np.log2(profile.phrase_uses)),
        (word_rows, 2 * np.log2(profile.n_words + 1)[word_rows]),
    )
    keys = [
        row_ids << FEATURE_BITS
        | (
            splitmix64(8 * value.astype(np.uint64) + group_id) >> 64 - FEATURE_BITS
        ).view(np.int64)
        for group_id, (row_ids, value) in enumerate(feature_groups)
    ]
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    row_ids = keys[starts] >> FEATURE_BITS
    indices = keys[starts] & 2**FEATURE_BITS - 1
    values = np.sqrt(np.diff(starts, append=len(keys)) / profile.n_words[row_ids])
    return indices, values, np.searchsorted(row_ids, np.arange(len(words.offsets)))


def _to_sparse_vectors(profile: TextProfile) -> pa.Array:
    """Return the features as Arrow structs in MLlib's sparse vector layout."""
    indices, values, offsets = _extract_features(profile)
    return to_structs(
        type=np.zeros(len(profile.n_words), np.int8),
        size=np.full(len(profile.n_words), 2**FEATURE_BITS, np.int32),
        indices=to_lists(indices.astype(np.int32), offsets),
        values=to_lists(values, offsets),
    )
