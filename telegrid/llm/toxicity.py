"""Toxicity classification using the log-likelihood ratio between a toxic and a non-toxic language model."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    concat,
    count_if,
    exp,
    lit,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from telegrid.llm import kneser_ney
from telegrid.llm.columns import null_to_empty, text_key
from telegrid.llm.sharing import prefiltered_join, materialize
from telegrid.llm.weight_table import HELD_ENTRIES
from telegrid.workspace import broadcast_if_small

THRESHOLD = 0.3
LIKELIHOOD_COLUMNS = ("ordinary_log_likelihood", "toxic_log_likelihood")

# One of this many folds of labelled text is held out to calibrate the log-likelihood ratio to a probability.
CALIBRATION_FOLDS = 5

# Log-likelihood ratios beyond this many nats per token are log-scaled, so that outliers do not dominate the slope.
_LINEAR_NATS = 0.02
_BINS_PER_UNIT = 100
# Pseudo-count added to every text's token count, so that noise does not dominate the score of very short texts.
_NEUTRAL_TOKENS = 10
# Weak prior on the intercept and slope, which determines the fit when there are too few labels.
_PRIOR = np.array([-2.0, 2.0])
_PRIOR_PRECISION = 0.25
_FITTING_STEPS = 2_000
# Cap the intercept so that text equally likely under both models is non-toxic, regardless of class balance.
_MAX_INTERCEPT = -2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic language models, with Platt scaling parameters for their log-likelihood ratio."""

    models: kneser_ney.LanguageModelPair
    intercept: float
    slope: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_entries: int = HELD_ENTRIES,
    prior: float = kneser_ney.DIFFERENCE_PRIOR,
) -> ToxicityModel:
    """Fit a model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1, using only their ``text``.

    Null ids and other labels are ignored, and conflicting labels resolve to toxic. If either class has no examples,
    the language models agree and every text gets the same score, which is below the threshold if no example is toxic.
    ``max_entries`` limits the model entries held per task, not the total model size; ``prior`` controls smoothing.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("marked")
    )
    examples = prefiltered_join(
        documents.select("doc_id", null_to_empty("text").alias("text")),
        doc_labels,
        "doc_id",
    )
    # Split by text hash so that duplicates cannot leak from the training set into the calibration set.
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    models = kneser_ney.fit(examples.filter(~is_holdout), max_entries, prior)
    histogram = (
        with_log_likelihoods(examples.filter(is_holdout), models)
        .groupBy(
            F.round(_scaled_log_likelihood_ratio() * _BINS_PER_UNIT) / _BINS_PER_UNIT
        )
        .agg(count_if("marked"), count_if(~col("marked")))
    )
    intercept, slope = _fit_platt_scaling(
        *np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    return ToxicityModel(models, min(intercept, _MAX_INTERCEPT), slope)


def with_log_likelihoods(
    documents: DataFrame, models: kneser_ney.LanguageModelPair
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``LIKELIHOOD_COLUMNS``, the mean per-token log-likelihoods of ``text``."""
    likelihoods = _compute_log_likelihoods(documents, models).hint("merge")
    joined = documents.select(struct("*").alias("row"), _row_key(documents)).join(
        likelihoods, "key"
    )
    row = col("row")
    for name in (*LIKELIHOOD_COLUMNS, "n_tokens"):
        row = row.withField(name, col(name))
    return joined.select(row.alias("row")).select("row.*")


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the ``with_log_likelihoods`` columns, the toxicity probability ``score`` and the ``predicted`` label.

    Existing columns with those names are replaced. Rows are scored independently, and null text is treated as empty.
    """
    scored = with_log_likelihoods(documents, model.models).withColumn(
        "score", _toxicity_probability(model)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score`` would predict as toxic, leaving the columns unchanged."""
    toxic_keys = (
        _compute_log_likelihoods(documents, model.models)
        .filter(_toxicity_probability(model) >= threshold)
        .select("key")
    )
    rows = documents.select(struct("*").alias("row"), _row_key(documents))
    return rows.join(broadcast_if_small(toxic_keys), "key", "left_anti").select("row.*")


def _compute_log_likelihoods(
    documents: DataFrame, models: kneser_ney.LanguageModelPair
) -> DataFrame:
    texts = documents.select(_row_key(documents), null_to_empty("text").alias("text"))
    return materialize(
        models.log_likelihoods(texts).toDF("key", *LIKELIHOOD_COLUMNS, "n_tokens")
    )


def _row_key(documents: DataFrame) -> Column:
    """Build a join ``key`` identifying the text, salted with ``doc_id`` if present to avoid skew from duplicates."""
    salt = F.hash("doc_id") if "doc_id" in documents.columns else lit(0)
    return concat(text_key(), unhex(F.hex(salt.bitwiseAND(0xFFFF)))).alias("key")


def _toxicity_probability(model: ToxicityModel) -> Column:
    return 1 / (
        1 + exp(-model.intercept - model.slope * _scaled_log_likelihood_ratio())
    )


def _scaled_log_likelihood_ratio() -> Column:
    total_log_ratio = (
        col("toxic_log_likelihood") - col("ordinary_log_likelihood")
    ) * col("n_tokens")
    return asinh(total_log_ratio / (col("n_tokens") + _NEUTRAL_TOKENS) / _LINEAR_NATS)


def _fit_platt_scaling(
    log_ratios: np.ndarray, n_toxic: np.ndarray, n_non_toxic: np.ndarray
) -> list[float]:
    """Fit the intercept and slope to a histogram, smoothing the targets so that separable classes have a finite fit."""
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_non_toxic / (
        n_non_toxic.sum() + 2
    )
    bin_counts = n_toxic + n_non_toxic
    design = np.column_stack([np.ones_like(log_ratios), log_ratios])
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inv_hessian_bound = np.linalg.inv(
        design.T * bin_counts / 4 @ design + _PRIOR_PRECISION * np.eye(2)
    )
    weights = _PRIOR
    for _ in range(_FITTING_STEPS):
        expected = bin_counts / (1 + np.exp(-design @ weights))
        weights = weights + inv_hessian_bound @ (
            design.T @ (targets - expected) - _PRIOR_PRECISION * (weights - _PRIOR)
        )
    return weights.tolist()
