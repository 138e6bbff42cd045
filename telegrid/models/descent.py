"""Train linear classifiers with class-weighted focal loss, using one full-batch Adam step per epoch.

Examples have ``split``, ``label`` and ``inputs`` columns. They stay on the executors; only model-sized vectors are
transferred. The gradient is a plain sum, so the result does not depend on how the examples are partitioned.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, stack, zip_with

from telegrid.functions.arrays import array_literal
from telegrid.functions.values import FOCAL_ALPHA, FOCAL_EPSILON, FOCAL_GAMMA
from telegrid.models.tasks import to_input_tensor, sum_over_partitions
from telegrid.operators.metrics import EARLY_STOPPING_PATIENCE, auroc, loss_and_accuracy
from telegrid.workspace import materialize

EPOCHS = 20
LEARNING_RATE = 0.03

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_ADAM_EPSILON = 1e-7


class Adam(NamedTuple):
    """Adam optimiser state: the weights and the first and second moment estimates of their gradient."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def start(cls, weights: np.ndarray) -> "Adam":
        """Return the initial optimiser state."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    def step(self, gradient: np.ndarray, lr: float) -> "Adam":
        """Return the state after one bias-corrected update."""
        steps = self.steps + 1
        mean = _MEAN_DECAY * self.mean + (1 - _MEAN_DECAY) * gradient
        mean_square = _SQUARE_DECAY * self.square + (1 - _SQUARE_DECAY) * gradient**2
        denominator = np.sqrt(mean_square / (1 - _SQUARE_DECAY**steps)) + _ADAM_EPSILON
        return Adam(
            self.weights - lr * mean / (1 - _MEAN_DECAY**steps) / denominator,
            mean,
            mean_square,
            steps,
        )


@dataclass(frozen=True)
class EpochMetrics:
    """Validation metrics at the end of an epoch."""

    epoch_no: int
    val_auroc: float | None
    val_loss: float | None

    @property
    def merit(self) -> float:
        """Selection score: AUROC, negated loss if a class is missing, or the epoch number without validation data."""
        if self.val_auroc is not None:
            return self.val_auroc
        return self.epoch_no if self.val_loss is None else -self.val_loss


def focal_loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's focal loss and its gradient w.r.t. the logit (0 where the probability is clipped)."""
    sign = 2.0 * labels - 1
    p_unclipped = _sigmoid(sign * logits)
    p_true = p_unclipped.clip(FOCAL_EPSILON, 1 - FOCAL_EPSILON)
    focal_weight = FOCAL_ALPHA * (1 - p_true) ** FOCAL_GAMMA
    logit_grad = (
        sign * focal_weight * (FOCAL_GAMMA * p_true * np.log(p_true) - (1 - p_true))
    )
    return -focal_weight * np.log(p_true), np.where(
        p_true == p_unclipped, logit_grad, 0
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def full_batch_pass(
    examples: DataFrame, weights: np.ndarray, class_weights: np.ndarray
) -> tuple[float, float | None, np.ndarray]:
    """Compute the weighted training loss, validation loss and exact gradient. The bias is the last weight."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            inputs = to_input_tensor(batch["inputs"])
            labels = batch["label"].to_numpy()
            is_train = batch["split"].to_numpy(zero_copy_only=False) == "train"
            loss, logit_grad = focal_loss_and_gradient(
                inputs @ weights[:-1] + weights[-1], labels
            )
            sample_weights = is_train * class_weights[labels]
            sums = [
                is_train.sum(),
                sample_weights @ loss,
                (~is_train).sum(),
                loss[~is_train].sum(),
            ]
            yield np.concatenate(
                [
                    sums,
                    (sample_weights * logit_grad) @ inputs,
                    [sample_weights @ logit_grad],
                ]
            )

    (n_train, train_loss, n_val, val_loss), gradient = np.split(
        sum_over_partitions(examples, compute_partial_sums), [4]
    )
    return (
        float(train_loss / n_train),
        float(val_loss / n_val) if n_val else None,
        gradient / n_train,
    )


def linear_score(weights: np.ndarray, inputs: Column) -> Column:
    """Return a linear model's predicted probability. The bias is the last weight."""
    products = zip_with(
        inputs,
        array_literal(weights[:-1].tolist(), "double"),
        lambda value, weight: value * weight,
    )
    return 1 / (
        1 + exp(-aggregate(products, lit(float(weights[-1])), lambda acc, x: acc + x))
    )


def fit(
    examples: DataFrame,
    n_features: int,
    class_weights: np.ndarray,
    *,
    epochs: int = EPOCHS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> tuple[np.ndarray, list[EpochMetrics]]:
    """Train with early stopping, and return the best epoch's weights and the validation history.

    All epochs up to the next possible early stop must run regardless of their scores, so they are validated together.
    """
    train_df, val_df = (
        examples.filter(col("split") == split) for split in ("train", "val")
    )
    state = Adam.start(np.zeros(n_features + 1))
    epoch_weights = {0: np.zeros(n_features + 1)}
    history = []
    best_epoch = 0
    while pending_epochs := range(
        len(history) + 1, min(best_epoch + patience, epochs) + 1
    ):
        for epoch_no in pending_epochs:
            *_, gradient = full_batch_pass(train_df, state.weights, class_weights)
            state = state.step(gradient, LEARNING_RATE)
            epoch_weights[epoch_no] = state.weights
        history += evaluate_epochs(
            val_df, {epoch_no: epoch_weights[epoch_no] for epoch_no in pending_epochs}
        )
        best_epoch = max(history, key=lambda metrics: metrics.merit).epoch_no
    return epoch_weights[best_epoch], history


def evaluate_epochs(
    examples: DataFrame, epoch_weights: Mapping[int, np.ndarray]
) -> list[EpochMetrics]:
    """Compute the exact AUROC and the focal loss for each epoch's weights."""
    scores = (
        column
        for epoch_no, weights in epoch_weights.items()
        for column in (lit(epoch_no), linear_score(weights, col("inputs")))
    )
    stacked_scores = stack(lit(len(epoch_weights)), *scores).alias("epoch_no", "score")
    scored_df = materialize(
        examples.select(stacked_scores, (col("label") == 1).alias("positive"))
    )
    metric_rows = (
        auroc(scored_df, ["epoch_no"])
        .join(loss_and_accuracy(scored_df, ["epoch_no"]), "epoch_no")
        .collect()
    )
    metrics_by_epoch = {
        row.epoch_no: (row.auroc, row.focal_loss) for row in metric_rows
    }
    return [
        EpochMetrics(epoch_no, *metrics_by_epoch.get(epoch_no, (None, None)))
        for epoch_no in epoch_weights
    ]
