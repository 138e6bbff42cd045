"""Boosted trees with weighted log loss (Friedman, Hastie and Tibshirani, 2000) and early stopping on validation AUROC.

MLlib's built-in booster can only stop on its loss and cannot be truncated to its best round. Here each round fits an
MLlib regressor to the Newton step, so the trees are still built from distributed histograms. Each round uses a small
random forest, because a single tree produces too few distinct scores for a meaningful AUROC.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    cosh,
    exp,
    greatest,
    lit,
    posexplode_outer,
    transform,
)

from telegrid.operators.metrics import EARLY_STOPPING_PATIENCE, auroc

# Maximum magnitude of an example's Newton step in logit space, however badly it is misclassified.
_MAX_STEP = 4.0


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters: up to ``rounds`` rounds, each averaging ``trees`` trees, at learning rate ``rate``."""

    rounds: int = 20
    patience: int = EARLY_STOPPING_PATIENCE
    rate: float = 0.5
    trees: int = 16
    depth: int = 3
    seed: int = 0

    def fit(
        self, train_df: DataFrame, val_df: DataFrame
    ) -> tuple[PipelineModel, list[float | None]]:
        """Return a model with one stage per completed round, and the validation AUROC after each round.

        The AUROC is None unless both classes are present. Both inputs need ``features`` and a ``label`` of 0 or 1,
        and the checkpointed ``train_df`` also needs a ``weight``. All rounds up to the next possible early stop
        must run regardless of their scores, so they are validated together.
        """
        forests, history = [], []
        while pending_rounds := range(
            len(forests) + 1, min(best_round(history) + self.patience, self.rounds) + 1
        ):
            for round_no in pending_rounds:
                regressor = RandomForestRegressor(
                    labelCol="step",
                    weightCol="curvature",
                    predictionCol=f"step_{round_no}",
                    numTrees=self.trees,
                    maxDepth=self.depth,
                    bootstrap=self.trees > 1,
                    seed=self.seed + round_no,
                )
                forests.append(
                    regressor.fit(
                        self._with_newton_steps(train_df, PipelineModel(forests))
                    )
                )
            scored_df = self.with_round_scores(val_df, PipelineModel(forests))
            exploded_df = scored_df.select(
                posexplode_outer("round_scores").alias("before", "score"),
                _is_positive(),
            )
            metric_rows = auroc(
                exploded_df.filter(col("before") >= len(history)), ["before"]
            ).collect()
            history += map(
                {row.before + 1: row.auroc for row in metric_rows}.get, pending_rounds
            )
        return PipelineModel(forests), history

    def with_round_scores(self, examples: DataFrame, model: PipelineModel) -> DataFrame:
        """Add ``round_scores``, the probability of label 1 after each boosting round.

        The steps are summed within an array. With one expression per round, the query plan would reference each
        forest again for every later round, and the Spark driver would have to compile them all.
        """
        step_cols = [forest.getPredictionCol() for forest in model.stages]
        steps = col("round_scores")

        def score_round(_step: Column, index: Column) -> Column:
            total = aggregate(
                F.slice(steps, 1, index + 1), lit(0.0), lambda acc, step: acc + step
            )
            return 1 / (1 + exp(-self.rate * total))

        steps_df = (
            model.transform(examples)
            .withColumn("round_scores", array(*step_cols))
            .drop(*step_cols)
        )
        return steps_df.withColumn("round_scores", transform(steps, score_round))

    def _logit(self, step_cols: list[str]) -> Column:
        return self.rate * sum(map(col, step_cols), lit(0.0))

    def _with_newton_steps(
        self, train_df: DataFrame, model: PipelineModel
    ) -> DataFrame:
        """Return each example's ``features``, clipped Newton ``step`` and weighted loss Hessian (``curvature``)."""
        sign = 2 * col("label") - 1
        logit = self._logit([forest.getPredictionCol() for forest in model.stages])
        p_true = 1 / (1 + exp(-sign * logit))
        hessian = col("weight") / (2 + 2 * cosh(logit))
        step = sign / greatest(p_true, lit(1 / _MAX_STEP))
        return model.transform(train_df).select(
            "features", step.alias("step"), hessian.alias("curvature")
        )


def best_round(history: list[float | None]) -> int:
    """Return the earliest round (1-based) with the highest AUROC, or the last round if any AUROC is undefined."""
    return (
        len(history)
        if None in history or not history
        else history.index(max(history)) + 1
    )


def _is_positive() -> Column:
    return (col("label") == 1).alias("positive")
