"""Evaluation metrics for classifiers and forecasters.

Classification metrics take rows with a probability ``score`` and a boolean ground truth ``positive``, and
return one result per combination of ``keys``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from telegrid.functions.values import class_weight, focal_loss
from telegrid.operators.ordered import with_running_aggregates
from telegrid.workspace import broadcast_if_small, materialize

ALARM_THRESHOLD = 0.5
EARLY_STOPPING_PATIENCE = 5

# Offset the first and last ROC thresholds outside [0, 1] so that the curve reaches (0, 0) and (1, 1).
_THRESHOLD_MARGIN = 1e-7
_SCORE_SLICES = 64


def _class_counts() -> list[Column]:
    return [
        count_if("positive").alias("n_positive"),
        count_if(~col("positive")).alias("n_negative"),
    ]


def _pair_fraction(pairs_per_positive: Column) -> Column:
    """Aggregate score groups into a fraction of all positive-negative pairs. Uses decimals to avoid bigint overflow."""
    n_pairs = F.sum(
        col("n_positive").cast("decimal(18,0)")
        * pairs_per_positive.cast("decimal(19,0)")
    )
    return try_divide(
        n_pairs.cast("double"), F.sum("n_positive").cast("double") * F.sum("n_negative")
    )


def _auroc() -> Column:
    return _pair_fraction(2 * col("negatives_below") + col("n_negative")) / 2


def auroc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts and the exact ``auroc``. Ties count as half; AUROC is null if either class is missing."""
    score_counts = materialize(
        predictions.groupBy(*keys, "score").agg(*_class_counts())
    )
    slice_id = floor(col("score") * _SCORE_SLICES)
    ranked = with_running_aggregates(
        score_counts,
        keys,
        ["score"],
        slice_id,
        sums={"negatives_below": col("n_negative")},
    )
    return ranked.groupBy(*keys).agg(
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        _auroc().alias("auroc"),
    )


def binned_auroc(
    predictions: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.005,
    n_bins: int = 2_048,
) -> DataFrame:
    """Compute ``n_rows`` and an ``est_auroc`` within ``tolerance`` of the exact AUROC, usually without a full sort.

    Only pairs in the same bin can be misranked, so their fraction bounds the error. Keys whose error bound
    exceeds the tolerance fall back to the exact AUROC.
    """
    lower_bins_window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    estimates = materialize(
        predictions.groupBy(*keys, floor(col("score") * n_bins).alias("bin"))
        .agg(*_class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumn(
            "negatives_below",
            coalesce(F.sum("n_negative").over(lower_bins_window), lit(0)),
        )
        .groupBy(*keys)
        .agg(
            F.sum(col("n_positive") + col("n_negative")).alias("n_rows"),
            _auroc().alias("est_auroc"),
            (_pair_fraction(when(col("mixed"), col("n_negative"))) / 2).alias(
                "worst_error"
            ),
        )
    )
    over_tolerance = estimates.filter(col("worst_error") > tolerance)
    if not over_tolerance.isEmpty():
        exact = auroc(
            predictions.join(
                broadcast_if_small(over_tolerance), list(keys), "left_semi"
            ),
            keys,
        )
        estimates = estimates.join(exact, list(keys), "left").withColumn(
            "est_auroc", coalesce("auroc", "est_auroc")
        )
    return estimates.select(*keys, "n_rows", "est_auroc")


def loss_and_accuracy(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, mean ``focal_loss`` and class-balanced ``weighted_focal_loss``."""
    positive, loss = col("positive"), col("loss")
    n_positive = count_if(positive)
    n_negative = count_if(~positive)
    positive_loss = F.sum(when(positive, loss).otherwise(0)) * class_weight(
        n_positive, n_negative
    )
    negative_loss = F.sum(when(positive, 0).otherwise(loss)) * class_weight(
        n_negative, n_positive
    )
    return (
        predictions.withColumn("loss", focal_loss(col("score"), positive))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            avg(((col("score") > ALARM_THRESHOLD) == positive).cast("int")).alias(
                "accuracy"
            ),
            avg(loss).alias("focal_loss"),
            ((positive_loss + negative_loss) / count("*")).alias("weighted_focal_loss"),
        )
    )


def evaluate_windows(predictions: DataFrame) -> DataFrame:
    """Compute counts, AUROC, accuracy and focal loss per ``split`` for windows with a ``label`` and a ``score``."""
    predictions = predictions.withColumn("positive", col("label") == 1)
    return (
        auroc(predictions, ["split"])
        .join(loss_and_accuracy(predictions, ["split"]), "split")
        .select(
            "split",
            col("n_rows").alias("n_windows"),
            "n_positive",
            "auroc",
            "accuracy",
            "focal_loss",
        )
    )


def roc_curve(
    predictions: DataFrame, keys: Sequence[str], n_thresholds: int = 200
) -> DataFrame:
    """Compute confusion counts at evenly spaced thresholds, bucketing each row by the highest one it exceeds."""
    last_idx = n_thresholds - 1

    def get_threshold(idx: Column) -> Column:
        return (
            when(idx <= 0, -_THRESHOLD_MARGIN)
            .when(idx >= last_idx, 1 + _THRESHOLD_MARGIN)
            .otherwise(idx / last_idx)
        )

    nearest_idx = F.round(col("score") * last_idx).cast("int")
    last_exceeded_idx = when(
        col("score") > get_threshold(nearest_idx), nearest_idx
    ).otherwise(nearest_idx - 1)
    counts = map_from_entries(
        collect_list(struct("number", struct("n_positive", "n_negative")))
    )
    threshold_counts = (
        predictions.groupBy(*keys, last_exceeded_idx.alias("number"))
        .agg(*_class_counts())
        .groupBy(*keys)
        .agg(counts.alias("counts"))
        .withColumn("threshold_no", explode(sequence(lit(0), lit(last_idx))))
        .select(
            *keys,
            "threshold_no",
            try_element_at("counts", "threshold_no").alias("here"),
        )
    )
    key_window = Window.partitionBy(*keys)
    cumulative_window = key_window.orderBy(desc("threshold_no"))

    def sum_counts(count_field: str, window: Window) -> Column:
        return coalesce(F.sum(f"here.{count_field}").over(window), lit(0))

    return threshold_counts.select(
        *keys,
        "threshold_no",
        get_threshold(col("threshold_no")).alias("threshold"),
        sum_counts("n_positive", cumulative_window).alias("true_pos"),
        sum_counts("n_negative", cumulative_window).alias("false_pos"),
        (
            sum_counts("n_positive", key_window)
            - sum_counts("n_positive", cumulative_window)
        ).alias("false_neg"),
        (
            sum_counts("n_negative", key_window)
            - sum_counts("n_negative", cumulative_window)
        ).alias("true_neg"),
    )


def early_stopping(
    epochs: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each run's stopping epoch and best epoch up to it, given one ``auroc`` per ``run_id`` and ``epoch_no``."""
    epoch_window = Window.partitionBy("run_id").orderBy("epoch_no")
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    is_improvement = col("auroc") > coalesce(
        F.max("auroc").over(preceding_window), lit(-1.0)
    )
    last_improvement = coalesce(
        F.max(when(col("improves"), col("visit"))).over(epoch_window), lit(0)
    )
    return (
        epochs.withColumns(
            {"visit": row_number().over(epoch_window), "improves": is_improvement}
        )
        .withColumn("wait", col("visit") - last_improvement)
        .withColumn(
            "longest_wait", coalesce(F.max("wait").over(preceding_window), lit(0))
        )
        .filter(col("longest_wait") < patience)
        .groupBy("run_id")
        .agg(
            F.max("epoch_no").alias("stop_epoch"),
            F.max(when(col("improves"), col("epoch_no"))).alias("best_epoch"),
            F.max("auroc").alias("best_auroc"),
        )
    )


def error_metrics(error: Column) -> list[Column]:
    """Build the ``mse``, ``mae`` and ``rmse`` aggregates for a forecast error column."""
    mse = avg(error * error)
    return [mse.alias("mse"), avg(F.abs(error)).alias("mae"), sqrt(mse).alias("rmse")]


def mean_error(
    forecast: Column, actual: Column, loss_fn: Callable[[Column], Column]
) -> Column:
    """Average ``loss_fn`` over the element-wise differences between two ``[row][channel]`` matrices."""
    errors = zip_with(
        flatten(forecast),
        flatten(actual),
        lambda y_pred, y_true: loss_fn(y_pred.cast("double") - y_true),
    )
    return aggregate(errors, lit(0.0), lambda acc, error: acc + error) / (
        size(actual) * size(actual[0])
    )


def persistence_errors(pairs: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and persistence baseline errors per ``split`` and ``channel_no``.

    The baseline repeats the last input row. Null targets are ignored.
    """
    targets = pairs.select(
        "split",
        element_at("x", -1).alias("last"),
        posexplode("y").alias("step", "target"),
    )
    cells = targets.select(
        "split", "step", "last", posexplode("target").alias("channel_no", "value")
    )
    return (
        cells.filter(col("value").isNotNull())
        .groupBy("split", "channel_no")
        .agg(
            count_if(col("step") == 0).alias("n_pairs"),
            *error_metrics(col("last")[col("channel_no")] - col("value")),
        )
    )
