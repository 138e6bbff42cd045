"""Telemetry forecast model training and residual-based anomaly detection."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, element_at, sqrt, when

from telegrid.jobs.frames import build_split_frame
from telegrid.models.autoregression import Autoregression
from telegrid.operators.align import select_channels
from telegrid.operators.metrics import mean_error
from telegrid.operators.scaling import Scaling, fit_scaling, scale_frame
from telegrid.operators.windows import (
    FORECAST_ROWS,
    WINDOW_KEYS,
    WindowShape,
    build_forecast_pairs,
)
from telegrid.sources import files
from telegrid.workspace import materialize

logger = logging.getLogger(__name__)


def train_forecast_model(
    samples: DataFrame, folder: str, ridge: float = 0.2, input_limit: float = 4.0
) -> DataFrame:
    """Fit the forecaster and return each val and test pair's ``forecast``, ``mse`` and ``persistence_mse``.

    Writes ``model``, ``norm_stats`` and ``report.json`` (the test metrics) to ``folder``.
    """
    rows, scaling = _build_normalized_timeline(samples)
    held_out = _fit_and_forecast(
        build_forecast_pairs(rows), scaling, folder, ridge, input_limit
    )
    persistence_forecast = array_repeat(element_at("x", -1), FORECAST_ROWS)
    errors = materialize(
        held_out.select(
            *WINDOW_KEYS,
            "forecast",
            _mse(col("forecast")).alias("mse"),
            _mse(persistence_forecast).alias("persistence_mse"),
            mean_error(col("forecast"), col("y"), F.abs).alias("mae"),
        )
    )
    means = (avg(name).alias(name) for name in ("mse", "mae", "persistence_mse"))
    test_metrics = (
        errors.filter(col("split") == "test")
        .agg(*means, sqrt(avg("mse")).alias("rmse"))
        .first()
        .asDict()
    )
    logger.info("Test errors: %s", test_metrics)
    files.write_json(
        samples.sparkSession, f"{folder}/report.json", {"test": test_metrics}
    )
    return errors.drop("mae")


def detect_by_residual(
    samples: DataFrame,
    labels: DataFrame,
    folder: str,
    ridge: float = 0.5,
    input_limit: float = 2.0,
) -> DataFrame:
    """Score each val and test pair by its forecast's mean squared error. ``label`` is only for evaluation.

    Inputs are clipped tightly, so the model forecasts normal behaviour even during an anomaly.
    """
    rows, scaling = _build_normalized_timeline(samples, labels)
    is_target_row = col("offset") >= WindowShape().rows
    label = (
        (2 * F.sum(when(is_target_row, col("is_anomaly"))) >= FORECAST_ROWS)
        .cast("int")
        .alias("label")
    )
    held_out = _fit_and_forecast(
        build_forecast_pairs(rows, label), scaling, folder, ridge, input_limit
    )
    return held_out.select(*WINDOW_KEYS, "label", _mse(col("forecast")).alias("score"))


def _mse(forecast: Column) -> Column:
    return mean_error(forecast, col("y"), lambda error: error * error)


def _build_normalized_timeline(
    samples: DataFrame, labels: DataFrame | None = None
) -> tuple[DataFrame, Scaling]:
    """Return the gap-filled, scaled timeline of non-empty channels, and the scaling fitted on its training rows."""
    frame = build_split_frame(samples, labels).materialize()
    scaling = fit_scaling(frame, (col("split") == "train").cast("int")).known_only()
    return (
        scale_frame(select_channels(frame, scaling.channel_ids), scaling).rows,
        scaling,
    )


def _fit_and_forecast(
    pairs: DataFrame, scaling: Scaling, folder: str, ridge: float, input_limit: float
) -> DataFrame:
    spark = pairs.sparkSession
    pairs = materialize(pairs)
    model = Autoregression.fit(
        pairs.filter(col("split") == "train"), ridge, input_limit
    )
    files.write_table(model.to_table(spark, scaling.channel_ids), f"{folder}/model")
    files.write_table(scaling.to_table(spark), f"{folder}/norm_stats")
    return pairs.filter(col("split") != "train").withColumn(
        "forecast", model.predict(col("x"))
    )
