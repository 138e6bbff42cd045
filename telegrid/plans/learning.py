"""Queries that train models and run stored models on the mission's telemetry."""

from pyspark.sql import DataFrame, SparkSession

from telegrid.jobs import boosted, classification, forecasting, inference
from telegrid.jobs.frames import build_split_frame
from telegrid.operators.metrics import persistence_errors
from telegrid.operators.windows import build_forecast_pairs
from telegrid.plans.standard import MINUTE_COLUMN_RENAMES, is_history
from telegrid.sources.tables import Tables
from telegrid.workspace import new_run_path


def train_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear classifier with focal loss and early stopping, and return each window's score."""
    tables = Tables(spark, data_dir)
    return classification.train_binary(
        tables.samples, tables.labels, new_run_path(spark, "classifier")
    )


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-weighted boosted trees and score each window after every round and at the best validation round."""
    tables = Tables(spark, data_dir)
    return boosted.train_boosted(
        tables.samples, tables.labels, new_run_path(spark, "boosted-classifier")
    )


def score_new_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on pre-2022 samples, then score the later samples as unlabelled data."""
    tables = Tables(spark, data_dir)
    run_path = new_run_path(spark, "new-telemetry")
    classification.train_binary(
        tables.samples.filter(is_history()), tables.labels, f"{run_path}/model"
    )
    scores = classification.score_samples(
        tables.samples.filter(~is_history()), f"{run_path}/model", run_path
    )
    return scores.withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def focal_logistic_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve of a linear model trained on full windows with class-weighted focal loss."""
    tables = Tables(spark, data_dir)
    return classification.focal_learning_curve(
        tables.samples, tables.labels, new_run_path(spark, "learning-curve")
    )


def classifier_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four MLlib classifiers on the validation split and report the best model's test AUROC."""
    tables = Tables(spark, data_dir)
    return classification.select_classifier(
        tables.samples, tables.labels, new_run_path(spark, "model-selection")
    )


def train_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass model and predict the anomaly class (-1 for normal) of each validation and test window."""
    tables = Tables(spark, data_dir)
    run_path = new_run_path(spark, "class-classifier")
    return classification.train_multiclass(
        tables.samples, tables.labels, tables.catalogue, run_path
    )


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forecaster and predict 30 rows per validation and test pair, with model and persistence errors."""
    return forecasting.train_forecast_model(
        Tables(spark, data_dir).samples, new_run_path(spark, "forecaster")
    )


def forecast_residual_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores from the residuals of a trained forecaster."""
    tables = Tables(spark, data_dir)
    return forecasting.detect_by_residual(
        tables.samples, tables.labels, new_run_path(spark, "residual-detector")
    )


def persistence_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the persistence baseline (repeating the last value) per split and channel."""
    frame = build_split_frame(Tables(spark, data_dir).samples)
    errors = persistence_errors(build_forecast_pairs(frame.rows, element_type="double"))
    return errors.select("split", frame.channel_id(), "n_pairs", "mse", "mae", "rmse")


def score_stored_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window of the mission with the stored convolutional classifier."""
    tables = Tables(spark, data_dir)
    scores = inference.score_mission(
        tables.samples, tables.channels, tables.layers, new_run_path(spark, "scores")
    )
    return scores.withColumnRenamed("first_ts", "first_minute")


def classifier_alarm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored classifier's alarms for the mission, each matched to anomalies or marked as a false alarm."""
    tables = Tables(spark, data_dir)
    run_path = new_run_path(spark, "alarms")
    alarms = inference.report_alarms(
        tables.samples, tables.labels, tables.channels, tables.layers, run_path
    )
    return alarms.withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def isolate_alarm_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored classifier's logit for each flagged window, setting one subsystem at a time to nominal."""
    tables = Tables(spark, data_dir)
    return inference.ablate_subsystems(
        tables.samples, tables.channels, tables.layers
    ).withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def forecast_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecaster's flattened forecast (30 rows by 76 channels) for every window of the mission."""
    tables = Tables(spark, data_dir)
    run_path = new_run_path(spark, "forecasts")
    forecasts = inference.forecast_mission(
        tables.samples, tables.channels, tables.layers, run_path
    )
    return forecasts.withColumnRenamed("last_ts", "last_minute")


def evaluate_stored_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's AUROC, accuracy and focal loss on each split."""
    tables = Tables(spark, data_dir)
    return inference.evaluate_classifier(
        tables.samples, tables.labels, tables.channels, tables.layers
    )


def evaluate_stored_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forecaster's errors at each step of its horizon."""
    tables = Tables(spark, data_dir)
    return inference.evaluate_forecaster(tables.samples, tables.channels, tables.layers)


def quantized_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-step forecast change with 8-bit input weights and 4-bit weights and activations."""
    tables = Tables(spark, data_dir)
    return inference.compare_quantized(
        tables.samples, tables.channels, tables.layers, new_run_path(spark, "quantized")
    )


def bounded_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-step forecast change when ReLU is replaced with ReLU6 before quantisation."""
    tables = Tables(spark, data_dir)
    return inference.compare_clipped_relu(
        tables.samples, tables.channels, tables.layers
    )
