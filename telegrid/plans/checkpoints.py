"""Queries that evaluate a detector's logged per-epoch scores against the labelled intervals."""

from pyspark.sql import DataFrame, SparkSession

from telegrid.operators.incidents import detection_recall
from telegrid.operators.labels import with_ground_truth
from telegrid.operators.metrics import (
    auroc,
    binned_auroc,
    early_stopping,
    loss_and_accuracy,
    roc_curve,
)
from telegrid.sources.tables import Tables

CHECKPOINT = ("run_id", "epoch_no")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_ground_truth(tables.scores, tables.labels)


def checkpoint_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC for each checkpoint."""
    return auroc(_load_labelled_scores(spark, data_dir), CHECKPOINT)


def approx_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each checkpoint's AUROC from a score histogram, to within 0.005 of the exact value."""
    return binned_auroc(_load_labelled_scores(spark, data_dir), CHECKPOINT)


def checkpoint_loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, focal loss and class-weighted focal loss for each checkpoint."""
    return loss_and_accuracy(_load_labelled_scores(spark, data_dir), CHECKPOINT)


def checkpoint_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's confusion matrix at 200 thresholds, for choosing an alarm threshold."""
    return roc_curve(_load_labelled_scores(spark, data_dir), CHECKPOINT)


def early_stopping_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's early stopping epoch (AUROC, patience of five) and its best checkpoint up to that epoch."""
    return early_stopping(checkpoint_auroc(spark, data_dir))


def anomaly_detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-level recall per checkpoint and class: the fraction of anomalies with at least one alarm."""
    tables = Tables(spark, data_dir)
    return detection_recall(tables.scores, tables.labels, tables.catalogue)
