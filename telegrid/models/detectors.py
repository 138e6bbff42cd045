"""Persisted window classifiers, with a common interface for batch scoring and live detection."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, transform

from telegrid.errors import ModelError
from telegrid.functions.times import Bins, parse_resample_rule
from telegrid.models import descent
from telegrid.models.boosting import Boosting
from telegrid.models.features import window_summary
from telegrid.operators.metrics import ALARM_THRESHOLD
from telegrid.operators.scaling import STATS_SCHEMA, Scaling
from telegrid.operators.windows import WindowShape
from telegrid.sources import files


def scaled_summary(scaling: Scaling) -> Column:
    """Scale the raw window ``x`` and summarise it as the classifier's ``inputs`` column."""
    return window_summary(transform("x", lambda row: scaling.apply(row))).alias(
        "inputs"
    )


class Detector(ABC):
    """A classifier over window summaries, with the ``scaling`` and window ``settings`` used in training."""

    scaling: Scaling
    settings: dict[str, Any]

    @property
    def bins(self) -> Bins | None:
        """The resampling bins of the model's windows, if any."""
        return (
            parse_resample_rule(rule)
            if (rule := self.settings["resample_rule"])
            else None
        )

    @property
    def shape(self) -> WindowShape:
        """The length and stride of the model's windows."""
        return WindowShape(self.settings["window_rows"], self.settings["stride"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``norm_stats`` table, any trees, and finally ``model.json``."""
        files.write_table(self.scaling.to_table(spark), f"{folder}/norm_stats")
        files.write_json(
            spark,
            f"{folder}/model.json",
            {**self._store(spark, folder), "settings": self.settings},
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Detector":
        """Load a linear or boosted detector written by ``save``.

        Raises ``ModelError`` if its metadata or normalisation statistics are missing.
        """
        if missing := [
            name
            for name in ("model.json", "norm_stats")
            if not files.exists(spark, f"{folder}/{name}")
        ]:
            raise ModelError(
                f"There is no trained classifier in {folder}: it lacks {' and '.join(missing)}."
            )
        metadata = files.read_json(spark, f"{folder}/model.json")
        reader = spark.read.schema(STATS_SCHEMA)
        scaling = Scaling.collect(
            reader.parquet(f"{folder}/norm_stats"),
            tuple(metadata["settings"]["channel_ids"]),
        )
        if not scaling.known_only().channel_ids:
            raise ModelError(
                f"The norm_stats in {folder} have none of the model's channels."
            )
        if "boosting" in metadata:
            trees = PipelineModel.load(f"{folder}/trees")
            return BoostedDetector(
                trees, Boosting(**metadata["boosting"]), scaling, metadata["settings"]
            )
        return LinearDetector(
            np.array(metadata["weights"]), scaling, metadata["settings"]
        )

    def apply(self, windows: DataFrame) -> DataFrame:
        """Score unscaled windows, replacing ``x`` with ``score`` and ``prediction`` columns."""
        return self.judge(
            windows.withColumn("inputs", scaled_summary(self.scaling)).drop("x")
        )

    def judge(self, examples: DataFrame) -> DataFrame:
        """Like ``apply``, but for windows with precomputed features in ``inputs``."""
        scored_df = self._with_score(examples).drop("inputs")
        return scored_df.withColumn(
            "prediction", (col("score") > ALARM_THRESHOLD).cast("int")
        )

    @abstractmethod
    def _with_score(self, examples: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from ``inputs``."""

    @abstractmethod
    def _store(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Write any model-specific artifacts and return the fields to include in ``model.json``."""


@dataclass(frozen=True)
class LinearDetector(Detector):
    """A logistic model."""

    weights: np.ndarray
    scaling: Scaling
    settings: dict[str, Any]

    def _with_score(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "score", descent.linear_score(self.weights, col("inputs"))
        )

    def _store(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"weights": self.weights.tolist()}


@dataclass(frozen=True)
class BoostedDetector(Detector):
    """A boosted tree ensemble truncated to its best round, with its training hyperparameters."""

    trees: PipelineModel
    boosting: Boosting
    scaling: Scaling
    settings: dict[str, Any]

    def _with_score(self, examples: DataFrame) -> DataFrame:
        scored_df = self.boosting.with_round_scores(
            examples.withColumn("features", array_to_vector("inputs")), self.trees
        )
        return scored_df.withColumn("score", element_at("round_scores", -1)).drop(
            "features", "round_scores"
        )

    def _store(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.trees.write().session(spark).save(f"{folder}/trees")
        return {"boosting": asdict(self.boosting)}
