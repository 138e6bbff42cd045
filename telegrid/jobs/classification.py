"""Train window classifiers. The train split is for fitting, val for model selection and test only for reporting."""

import logging
from dataclasses import asdict
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, explode, flatten, lit

from telegrid.errors import MissingDataError, ModelError
from telegrid.jobs.dataset import DatasetSpec, WindowDataset, build_dataset
from telegrid.jobs.frames import build_normalized_dataset
from telegrid.models import descent
from telegrid.models.detectors import Detector, LinearDetector, scaled_summary
from telegrid.models.features import summary_width, window_summary
from telegrid.operators.align import Frame, build_frame, select_channels
from telegrid.operators.fill import fill_frame
from telegrid.operators.metrics import auroc, evaluate_windows
from telegrid.operators.scaling import Scaling, fit_scaling
from telegrid.operators.timeline import with_single_split
from telegrid.operators.windows import (
    WINDOW_KEYS,
    WindowShape,
    class_balance,
    aggregate_windows,
    stacked_readings,
)
from telegrid.sources import files
from telegrid.workspace import run_in_parallel, materialize, create_local_df

logger = logging.getLogger(__name__)

_INPUT_SETTINGS = (
    "channel_ids",
    "window_rows",
    "resample_rule",
    "z_scored",
    "channel_first",
)
_LEARNING_CURVE_SCHEMA = "epoch_no int, train_loss double, val_loss double"
_CANDIDATES_SCHEMA = (
    "candidate_no int, settings string, n_train bigint, n_val bigint, val_auroc double, chosen boolean,"
    " test_auroc double"
)


class ClassBalance:
    """Label counts for each split and training weights for the two classes."""

    def __init__(self, windows: DataFrame) -> None:
        rows = {row.split: row for row in class_balance(windows).collect()}
        self.counts = {
            split: {"normal": row.n_normal, "anomalous": row.n_anomalous}
            for split, row in rows.items()
        }
        self.sizes = {
            split: row.n_normal + row.n_anomalous for split, row in rows.items()
        }
        self.weights = np.array(
            [rows["train"].weight_normal, rows["train"].weight_anomalous]
        )


def _fit_scaling_from_cache(cache: WindowDataset) -> Scaling:
    readings_df = cache.split("train").select(explode("x").alias("readings"))
    return fit_scaling(
        Frame(readings_df, tuple(cache.manifest()["channel_ids"])), lit(1)
    )


def prepare_train_split(examples: DataFrame) -> DataFrame:
    """Rebalance and materialize the train split, since MLlib runs a job over all its partitions on each iteration."""
    train_df = examples.filter(col("split") == "train")
    return materialize(
        train_df.hint("rebalance", "window_id").sortWithinPartitions("window_id")
    )


def train_binary(
    samples: DataFrame,
    labels: DataFrame,
    output_dir: str,
    spec: DatasetSpec = DatasetSpec(full_span=True),
) -> DataFrame:
    """Build windows from samples and labels, cache them under ``output_dir`` and run ``train_on_cache``."""
    if labels.isEmpty():
        raise MissingDataError("There are no anomaly labels to learn from.")
    return train_on_cache(
        build_dataset(samples, labels, None, spec, f"{output_dir}/dataset"), output_dir
    )


def train_on_cache(
    cache: WindowDataset, output_dir: str, epochs: int = descent.EPOCHS
) -> DataFrame:
    """Train an anomaly classifier with early stopping and return its ``score`` and ``prediction`` per window.

    Writes the best ``Detector``, the ``scores`` table and ``report.json`` (label counts, training history and
    metrics) to ``output_dir``.
    """
    spark, manifest = cache.spark, cache.manifest()
    if (
        manifest["label_mode"] != "binary"
        or manifest["z_scored"]
        or manifest["channel_first"]
    ):
        raise ValueError(
            "A binary classifier needs unscaled, time-first windows with binary labels."
        )
    files.require_unused(spark, f"{output_dir}/norm_stats")
    scaling = _fit_scaling_from_cache(cache)
    inputs = scaled_summary(scaling)
    examples = materialize(
        cache.windows()
        .select(*WINDOW_KEYS, "label", inputs)
        .hint("rebalance", "window_id")
    )
    balance = ClassBalance(examples)
    logger.info("Label counts: %s", balance.counts)

    weights, history = descent.fit(
        examples,
        summary_width(len(scaling.channel_ids)),
        balance.weights,
        epochs=epochs,
    )
    detector = LinearDetector(
        weights, scaling, {key: manifest[key] for key in (*_INPUT_SETTINGS, "stride")}
    )
    detector.save(spark, output_dir)
    scores = files.write_table(detector.judge(examples), f"{output_dir}/scores")

    metrics = {row.split: row.asDict() for row in evaluate_windows(scores).collect()}
    logger.info("Test metrics: %s", metrics.get("test"))
    report = {
        "label_counts": balance.counts,
        "class_weights": balance.weights.tolist(),
        "history": [asdict(epoch) for epoch in history],
        "metrics": metrics,
    }
    files.write_json(spark, f"{output_dir}/report.json", report)
    return scores


def predict_binary(dataset: WindowDataset, model_dir: str) -> DataFrame:
    """Score a dataset's windows with a saved model, replacing ``x`` with ``score`` and ``prediction``."""
    detector = Detector.load(dataset.spark, model_dir)
    manifest = dataset.manifest()
    if mismatched_keys := [
        key for key in _INPUT_SETTINGS if manifest[key] != detector.settings[key]
    ]:
        raise ModelError(
            f"The model in {model_dir} was trained with other {' and '.join(mismatched_keys)}."
        )
    return detector.apply(dataset.windows())


def score_samples(samples: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Window new samples, apply a saved model and write the ``scores`` table. No labels or splits are used.

    ``report.json`` lists the model's channels missing from the samples, which are imputed with their baseline value,
    and the channels unknown to the model, which only contribute timestamps to the timeline.
    """
    spark = samples.sparkSession
    detector = Detector.load(samples.sparkSession, model_dir)
    frame = build_frame(samples, detector.bins)
    model_channels = detector.scaling.channel_ids
    shape = detector.shape
    windows = aggregate_windows(
        with_single_split(fill_frame(select_channels(frame, model_channels)).rows),
        stacked_readings(),
        shape=shape,
    )
    scores = files.write_table(
        detector.apply(windows.drop("split")), f"{output_dir}/scores"
    )
    report = {
        "missing_channels": sorted(set(model_channels) - set(frame.channel_ids)),
        "unknown_channels": sorted(set(frame.channel_ids) - set(model_channels)),
    }
    files.write_json(spark, f"{output_dir}/report.json", report)
    logger.info("Scores in %s: %s", output_dir, report)
    return scores


def focal_learning_curve(
    samples: DataFrame,
    labels: DataFrame,
    checkpoint_dir: str,
    epochs: int = descent.EPOCHS,
    learning_rate: float = 1e-3,
) -> DataFrame:
    """Fit a linear model on flattened windows with full-batch Adam and return the train and val loss per epoch.

    Each epoch takes one step and writes a checkpoint to ``checkpoint_dir``. Later calls resume from the latest one.
    """
    spark, shape = samples.sparkSession, WindowShape()
    windows, scaling = build_normalized_dataset(samples, labels, shape)
    examples = materialize(
        windows.filter(col("split") != "test").select(
            "split", "label", flatten("x").alias("inputs")
        )
    )
    balance = ClassBalance(examples)
    if not balance.sizes["train"]:
        return create_local_df(spark, [], _LEARNING_CURVE_SCHEMA)

    state, curve = (
        descent.Adam.start(np.zeros(shape.rows * len(scaling.channel_ids) + 1)),
        [],
    )
    if checkpoint_files := files.glob_paths(spark, checkpoint_dir, "epoch-*.json"):
        checkpoint = files.read_json(spark, f"{checkpoint_dir}/{checkpoint_files[-1]}")
        state, curve = (
            descent.Adam(*np.array(checkpoint["adam"]), steps=len(checkpoint["curve"])),
            checkpoint["curve"],
        )
    *_, gradient = descent.full_batch_pass(examples, state.weights, balance.weights)
    for epoch_no in range(len(curve) + 1, epochs + 1):
        state = state.step(gradient, learning_rate)
        train_loss, val_loss, gradient = descent.full_batch_pass(
            examples, state.weights, balance.weights
        )
        curve.append((epoch_no, train_loss, val_loss))
        adam_state = [
            vector.tolist() for vector in (state.weights, state.mean, state.square)
        ]
        files.write_json(
            spark,
            f"{checkpoint_dir}/epoch-{epoch_no:06d}.json",
            {"curve": curve, "adam": adam_state},
        )
    return create_local_df(spark, curve[:epochs], _LEARNING_CURVE_SCHEMA)


def default_candidates() -> dict[str, Estimator]:
    """Return four MLlib classifiers, keyed by a description of their hyperparameters."""
    logistic = partial(
        LogisticRegression, weightCol="weight", family="binomial", maxIter=20
    )
    forest = partial(RandomForestClassifier, weightCol="weight", seed=0)
    return {
        "logistic regression, L2 1.0": logistic(regParam=1.0),
        "logistic regression, L2 0.03": logistic(regParam=0.03),
        "logistic regression, elastic net 0.05": logistic(
            regParam=0.05, elasticNetParam=0.5
        ),
        "random forest, 40 trees of depth 4": forest(numTrees=40, maxDepth=4),
    }


def select_classifier(
    samples: DataFrame,
    labels: DataFrame,
    output_dir: str,
    candidates: dict[str, Estimator] | None = None,
) -> DataFrame:
    """Fit each candidate, save the one with the best validation AUROC, and return one row per candidate."""
    spark, candidates = samples.sparkSession, candidates or default_candidates()
    windows, scaling = build_normalized_dataset(samples, labels)
    label = col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    features = array_to_vector(window_summary(col("x"))).alias("features")
    examples = materialize(windows.select(*WINDOW_KEYS, label, features))
    balance = ClassBalance(examples)
    if not balance.sizes["train"]:
        raise MissingDataError(
            "There is no training window to fit a classifier on: the timeline is too short."
        )

    def score_split(model: PipelineModel, split: str, candidate_no: int) -> DataFrame:
        return model.transform(examples.filter(col("split") == split)).select(
            *WINDOW_KEYS,
            lit(candidate_no).alias("candidate_no"),
            (col("label") == 1).alias("positive"),
            vector_to_array(col("probability"))[1].alias("score"),
        )

    def compute_aurocs(*scored_dfs: DataFrame) -> dict[int, float | None]:
        combined_df = reduce(DataFrame.union, scored_dfs)
        return {
            row.candidate_no: row.auroc
            for row in auroc(combined_df, ["candidate_no"]).collect()
        }

    weight = lit(balance.weights.tolist())[col("label")]
    train_df = prepare_train_split(examples.withColumn("weight", weight))
    fitted_models = run_in_parallel(
        spark, *(partial(estimator.fit, train_df) for estimator in candidates.values())
    )
    models = {idx: PipelineModel([model]) for idx, model in enumerate(fitted_models, 1)}
    val_aurocs = compute_aurocs(
        *(score_split(model, "val", idx) for idx, model in models.items())
    )
    best_idx = max(
        models, key=lambda idx: -1 if val_aurocs.get(idx) is None else val_aurocs[idx]
    )

    models[best_idx].save(f"{output_dir}/model")
    files.write_table(scaling.to_table(spark), f"{output_dir}/norm_stats")
    reloaded_scores = score_split(
        PipelineModel.load(f"{output_dir}/model"), "test", best_idx
    )
    if not reloaded_scores.exceptAll(
        score_split(models[best_idx], "test", best_idx)
    ).isEmpty():
        raise ModelError(
            f"The model saved in {output_dir} does not reproduce its test scores."
        )
    test_aurocs = compute_aurocs(reloaded_scores)
    sizes = (balance.sizes["train"], balance.sizes["val"])
    rows = [
        (idx, name, *sizes, val_aurocs.get(idx), idx == best_idx, test_aurocs.get(idx))
        for idx, name in enumerate(candidates, 1)
    ]
    return create_local_df(spark, rows, _CANDIDATES_SCHEMA)


def train_multiclass(
    samples: DataFrame,
    labels: DataFrame,
    catalogue: DataFrame,
    output_dir: str,
    spec: DatasetSpec = DatasetSpec(label_mode="class"),
) -> DataFrame:
    """Train a model to predict each window's anomaly class (-1 for normal) and return the val and test predictions.

    Writes the MLlib ``model``, its ``class_map`` and the ``norm_stats`` to ``output_dir``.
    """
    cache = build_dataset(samples, labels, catalogue, spec, f"{output_dir}/dataset")
    scaling = _fit_scaling_from_cache(cache)
    features = array_to_vector(scaled_summary(scaling)).alias("features")
    examples = materialize(cache.windows().select(*WINDOW_KEYS, "label", features))
    train_df = prepare_train_split(examples)

    label_indexer = StringIndexer(inputCol="label", outputCol="seen_idx").fit(train_df)
    classifier = LogisticRegression(
        labelCol="seen_idx", family="multinomial", regParam=0.05, maxIter=30
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels
    )
    model = PipelineModel(
        [classifier.fit(label_indexer.transform(train_df)), label_converter]
    )
    model.save(f"{output_dir}/model")
    files.write_table(cache.class_map.read(), f"{output_dir}/class_map")
    files.write_table(
        scaling.to_table(samples.sparkSession), f"{output_dir}/norm_stats"
    )
    return model.transform(examples.filter(col("split") != "train")).select(
        *WINDOW_KEYS,
        "label",
        col("predicted_label").cast("int").alias("prediction"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
