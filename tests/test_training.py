"""Tests for gradient correctness, stopping and resuming training, and model performance on held-out windows."""

import json
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg

from telegrid.errors import MissingDataError
from telegrid.functions.tensors import to_tensor
from telegrid.jobs import classification, forecasting
from telegrid.models import descent
from telegrid.models.autoregression import Autoregression
from telegrid.plans import anomalies_sql, datasets_sql, learning
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize, create_local_df
from tests import plain
from tests.compare import assert_rows, assert_same_rows, run_sql
from tests.rows import make_labels, make_samples, collect_sorted_tuples


@pytest.fixture(scope="module")
def large(spark, large_dir):
    return Tables(spark, large_dir)


def held_out_auroc(scores_df):
    test_pdf = scores_df.where("split = 'test'").toPandas()
    return plain.auroc(test_pdf.score, test_pdf.label)


def make_examples(spark, inputs, labels, splits):
    rows = zip(splits, labels.tolist(), inputs.tolist(), strict=True)
    return create_local_df(spark, rows, "split string, label int, inputs array<double>")


def test_trained_weights_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(3_000, 4))
    labels = (inputs @ [3, -1, 0.2, 0] + rng.normal(size=3_000) > 1).astype(int)
    examples_df = make_examples(
        spark, inputs, labels, ["train", "train", "val"] * 1_000
    )
    (baseline_weights, baseline_history), (partitioned_weights, partitioned_history) = (
        descent.fit(
            materialize(examples_df.repartition(num_partitions)),
            4,
            np.array([1.0, 2.0]),
            epochs=7,
        )
        for num_partitions in (1, 5)
    )
    np.testing.assert_allclose(partitioned_weights, baseline_weights, rtol=1e-9)
    assert [epoch.val_auroc for epoch in baseline_history] == pytest.approx(
        [epoch.val_auroc for epoch in partitioned_history]
    )
    expected_auroc = plain.auroc(inputs[2::3] @ baseline_weights[:-1], labels[2::3])
    assert max(epoch.val_auroc for epoch in baseline_history) == pytest.approx(
        expected_auroc
    )


def test_epoch_evaluation_distinguishes_nearly_identical_scores(spark):
    examples_df = make_examples(
        spark,
        np.array([[0, 2], [1, 0], [2, 1], [3, 3]]) * 1.0,
        np.array([0, 0, 1, 1]),
        ["val"] * 4,
    )
    weights_by_epoch = {
        1: np.array([0, 1e-9, 0]),
        2: np.array([1e-9, 0, 0]),
        3: np.array([-1e-9, 0, 0]),
    }
    assert [
        epoch.merit for epoch in descent.evaluate_epochs(examples_df, weights_by_epoch)
    ] == [0.75, 1, 0]


def test_learning_curve_matches_reference_adam_after_resuming_from_checkpoint(
    spark, mission_dir, folder
):
    windows_pdf = run_sql(mission_dir, datasets_sql.NORMALIZED_WINDOWS).to_pandas()
    inputs = np.nan_to_num(
        np.array([[*features, 1] for features in windows_pdf.features], np.float64)
    )
    labels = windows_pdf.label.to_numpy()
    train_mask = windows_pdf.split == "train"
    val_mask = windows_pdf.split == "val"
    class_counts = np.bincount(labels[train_mask], minlength=2).clip(1)
    sample_weights = (
        train_mask.to_numpy()
        * (class_counts.sum() / (2 * class_counts))[labels]
        / train_mask.sum()
    )

    def compute_losses(logits):
        return plain.focal_losses(plain.sigmoid(logits), labels)

    weights = np.zeros(inputs.shape[1])
    first_moment = 0
    second_moment = 0
    expected = []
    for epoch in range(1, 21):
        gradient = (
            sample_weights
            * (
                compute_losses(inputs @ weights + 1e-5)
                - compute_losses(inputs @ weights - 1e-5)
            )
            / 2e-5
        ) @ inputs
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.001
            * (first_moment / (1 - 0.9**epoch))
            / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-7)
        )
        expected.append(
            (
                epoch,
                sample_weights @ compute_losses(inputs @ weights),
                compute_losses(inputs @ weights)[val_mask].mean(),
            )
        )

    tables = Tables(spark, mission_dir)
    classification.focal_learning_curve(tables.samples, tables.labels, folder, epochs=7)
    assert_rows(
        classification.focal_learning_curve(
            tables.samples, tables.labels, folder
        ).toArrow(),
        expected,
        1e-7,
    )
    assert len(list(Path(folder).glob("epoch-*.json"))) == 20


def test_model_trained_on_history_detects_anomalies_in_new_telemetry(spark, large_dir):
    samples_pdf = plain.read_valid_samples(large_dir)
    minutes = plain.minute_means(samples_pdf[samples_pdf.ts >= "2022-01-01"]).index
    anomaly_mask = plain.in_any_label(minutes, plain.table(large_dir, "anomaly_labels"))
    window_starts = range(0, len(minutes) - 59, 30)
    scores_pdf = (
        learning.score_new_telemetry(spark, large_dir)
        .toPandas()
        .sort_values("window_id")
    )
    assert list(scores_pdf.columns) == [
        "window_id",
        "first_minute",
        "last_minute",
        "score",
        "prediction",
    ]
    assert list(scores_pdf.last_minute) == [
        minutes[start + 59] for start in window_starts
    ]
    assert (
        plain.auroc(
            scores_pdf.score,
            [anomaly_mask[start : start + 60].sum() >= 30 for start in window_starts],
        )
        >= 0.85
    )


def test_training_raises_descriptive_errors_for_missing_data(spark, folder):
    samples_df = make_samples(spark, [(1, 0, 1.0)])
    labels_df = make_labels(spark, [("a", 1, 0, 1)])
    for input_dfs, message in (
        ((samples_df, labels_df.limit(0)), "no anomaly labels"),
        ((samples_df.limit(0), labels_df), "no channel data"),
        ((samples_df, labels_df), "no training window"),
    ):
        with pytest.raises(MissingDataError, match=message):
            classification.train_binary(*input_dfs, folder)
    assert classification.focal_learning_curve(samples_df, labels_df, folder).isEmpty()


def test_model_selection_evaluates_only_best_candidate_on_test_split(spark, large_dir):
    candidates_pdf = (
        learning.classifier_model_selection(spark, large_dir)
        .toPandas()
        .set_index("candidate_no")
        .sort_index()
    )
    assert candidates_pdf.settings.nunique() == 4
    assert list(candidates_pdf.index[candidates_pdf.chosen]) == [
        candidates_pdf.val_auroc.idxmax()
    ]
    assert (candidates_pdf.test_auroc.notna() == candidates_pdf.chosen).all()
    assert candidates_pdf.test_auroc.max() >= 0.9


def test_multiclass_model_outperforms_always_normal_baseline(large, folder):
    predictions_pdf = classification.train_multiclass(
        large.samples, large.labels, large.catalogue, folder
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (test_pdf.prediction == test_pdf.label).mean() > (
        test_pdf.label == -1
    ).mean() + 0.1
    assert predictions_pdf.confidence.between(0, 1).all()
    assert set(predictions_pdf.prediction.astype(str)) <= set(
        PipelineModel.load(f"{folder}/model").stages[-1].getLabels()
    )

    windows = run_sql(large.data_dir, datasets_sql.BUILD_CLASS_DATASET)
    labels_pdf = windows.drop_columns("x").to_pandas().query("split != 'train'")
    assert sorted(map(tuple, predictions_pdf[labels_pdf.columns].to_numpy())) == sorted(
        map(tuple, labels_pdf.to_numpy())
    )
    class_vocabulary = run_sql(large.data_dir, anomalies_sql.CLASS_VOCABULARY).filter(
        pc.field("label_mode") == "class"
    )
    assert_same_rows(
        pq.read_table(f"{folder}/class_map"),
        class_vocabulary.drop_columns("label_mode"),
    )
    norm_stats = pq.read_table(f"{folder}/norm_stats").sort_by("channel_id")
    train_readings = to_tensor(
        windows.filter(pc.field("split") == "train")["x"]
    ).reshape(-1, len(norm_stats))
    np.testing.assert_allclose(
        norm_stats["mean"], train_readings.mean(axis=0), rtol=1e-6
    )
    np.testing.assert_allclose(
        norm_stats["std"], train_readings.std(axis=0).clip(1e-4), rtol=1e-6
    )


def test_forecaster_outperforms_persistence_baseline(spark, large_dir):
    test_df = learning.train_forecaster(spark, large_dir).where("split = 'test'")
    mse, persistence_mse = test_df.agg(avg("mse"), avg("persistence_mse")).first()
    assert mse < 0.8 * persistence_mse


def test_saved_model_reproduces_forecasts_and_mse(spark, mission_dir, folder):
    forecasts = forecasting.train_forecast_model(
        Tables(spark, mission_dir).samples, folder
    ).collect()
    model = Autoregression.load(spark.read.parquet(f"{folder}/model"))
    readings = plain.interpolate_gaps(
        plain.minute_means(plain.read_valid_samples(mission_dir))
    ).to_numpy()
    split_offsets = {"val": int(len(readings) * 0.7), "test": int(len(readings) * 0.85)}
    z_scores = (readings - readings[: split_offsets["val"]].mean(axis=0)) / readings[
        : split_offsets["val"]
    ].std(axis=0).clip(1e-4)
    assert {row.split for row in forecasts} == {"val", "test"}
    for row in forecasts:
        x, y = np.split(
            z_scores[split_offsets[row.split] + 30 * row.window_id :][:90], [60]
        )
        expected_forecast = (
            np.einsum("rc,crh->hc", x.clip(-4, 4), model.coefficients[:, :-1])
            + model.coefficients[:, -1].T
        )
        np.testing.assert_allclose(row.forecast, expected_forecast, atol=1e-4)
        assert row.mse == pytest.approx(
            np.square(expected_forecast - y).mean(), rel=1e-5
        )
        assert row.persistence_mse == pytest.approx(
            np.square(x[-1] - y).mean(), rel=1e-5
        )


def test_forecast_residuals_detect_anomalies(spark, large_dir):
    scores_df = materialize(learning.forecast_residual_detector(spark, large_dir))
    assert held_out_auroc(scores_df) >= 0.9
    minutes = plain.minute_means(plain.read_valid_samples(large_dir)).index
    anomaly_mask = plain.in_any_label(minutes, plain.table(large_dir, "anomaly_labels"))
    held_out_windows = (
        window
        for window in plain.windows(len(anomaly_mask), 90)
        if window[0] != "train"
    )
    assert_rows(
        scores_df.drop("score").toArrow(),
        [
            (*key, int(anomaly_mask[rows][60:].sum() >= 15))
            for *key, rows in held_out_windows
        ],
    )
