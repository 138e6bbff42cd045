"""Boosted trees take weighted Newton steps, stop early on validation AUROC, and are saved at their best round."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from telegrid.errors import ModelError
from telegrid.jobs.boosted import train_boosted
from telegrid.jobs.classification import score_samples
from telegrid.jobs.frames import build_normalized_dataset
from telegrid.models.boosting import Boosting, best_round
from telegrid.models.detectors import BoostedDetector, Detector
from telegrid.models.features import summary_width, window_summary
from telegrid.operators.scaling import Scaling
from telegrid.sources.tables import Tables
from telegrid.streaming.detection import StreamingDetector
from telegrid.workspace import materialize, create_local_df
from tests import plain
from tests.rows import make_labels, make_samples, collect_sorted_tuples
from tests.stopping import ingest_rows


def test_best_round_returns_first_maximum_or_falls_back_to_last_round():
    assert [
        best_round(history) for history in ([], [0.5, 0.9, 0.7, 0.9], [None] * 3)
    ] == [0, 2, 3]


def test_stumps_take_weighted_newton_steps_and_skip_early_stopping_with_single_class_validation(
    spark,
):
    # Each value of the single feature has three normal examples of weight 1 and an anomalous one of weight 1 or 5.
    rows = [
        (value, label, 1 + 4 * value * label)
        for value in (0.0, 1.0)
        for label in (0, 0, 0, 1)
    ]
    examples = create_local_df(spark, rows, "value double, label int, weight double")
    examples = examples.withColumn("features", array_to_vector(array("value")))
    params = Boosting(rounds=3, patience=1, trees=1, depth=1)
    model, history = params.fit(examples, examples.where("label = 0"))
    assert history == [None] * 3

    logits, expected = np.zeros(2), []
    for _ in history:
        score = plain.sigmoid(logits)
        logits = logits + params.rate * ([1 / 4, 5 / 8] - score) / (score * (1 - score))
        expected.append(plain.sigmoid(logits))
    actual = collect_sorted_tuples(
        params.with_round_scores(examples.where("label = 1"), model),
        "value",
        "round_scores",
    )
    np.testing.assert_allclose([scores for _, scores in actual], np.transpose(expected))


def test_training_stops_early_saves_best_round_and_generalises(
    spark, large_dir, folder
):
    tables = Tables(spark, large_dir)
    scored = train_boosted(tables.samples, tables.labels, folder)
    windows = scored.toArrow().to_pandas()
    val, test = (windows[windows.split == split] for split in ("val", "test"))
    history = [
        plain.auroc(scores, val.label) for scores in np.stack(val.round_scores).T
    ]
    best = int(np.argmax(history)) + 1
    assert (set(windows.best_round), len(history)) == ({best}, min(best + 5, 20))
    assert list(windows.score) == [scores[best - 1] for scores in windows.round_scores]
    assert list(windows.prediction) == list(windows.score > 0.5)
    assert plain.auroc(test.score, test.label) > 0.85

    report = json.loads(Path(folder, "report.json").read_text())
    assert report["val_auroc"] == pytest.approx(history)
    assert report["metrics"]["test"]["focal_loss"] == pytest.approx(
        plain.focal_losses(test.score, test.label).mean()
    )
    loaded, (z_scored, scaling) = Detector.load(
        spark, folder
    ), build_normalized_dataset(tables.samples, tables.labels)
    assert (len(loaded.trees.stages), loaded.scaling.stds) == (
        best,
        pytest.approx(scaling.stds),
    )
    rescored = loaded.judge(z_scored.withColumn("inputs", window_summary(col("x"))))
    assert collect_sorted_tuples(
        rescored, "split", "window_id", "score"
    ) == collect_sorted_tuples(scored, "split", "window_id", "score")
    assert (loaded.bins, loaded.shape.rows, loaded.shape.stride) == (60, 60, 30)


def test_saved_model_scores_new_samples_in_batch_and_streaming(spark, folder):
    # A single stump on the channel's mean z-score, which yields a logit of -1 or 1.
    rows = [
        ([3.0 * label] + [0.0] * (summary_width(1) - 1), label, 1.0) for label in (0, 1)
    ]
    examples = create_local_df(
        spark, rows, "inputs array<double>, label int, weight double"
    )
    examples = examples.withColumn("features", array_to_vector("inputs"))
    params = Boosting(rounds=1, trees=1)
    settings = {
        "channel_ids": [12],
        "window_rows": 4,
        "stride": 4,
        "resample_rule": "1min",
    }
    trees, _ = params.fit(examples, examples)
    BoostedDetector(trees, params, Scaling((12,), (10.0,), (2.0,)), settings).save(
        spark, f"{folder}/model"
    )

    samples = [
        (12, minute, 16.0 if 4 <= minute < 8 else 10.0) for minute in (*range(12), 100)
    ]
    ingest_rows(
        job := StreamingDetector(spark, f"{folder}/model", f"{folder}/live"), samples
    )
    for scored in (
        job.result(),
        score_samples(
            make_samples(spark, samples), f"{folder}/model", f"{folder}/bulk"
        ),
    ):
        scores = [
            score for _, score in collect_sorted_tuples(scored, "window_id", "score")
        ]
        assert scores == pytest.approx(plain.sigmoid(np.array([-1, 1, -1])))


def test_empty_train_split_returns_no_rows_and_saves_no_model(spark, folder):
    assert (
        train_boosted(
            make_samples(spark, [(1, 0, 1.0)]), make_labels(spark, []), folder
        ).count()
        == 0
    )
    with pytest.raises(ModelError, match="no trained classifier"):
        Detector.load(spark, folder)


def test_query_plans_apply_each_forest_at_most_once(spark, plans):
    df = create_local_df(
        spark, [(0.0, 0, 1.0), (1.0, 1, 1.0)], "value double, label int, weight double"
    )
    examples = materialize(df.withColumn("features", array_to_vector(array("value"))))
    _, history = Boosting(rounds=5, trees=1, depth=1).fit(examples, examples)
    assert history == [1.0] * 5
    assert max(plan.count("UDF(") for plan in plans().split("== Physical Plan ==")) == 5
