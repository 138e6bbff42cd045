"""Tests that stored model outputs match a reference implementation that processes one window at a time."""

from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from telegrid.errors import ModelError
from telegrid.models.network import CLASSIFIER, FORECASTER, Network
from telegrid.plans import datasets_sql, learning, streams
from telegrid.sources.tables import Tables
from tests import plain
from tests.compare import assert_rows, run_sql
from tests.rows import collect_sorted_tuples


@pytest.fixture(scope="module")
def mission(mission_dir):
    frame = plain.interpolate_gaps(
        plain.minute_means(plain.read_valid_samples(mission_dir))
    )
    return frame.index, plain.build_model_input(mission_dir, frame)


def _score(weights, image):
    return plain.sigmoid(plain.run_network(weights, image)[0])


def test_score_stored_classifier(spark, mission_dir, mission):
    (minutes, rows), weights = mission, plain.layers(mission_dir, "classifier")
    expected = [
        (start // 30, minutes[start], _score(weights, rows[start : start + 60]))
        for start in range(0, len(rows) - 59, 30)
    ]
    assert_rows(
        learning.score_stored_classifier(spark, mission_dir).toArrow(), expected
    )


@pytest.mark.parametrize("tables", ["mission_dir", "large_dir"])
def test_classifier_alarm_report(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    minutes = plain.minute_means(plain.read_valid_samples(data_dir)).index
    labels = plain.table(data_dir, "anomaly_labels")
    scores = collect_sorted_tuples(
        learning.score_stored_classifier(spark, data_dir), "window_id", "score"
    )
    for alarm_windows in (
        list(windows)
        for is_alarm, windows in groupby(scores, lambda window: window[1] > 0.5)
        if is_alarm
    ):
        alarm_minutes = minutes[
            30 * alarm_windows[0][0] : 30 * alarm_windows[-1][0] + 60
        ]
        overlapping = [
            label
            for label in labels
            if label["start_time"]
            and label["end_time"]
            and label["end_time"] >= alarm_minutes[0]
        ]
        overlapping = [
            label for label in overlapping if label["start_time"] <= alarm_minutes[-1]
        ]
        anomaly_ids = sorted(
            {
                label["anomaly_id"]
                for label in overlapping
                if plain.in_any_label(alarm_minutes, [label]).any()
            }
            - {None}
        )
        n_anomalous = plain.in_any_label(alarm_minutes, overlapping).sum()
        peak_score = max(score for _, score in alarm_windows)
        expected.append(
            (
                len(expected),
                alarm_minutes[0],
                alarm_minutes[-1],
                len(alarm_windows),
                peak_score,
                n_anomalous,
                n_anomalous == 0,
                anomaly_ids,
            )
        )
    assert expected or tables == "mission_dir"
    assert_rows(learning.classifier_alarm_report(spark, data_dir).toArrow(), expected)


def test_forecast_stored_model(spark, mission_dir, mission):
    (minutes, rows), weights = mission, plain.layers(mission_dir, "forecaster")
    expected = [
        (
            start // 30,
            minutes[start + 59],
            plain.run_network(weights, rows[start : start + 60], 6).tolist(),
        )
        for start in range(0, len(rows) - 59, 30)
    ]
    assert_rows(learning.forecast_stored_model(spark, mission_dir).toArrow(), expected)


def test_evaluate_stored_classifier(spark, mission_dir, mission):
    (minutes, rows), weights, expected = (
        mission,
        plain.layers(mission_dir, "classifier"),
        [],
    )
    for split, windows in (
        run_sql(mission_dir, datasets_sql.WINDOW_BINARY_LABELS)
        .to_pandas()
        .groupby("split")
    ):
        scores = np.array(
            [
                _score(weights, rows[start : start + 60])
                for start in minutes.get_indexer(windows.first_minute)
            ]
        )
        labels = windows.label.to_numpy()
        accuracy = np.mean((scores > 0.5) == labels)
        loss = plain.focal_losses(scores, labels).mean()
        expected.append(
            (
                split,
                len(labels),
                labels.sum(),
                plain.auroc(scores, labels),
                accuracy,
                loss,
            )
        )
    assert_rows(
        learning.evaluate_stored_classifier(spark, mission_dir).toArrow(), expected
    )


def test_evaluate_stored_forecaster(spark, mission_dir, mission):
    (_, rows), weights = mission, plain.layers(mission_dir, "forecaster")
    errors = np.array(
        [
            plain.run_network(weights, rows[start : start + 60], 6).reshape(30, 76)
            - rows[start + 60 : start + 90]
            for start in range(0, len(rows) - 89, 30)
        ]
    )
    mse = np.square(errors).mean(axis=(0, 2))
    mae = np.abs(errors).mean(axis=(0, 2))
    expected = [
        (step + 1, len(errors), mse[step], mae[step], mse[step] ** 0.5)
        for step in range(30)
    ]
    assert_rows(
        learning.evaluate_stored_forecaster(spark, mission_dir).toArrow(), expected
    )


def test_stream_window_scoring(spark, mission_dir):
    samples = plain.read_valid_samples(mission_dir)
    weights = plain.layers(mission_dir, "classifier")
    expected = []
    half_hours = samples.ts.dt.floor("30min").drop_duplicates()
    for start in {*half_hours, *(half_hours - pd.Timedelta("30min"))}:
        window_samples = samples[
            samples.ts.between(start, start + pd.Timedelta("1h"), inclusive="left")
        ]
        frame = plain.interpolate_gaps(
            plain.minute_means(window_samples).reindex(
                pd.date_range(start, periods=60, freq="min")
            )
        )
        expected.append(
            (
                start,
                len(window_samples),
                _score(weights, plain.build_model_input(mission_dir, frame)),
            )
        )
    assert_rows(streams.stream_window_scoring(spark, mission_dir).toArrow(), expected)


def test_quantized_forecasts_differ_but_correlate_with_stored_model(
    spark, mission_dir, mission
):
    metrics = learning.quantized_model_agreement(spark, mission_dir).toPandas()
    assert sorted(metrics.step_no) == list(range(1, 31))
    assert (metrics.n_windows == (len(mission[1]) - 60) // 30 + 1).all()
    assert (
        (metrics.mae > 0)
        & (metrics.mae <= metrics.rmse)
        & (metrics.rmse <= metrics.max_abs_error)
    ).all()
    assert (metrics.correlation > 0.7).all()


def test_bounded_model_agreement(spark, mission_dir, mission):
    (_, rows), weights = mission, plain.layers(mission_dir, "forecaster")
    unbounded, bounded = (
        np.array(
            [
                plain.run_network(weights, rows[start : start + 60], max_activation)
                for start in range(0, len(rows) - 59, 30)
            ]
        )
        for max_activation in (np.inf, 6)
    )
    expected = []
    for step in range(30):
        before, after = (
            forecasts[:, 76 * step : 76 * (step + 1)].ravel()
            for forecasts in (unbounded, bounded)
        )
        abs_errors = np.abs(after - before)
        rmse = np.sqrt(np.square(after - before).mean())
        relative_rmse = rmse / np.sqrt(np.square(before).mean())
        correlation = np.corrcoef(before, after)[0, 1]
        expected.append(
            (
                step + 1,
                len(unbounded),
                rmse**2,
                abs_errors.mean(),
                rmse,
                abs_errors.max(),
                relative_rmse,
                correlation,
            )
        )
    assert_rows(
        learning.bounded_model_agreement(spark, mission_dir).toArrow(), expected
    )


def test_quantization_respects_bit_width_and_converges_at_high_precision(
    spark, given_dir
):
    network = Network.load(Tables(spark, given_dir).layers, FORECASTER)
    quantized_kernels = network.quantized([6.0] * 5).kernels
    for original, quantized, max_level in zip(
        network.kernels, quantized_kernels, [127, 7, 7, 7, 7, 7], strict=True
    ):
        scale = np.abs(original[..., 0]).max() / max_level
        np.testing.assert_allclose(
            quantized[..., 0] / scale, (quantized[..., 0] / scale).round(), atol=1e-4
        )
        assert np.abs(quantized[..., 0] - original[..., 0]).max() <= scale * 0.5001
    images = np.random.default_rng(0).normal(size=(2, 60, 76))
    high_precision = network.quantized(
        [6.0] * 5, input_weight_bits=20, weight_bits=20, activation_bits=20
    )
    np.testing.assert_allclose(
        high_precision.forward(images), network.forward(images), atol=1e-3
    )


def test_load_error_lists_every_invalid_layer(spark, given_dir):
    layers = Tables(spark, given_dir).layers
    name = col("layer_name")
    corrupt_layers = layers.where(name != "classifier/conv2").withColumn(
        "kernel",
        when(name == "classifier/head", F.slice("kernel", 1, 10)).otherwise(
            col("kernel")
        ),
    )
    with pytest.raises(
        ModelError, match=r"conv2 is missing; classifier/head should be \(64, 1\)"
    ):
        Network.load(corrupt_layers, CLASSIFIER)


def test_alarm_isolation_ablates_each_subsystem_of_flagged_windows(spark, given_dir):
    frame = plain.interpolate_gaps(
        plain.minute_means(plain.read_valid_samples(given_dir))
    )
    subsystem_by_channel = {
        row["channel_id"]: row["subsystem"]
        for row in plain.table(given_dir, "channels")
    }
    model_input = plain.build_model_input(given_dir, frame)
    subsystems = np.array(
        [subsystem_by_channel.get(channel) for channel in range(1, 77)]
    )
    weights = plain.layers(given_dir, "classifier")
    expected = []
    for window_id, start in enumerate(range(0, len(frame) - 59, 30)):
        if (
            logit := plain.run_network(
                weights, image := model_input[start : start + 60]
            )[0]
        ) > 0:
            names = sorted(set(subsystems) - {None})
            ablated_logits = {
                name: plain.run_network(weights, image * (subsystems != name))[0]
                for name in names
            }
            suspect = min(names, key=ablated_logits.get)
            expected += [
                (
                    window_id,
                    name,
                    frame.index[start],
                    logit,
                    ablated_logits[name],
                    name == suspect,
                )
                for name in names
            ]
    assert expected
    assert_rows(
        learning.isolate_alarm_subsystems(spark, given_dir).toArrow(),
        expected,
        tolerance=1e-4,
    )
