"""Sampled, approximate and iterative queries match the exact results within their stated error bounds."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, sin

from telegrid.functions.times import duration, time_literal
from telegrid.plans import (
    checkpoints,
    checkpoints_sql,
    datasets,
    datasets_sql,
    profiles,
    profiles_sql,
)
from tests import plain
from tests.compare import assert_rows, run_sql
from tests.rows import at, make_labels


def test_approx_auroc(spark, mission_dir):
    exact = run_sql(mission_dir, checkpoints_sql.CHECKPOINT_AUROC).to_pylist()
    expected = [
        (r["run_id"], r["epoch_no"], r["n_positive"] + r["n_negative"], r["auroc"])
        for r in exact
    ]
    assert_rows(
        checkpoints.approx_auroc(spark, mission_dir).toArrow(),
        expected,
        tolerance=0.005,
    )


def test_approx_interval_quantiles(spark, mission_dir):
    exact = run_sql(mission_dir, profiles_sql.SAMPLE_INTERVALS).to_pandas()
    gaps = exact.groupby("channel_id").gap_seconds.apply(sorted)
    estimates = profiles.approx_interval_quantiles(spark, mission_dir).collect()
    assert {row.channel_id: row.n_gaps for row in estimates} == gaps.map(len).to_dict()
    for row in estimates:
        for quantile, estimate in ((0.5, row.median_seconds), (0.99, row.q99_seconds)):
            min_rank = max(math.floor((quantile - 0.002) * row.n_gaps), 1)
            max_rank = min(math.ceil((quantile + 0.002) * row.n_gaps) + 1, row.n_gaps)
            assert (
                gaps[row.channel_id][min_rank - 1]
                <= estimate
                <= gaps[row.channel_id][max_rank - 1]
            )


def test_approx_timeline_size(spark, mission_dir):
    samples = plain.read_valid_samples(mission_dir)
    estimates = profiles.approx_timeline_size(spark, mission_dir).collect()
    assert [row.bin_seconds for row in estimates] == [10, 60, 300]
    for row in estimates:
        bins = samples.ts.dt.floor(f"{row.bin_seconds}s")
        assert row.n_readings == len(samples)
        assert row.est_timeline_rows == pytest.approx(bins.nunique(), rel=0.05)
        assert row.est_observed_cells == pytest.approx(
            samples.groupby([bins, "channel_id"]).ngroups, rel=0.05
        )


def test_sigma_clipped_stats(spark, mission_dir):
    samples = pd.read_parquet(Path(mission_dir, "telemetry.parquet"))
    readings_by_channel = (
        samples[np.isfinite(samples.reading)].groupby("channel_id").reading
    )
    expected = [
        (channel, *plain.sigma_clip(readings.to_numpy()))
        for channel, readings in readings_by_channel
    ]
    assert_rows(profiles.sigma_clipped_stats(spark, mission_dir).toArrow(), expected)


def test_sampled_norm_stats_are_exact_when_sample_size_exceeds_split(
    spark, mission_dir
):
    n_windows = (
        run_sql(mission_dir, datasets_sql.WINDOW_BINARY_LABELS)["split"]
        .to_pylist()
        .count("train")
    )
    exact = run_sql(mission_dir, datasets_sql.NORM_STATS).drop_null().to_pylist()
    expected = [
        (row["channel_id"], n_windows, row["mean"], row["std"]) for row in exact
    ]
    assert_rows(datasets.sampled_norm_stats(spark, mission_dir).toArrow(), expected)


def test_sampled_class_weights_are_exact_when_sample_size_exceeds_split(
    spark, mission_dir
):
    train = next(
        row
        for row in run_sql(mission_dir, datasets_sql.CLASS_WEIGHTS).to_pylist()
        if row["split"] == "train"
    )
    n_sampled = train["n_normal"] + train["n_anomalous"]
    expected = [
        (0, n_sampled, train["n_normal"], train["weight_normal"]),
        (1, n_sampled, train["n_anomalous"], train["weight_anomalous"]),
    ]
    assert_rows(datasets.sampled_class_weights(spark, mission_dir).toArrow(), expected)


def test_subsample_estimates_are_within_tolerance(spark, folder):
    n_minutes, minute = 1_200_000, col("id")
    spark.range(n_minutes).select(
        lit(1).cast("bigint").alias("channel_id"),
        (time_literal(at(0)) + duration(60) * minute).alias("ts"),
        (sin(minute / 500) + minute / n_minutes).alias("reading"),
    ).write.parquet(f"{folder}/telemetry.parquet")
    make_labels(spark, [("early", 1, 0, 0.14 * n_minutes)]).write.parquet(
        f"{folder}/anomaly_labels.parquet"
    )
    train_minutes = np.arange(0.7 * n_minutes)
    values = np.sin(train_minutes / 500) + train_minutes / n_minutes

    stats = datasets.sampled_norm_stats(spark, folder).first()
    assert stats.n_windows == 10_240
    assert stats.mean == pytest.approx(values.mean(), abs=0.05 * values.std())
    assert stats.std == pytest.approx(values.std(), rel=0.1)
    anomalous = datasets.sampled_class_weights(spark, folder).where("label = 1").first()
    assert anomalous.n_drawn == 25_600
    assert anomalous.n_windows / anomalous.n_drawn == pytest.approx(0.2, abs=0.015)


def test_shuffled_batches(spark, large_dir):
    def collect_batches():
        return (
            datasets.shuffled_batches(spark, large_dir)
            .toPandas()
            .set_index(["split", "window_id"])
            .sort_index()
        )

    batches = collect_batches()
    windows = (
        run_sql(large_dir, datasets_sql.WINDOW_BINARY_LABELS)
        .to_pandas()
        .set_index(["split", "window_id"])
    )
    assert batches.first_minute.to_dict() == windows.first_minute.to_dict()
    assert (batches.batch_id == batches.order_no // 128).all()
    train_order = batches.order_no["train"]
    assert sorted(train_order) == list(train_order.index)
    assert abs(np.corrcoef(train_order, train_order.index)[0, 1]) < 0.2
    assert all(
        (batches.order_no[split] == batches.order_no[split].index).all()
        for split in ("val", "test")
    )
    assert batches.equals(collect_batches())
