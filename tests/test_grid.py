"""Tests for resampling, row numbering, splitting, gap filling and windowing on small, hand-checkable inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from telegrid.functions.times import parse_resample_rule
from telegrid.jobs.frames import build_split_frame
from telegrid.operators import fill, windows
from telegrid.operators.align import build_frame
from telegrid.operators.resample import resample, resample_by_rules
from telegrid.operators.samples import CHANNEL_LIMIT_SETTING
from telegrid.operators.scaling import (
    Scaling,
    channel_moments,
    training_coverage,
    with_coverage,
)
from telegrid.operators.timeline import SplitShares, with_single_split, with_splits
from telegrid.operators.windows import WindowShape
from telegrid.plans import datasets
from tests import plain
from tests.compare import assert_rows
from tests.rows import at, make_samples, collect_sorted_tuples


def make_timeline(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS ts", "id AS row_pos", f"{n_rows} AS n_rows"
    )


def test_bins_not_dividing_a_day_are_anchored_at_first_midnight_per_channel(spark):
    day = 1440
    rows = [
        (1, 5, math.nan),
        (1, day + 1, 1.0),
        (1, day + 2, 3.0),
        (2, day + 1, 1.0),
        (2, day + 2, 3.0),
    ]
    samples = make_samples(spark, rows)
    assert collect_sorted_tuples(
        resample(samples, 420), "channel_id", "ts", "reading"
    ) == [
        (1, at(day - 5), 1.0),
        (1, at(day + 2), 3.0),
        (2, at(day), 2.0),
    ]


@pytest.mark.parametrize(
    "rule", ["250ms", "700ms", "W", "MS", "ME", "QS", "QE", "YS", "YE"]
)
def test_sub_second_and_calendar_bins_match_pandas(spark, rule):
    rng = np.random.default_rng(0)
    span = 0.2 if rule.endswith("ms") else 900_000
    minutes = [
        *rng.uniform(-span, span, 300),
        0,
        -1e-7,
        *([] if span < 1 else [4 * 1440, 5 * 1440 - 1, 5 * 1440]),
    ]
    series = pd.Series(rng.normal(size=len(minutes)), list(map(at, minutes)))
    expected = list(series.sort_index().resample(rule).mean().dropna().items())
    samples = make_samples(
        spark, [(1, *sample) for sample in zip(minutes, series, strict=True)]
    )
    assert_rows(
        resample(samples, parse_resample_rule(rule)).select("ts", "reading").toArrow(),
        expected,
    )
    assert_rows(
        build_frame(samples, parse_resample_rule(rule))
        .rows.select("ts", col("readings")[0])
        .toArrow(),
        expected,
    )


def test_calendar_rule_multiples_and_anchors_match_pandas_per_channel(spark):
    rules = [
        "W-MON",
        "2W",
        "3W-THU",
        "3MS",
        "2ME",
        "QS-FEB",
        "2QE-MAY",
        "YE-JUN",
        "2YS-APR",
        "3YE",
    ]
    # The channels begin before 1970, on the first of a month, in a month's last minute, and on a Sunday.
    start_minutes = [-27_000_000, 0, 31 * 1440 - 1, 4 * 1440 + 5]
    offsets = [0, *range(7, 3_000_000, 9_973)]
    rows = [
        (channel, start + offset, float(offset))
        for channel, start in enumerate(start_minutes)
        for offset in offsets
    ]
    frame = pd.DataFrame(
        rows, [at(row[1]) for row in rows], ["channel", "minute", "reading"]
    )
    expected = [
        (rule, channel, label, mean)
        for rule in rules
        for channel, readings in frame.groupby("channel").reading
        for label, mean in readings.resample(rule).mean().dropna().items()
    ]
    assert_rows(
        resample_by_rules(make_samples(spark, rows), rules)
        .drop("n_readings")
        .toArrow(),
        expected,
    )


def test_channel_limit_is_configurable(spark):
    session = spark.newSession()
    session.conf.set(CHANNEL_LIMIT_SETTING, 2)
    with pytest.raises(ValueError, match=CHANNEL_LIMIT_SETTING):
        build_frame(make_samples(session, [(channel, 0, 1.0) for channel in range(3)]))


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(1, (0, 0, 1)), (7, (4, 1, 2)), (90, (62, 14, 14))]
)
def test_split_boundaries_round_down_in_double_precision(spark, n_rows, sizes):
    split_counts = dict(
        with_splits(make_timeline(spark, n_rows)).groupBy("split").count().collect()
    )
    assert (
        tuple(split_counts.get(split, 0) for split in ("train", "val", "test")) == sizes
    )
    assert tuple(SplitShares().sizes(n_rows).values()) == sizes


def test_gaps_are_filled_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(fill, "MIN_BLOCK_ROWS", 1)
    minutes = np.cumsum(np.random.default_rng(0).integers(1, 900, 100))
    observed = {2: {13: 1.0, 14: -2.0, 88: 5.0}, 3: {50: 7.0}}
    rows = [(1, int(minute), 0.0) for minute in minutes] + [(4, None, 1.0)]
    rows += [
        (channel, int(minutes[row]), value)
        for channel, readings in observed.items()
        for row, value in readings.items()
    ]
    frame = build_frame(make_samples(spark, rows))
    for by_time, axis in ((False, np.arange(100)), (True, minutes)):
        filled = np.array(
            [
                row[1]
                for row in collect_sorted_tuples(
                    fill.fill_linear(frame.rows, by_time=by_time), "ts", "readings"
                )
            ]
        )
        for channel, readings in observed.items():
            expected = np.interp(axis, axis[list(readings)], list(readings.values()))
            np.testing.assert_allclose(filled[:, channel - 1].astype(float), expected)
        assert set(filled[:, 3]) == {None}


def test_fill_is_unchanged_by_block_size_limit_and_grouping(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_around = fill._around
    rows = [
        (channel, int(minute), rng.random())
        for channel, count in ((1, 300), (2, 25), (3, 2))
        for minute in rng.choice(400, count, replace=False)
    ]
    frame = build_frame(make_samples(spark, [*rows, (4, None, 1.0)]))
    expected = collect_sorted_tuples(fill.fill_frame(frame).rows, "ts", "readings")

    def around_with_size_check(positions, readings, *args):
        assert readings.size <= 22
        return original_around(positions, readings, *args)

    monkeypatch.setattr(fill, "MAX_BLOCK_CELLS", 22)
    monkeypatch.setattr(fill, "GROUP_BLOCKS", 4)
    monkeypatch.setattr(fill, "_around", around_with_size_check)
    assert (
        collect_sorted_tuples(fill.fill_frame(frame).rows, "ts", "readings") == expected
    )
    assert (
        collect_sorted_tuples(fill.fill_first_rows(frame, 12).rows, "ts", "readings")
        == expected[:15]
    )


def test_timeline_uses_raw_timestamps_without_resample_rule(spark):
    frame = build_frame(
        make_samples(spark, [(1, 0.5, 1.0), (1, 0.5, 3.0), (2, 0.75, 4.0)]), bins=None
    )
    assert collect_sorted_tuples(frame.rows, "row_pos", "ts", "readings") == [
        (0, at(0.5), [2.0, None]),
        (1, at(0.75), [None, 4.0]),
    ]


def test_raw_dataset_has_one_row_per_sample_timestamp(spark, mission_dir):
    samples = pd.DataFrame(plain.table(mission_dir, "telemetry")).replace(
        [np.inf, -np.inf], np.nan
    )
    means = samples.groupby(["ts", "channel_id"]).reading.mean().unstack()
    frame = plain.interpolate_gaps(
        means.reindex(columns=sorted(set(samples.channel_id)))
    )
    times = frame.index
    values = np.where(frame.isna(), None, frame)
    is_anomaly = plain.in_any_label(times, plain.table(mission_dir, "anomaly_labels"))
    expected = [
        (
            *key,
            times[rows][0],
            times[rows][-1],
            values[rows].tolist(),
            int(is_anomaly[rows].sum() >= 30),
        )
        for *key, rows in plain.windows(len(frame))
    ]
    assert_rows(datasets.build_raw_dataset(spark, mission_dir).toArrow(), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    frame = build_frame(
        make_samples(
            session, [(1 + i % 2, 3 * i, 1.0) for i in range(99)] + [(7, None, 1.0)]
        )
    )
    assert frame.rows.rdd.getNumPartitions() > 1
    assert (frame.channel_ids, frame.n_rows) == ((1, 2, 7), 99)
    assert collect_sorted_tuples(frame.rows, "row_pos", "ts") == [
        (i, at(3 * i)) for i in range(99)
    ]


@pytest.mark.parametrize(
    ("n_rows", "rows", "stride"), [(3, 4, 1), (4, 4, 9), (20, 3, 7), (23, 7, 3)]
)
def test_only_complete_windows_are_returned(spark, n_rows, rows, stride):
    shape = WindowShape(rows, stride)
    starts = range(0, n_rows - rows + 1, stride)
    windows_df = windows.aggregate_windows(
        with_single_split(make_timeline(spark, n_rows)), F.count("*"), shape=shape
    )
    assert collect_sorted_tuples(windows_df) == [
        ("all", i, start, start + rows - 1, rows) for i, start in enumerate(starts)
    ]
    assert shape.count(n_rows) == len(starts)


def test_window_labels_break_ties_towards_anomaly_and_lowest_class(spark):
    classes = [5, 2, 2, 5] + [-1, -1, -1, 7] + [-1, -1, -1, -1] + [3, -1, 1, -1]
    rows = with_single_split(make_timeline(spark, 16)).withColumn(
        "class_idx", lit(classes)[col("row_pos")]
    )
    rows = rows.withColumn("is_anomaly", (col("class_idx") >= 0).cast("int"))
    labels = windows.majority_label().alias("binary"), windows.class_label("class")
    windows_df = windows.aggregate_windows(rows, *labels, shape=WindowShape(4, 4))
    assert collect_sorted_tuples(windows_df, "window_id", "binary", "label") == [
        (0, 1, 2),
        (1, 0, 7),
        (2, 0, -1),
        (3, 1, 1),
    ]


def test_batch_sampling_is_uniform_deterministic_and_correctly_sized(spark):
    windows_df = spark.range(20_000).select(
        lit("train").alias("split"), col("id").alias("window_id")
    )
    sampled_ids, repartitioned_ids, other_seed_ids = (
        [
            row[1]
            for row in collect_sorted_tuples(
                windows.sample_training_batches(df, 10, seed=seed)
            )
        ]
        for df, seed in (
            (windows_df, 0),
            (windows_df.repartition(7), 0),
            (windows_df, 1),
        )
    )
    assert len(set(sampled_ids)) == 1280
    assert sampled_ids == repartitioned_ids != other_seed_ids
    assert np.histogram(sampled_ids, 4, (0, 20_000))[0] == pytest.approx(320, rel=0.2)


def test_statistics_count_rows_once_per_window_and_are_stable_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(1).normal(size=50)
    shape = WindowShape(8, 3)
    frame = build_split_frame(
        make_samples(spark, [(1, minute, value) for minute, value in enumerate(values)])
    ).materialize()
    subset_df = windows.aggregate_windows(frame.rows, shape=shape).where(
        "split = 'train' AND window_id IN (0, 1, 7)"
    )
    for stats, starts in (
        (channel_moments(frame, training_coverage(shape)), range(0, 28, 3)),
        (
            channel_moments(with_coverage(frame, subset_df, shape), col("coverage")),
            (0, 3, 21),
        ),
    ):
        scaling = Scaling.collect(stats, (1,))
        window_values = np.array([values[start : start + 8] for start in starts])
        assert scaling.means[0] == pytest.approx(window_values.mean(), abs=1e-5)
        assert scaling.stds[0] == pytest.approx(window_values.std(), abs=1e-5)
