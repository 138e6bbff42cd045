"""Tests that an incremental cache refresh matches a full rebuild and does not rewrite unaffected parts."""

import math
import random

import pandas as pd
import pytest
from telegrid.jobs.refresh import RefreshableCache
from telegrid.operators.staleness import flag_stale
from telegrid.workspace import create_local_df
from tests import plain
from tests.compare import assert_rows
from tests.rows import at, make_labels, make_samples, collect_sorted_tuples
from tests.stopping import stopped_while_publishing

# Channel 1 has a sample for every minute but one, and channel 2 has a five-hour gap.
INITIAL_SAMPLES = [
    *((1, minute, math.sin(minute)) for minute in range(1_201) if minute != 700),
    *(
        (2, minute, float(minute))
        for minute in range(0, 1_201, 5)
        if not 180 < minute < 480 and minute != 700
    ),
]
LABEL = ("a", 1, 100, 400)
CELLS_SCHEMA = "channel_id int, ts timestamp_ntz, reading double, is_changed boolean, is_new boolean"


def expected_interpolated_frame(rows):
    samples = pd.DataFrame(
        [(channel, at(minute), reading) for channel, minute, reading in rows]
    )
    samples.columns = ["channel_id", "ts", "reading"]
    return plain.interpolate_gaps(
        plain.minute_means(samples.dropna()).reindex(
            columns=sorted(set(samples.channel_id))
        )
    )


def assert_cache_matches(cache, rows):
    frame = expected_interpolated_frame(rows)
    is_anomaly = plain.in_any_label(
        frame.index, [{"start_time": at(LABEL[2]), "end_time": at(LABEL[3])}]
    )
    values = frame.astype(object).where(frame.notna(), None).to_numpy()
    expected = [
        (
            split,
            window_id,
            frame.index[span][0],
            frame.index[span][-1],
            values[span].tolist(),
            int(is_anomaly[span].sum() >= 30),
        )
        for split, window_id, span in plain.windows(len(frame))
    ]
    assert_rows(cache.windows().toArrow(), expected)
    assert cache.manifest()["feature_names"] == [
        f"channel_{channel}" for channel in frame.columns
    ]
    assert sum(shape[0] for shape in cache.manifest()["shapes"].values()) == len(
        expected
    )


@pytest.fixture
def cache(spark, folder):
    RefreshableCache(spark, folder).create(
        make_samples(spark, INITIAL_SAMPLES),
        make_labels(spark, [LABEL]),
        part_windows=2,
    )
    return RefreshableCache(spark, folder)


@pytest.mark.parametrize("seed", range(6))
def test_flag_stale_covers_all_changed_rows_with_bounded_margin(spark, seed):
    rng = random.Random(seed)

    def generate_samples(channel, count):
        return [
            (channel, minute, rng.random())
            for minute in rng.sample(range(0, 9_000, 10), count)
        ]

    old_rows = (
        generate_samples(1, 500) + generate_samples(2, 12) + generate_samples(3, 2)
    )
    new_rows = (
        generate_samples(1 + seed % 3, 1)
        if seed < 4
        else [(3, sorted(old_rows[-2:])[seed % 2][1], 5.0)]
    )
    before = expected_interpolated_frame(old_rows)
    after = expected_interpolated_frame(old_rows + new_rows)
    is_changed = ~((after - before.reindex(after.index)).abs() < 1e-12).all(axis=1)

    existing_keys, changed_keys = (
        {row[:2] for row in rows} for rows in (old_rows, new_rows)
    )
    cells = [
        (key[0], at(key[1]), 0.0, key in changed_keys, key not in existing_keys)
        for key in existing_keys | changed_keys
    ]
    cells = create_local_df(spark, cells, CELLS_SCHEMA)
    is_stale = pd.Series(
        dict(flag_stale(cells.select("ts").distinct(), cells).collect())
    ).sort_index()
    assert is_stale[is_changed].all()
    margin = pd.Timedelta(hours=2)
    assert not is_stale[: is_changed.idxmax() - margin].any()
    assert not is_stale[is_changed[::-1].idxmax() + margin :].any()


def test_correction_rewrites_only_parts_overlapping_adjacent_gaps(spark, cache):
    files_before = set(cache.windows().inputFiles())
    correction = [(2, 180.5, -50.0)]
    cache.refresh(make_samples(spark, correction), "correction")
    assert_cache_matches(cache, INITIAL_SAMPLES + correction)
    assert cache.manifest()["rewritten_parts"] == {"train": [1, 2, 3, 4, 5, 6, 7]}
    assert len(files_before - set(cache.windows().inputFiles())) == 7
    outcomes = collect_sorted_tuples(
        cache.compared_with(1).where("outcome != 'kept'"),
        "split",
        "window_id",
        "outcome",
    )
    assert outcomes == [("train", window_id, "changed") for window_id in range(4, 16)]

    cache.refresh(make_samples(spark, correction), "correction")
    cache.refresh(
        make_samples(spark, [(1, 5, math.nan), (2, None, 1.0)]), "nothing usable"
    )
    assert (cache.latest_revision(), cache.manifest()["rewritten_parts"]) == (3, {})


def test_interrupted_refresh_is_not_visible_and_next_refresh_completes_it(spark, cache):
    shifting_rows = [
        (1, 700, 3.0),
        *((2, minute, 1.0) for minute in range(1_300, 1_400)),
    ]
    later_rows = [(1, 20, 9.0)]
    with stopped_while_publishing("val", after=True):
        cache.refresh(make_samples(spark, shifting_rows), "shifting")
    assert_cache_matches(cache, INITIAL_SAMPLES)
    cache.refresh(make_samples(spark, later_rows), "later")
    cache.refresh(make_samples(spark, shifting_rows), "shifting")
    assert_cache_matches(cache, INITIAL_SAMPLES + shifting_rows + later_rows)
    assert not set(range(1, 10)) & set(cache.manifest()["rewritten_parts"]["train"])

    cache.refresh(make_samples(spark, [(0, None, None)]), "a channel without values")
    assert_cache_matches(
        cache, [*INITIAL_SAMPLES, *shifting_rows, *later_rows, (0, None, None)]
    )


def test_refresh_does_not_reaggregate_cells_or_explode_filled_rows(spark, cache, plans):
    plans()
    cache.refresh(make_samples(spark, [(2, 180.5, -50.0)]), "correction")
    plan_text = plans()
    assert [
        expr
        for expr in ("avg(", "map_zip_with(", "posexplode(", "min(struct(")
        if expr in plan_text
    ] == []
