"""Tests that range joins shuffle points only once when the intervals are too numerous to broadcast."""

import random
import re

import pytest

from telegrid import workspace
from telegrid.operators.intervals import join_points
from telegrid.operators.resample import as_totals, preaggregate_by_second
from tests.rows import at, make_samples, collect_sorted_tuples


@pytest.mark.parametrize("origin", [0, -26_298_000])
def test_range_join_handles_any_interval_length_without_exploding_points(
    spark, monkeypatch, plans, origin
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1)
    rng = random.Random(0)
    points = [
        (rng.choice([1, 2]), origin + rng.randrange(3_000), 0.0) for _ in range(200)
    ]
    intervals = [
        (
            interval_id,
            channel,
            at(minute - length * (interval_id % 3)),
            at(minute + length),
        )
        for interval_id, ((channel, minute, _), length) in enumerate(
            zip(points, [-1, 0, 7, 80, 700, 1e6] * 5, strict=False)
        )
    ]
    schema = (
        "no int, channel_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"
    )
    joined_df = join_points(
        make_samples(spark, points),
        workspace.create_local_df(spark, intervals, schema),
        ["channel_id"],
    )
    assert collect_sorted_tuples(joined_df, "no", "ts", "reading") == sorted(
        (interval_id, at(minute), reading)
        for interval_id, interval_channel, start, end in intervals
        for channel, minute, reading in points
        if channel == interval_channel and start <= at(minute) <= end
    )
    assert not re.search("Generate.*reading", plans())


def test_preaggregation_shuffles_only_densely_sampled_seconds(spark, plans):
    dense_df = preaggregate_by_second(
        as_totals(make_samples(spark, [(1, i / 1_200, 1.0) for i in range(20)]))
    )
    assert collect_sorted_tuples(dense_df, "ts", "total", "n_readings") == [
        (at(0), 1.0, 1),
        (at(1 / 1_200), 19.0, 19),
    ]
    sparse_df = preaggregate_by_second(
        as_totals(make_samples(spark, [(1, i, 1.0) for i in range(20)]))
    )
    plans()
    assert collect_sorted_tuples(sparse_df, "ts", "total", "n_readings") == [
        (at(i), 1.0, 1) for i in range(20)
    ]
    assert "Aggregate" not in plans()
