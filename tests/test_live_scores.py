"""Tests that event-time windows are built from a single copy of their minute means, regardless of start time."""

import pytest

from telegrid.sources.tables import Tables
from telegrid.streaming.scoring import WindowScores
from tests.rows import at, make_samples, collect_sorted_tuples


def test_window_scores_are_time_invariant_and_avoid_collect_list(
    spark, given_dir, folder, plans
):
    tables = Tables(spark, given_dir)
    hour_starts = [-1_440 * 20_000, 0, 180, 720]
    pattern = [(1, -20, 0.5), (1, 29, 0.7), (2, 0, 0.1), (2, 0, 0.2), (2**40, -1, 9.0)]
    rows = [
        (channel, hour_start + minute, reading)
        for hour_start in hour_starts
        for channel, minute, reading in pattern
    ]
    (job := WindowScores(tables.channels, tables.layers, folder)).process(
        make_samples(spark, rows), 0
    )
    assert "collect_list" not in plans()
    starts, counts, scores = zip(*collect_sorted_tuples(job.result()), strict=True)
    assert list(starts) == [
        at(hour_start + offset)
        for hour_start in hour_starts
        for offset in (-60, -30, 0)
    ]
    assert counts == (2, 5, 3) * 4
    assert scores == pytest.approx(scores[:3] * 4)
