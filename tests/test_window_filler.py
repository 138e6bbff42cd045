"""WindowFiller fills gaps and builds windows without shuffling them; results must match windowing the filled frame."""

import random

import pytest
from pyspark.sql import functions as F
from telegrid.operators import fill
from telegrid.operators.align import build_frame
from telegrid.operators.timeline import with_splits
from telegrid.operators.windows import WindowShape, aggregate_windows, stacked_readings
from telegrid.workspace import materialize
from tests.rows import make_samples, collect_sorted_tuples


@pytest.mark.parametrize(
    "shape", [WindowShape(1, 1), WindowShape(6, 3), WindowShape(40, 17)]
)
def test_handles_gaps_and_windows_spanning_multiple_blocks(spark, monkeypatch, shape):
    monkeypatch.setattr(fill, "MIN_BLOCK_ROWS", 1)
    rng = random.Random(0)
    sample_counts = {3: 170, 5: 40, 8: 4, 13: 1}
    rows = [
        (channel_id, minute, rng.random())
        for channel_id in sample_counts
        for minute in rng.sample(range(400), sample_counts[channel_id])
    ]
    frame = build_frame(make_samples(spark, [*rows, (7, 0.5, None)]), None)
    expected_df = aggregate_windows(
        with_splits(fill.fill_frame(frame).rows), stacked_readings(), shape=shape
    )
    window_index_df = materialize(
        aggregate_windows(
            with_splits(frame.rows), F.min("row_pos").alias("start"), shape=shape
        )
    )
    assert (
        collect_sorted_tuples(
            fill.WindowFiller(frame, shape.rows, shape.stride).apply(window_index_df)
        )
        == collect_sorted_tuples(expected_df)
        != []
    )
