"""The latest value per channel is computed without sorting the raw samples."""

import math

from telegrid.sources import files
from telegrid.streaming.monitoring import ChannelStatus
from tests.rows import at, make_samples, collect_sorted_tuples


def test_aggregates_samples_before_sorting(spark, folder, plans):
    rows = [
        (1, 5, 9.0, 6),
        (1, 5, 2.0, 7),
        (1, 5, 3.0, 7),
        (1, 4, 8.0, 99),
        (1, 6, math.nan),
        (2, None, 1.0),
    ]
    batch = files.write_table(
        make_samples(spark, [*rows, (None, 1, 4.0)]), f"{folder}/batch"
    )
    (job := ChannelStatus(spark, folder)).process(batch, 0)
    *plan_segments, _ = plans().split("FileScan")
    assert plan_segments
    assert all(
        segment.rfind("HashAggregate") > segment.rfind("Sort")
        for segment in plan_segments
    )
    assert collect_sorted_tuples(job.result()) == [
        (1, 5, 4, at(5), 3.0),
        (2, 1, 0, None, None),
        (None, 1, 1, at(1), 4.0),
    ]
