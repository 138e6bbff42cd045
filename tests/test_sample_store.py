"""Tests that a merge shuffles its samples once, unless a single timestamp has too many samples for one task."""

import pytest

from telegrid.jobs import updates
from telegrid.workspace import materialize, create_local_df
from tests.rows import at, make_samples, collect_sorted_tuples

DELIVERED_SCHEMA = "delivery_id bigint, channel_id bigint, record_no bigint, ts timestamp_ntz, reading double"


@pytest.mark.parametrize(("repeats", "shuffles"), [(3, 1), (900, 2)])
def test_deduplication_and_write_share_one_shuffle_unless_skewed(
    spark, folder, plans, monkeypatch, repeats, shuffles
):
    def count_write_shuffles():
        return plans().rpartition("== Physical Plan ==")[2].count("Exchange")

    monkeypatch.setattr(updates, "SAMPLES_PER_TASK", 1_000, raising=False)
    rows = [*((1, 0, -float(i), i) for i in range(repeats)), (1, 1, 3.0), (2, 0, 4.0)]
    (store := updates.SampleStore(spark, folder)).create(
        materialize(make_samples(spark, rows).repartition(2))
    )
    assert count_write_shuffles() == shuffles
    store.apply(
        create_local_df(spark, [(8, 1, 1, at(1), 2.0)], DELIVERED_SCHEMA), "delivery"
    )
    assert count_write_shuffles() == 1
    assert collect_sorted_tuples(store.read()) == [
        (1, at(0), 1.0 - repeats, None),
        (1, at(1), 2.0, 8),
        (2, at(0), 4.0, None),
    ]
