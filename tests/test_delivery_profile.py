"""The stored profile stays within its rank error bound however deliveries are batched, replayed or interrupted."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from telegrid.jobs.delivery_profile import QUANTILES, DeliveryProfile
from telegrid.sources.tables import SCHEMAS
from telegrid.workspace import create_local_df
from tests.awkward import build_zip
from tests.rows import at, collect_sorted_tuples
from tests.stopping import stopped_while_publishing

RANK_ERROR = 0.005


def assert_within_rank_error(estimates, values):
    sorted_values = np.sort(values)
    count = len(values)
    assert (estimates is None) == (count == 0)
    for quantile, estimate in zip(QUANTILES, estimates or [], strict=False):
        ranks = (
            math.floor((quantile - RANK_ERROR) * count),
            math.ceil((quantile + RANK_ERROR) * count) + 1,
        )
        low, high = sorted_values[np.clip(ranks, 1, count) - 1]
        assert low <= estimate <= high


def assert_profile_matches(profile, samples):
    """Check the profile against exact statistics of samples (``delivery_id``, ``channel_id``, ``ts``, ``reading``)."""
    actual = {row.channel_id: row for row in profile.collect()}
    assert actual.keys() == set(samples.channel_id)
    for channel_id, group in samples.sort_values("ts").groupby("channel_id"):
        spans = group.groupby("delivery_id").ts.agg(["min", "max"]).sort_values("min")
        span_gaps = (spans["min"] - spans["max"].cummax().shift()) / pd.Timedelta(
            seconds=1
        )
        gaps = [
            *group.groupby("delivery_id").ts.diff().dropna() / pd.Timedelta(seconds=1),
            *span_gaps[span_gaps > 0],
        ]
        assert actual[channel_id][1:6] == (
            len(spans),
            len(group),
            group.ts.min(),
            group.ts.max(),
            len(gaps),
        )
        assert_within_rank_error(actual[channel_id].gap_quantiles, np.round(gaps, 6))
        assert_within_rank_error(
            actual[channel_id].reading_quantiles, group.reading.dropna()
        )


def test_out_of_order_updates_are_idempotent_and_skip_processed_archives(spark, folder):
    rng = np.random.default_rng(5)
    frames = []
    rows = defaultdict(list)
    # The third delivery falls in the gap between the first two, and the fourth overlaps the second.
    specs = [(1, 7, 0, 60_000), (2, 7, 9e4, 9), (3, 7, 4e4, 30_000), (4, 7, 9e4, 5)]
    for delivery_id, channel_id, minute, count in [
        *specs,
        (1, 8, 0, 1),
        (2, 8, 10, 1),
        (3, 8, 4, 1),
        (4, 9, 0, 1),
    ]:
        times = at(minute) + pd.to_timedelta(
            rng.integers(0, 900 * delivery_id, count).cumsum(), "ms"
        )
        readings = rng.lognormal(delivery_id, 1, count) if channel_id < 9 else np.nan
        frame = pd.DataFrame({"time": times, "reading": readings}).sample(
            frac=1, random_state=0
        )
        rows[delivery_id].append(
            (
                delivery_id,
                f"channel_{channel_id}.zip",
                build_zip(member=frame.to_parquet()),
            )
        )
        frames.append(
            frame.rename(columns={"time": "ts"}).assign(
                delivery_id=delivery_id, channel_id=channel_id
            )
        )
    rows[2].append((2, "channel_5.zip", b"deliberately not a zip"))

    def make_archives(*delivery_ids):
        return create_local_df(
            spark,
            [row for key in delivery_ids for row in rows[key]],
            SCHEMAS["channel_archives"],
        )

    DeliveryProfile(spark, folder).update(make_archives(2, 1))
    with stopped_while_publishing("ledger"):
        DeliveryProfile(spark, folder).update(make_archives(3, 4))
    profile = DeliveryProfile(spark, folder)
    profile.update(
        make_archives(4).union(
            make_archives(1, 2).withColumn("payload", lit(b"spoilt since"))
        )
    )
    profile.update(make_archives(3, 4))
    profile.update(make_archives(3))
    assert_profile_matches(profile.read(), pd.concat(frames, ignore_index=True))
    assert collect_sorted_tuples(profile.rejected()) == [(2, 5, "unreadable")]
