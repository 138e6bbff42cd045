"""Sigma clipping for statistics that are robust to spikes and anomalies.

Clipping iterates until no readings are dropped, often dozens of times, so one scan per iteration would dominate
the runtime. The retained values always form a contiguous range, so each scan instead builds a histogram of that
range, with finer bins (cells) towards its ends. Clipping then runs on the histogram, with exact results, and the
channel is rescanned only when a threshold splits the values within a bin.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from telegrid.functions.values import MIN_STD, is_finite
from telegrid.workspace import broadcast_if_small, materialize

# Histogram bins per factor of e in distance from the nearest bound. The distance is clamped to these fractions
# of the retained range, which gives at most 120,000 bins per channel.
CELLS_PER_E_FOLD = 4_096
_NEAREST_SHARE, _FARTHEST_SHARE = 2e-7, 0.4

_STATE_SCHEMA = (
    "channel_id bigint, low double, high double, settled boolean,"
    " n_rounds int, n_kept bigint, n_dropped bigint, mean double, std double"
)


def sigma_clip(samples_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute per-channel ``mean`` and ``std``, iteratively dropping readings beyond ``sigmas`` standard deviations."""
    readings_df = samples_df.where(is_finite(col("reading"))).select(
        "channel_id", "reading"
    )

    def clip(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("channel_id").applyInPandas(
                lambda pdf: _clip_channel(pdf, sigmas), _STATE_SCHEMA
            )
        )

    initial_state = {
        "low": col("least"),
        "high": col("greatest"),
        "n_rounds": lit(0),
        "n_all": col("n"),
    }
    state_df = clip(
        readings_df.groupBy("channel_id").agg(*_moments()).withColumns(initial_state)
    )
    converged_df = state_df.where("settled")
    while not state_df.where("NOT settled").isEmpty():
        n_all = (col("n_kept") + col("n_dropped")).alias("n_all")
        bounds_df = broadcast_if_small(
            state_df.where("NOT settled").select(
                "channel_id", "low", "high", "n_rounds", n_all
            )
        )
        inliers_df = readings_df.join(bounds_df, "channel_id").where(
            col("reading").between(col("low"), col("high"))
        )
        state_df = clip(
            inliers_df.groupBy("channel_id", _cell().alias("cell"))
            .agg(*_moments())
            .join(bounds_df, "channel_id")
        )
        converged_df = converged_df.unionByName(state_df.where("settled"))
    return converged_df.select(
        "channel_id", "n_rounds", "n_kept", "n_dropped", "mean", "std"
    )


def _moments() -> list[Column]:
    return [
        count("*").alias("n"),
        avg("reading").alias("level"),
        var_pop("reading").alias("variance"),
        F.min("reading").alias("least"),
        F.max("reading").alias("greatest"),
    ]


def _cell() -> Column:
    fraction = try_divide(col("reading") - col("low"), col("high") - col("low"))
    distance = greatest(
        least(fraction, 1 - fraction, lit(_FARTHEST_SHARE)), lit(_NEAREST_SHARE)
    )
    return floor(log(distance) * CELLS_PER_E_FOLD) * when(fraction < 0.5, 1).otherwise(
        -1
    )


def _clip_channel(histogram: pd.DataFrame, sigmas: float) -> pd.DataFrame:
    """Clip one channel's histogram until it converges or a threshold would split a bin."""
    channel_id, low, high, n_rounds, n_all = (
        histogram[name].iloc[0]
        for name in ("channel_id", "low", "high", "n_rounds", "n_all")
    )
    bins = histogram.sort_values("least")[
        ["n", "level", "variance", "least", "greatest"]
    ].to_numpy(np.float64)
    while True:
        counts, bin_means, bin_variances, bin_mins, bin_maxes = bins.T
        mean = np.average(bin_means, weights=counts)
        std = max(
            math.sqrt(
                np.average(bin_variances + (bin_means - mean) ** 2, weights=counts)
            ),
            MIN_STD,
        )
        low = max(bin_mins[0], mean - sigmas * std)
        high = min(bin_maxes[-1], mean + sigmas * std)
        inside = (bin_mins >= low) & (bin_maxes <= high)
        outside = (bin_maxes < low) | (bin_mins > high)
        n_rounds += not inside.all()
        if inside.all() or not (inside | outside).all():
            n_kept = int(counts.sum())
            return pd.DataFrame(
                [
                    (
                        channel_id,
                        low,
                        high,
                        inside.all(),
                        n_rounds,
                        n_kept,
                        n_all - n_kept,
                        mean,
                        std,
                    )
                ]
            )
        bins = bins[inside]
