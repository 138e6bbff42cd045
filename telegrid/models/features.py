"""Summary features of z-scored windows for linear and tree models.

A raw window has thousands of values and an anomaly may shift any of them in either direction, which a linear
model cannot learn from a few hundred examples. The summary contains each channel's mean and mean absolute z-score,
plus quantiles that capture anomalies in any channel. Each feature is near 0 for a normal window.
"""

import numpy as np
from pyspark.sql import Column

from telegrid.models.tasks import map_tensors

# Clip z-scores to this many standard deviations to limit the influence of a single spike.
_SPIKE_LIMIT = 8.0
_NORMAL_MEAN_ABS_DEVIATION = np.sqrt(2 / np.pi)
_ROW_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)
_CHANNEL_QUANTILES = (0.9, 0.92, 0.94, 0.96, 0.98, 1.0)
_BASELINE_TOP_LEVEL = 1.5


def summary_width(n_channels: int) -> int:
    """Return the number of features produced by ``window_summary``."""
    return 2 * n_channels + len(_ROW_QUANTILES) + len(_CHANNEL_QUANTILES)


def window_summary(windows: Column) -> Column:
    """Compute the summary features of each ``[row][channel]`` window."""

    def summarise(z_scores: np.ndarray) -> np.ndarray:
        z_scores = z_scores.clip(-_SPIKE_LIMIT, _SPIKE_LIMIT)
        channel_means = z_scores.mean(axis=1)
        excess_deviations = np.abs(z_scores).mean(axis=1) - _NORMAL_MEAN_ABS_DEVIATION
        row_rms_quantiles = (
            np.quantile(
                np.sqrt(np.square(z_scores).mean(axis=2)), _ROW_QUANTILES, axis=1
            ).T
            - 1
        )
        abs_mean_quantiles = (
            np.quantile(np.abs(channel_means), _CHANNEL_QUANTILES, axis=1).T
            - _BASELINE_TOP_LEVEL
        )
        return np.hstack(
            [channel_means, excess_deviations, row_rms_quantiles, abs_mean_quantiles]
        )

    return map_tensors(summarise, windows, "array<double>")
