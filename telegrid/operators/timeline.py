"""The shared timeline: every timestamp at which any channel has a value, numbered and split by row position."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from telegrid.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    Bins,
    tumbling_window_start,
)
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.samples import is_usable
from telegrid.workspace import materialize

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitShares:
    """The fractions of the timeline used for training and validation. The remainder is the test split."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.val) < 0 or self.train + self.val > 1:
            raise ValueError(
                f"Split shares must not be negative or add up to more than 1: {self}"
            )

    def sizes(self, n_rows: int) -> dict[str, int]:
        """Return the row count of each split for a timeline of ``n_rows``."""
        train_end = int(n_rows * self.train)
        val_end = int(n_rows * (self.train + self.val))
        return dict(
            zip(SPLITS, (train_end, val_end - train_end, n_rows - val_end), strict=True)
        )


def tick_micros(bins: Bins | None) -> int:
    """Return the resolution in microseconds that all timestamps are multiples of after resampling to ``bins``."""
    if bins is None:
        return 1
    return (
        DAY * MICROS_PER_SECOND
        if isinstance(bins, str)
        else math.gcd(int(bins * MICROS_PER_SECOND), DAY * MICROS_PER_SECOND)
    )


def occupied_bins(samples: DataFrame, bin_seconds: int = MINUTE) -> DataFrame:
    """Return the ``ts`` of every clock-aligned bin in which any channel has a finite reading."""
    return (
        samples.filter(is_usable())
        .select(tumbling_window_start("ts", bin_seconds).alias("ts"))
        .distinct()
    )


def number_timeline(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the zero-based ``row_pos`` and timeline length ``n_rows`` per key. ``ts`` must be unique within a key.

    Bins must be at least a second wide, so that one day of a timeline always fits in one task.
    """
    count_aggs = {"sums": {"row_pos": lit(1)}, "totals": {"n_rows": lit(1)}}
    return with_running_aggregates(
        materialize(df),
        keys,
        ["ts"],
        tumbling_window_start("ts", DAY),
        bounded=True,
        **count_aggs,
    )


def with_splits(timeline: DataFrame, ratios: SplitShares = SplitShares()) -> DataFrame:
    """Split a numbered timeline chronologically, adding ``split``, ``split_pos`` and ``split_size``."""
    position = col("row_pos")
    n_rows = col("n_rows")
    train_end = floor(n_rows * float(ratios.train))
    val_end = floor(n_rows * float(ratios.train + ratios.val))

    def choose_by_split(
        train: Column | str | int, val: Column | str, test: Column | str
    ) -> Column:
        return (
            when(position < train_end, train)
            .when(position < val_end, val)
            .otherwise(test)
        )

    return timeline.withColumns(
        {
            "split": choose_by_split(*SPLITS),
            "split_pos": position - choose_by_split(0, train_end, val_end),
            "split_size": choose_by_split(
                train_end, val_end - train_end, n_rows - val_end
            ),
        }
    )


def with_single_split(timeline: DataFrame) -> DataFrame:
    """Assign every row of a numbered timeline to the single split ``all``, as used for batch inference."""
    return timeline.withColumns(
        {"split": lit("all"), "split_pos": col("row_pos"), "split_size": col("n_rows")}
    )


def split_timeline(
    samples: DataFrame, bin_seconds: int = MINUTE, ratios: SplitShares = SplitShares()
) -> DataFrame:
    """Build and checkpoint the numbered, split timeline of clock-aligned bins, for callers that need no readings."""
    return materialize(
        with_splits(number_timeline(occupied_bins(samples, bin_seconds)), ratios)
    )
