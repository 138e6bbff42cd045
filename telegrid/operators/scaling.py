"""Per-channel statistics and z-score scaling of readings."""

from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    explode,
    get,
    sequence,
    size,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    var_pop,
    when,
)

from telegrid.errors import MissingDataError
from telegrid.functions.arrays import array_literal
from telegrid.functions.values import (
    MIN_SPREAD,
    MIN_STD,
    clip_lower,
    finite_or_null,
    z_score,
)
from telegrid.operators.align import Frame, to_long_format
from telegrid.operators.windows import WindowShape, window_ids
from telegrid.workspace import create_local_df

STATS_SCHEMA = "channel_id bigint, mean double, std double"


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each channel in a frame; None where unknown."""

    channel_ids: tuple[int, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    @classmethod
    def collect(cls, stats: DataFrame, channel_ids: tuple[int, ...]) -> "Scaling":
        """Collect the statistics for ``channel_ids`` from a table of ``channel_id``, ``mean`` and ``std``."""
        selected_stats = stats.filter(
            array_contains(array_literal(channel_ids, "bigint"), col("channel_id"))
        )
        rows = selected_stats.select(
            "channel_id", finite_or_null(col("mean")), finite_or_null(col("std"))
        ).collect()
        means = {row[0]: row[1] for row in rows}
        stds = {row[0]: row[2] for row in rows}
        return cls(
            channel_ids,
            tuple(map(means.get, channel_ids)),
            tuple(map(stds.get, channel_ids)),
        )

    @classmethod
    def from_data_sheets(
        cls, channels: DataFrame, channel_ids: tuple[int, ...]
    ) -> "Scaling":
        """Build a scaling that uses each sensor's ``nominal`` as the mean and ``spread`` as the standard deviation."""
        return cls.collect(
            channels.withColumnsRenamed({"nominal": "mean", "spread": "std"}),
            channel_ids,
        )

    def known_only(self) -> "Scaling":
        """Return a copy without the channels that have no statistics."""
        has_stats = [mean is not None for mean in self.means]
        return Scaling(
            *(
                tuple(compress(values, has_stats))
                for values in (self.channel_ids, self.means, self.stds)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per channel."""
        return create_local_df(
            spark,
            zip(self.channel_ids, self.means, self.stds, strict=True),
            STATS_SCHEMA,
        )

    def scale(self, reading: Column, channel_no: Column) -> Column:
        """Return the z-score of ``reading`` for the channel at index ``channel_no``."""
        divisors = array_literal(
            (None if std is None else max(std, MIN_SPREAD) for std in self.stds),
            "double",
        )
        return (reading - get(array_literal(self.means, "double"), channel_no)) / get(
            divisors, channel_no
        )

    def apply(self, readings: Column) -> Column:
        """Return the z-scores for one row's array of readings."""
        return transform(
            readings, lambda reading, channel_no: self.scale(reading, channel_no)
        )

    def apply_to_matrix(self, readings: np.ndarray) -> np.ndarray:
        """Return the z-scores of a ``[row][channel]`` matrix with NaN for null. Equivalent to ``apply`` inside a task."""
        means, stds = (
            np.array(values, np.float64) for values in (self.means, self.stds)
        )
        return (readings - means) / np.maximum(stds, MIN_SPREAD)


def scale_frame(frame: Frame, scaling: Scaling) -> Frame:
    """Replace the frame's readings with z-scores. Scaling rows is cheaper than scaling overlapping windows."""
    return replace(
        frame, rows=frame.rows.withColumn("readings", scaling.apply(col("readings")))
    )


def channel_moments(frame: Frame, weight: Column) -> DataFrame:
    """Compute each channel's ``mean`` and population ``std``, using ``weight`` as an integer frequency weight.

    Rows are aggregated by weight first and the partial results are pooled. Avoiding a raw sum of squares
    preserves precision when the standard deviation is small relative to the mean.
    """
    partial_stats = (
        to_long_format(
            frame.rows.select("readings", weight.alias("weight")).filter(
                col("weight") > 0
            )
        )
        .groupBy("channel_no", "weight")
        .agg(
            count("reading").alias("n"),
            avg("reading").alias("level"),
            var_pop("reading").alias("variance"),
        )
    )
    weighted_n = col("n") * col("weight")
    channel_window = Window.partitionBy("channel_no")
    pooled_mean = try_divide(
        F.sum(weighted_n * col("level")).over(channel_window),
        F.sum(weighted_n).over(channel_window),
    )
    variance = try_divide(
        F.sum(weighted_n * (col("variance") + (col("level") - col("mean")) ** 2)),
        F.sum(weighted_n),
    )
    return (
        partial_stats.withColumn("mean", pooled_mean)
        .groupBy("channel_no", "mean")
        .agg(clip_lower(sqrt(variance), MIN_STD).alias("std"))
        .select(frame.channel_id(), "mean", "std")
    )


def fit_scaling(frame: Frame, weight: Column) -> Scaling:
    """Fit a scaling on the rows with positive ``weight``."""
    scaling = Scaling.collect(channel_moments(frame, weight), frame.channel_ids)
    if all(mean is None for mean in scaling.means):
        raise MissingDataError(
            "There is no training window to take statistics from: the timeline is too short."
        )
    return scaling


def training_coverage(shape: WindowShape = WindowShape()) -> Column:
    """Count the training windows containing a row. As a weight, this gives window statistics without building windows."""
    return when(
        col("split") == "train", size(window_ids(shape.rows, shape.stride))
    ).otherwise(0)


def with_coverage(
    frame: Frame, windows: DataFrame, shape: WindowShape = WindowShape()
) -> Frame:
    """Keep the rows covered by ``windows`` and add ``coverage``, the number of windows containing each row."""
    start = col("window_id") * shape.stride
    covered_positions = windows.select(
        "split", explode(sequence(start, start + shape.rows - 1)).alias("split_pos")
    )
    coverage = covered_positions.groupBy("split", "split_pos").agg(
        count("*").alias("coverage")
    )
    return replace(frame, rows=frame.rows.join(coverage, ["split", "split_pos"]))


def split_drift(frame: Frame, shape: WindowShape = WindowShape()) -> DataFrame:
    """Return the z-score mean and std per split and channel, using training statistics; 0 and 1 indicate no drift."""
    split_stats = (
        to_long_format(frame.rows)
        .groupBy("split", "channel_no")
        .agg(avg("reading").alias("level"), stddev_pop("reading").alias("deviation"))
        .withColumn("channel_id", frame.channel_id())
    )
    return split_stats.join(
        channel_moments(frame, training_coverage(shape)), "channel_id", "left"
    ).select(
        "split",
        "channel_id",
        z_score(col("level"), col("mean"), col("std")).alias("z_mean"),
        (col("deviation") / col("std")).alias("z_std"),
    )
