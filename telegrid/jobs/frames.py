"""The gap-filled frame of a whole mission, and outputs derived directly from it without a window cache."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from telegrid.functions.channels import feature_name
from telegrid.functions.times import MINUTE, Bins
from telegrid.operators.align import Frame, build_frame, to_wide_format
from telegrid.operators.fill import fill_around, fill_frame, fill_first_rows
from telegrid.operators.labels import mark_anomalies
from telegrid.operators.scaling import (
    Scaling,
    channel_moments,
    fit_scaling,
    scale_frame,
    training_coverage,
    with_coverage,
)
from telegrid.operators.timeline import SplitShares, with_splits
from telegrid.operators.windows import (
    WindowShape,
    aggregate_windows,
    sample_training_batches,
    majority_label,
    stacked_readings,
)
from telegrid.sources import files
from telegrid.workspace import materialize


def build_split_frame(
    samples: DataFrame,
    labels: DataFrame | None = None,
    bins: Bins | None = MINUTE,
    ratios: SplitShares = SplitShares(),
) -> Frame:
    """Build the gap-filled frame of all channels, assign rows to splits and, if labels are given, add ``is_anomaly``."""
    frame = build_frame(samples, bins)
    rows = with_splits(fill_frame(frame).rows, ratios)
    if labels is not None:
        rows = rows.join(mark_anomalies(frame.times(), labels, bins), "ts")
    return replace(frame, rows=rows)


def fit_training_scaling(
    frame: Frame,
    shape: WindowShape = WindowShape(),
    ratios: SplitShares = SplitShares(),
) -> Scaling:
    """Fit scaling statistics on an unfilled frame's training windows, without gap-filling the later splits."""
    train_frame = fill_first_rows(frame, ratios.sizes(frame.n_rows)["train"])
    return fit_scaling(
        replace(train_frame, rows=with_splits(train_frame.rows, ratios)),
        training_coverage(shape),
    )


def fit_sampled_scaling(
    frame: Frame, n_batches: int, shape: WindowShape = WindowShape()
) -> tuple[Scaling, int]:
    """Fit scaling statistics on the first shuffled training batches and return them with the sampled window count.

    Windows are sampled by id, and only the row ranges that contain them are gap-filled.
    """
    n_windows = shape.count(SplitShares().sizes(frame.n_rows)["train"])
    train_windows = (
        frame.rows.sparkSession.range(n_windows)
        .toDF("window_id")
        .withColumn("split", lit("train"))
    )
    sampled = materialize(sample_training_batches(train_windows, n_batches))
    start = col("window_id") * shape.stride
    filled = fill_around(
        frame,
        sampled.select(
            explode(sequence(start, start + shape.rows - 1)).alias("row_pos")
        ),
    )
    coverage_frame = with_coverage(
        replace(filled, rows=with_splits(filled.rows)), sampled, shape
    )
    return fit_scaling(coverage_frame, col("coverage")), sampled.count()


def build_normalized_dataset(
    samples: DataFrame, labels: DataFrame, shape: WindowShape = WindowShape()
) -> tuple[DataFrame, Scaling]:
    """Return binary-labelled windows with ``x`` z-scored by training window statistics, and the fitted scaling."""
    frame = build_split_frame(samples, labels).materialize()
    scaling = Scaling.collect(
        channel_moments(frame, training_coverage(shape)), frame.channel_ids
    )
    return (
        aggregate_windows(
            scale_frame(frame, scaling).rows,
            stacked_readings(),
            majority_label(),
            shape=shape,
        ),
        scaling,
    )


def export_feature_matrix(
    samples: DataFrame, folder: str, bins: Bins | None = MINUTE
) -> DataFrame:
    """Write the gap-filled frame in time order, with one single-precision column per channel, and the feature names."""
    frame = fill_frame(build_frame(samples, bins))
    rows = materialize(
        frame.rows.select("ts", "row_pos", col("readings").cast("array<float>"))
    )
    matrix = files.write_table(
        to_wide_format(rows.orderBy("ts"), frame.channel_ids), f"{folder}/matrix"
    )
    feature_names = [feature_name(channel) for channel in frame.channel_ids]
    files.write_json(
        samples.sparkSession, f"{folder}/feature_names.json", feature_names
    )
    return matrix
