"""Real-time anomaly detection that applies the stored classifier to sliding time windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence

from telegrid.functions.tensors import from_tensor, to_tensor
from telegrid.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    tumbling_window_start,
    duration,
    floor_div,
    to_micros,
)
from telegrid.jobs.updates import MinuteMeans, with_period
from telegrid.models.network import CLASSIFIER, STORED_CHANNELS, Network
from telegrid.operators.fill import fill_matrix
from telegrid.operators.scaling import Scaling
from telegrid.operators.timeline import occupied_bins
from telegrid.sources.store import KeyedTable
from telegrid.streaming.base import StreamJob
from telegrid.workspace import broadcast_if_small

# Slide interval: each window is two steps long, and a new one starts at every step.
STEP_SECONDS = CLASSIFIER.rows * MINUTE // 2

# Windows that start in the same chunk of this many minutes are built together from a single copy of their means.
_CHUNK_MINUTES = 12 * CLASSIFIER.rows


class WindowScores(StreamJob):
    """Score every one-hour window that starts on the hour or half hour and contains a reading.

    The job maintains per-minute means. Each batch is merged into them, and only the affected windows are rescored.
    """

    def __init__(self, channels: DataFrame, layers: DataFrame, folder: str) -> None:
        super().__init__(channels.sparkSession, folder)
        self.classifier = Network.load(layers, CLASSIFIER)
        self.scaling = Scaling.from_data_sheets(channels, STORED_CHANNELS)
        self.means = MinuteMeans(self.spark, f"{folder}/minute_means")
        schema = (
            "window_start timestamp_ntz, n_readings bigint, score double, period bigint"
        )
        self.scores = KeyedTable(
            self.spark, f"{folder}/scores", schema, partition_by=["period"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.scores.has_applied("stream", batch_id):
            return
        self.means.add(batch, "stream", batch_id)
        start = col("window_start")
        changed = broadcast_if_small(
            _explode_to_windows(occupied_bins(batch, STEP_SECONDS))
            .select(start)
            .distinct()
        )
        step_starts = changed.select(
            explode(array(start, start + duration(STEP_SECONDS))).alias("ts")
        )
        periods = self.scores.partitions_of(with_period(step_starts))

        rescored = self._score(changed, self.means.read(periods))
        unchanged = self.scores.read(periods).join(changed, "window_start", "left_anti")
        self.scores.replace(
            periods,
            unchanged.unionByName(with_period(rescored, "window_start")),
            "stream",
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.scores.read().drop("period")

    def _score(self, windows: DataFrame, means: DataFrame) -> DataFrame:
        start_minute, minute = (
            floor_div(to_micros(col(name)), MINUTE * MICROS_PER_SECOND)
            for name in ("window_start", "ts")
        )
        chunk_id = floor_div(start_minute, _CHUNK_MINUTES)
        windows = windows.withColumns(
            {"own": chunk_id, "first_row": pmod(start_minute, lit(_CHUNK_MINUTES))}
        )
        # The last window of a chunk extends one step into the next chunk.
        chunk_bounds = (
            floor_div(col("minute") - offset, _CHUNK_MINUTES)
            for offset in (STEP_SECONDS // MINUTE, 0)
        )
        column = (col("channel_id") - STORED_CHANNELS[0]).try_cast("int")
        cells = (
            means.withColumns(
                {
                    "minute": minute,
                    "column": column,
                    "z": self.scaling.scale(col("reading"), column),
                }
            )
            .withColumn("stretch", explode(sequence(*chunk_bounds)))
            .join(windows.select(chunk_id.alias("stretch")), "stretch", "left_semi")
            .withColumn("row", col("minute") - col("stretch") * _CHUNK_MINUTES)
            .select("stretch", "row", "column", "z", "n_readings")
        )
        schema = "window_start timestamp_ntz, n_readings bigint, x array<array<double>>"
        images = (
            windows.groupBy("own")
            .cogroup(cells.groupBy("stretch"))
            .applyInArrow(_build_interpolated_images, schema)
        )
        return images.select(
            "window_start", "n_readings", self.classifier.score(col("x"))
        )


def _explode_to_windows(df: DataFrame) -> DataFrame:
    """Explode each row into two, one for the ``window_start`` of each window that contains its timestamp."""
    step = col("step")
    with_step = df.withColumn("step", tumbling_window_start("ts", STEP_SECONDS))
    return with_step.withColumn(
        "window_start", explode(array(step, step - duration(STEP_SECONDS)))
    ).drop("step")


def _build_interpolated_images(windows: pa.Table, cells: pa.Table) -> pa.Table:
    """Build ``x[row][column]`` for a chunk's windows, interpolating within each and zero-filling empty channels."""
    row = cells["row"].to_numpy()
    z = to_tensor(cells["z"])
    n_rows = _CHUNK_MINUTES + CLASSIFIER.rows
    chunk = np.full((n_rows, CLASSIFIER.channels), np.nan)
    has_value = ~np.isnan(z)
    chunk[row[has_value], cells["column"].fill_null(0).to_numpy()[has_value]] = z[
        has_value
    ]
    row_indices = windows["first_row"].to_numpy()[:, None] + np.arange(CLASSIFIER.rows)
    counts = (
        np.bincount(row, cells["n_readings"].to_numpy(), n_rows)
        .astype(np.int64)[row_indices]
        .sum(axis=1)
    )
    images = np.nan_to_num(
        np.stack([fill_matrix(chunk[indices]) for indices in row_indices])
    )
    return pa.table(
        {
            "window_start": windows["window_start"],
            "n_readings": counts,
            "x": from_tensor(images),
        }
    )
