"""Fill missing values in an aligned timeline.

Every fill method needs the previous and next observation for each row and channel. The timeline is partitioned
into blocks of roughly sqrt(n_rows) rows, capped at ``MAX_BLOCK_CELLS`` cells. A window function over one summary
row per block and channel finds the nearest observations outside each block, so each block can be filled
independently as a dense matrix. Long channels and long gaps are spread across tasks, and whole rows are
shuffled once instead of being exploded and sorted cell by cell.

``keys`` identify timelines that are filled independently, such as splits or deliveries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from telegrid.functions.tensors import from_tensor, to_tensor
from telegrid.functions.times import floor_div, to_micros
from telegrid.operators.align import Frame, to_long_format
from telegrid.workspace import broadcast_if_small, materialize

MIN_BLOCK_ROWS = 256
MAX_BLOCK_CELLS = 2**20

# Blocks per group. Frames with more blocks than this use a second aggregation level, with one summary per group.
GROUP_BLOCKS = 2**15

# Filters on the ``block`` column to select the blocks to fill. Other blocks only supply boundary observations.
BlockSelector = Callable[[DataFrame], DataFrame]


class _NearestObservation(NamedTuple):
    """Coordinate and value of the nearest observation per row and channel. The value is NaN if there is none."""

    at: np.ndarray
    reading: np.ndarray

    @property
    def absent(self) -> np.ndarray:
        return np.isnan(self.reading)


def fill_linear(
    rows: DataFrame,
    keys: Sequence[str] = (),
    *,
    by_time: bool = False,
    chosen: BlockSelector | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Linearly interpolate nulls in ``readings``, using the nearest value for leading and trailing nulls.

    Distance is measured in timeline rows unless ``by_time`` is set. A channel with no values stays null.
    """

    def interpolate(
        block: pa.Table, before: _NearestObservation, after: _NearestObservation
    ) -> dict[str, pa.Array]:
        return {
            "readings": from_tensor(_interpolate(block["at"].to_numpy(), before, after))
        }

    axis = to_micros(col("ts")) if by_time else col("row_pos")
    return _apply_per_block(
        rows,
        axis,
        keys,
        interpolate,
        {"readings": DoubleType()},
        chosen,
        grouped=grouped,
    )


def fill_matrix(readings: np.ndarray) -> np.ndarray:
    """Interpolate NaNs in a self-contained ``[row][series]`` matrix; the in-memory equivalent of ``fill_linear``."""
    at = np.arange(len(readings))
    no_observation = _NearestObservation(0, np.nan)
    return _interpolate(at, *_around(at, readings, no_observation, no_observation))


def fill_hold(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Forward-fill each channel and backfill leading nulls. ``source_times`` records when each value was observed."""

    def forward_fill(
        _block: pa.Table, before: _NearestObservation, after: _NearestObservation
    ) -> dict[str, pa.Array]:
        readings = np.where(before.absent, after.reading, before.reading)
        source_times = np.where(before.absent, after.at, before.at).astype(
            "datetime64[us]"
        )
        return {
            "readings": from_tensor(readings),
            "source_times": from_tensor(source_times, np.isnan(readings)),
        }

    output_types = {"readings": DoubleType(), "source_times": TimestampNTZType()}
    return _apply_per_block(
        rows, to_micros(col("ts")), keys, forward_fill, output_types
    )


def fill_frame(frame: Frame, chosen: BlockSelector | None = None) -> Frame:
    """Return the frame with missing values interpolated by row position."""
    grouped = frame.n_rows * len(frame.channel_ids) > GROUP_BLOCKS * MAX_BLOCK_CELLS
    return replace(frame, rows=fill_linear(frame.rows, chosen=chosen, grouped=grouped))


def fill_first_rows(frame: Frame, n_rows: int) -> Frame:
    """Fill and return only the blocks that contain the first ``n_rows`` rows."""
    return fill_frame(
        frame,
        lambda rows: rows.filter(
            col("block") <= _frame_block_id(frame, lit(n_rows - 1))
        ),
    )


def fill_around(frame: Frame, positions: DataFrame) -> Frame:
    """Fill and return only the blocks that contain a ``row_pos`` from ``positions``."""
    required_blocks = broadcast_if_small(
        positions.select(
            _frame_block_id(frame, col("row_pos")).alias("block")
        ).distinct()
    )
    return fill_frame(
        frame, lambda rows: rows.join(required_blocks, "block", "left_semi")
    )


class WindowFiller:
    """Interpolates like ``fill_frame`` and extracts windows in the same task.

    Windows are ``rows`` long and about ``stride`` apart. Only observations are shuffled: with exact sample times,
    each observation can produce one filled value per channel, and overlapping windows duplicate those values.
    """

    def __init__(self, frame: Frame, rows: int, stride: int) -> None:
        self._channel_ids = np.array(frame.channel_ids, np.int64)
        self._rows = rows
        max_block_rows = MAX_BLOCK_CELLS // max(
            len(frame.channel_ids) * math.ceil(rows / stride), 1
        )
        self._size = min(
            max(math.isqrt(frame.n_rows), MIN_BLOCK_ROWS), max(max_block_rows, 1)
        )
        # Windows extend into later blocks, so replicate each row to every block from ``earliest`` to ``own``.
        position = col("row_pos")
        earliest_block = greatest(floor_div(position - (rows - 1), self._size), lit(0))
        observations = frame.observations.withColumns(
            {"earliest": earliest_block, "own": floor_div(position, self._size)}
        )
        block_cells = observations.withColumn(
            "block", explode(sequence("earliest", "own"))
        ).drop("earliest", "own")
        self._cells = block_cells.unionByName(
            materialize(
                _boundary_observations(observations, frame.n_rows // self._size)
            )
        )

    def apply(
        self,
        windows: DataFrame,
        scale: Callable[[np.ndarray], np.ndarray] | None = None,
        *,
        channel_first: bool = False,
    ) -> DataFrame:
        """Replace ``start``, the first row position of each checkpointed window, with the window's readings ``x``.

        ``scale`` is applied to the filled ``[row][channel]`` matrix before it is cast to float32.
        """
        channel_ids = self._channel_ids
        rows = self._rows
        block_size = self._size
        passthrough_df = windows.drop("start")
        passthrough_cols = passthrough_df.columns
        schema = passthrough_df.withColumn(
            "x", lit(None).cast("array<array<float>>")
        ).schema

        def extract_windows(
            key: tuple[pa.Scalar], block_windows: pa.Table, cells: pa.Table
        ) -> pa.Table:
            block_start = key[0].as_py() * block_size
            filled = _fill_cells(
                np.arange(block_start, block_start + block_size + rows - 1),
                channel_ids,
                cells,
            )
            filled = (scale(filled) if scale else filled).astype(np.float32)
            x = filled[
                block_windows["start"].to_numpy()[:, None]
                - block_start
                + np.arange(rows)
            ]
            return block_windows.select(passthrough_cols).append_column(
                "x", from_tensor(x.swapaxes(1, 2) if channel_first else x)
            )

        windows = windows.withColumn("block", floor_div(col("start"), block_size))
        required_blocks = broadcast_if_small(
            windows.select(col("block").alias("needed")).distinct()
        )
        cells = self._cells.join(
            required_blocks, col("block") == col("needed"), "left_semi"
        )
        return (
            windows.groupBy("block")
            .cogroup(cells.groupBy("block"))
            .applyInArrow(extract_windows, schema)
        )


def _boundary_observations(observations: DataFrame, last_block: int) -> DataFrame:
    """Return each channel's nearest observations before and after the row range that each ``block`` reads."""
    observation_cols = ("row_pos", "reading")
    channel_window = Window.partitionBy("channel_id").orderBy("first_at")

    def build_boundary(prefix: str, low_block: Column, high_block: Column) -> Column:
        observation = col(f"{prefix}_at").alias("row_pos"), col(
            f"{prefix}_reading"
        ).alias("reading")
        return struct(*observation, low_block.alias("low"), high_block.alias("high"))

    forward = build_boundary(
        "last", col("own") + 1, lead("own", 1, last_block).over(channel_window)
    )
    backward = build_boundary(
        "first", lag("earliest", 1, 0).over(channel_window), col("earliest") - 1
    )
    return (
        observations.groupBy("channel_id", "earliest", "own")
        .agg(*_first_last_aggs(observation_cols, observation_cols))
        .select("channel_id", array(forward, backward).alias("loans"))
        .select("channel_id", inline("loans"))
        .filter(col("low") <= col("high"))
        .select(
            "row_pos",
            "channel_id",
            "reading",
            explode(sequence("low", "high")).alias("block"),
        )
    )


def _fill_cells(at: np.ndarray, channel_ids: np.ndarray, cells: pa.Table) -> np.ndarray:
    """Build the interpolated matrix for consecutive rows from their observations and the boundary observations."""
    position = cells["row_pos"].to_numpy()
    reading = to_tensor(cells["reading"])
    channel_idx = np.searchsorted(channel_ids, cells["channel_id"].to_numpy())
    # Pad the matrix with one row at each end for the boundary observations.
    indices = (np.clip(position - at[0] + 1, 0, len(at) + 1), channel_idx)
    shape = (len(at) + 2, len(channel_ids))
    readings = np.full(shape, np.nan)
    positions = np.zeros(shape, np.int64)
    readings[indices], positions[indices] = reading, position
    boundaries = (
        _NearestObservation(positions[row_idx], readings[row_idx])
        for row_idx in (0, -1)
    )
    return _interpolate(at, *_around(at, readings[1:-1], *boundaries))


def gap_summary(rows: DataFrame) -> DataFrame:
    """Return the row count, missing row count, gap count and longest gap per ``split`` and ``channel_no``."""

    def compute_gap_lengths(
        block: pa.Table, before: _NearestObservation, after: _NearestObservation
    ) -> dict[str, pa.Array]:
        start = np.where(before.absent, 0, before.at + 1)
        end = np.where(after.absent, block["split_size"][0].as_py(), after.at)
        return {
            "gaps": from_tensor(
                np.where(block["at"].to_numpy()[:, None] == start, end - start, 0)
            )
        }

    gaps = _apply_per_block(
        rows, col("split_pos"), ["split"], compute_gap_lengths, {"gaps": LongType()}
    )
    return (
        gaps.select("split", posexplode("gaps").alias("channel_no", "gap"))
        .groupBy("split", "channel_no")
        .agg(
            count("*").alias("n_rows"),
            F.sum("gap").alias("n_missing"),
            count_if(col("gap") > 0).alias("n_gaps"),
            F.max("gap").alias("longest_gap"),
        )
    )


def _apply_per_block(
    rows: DataFrame,
    axis: Column,
    keys: Sequence[str],
    block_fn: Callable[
        [pa.Table, _NearestObservation, _NearestObservation], dict[str, pa.Array]
    ],
    output_types: Mapping[str, DataType],
    chosen: BlockSelector | None = None,
    *,
    grouped: bool = False,
) -> DataFrame:
    """Replace ``readings`` with the array columns that ``block_fn`` computes from each cell's nearest observations."""
    passthrough_fields = [field for field in rows.schema if field.name != "readings"]
    schema = StructType(
        [
            *passthrough_fields,
            *(
                StructField(name, ArrayType(element_type))
                for name, element_type in output_types.items()
            ),
        ]
    )

    def fill_block(block: pa.Table, neighbours: pa.Table) -> pa.Table:
        block, neighbours = block.sort_by("at"), neighbours.sort_by("channel_no")
        boundaries = (
            _NearestObservation(
                neighbours[f"{side}_at"].fill_null(0).to_numpy(),
                to_tensor(neighbours[f"{side}_reading"]),
            )
            for side in ("previous", "next")
        )
        output_cols = block_fn(
            block,
            *_around(block["at"].to_numpy(), to_tensor(block["readings"]), *boundaries),
        )
        return pa.table(
            {field.name: block[field.name] for field in passthrough_fields}
            | output_cols
        )

    blocks = rows.withColumns(
        {
            "at": axis,
            "block": _block_id(col("row_pos"), col("n_rows"), size("readings")),
        }
    )
    # The two sides of a cogroup need distinct column references, so ``toDF`` re-aliases the second side.
    neighbours = _block_neighbours(blocks.toDF(*blocks.columns), keys, grouped)
    blocks, neighbours = (
        (chosen(df) if chosen else df).groupBy(*keys, "block")
        for df in (blocks, neighbours)
    )
    return blocks.cogroup(neighbours).applyInArrow(fill_block, schema)


def _block_id(position: Column, n_rows: Column, n_channels: Column) -> Column:
    target_block_rows = greatest(floor(sqrt(n_rows)), lit(MIN_BLOCK_ROWS))
    max_block_rows = greatest(
        floor(try_divide(lit(MAX_BLOCK_CELLS), n_channels)), lit(1)
    )
    return floor(position / least(target_block_rows, max_block_rows))


def _frame_block_id(frame: Frame, position: Column) -> Column:
    return _block_id(position, lit(frame.n_rows), lit(len(frame.channel_ids)))


def _block_neighbours(
    blocks: DataFrame, keys: Sequence[str], grouped: bool
) -> DataFrame:
    """Return each channel's nearest observations before and after each block."""
    observation_cols = when(col("reading").isNotNull(), col("at")), "reading"
    series_keys = [*keys, "channel_no"]
    neighbour_cols = ["previous_at", "previous_reading", "next_at", "next_reading"]
    summaries = (
        to_long_format(blocks)
        .groupBy(*series_keys, "block")
        .agg(*_first_last_aggs(observation_cols, observation_cols))
    )
    if not grouped:
        return _neighbours(summaries, series_keys, "block")
    summaries = summaries.withColumn("group", floor(col("block") / GROUP_BLOCKS))
    group_aggs = _first_last_aggs(
        ("first_at", "first_reading"), ("last_at", "last_reading")
    )
    group_neighbours = _neighbours(
        summaries.groupBy(*series_keys, "group").agg(*group_aggs), series_keys, "group"
    )
    group_neighbours = group_neighbours.select(
        *series_keys, "group", struct(neighbour_cols).alias("outer")
    )
    joined = _neighbours(summaries, [*series_keys, "group"], "block").join(
        group_neighbours.hint("merge"), [*series_keys, "group"]
    )
    return joined.select(
        *series_keys,
        "block",
        *(coalesce(name, f"outer.{name}").alias(name) for name in neighbour_cols),
    )


def _first_last_aggs(
    first: tuple[Column | str, str], last: tuple[Column | str, str]
) -> list[Column]:
    """Build aggregates for the earliest ``first`` and latest ``last`` observation, each a (position, value) pair."""
    return [
        F.min(first[0]).alias("first_at"),
        min_by(first[1], first[0]).alias("first_reading"),
        F.max(last[0]).alias("last_at"),
        max_by(last[1], last[0]).alias("last_reading"),
    ]


def _neighbours(
    summaries: DataFrame, series_keys: Sequence[str], order_col: str
) -> DataFrame:
    """For each summary row, return the nearest observations from the preceding and following rows of its series."""
    base_window = Window.partitionBy(*series_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = base_window.orderBy(order_col)
    following_window = base_window.orderBy(desc(order_col))
    return summaries.select(
        *series_keys,
        order_col,
        F.last("last_at", ignorenulls=True).over(preceding_window).alias("previous_at"),
        F.last("last_reading", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_reading"),
        F.last("first_at", ignorenulls=True).over(following_window).alias("next_at"),
        F.last("first_reading", ignorenulls=True)
        .over(following_window)
        .alias("next_reading"),
    )


def _interpolate(
    at: np.ndarray, before: _NearestObservation, after: _NearestObservation
) -> np.ndarray:
    weight = (at[:, None] - before.at) / np.maximum(after.at - before.at, 1)
    interpolated = before.reading + (after.reading - before.reading) * weight
    return np.select(
        [before.absent, after.absent], [after.reading, before.reading], interpolated
    )


def _around(
    at: np.ndarray,
    readings: np.ndarray,
    above: _NearestObservation,
    below: _NearestObservation,
) -> tuple[_NearestObservation, _NearestObservation]:
    """Return each cell's previous and next observation, using ``above`` and ``below`` as boundary observations."""
    after = _latest(at[::-1], readings[::-1], below)
    return _latest(at, readings, above), _NearestObservation(
        after.at[::-1], after.reading[::-1]
    )


def _latest(
    at: np.ndarray, readings: np.ndarray, first: _NearestObservation
) -> _NearestObservation:
    """Return the latest observation at or before each cell, falling back to ``first``."""
    source_row = np.maximum.accumulate(
        np.where(np.isnan(readings), -1, np.arange(len(at))[:, None])
    )
    return _NearestObservation(
        np.where(source_row < 0, first.at, at[source_row]),
        np.where(
            source_row < 0,
            first.reading,
            np.take_along_axis(readings, source_row, axis=0),
        ),
    )
