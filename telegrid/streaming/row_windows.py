"""Row-based sliding windows over a stream's timeline, built with keyed state and event-time timeouts.

The timeline consists of every bin in which any channel has a reading, but no single key receives all the data. Each
task pre-aggregates its samples and sends every channel its own partial sums along with the other occupied bins.
A channel's state holds its open bins and a ring buffer of its latest rows. All channels receive the same bins and
watermark, so they finalize the same rows and each emits its column of the same windows. This avoids skew: the load
per key is the same for a high-volume channel as for an idle one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, nanvl, transform
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telegrid.functions.arrays import array_literal, collect_in_order, transpose
from telegrid.functions.times import floor_div, from_micros, to_micros
from telegrid.operators.windows import WindowShape
from telegrid.streaming.event_time import EVENT_SHIFT_MICROS, to_event_time

# Number of partial sums a task buffers before flushing, and the maximum number of windows a channel emits at once.
SUMS_PER_MESSAGE = 2**17
WINDOWS_PER_MESSAGE = 2**12

_SUM = np.dtype([("bin", "i8"), ("total", "f8"), ("count", "i8")])
_ROW = np.dtype([("bin", "i8"), ("mean", "f8")])
_STATE = "open_bins binary, ring binary, n_rows bigint"
_OUTPUT = "channel_no int, window_id bigint, first_bin bigint, last_bin bigint, means array<double>, n_dropped bigint"


@dataclass(frozen=True)
class RowWindows:
    """Sliding windows over bins of ``bin_micros`` with no lookahead: each channel's gaps are forward-filled.

    Channels outside ``channel_ids`` only contribute bins to the timeline.
    """

    channel_ids: tuple[int, ...]
    bin_micros: int
    shape: WindowShape = WindowShape()

    def cut(
        self, usable: DataFrame, apply_watermark: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply windowing to a stream of usable samples. Read the output batches with ``windows`` and ``dropped``."""
        # Channels are numbered from 1; all unknown channels map to 0.
        channel_no = array_position(
            array_literal(self.channel_ids, "bigint"), col("channel_id")
        )
        bin_no = floor_div(to_micros(col("ts")), self.bin_micros)
        binned = usable.select(
            channel_no.alias("channel_no"), bin_no.alias("bin"), "reading"
        )
        messages = binned.mapInArrow(
            self._add_up, "channel_no int, sums binary, newest_bin bigint"
        )
        # Dedicated rows advance the watermark. Partial sums have no event time, so Spark never silently drops them.
        watermarked = apply_watermark(
            messages.select(
                "channel_no", "sums", to_event_time(col("newest_bin") * self.bin_micros)
            )
        )
        return (
            watermarked.where(col("event_time").isNull())
            .groupBy("channel_no")
            .applyInPandasWithState(
                self._advance,
                _OUTPUT,
                _STATE,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def windows(self, batch: DataFrame) -> DataFrame:
        """Return a batch's completed windows as ``window_id``, ``first_ts``, ``last_ts`` and ``x[row][channel]``."""
        channel_means = transform(
            "means", lambda mean: nanvl(mean, lit(None)).cast("float")
        )
        return (
            batch.where((col("n_dropped") == 0) & (col("channel_no") > 0))
            .groupBy(
                "window_id",
                self._time("first_bin").alias("first_ts"),
                self._time("last_bin").alias("last_ts"),
            )
            .agg(collect_in_order(channel_means, col("channel_no")).alias("x"))
            .withColumn("x", transpose(col("x")))
        )

    def dropped(self, batch: DataFrame) -> DataFrame:
        """Return a batch's counts of dropped late samples per ``channel_id`` (null if unknown) and ``ts``."""
        channel_id = get(
            array_literal(self.channel_ids, "bigint"), col("channel_no") - 1
        ).alias("channel_id")
        return batch.where(col("n_dropped") > 0).select(
            channel_id, self._time("first_bin").alias("ts"), "n_dropped"
        )

    def _time(self, bin_col: str) -> Column:
        return from_micros(col(bin_col) * self.bin_micros)

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            grouped = pa.table(batch).group_by(["channel_no", "bin"], use_threads=False)
            buffer.append(grouped.aggregate([("reading", "sum"), ("reading", "count")]))
            if (n_buffered := n_buffered + len(buffer[-1])) >= SUMS_PER_MESSAGE:
                yield from self._messages(pa.concat_tables(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from self._messages(pa.concat_tables(buffer))

    def _messages(self, partials: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield one row with the latest bin, then one row per channel with its sums for every occupied bin."""

        def build_message(*fields: int | bytes | None) -> pa.RecordBatch:
            schema = pa.schema(
                {
                    "channel_no": pa.int32(),
                    "sums": pa.binary(),
                    "newest_bin": pa.int64(),
                }
            )
            return pa.record_batch([[field] for field in fields], schema=schema)

        partials = partials.sort_by("channel_no")
        sums = np.rec.fromarrays(
            partials.select(["bin", "reading_sum", "reading_count"]).columns, _SUM
        ).view(_SUM)
        occupied = _merge_bin_sums(sums)
        occupied["total"], occupied["count"] = 0, 0
        yield build_message(None, None, occupied["bin"][-1])
        split_indices = np.searchsorted(
            partials["channel_no"].to_numpy(), np.arange(len(self.channel_ids)), "right"
        )
        for channel_no, channel_sums in enumerate(np.split(sums, split_indices)):
            yield build_message(
                channel_no, _merge_bin_sums(occupied, channel_sums).tobytes(), None
            )

    def _advance(
        self, key: tuple[int], messages: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge new sums into a channel's state, finalize bins the watermark has passed, and set the next timeout."""
        open_bins, ring, n_rows = state.get if state.exists else (b"", b"", 0)
        sums = np.frombuffer(open_bins, _SUM)
        ring = np.frombuffer(ring, _ROW)
        for message in messages:
            sums = _merge_bin_sums(
                sums,
                *(np.frombuffer(payload, _SUM) for payload in message["sums"].dropna()),
            )

        is_late = sums["bin"] <= (ring["bin"][-1] if n_rows else -np.inf)
        bin_ends = (sums["bin"] + 1) * self.bin_micros + EVENT_SHIFT_MICROS
        is_expired = bin_ends <= state.getCurrentWatermarkMs() * 1_000
        late = sums[is_late & (sums["count"] > 0)]
        closing = sums[is_expired & ~is_late]
        still_open = sums[~is_expired & ~is_late]
        rows = _append_with_forward_fill(ring, closing)
        n_closed = n_rows + len(closing)
        state.update(
            (still_open.tobytes(), rows[-self.shape.rows :].tobytes(), n_closed)
        )
        if len(still_open):
            state.setTimeoutTimestamp(int(bin_ends[-len(still_open)] - 1) // 1_000)

        if len(late):
            yield _build_output(key[0], -1, late["bin"][:, None], None, late["count"])
        completed_ids = np.arange(self.shape.count(n_rows), self.shape.count(n_closed))
        for start in range(0, len(completed_ids), WINDOWS_PER_MESSAGE):
            window_ids = completed_ids[start : start + WINDOWS_PER_MESSAGE]
            windows = rows[
                window_ids[:, None] * self.shape.stride
                - (n_rows - len(ring))
                + np.arange(self.shape.rows)
            ]
            yield _build_output(
                key[0], window_ids, windows["bin"], list(windows["mean"].copy()), 0
            )


def _build_output(
    channel_no: int,
    window_id: np.ndarray | int,
    bins: np.ndarray,
    means: list | None,
    n_dropped: np.ndarray | int,
) -> pd.DataFrame:
    metadata = {
        "channel_no": channel_no,
        "window_id": window_id,
        "first_bin": bins[:, 0],
        "last_bin": bins[:, -1],
    }
    return pd.DataFrame({**metadata, "means": means, "n_dropped": n_dropped})


def _merge_bin_sums(*partials: np.ndarray) -> np.ndarray:
    """Merge partial aggregates into one total and count per bin, in ascending bin order."""
    sums = np.concatenate(partials)
    bins, bin_indices = np.unique(sums["bin"], return_inverse=True)
    merged = np.empty(len(bins), _SUM)
    merged["bin"], merged["total"] = bins, np.bincount(bin_indices, sums["total"])
    merged["count"] = np.bincount(bin_indices, sums["count"])
    return merged


def _append_with_forward_fill(ring: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Return the ring buffer's rows plus one row per closing bin, forward-filling the mean of empty bins."""
    rows = np.concatenate([ring, np.empty(len(closing), _ROW)])
    rows["bin"][len(ring) :] = closing["bin"]
    rows["mean"][len(ring) :] = closing["total"] / np.where(
        closing["count"] > 0, closing["count"], np.nan
    )
    rows["mean"] = rows["mean"][
        np.maximum.accumulate(np.where(np.isnan(rows["mean"]), 0, np.arange(len(rows))))
    ]
    return rows
