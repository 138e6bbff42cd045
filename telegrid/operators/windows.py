"""Sliding windows over a fixed number of timeline rows. Windows may span time gaps but never cross splits.

Each row's window ids are derived from its position, so a window is an ordinary ``groupBy`` group of bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from telegrid.functions.arrays import collect_in_order, transpose
from telegrid.functions.values import class_weight
from telegrid.operators.labels import NORMAL
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.timeline import SPLITS
from telegrid.workspace import create_local_df

WINDOW_KEYS = ["split", "window_id"]
FORECAST_ROWS = 30
BATCH_SIZE = 128

# The top ten bits of the hash bucket the shuffled order into 1,024 evenly sized slices.
_SHUFFLE_SLICE_SHIFT = 54


@dataclass(frozen=True)
class WindowShape:
    """Windows of ``rows`` rows that start every ``stride`` rows. An incomplete last window is dropped."""

    rows: int = 60
    stride: int = 30

    def __post_init__(self) -> None:
        if min(self.rows, self.stride) < 1:
            raise ValueError(f"Window length and stride must be positive: {self}")

    def count(self, n_rows: int) -> int:
        """Return the number of windows in a split of ``n_rows``."""
        return max(0, (n_rows - self.rows) // self.stride + 1)


def window_ids(window_rows: Column | int, stride: Column | int) -> Column:
    """Return the ids of the complete windows that contain a row of a split timeline."""
    position = col("split_pos")
    first_id = greatest(floor((position - window_rows) / stride) + 1, lit(0))
    last_id = floor(least(position, col("split_size") - window_rows) / stride)
    return when(first_id <= last_id, sequence(first_id, last_id)).otherwise(array())


def explode_windows(
    timeline: DataFrame, shape: WindowShape = WindowShape()
) -> DataFrame:
    """Emit each row once per window that contains it, with ``window_id`` and its ``offset`` in that window."""
    exploded = timeline.withColumn(
        "window_id", explode(window_ids(shape.rows, shape.stride))
    )
    return exploded.withColumn(
        "offset", col("split_pos") - col("window_id") * shape.stride
    )


def aggregate_windows(
    timeline: DataFrame, *aggregates: Column, shape: WindowShape = WindowShape()
) -> DataFrame:
    """Return one row per window with ``first_ts``, ``last_ts`` and the given ``aggregates`` over its rows."""
    range_aggs = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    return (
        explode_windows(timeline, shape)
        .groupBy(WINDOW_KEYS)
        .agg(*range_aggs, *aggregates)
    )


def stacked_readings(element_type: str = "float") -> Column:
    """Aggregate function: collect the window's readings into ``x[row][channel]``."""
    return collect_in_order(
        col("readings").cast(f"array<{element_type}>"), col("offset")
    ).alias("x")


def majority_label() -> Column:
    """Aggregate function: set ``label`` to 1 if at least half of the window's rows are anomalous."""
    return (2 * F.sum("is_anomaly") >= F.count("*")).cast("int").alias("label")


def most_frequent(value: Column) -> Column:
    """Aggregate function: return the most frequent non-null value, breaking ties by the smallest value."""
    return F.mode(value, deterministic=True)


def class_label(mode: str) -> Column:
    """Aggregate function: set ``label`` to the most frequent class of the anomalous rows, however few, or -1 if none."""
    return coalesce(
        most_frequent(nullif(col(f"{mode}_idx"), lit(NORMAL))), lit(NORMAL)
    ).alias("label")


def class_balance(windows: DataFrame) -> DataFrame:
    """Return normal and anomalous window counts and inverse-frequency class weights per split, including empty splits."""
    placeholders = create_local_df(
        windows.sparkSession,
        [(split, None) for split in SPLITS],
        "split string, label int",
    )
    n_normal = count_if(col("label") == 0)
    n_anomalous = count_if(col("label") == 1)
    return (
        windows.select("split", "label")
        .union(placeholders)
        .groupBy("split")
        .agg(
            n_normal.alias("n_normal"),
            n_anomalous.alias("n_anomalous"),
            class_weight(n_normal, n_anomalous).alias("weight_normal"),
            class_weight(n_anomalous, n_normal).alias("weight_anomalous"),
        )
    )


def channel_first(windows: DataFrame) -> DataFrame:
    """Transpose each window to ``x[channel][row]``, for models that expect channels first."""
    return windows.withColumn("x", transpose(col("x")))


def build_forecast_pairs(
    timeline: DataFrame,
    *aggregates: Column,
    shape: WindowShape = WindowShape(),
    horizon: int = FORECAST_ROWS,
    element_type: str = "float",
) -> DataFrame:
    """Pair each input window ``x`` with the next ``horizon`` rows as the target ``y``, which starts at ``target_ts``."""
    target_ts = F.min(when(col("offset") >= shape.rows, col("ts"))).alias("target_ts")
    combined_shape = WindowShape(shape.rows + horizon, shape.stride)
    return aggregate_windows(
        timeline,
        target_ts,
        stacked_readings(element_type),
        *aggregates,
        shape=combined_shape,
    ).withColumns(
        {"x": F.slice("x", 1, shape.rows), "y": F.slice("x", shape.rows + 1, horizon)}
    )


def with_batches(
    windows: DataFrame, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Add ``order_no`` and ``batch_id``. Training windows are shuffled by ``seed``; other splits keep their order."""
    shuffled = with_running_aggregates(
        windows.withColumn("shuffle_key", _shuffle_key(seed)),
        ["split"],
        ["shuffle_key", "window_id"],
        shiftright("shuffle_key", _SHUFFLE_SLICE_SHIFT),
        sums={"order_no": lit(1)},
        bounded=True,
    )
    order_no = when(col("split") == "train", col("order_no")).otherwise(
        col("window_id")
    )
    return shuffled.withColumns(
        {"order_no": order_no, "batch_id": floor(order_no / batch_size)}
    ).drop("shuffle_key")


def sample_training_batches(
    windows: DataFrame, n_batches: int, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Return the training windows in the first ``n_batches`` shuffled batches, as a reproducible uniform sample."""
    train_windows = windows.filter(col("split") == "train")
    return train_windows.orderBy(_shuffle_key(seed), "window_id").limit(
        n_batches * batch_size
    )


def _shuffle_key(seed: int) -> Column:
    return xxhash64("window_id", lit(seed))


def count_by_shape(
    timelines: DataFrame, shapes: Sequence[WindowShape], keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_windows`` and ``n_anomalous`` per key, shape and split of labelled timelines, in one pass."""
    shape_structs = array(
        *(
            struct(lit(s.rows).alias("window_rows"), lit(s.stride).alias("stride"))
            for s in shapes
        )
    )
    group_cols = [*keys, "window_rows", "stride", "split"]
    return (
        timelines.select("*", inline(shape_structs))
        .withColumn("window_id", explode(window_ids(col("window_rows"), col("stride"))))
        .groupBy(*group_cols, "window_id")
        .agg(majority_label())
        .groupBy(group_cols)
        .agg(F.count("*").alias("n_windows"), F.sum("label").alias("n_anomalous"))
    )
