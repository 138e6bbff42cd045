"""Resampling of raw samples to one mean per bin.

This is the main data reduction step: it aggregates before the shuffle, and the output size is bounded by
channels times bins regardless of the sampling rate. Results have the sample schema (``ts`` is the bin's
left edge or, for a calendar rule, its label date; ``reading`` is its mean) plus ``n_readings``.
Bins without a finite reading are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    stack,
    when,
    xxhash64,
)

from telegrid.functions.arrays import array_literal
from telegrid.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    Bins,
    calendar_bin,
    tumbling_window_start,
    from_micros,
    parse_resample_rule,
    is_anchored_to_first_sample,
    to_micros,
)
from telegrid.functions.values import finite_or_null
from telegrid.operators.samples import BY_CHANNEL, is_usable, clean_samples
from telegrid.workspace import broadcast_if_small, materialize

_DAY_DIVISORS = [seconds for seconds in range(1, DAY + 1) if DAY % seconds == 0]

# Below this many samples per second, pre-aggregation adds more shuffle cost than it saves.
_DENSE_SECOND_THRESHOLD = 4


def as_totals(samples: DataFrame) -> DataFrame:
    """Convert timestamped samples to the partial aggregates ``total`` and ``n_readings``, which unlike means are additive."""
    partial_cols = {
        "total": col("reading"),
        "n_readings": col("reading").isNotNull().cast("bigint"),
    }
    return clean_samples(samples).withColumns(partial_cols).drop("reading")


def to_means(totals: DataFrame) -> DataFrame:
    """Replace ``total`` with the mean ``reading``."""
    return totals.withColumn("reading", col("total") / col("n_readings")).drop("total")


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total", "n_readings")]


def _add_up(totals: DataFrame, keys: Sequence[str], bin_start: Column) -> DataFrame:
    return totals.groupBy(*keys, bin_start.alias("ts")).agg(*_sums())


def resample(
    samples: DataFrame, bins: Bins | None, keys: Sequence[str] = BY_CHANNEL
) -> DataFrame:
    """Average readings over calendar units, or left-closed bins anchored at the midnight before a series' first sample.

    If ``bins`` is None, only samples with identical timestamps are averaged.
    """
    return (
        _with_bin(samples, bins, keys)
        .filter(is_usable())
        .groupBy(*keys, col("bin").alias("ts"))
        .agg(*_means())
    )


def resample_by_rules(samples: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Resample by several rules at once, tagging each row with its ``resample_rule``."""
    for index, rule in enumerate(rules):
        samples = _with_bin(
            samples, parse_resample_rule(rule), BY_CHANNEL
        ).withColumnRenamed("bin", f"bin_{index}")
    stack_args = (
        column
        for index, rule in enumerate(rules)
        for column in (lit(rule), f"bin_{index}")
    )
    unpivoted_bins = stack(lit(len(rules)), *stack_args).alias("resample_rule", "ts")
    binned = samples.filter(is_usable()).select("channel_id", "reading", unpivoted_bins)
    return binned.groupBy("resample_rule", "channel_id", "ts").agg(*_means())


def frame_cells(samples: DataFrame, bins: Bins | None) -> DataFrame:
    """Compute a frame's cells in one pass: the same means as ``resample``, each with a ``checksum``.

    A channel's unbinned samples go into one cell with a null timestamp, so channels without usable data are retained.
    If ``bins`` is None, every timestamp is kept regardless of its reading. Unlike a mean, the checksum does not
    depend on summation order.
    """
    return (
        _with_bin(samples, bins, BY_CHANNEL)
        .select(
            "channel_id",
            _cell_time(bins),
            "reading",
            shiftright(F.hash("ts", "reading"), 12).alias("hash"),
        )
        .groupBy("channel_id", "ts")
        .agg(
            avg(finite_or_null(col("reading"))).alias("reading"),
            F.sum("hash").alias("checksum"),
        )
    )


def frame_totals(samples: DataFrame, bins: Bins | None) -> DataFrame:
    """Return the cells of ``frame_cells`` as ``total`` and ``n_readings``, which can be updated incrementally."""
    reading = finite_or_null(col("reading"))
    binned = _with_bin(samples, bins, BY_CHANNEL)
    aggregates = F.sum(reading).alias("total"), count(reading).alias("n_readings")
    return binned.groupBy("channel_id", _cell_time(bins)).agg(*aggregates)


def _cell_time(bins: Bins | None) -> Column:
    return (col("bin") if bins is None else when(is_usable(), col("bin"))).alias("ts")


def _means() -> list[Column]:
    return [count("*").alias("n_readings"), avg("reading").alias("reading")]


def _with_bin(samples: DataFrame, bins: Bins | None, keys: Sequence[str]) -> DataFrame:
    """Add each sample's ``bin``. Samples with a null timestamp are kept, but their bin is meaningless."""
    if bins is None:
        return samples.withColumn("bin", col("ts"))
    if isinstance(bins, str) and is_anchored_to_first_sample(bins):
        return _with_bin_from_origin(
            samples, calendar_bin(col("ts"), bins, from_micros(col("origin"))), keys
        )
    if isinstance(bins, str):
        return samples.withColumn("bin", calendar_bin(col("ts"), bins))
    if DAY % bins:
        return _with_bin_from_midnight(
            samples, lit(int(bins * MICROS_PER_SECOND)), keys
        )
    return samples.withColumn(
        "bin", tumbling_window_start(coalesce("ts", from_micros(lit(0))), bins)
    )


def bin_grain(bin_seconds: Column) -> Column:
    """Return the largest clock-aligned bin width that nests within bins of ``bin_seconds`` anchored at any midnight."""
    return array_max(
        F.filter(
            array_literal(_DAY_DIVISORS, "bigint"),
            lambda divisor: bin_seconds % divisor == 0,
        )
    )


def preaggregate_by_second(totals: DataFrame) -> DataFrame:
    """Reduce to at most two totals per channel and second: one exactly on the second, one for the rest at its first ``ts``.

    This preserves results for bin edges and inclusive bounds that fall on whole seconds. Sample density is
    checked first, and sparse input is returned unchanged.
    """
    with_second = totals.withColumn("second", tumbling_window_start("ts", 1))
    n_rows, n_channel_seconds = with_second.agg(
        count("*"), approx_count_distinct(xxhash64("channel_id", "second"))
    ).first()
    if n_rows < _DENSE_SECOND_THRESHOLD * n_channel_seconds:
        return totals
    grouped = with_second.groupBy(
        "channel_id", "second", (col("ts") > col("second")).alias("after")
    )
    return grouped.agg(F.min("ts").alias("ts"), *_sums()).drop("second", "after")


def resample_per_series(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample totals using each series' own ``bin_seconds`` and ``grain`` columns (see ``bin_grain``).

    Finding the origins takes a pass before binning, so the totals are first aggregated by grain and
    checkpointed to avoid computing them twice.
    """
    micros = to_micros(col("ts"))
    grain_start = from_micros(micros - pmod(micros, col("grain") * MICROS_PER_SECOND))
    grain_totals = materialize(_add_up(totals, [*keys, "bin_seconds"], grain_start))
    binned = _with_bin_from_midnight(
        grain_totals, col("bin_seconds") * MICROS_PER_SECOND, keys
    )
    return to_means(_add_up(binned.filter(col("n_readings") > 0), keys, col("bin")))


def _with_bin_from_midnight(
    df: DataFrame, width_micros: Column, keys: Sequence[str]
) -> DataFrame:
    micros = to_micros(col("ts"))
    return _with_bin_from_origin(
        df, from_micros(micros - (micros - col("origin")) % width_micros), keys
    )


def _with_bin_from_origin(
    df: DataFrame, bin_expr: Column, keys: Sequence[str]
) -> DataFrame:
    """Add a ``bin`` computed from ``origin``, the midnight before the series' first sample, in microseconds."""
    origins = df.groupBy(*keys).agg(
        to_micros(F.min("ts").cast("date").cast("timestamp_ntz")).alias("origin")
    )
    return (
        df.join(broadcast_if_small(origins), list(keys))
        .withColumn("bin", bin_expr)
        .drop("origin")
    )
