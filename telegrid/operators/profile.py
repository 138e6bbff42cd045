"""Profiling of raw series: time ranges, duplicate timestamps and sampling rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from telegrid.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    tumbling_window_start,
    floor_div,
    from_micros,
    micros_between,
    to_micros,
)
from telegrid.functions.values import finite_or_null
from telegrid.operators.ordered import with_running_aggregates, aggregate_slices
from telegrid.operators.samples import BY_CHANNEL, is_usable, clean_samples
from telegrid.workspace import broadcast_if_small, materialize

# Gaps at or above this quantile are treated as outages rather than normal sampling intervals.
OUTAGE_QUANTILE = 0.99

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def summarise_series(samples: DataFrame, keys: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Return each series' counts of rows, null timestamps and bad readings, and its first and last timestamp."""
    return samples.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        count_if(col("ts").isNull()).alias("n_null_times"),
        count_if(finite_or_null(col("reading")).isNull()).alias("n_bad_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def find_duplicate_timestamps(samples: DataFrame) -> DataFrame:
    """Return each channel's duplicate timestamps, with the distinct count and range of their readings.

    The min and max determine the distinct count, unless there are three or more readings and they are not all equal.
    Only those rare timestamps need an explicit distinct count, so the samples are shuffled once rather than twice.
    """
    samples = clean_samples(samples).select("channel_id", "ts", "reading")
    keys = ["channel_id", "ts"]
    duplicates = materialize(
        samples.groupBy(keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("reading").alias("n_finite"),
            F.min("reading").alias("low_reading"),
            F.max("reading").alias("high_reading"),
        )
        .filter(col("n_rows") > 1)
    )
    has_conflict = col("low_reading") < col("high_reading")
    ambiguous_keys = broadcast_if_small(
        duplicates.filter(has_conflict & (col("n_finite") > 2)).select(keys)
    )
    distinct_counts = (
        samples.dropna()
        .distinct()
        .join(ambiguous_keys, keys, "left_semi")
        .groupBy(keys)
        .count()
    )
    n_values = coalesce(
        "count", least("n_finite", when(has_conflict, 2).otherwise(1))
    ).alias("n_values")
    return duplicates.join(distinct_counts, keys, "left").select(
        *keys, "n_rows", n_values, "low_reading", "high_reading"
    )


def sample_gaps(samples: DataFrame, keys: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Return all but the first sample of each series, with ``sample_no`` and ``gap_micros`` since the previous sample."""
    with_previous = with_running_aggregates(
        clean_samples(samples).select(*keys, "ts"),
        keys,
        ["ts"],
        tumbling_window_start("ts", HOUR),
        sums={"sample_no": lit(1)},
        maxima={"previous_ts": col("ts")},
    )
    gap = micros_between(col("previous_ts"), col("ts")).alias("gap_micros")
    return with_previous.filter(col("sample_no") > 0).select(
        *keys, "sample_no", "ts", gap
    )


def sampling_rates(samples: DataFrame, keys: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Return each series' row counts, time range, exact outage quantile ``q99_seconds`` and ``sampling_hz``.

    The rate is the reciprocal of the mean of the positive gaps strictly below the quantile. It is null for a
    series with a null timestamp, and for a perfectly regular series, where no gap is below the quantile.
    """
    gap, count = col("gap_micros"), col("count")
    series_stats, gaps = _summaries_and_gaps(samples.select(*keys, "ts"), keys)
    # Each slice covers one second of gap lengths, so it has at most a million distinct values.
    gap_histogram = with_running_aggregates(
        materialize(gaps.groupBy(*keys, "gap_micros").count()),
        keys,
        [gap],
        floor_div(gap, MICROS_PER_SECOND),
        sums={
            "n_shorter": count,
            "n_moving": when(gap > 0, count),
            "micros_shorter": gap * count,
        },
        totals={"n_gaps": count},
        bounded=True,
    )
    rank = (col("n_gaps") - 1) * OUTAGE_QUANTILE
    quantile_bounds = (
        gap_histogram.filter(
            (col("n_shorter") <= ceil(rank)) & (col("n_shorter") + count > floor(rank))
        )
        .groupBy(*keys, "n_gaps")
        .agg(
            F.min(struct(gap, count, "n_moving", "micros_shorter")).alias("lower"),
            F.max(gap).alias("upper"),
        )
        .select(*keys, "n_gaps", "lower.*", "upper")
    )
    lower = gap / MICROS_PER_SECOND
    upper = col("upper") / MICROS_PER_SECOND
    quantile = lower + (upper - lower) * (rank - floor(rank))
    n_lower = when((lower < quantile) & (gap > 0), count).otherwise(0)
    rate = try_divide(
        col("n_moving") + n_lower,
        (col("micros_shorter") + gap * n_lower) / MICROS_PER_SECOND,
    )
    rates = quantile_bounds.select(
        *keys, quantile.alias("q99_seconds"), rate.alias("sampling_hz")
    )
    is_reliable = (col("n_null_times") == 0) & (col("n_rows") >= 3)
    return series_stats.join(rates, list(keys), "left").withColumn(
        "sampling_hz", when(is_reliable, col("sampling_hz"))
    )


def _summaries_and_gaps(
    timestamps: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each series' counts and time range, and its gaps, reusing one hourly summary for both."""
    ts = col("ts")
    # Rows with a null timestamp are counted in the first hour of 1970, where they do not affect other rows' gaps.
    hour = tumbling_window_start(coalesce(ts, from_micros(lit(0))), HOUR)
    count_aggs = F.count("*").alias("n_rows"), count_if(ts.isNull()).alias(
        "n_null_times"
    )
    range_aggs = F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    hourly = materialize(
        aggregate_slices(timestamps, keys, hour, *count_aggs, *range_aggs)
    )
    merge_funcs = {
        "n_rows": F.sum,
        "n_null_times": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
    }
    series_stats = hourly.groupBy(*keys).agg(
        *(merge(name).alias(name) for name, merge in merge_funcs.items())
    )
    with_previous = with_running_aggregates(
        timestamps.filter(ts.isNotNull()),
        keys,
        [ts],
        hour,
        maxima={"last_ts": ts},
        summary=hourly,
    )
    gap = micros_between(col("last_ts"), ts).alias("gap_micros")
    return series_stats, with_previous.filter(col("last_ts").isNotNull()).select(
        *keys, gap
    )


def approx_gap_quantiles(samples: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate each channel's median gap and outage quantile with a fixed-size sketch. ``n_gaps`` is exact."""
    quantiles = percentile_approx(
        col("gap_micros") / MICROS_PER_SECOND,
        [0.5, OUTAGE_QUANTILE],
        int(1 / rank_error),
    )
    return (
        sample_gaps(samples)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("n_gaps"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("q99_seconds"),
        )
    )


def approx_grid_sizes(samples: DataFrame, bin_widths: Sequence[int]) -> DataFrame:
    """Estimate the timeline rows and observed cells for each bin width, in one scan that shuffles only sketches."""

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    def estimate_sizes(seconds: int) -> Column:
        return struct(
            lit(seconds).alias("bin_seconds"),
            F.count("*").alias("n_readings"),
            approx_distinct(f"bin_{seconds}").alias("est_timeline_rows"),
            approx_distinct(f"cell_{seconds}").alias("est_observed_cells"),
        )

    return (
        samples.filter(is_usable())
        .withColumn("micros", to_micros(col("ts")))
        .withColumns(
            {
                f"bin_{seconds}": floor_div(col("micros"), seconds * MICROS_PER_SECOND)
                for seconds in bin_widths
            }
        )
        .withColumns(
            {
                f"cell_{seconds}": xxhash64("channel_id", f"bin_{seconds}")
                for seconds in bin_widths
            }
        )
        .agg(array(*map(estimate_sizes, bin_widths)).alias("sizes"))
        .select(inline("sizes"))
    )
