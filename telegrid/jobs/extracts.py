"""Chart extracts: selected channels over a time range, resampled, decimated and flagged for anomaly shading."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from telegrid.functions.arrays import array_literal
from telegrid.functions.channels import (
    channel_name,
    lenient_channel_id,
    parse_channel_list,
)
from telegrid.functions.times import (
    MICROS_PER_SECOND,
    parse_rule,
    parse_resample_rule,
    time_literal,
    to_micros,
)
from telegrid.operators.align import (
    align_exact,
    collect_readings_by_time,
    to_readings_array,
    to_wide_format,
)
from telegrid.operators.coverage import flag_covered
from telegrid.operators.intervals import join_overlaps, join_points
from telegrid.operators.labels import with_channel_id
from telegrid.operators.resample import (
    as_totals,
    preaggregate_by_second,
    bin_grain,
    resample,
    resample_per_series,
)
from telegrid.operators.samples import (
    BY_CHANNEL,
    decimate,
    filter_time_range,
    list_channels,
    filter_channels,
)
from telegrid.operators.timeline import tick_micros
from telegrid.sources import files
from telegrid.workspace import run_in_parallel, materialize

logger = logging.getLogger(__name__)

_SERIES_KEYS = ["request_id", "channel_id"]
_POINT_COLUMNS = [*_SERIES_KEYS, "every_nth", "ts", "reading"]


@dataclass(frozen=True)
class Chart:
    """A written chart table and its summary statistics."""

    table: DataFrame
    points_per_channel: dict[int, int]
    missing_channels: list[int]
    overlapping_labels: int


def write_chart_extract(
    samples: DataFrame,
    labels: DataFrame,
    channel_ids: Sequence[int],
    start: datetime | str,
    end: datetime | str,
    folder: str,
    rule: str | None = None,
    step: int = 1,
) -> Chart:
    """Write one chart's table in time order: ``ts``, then ``channel_N`` and ``shaded_N`` per channel.

    Gaps are not filled. A channel with no samples at all is reported as missing and its column is null.
    """
    spark, channel_ids = samples.sparkSession, list(dict.fromkeys(channel_ids))
    points = filter_time_range(
        filter_channels(samples, channel_ids), start, end
    ).select("channel_id", "ts", "reading")
    bins = parse_resample_rule(rule) if rule else None
    if bins:
        points = materialize(resample(points, bins))
    points = materialize(
        decimate(points, step, resampled=tick_micros(bins) >= MICROS_PER_SECOND)
    )

    channel_array = array_literal(channel_ids, "bigint")
    if rule:
        wide = to_wide_format(
            to_readings_array(collect_readings_by_time(points), channel_array),
            channel_ids,
        )
    else:
        wide = align_exact(points, channel_ids)
    time_channel_grid = (
        points.select("ts").distinct().withColumn("channel_id", explode(channel_array))
    )
    shading_aggs = (
        bool_or(col("shaded") & (col("channel_id") == c)).alias(f"shaded_{c}")
        for c in channel_ids
    )
    channel_labels = filter_channels(with_channel_id(labels), channel_ids)
    shading = (
        flag_covered(time_channel_grid, channel_labels, "shaded", BY_CHANNEL)
        .groupBy("ts")
        .agg(*shading_aggs)
    )
    table = files.write_table(
        wide.join(shading, "ts").orderBy("ts"), f"{folder}/points"
    )

    point_counts = dict(points.groupBy("channel_id").count().collect())
    empty_ids = [channel for channel in channel_ids if channel not in point_counts]
    missing_ids = (
        sorted(set(empty_ids) - set(list_channels(filter_channels(samples, empty_ids))))
        if empty_ids
        else []
    )
    overlapping_labels = labels.filter(
        lenient_channel_id(col("channel_name")).isin(channel_ids)
        & (col("end_time") >= time_literal(start))
        & (col("start_time") <= time_literal(end))
    )
    report = {
        "points_per_channel": {
            channel: point_counts.get(channel, 0)
            for channel in channel_ids
            if channel not in missing_ids
        },
        "missing_channels": missing_ids,
        "overlapping_labels": overlapping_labels.count(),
    }
    files.write_json(spark, f"{folder}/report.json", report)
    logger.info("Chart extract in %s: %s", folder, report)
    return Chart(table, **report)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``channel_ids`` and ``bin_seconds`` to each request, plus a rejection ``reason`` if it is invalid."""
    reason = (
        when(col("channel_ids").isNull(), "no_channel_list")
        .when(exists("channel_ids", isnull), "bad_channel_list")
        .when(col("range_start").isNull() | col("range_end").isNull(), "no_bounds")
        .when((col("resample_rule") != "") & col("bin_seconds").isNull(), "bad_rule")
    )
    return (
        requests.withColumn("channel_ids", parse_channel_list(col("channel_list")))
        .withColumn("bin_seconds", parse_rule(col("resample_rule")))
        .withColumn("reason", reason)
    )


def serve_requests(samples: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write each request's points using its channels, range, rule and step. Write rejected requests separately."""
    parsed = materialize(parse_requests(requests))
    is_rejected = col("reason").isNotNull()
    files.write_table(
        parsed.filter(is_rejected).select("request_id", "reason"),
        f"{folder}/rejected_requests",
    )
    series = parsed.filter(~is_rejected).select(
        "request_id",
        "channel_ids",
        col("range_start").alias("start_time"),
        col("range_end").alias("end_time"),
        coalesce("every_nth", lit(1)).alias("every_nth"),
        "bin_seconds",
        bin_grain(col("bin_seconds")).alias("grain"),
    )
    series = series.withColumn("channel_id", explode("channel_ids")).drop("channel_ids")
    samples, has_rule = (
        samples.select("channel_id", "ts", "reading"),
        col("bin_seconds").isNotNull(),
    )
    raw, binned = run_in_parallel(
        samples.sparkSession,
        lambda: materialize(
            _extract_raw_points(samples, series.filter(~has_rule)).select(
                _POINT_COLUMNS
            )
        ),
        lambda: materialize(
            _extract_binned_points(samples, series.filter(has_rule)).select(
                _POINT_COLUMNS
            )
        ),
    )
    points = decimate(raw.union(binned), col("every_nth"), _SERIES_KEYS)
    extracts = points.select(
        *_SERIES_KEYS, col("sample_no").alias("point_no"), "ts", "reading"
    )
    return files.write_table(extracts, f"{folder}/extracts")


def _extract_raw_points(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Join samples to the requested series, then rebalance because frequently requested ranges cause partition skew."""
    return join_points(samples, series, BY_CHANNEL).hint(
        "rebalance", "request_id", "ts"
    )


def _extract_binned_points(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Resample each requested series, pre-aggregating by second to limit join fan-out from high-frequency sensors.

    Only requests with a fractional-second bound are joined to individual samples.
    """
    totals = as_totals(samples)
    start_offset, end_offset = (
        to_micros(col(bound)) % MICROS_PER_SECOND
        for bound in ("start_time", "end_time")
    )
    is_second_aligned = (start_offset == 0) & (end_offset == 0)
    per_second = join_points(
        preaggregate_by_second(totals), series.filter(is_second_aligned), BY_CHANNEL
    )
    per_sample = join_points(totals, series.filter(~is_second_aligned), BY_CHANNEL)
    return resample_per_series(
        per_second.unionByName(per_sample), [*_SERIES_KEYS, "every_nth"]
    )


def overlapping_labels(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labels on each request's channels that overlap its time range, bounds inclusive.

    ``shaded`` is true if the label uses the exact canonical channel name, which is required for it to be drawn.
    """

    def to_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        # Reversed bounds can also satisfy the overlap condition, but only against an interval containing their start.
        bounds = {
            "start_time": col(start_col),
            "end_time": greatest(start_col, end_col),
        }
        return materialize(
            df.dropna(subset=["channel_id", start_col, end_col]).withColumns(bounds)
        )

    parsed = parse_requests(requests).filter(~exists("channel_ids", isnull))
    series = parsed.select(
        "request_id",
        "range_start",
        "range_end",
        explode("channel_ids").alias("channel_id"),
    )
    channel_labels = labels.select(
        "label_seq",
        "channel_name",
        lenient_channel_id(col("channel_name")).alias("channel_id"),
        col("start_time").alias("label_start"),
        col("end_time").alias("label_end"),
    )
    request_ranges = to_intervals(series, "range_start", "range_end")
    candidates = join_overlaps(
        request_ranges,
        to_intervals(channel_labels, "label_start", "label_end"),
        BY_CHANNEL,
    )
    is_overlapping = (col("label_end") >= col("range_start")) & (
        col("label_start") <= col("range_end")
    )
    return candidates.filter(is_overlapping).select(
        "request_id",
        "label_seq",
        "channel_id",
        col("label_start").alias("start_time"),
        col("label_end").alias("end_time"),
        (col("channel_name") == channel_name(col("channel_id"))).alias("shaded"),
    )
