"""Tests that queries with a DuckDB equivalent also match a pandas or plain Python reference implementation."""

import itertools
import re

import numpy as np
import pandas as pd
import pytest

from telegrid.plans import anomalies, charts, datasets, grid, learning, profiles
from tests import plain
from tests.compare import assert_rows


def read_all_samples(data_dir):
    return pd.DataFrame(plain.table(data_dir, "telemetry")).replace(
        [np.inf, -np.inf], np.nan
    )


def compute_all_means(data_dir):
    means = plain.minute_means(plain.read_valid_samples(data_dir))
    return means.reindex(columns=sorted(set(read_all_samples(data_dir).channel_id)))


def get_split_slices(n_rows):
    bounds = itertools.pairwise([0, int(n_rows * 0.7), int(n_rows * 0.85), n_rows])
    return zip(("train", "val", "test"), itertools.starmap(slice, bounds), strict=True)


def zoom_levels(data_dir):
    samples = plain.read_valid_samples(data_dir)
    week_end = samples.ts.dt.to_period("W").dt.end_time
    month_start = samples.ts.dt.to_period("M").dt.start_time
    for rule, label in {
        "500ms": samples.ts.dt.floor("500ms"),
        "W": week_end.dt.floor("D"),
        "MS": month_start,
    }.items():
        bins = (
            samples.groupby(["channel_id", label])
            .reading.agg(["mean", "size"])
            .reset_index()
        )
        yield from ((rule, *row) for row in bins.itertuples(index=False))


def envelopes(data_dir):
    samples = plain.read_valid_samples(data_dir)
    micros = (samples.ts - samples.ts.min()) // pd.Timedelta(microseconds=1)
    buckets = samples.groupby(
        [
            "channel_id",
            (micros // (micros.max() // charts.CHART_COLUMNS + 1)).rename("column"),
        ]
    )
    return (
        buckets.agg({"ts": ["min", "max"], "reading": ["min", "max", "size"]})
        .reset_index()
        .itertuples(index=False)
    )


def setting_sweep(data_dir):
    for seconds, shape in itertools.product((10, 60, 300), datasets.CANDIDATE_SHAPES):
        bins = pd.DatetimeIndex(
            sorted(set(plain.read_valid_samples(data_dir).ts.dt.floor(f"{seconds}s")))
        )
        is_anomaly = plain.in_any_label(bins, plain.table(data_dir, "anomaly_labels"))
        for split, span in get_split_slices(len(bins)):
            starts = range(span.start, span.stop - shape.rows + 1, shape.stride)
            n_anomalous = sum(
                is_anomaly[start : start + shape.rows].mean() >= 0.5 for start in starts
            )
            yield seconds, shape.rows, shape.stride, split, len(starts), n_anomalous


def drift(data_dir):
    frame = plain.interpolate_gaps(compute_all_means(data_dir))
    train_rows = pd.concat(
        frame[span] for split, _, span in plain.windows(len(frame)) if split == "train"
    )
    z_scores = (frame - train_rows.mean()) / train_rows.std(ddof=0).clip(lower=1e-4)
    for split, span in get_split_slices(len(frame)):
        yield from (
            (split, channel, series.mean(), series.std(ddof=0))
            for channel, series in z_scores[span].items()
        )


def label_overlaps(data_dir):
    def parse_channel_id(text):
        return int(text) if re.fullmatch("[0-9]{1,18}", text) else None

    for request in plain.table(data_dir, "extract_requests"):
        entries = (
            entry.strip(" ") for entry in (request["channel_list"] or "").split(",")
        )
        requested_ids = set(map(parse_channel_id, filter(None, entries)))
        range_start = request["range_start"]
        range_end = request["range_end"]
        for label in (
            plain.table(data_dir, "anomaly_labels") if None not in requested_ids else []
        ):
            channel = parse_channel_id(
                (label["channel_name"] or "").replace("channel_", "").strip(" ")
            )
            start = label["start_time"]
            end = label["end_time"]
            if (
                channel in requested_ids
                and all((start, end, range_start, range_end))
                and end >= range_start
                and start <= range_end
            ):
                is_shaded = label["channel_name"] == f"channel_{channel}"
                yield request["request_id"], label[
                    "label_seq"
                ], channel, start, end, is_shaded


def persistence_errors(data_dir):
    frame = plain.interpolate_gaps(compute_all_means(data_dir)).dropna(axis=1)
    for split, pairs in itertools.groupby(
        plain.windows(len(frame), 90), lambda pair: pair[0]
    ):
        errors = pd.concat(
            frame[span][60:] - frame[span].iloc[59] for _, _, span in pairs
        )
        for channel, series in errors.items():
            yield split, channel, len(series) // 30, (
                series**2
            ).mean(), series.abs().mean(), np.sqrt((series**2).mean())


def held_values(data_dir):
    for channel, means in compute_all_means(data_dir).items():
        source_times = means.index.to_series().where(means.notna()).ffill().bfill()
        yield from zip(
            itertools.repeat(channel),
            means.index,
            means.ffill().bfill(),
            source_times,
            strict=False,
        )


def repeated_times(data_dir):
    stats = (
        read_all_samples(data_dir)
        .groupby(["channel_id", "ts"])
        .reading.agg(["size", "nunique", "min", "max"])
    )
    return stats[stats["size"] > 1].reset_index().itertuples(index=False)


def label_coverage(data_dir):
    samples = read_all_samples(data_dir)
    minutes = compute_all_means(data_dir).index
    for label in plain.table(data_dir, "anomaly_labels"):
        channel_times = samples.ts[
            samples.channel_id.map("channel_{}".format) == label["channel_name"]
        ]
        n_minutes, n_samples = (
            plain.in_any_label(pd.DatetimeIndex(times), [label]).sum()
            for times in (minutes, channel_times)
        )
        if not (label["start_time"] and label["end_time"]):
            yield label["label_seq"], "no_bounds", 0, 0
        elif label["end_time"] < label["start_time"]:
            yield label["label_seq"], "reversed", 0, 0
        else:
            yield label["label_seq"], (
                "visible" if n_minutes else "invisible"
            ), n_minutes, n_samples


@pytest.mark.parametrize(
    ("query", "plain_version"),
    [
        (grid.resample_zoom_levels, zoom_levels),
        (charts.channel_envelopes, envelopes),
        (datasets.window_setting_sweep, setting_sweep),
        (datasets.split_drift_report, drift),
        (charts.requested_label_overlaps, label_overlaps),
        (learning.persistence_forecast_errors, persistence_errors),
        (grid.gap_fill_hold, held_values),
        (profiles.duplicate_timestamps, repeated_times),
        (anomalies.label_coverage_audit, label_coverage),
    ],
    ids=lambda function: function.__name__,
)
def test_query_matches_reference_implementation(
    spark, mission_dir, query, plain_version
):
    expected = [
        tuple(None if pd.isna(value) else value for value in row)
        for row in plain_version(mission_dir)
    ]
    assert expected
    assert_rows(query(spark, mission_dir).toArrow(), expected, tolerance=1e-7)
