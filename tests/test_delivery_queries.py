"""Queries over delivered files match reference implementations that read the files one by one."""

import io
import re
import zipfile
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd

from telegrid.plans import datasets, datasets_sql, grid_sql, streams, upserts
from tests import plain
from tests.compare import assert_rows, run_sql

LABEL_COLUMNS = {"ID", "Channel", "StartTime", "EndTime"}


def _first_invalid_record_no(records):
    invalid = (
        any(
            r[name] and not plain.parse_timestamp(r[name])
            for name in ("StartTime", "EndTime")
        )
        for r in records
    )
    return next(
        (record_no for record_no, is_invalid in enumerate(invalid, 1) if is_invalid),
        None,
    )


def _read_delivered_labels(data_dir):
    rows = []
    for delivery, csv in plain.side_tables(data_dir, "labels.csv").items():
        for record_no, record in enumerate(
            csv[1] if csv and set(csv[0]) >= LABEL_COLUMNS else [], 1
        ):
            digits = (record["Channel"] or "").replace("channel_", "").strip(" ")
            channel = int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None
            times = plain.parse_timestamp(record["StartTime"]), plain.parse_timestamp(
                record["EndTime"]
            )
            rows.append(
                (delivery, record_no, record["ID"], record["Channel"], channel, *times)
            )
    return rows


def _in_any_interval(ts, intervals):
    return any(start and end and start <= ts <= end for start, end in intervals)


def test_build_dataset_from_store(spark, given_dir):
    columns = ["delivery_id", "channel_id", "record_no", "ts", "reading"]
    samples = pd.DataFrame(plain.read_archive_samples(given_dir), columns=columns)
    frame = plain.interpolate_gaps(plain.minute_means(samples.dropna())).reindex(
        columns=sorted(set(samples.channel_id))
    )
    label_files = plain.side_tables(given_dir, "labels.csv")
    labels = (
        label
        for label in _read_delivered_labels(given_dir)
        if not _first_invalid_record_no(label_files[label[0]][1])
    )
    anomalous = plain.in_any_label(
        frame.index,
        [{"start_time": label[-2], "end_time": label[-1]} for label in labels],
    )
    windows = plain.windows(len(frame))
    train = np.concatenate(
        [frame.to_numpy()[rows] for split, _, rows in windows if split == "train"]
    )
    scaled = (frame.to_numpy() - train.mean(axis=0)) / train.std(axis=0).clip(1e-4)
    scaled = np.where(np.isnan(scaled), None, scaled)
    expected = [
        (
            *key,
            frame.index[rows][0],
            scaled[rows].T.tolist(),
            int(anomalous[rows].sum() >= 30),
        )
        for *key, rows in windows
    ]
    assert_rows(datasets.build_dataset_from_store(spark, given_dir).toArrow(), expected)


def test_catalogue_csv_upsert(spark, mission_dir):
    existing = sorted(
        plain.table(mission_dir, "anomaly_types"), key=lambda entry: -entry["type_seq"]
    )
    entries = {
        entry["anomaly_id"]: (entry["class_name"], entry["subclass_name"], None)
        for entry in existing
    }
    for delivery, csv in sorted(
        plain.side_tables(mission_dir, "anomaly_types.csv").items()
    ):
        if csv and {"ID", "Class", "Subclass"} <= set(csv[0]):
            entries |= {
                record["ID"]: (record["Class"], record["Subclass"], delivery)
                for record in reversed(csv[1])
            }
    expected = [
        (anomaly_id, *entry)
        for anomaly_id, entry in entries.items()
        if anomaly_id is not None
    ]
    assert_rows(upserts.catalogue_csv_upsert(spark, mission_dir).toArrow(), expected)


def test_delivery_sample_merge(spark, mission_dir):
    existing = plain.read_valid_samples(mission_dir).sort_values(
        ["received_at", "reading"]
    )
    merged = {
        (row.channel_id, row.ts.to_pydatetime()): (row.reading, None)
        for row in existing.itertuples()
    }
    for delivery, channel, _, ts, reading in sorted(
        plain.read_archive_samples(mission_dir)
    ):
        if reading is not None:
            merged[channel, ts] = reading, delivery
    expected = [(*key, *value) for key, value in merged.items()]
    assert_rows(upserts.delivery_sample_merge(spark, mission_dir).toArrow(), expected)


def test_relabel_cached_windows(spark, mission_dir):
    intervals = [
        (label["start_time"], label["end_time"])
        for label in plain.table(mission_dir, "anomaly_labels")
    ]
    intervals += [label[-2:] for label in _read_delivered_labels(mission_dir)]
    minutes = sorted(
        run_sql(mission_dir, grid_sql.TIMELINE_SPLITS)["minute_start"].to_pylist()
    )
    anomalous = pd.Series(
        [_in_any_interval(minute, intervals) for minute in minutes], minutes
    )
    expected = []
    for window in run_sql(mission_dir, datasets_sql.WINDOW_BINARY_LABELS).to_pylist():
        label = int(
            anomalous[window["first_minute"] : window["last_minute"]].sum() >= 30
        )
        expected.append(
            (
                window["split"],
                window["window_id"],
                window["label"],
                label,
                label != window["label"],
            )
        )
    assert_rows(upserts.relabel_cached_windows(spark, mission_dir).toArrow(), expected)


def test_stream_archive_ingest(spark, mission_dir):
    expected = []
    for channel, group in groupby(
        sorted(plain.read_archive_samples(mission_dir), key=itemgetter(1)),
        key=itemgetter(1),
    ):
        delivery_ids, _, _, times, _ = zip(*group, strict=True)
        expected.append(
            (channel, len(set(delivery_ids)), len(times), min(times), max(times))
        )
    assert_rows(streams.stream_archive_ingest(spark, mission_dir).toArrow(), expected)
