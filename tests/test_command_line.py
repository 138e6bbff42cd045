"""End-to-end tests of the CLI commands against a folder of raw files in the mission delivery format."""

import io
import json
import pickle
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import size

from telegrid.cli import main
from telegrid.jobs.delivery_profile import DeliveryProfile
from telegrid.jobs.feed import read_batches
from telegrid.jobs.ingest import ArchiveStore
from telegrid.jobs.refresh import RefreshableCache
from telegrid.sources import deliveries
from telegrid.streaming.monitoring import ChannelStatus
from tests.awkward import build_zip
from tests.rows import at, make_samples, collect_sorted_tuples

MINUTES = 120
SHORT_WINDOW_ARGS = ["--window", "5", "--stride", "5"]
LABELS = "ID,Channel,StartTime,EndTime\na,channel_1,2020-01-01T00:10:00Z,2020-01-01T00:29:00Z\n"


@pytest.fixture
def root(tmp_path):
    """Write the same series to three channels: as CSV, as timezone-aware Parquet, and as a pickled DataFrame."""
    root = tmp_path / "ground station" / "delivery_1"
    (root / "channels").mkdir(parents=True)
    times = pd.date_range(at(0), periods=MINUTES, freq="min", name="datetime")
    series = pd.DataFrame({"value": np.arange(MINUTES) / 7}, times)
    parquet = io.BytesIO()
    series.tz_localize("UTC").tz_convert("Asia/Tokyo").to_parquet(parquet)
    for channel, content in enumerate(
        [series.to_csv(), parquet.getvalue(), pickle.dumps(series)], 1
    ):
        (root / "channels" / f"channel_{channel}.zip").write_bytes(
            build_zip(member=content)
        )
    (root / "labels.csv").write_text(LABELS)
    (root / "anomaly_types.csv").write_text("ID,Class,Subclass\na,Drift,Slow\n")
    return str(root)


@pytest.fixture
def opened(tmp_path, monkeypatch):
    """Return a callable that lists the names of the archives opened by Spark tasks so far."""
    (log_path := tmp_path / "opened.txt").touch()

    def open_and_log(file_system, path):
        with open(log_path, "a") as log_file:
            print(path.rpartition("/")[2], file=log_file)
        return file_system.open_input_file(path)

    monkeypatch.setattr(deliveries, "_open", open_and_log)
    return lambda: sorted(
        name for name in log_path.read_text().split() if name.endswith(".zip")
    )


def test_train_then_score(spark, root, folder):
    options = [
        "--allow-pickle",
        "--full-span",
        "--window",
        "4",
        "--stride",
        "2",
        "--epochs",
        "2",
        "--rule",
        "",
    ]
    main(["train", root, f"{folder}/model", *options, "--cache", f"{folder}/windows"])
    main(
        [
            "score",
            f"{folder}/windows",
            f"{folder}/scores",
            "--model-dir",
            f"{folder}/model",
        ]
    )
    expected, actual = (
        collect_sorted_tuples(spark.read.parquet(f"{folder}/{name}"), "score")
        for name in ("model/scores", "scores")
    )
    np.testing.assert_allclose(actual, expected)

    Path(root, "labels.csv").write_text("")
    main(
        [
            "score",
            root,
            f"{folder}/unlabelled",
            "--allow-pickle",
            "--model-dir",
            f"{folder}/model",
        ]
    )
    assert spark.read.parquet(f"{folder}/unlabelled/scores").count() == MINUTES // 2 - 1


def test_extract_reports_missing_channels_and_works_without_labels(spark, root, folder):
    range_args = [
        "--start",
        "2020-01-01T01:08:00+01:00",
        "--end",
        "2020-01-01T00:12:00Z",
    ]
    main(["extract", root, folder, "--channels", "1,99", *range_args, "--every", "2"])
    points = pd.read_parquet(f"{folder}/points")
    assert list(zip(points.ts, points.shaded_1, strict=True)) == [
        (at(8), False),
        (at(10), True),
        (at(12), True),
    ]
    expected_report = {
        "points_per_channel": {"1": 3},
        "missing_channels": [99],
        "overlapping_labels": 1,
    }
    assert json.loads(Path(folder, "report.json").read_text()) == expected_report

    Path(root, "labels.csv").write_text("")
    main(
        [
            "extract",
            root,
            f"{folder}/plain",
            "--channels",
            "2",
            *range_args,
            "--rule",
            "7min",
        ]
    )
    assert not pd.read_parquet(f"{folder}/plain/points").shaded_2.any()


def test_preview_shows_requested_channel(spark, root, folder, capsys, opened):
    main(["preview", root, folder, "--sample-channel", "2"])
    assert opened() == ["channel_2.zip"]
    assert "channel_2.zip" in capsys.readouterr().out
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/sample_files"), "file_name"
    ) == [("channel_2.zip",)]
    columns = collect_sorted_tuples(
        spark.read.parquet(f"{folder}/sample_columns"), "column_name", "type", "count"
    )
    assert columns == [("time", "time", MINUTES), ("value", "number", MINUTES)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/sample_heads"), "ts"
    ) == [(at(minute),) for minute in range(5)]


def test_ingest_quarantines_pickle_by_default(spark, root, folder):
    main(["ingest", str(Path(root).parent), folder])
    store = ArchiveStore(spark, f"{folder}/archives")
    assert store.samples.read().count() == 2 * MINUTES
    assert collect_sorted_tuples(store.quarantine.read()) == [
        (1, "channel_3.zip", "unreadable")
    ]


def test_compacted_store_works_as_data_root_for_feed_refresh_and_export(
    spark, root, folder
):
    main(["compact", root, store := f"{folder}/store", "--allow-pickle"])
    main(
        [
            "feed",
            store,
            f"{folder}/feed",
            *SHORT_WINDOW_ARGS,
            "--full-span",
            "--epochs",
            "2",
            "--cache",
            "memory",
        ]
    )
    assert [batch.features.shape for batch in read_batches(f"{folder}/feed")] == [
        (16, 5, 3)
    ] * 2
    main(
        [
            "build",
            store,
            f"{folder}/windows",
            *SHORT_WINDOW_ARGS,
            "--full-span",
            "--refreshable",
            "--channel-first",
        ]
    )
    main(["refresh", store, f"{folder}/windows", "--change", "every sample once more"])
    diff = RefreshableCache(spark, f"{folder}/windows").compared_with(1)
    assert collect_sorted_tuples(diff, "outcome", size("x")) == [("kept", 3)] * 22
    main(["export", store, f"{folder}/copy/delivery_1"])
    main(["profile", f"{folder}/copy", f"{folder}/profile"])
    profile = DeliveryProfile(spark, f"{folder}/profile").read()
    assert (
        collect_sorted_tuples(profile, "n_samples", "gap_quantiles")
        == [(MINUTES, [60.0] * 3)] * 3
    )


@pytest.mark.usefixtures("spark")
def test_missing_folder_exits_with_error_message(folder):
    with pytest.raises(SystemExit, match="There is no folder"):
        main(["build", f"{folder}/nowhere", folder])


def test_stream_processes_new_files_on_each_run(spark, given_dir, folder):
    for minute in (1, 2):
        make_samples(spark, [(7, minute, float(minute))]).write.mode("append").parquet(
            f"{folder}/landing"
        )
        main(
            [
                "stream",
                given_dir,
                f"{folder}/job",
                "--table",
                "status",
                "--landing",
                f"{folder}/landing",
            ]
        )
    assert collect_sorted_tuples(ChannelStatus(spark, f"{folder}/job").result()) == [
        (7, 2, 2, at(2), 2.0)
    ]


def test_predefined_query_runs_by_name(spark, given_dir, folder, capsys):
    main(["query", given_dir, folder, "--name", "profiles.channel_head"])
    assert spark.read.parquet(folder).columns == [
        "channel_id",
        "row_no",
        "ts",
        "reading",
    ]
    with pytest.raises(SystemExit):
        main(["query", given_dir, folder, "--name", "profiles.nonsense"])
    assert "there is no query" in capsys.readouterr().err
