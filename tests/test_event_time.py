"""Watermarked streams match batch references regardless of micro-batching or restarts, and evict finalized state."""

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from telegrid.errors import ModelError, StorageError
from telegrid.models.detectors import LinearDetector
from telegrid.models.features import summary_width
from telegrid.operators.scaling import Scaling
from telegrid.plans import streams
from telegrid.sources.tables import Tables
from telegrid.streaming import row_windows
from telegrid.streaming.base import backfill, read_sample_stream
from telegrid.streaming.detection import StreamingDetector
from telegrid.streaming.frames import StreamingFrames
from telegrid.streaming.stretches import StreamingSessions
from tests import plain
from tests.compare import assert_rows
from tests.rows import at, make_samples, collect_sorted_tuples
from tests.stopping import ingest_rows, stopped_while_publishing

HOUR = pd.Timedelta(hours=1)
MINUTE = pd.Timedelta(minutes=1)
CHANNELS = (12, 13, 20, 75, 99)
LEVEL_WEIGHTS = np.array([0.5, -0.2, 3.0, 0.1, 4.0])


@contextmanager
def running(job):
    query = job.start(read_sample_stream(job.spark, f"{job.folder}/landing"))
    try:
        yield query
    finally:
        query.stop()


def read_state_store(job):
    return job.spark.read.format("statestore").load(f"{job.folder}/checkpoints/batches")


def on_time_minute_means(samples):
    delay = samples.received_at - samples.ts
    return plain.minute_means(samples[(delay >= 0 * HOUR) & (delay <= HOUR)])


def save_stub_detector(spark, folder, rows, stride, rule="1min"):
    """Save a stub model that weights only each channel's mean z-score and uses the channel ID as the scaling mean."""
    weights = np.pad(
        LEVEL_WEIGHTS, (0, summary_width(len(CHANNELS)) + 1 - len(CHANNELS))
    )
    settings = {
        "channel_ids": CHANNELS,
        "window_rows": rows,
        "stride": stride,
        "resample_rule": rule,
    }
    LinearDetector(
        weights, Scaling(CHANNELS, tuple(map(float, CHANNELS)), (2.0,) * 5), settings
    ).save(spark, folder)
    return folder


def test_minute_window_closes_after_one_hour_watermark_and_late_samples_count_as_dropped(
    spark, folder
):
    job = StreamingFrames(spark, folder)
    before_1970 = -30_000_000
    ingest_rows(
        job,
        [
            (9, before_1970, 7.0),
            (2, 0.5, 1.0),
            (1, 0, 4.0),
            (1, 0, 6.0),
            (1, 1, 2.0),
            (1, 61, 3.0),
        ],
    )
    closed_frames = [
        (at(before_1970), [9], [1], [7.0]),
        (at(0), [1, 2], [2, 1], [5.0, 1.0]),
    ]
    assert collect_sorted_tuples(job.result()) == closed_frames
    assert read_state_store(job).count() == 2

    late_rows = [(1, 0.9, 9.0), (1, 0.9, 9.0), (3, 0, 9.0), (1, -5, 9.0)]
    with stopped_while_publishing("frames", after=True):
        ingest_rows(
            job,
            [
                *late_rows,
                (1, 1.5, 4.0),
                (1, 500, 8.0),
                (1, 900, np.nan),
                (1, None, 1.0),
            ],
        )
    with running(job := StreamingFrames(spark, folder)) as query:
        query.processAllAvailable()
        assert read_state_store(job).count() == 1
        assert job.report() == {"arrived": 12, "counted": 7, "dropped": 4, "open": 1}
        job.close(query)
    later_frames = [
        (at(1), [1], [2], [3.0]),
        (at(61), [1], [1], [3.0]),
        (at(500), [1], [1], [8.0]),
    ]
    assert collect_sorted_tuples(job.result()) == closed_frames + later_frames
    assert collect_sorted_tuples(job.dropped()) == [(at(-5), 1), (at(0), 3)]


def test_session_is_emitted_after_channel_inactivity_gap(spark, folder):
    job = StreamingSessions(spark, folder)
    continuous_rows = [(2, minute, 1.0) for minute in range(-500, 71)]
    ingest_rows(
        job, [(1, -20, 9.0), (1, 0, 2.0), (1, 5, 3.0), (1, 5, 3.0), *continuous_rows]
    )
    first_session = (1, at(-20), at(-20), 1, 9.0, 9.0)
    assert collect_sorted_tuples(job.result()) == [first_session]

    at_gap_and_delay_limits = (1, 10, -1.0, 70)
    out_of_order = (3, -100, 0.0)
    invalid_rows = [(1, 11, 5.0, 72), (1, 12, 5.0, 11), (1, 13, np.nan), (1, None, 5.0)]
    with stopped_while_publishing("stretches", after=True):
        ingest_rows(
            job,
            [at_gap_and_delay_limits, out_of_order, *invalid_rows, (1, 15.01, 4.0, 71)],
        )
    with running(job := StreamingSessions(spark, folder)) as query:
        query.processAllAvailable()
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 3
        assert query._jsq.explainInternal(False).count("MergingSessions") == 2
        job.close(query)
    later_sessions = [
        (1, at(0), at(10), 4, -1.0, 3.0),
        (1, at(15.01), at(15.01), 1, 4.0, 4.0),
    ]
    assert collect_sorted_tuples(job.result()) == [
        first_session,
        *later_sessions,
        (2, at(-500), at(70), 571, 1.0, 1.0),
    ]
    excluded_counts = dict.fromkeys(
        ["received_late", "received_early", "no_reading", "no_time", "unpublished"], 1
    )
    assert job.report() == {"timely": 578, **excluded_counts}


def test_streaming_frames_count_all_on_time_samples_and_match_batch_when_complete(
    spark, given_dir, monkeypatch
):
    # With too few micro-batches, every late sample could arrive in the same batch as the rest of its minute.
    monkeypatch.setattr("telegrid.streaming.base.LEAST_BATCHES", 7)
    samples = plain.read_valid_samples(given_dir).assign(
        minute=lambda df: df.ts.dt.floor("min")
    )
    max_event_time = samples.received_at.map(
        samples.groupby("received_at").ts.max().cummax()
    )
    cells = samples.assign(
        timely=samples.minute + MINUTE + HOUR > max_event_time
    ).groupby(["minute", "channel_id"])
    expected = cells.agg(
        n_all=("reading", "size"),
        n_timely=("timely", "sum"),
        batch_mean=("reading", "mean"),
    )

    frames = streams.stream_minute_frames(spark, given_dir).toArrow().to_pandas()
    assert frames.minute_start.is_unique
    assert all((np.diff(channel_ids) > 0).all() for channel_ids in frames.channel_ids)
    actual = (
        frames.explode(list(frames.columns[1:]))
        .set_index(["minute_start", "channel_ids"])
        .astype(float)
    )
    assert actual.index.isin(expected.index).all()
    actual = actual.reindex(expected.index).fillna(0)
    assert actual.n_readings.between(expected.n_timely, expected.n_all).all()
    assert actual.n_readings.sum() < len(samples)
    is_complete = actual.n_readings == expected.n_all
    np.testing.assert_allclose(
        actual.mean_readings[is_complete], expected.batch_mean[is_complete]
    )


@pytest.mark.parametrize(("rows", "stride", "n_batches"), [(60, 30, 3), (4, 7, 5)])
def test_streaming_windows_match_causal_batch_reference_after_restart(
    spark, awkward_dir, folder, monkeypatch, rows, stride, n_batches
):
    monkeypatch.setattr(row_windows, "WINDOWS_PER_MESSAGE", 3)
    samples = Tables(spark, awkward_dir).samples
    model_dir = save_stub_detector(spark, f"{folder}/model", rows, stride)
    with stopped_while_publishing("windows", after=True):
        backfill(
            samples,
            StreamingDetector(spark, model_dir, folder),
            batch_bytes=32 * samples.count() // n_batches + 1,
        )
    backfill(
        samples, job := StreamingDetector(spark, model_dir, folder), finish=job.close
    )

    frame = (
        on_time_minute_means(plain.read_valid_samples(awkward_dir))
        .reindex(columns=CHANNELS)
        .ffill()
    )
    expected = []
    for window_id, start in enumerate(range(0, len(frame) - rows + 1, stride)):
        window = frame[start : start + rows]
        mean_z_scores = ((window - CHANNELS) / 2).fillna(0).clip(-8, 8).mean()
        x = window.astype(object).where(window.notna(), None).to_numpy().tolist()
        expected.append(
            (
                window_id,
                window.index[0],
                window.index[-1],
                x,
                plain.sigmoid(mean_z_scores @ LEVEL_WEIGHTS),
            )
        )
    assert_rows(job.result().toArrow(), expected, tolerance=1e-5)

    raw_samples = pd.DataFrame(plain.table(awkward_dir, "telemetry"))
    delay = raw_samples.received_at - raw_samples.ts
    reasons = {
        "no_time": delay.isna(),
        "received_early": delay < 0 * HOUR,
        "received_late": delay > HOUR,
    }
    assert collect_sorted_tuples(job.quarantine().groupBy("reason").count()) == [
        (name, mask.sum()) for name, mask in reasons.items()
    ]
    assert job.dropped().isEmpty()


def test_timers_emit_windows_while_stream_runs_and_state_stays_bounded(spark, folder):
    job = StreamingDetector(
        spark, save_stub_detector(spark, f"{folder}/model", 4, 2), folder
    )
    ingest_rows(job, [(12, minute, float(minute)) for minute in range(1_000)])
    assert job.result().count() == (939 - 4) // 2 + 1
    states = [row.value.groupState for row in read_state_store(job).collect()]
    assert len(states) == len(CHANNELS) + 1
    assert {
        (len(state.open_bins), len(state.ring), state.n_rows) for state in states
    } == {(61 * 24, 4 * 16, 939)}

    published = collect_sorted_tuples(job.result())
    ingest_rows(
        job,
        [
            (12, 938, -1.0),
            (12, 938, -2.0),
            (7, 3, 0.0),
            (12, 939, 941.0),
            (13, 1_000, 0.0),
        ],
    )
    *earlier_windows, latest_window = collect_sorted_tuples(job.result())
    assert earlier_windows == published
    assert [row[0] for row in latest_window[3]] == [936, 937, 938, 940]
    assert collect_sorted_tuples(job.dropped()) == [(12, at(938), 2), (None, at(3), 1)]

    job.detector = replace(job.detector, settings=job.detector.settings | {"stride": 3})
    with pytest.raises(StorageError, match="other window_settings"):
        job.prepare(make_samples(spark, []))


def test_streaming_rejects_model_whose_bin_alignment_depends_on_first_sample(
    spark, folder
):
    with pytest.raises(ModelError, match="divide a day"):
        StreamingDetector(
            spark, save_stub_detector(spark, folder, 4, 2, "7min"), folder
        )


def test_model_trained_on_historical_data_detects_anomalies_in_stream(spark, large_dir):
    scored = (
        streams.stream_trained_detector(spark, large_dir)
        .drop("x")
        .orderBy("window_id")
        .toArrow()
        .to_pandas()
    )
    minutes = on_time_minute_means(
        plain.read_valid_samples(large_dir).query("ts >= '2022-01-01'")
    ).index
    anomalous = plain.in_any_label(minutes, plain.table(large_dir, "anomaly_labels"))
    starts = range(0, len(minutes) - 59, 30)
    assert list(scored.first_minute) == list(minutes[starts])
    assert (
        plain.auroc(
            scored.score,
            [anomalous[start : start + 60].sum() >= 30 for start in starts],
        )
        > 0.85
    )
