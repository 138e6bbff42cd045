"""Backfills that run the streaming jobs over all received mission data and return their final tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from telegrid.jobs.classification import train_binary
from telegrid.plans.standard import MINUTE_COLUMN_RENAMES, is_history, minute_start
from telegrid.sources import files
from telegrid.sources.deliveries import DeliveryFolders
from telegrid.sources.tables import Tables
from telegrid.streaming.archives import ArchiveTotals, read_archive_stream
from telegrid.streaming.base import BATCH_BYTES, LEAST_BATCHES, backfill
from telegrid.streaming.detection import StreamingDetector
from telegrid.streaming.frames import StreamingFrames
from telegrid.streaming.means import FinalizedMeans, StreamingMeans
from telegrid.streaming.monitoring import AlarmEpisodes, ChannelStatus, LabeledSamples
from telegrid.streaming.scoring import WindowScores
from telegrid.streaming.stretches import StreamingSessions
from telegrid.workspace import new_run_path


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-minute means as samples arrive, with no limit on lateness."""
    job = StreamingMeans(spark, new_run_path(spark, "live-means"))
    backfill(Tables(spark, data_dir).samples, job)
    return job.result().select(
        "channel_id", minute_start(), col("reading").alias("mean_reading"), "n_readings"
    )


def stream_timely_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-minute mean once, excluding samples that arrive more than an hour late."""
    job = FinalizedMeans(spark, new_run_path(spark, "final-means"))
    backfill(Tables(spark, data_dir).samples, job)
    job.close()
    return job.result()


def stream_minute_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-minute frame of all channels, emitting each minute once event time is an hour past its end.

    Writes the number of samples that arrived too late to ``report.json`` in the job's folder.
    """
    job = StreamingFrames(spark, new_run_path(spark, "live-frames"))
    backfill(Tables(spark, data_dir).samples, job, finish=job.close)
    files.write_json(spark, f"{job.folder}/report.json", job.report())
    return job.result().withColumnRenamed("ts", "minute_start")


def stream_channel_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each channel's on-time readings into sessions, emitting each after a gap of more than five minutes.

    Writes the number of excluded samples, by reason, to ``report.json`` in the job's folder.
    """
    job = StreamingSessions(spark, new_run_path(spark, "live-stretches"))
    backfill(Tables(spark, data_dir).samples, job, finish=job.close)
    files.write_json(spark, f"{job.folder}/report.json", job.report())
    return job.result()


def stream_trained_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on pre-2022 samples, then window and score the stream of later samples without lookahead."""
    tables = Tables(spark, data_dir)
    run_path = new_run_path(spark, "live-detector")
    train_binary(
        tables.samples.filter(is_history()), tables.labels, f"{run_path}/model"
    )
    job = StreamingDetector(spark, f"{run_path}/model", f"{run_path}/stream")
    backfill(
        tables.samples.filter(~is_history() | col("ts").isNull()), job, finish=job.close
    )
    return job.result().withColumnsRenamed(MINUTE_COLUMN_RENAMES)


def stream_channel_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with each channel's latest reading and running counts."""
    job = ChannelStatus(spark, new_run_path(spark, "channel-status"))
    backfill(Tables(spark, data_dir).samples, job)
    return job.result()


def stream_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes where a channel's readings deviate from nominal by more than three times its ``spread``."""
    tables = Tables(spark, data_dir)
    job = AlarmEpisodes(tables.channels, new_run_path(spark, "alarm-episodes"))
    backfill(tables.samples, job)
    return job.result()


def stream_label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed sample with the known anomaly and class active at its timestamp."""
    tables = Tables(spark, data_dir)
    job = LabeledSamples(
        tables.labels, tables.catalogue, new_run_path(spark, "tagged-samples")
    )
    backfill(tables.samples, job)
    return job.result()


def stream_window_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score windows aligned to the hour and half hour with the stored classifier, updating as late samples arrive."""
    tables = Tables(spark, data_dir)
    job = WindowScores(
        tables.channels, tables.layers, new_run_path(spark, "window-scores")
    )
    backfill(tables.samples, job)
    return job.result()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives from the delivery folders as a file stream and return per-channel totals."""
    archives = Tables(spark, data_dir).archives
    run_path = new_run_path(spark, "archive-stream")
    job = ArchiveTotals(
        DeliveryFolders.restore(f"{run_path}/landing", archives), run_path
    )
    total_bytes, max_file_bytes = (
        archives.agg(F.sum(length("payload")), F.max(length("payload")))
        .fillna(0)
        .first()
    )
    batch_bytes = min(BATCH_BYTES, total_bytes // LEAST_BATCHES + max_file_bytes + 1)
    job.catch_up(
        read_archive_stream(
            job.landing, f"{run_path}/index", maxBytesPerTrigger=batch_bytes
        )
    )
    return job.result()
