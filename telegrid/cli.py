"""Command line for the main jobs. A data root holds Parquet tables, raw channel archives or what ingest wrote."""

import argparse
import json
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from telegrid.errors import MissingDataError, ModelError, TelegridError
from telegrid.jobs.boosted import train_boosted
from telegrid.jobs.classification import predict_binary, score_samples, train_on_cache
from telegrid.jobs.dataset import (
    LABEL_MODES,
    DatasetSpec,
    MemoryCache,
    WindowCache,
    build_mission_dataset,
)
from telegrid.jobs.delivery_profile import DeliveryProfile
from telegrid.jobs.extracts import write_chart_extract
from telegrid.jobs.feed import TrainingFeed
from telegrid.jobs.ingest import ArchiveStore, LabelStore, ingest_deliveries
from telegrid.jobs.preview import preview
from telegrid.jobs.refresh import RefreshableCache
from telegrid.models.boosting import Boosting
from telegrid.models.descent import EPOCHS
from telegrid.operators.timeline import SplitShares
from telegrid.operators.windows import BATCH_SIZE, WindowShape
from telegrid.session import create_session
from telegrid.sources import files, ingested
from telegrid.sources.deliveries import DeliveryFolders, filter_archives
from telegrid.sources.mission import Mission, RawFolder, open_mission
from telegrid.sources.mission_export import export_mission_folder
from telegrid.sources.sorted_store import SortedStore
from telegrid.sources.tables import SCHEMAS, Tables
from telegrid.streaming.base import StreamJob, read_sample_stream
from telegrid.streaming.detection import StreamingDetector
from telegrid.streaming.frames import StreamingFrames
from telegrid.streaming.means import FinalizedMeans, StreamingMeans
from telegrid.streaming.monitoring import AlarmEpisodes, ChannelStatus, LabeledSamples
from telegrid.streaming.scoring import WindowScores
from telegrid.streaming.stretches import StreamingSessions
from telegrid.workspace import create_local_df

_STREAM_JOBS: dict[str, Callable[[Tables, argparse.Namespace], StreamJob]] = {
    "means": lambda tables, args: StreamingMeans(tables.spark, args.out),
    "final-means": lambda tables, args: FinalizedMeans(tables.spark, args.out),
    "frames": lambda tables, args: StreamingFrames(tables.spark, args.out),
    "stretches": lambda tables, args: StreamingSessions(tables.spark, args.out),
    "status": lambda tables, args: ChannelStatus(tables.spark, args.out),
    "alarms": lambda tables, args: AlarmEpisodes(tables.channels, args.out),
    "tags": lambda tables, args: LabeledSamples(
        tables.labels, tables.catalogue, args.out
    ),
    "scores": lambda tables, args: WindowScores(
        tables.channels, tables.layers, args.out
    ),
    "detections": lambda tables, args: StreamingDetector(
        tables.spark, args.model_dir, args.out
    ),
}


def _show(rows: DataFrame) -> None:
    rows.show(truncate=100)


def _open_mission_from_args(
    spark: SparkSession, args: argparse.Namespace, *, strict: bool = True
) -> Mission:
    return open_mission(
        spark,
        args.data_root,
        channel_ids=args.channels,
        allow_pickle=args.allow_pickle,
        strict=strict,
    )


def _build_dataset_spec(args: argparse.Namespace, *layout: str | bool) -> DatasetSpec:
    shape = WindowShape(args.window, args.stride)
    shares = SplitShares(*args.splits)
    return DatasetSpec(
        args.channels,
        args.start,
        args.end,
        args.full_span,
        args.rule,
        shape,
        shares,
        *layout,
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the channel files, inspect one of them and show the side tables."""
    mission = open_mission(spark, args.data_root)
    if not isinstance(mission, Tables | RawFolder):
        raise MissingDataError(
            f"{args.data_root} holds stored tables, not delivered files to preview."
        )
    _show(
        preview(
            mission.archives,
            mission.side_files,
            args.out,
            args.sample_channel,
            allow_pickle=args.allow_pickle,
        )
    )
    for report in ("sample_files", "sample_columns", "sample_heads", "side_tables"):
        _show(spark.read.parquet(f"{args.out}/{report}"))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files that are new in the delivery_<id> folders below the data root. The output is a data root."""
    ingest_deliveries(
        DeliveryFolders(spark, args.data_root), args.out, allow_pickle=args.allow_pickle
    )
    archives = ArchiveStore(spark, f"{args.out}/{ingested.ARCHIVES}")
    _show(archives.quarantine.read().groupBy("reason").count())
    _show(archives.ignored())
    _show(
        LabelStore(spark, f"{args.out}/{ingested.LABELS}")
        .ledger.read()
        .groupBy("status")
        .count()
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the archives that are new in the delivery_<id> folders to each channel's profile of gaps and readings."""
    profile = DeliveryProfile(spark, args.out)
    profile.update(
        filter_archives(DeliveryFolders(spark, args.data_root).listing()),
        allow_pickle=args.allow_pickle,
    )
    _show(profile.read())
    _show(profile.rejected())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the samples in time order, so that narrow ranges read little. The output is a data root."""
    mission = open_mission(spark, args.data_root, allow_pickle=args.allow_pickle)
    (store := SortedStore(spark, args.out)).compact(
        mission.samples, mission.labels, mission.catalogue
    )
    _show(store.index())


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the samples as one zipped Parquet file per channel."""
    export_mission_folder(
        open_mission(spark, args.data_root, allow_pickle=args.allow_pickle).samples,
        args.out,
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the chart-ready table of some channels over a time range."""
    mission = _open_mission_from_args(spark, args, strict=False)
    try:
        labels = mission.labels
    except MissingDataError as error:
        print(f"{error} Nothing is shaded.")
        labels = create_local_df(spark, [], SCHEMAS["anomaly_labels"])
    write_chart_extract(
        mission.samples,
        labels,
        args.channels,
        args.start,
        args.end,
        args.out,
        args.rule,
        args.every,
    )
    print(json.dumps(files.read_json(spark, f"{args.out}/report.json"), indent=1))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, or resume building, the cached train, val and test windows."""
    spec = _build_dataset_spec(args, args.label_mode, args.z_scored, args.channel_first)
    mission = _open_mission_from_args(spark, args)
    if args.refreshable:
        catalogue = None if spec.label_mode == "binary" else mission.catalogue
        (dataset := RefreshableCache(spark, args.out)).create(
            mission.samples, mission.labels, catalogue, spec
        )
    else:
        dataset = build_mission_dataset(spark, mission, spec, args.out)
    _show(dataset.summary())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a data root's samples to a dataset that was built with --refreshable, rewriting only what they affect."""
    mission = open_mission(spark, args.data_root, allow_pickle=args.allow_pickle)
    (cache := RefreshableCache(spark, args.out)).refresh(mission.samples, args.change)
    _show(cache.summary())


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write epochs of z-scored training windows, each in a new order, for a trainer of your own to read."""
    spec = _build_dataset_spec(args, "binary", True, args.channel_first)
    mission = _open_mission_from_args(spark, args)
    with ExitStack() as held:
        if args.cache == "memory":
            dataset = held.enter_context(
                MemoryCache(mission.samples, mission.labels, None, spec)
            )
        else:
            dataset = build_mission_dataset(
                spark, mission, spec, args.cache or f"{args.out}/dataset"
            )
        feed = TrainingFeed(dataset, args.out, args.batch_size, args.seed)
        for epoch_no in range(1, args.epochs + 1):
            feed.deliver([epoch_no])


def _boost(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save boosted trees on the standard windows of all samples."""
    mission = open_mission(spark, args.data_root, allow_pickle=args.allow_pickle)
    if train_boosted(
        mission.samples, mission.labels, args.out, Boosting(args.rounds)
    ).isEmpty():
        raise MissingDataError(
            "There is no training window: the timeline is too short."
        )
    print(json.dumps(files.read_json(spark, f"{args.out}/report.json"), indent=1))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a binary anomaly classifier."""
    cache = build_mission_dataset(
        spark,
        _open_mission_from_args(spark, args),
        _build_dataset_spec(args),
        args.cache or f"{args.out}/dataset",
    )
    train_on_cache(cache, args.out, args.epochs)
    report = files.read_json(spark, f"{args.out}/report.json")
    print(
        json.dumps({key: report[key] for key in ("label_counts", "metrics")}, indent=1)
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a data root's samples, which need no labels, or a built dataset with a trained classifier."""
    if (dataset := WindowCache(spark, args.data_root)).is_finished():
        scores = files.write_table(predict_binary(dataset, args.model_dir), args.out)
    else:
        mission = open_mission(spark, args.data_root, allow_pickle=args.allow_pickle)
        scores = score_samples(mission.samples, args.model_dir, args.out)
        print(json.dumps(files.read_json(spark, f"{args.out}/report.json")))
    _show(scores.groupBy("prediction").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the samples that land as Parquet files in a folder."""
    if args.table == "detections" and not args.model_dir:
        raise ModelError(
            "Detections need --model-dir, the output folder of a training run."
        )
    job = _STREAM_JOBS[args.table](Tables(spark, args.data_root), args)
    samples = read_sample_stream(spark, args.landing)
    if args.every:
        job.start(samples, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(samples)
        _show(job.result())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a ready-made query over a folder of Parquet tables."""
    _show(files.write_table(args.name(spark, args.data_root), args.out))


def _plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"telegrid.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _channel_list(text: str) -> list[int]:
    return [int(entry) for entry in text.replace(",", " ").split()]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_root")
    common.add_argument("out", help="folder for the results")
    common.add_argument(
        "--allow-pickle",
        action="store_true",
        help="read pickled archives, which can run code",
    )

    dataset = argparse.ArgumentParser(add_help=False)
    dataset.add_argument(
        "--channels", type=_channel_list, help="such as 12,13,16; all if left out"
    )
    dataset.add_argument(
        "--start", help="ISO time; the start of the first label if left out"
    )
    dataset.add_argument(
        "--end", help="ISO time; the end of the last label if left out"
    )
    dataset.add_argument(
        "--full-span",
        action="store_true",
        help="without start and end, use all samples",
    )
    dataset.add_argument(
        "--rule",
        default="1min",
        help="such as 500ms, 7min, W or MS; empty keeps the raw times",
    )
    dataset.add_argument("--window", type=int, default=WindowShape.rows)
    dataset.add_argument("--stride", type=int, default=WindowShape.stride)
    dataset.add_argument(
        "--splits", type=float, nargs=2, default=(), metavar=("TRAIN", "VAL")
    )

    parser = argparse.ArgumentParser(prog="telegrid", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        job: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, parents=[common, *parents]
        )
        own.set_defaults(job=job)
        return own

    command(_preview).add_argument("--sample-channel", type=int, default=1)
    for plain in (_ingest, _profile, _compact, _export):
        command(plain)
    extract = command(_extract)
    extract.add_argument("--channels", type=_channel_list, required=True)
    extract.add_argument("--start", required=True)
    extract.add_argument("--end", required=True)
    extract.add_argument("--rule", help="such as 500ms, 7min, W or MS")
    extract.add_argument(
        "--every", type=int, default=1, help="keep every Nth point of each channel"
    )
    build = command(_build, dataset)
    build.add_argument("--label-mode", choices=LABEL_MODES, default="binary")
    build.add_argument(
        "--z-scored",
        action="store_true",
        help="scale by the statistics of the training windows",
    )
    build.add_argument(
        "--channel-first", action="store_true", help="store x[channel][row]"
    )
    build.add_argument(
        "--refreshable", action="store_true", help="keep what the refresh command needs"
    )
    command(_refresh).add_argument(
        "--change", required=True, help="a name under which these samples count once"
    )
    feed = command(_feed, dataset)
    feed.add_argument("--epochs", type=int, default=EPOCHS)
    feed.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    feed.add_argument("--seed", type=int, default=0)
    feed.add_argument(
        "--channel-first", action="store_true", help="hand over x[channel][row]"
    )
    feed.add_argument(
        "--cache", help="'memory', or a dataset folder to share between runs"
    )
    command(_boost).add_argument("--rounds", type=int, default=Boosting.rounds)
    train = command(_train, dataset)
    train.add_argument("--epochs", type=int, default=EPOCHS)
    train.add_argument("--cache", help="dataset folder to share between runs")
    command(_score).add_argument(
        "--model-dir", required=True, help="the output folder of a training run"
    )
    stream = command(_stream)
    stream.add_argument("--table", choices=_STREAM_JOBS, required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--model-dir", help="for detections, the output folder of a training run"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    command(_query).add_argument(
        "--name", type=_plan, required=True, help="such as profiles.sampling_rate"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure that the user can fix is reported without a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(SparkSession.getActiveSession() or create_session(), args)
    except (TelegridError, ValueError) as error:
        raise SystemExit(f"telegrid: {error}") from error
