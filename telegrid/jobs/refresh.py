"""A cached window dataset that ingests new and late samples incrementally, rewriting only affected partitions.

The cache stores the labels and per-bin totals alongside the windows, so a refresh never rereads old samples. It
adds new samples to the totals, reindexes the timeline, and propagates the changed cells through filling, splitting
and windowing. Only the timeline blocks that overlap an affected partition are refilled.
"""

from dataclasses import asdict
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    forall,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from telegrid.errors import StorageError
from telegrid.functions.times import (
    floor_div,
    period_number,
    is_anchored_to_first_sample,
)
from telegrid.functions.values import finite_or_null
from telegrid.jobs.dataset import (
    WINDOW_SCHEMA,
    DatasetSpec,
    WindowDataset,
    class_names,
    describe,
    select_samples,
    table_checksum,
    window_labels,
)
from telegrid.jobs.updates import PERIOD_DAYS
from telegrid.operators.align import Frame, align_cells
from telegrid.operators.fill import WindowFiller
from telegrid.operators.resample import frame_totals
from telegrid.operators.staleness import flag_stale
from telegrid.operators.timeline import SPLITS, with_splits
from telegrid.operators.windows import WINDOW_KEYS, aggregate_windows
from telegrid.sources import files
from telegrid.sources.store import KeyedTable, PartTable
from telegrid.sources.tables import SCHEMAS
from telegrid.workspace import run_in_parallel, materialize

WINDOWS_PER_PARTITION = 256

# Relative tolerance for treating readings as equal when comparing two revisions.
EQUALITY_TOLERANCE = 1e-5

_TOTALS_SCHEMA = (
    "period bigint, channel_id bigint, ts timestamp_ntz, total double, n_readings bigint,"
    " first_revision int, last_revision int"
)
_PARTITION_COLUMNS = ["split", "part"]


class RefreshableCache(WindowDataset):
    """A window cache with one folder per split, partitioned by window range, and a numbered manifest per revision.

    The manifest records every table's version and is written last, so readers see the previous revision until then.
    Pass ``revision`` to read that revision instead of the latest.
    """

    def __init__(
        self, spark: SparkSession, folder: str, revision: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._revision = revision
        self._totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, ["period"])
        self._labels = PartTable(spark, f"{folder}/labels", SCHEMAS["anomaly_labels"])
        self._catalogue = PartTable(
            spark, f"{folder}/catalogue", SCHEMAS["anomaly_types"]
        )
        split_schema = f"{WINDOW_SCHEMA}, part bigint"
        self._splits = {
            split: KeyedTable(spark, f"{folder}/{split}", split_schema, ["part"])
            for split in SPLITS
        }

    def create(
        self,
        samples: DataFrame,
        labels: DataFrame,
        catalogue: DataFrame | None = None,
        spec: DatasetSpec = DatasetSpec(full_span=True),
        part_windows: int = WINDOWS_PER_PARTITION,
    ) -> None:
        """Cache the windows that ``build_dataset`` would, or none if there is no channel data yet."""
        spec.require(catalogue)
        if spec.z_scored or is_anchored_to_first_sample(spec.bins):
            raise ValueError(
                "With z-scores, or bins that run from the first sample, one can change every window."
            )
        label_inputs = ({} if catalogue is None else {self._catalogue: catalogue}) | {
            self._labels: labels
        }
        checksums = [table_checksum(df) for df in label_inputs.values()]
        settings = {
            "spec": asdict(spec),
            "part_windows": part_windows,
            "label_checksums": checksums,
        }
        files.record(self.spark, f"{self.folder}/settings.json", settings)
        for table, df in label_inputs.items():
            if not table.pieces():
                table.put(
                    "given", df.unionByName(table.read(), allowMissingColumns=True)
                )
        self.refresh(samples, "start")

    def refresh(self, samples: DataFrame, change: str) -> None:
        """Add ``samples`` to the totals, unless ``change`` was already applied, and update the windows.

        If a refresh is interrupted, retrying it or applying any later change completes it.
        """
        if not self._labels.pieces():
            raise StorageError(
                f"There is no refreshable dataset in {self.folder}; create it first."
            )
        settings = files.read_json(self.spark, f"{self.folder}/settings.json")
        revision = self.latest_revision()
        spec = DatasetSpec.from_json(settings["spec"])
        previous_manifest = self._manifest(revision) if revision else {}
        if not self._totals.has_applied(change):
            self._add(
                frame_totals(
                    select_samples(samples, self._labels.read(), spec), spec.bins
                ),
                change,
                revision + 1,
            )
        if previous_manifest.get("totals_version") == (
            totals_version := self._totals.version()
        ):
            return

        cells = self._totals.read().select(
            "channel_id",
            "ts",
            finite_or_null(try_divide("total", "n_readings")).alias("reading"),
            (col("last_revision") > revision).alias("is_changed"),
            (col("first_revision") > revision).alias("is_new"),
        )
        frame = align_cells(cells.withColumn("checksum", lit(0)))
        timeline = with_splits(frame.rows.drop("readings"), spec.shares)
        same_channels = previous_manifest.get("channel_ids") == list(frame.channel_ids)
        flagged = (
            flag_stale(timeline, cells)
            if same_channels
            else timeline.withColumn("stale", lit(True))
        )
        rewritten = self._rewrite(
            frame, flagged, spec, settings["part_windows"], totals_version
        )
        versions = {split: table.version() for split, table in self._splits.items()}
        manifest = describe(spec, frame, spec.shares.sizes(frame.n_rows)) | {
            "versions": versions
        }
        manifest |= {
            "totals_version": totals_version,
            "change": change,
            "rewritten_parts": rewritten,
        }
        files.write_json(self.spark, self._manifest_file(revision + 1), manifest)

    def latest_revision(self) -> int:
        """Return the number of completed builds and refreshes."""
        return len(
            files.glob_paths(self.spark, f"{self.folder}/manifests", "[0-9]*.json")
        )

    def manifest(self) -> dict[str, Any]:
        if not (revision := self._revision or self.latest_revision()):
            raise StorageError(
                f"The dataset in {self.folder} is not finished; create it again to resume."
            )
        return self._manifest(revision)

    def windows(self) -> DataFrame:
        versions = self.manifest()["versions"]
        splits = (
            table.read_version(versions[split]) for split, table in self._splits.items()
        )
        return reduce(DataFrame.union, splits).drop("part")

    def class_map(self) -> DataFrame | None:
        """Return the ``name`` and ``name_idx`` of each label class, or None for binary labels."""
        spec = DatasetSpec(label_mode=self.manifest()["label_mode"])
        return class_names(self._labels.read(), self._catalogue.read(), spec)

    def compared_with(self, revision: int) -> DataFrame:
        """Diff the windows against an earlier revision, adding ``outcome``: ``added``, ``kept`` or ``changed``."""

        def is_close(value: Column, old_value: Column) -> Column:
            return value.eqNullSafe(old_value) | (
                F.abs(value - old_value) <= EQUALITY_TOLERANCE * F.abs(old_value)
            )

        def is_row_close(index: Column) -> Column:
            row = get("x", index)
            old_row = get(old["x"], index)
            return (row == old_row) | forall(
                zip_with(row, old_row, is_close), lambda matches: matches
            )

        baseline = RefreshableCache(self.spark, self.folder, revision)
        old = col("old")
        is_unchanged = lit(
            baseline.manifest()["channel_ids"] == self.manifest()["channel_ids"]
        )
        for name in ("first_ts", "last_ts", "label"):
            is_unchanged &= col(name) == old[name]
        is_unchanged &= forall(sequence(lit(0), size("x") - 1), is_row_close)
        outcome = (
            when(old.isNull(), "added").when(is_unchanged, "kept").otherwise("changed")
        )
        old_df = baseline.windows().select(*WINDOW_KEYS, struct("*").alias("old"))
        return (
            self.windows()
            .join(old_df.hint("merge"), WINDOW_KEYS, "left")
            .withColumn("outcome", outcome)
            .drop("old")
        )

    def _manifest_file(self, revision: int) -> str:
        return f"{self.folder}/manifests/{revision:06d}.json"

    def _manifest(self, revision: int) -> dict[str, Any]:
        return files.read_json(self.spark, self._manifest_file(revision))

    def _add(self, totals: DataFrame, change: str, revision: int) -> None:
        def merge_totals(df: DataFrame) -> DataFrame:
            agg_funcs = {
                "total": F.sum,
                "n_readings": F.sum,
                "first_revision": F.min,
                "last_revision": F.max,
            }
            grouped = df.groupBy("period", "channel_id", "ts")
            return grouped.agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            )

        versioned = totals.withColumns(
            dict.fromkeys(["first_revision", "last_revision"], lit(revision))
        )
        updates = versioned.withColumn(
            "period", zeroifnull(period_number(col("ts"), PERIOD_DAYS))
        )
        self._totals.upsert(materialize(updates), merge_totals, change)

    def _rewrite(
        self,
        frame: Frame,
        flagged: DataFrame,
        spec: DatasetSpec,
        part_windows: int,
        totals_version: int,
    ) -> dict[str, list[int]]:
        """Overwrite partitions with stale, added, removed or shifted windows, and return their ids by split."""
        part = floor_div(col("window_id"), part_windows)
        diff_keys = [*_PARTITION_COLUMNS, "window_id", "first_ts", "last_ts"]
        index = aggregate_windows(
            flagged, F.max("stale").alias("stale"), shape=spec.shape
        ).withColumn("part", part)
        stored = (
            table.read().select(*diff_keys, lit(False))
            for table in self._splits.values()
        )
        combined = reduce(DataFrame.union, stored, index.select(*diff_keys, "stale"))
        diff = combined.groupBy(diff_keys).agg(
            ((count("*") == 1) | F.max("stale")).alias("differs")
        )
        affected = materialize(
            diff.filter("differs").select(_PARTITION_COLUMNS).distinct()
        )
        rewritten = dict(
            affected.groupBy("split").agg(sort_array(collect_list("part"))).collect()
        )
        if not rewritten:
            return rewritten

        labels = self._labels.read()
        catalogue = self._catalogue.read()
        labelled = window_labels(
            frame, labels, catalogue, class_names(labels, catalogue, spec), spec
        )
        pending_windows, filler = run_in_parallel(
            self.spark,
            lambda: materialize(
                labelled.withColumn("part", part).join(affected, _PARTITION_COLUMNS)
            ),
            lambda: WindowFiller(frame, spec.shape.rows, spec.shape.stride),
        )

        def overwrite_partitions(split: str) -> None:
            partitions = [f"part={part_id}" for part_id in rewritten[split]]
            windows = filler.apply(
                pending_windows.filter(col("split") == split),
                channel_first=spec.channel_first,
            )
            self._splits[split].replace(partitions, windows, "totals", totals_version)

        run_in_parallel(
            self.spark, *(partial(overwrite_partitions, split) for split in rewritten)
        )
        return rewritten
