"""Ingestion of delivered files into tables. Invalid files are quarantined with a reason and never fail a job."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, count, lit, sort_array, when

from telegrid.functions.channels import parse_archive_channel_id, channel_name
from telegrid.functions.times import MINUTE, to_micros
from telegrid.operators.align import collect_readings_by_time, to_readings_array
from telegrid.operators.coverage import flag_covered
from telegrid.operators.fill import fill_linear
from telegrid.operators.resample import resample
from telegrid.operators.samples import stored_time
from telegrid.operators.timeline import number_timeline
from telegrid.sources import files, ingested
from telegrid.sources.archives import (
    archive_outcomes,
    archive_samples,
    channel_files,
    open_archives,
)
from telegrid.sources.decoding import (
    REJECTED_FILES_SCHEMA,
    one_row_per_file,
    rejected_files,
)
from telegrid.sources.deliveries import (
    DeliveryFolders,
    distribute_files_in_order,
    filter_archives,
    filter_side_files,
    with_payloads,
)
from telegrid.sources.side_tables import (
    CATALOGUE_COLUMNS,
    CATALOGUE_FILE,
    LABEL_COLUMNS,
    LABEL_FILE,
    LABEL_TIME_COLUMNS,
    catalogue_records,
    label_records,
    open_side_files,
    strict_verdicts,
)
from telegrid.sources.store import PartTable
from telegrid.workspace import run_in_parallel, materialize

DELIVERY_KEYS = ["delivery_id"]

_FILE_KEYS = ["delivery_id", "file_name"]


class ArchiveStore:
    """Archive ingestion tables: loaded ``samples``, a ``quarantine`` of rejected files and a ``ledger`` of all files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.samples = ingested.sample_table(spark, folder)
        self.quarantine = PartTable(
            spark, f"{folder}/quarantine", REJECTED_FILES_SCHEMA
        )
        self.ledger = PartTable(
            spark, f"{folder}/ledger", "delivery_id bigint, file_name string"
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read samples with their source delivery and record number, optionally restricted to ``parts``."""
        return self.samples.read(parts).select(
            "delivery_id", "channel_id", "record_no", stored_time(), "reading"
        )

    def ignored(self) -> DataFrame:
        """Return the files in archive folders that were skipped for not matching the channel file name pattern."""
        return self.ledger.read().filter(
            parse_archive_channel_id(col("file_name")).isNull()
        )

    def unseen(self, archives: DataFrame, part: str) -> DataFrame:
        """Return the files not yet in the ledger, ignoring entries from an interrupted attempt at ``part``."""
        return archives.join(
            self.ledger.read(set(self.ledger.pieces()) - {part}),
            _FILE_KEYS,
            "left_anti",
        )

    def load(
        self, part: str, archives: DataFrame, *, allow_pickle: bool = False
    ) -> DataFrame:
        """Load the archives in a checkpointed file listing as ``part`` and return their samples.

        Each task decodes consecutive archives of a channel and writes their samples directly, so no sample is shuffled
        or written twice. The ledger is written last.
        """
        partitioned = distribute_files_in_order(
            archives, parse_archive_channel_id(col("file_name")), "delivery_id"
        )
        is_rejected = col("reason").isNotNull()
        staging_dir = f"{self.folder}/_pending-{uuid.uuid4().hex}"
        output_columns = {
            "rejected": is_rejected,
            "channel_id": when(is_rejected, 0).otherwise(col("channel_id")),
            "ts_micros": to_micros(col("ts")),
            "file_name": when(
                is_rejected, concat(channel_name(col("channel_id")), lit(".zip"))
            ),
        }
        (
            archive_outcomes(open_archives(partitioned, allow_pickle=allow_pickle))
            .filter(is_rejected | col("ts").isNotNull())
            .withColumns(output_columns)
            .drop("ts")
            .sortWithinPartitions("rejected", "channel_id", "ts_micros")
            .write.partitionBy("rejected", "channel_id")
            .parquet(staging_dir)
        )
        self.samples.adopt(part, f"{staging_dir}/rejected=false")
        self.quarantine.adopt(part, f"{staging_dir}/rejected=true/channel_id=0")
        self.ledger.put(part, archives)
        return self.read([part])

    def ingest(
        self, deliveries: DeliveryFolders, *, allow_pickle: bool = False
    ) -> None:
        """Load the archives not yet in the ledger.

        The load number is derived from the ledger, so an interrupted load is retried under the same number and
        overwrites its partial output.
        """
        part = f"load-{len(self.ledger.pieces())}"
        new_files = materialize(
            self.unseen(filter_archives(deliveries.listing()), part)
        )
        if not new_files.isEmpty():
            self.load(part, new_files, allow_pickle=allow_pickle)


class LabelStore:
    """Label ingestion tables: strictly validated ``labels`` and a ``quarantine`` of rejected files' full payloads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.labels = ingested.label_table(spark, folder)
        self.quarantine = PartTable(
            spark,
            f"{folder}/quarantine",
            "delivery_id bigint, status string, payload binary",
        )
        self.ledger = PartTable(
            spark,
            f"{folder}/ledger",
            "delivery_id bigint, status string, first_bad_record bigint",
        )

    def ingest(self, side_files: DataFrame) -> None:
        """Load the label files not yet in the ledger. A file with any invalid timestamp is rejected entirely."""
        new_files = side_files.filter(col("file_name") == LABEL_FILE).join(
            self.ledger.read(), DELIVERY_KEYS, "left_anti"
        )
        decoded = materialize(open_side_files(new_files, LABEL_FILE, LABEL_COLUMNS))
        if decoded.isEmpty():
            return
        part = f"load-{len(self.ledger.pieces())}"
        file_statuses = materialize(strict_verdicts(decoded))
        is_valid = col("status") == "ok"
        records = label_records(decoded).join(
            file_statuses.filter(is_valid), DELIVERY_KEYS, "left_semi"
        )
        self.labels.put(part, records.sortWithinPartitions("delivery_id", "record_no"))
        self.quarantine.put(
            part,
            with_payloads(
                new_files.join(file_statuses.filter(~is_valid), DELIVERY_KEYS)
            ),
        )
        self.ledger.put(part, file_statuses.replace("ok", "loaded", "status"))

    def report(self) -> DataFrame:
        """Return each label file's ``status``, ``first_bad_record`` and loaded record count (``n_loaded``)."""
        loaded_counts = (
            self.labels.read().groupBy(DELIVERY_KEYS).agg(count("*").alias("n_loaded"))
        )
        return (
            self.ledger.read()
            .join(loaded_counts, DELIVERY_KEYS, "left")
            .fillna(0, ["n_loaded"])
        )


def ingest_catalogues(side_files: DataFrame, folder: str) -> None:
    """Load the catalogue files not yet in the ``ledger`` under ``folder``, and record each file's status there."""
    spark = side_files.sparkSession
    ledger = PartTable(spark, f"{folder}/ledger", "delivery_id bigint, status string")
    new_files = side_files.join(ledger.read(), DELIVERY_KEYS, "left_anti")
    decoded = materialize(open_side_files(new_files, CATALOGUE_FILE, CATALOGUE_COLUMNS))
    part = f"load-{len(ledger.pieces())}"
    if not decoded.isEmpty():
        ingested.catalogue_table(spark, folder).put(part, catalogue_records(decoded))
        ledger.put(part, one_row_per_file(decoded))


def ingest_deliveries(
    deliveries: DeliveryFolders, root: str, *, allow_pickle: bool = False
) -> ingested.IngestedStore:
    """Incrementally load archives, label files and catalogues into a store that can be used as a data root."""
    spark = deliveries.spark

    def ingest_side_files() -> None:
        side_files = materialize(
            filter_side_files(deliveries.listing(), LABEL_FILE, CATALOGUE_FILE)
        )
        LabelStore(spark, f"{root}/{ingested.LABELS}").ingest(side_files)
        ingest_catalogues(side_files, f"{root}/{ingested.CATALOGUE}")

    archive_store = ArchiveStore(spark, f"{root}/{ingested.ARCHIVES}")
    run_in_parallel(
        spark,
        lambda: archive_store.ingest(deliveries, allow_pickle=allow_pickle),
        ingest_side_files,
    )
    return ingested.IngestedStore(spark, root)


def ingest_labels(deliveries: DeliveryFolders, folder: str) -> DataFrame:
    """Write all deliveries' labels as a typed table, with invalid timestamps as nulls, and report rejected files."""
    label_files = filter_side_files(deliveries.listing(), LABEL_FILE)
    decoded = materialize(open_side_files(label_files, LABEL_FILE, LABEL_COLUMNS))
    files.write_table(rejected_files(decoded), f"{folder}/rejected_files")
    return files.write_table(
        label_records(decoded).drop("bad_time"), f"{folder}/labels"
    )


def write_delivery_frames(
    deliveries: DeliveryFolders, folder: str, bin_seconds: int = MINUTE
) -> DataFrame:
    """Write an aligned, gap-filled and labelled frame per delivery, and report deliveries that produce no frame."""
    listing = materialize(deliveries.listing())
    decoded = materialize(
        open_side_files(
            filter_side_files(listing, LABEL_FILE), LABEL_FILE, LABEL_TIME_COLUMNS
        )
    )
    file_statuses = materialize(strict_verdicts(decoded))

    eligible_files = channel_files(filter_archives(listing)).join(
        file_statuses.filter(col("status") == "ok"), DELIVERY_KEYS, "semi"
    )
    samples = archive_samples(open_archives(eligible_files))
    frames = files.write_table(
        _frames(samples, materialize(label_records(decoded)), bin_seconds),
        f"{folder}/frames",
    )

    reason = (
        when(col("status").isNull(), "no_label_file")
        .when(col("status") != "ok", concat(lit("labels_"), "status"))
        .otherwise("no_readings")
    )
    rejected = (
        listing.select(DELIVERY_KEYS)
        .distinct()
        .join(frames.select(DELIVERY_KEYS).distinct(), DELIVERY_KEYS, "anti")
    )
    report = rejected.join(file_statuses, DELIVERY_KEYS, "left").select(
        "delivery_id", reason.alias("reason")
    )
    files.write_table(report, f"{folder}/rejected_deliveries")
    return frames


def _frames(samples: DataFrame, labels: DataFrame, bin_seconds: int) -> DataFrame:
    """Build frames with the mission-wide operators keyed by delivery, so even one very large delivery is distributed."""
    resampled = materialize(
        resample(samples, bin_seconds, [*DELIVERY_KEYS, "channel_id"])
    )
    channel_ids = sort_array(collect_set("channel_id")).alias("channel_ids")
    channels = materialize(resampled.groupBy(DELIVERY_KEYS).agg(channel_ids))
    aligned = to_readings_array(
        collect_readings_by_time(resampled, DELIVERY_KEYS).join(
            channels, DELIVERY_KEYS
        ),
        col("channel_ids"),
    )
    flagged = flag_covered(
        number_timeline(aligned, DELIVERY_KEYS), labels, "held", DELIVERY_KEYS
    )
    return fill_linear(materialize(flagged), DELIVERY_KEYS).select(
        "delivery_id",
        "ts",
        "channel_ids",
        col("readings").cast("array<float>").alias("features"),
        col("held").cast("int").alias("is_anomaly"),
    )
