"""Tables that are updated incrementally as corrections, late samples and new labels arrive.

Every update takes a ``change`` name as an idempotency key, so reapplying a change after a restart is a no-op.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from telegrid.functions.times import (
    HOUR,
    MINUTE,
    tumbling_window_start,
    duration,
    period_number,
)
from telegrid.operators.labels import deduplicate_catalogue
from telegrid.operators.resample import as_totals, to_means
from telegrid.operators.samples import is_usable
from telegrid.operators.windows import WINDOW_KEYS
from telegrid.sources import files
from telegrid.sources.decoding import REJECTED_FILES_SCHEMA, rejected_files
from telegrid.sources.side_tables import (
    CATALOGUE_COLUMNS,
    CATALOGUE_FILE,
    catalogue_records,
    open_side_files,
)
from telegrid.sources.store import KeyedTable, PartTable
from telegrid.workspace import materialize, get_parallelism

LATE_AFTER_SECONDS = HOUR

# Partition length in days for tables with at most one row per channel and minute.
PERIOD_DAYS = 16
SAMPLES_PER_PARTITION = 20_000_000
SAMPLES_PER_TASK = 2_000_000

# Approximate number of rows sampled per task when planning a merge.
_DRAWN_PER_TASK = 1_000

_ORIGIN = "delivery_id bigint, record_no bigint"


def is_late() -> Column:
    """Check whether a sample was received more than an hour after its event time."""
    return col("received_at") > col("ts") + duration(LATE_AFTER_SECONDS)


def timestamp_rejection_reason() -> Column:
    """Return the reason a sample's ``ts`` and ``received_at`` exclude it from final results, or null if valid."""
    is_early = col("received_at") < col("ts")
    return (
        when(col("ts").isNull(), "no_time")
        .when(is_early, "received_early")
        .when(is_late(), "received_late")
    )


def with_period(
    rows: DataFrame, time: str = "ts", days: int = PERIOD_DAYS
) -> DataFrame:
    """Add the partition column ``period``."""
    return rows.withColumn("period", period_number(col(time), days))


def _with_null_delivery(rows: DataFrame) -> DataFrame:
    """Set ``delivery_id`` and ``record_no`` to null. Nulls sort first, so any delivered record takes precedence."""
    return rows.withColumns(
        dict.fromkeys(["delivery_id", "record_no"], lit(None).cast("bigint"))
    )


class Catalogue:
    """The current entry for each anomaly. The latest delivery takes precedence, regardless of the order applied."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            f"anomaly_id string, class_name string, subclass_name string, {_ORIGIN}"
        )
        self.entries = KeyedTable(spark, f"{folder}/entries", schema)
        self.rejected = PartTable(spark, f"{folder}/rejected", REJECTED_FILES_SCHEMA)

    def create(self, catalogue: DataFrame) -> None:
        """Initialise the table with the first entry for each anomaly in ``catalogue``."""
        self._upsert(_with_null_delivery(deduplicate_catalogue(catalogue)), "start")

    def apply(self, side_files: DataFrame, change: str) -> None:
        """Upsert entries from the catalogue files in ``side_files`` and record any rejected files."""
        decoded = materialize(
            open_side_files(side_files, CATALOGUE_FILE, CATALOGUE_COLUMNS)
        )
        self.rejected.put(change, rejected_files(decoded))
        self._upsert(catalogue_records(decoded), change)

    def read(self) -> DataFrame:
        """Return the entries with their source ``delivery_id``."""
        return self.entries.read().drop("record_no")

    def _upsert(self, rows: DataFrame, change: str) -> None:
        def get_latest_entries(entries: DataFrame) -> DataFrame:
            entry = struct("class_name", "subclass_name", "delivery_id", "record_no")
            latest_entry = max_by(
                entry, struct("delivery_id", -col("record_no"))
            ).alias("winner")
            return (
                entries.groupBy("anomaly_id")
                .agg(latest_entry)
                .select("anomaly_id", "winner.*")
            )

        self.entries.upsert(
            rows.filter(col("anomaly_id").isNotNull()), get_latest_entries, change
        )


class SampleStore:
    """The current reading for each channel and timestamp.

    The table is partitioned by channel and period, so a merge rewrites only the time ranges that a delivery
    affects. The period length is estimated from the data when the store is created.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"channel_id bigint, period bigint, ts timestamp_ntz, reading double, {_ORIGIN}"
        self.samples = KeyedTable(
            spark, f"{folder}/samples", schema, partition_by=["channel_id", "period"]
        )
        self._spark = spark
        self._layout = f"{folder}/layout.json"

    def create(self, samples: DataFrame) -> None:
        """Initialise from raw samples, resolving duplicates by latest ``received_at``, then highest reading."""
        if not files.exists(self._spark, self._layout):
            files.write_json(
                self._spark,
                self._layout,
                {"period_days": _estimate_period_days(samples)},
            )
        if not self.samples.has_applied("start"):
            self._merge(_with_null_delivery(self._placed(samples)), "start")

    def apply(self, updates: DataFrame, change: str) -> None:
        """Upsert archive samples, keeping the last record of the latest delivery regardless of the order applied."""
        if not self.samples.has_applied(change):
            self._merge(materialize(self._placed(updates)), change)

    def read(self) -> DataFrame:
        """Return the samples with their source ``delivery_id``."""
        return self.samples.read().drop("period", "record_no")

    def _merge(self, rows: DataFrame, change: str) -> None:
        affected_partitions = (
            self.samples.partitions_of(rows) if self.samples.pieces() else []
        )
        combined = self.samples.read(affected_partitions).unionByName(
            rows, allowMissingColumns=True
        )
        self.samples.replace(
            affected_partitions, _deduplicate_samples(combined), change, arranged=True
        )

    def _placed(self, samples: DataFrame) -> DataFrame:
        return with_period(
            samples.filter(is_usable()),
            days=files.read_json(self._spark, self._layout)["period_days"],
        )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the highest-ranked sample per channel and timestamp, evenly range-partitioned in the store's sort order.

    Deduplication and the file write share one shuffle and one sort. Samples are pre-aggregated only if a key has
    enough duplicates to cause task skew.
    """
    keys = ["channel_id", "period", "ts"]
    rank_columns = [
        name
        for name in ("delivery_id", "record_no", "received_at", "reading")
        if name in samples.columns
    ]

    def dedupe(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(keys)
            .agg(F.max(struct(rank_columns)).alias("winner"))
            .select(*keys, "winner.*")
        )

    sampled_counts = (
        samples.select(keys)
        .sample(_DRAWN_PER_TASK / SAMPLES_PER_TASK, seed=0)
        .groupBy(keys)
        .count()
    )
    total_count, max_count = (
        sampled_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_tasks = max(
        get_parallelism(samples.sparkSession), math.ceil(total_count / _DRAWN_PER_TASK)
    )
    return dedupe(
        (
            dedupe(samples) if 2 * max_count > _DRAWN_PER_TASK else samples
        ).repartitionByRange(n_tasks, *keys)
    )


def _estimate_period_days(samples: DataFrame) -> int:
    days = datediff(F.max("ts"), F.min("ts")) + 1
    count, channel_days = samples.agg(
        F.count("*"), approx_count_distinct("channel_id") * days
    ).first()
    return (
        math.ceil(SAMPLES_PER_PARTITION * channel_days / count)
        if channel_days
        else PERIOD_DAYS
    )


class MinuteMeans:
    """Per-channel minute means, stored as sums and counts so that arbitrarily late samples can be merged exactly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "period bigint, channel_id bigint, ts timestamp_ntz, total double, n_readings bigint, n_late bigint"
        self.totals = KeyedTable(spark, folder, schema, partition_by=["period"])

    def add(self, samples: DataFrame, change: str, sequence: int = 0) -> None:
        """Add ``samples`` to the totals, rewriting only the affected periods."""

        def merge_totals(rows: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name) for name in ("total", "n_readings", "n_late")
            )
            return rows.groupBy("period", "channel_id", "ts").agg(*sums)

        minute = tumbling_window_start("ts", MINUTE).alias("ts")
        n_late = is_late().cast("int").alias("n_late")
        totals = as_totals(samples.filter(is_usable())).select(
            "channel_id", minute, "total", "n_readings", n_late
        )
        self.totals.upsert(with_period(totals), merge_totals, change, sequence)

    def read(self, periods: list[str] | None = None) -> DataFrame:
        """Return ``channel_id``, ``ts``, the mean ``reading``, ``n_readings`` and the number of late readings."""
        return to_means(self.totals.read(periods)).drop("period")


class WindowLabels:
    """The current ``label`` and original ``first_label`` of every window."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "split string, window_id bigint, first_label int, label int"
        self.labels = KeyedTable(spark, folder, schema, partition_by=["split"])

    def create(self, windows: DataFrame) -> None:
        """Initialise the table from labelled windows."""
        self.labels.replace(
            [], windows.withColumn("first_label", col("label")), "start"
        )

    def apply(self, windows: DataFrame, change: str) -> None:
        """Update the labels that differ in ``windows``. Splits with no changes are not rewritten."""
        if self.labels.has_applied(change):
            return
        changed_windows = windows.join(
            self.labels.read(), [*WINDOW_KEYS, "label"], "left_anti"
        )
        updates = materialize(
            changed_windows.select(*WINDOW_KEYS, col("label").alias("new_label"))
        )
        affected_partitions = self.labels.partitions_of(updates)
        merged = self.labels.read(affected_partitions).join(
            updates, WINDOW_KEYS, "left"
        )
        self.labels.replace(
            affected_partitions,
            merged.withColumn("label", coalesce("new_label", "label")),
            change,
        )

    def read(self) -> DataFrame:
        """Return the labels of all windows."""
        return self.labels.read()
