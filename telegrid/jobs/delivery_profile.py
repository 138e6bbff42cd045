"""Incremental per-channel profiles of sample gaps and readings, stored as mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    zeroifnull,
)

from telegrid.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    tumbling_window_start,
    micros_between,
)
from telegrid.operators.ordered import with_running_aggregates
from telegrid.operators.profile import sample_gaps
from telegrid.operators.samples import BY_CHANNEL
from telegrid.sources.archives import archive_outcomes, channel_files, open_archives
from telegrid.sources.store import PartTable
from telegrid.workspace import broadcast_if_small, run_in_parallel, materialize

QUANTILES = (0.01, 0.5, 0.99)

# A KLL sketch of this size takes about 100 KB. Rank error is within 0.0007 at 99% confidence, in any merge order.
SKETCH_SIZE = 4_096

_ARCHIVE = ["delivery_id", "channel_id"]
_MEASURES = ("gap", "reading")
_ARCHIVES_SCHEMA = (
    "delivery_id bigint, channel_id bigint, n_samples bigint, first_ts timestamp_ntz, last_ts timestamp_ntz,"
    " reason string"
)


class DeliveryProfile:
    """A ledger with one row per archive, plus two KLL sketches per channel: readings, and gaps in seconds.

    Only gaps within an archive are stored. A late-arriving delivery can shorten the gap between two archives, and
    sketches do not support deletion, so gaps between archives are computed from the ledger's time ranges at read time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = PartTable(spark, f"{folder}/ledger", _ARCHIVES_SCHEMA)
        self._sketches = PartTable(
            spark,
            f"{folder}/sketches",
            "channel_id bigint, measure string, sketch binary",
        )

    def update(self, archives: DataFrame, *, allow_pickle: bool = False) -> None:
        """Update the profile with channel files not yet in the ledger. No other files are opened.

        The ledger is written last and determines the update number, so an interrupted update's sketches are never read.
        """
        n_updates = len(self._ledger.pieces())
        current_sketches = self._current_sketches()
        new_files = channel_files(archives)
        if n_updates:
            new_files = new_files.join(
                broadcast_if_small(self._ledger.read().select(_ARCHIVE)),
                _ARCHIVE,
                "left_anti",
            )
        outcomes = materialize(
            archive_outcomes(open_archives(new_files, allow_pickle=allow_pickle)).drop(
                "record_no"
            )
        )
        if outcomes.isEmpty():
            return
        samples = outcomes.dropna(subset="ts")
        part = f"update-{n_updates + 1}"
        sample_aggs = (
            count("ts").alias("n_samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

        def write_sketches() -> None:
            gap_sketches = _build_sketches(
                sample_gaps(samples, _ARCHIVE),
                "gap",
                col("gap_micros") / MICROS_PER_SECOND,
            )
            reading_sketches = _build_sketches(samples, "reading", col("reading"))
            self._sketches.put(
                part,
                _merge_sketches(
                    current_sketches.union(gap_sketches).union(reading_sketches)
                ),
            )

        ledger_entries = outcomes.groupBy(_ARCHIVE).agg(
            *sample_aggs, F.max("reason").alias("reason")
        )
        _, ledger_entries = run_in_parallel(
            archives.sparkSession, write_sketches, lambda: materialize(ledger_entries)
        )
        self._ledger.put(part, ledger_entries)

    def rejected(self) -> DataFrame:
        """Return the ``delivery_id``, ``channel_id`` and ``reason`` of each rejected archive."""
        return self._ledger.read().dropna(subset="reason").select(*_ARCHIVE, "reason")

    def read(self, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
        """Return exact counts and time bounds, ``gap_quantiles`` and ``reading_quantiles`` per channel with samples."""
        time_ranges = self._ledger.read().filter(col("n_samples") > 0)
        start = col("first_ts")
        with_max_end = with_running_aggregates(
            time_ranges,
            BY_CHANNEL,
            [start],
            tumbling_window_start(start, DAY),
            maxima={"reach": col("last_ts")},
        )
        gap_seconds = micros_between(col("reach"), start) / MICROS_PER_SECOND
        inter_archive_sketches = _build_sketches(
            with_max_end.filter(gap_seconds > 0), "gap", gap_seconds
        )

        def pivot_measure(measure: str, value: Column) -> Column:
            return F.max(when(col("measure") == measure, value))

        estimates = kll_sketch_get_quantile_double(
            "sketch", lit([float(quantile) for quantile in quantiles])
        )
        sketch_stats = (
            _merge_sketches(self._current_sketches().union(inter_archive_sketches))
            .groupBy("channel_id")
            .agg(
                zeroifnull(
                    pivot_measure("gap", kll_sketch_get_n_double("sketch"))
                ).alias("n_gaps"),
                *(
                    pivot_measure(measure, estimates).alias(f"{measure}_quantiles")
                    for measure in _MEASURES
                ),
            )
        )
        counts = count("*").alias("n_archives"), F.sum("n_samples").alias("n_samples")
        time_bounds = F.min(start).alias("first_ts"), F.max("last_ts").alias("last_ts")
        totals = time_ranges.groupBy("channel_id").agg(*counts, *time_bounds)
        return totals.join(sketch_stats.hint("merge"), "channel_id", "left").fillna(
            0, "n_gaps"
        )

    def _current_sketches(self) -> DataFrame:
        return self._sketches.read([f"update-{len(self._ledger.pieces())}"])


def _build_sketches(df: DataFrame, measure: str, value: Column) -> DataFrame:
    sketch = kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")
    return (
        df.filter(value.isNotNull())
        .groupBy("channel_id")
        .agg(lit(measure).alias("measure"), sketch)
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("channel_id", "measure").agg(
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
