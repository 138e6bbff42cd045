"""Tests that the code paths for large or skewed data return the same results as the default paths."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit, struct, when

from telegrid import workspace
from telegrid.models import tasks
from telegrid.operators import align, clipping, coverage, intervals, metrics, ordered
from telegrid.operators.components import connected_components
from telegrid.operators.labels import mark_anomalies
from telegrid.plans import (
    anomalies,
    anomalies_sql,
    charts,
    charts_sql,
    checkpoints,
    checkpoints_sql,
    grid,
    grid_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from telegrid.workspace import create_local_df
from tests import plain
from tests.compare import assert_rows, assert_same_rows, run_sql
from tests.rows import at, make_labels, make_samples, collect_sorted_tuples


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(coverage, "MAX_INDEXED_BYTES", 0)
    monkeypatch.setattr(align, "COPIES_PER_CHUNK", 2)
    monkeypatch.setattr(align, "COMBINATIONS_PER_TILE", 1)
    monkeypatch.setattr(ordered, "_hot_slices", lambda _summary: col("_size") > 2)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (anomalies.sample_anomaly_flags, anomalies_sql.SAMPLE_ANOMALY_FLAGS),
        (anomalies.label_coverage_audit, anomalies_sql.LABEL_COVERAGE_AUDIT),
        (anomalies.anomaly_episodes, anomalies_sql.ANOMALY_EPISODES),
        (charts.requested_extracts, charts_sql.REQUESTED_EXTRACTS),
        (checkpoints.checkpoint_auroc, checkpoints_sql.CHECKPOINT_AUROC),
        (grid.align_raw_samples, grid_sql.ALIGN_RAW_SAMPLES),
        (profiles.sample_intervals, profiles_sql.SAMPLE_INTERVALS),
        (streams.stream_label_samples, streams_sql.STREAM_LABEL_SAMPLES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_are_unchanged_with_broadcasts_disabled_and_hot_slices_split(
    spark, mission_dir, query, sql
):
    assert_same_rows(query(spark, mission_dir).toArrow(), run_sql(mission_dir, sql))


def test_hot_key_rows_are_split_and_numbered_consecutively(spark, monkeypatch):
    monkeypatch.setattr(ordered, "COMFORTABLE_SLICE_ROWS", 100)
    skewed_df = spark.range(0, 8_000, 1, 16).select(
        when(col("id") % 4 > 0, 500).otherwise(col("id")).alias("value")
    )
    divide_results = []
    original_divide = ordered._divide
    monkeypatch.setattr(
        ordered,
        "_divide",
        lambda *args: divide_results.append(original_divide(*args))
        or divide_results[-1],
    )

    numbered_df = ordered.with_running_aggregates(
        skewed_df, [], ["value"], floor(col("value") / 100), sums={"no": lit(1)}
    )
    assert collect_sorted_tuples(numbered_df, "no", "value") == [
        (i, value) for i, (value,) in enumerate(collect_sorted_tuples(skewed_df))
    ]
    assert (
        max(row[1] for row in divide_results[0][1].groupBy("_part").count().collect())
        < 3_000
    )


def test_hot_timestamp_cross_product_is_split_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(align, "COMBINATIONS_PER_TILE", 300)
    tiled_dfs, original_in_tiles = [], align._in_tiles
    monkeypatch.setattr(
        align,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[-1],
    )
    readings = {1: [*range(30), 0, None], 2: [None], 3: range(20), 4: [7, 8]}
    samples = [
        (channel, 0, reading) for channel in (1, 3, 4) for reading in readings[channel]
    ] + [(2, 1, 5)]
    aligned_df = align.align_exact(make_samples(spark, samples), list(readings))
    expected = [
        (at(0), *combination) for combination in itertools.product(*readings.values())
    ]
    assert_rows(aligned_df.toArrow(), [*expected, (at(1), None, 5, None, None)])
    assert (
        max(count for _, count in tiled_dfs[0].groupBy("tile").count().collect()) < 20
    )


def test_interval_lookups_scale_to_very_long_labels(spark):
    labels = make_labels(spark, [("open", 1, 2, 4e9), ("old", 1, -1e9, 0)])
    samples = make_samples(spark, [(1, minute, 1.0) for minute in (-9e8, 0, 1, 2, 3e9)])
    expected = [(at(minute), minute != 1) for minute in (-9e8, 0, 1, 2, 3e9)]
    assert (
        collect_sorted_tuples(mark_anomalies(samples, labels), "ts", "is_anomaly")
        == expected
    )
    assert (
        collect_sorted_tuples(
            coverage.flag_covered(samples, labels, "held"), "ts", "held"
        )
        == expected
    )
    assert collect_sorted_tuples(intervals.join_points(samples, labels), "ts") == [
        (ts,) for ts, is_covered in expected if is_covered
    ]


def test_overlapping_labels_are_flattened_to_avoid_shuffling_samples(spark, capsys):
    label_indices = range(coverage.MAX_INTERVALS_PER_CELL + 1)
    labels = make_labels(spark, [(f"id_{i}", 1, -i, 1 + i) for i in label_indices])
    samples = make_samples(
        spark, [(1, minute, 1.0) for minute in (-900, -7, -6.5, 1, 20, 900)]
    )
    assert coverage._Index.build(labels, []) is None

    flagged_df = coverage.flag_covered(samples, labels, "held")
    tagged_df = coverage.MinRankIntervalLookup(
        labels, "label_seq", ["anomaly_id"]
    ).apply(flagged_df)
    expected = [
        (False, None),
        (True, "id_7"),
        (True, "id_7"),
        (True, "id_0"),
        (True, "id_19"),
        (False, None),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(tagged_df, "ts", "held", "anomaly_id")
    ] == expected
    tagged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_few_rows_with_large_strings_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 10_000)
    samples = make_samples(spark, [(1, 1, 1.0)])
    for length, strategy in ((10, "BroadcastHashJoin"), (20_000, "SortMergeJoin")):
        labels = make_labels(spark, [("x" * length, 1, 0, 2)])
        nested_df = labels.select(
            col("label_seq").alias("channel_id"),
            array(struct("anomaly_id")).alias("ids"),
        )
        samples.join(workspace.broadcast_if_small(nested_df), "channel_id").explain()
        intervals.join_points(samples, labels).explain()
        assert capsys.readouterr().out.count(strategy) == 2


def test_connected_components_merges_long_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("telegrid.operators.components.EDGES_PER_TASK", 50)
    nodes = spark.range(600).select(col("id").cast("string").alias("node"))
    edges = (
        spark.range(599)
        .filter("id <> 299")
        .selectExpr("string(id) AS node", "string(id + 1) AS other")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        components = collect_sorted_tuples(
            connected_components(nodes, edges)
            .selectExpr("int(node) < 300", "component")
            .distinct()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [is_first_half for is_first_half, _ in components] == [False, True]
    assert components[0][1] != components[1][1]


def test_sigma_clipping_is_exact_when_bounds_fall_inside_cells(spark, monkeypatch):
    monkeypatch.setattr(clipping, "CELLS_PER_E_FOLD", 2)
    readings = np.random.default_rng(2).standard_t(4, 3_000)
    clipped_df = clipping.sigma_clip(
        make_samples(spark, [(1, 0, reading) for reading in readings])
    )
    assert_rows(clipped_df.toArrow(), [(1, *plain.sigma_clip(readings))])


def test_auroc_is_exact_when_scores_share_one_bin(spark):
    scores = 0.3 + np.arange(200) * 1e-9
    labels = np.random.default_rng(3).random(200) < np.linspace(0, 1, 200)
    scored_df = create_local_df(
        spark,
        zip([1] * 200, scores, labels, strict=True),
        "run int, score double, positive boolean",
    )
    assert_rows(
        metrics.binned_auroc(scored_df, ["run"]).toArrow(),
        [(1, 200, plain.auroc(scores, labels))],
    )


def test_tree_aggregation_sums_partial_vectors_across_levels(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 2)
    total = tasks.sum_over_partitions(
        spark.range(0, 100, 1, 7),
        lambda batches: (np.array([len(b), b["id"].to_numpy().sum()]) for b in batches),
    )
    assert total.tolist() == [100, 4950]
