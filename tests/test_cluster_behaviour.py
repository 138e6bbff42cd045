"""Tests for cluster behaviour: the storage location of intermediate results and the physical query plans."""

import re
from types import SimpleNamespace

import pytest

from telegrid.errors import StorageError
from telegrid.operators.resample import resample
from telegrid.operators.samples import filter_time_range, filter_channels
from telegrid.plans import anomalies, datasets, grid, profiles
from telegrid.sources.deliveries import DeliveryFolders
from telegrid.sources.tables import Tables
from telegrid.workspace import materialize, get_shared_dir


def mock_cluster_session(conf):
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), recorded_dirs


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    session, recorded_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == recorded_dirs == ["hdfs:///shared"]
    with pytest.raises(StorageError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(mock_cluster_session({})[0])


def test_resample_prunes_columns_pushes_filters_and_preaggregates_before_single_shuffle(
    spark, given_dir, capsys
):
    filtered = filter_time_range(
        filter_channels(Tables(spark, given_dir).samples, [12, 13]),
        "2012-01-01",
        "2020-01-01",
    )
    plan = get_query_plan(resample(filtered, 60), capsys)
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert "In(channel_id" in pushed_filters
    assert "GreaterThanOrEqual(ts" in pushed_filters
    assert "received_at" not in plan
    assert "partial_avg" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        datasets.build_class_dataset,
        datasets.sampled_norm_stats,
        grid.align_raw_samples,
        grid.resample_zoom_levels,
    ],
)
def test_raw_samples_are_scanned_once(spark, given_dir, plans, query):
    query(spark, given_dir).explain()
    assert len(re.findall(r"FileScan parquet \[channel_id#\w+,ts#", plans())) == 1


def test_sampling_rate_scans_twice_and_reads_only_channel_and_timestamp(
    spark, given_dir, plans
):
    profiles.sampling_rate(spark, given_dir).explain()
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plans())
    assert [re.sub(r"#\w+", "", columns) for columns in scans] == ["channel_id,ts"] * 2


def test_anomaly_flags_broadcast_small_label_table_without_shuffling_samples(
    spark, given_dir, capsys
):
    plan = get_query_plan(anomalies.sample_anomaly_flags(spark, given_dir), capsys)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_materialized_folder_listing_is_not_broadcast(spark, tmp_path, capsys):
    left, right = (
        materialize(DeliveryFolders(spark, str(tmp_path)).listing()) for _ in range(2)
    )
    assert "Broadcast" not in get_query_plan(left.join(right, "path"), capsys)


def test_sample_intervals_partitions_by_slice_and_channel(spark, given_dir, capsys):
    plan = get_query_plan(profiles.sample_intervals(spark, given_dir), capsys)
    assert re.search(r"hashpartitioning\(_slice#\w+, channel_id#", plan)
    assert "SinglePartition" not in plan
