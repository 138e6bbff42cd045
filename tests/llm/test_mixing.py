import itertools
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from telegrid.llm import queries
from telegrid.llm.mixing import SourceMixture, MixConfig, assign_weights_round_robin
from telegrid.workspace import create_local_df
from tests.llm.plain import split_on_whitespace
from tests.llm.texts import make_edge_case_rows, with_conflicting_columns
from tests.rows import collect_sorted_tuples

DOCUMENTS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"
RECIPE = MixConfig(block_tokens=8, shard_blocks=25)
SOURCE_WEIGHTS = {"hot": 1.0, "tiny": 3.0, "mid": 4.0, None: 2.0, "": 1.0, "muted": 0.0}


def reference_targets(sizes, weights):
    """Compute exact token targets: allocate by weight, cap each source at three epochs, and redistribute the excess."""
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0),
        sum(sizes.values()),
        set(filter(weights.get, sizes)),
    )
    while remaining and uncapped:
        total_weight = sum(Fraction(weights[source]) for source in uncapped)
        targets |= {
            source: targets[source]
            + remaining * Fraction(weights[source]) / total_weight
            for source in uncapped
        }
        capped = {source for source in uncapped if targets[source] > 3 * sizes[source]}
        remaining, uncapped = (
            sum(targets[source] - 3 * sizes[source] for source in capped),
            uncapped - capped,
        )
        targets |= {source: 3 * sizes[source] for source in capped}
    return targets


def get_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    return sizes


def assert_usage_matches_targets(usage, rows, weights):
    sizes = get_source_sizes(rows)
    sampled_tokens = Counter()
    targets = reference_targets(sizes, weights)
    expected = Counter(
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == expected
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = Fraction(targets[row.source], max(row.source_size, 1))
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each token encodes its document ID and position."""
    rng = random.Random(3)
    sources = (
        ["hot"] * 300
        + ["tiny"] * 4
        + ["mid"] * 110
        + [None] * 70
        + [""] * 30
        + ["muted", "unweighted"] * 9
    )
    return [
        (
            doc_id,
            " ".join(
                f"{doc_id}:{position}"
                for position in range(rng.choice([0, 1, 8, 30, 150]))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return SourceMixture(
        create_local_df(spark, rows, DOCUMENTS),
        create_local_df(spark, SOURCE_WEIGHTS.items(), WEIGHTS),
        RECIPE,
    )


@pytest.fixture(scope="module")
def blocks(spark, mix, tmp_path_factory):
    mix.write(output_dir := f"{tmp_path_factory.mktemp('mix')}/blocks")
    return spark.read.parquet(output_dir).orderBy("slot").collect()


def test_usage_matches_written_blocks(rows, mix, blocks):
    usage = mix.usage().collect()
    assert_usage_matches_targets(usage, rows, SOURCE_WEIGHTS)
    written_counts = Counter(
        int(token.partition(":")[0]) for block in blocks for token in block.tokens
    )
    assert {row.doc_id: row.taken for row in usage if row.taken} == written_counts
    for block in blocks:
        expected_tokens = [
            f"{span.doc_id}:{span.first + offset}"
            for span in block.spans
            for offset in range(span.length)
        ]
        assert block.tokens == expected_tokens


def test_blocks_are_slices_of_one_token_stream_reshuffled_each_epoch(rows, blocks):
    blocks_by_epoch = defaultdict(list)
    for block in blocks:
        blocks_by_epoch[block.source, block.epoch].append(block)
    assert all(
        len({block.block_no for block in epoch_blocks}) == len(epoch_blocks)
        for epoch_blocks in blocks_by_epoch.values()
    )
    assert all(
        sum(len(block.tokens) != 8 for block in epoch_blocks) <= 1
        for epoch_blocks in blocks_by_epoch.values()
    )

    stream = [
        token
        for block in sorted(blocks_by_epoch["mid", 0], key=lambda b: b.block_no)
        for token in block.tokens
    ]
    documents = [
        " ".join(words)
        for _, words in itertools.groupby(stream, lambda token: token.partition(":")[0])
    ]
    assert sorted(documents) == sorted(
        text for _, text, source in rows if source == "mid" and text
    )
    assert all(
        block.tokens == stream[8 * block.block_no :][: len(block.tokens)]
        for block in blocks_by_epoch["mid", 1]
    )
    block_orders = [
        [block.block_no for block in blocks_by_epoch["mid", epoch]][:400]
        for epoch in (0, 1)
    ]
    assert np.abs(np.corrcoef([*block_orders, range(400)]) - np.eye(3)).max() < 0.2


def test_shards_are_full_and_source_counts_have_multinomial_variance(blocks):
    assert [(block.shard, block.slot) for block in blocks] == [
        (slot // 25, slot) for slot in range(len(blocks))
    ]
    for source in ("hot", "mid", None):
        source_mask = np.array([block.source == source for block in blocks])
        counts = source_mask[: len(source_mask) // 25 * 25].reshape(-1, 25).sum(axis=1)
        assert counts.var() == pytest.approx(
            25 * source_mask.mean() * (1 - source_mask.mean()), rel=0.4
        )


def test_mixture_uses_native_operators_and_is_independent_of_row_order_and_join_strategy(
    spark, rows, blocks, no_broadcasts, plans
):
    documents = create_local_df(spark, rows[::-1], DOCUMENTS).repartition(5)
    recomputed = SourceMixture(
        documents, create_local_df(spark, SOURCE_WEIGHTS.items(), WEIGHTS), RECIPE
    ).blocks()
    assert collect_sorted_tuples(recomputed, "slot", "tokens") == [
        (block.slot, block.tokens) for block in blocks
    ]
    plan = plans()
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (*row, source)
        for row, source in zip(
            make_edge_case_rows(), itertools.cycle(["a", None, "b"]), strict=False
        )
    ]
    rows += [(50, "twice", "a")] * 40 + [
        (None, "no id either", "a"),
        (9, None, "empty"),
    ]
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("b", math.nan),
        ("b", None),
        ("empty", 5.0),
        ("absent", 9.0),
    ]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS), "size", "origin", "tokens", "start"
    )
    mix = SourceMixture(documents, create_local_df(spark, weights, WEIGHTS))
    assert_usage_matches_targets(
        usage := mix.usage().collect(), rows, {"a": 3, None: 1, "empty": 5}
    )
    assert mix.blocks().agg(F.sum(size("tokens"))).first()[0] == sum(
        row.taken for row in usage
    )


def test_accepts_token_ids_and_caps_small_corpus_at_max_epochs(spark):
    documents = create_local_df(
        spark,
        [(1, [5, 6, 7], "a"), (2, None, "a")],
        "doc_id int, ids array<int>, source string",
    )
    config = replace(RECIPE, share=10, max_epochs=2)
    mix = SourceMixture(
        documents, create_local_df(spark, [("a", 1.0)], WEIGHTS), config, col("ids")
    )
    assert collect_sorted_tuples(mix.blocks(), "slot", "epoch", "tokens") == [
        (0, 0, [5, 6, 7]),
        (1, 1, [5, 6, 7]),
    ]


def test_handles_empty_input(spark):
    documents = create_local_df(spark, [], DOCUMENTS)
    assert (
        SourceMixture(documents, assign_weights_round_robin(documents, 1, 2, 3))
        .usage()
        .count()
        == 0
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "\uffff", "🛰", None]
    documents = create_local_df(
        spark, [(0, "", source) for source in sorted_sources[::-1] * 2], DOCUMENTS
    )
    assert collect_sorted_tuples(
        assign_weights_round_robin(documents, 1, 2, 3)
    ) == list(zip(sorted_sources, itertools.cycle([1, 2, 3]), strict=False))


def test_corpus_query_matches_reference_targets(spark, corpus_dir, corpus_rows):
    rows = corpus_rows("documents", "doc_id", "text", "source")
    weights = dict(
        zip(sorted(get_source_sizes(rows)), itertools.cycle([1, 2, 3]), strict=False)
    )
    assert_usage_matches_targets(
        queries.mixed_sources(spark, corpus_dir).collect(), rows, weights
    )
