import pytest
from pyspark.sql.functions import col, count_if

from telegrid.llm import sharing
from telegrid.workspace import create_local_df
from tests.llm.texts import with_conflicting_columns
from tests.rows import collect_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Shrink the filter to match the keys-per-word load of ten million keys in the full-size filter.
    monkeypatch.setattr(sharing, "FILTER_WORDS", 1_049)
    probe_df = spark.range(-50_000, 50_000)
    build_df = spark.range(-50_000, 50_000, 10)
    filtered_df = sharing.bloom_prefilter(probe_df, build_df, "id")
    n_matches, n_false_positives = filtered_df.agg(
        count_if(col("id") % 10 == 0), count_if(col("id") % 10 != 0)
    ).first()
    assert n_matches == 10_000
    assert n_false_positives < 0.06 * 90_000


@pytest.mark.parametrize("large_side", [False, True])
@pytest.mark.parametrize(
    "listed", [[(1, "x"), (1, "y"), (-3, "z"), (4, "unused"), (None, "no id")], []]
)
def test_prefiltered_join_matches_inner_join(spark, request, large_side, listed):
    if large_side:
        request.getfixturevalue("no_broadcasts")
    probe_df = create_local_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (-3, None), (None, "c")],
        "id bigint, text string",
    )
    probe_df = with_conflicting_columns(probe_df, "filter_word", "filter_bits")
    build_df = create_local_df(spark, listed, "id int, mark string")
    columns = "id", "text", "mark", "filter_word"
    assert collect_sorted_tuples(
        sharing.prefiltered_join(probe_df, build_df, "id"), *columns
    ) == collect_sorted_tuples(probe_df.join(build_df, "id"), *columns)


def test_bloom_filter_is_applied_before_shuffle(spark, no_broadcasts, plans):
    joined_df = sharing.prefiltered_join(spark.range(100), spark.range(10), "id")
    plans()
    joined_df.explain()
    plan = plans()
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning(id")
        < plan.index("LeftSemi")
    )
