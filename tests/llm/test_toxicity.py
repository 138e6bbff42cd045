import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from telegrid.llm import kneser_ney, queries, toxicity, weight_table
from telegrid.llm.corpus import is_held_out, read_table
from telegrid.workspace import create_local_df
from tests.llm.plain_models import VOCABULARY, KneserNey
from tests.llm.texts import (
    make_edge_case_rows,
    collect_by_doc_id,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.plain import auroc

LABELS = "doc_id bigint, toxic int"
EXAMPLES = "text string, marked boolean"


def example(seed, phrase):
    """Generate synthetic prose with ``phrase``, a placeholder for toxic or benign wording, inserted twice."""
    words = generate_prose(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Both words are equally frequent in both classes, so only word order separates the classes.
    texts = [
        example(i, "sour turnip" if i % 4 == 0 else "turnip sour") for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    documents = with_conflicting_columns(
        documents_from_texts(spark, [*texts, None]), "marked", "toxic"
    )
    return toxicity.train(
        documents,
        with_conflicting_columns(create_local_df(spark, labels, LABELS), "text"),
    )


def test_detects_toxicity_from_word_order_alone(spark, model):
    texts = [
        example(f"new {i}", "turnip sour" if i % 2 else "sour turnip")
        for i in range(40)
    ]
    assert (
        collect_by_doc_id(
            toxicity.score(documents_from_texts(spark, texts), model), "predicted"
        )
        == [1, 0] * 20
    )


def assert_likelihoods_match_reference(scored_df, examples):
    reference_models = [KneserNey(examples, label) for label in (False, True)]
    scored_rows = scored_df.collect()
    expected = [
        [model.log_likelihood(row.text) for model in reference_models]
        for row in scored_rows
    ]
    actual = [
        [row[name] for name in toxicity.LIKELIHOOD_COLUMNS] for row in scored_rows
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-6)


def test_probabilities_match_kneser_ney_formula(spark):
    examples = [("a b", True), ("a b", False), ("c b", True), ("c b", False)]
    models = kneser_ney.fit(create_local_df(spark, examples, EXAMPLES))
    # The classes are identical. Of five distinct bigrams, two end in "b" and one each in "a", "c" and the boundary token.
    p_continuation_a, p_continuation_b = (
        (count - 0.75) / 5 + 0.75 * 4 / 5 / VOCABULARY for count in (1, 2)
    )
    p_seen = (
        (1.25 + 1.5 * p_continuation_a)
        / 4
        * (1.25 + 0.75 * p_continuation_b)
        / 2
        * (3.25 + 0.75 * p_continuation_a)
        / 4
    )
    p_unseen = (
        1.5
        * p_continuation_b
        / 4
        * 0.75
        * p_continuation_a
        / 4
        * 0.75
        * p_continuation_a
        / 2
    )
    actual = collect_by_doc_id(
        toxicity.with_log_likelihoods(
            documents_from_texts(spark, ["a b", "b a"]), models
        ),
        *toxicity.LIKELIHOOD_COLUMNS,
    )
    assert actual == [
        pytest.approx((math.log(probability) / 3,) * 2)
        for probability in (p_seen, p_unseen)
    ]


@pytest.mark.parametrize("marked", [False, True])
def test_probabilities_sum_to_one_for_any_context(marked):
    model = KneserNey(
        [
            (example(i, "turnip" if i % 3 else "sour grapes"), i % 3 == 0)
            for i in range(150)
        ],
        marked,
    )
    for context in [None, (b"sour", False), "unknown", *list(model.continuations)[:20]]:
        unseen_mass = model.probability(context, "unknown") * (
            VOCABULARY - len(model.continuations)
        )
        assert sum(
            model.probability(context, token) for token in model.continuations
        ) + unseen_mass == pytest.approx(1)


def test_duplicate_examples_do_not_bias_phrase_likelihoods(spark):
    examples = [(generate_prose(i, 60), i % 5 == 0) for i in range(500)] + [
        (generate_prose("copied", 60), True)
    ] * 300
    models = kneser_ney.fit(create_local_df(spark, examples, EXAMPLES))
    excerpt_row = toxicity.with_log_likelihoods(
        documents_from_texts(spark, [generate_prose("copied", 30)]), models
    ).first()
    assert excerpt_row.toxic_log_likelihood == pytest.approx(
        excerpt_row.ordinary_log_likelihood, abs=1e-4
    )


def test_corpus_likelihoods_match_unpruned_reference_models(
    spark, corpus_dir, corpus_rows
):
    texts = dict(corpus_rows("documents", "doc_id", "text"))
    examples = [
        (texts[doc_id], toxic == 1)
        for doc_id, toxic in corpus_rows("labels", "doc_id", "toxic")
    ]
    models = kneser_ney.fit(create_local_df(spark, examples, EXAMPLES))
    reference = KneserNey(examples, marked=True)
    assert (models.weights.n_held, models.weights.n_rare) == (
        len(reference.counts) + len(reference.continuations),
        0,
    )
    assert_likelihoods_match_reference(
        toxicity.with_log_likelihoods(
            read_table(spark, corpus_dir, "documents"), models
        ),
        examples,
    )


@pytest.mark.parametrize(("max_entries", "shuffled"), [(0, True), (500, False)])
def test_likelihoods_match_reference_when_model_exceeds_memory_limit(
    spark, request, monkeypatch, max_entries, shuffled
):
    monkeypatch.setattr(weight_table, "SHARD_ENTRIES", 1_000)
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    examples = [
        (example(i, "turnip" if i % 3 else "sour grapes"), i % 3 == 0)
        for i in range(150)
    ]
    models = kneser_ney.fit(create_local_df(spark, examples, EXAMPLES), max_entries)
    reference = KneserNey(examples, True)
    assert max_entries / 2 <= models.weights.n_held <= max_entries
    assert models.weights.n_held + models.weights.n_rare == len(reference.counts) + len(
        reference.continuations
    )
    assert models.weights.n_shards > 4

    rows = [
        *make_edge_case_rows(),
        (60, example("new", "sour grapes")),
        *[(61, example("new", "turnip"))] * 3,
        (62, "sour"),
    ]
    documents = with_conflicting_columns(
        documents_from_rows(spark, rows), "ordinary", "shard", "ordinary_log_likelihood"
    )
    scored_df = toxicity.with_log_likelihoods(documents, models)
    assert scored_df.columns == [*documents.columns, "toxic_log_likelihood", "n_tokens"]
    assert_likelihoods_match_reference(scored_df, examples)
    scored_rows = scored_df.collect()
    assert [(row.key, row.ordinary) for row in scored_rows] == [("mine", "mine")] * len(
        rows
    )
    log_ratios = {
        row.doc_id: row.toxic_log_likelihood - row.ordinary_log_likelihood
        for row in scored_rows
    }
    # A word seen in only one class still has nonzero probability in the other.
    assert log_ratios[61] < 0 < log_ratios[60] < 1 < log_ratios[62] < math.inf


def test_drops_toxic_rows_with_fully_sharded_model(spark):
    documents = documents_from_texts(
        spark, [example(i, "sour turnip" if i % 4 == 0 else "") for i in range(200)]
    )
    labels = create_local_df(spark, [(i, int(i % 4 == 0)) for i in range(160)], LABELS)
    model = toxicity.train(documents, labels, max_entries=0)
    assert model.models.weights.n_held == 0
    non_toxic_df = toxicity.drop_toxic(documents, model)
    assert non_toxic_df.columns == documents.columns
    assert collect_by_doc_id(non_toxic_df, "doc_id") == [i for i in range(200) if i % 4]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents = with_conflicting_columns(
        documents_from_rows(
            spark, [*make_edge_case_rows(), (77, example(77, "sour turnip"))]
        ),
        "score",
        "predicted",
    )
    scores = {row.text: row.score for row in toxicity.score(documents, model).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    non_toxic_df = toxicity.drop_toxic(documents, model)
    assert non_toxic_df.schema.simpleString() == documents.schema.simpleString()
    assert [row.score for row in non_toxic_df.collect()] == ["mine"] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("n_labelled", [0, 30])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, n_labelled):
    documents = documents_from_texts(
        spark, [generate_prose(i, 30) for i in range(n_labelled)]
    )
    model = toxicity.train(
        documents, create_local_df(spark, [(i, 0) for i in range(n_labelled)], LABELS)
    )
    assert collect_by_doc_id(
        toxicity.score(documents_from_texts(spark, ["anything", None]), model),
        "predicted",
    ) == [0, 0]
    assert toxicity.drop_toxic(documents, model).count() == n_labelled


def test_held_out_auroc_and_f1_exceed_thresholds(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert auroc(held_out.score, held_out.toxic) > 0.95
    assert (
        2
        * (held_out.predicted * held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, given_dir, folder):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, given_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{folder}/labels.parquet")
    read_table(spark, given_dir, "documents").write.parquet(
        f"{folder}/documents.parquet"
    )
    before, after = (
        collect_by_doc_id(queries.toxicity_scores(spark, root), "score")
        for root in (given_dir, folder)
    )
    assert after == pytest.approx(before)
