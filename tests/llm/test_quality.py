import numpy as np
import pyarrow as pa
import pytest

from telegrid.llm import quality, queries
from telegrid.llm.labellers import ABSTAIN, BAD, GOOD, LabelModel, TextProfile
from tests.llm.plain_models import label_posteriors, quality_score
from tests.llm.texts import (
    make_edge_case_rows,
    collect_by_doc_id,
    documents_from_texts,
    generate_prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tests.plain import auroc

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = [
    lambda text: text.replace(" ", "@@@ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: f"{text.split()[0]} " * 90,
]

# The same synthetic paragraph in Russian and Chinese.
OTHER_SCRIPTS = [
    "Утром мы вышли из дома и пошли к реке. На берегу уже сидели рыбаки, а над водой ещё лежал туман. "
    "Мы взяли лодку и поплыли на другой берег, где растёт старый лес. К вечеру все устали, но были очень довольны.",
    "早上我们走出家门，来到河边。岸上已经坐着几位渔夫，水面上还有一层薄雾。"
    "我们租了一条小船划到对岸，那里有一片古老的森林。到了傍晚，大家虽然都累了，心里却非常高兴。",
]


def make_mixed_quality_texts(seed, count):
    """Generate synthetic texts, corrupting every fourth one."""
    texts = [generate_prose(f"{seed} {i}", 60 + i) for i in range(count)]
    return [
        CORRUPTIONS[i % 3](text) if i % 4 == 0 else text for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents = documents_from_rows(
        spark,
        [*enumerate(make_mixed_quality_texts("old", 400), 100), *make_edge_case_rows()],
    )
    return quality.train(
        with_conflicting_columns(documents, "features", "good", "ballot"),
        training_documents=250,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random(40_000) < 0.75
    predicted_good = (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random(predicted_good.shape) < 0.3,
        ABSTAIN,
        np.where(predicted_good, GOOD, BAD),
    )
    encoded_votes = votes @ 3 ** np.arange(5)
    model = LabelModel.fit(*np.unique(encoded_votes, return_counts=True), n_labellers=5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(encoded_votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.02


def test_label_model_matches_reference_expectation_maximization():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random((300, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((300, 5)) < 0.6, true_labels, rng.integers(0, 3, (300, 5))
    )
    missing_mask = rng.random(votes.shape) < 0.2
    encoded_votes = votes @ 3 ** np.arange(5) + 3**5 * (
        missing_mask @ 2 ** np.arange(5)
    )
    model = LabelModel.fit(*np.unique(encoded_votes, return_counts=True), n_labellers=5)
    expected = label_posteriors(np.where(missing_mask, None, votes).tolist())
    assert model.posterior(encoded_votes) == pytest.approx(expected, abs=1e-6)


def test_scores_match_reference_feature_hashing_scorer(spark, model):
    texts = make_mixed_quality_texts("plain", 24)
    expected = [quality_score(text, model.weights, model.intercept) for text in texts]
    assert collect_by_doc_id(
        quality.score(documents_from_texts(spark, texts), model), "score"
    ) == pytest.approx(expected, abs=1e-9)


def test_non_latin_text_is_kept_if_clean_and_dropped_if_corrupted(spark, model):
    documents = documents_from_texts(
        spark, OTHER_SCRIPTS + [f"{text[:8]}@@@ " * 40 for text in OTHER_SCRIPTS]
    )
    assert collect_by_doc_id(quality.score(documents, model), "keep") == [
        True,
        True,
        False,
        False,
    ]


def test_metrics_are_computed_per_text():
    metrics = TextProfile(pa.array(["Go go GO. #1", "", "a b c d a b c d"])).measures()
    assert metrics["distinct_words"].tolist() == [2, 0, 4]
    assert metrics["symbols_per_word"].tolist() == [1 / 4, 0, 0]
    assert metrics["capital_share"].tolist() == [3 / 7, 0, 0]
    assert metrics["repeated_phrase_share"].tolist() == [0, 0, 1 / 5]


def test_scorer_classifies_unseen_texts(spark, model):
    assert (
        collect_by_doc_id(
            quality.score(
                documents_from_texts(spark, make_mixed_quality_texts("new", 48)), model
            ),
            "keep",
        )
        == [False, True, True, True] * 12
    )


def test_scores_edge_case_rows(spark, model):
    scored = quality.score(
        with_conflicting_columns(
            documents_from_rows(spark, make_edge_case_rows()),
            "score",
            "keep",
            "posterior",
        ),
        model,
    ).collect()
    assert [row.key for row in scored] == ["mine"] * len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in scored)
    assert {row.score for row in scored if row.text in (None, "", " ", "?!")} == {0}


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    model = quality.train(documents_from_texts(spark, []))
    assert collect_by_doc_id(
        quality.score(documents_from_texts(spark, ["some text"]), model), "score"
    ) == [0.5]
    assert quality.score(documents_from_texts(spark, []), model).collect() == []


def test_keeps_all_documents_in_clean_corpus(spark):
    documents = documents_from_texts(
        spark, [generate_prose(i, 20 + i) for i in range(200)]
    )
    assert all(
        collect_by_doc_id(quality.score(documents, quality.train(documents)), "keep")
    )


def test_scores_agree_with_held_out_labels(spark, corpus_dir, corpus_rows):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    doc_ids, labels = map(
        np.array, zip(*corpus_rows("labels", "doc_id", "quality"), strict=True)
    )
    keep_mask = np.array([scored[doc_id].keep for doc_id in doc_ids])
    assert auroc([scored[doc_id].score for doc_id in doc_ids], labels) > 0.98
    assert keep_mask[labels == 1].mean() > 0.95
    assert keep_mask[labels == 0].mean() < 0.05
