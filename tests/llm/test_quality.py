"""Check the attention network's gradients numerically and test the classifier on unseen documents."""

import random

import numpy as np
import pytest

from millrace.llm.attention import forward, compute_gradients, init_weights
from millrace.llm.quality import QualityClassifier
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose, table, words

PASSAGE_WORDS = 32


def make_corrupted_prose(seed, num_passages, corrupted_index):
    """Generate text with the passage at ``corrupted_index`` corrupted, or clean text if it is None."""
    tokens = words(seed, num_passages * PASSAGE_WORDS)
    return " ".join(
        f"{word}###" if i // PASSAGE_WORDS == corrupted_index else word
        for i, word in enumerate(tokens)
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    texts = [
        make_corrupted_prose(seed, 6, rng.randrange(6) if seed % 2 else None)
        for seed in range(300)
    ]
    label_rows = [(seed, 1 - seed % 2) for seed in range(300)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 7),
        (999, 0),
    ]
    return QualityClassifier.fit(
        documents(spark, texts), labels(spark, label_rows), passage_words=PASSAGE_WORDS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 4, 9])
    targets = np.array([1, 0, 1])

    def compute_loss(name, index, step):
        perturbed = weights | {name: weights[name].copy()}
        perturbed[name][index] += step
        return -np.log(
            np.abs(1 - targets - forward(perturbed, inputs, offsets).scores)
        ).mean()

    for name, gradient in compute_gradients(weights, inputs, offsets, targets).items():
        for index in np.ndindex(gradient.shape):
            numerical_gradient = (
                compute_loss(name, index, 1e-6) - compute_loss(name, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_identifies_corrupted_passage_in_unseen_document(spark, classifier):
    corrupted_indices = [None, *range(12)] * 3
    texts = [
        make_corrupted_prose(seed, 12, index)
        for seed, index in enumerate(corrupted_indices, 1000)
    ]
    for index, (_, score, attention) in zip(
        corrupted_indices,
        collect_rows(classifier.score(documents(spark, texts))),
        strict=True,
    ):
        assert len(attention) == 12 and sum(attention) == pytest.approx(1)
        assert (score > 0.5) == (index is None)
        assert index is None or np.argmax(attention) == index


def test_scores_every_row_using_only_its_text(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 100_000),
        make_prose(2, 50),
        make_prose(2, 50),
        make_prose(2, 50),
    ]
    result_df = classifier.score(
        documents(spark, texts, [*range(len(texts) - 2), len(texts) - 3, None]), "count"
    )
    scored_rows = collect_rows(result_df, "doc_id", "score", "attention")
    scores = [score for _, score, _ in scored_rows]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[1] == pytest.approx(scores[2]) and scores[-2:] == pytest.approx(
        [scores[0]] * 2
    )
    assert len(scored_rows[-3][2]) == 100_000 // PASSAGE_WORDS
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_rows(classifier.score(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("marks", "bounds"), [([], {}), ([(0, 0)], {"sample_passages": 2})]
)
def test_scores_default_to_half_without_training_data(spark, marks, bounds):
    docs_df = documents(spark, [make_prose(1, 500), None])
    assert collect_rows(
        QualityClassifier.fit(docs_df, labels(spark, marks), **bounds).score(docs_df),
        "score",
    ) == [(0.5,), (0.5,)]
