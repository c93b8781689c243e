import math
import random
from collections import Counter

import numpy as np
import pytest

from feedlake.llm.language_model import score_documents, train_language_model
from feedlake.llm.log_bilinear import NOISE_SAMPLES, LogBilinear
from feedlake.llm.queries import log_bilinear_scores
from tests.llm.samples import documents, held_out, make_edge_case_rows, words_of
from tests.support import assert_same_rows, collect_records, values

END_TOKEN = object()


def compute_reference_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[dict]:
    unigram_counts = Counter(
        token for text in train_texts for token in [*words_of(text), END_TOKEN]
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    expected = []
    for doc_id, text in rows:
        counts = [unigram_counts[token] for token in [*words_of(text), END_TOKEN]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(counts),
                "n_known": sum(map(bool, counts)),
                "base_score": score,
            }
        )
    return expected


@pytest.fixture
def network() -> LogBilinear:
    network = LogBilinear(
        1 / np.arange(1, 31), context=2, dimensions=4, classes=5, seed=0
    )
    network.weights += np.random.default_rng(1).normal(0, 0.5, network.weights.shape)
    return network


@pytest.mark.parametrize(
    "scale", [1, 10], ids=["ordinary scores", "scores that would overflow"]
)
def test_probabilities_sum_to_one_in_every_context(network, scale):
    network.weights *= scale
    for history in ([30, 30], [0, 30], [7, 29]):
        probabilities = np.exp(
            network.log_probabilities(np.tile(history, (30, 1)), np.arange(30))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_histories_do_not_cross_document_boundaries(network):
    histories = network.histories(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 4, 5]))
    assert histories.tolist() == [[30, 30], [1, 30], [2, 1], [30, 30], [30, 30]]


def test_noise_contrastive_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    histories = rng.integers(0, 31, (9, 2))
    targets = network.with_noise(rng.integers(0, 30, 9), rng)

    def compute_log_likelihood(weights: np.ndarray) -> float:
        predicted = weights[histories].reshape(9, -1) @ weights[-8:]
        predicted[:, -1] = 1
        odds = (
            np.exp(np.einsum("ntd,nd->nt", weights[targets], predicted)) / NOISE_SAMPLES
        )
        return np.log(odds[:, :2]).sum() - np.log1p(odds).sum()

    row_indices, gradients = network.gradients(histories, targets)
    step = 1e-6 * rng.normal(size=network.weights.shape)
    central_diff = (
        compute_log_likelihood(network.weights + step)
        - compute_log_likelihood(network.weights - step)
    ) / 2
    assert (gradients * step[row_indices]).sum() == pytest.approx(
        central_diff, rel=1e-3
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, corpus, corpus_dir
):
    scores = log_bilinear_scores(spark, corpus_dir).toArrow()
    train_texts = [row["text"] for row in corpus if not held_out(row["doc_id"], 10)]
    expected = compute_reference_scores(
        train_texts, [(row["doc_id"], row["text"]) for row in corpus]
    )
    assert_same_rows(scores.select(list(expected[0])), expected)
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(len(words_of(text)) + 1 for text in train_texts)
    }
    assert all(
        row["held_out"] == held_out(row["doc_id"], 10) and row["score"] < 0
        for row in collect_records(scores)
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in collect_records(scores)
            if row["held_out"]
        )
        > 0
    )


@pytest.mark.parametrize("max_common_words", [0, 1000])
def test_untrained_model_matches_smoothed_unigram_scores_on_edge_cases(
    spark, salted, max_common_words
):
    train_rows = make_edge_case_rows()[5:]
    model = train_language_model(
        documents(spark, train_rows),
        max_units=50,
        epochs=0,
        max_common_words=max_common_words,
    )
    scores = score_documents(documents(spark, make_edge_case_rows()), model).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        compute_reference_scores(
            [text for _, text in train_rows], make_edge_case_rows()
        ),
    )
    assert scores["score"].to_pylist() == pytest.approx(
        scores["base_score"].to_pylist(), rel=1e-5
    )


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"the{n} cat{n} sat{n}" for n in rng.choices(range(8), k=40))
        for _ in range(600)
    ]
    model = train_language_model(documents(spark, list(enumerate(texts[1:]))), epochs=2)
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    scores_df = score_documents(
        documents(spark, [(0, texts[0]), (1, shuffled_text)]), model
    )
    (_, base_score, ordered_score), (_, _, shuffled_score) = values(
        scores_df, "doc_id", "base_score", "score"
    )
    assert ordered_score > 0.6 * base_score and shuffled_score < base_score


def test_empty_training_set_treats_every_token_as_unknown(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    scores_df = score_documents(documents(spark, [(1, "some words")]), model)
    assert_same_rows(
        scores_df,
        [{"doc_id": 1, "n_tokens": 3, "n_known": 0, "base_score": 0.0, "score": 0.0}],
    )
