"""Language identification tests. The languages 'aa' and 'zz' are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import language_id
from feedlake.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from feedlake.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_classifier,
)
from feedlake.llm.queries import language_predictions
from tests.llm.samples import to_multiset, documents, held_out, make_edge_case_rows
from tests.support import collect_records, values

SYLLABLES = {"aa": ["ka", "lo", "mi", "nu"], "zz": ["ak", "ol", "im", "ün"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, generate_language_text("aa", 60, i), "aa") for i in range(900)] + [
        (None, generate_language_text("zz", 60, i), "zz") for i in range(30)
    ]
    return documents(
        spark,
        [*rows, (1, None, "none"), (2, "123", "digits"), (3, "no label", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return train_language_classifier(labelled, max_examples=200, steps=100)


def test_windows_cover_every_byte_once():
    texts = ["", "é", "a" * WINDOW_BYTES, "bc" * WINDOW_BYTES + "d"]
    windows, row_indices, sizes = split_into_windows(pa.array(texts))
    chunks = [
        (row, window[:size].astype(np.uint8).tobytes())
        for window, row, size in zip(windows, row_indices, sizes)
    ]
    assert [
        b"".join(chunk for row, chunk in chunks if row == i).decode() for i in range(4)
    ] == texts


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = split_into_windows(pa.array(["abc def", "ghé"]))[0]
    labels = np.array([2, 0])
    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        losses = []
        for delta in (step, -2 * step, step):
            parameter += delta
            losses.append(
                -np.log(network.probabilities(windows)[[0, 1], labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.03
        )


def test_held_out_accuracy_meets_threshold(spark, corpus, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    predictions = collect_records(language_predictions(spark, corpus_dir))
    assert sorted((row["doc_id"], row["held_out"]) for row in predictions) == [
        (doc_id, held_out(doc_id, 5)) for doc_id in labels
    ]
    assert all(0 <= row["score"] <= 1 for row in predictions)
    eval_rows = [
        row for row in predictions if row["held_out"] and labels[row["doc_id"]]
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    samples = [
        to_multiset(language_id._sample_training_examples(df, 200, 4, 0))
        for df in (labelled, labelled.repartition(5))
    ]
    assert samples[0] == samples[1]
    assert sorted(language for language, _ in samples[0]) == ["aa"] * 100 + ["zz"] * 100


def test_prediction_uses_full_text_not_just_prefix(spark, classifier):
    docs_df = documents(
        spark,
        [
            (
                1,
                generate_language_text("aa", 2000)
                + " "
                + generate_language_text("zz", 6000),
            )
        ],
    )
    [(language, score)] = values(
        identify_languages(docs_df, classifier), "lang_pred", "score"
    )
    assert language == "zz" and 0.65 < score < 0.85
    assert [
        filter_by_language_score(docs_df, classifier, min_score).count()
        for min_score in (0.6, 0.9)
    ] == [1, 0]


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, classifier):
    docs_df = documents(spark, make_edge_case_rows())
    predictions = collect_records(identify_languages(docs_df, classifier))
    assert to_multiset(
        [(row["doc_id"], row["text"], row["found"]) for row in predictions]
    ) == to_multiset([(*r, "found") for r in make_edge_case_rows()])
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (("aa", "zz") if has_letter else ("und",))
            and (row["score"] > 0) == has_letter
        )
    filtered_df = filter_by_language_score(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row["score"] > 0 for row in predictions
    )


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    classifier = train_language_classifier(documents(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "a"), (2, "7")])
    assert values(identify_languages(docs_df, classifier), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_by_language_score(docs_df, classifier), "doc_id") == [1]
