import math

import pytest

from feedlake.plans.warehouse import Warehouse
from feedlake.scoring import jobs
from feedlake.scoring.classifier import LinearClassifier, predict
from feedlake.scoring.lexicon import LexiconScorer, ModifierScorer
from feedlake.scoring.reviews import get_latest_verdicts
from feedlake.sources.inputs import read_input
from tests.support import (
    add_input_file,
    delivery,
    create_df,
    collect_records,
    utc,
    values,
)

parametrize_lookup_modes = pytest.mark.parametrize(
    "max_inline_words", [100, 1], ids=["inline", "joined"]
)


def create_titles_df(spark, titles):
    return create_df(
        spark, [(title, None) for title in titles], "title string, summary string"
    )


def score_titles(spark, scorer, titles) -> dict:
    rows = collect_records(scorer.score_titles(create_titles_df(spark, titles)))
    return {
        row["title"]: (row["title_sentiment_score"], row["title_sentiment_label"])
        for row in rows
    }


@parametrize_lookup_modes
def test_score_is_exact_mean_polarity_of_lexicon_words(
    spark, data_dir, max_inline_words
):
    expected = {
        None: (0.0, "neutral"),
        "nothing known": (0.0, "neutral"),
        "not GOOD": (0.7, "positive"),
        "bad, bad4good plain": (-0.175, "negative"),
        "fine fine fine": (0.1, "neutral"),
        "fair plain": (0.1, "neutral"),
    }
    scorer = LexiconScorer(
        read_input(spark, data_dir, "polarity_lexicon"), max_inline_words
    )
    assert score_titles(spark, scorer, expected) == expected


@parametrize_lookup_modes
def test_modifier_applies_only_to_next_word(spark, data_dir, max_inline_words):
    expected = {
        "not": (0.0, "neutral"),
        "Not... good": (-0.35, "negative"),
        "not so good": (0.7, "positive"),
        "good not": (0.7, "positive"),
        "very good": (0.6, "positive"),
        "not very bad": (-0.55, "negative"),
    }
    scorer = ModifierScorer(
        read_input(spark, data_dir, "polarity_lexicon"), max_inline_words
    )
    assert score_titles(spark, scorer, expected) == expected


def test_text_columns_are_required_and_resolved_case_insensitively(spark, data_dir):
    scorer = LexiconScorer(read_input(spark, data_dir, "polarity_lexicon"))
    scored_df = scorer.score(
        create_df(
            spark, [("good", "x " * 50_000 + "bad")], "TITLE string, Summary string"
        )
    )
    assert values(scored_df, "title_sentiment_label", "summary_sentiment_label") == [
        ("positive", "negative")
    ]
    with pytest.raises(ValueError, match="summary"):
        scorer.score(create_df(spark, [("good",)], "title string"))


@parametrize_lookup_modes
def test_classifier_picks_highest_score_and_breaks_ties_alphabetically(
    spark, data_dir, max_inline_words
):
    exp_bias, exp_weight = math.exp(0.5), math.exp(2)
    model = LinearClassifier(
        read_input(spark, data_dir, "classifier_weights"),
        max_inline_words=max_inline_words,
    )
    predictions_df = predict(
        create_titles_df(spark, [None, "Go-od", "good bad", "odd odd"]), model
    )
    assert values(
        predictions_df, "title", "predicted_sentiment", "predicted_label", "confidence"
    ) == [
        (None, "NEUTRAL", 0, pytest.approx(exp_bias / (exp_bias + 3))),
        (
            "Go-od",
            "POSITIVE",
            1,
            pytest.approx(exp_weight / (exp_weight + exp_bias + 2)),
        ),
        (
            "good bad",
            "NEGATIVE",
            -1,
            pytest.approx(exp_weight / (2 * exp_weight + exp_bias + 1)),
        ),
        ("odd odd", "MIXED", 0, 1.0),
    ]


@pytest.mark.parametrize(
    "input_words, expected", [(512, "NEUTRAL"), (None, "POSITIVE")]
)
def test_classifier_truncates_input_to_model_word_limit(
    spark, data_dir, input_words, expected
):
    model = LinearClassifier(
        read_input(spark, data_dir, "classifier_weights"), input_words
    )
    assert values(
        predict(create_titles_df(spark, ["word " * 512 + "good"]), model),
        "predicted_sentiment",
    ) == [expected]


def test_predicting_with_different_model_overwrites_table(spark, data_dir, output_dir):
    add_input_file(data_dir, "feed_staging", [delivery(title="good")])
    initial_df = jobs.predict_sentiment(spark, data_dir, output_dir)
    negative_model = LinearClassifier(
        create_df(spark, [("[bias]", "negative", 1)], "classifier_weights")
    )
    jobs.predict_sentiment(spark, data_dir, output_dir, negative_model)
    stored_df = Warehouse(spark, output_dir).read("predict_sentiment")
    assert (
        values(initial_df, "predicted_label"),
        values(stored_df, "predicted_label"),
    ) == ([1], [-1])
    assert stored_df.schema == initial_df.schema


def test_smaller_sample_is_subset_of_larger_sample(spark, tiny_tables):
    small, large = (
        values(jobs.scoring_sample(spark, tiny_tables, size), "event_id")
        for size in (10, 50)
    )
    assert len(large) == 50 and small == large[:10]


def test_verdict_uses_latest_review(spark):
    reviews = [
        (9, "a", None, "negative", None),
        (1, "a", utc("2024-01-01"), "neutral", None),
        (2, "a", utc("2024-01-01"), None, " Positive"),
        (3, None, utc("2024-01-01"), "positive", None),
    ]
    assert values(
        get_latest_verdicts(create_df(spark, reviews, "article_reviews")),
        "verdict",
        "is_fallback",
    ) == [("positive", True)]
