"""Tests that compare fitted models with reference implementations and held-out verdicts."""

from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from feedlake.learning import word_weights
from feedlake.learning.effects import source_and_day_effects
from feedlake.learning.lexicon_expansion import expand_lexicon
from feedlake.learning.sentiment_model import (
    compute_test_accuracy,
    train_sentiment_classifier,
)
from feedlake.learning.topics import discover_topics
from feedlake.learning.word_weights import learn_word_polarity
from tests.support import (
    add_input_file,
    assert_same_rows,
    delivery,
    read_input_rows,
    extract_article_keywords,
    collect_records,
    run_specification,
    utc,
    values,
)

LABEL_POLARITIES = {"positive": 1, "neutral": 0, "negative": -1}


def get_keyword_sets(data_dir: str, key_column: str) -> dict[str, set[str]]:
    stop_words = {row["word"] for row in read_input_rows(data_dir, "stop_words")}
    return {
        row[key_column]: set(extract_article_keywords(row, stop_words))
        for row in collect_records(run_specification("build_events", data_dir))
    }


def get_verdicts_by_link(data_dir: str) -> dict[str, str]:
    rows = collect_records(run_specification("_verdicts", data_dir))
    return {
        row["link"]: row["verdict"]
        for row in rows
        if row["is_judged"] and row["link"] is not None
    }


def test_polarity_propagation_matches_reference_implementation(spark, tables):
    keyword_sets = [
        words for words in get_keyword_sets(tables, "link").values() if words
    ]
    lexicon = read_input_rows(tables, "polarity_lexicon")
    seed_polarity = {
        row["word"]: float(row["polarity"])
        for row in lexicon
        if row["polarity"] is not None
    }
    polarity = seed_polarity
    for _ in range(10):
        article_means_by_word = defaultdict(list)
        for words in keyword_sets:
            mean = fmean(polarity.get(word, 0.0) for word in words)
            for word in words - seed_polarity.keys():
                article_means_by_word[word].append(mean)
        polarity = seed_polarity | {
            word: fmean(means) for word, means in article_means_by_word.items()
        }
    expected = [
        {"keyword": word, "article_count": len(means), "polarity": polarity[word]}
        for word, means in article_means_by_word.items()
        if len(means) >= 5
    ]
    assert_same_rows(expand_lexicon(spark, tables), expected)


def test_source_and_day_effects_match_reference_implementation(spark, tables):
    articles = [
        (
            ("source", row["source_id"]),
            ("day", str(row["published_local"].date())),
            LABEL_POLARITIES[row["title_sentiment_label"]],
        )
        for row in collect_records(run_specification("score_sentiment", tables))
        if row["source_id"] is not None
    ]
    mean = fmean(tone for *_, tone in articles)
    effects = defaultdict(float)
    observations_by_group = defaultdict(list)
    for source, day, tone in articles:
        observations_by_group[source].append((tone, day))
        observations_by_group[day].append((tone, source))
    for kind in ["source", "day"] * 10:
        for group, observations in observations_by_group.items():
            if group[0] == kind:
                effects[group] = sum(
                    tone - mean - effects[other_group]
                    for tone, other_group in observations
                ) / (len(observations) + 10)
    expected = [
        {
            "kind": kind,
            "name": name,
            "article_count": len(observations),
            "raw_net": fmean(tone for tone, _ in observations),
        }
        | {"effect": effects[kind, name]}
        for (kind, name), observations in observations_by_group.items()
    ]
    assert_same_rows(source_and_day_effects(spark, tables), expected)


def assert_near_minimum_loss(weights: list[dict], data_dir: str) -> None:
    keywords_by_link = get_keyword_sets(data_dir, "link")
    verdicts = get_verdicts_by_link(data_dir)
    links = sorted(keywords_by_link.keys() & verdicts.keys())
    doc_freq = Counter(word for link in links for word in keywords_by_link[link])
    assert {row["keyword"]: row["article_count"] for row in weights} == {
        w: n for w, n in doc_freq.items() if n >= 5
    }

    features = np.array(
        [
            [row["keyword"] in keywords_by_link[link] for row in weights]
            for link in links
        ],
        float,
    )
    targets = np.array([LABEL_POLARITIES[verdicts[link]] for link in links])
    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(weights)), features.T @ targets
    )
    learned_weights = np.array([row["weight"] for row in weights])
    loss, min_loss = (
        np.sum((features @ w - targets) ** 2) + 10 * np.sum(w**2)
        for w in (learned_weights, optimal_weights)
    )
    assert loss <= 1.01 * min_loss


def test_word_weights_reach_near_minimum_ridge_loss(spark, tables):
    assert_near_minimum_loss(
        collect_records(learn_word_polarity(spark, tables)), tables
    )


def test_learn_word_polarity_raises_on_non_convergence(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(word_weights, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        learn_word_polarity(spark, tiny_tables)


def test_word_weights_converge_on_identical_articles(spark, data_dir):
    add_input_file(
        data_dir, "feed_staging", [delivery(str(number)) for number in range(6)]
    )
    add_input_file(
        data_dir,
        "article_reviews",
        [(number, str(number), None, "positive", None) for number in range(6)],
    )
    assert_near_minimum_loss(
        collect_records(learn_word_polarity(spark, data_dir)), data_dir
    )


@pytest.mark.parametrize("sample, margin", [("tables", 0.1), ("large_tables", 0.2)])
def test_classifier_beats_majority_class_baseline_on_test_split(
    spark, request, sample, margin
):
    tables = request.getfixturevalue(sample)
    predictions_df = train_sentiment_classifier(spark, tables)
    verdicts = get_verdicts_by_link(tables)
    expected = []
    for article in collect_records(run_specification("_articles", tables)):
        split = "test" if (article["clean_id"] or "")[:1] in "0123" else "train"
        verdict = verdicts.get(article["link"])
        expected.append(
            {
                "event_id": article["event_id"],
                "split": split if verdict else "none",
                "verdict": verdict,
            }
        )
    assert_same_rows(
        predictions_df.filter("confidence BETWEEN 0 AND 1").select(
            "event_id", "split", "verdict"
        ),
        expected,
    )
    test_label_counts = Counter(
        row["verdict"] for row in expected if row["split"] == "test"
    )
    assert (
        compute_test_accuracy(predictions_df)
        >= max(test_label_counts.values()) / test_label_counts.total() + margin
    )


def test_held_out_verdicts_do_not_leak_into_training(spark, data_dir):
    # The hash of link 'a' starts with 0 (test split); the hash of 'b' starts with 9 (train split).
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery("a", title="good"), delivery("b", title="bad"), delivery(None)],
    )
    predictions_per_run = []
    for number, (link, verdict) in enumerate([("b", "negative"), ("a", "positive")]):
        add_input_file(
            data_dir,
            "article_reviews",
            [(number, link, utc("2024-02-01"), verdict, None)],
        )
        predictions_df = train_sentiment_classifier(spark, data_dir)
        predictions_per_run.append(
            collect_records(
                predictions_df.select("event_id", "predicted_sentiment", "confidence")
            )
        )
    assert values(predictions_df, "split") == ["none", "test", "train"]
    assert_same_rows(*predictions_per_run)


@pytest.mark.parametrize("sample", ["tables", "large_tables"])
def test_topics_are_balanced_and_have_representative_keywords(
    spark, request, sample, output_dir
):
    tables = request.getfixturevalue(sample)
    keywords = get_keyword_sets(tables, "event_id")
    topics = defaultdict(list)
    rows = collect_records(discover_topics(spark, tables, output_dir))
    assert sorted(row["event_id"] for row in rows) == sorted(keywords)
    for row in rows:
        assert (
            (row["topic"] is None)
            == (row["topic_keywords"] is None)
            == (not keywords[row["event_id"]])
        )
        if row["topic"]:
            topics[row["topic"], frozenset(row["topic_keywords"])].append(
                keywords[row["event_id"]]
            )

    assert 8 <= len(topics) <= 12 and all(
        1 <= topic <= 12 and len(top_terms) == 10 for topic, top_terms in topics
    )
    assert max(map(len, topics.values())) <= 0.4 * len(rows)
    assert (
        fmean(
            bool(words & top_terms)
            for (_, top_terms), keyword_sets in topics.items()
            for words in keyword_sets
        )
        >= 0.8
    )
    doc_freq = Counter(word for words in keywords.values() for word in words)
    is_representative = [
        fmean(term in words for words in keyword_sets) >= 2 * doc_freq[term] / len(rows)
        for (_, top_terms), keyword_sets in topics.items()
        for term in top_terms
    ]
    assert fmean(is_representative) >= 0.7
    (model_dir,) = Path(output_dir, "models").iterdir()
    assert len(PipelineModel.load(str(model_dir)).stages[-1].clusterCenters()) >= len(
        topics
    )
    assert values(spark.read.parquet(f"{model_dir}/word_vectors"), "keyword") == sorted(
        doc_freq
    )


def test_topic_keywords_include_all_terms_when_vocabulary_is_small(spark, data_dir):
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(title, title=title) for title in ("solar grid", "chip", "the 42")],
    )
    topics_df = discover_topics(spark, data_dir).selectExpr(
        "sort_array(topic_keywords) AS names"
    )
    assert values(topics_df, "names") == [
        None,
        ["chip", "grid", "solar"],
        ["chip", "grid", "solar"],
    ]
