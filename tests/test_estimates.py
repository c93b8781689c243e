"""Check that each estimate is within its stated error bound of the exact result, computed in plain Python."""

import math
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql.functions import expr

from feedlake import datasets
from feedlake.analytics import estimates
from tests import by_hand
from tests.support import (
    assert_same_rows,
    read_input_rows,
    extract_article_keywords,
    collect_records,
    run_specification,
    values,
)


def test_distinct_links(spark, tables):
    links_by_group = defaultdict(list)
    for row in collect_records(run_specification("build_base", tables)):
        if row["link"] is not None and row["source"] is not None:
            for group in product(
                (row["source"], None), (f"{row['load_timestamp']:%Y-%m}", "all")
            ):
                links_by_group[group].append(row["link"])
    rows = collect_records(estimates.approx_distinct_links(spark, tables))
    assert len(rows) == len(links_by_group)
    for row in rows:
        links = links_by_group[row["source"], row["month"]]
        assert row["delivery_count"] == len(links)
        assert abs(row["approx_links"] - len(set(links))) <= max(
            2, 0.05 * len(set(links))
        )


def test_score_quantiles(spark, tables):
    scores_by_date = defaultdict(list)
    for row in collect_records(run_specification("score_sentiment", tables)):
        if row["summary"] is not None:
            scores_by_date[row["published_local"].date()].append(
                row["summary_sentiment_score"]
            )
    rows = collect_records(estimates.approx_score_quantiles(spark, tables))
    assert {row["date"]: row["article_count"] for row in rows} == {
        day: len(scores) for day, scores in scores_by_date.items()
    }
    for row, (name, quantile) in product(rows, estimates.QUANTILES.items()):
        scores = scores_by_date[row["date"]]
        assert sum(score < row[name] - 1e-9 for score in scores) <= (
            quantile + 0.01
        ) * len(scores)
        assert sum(score <= row[name] + 1e-9 for score in scores) >= (
            quantile - 0.01
        ) * len(scores)


def assert_frequent_keywords(rows: list[dict], counts: Counter) -> None:
    total = counts.total()
    reported = {row["keyword"] for row in rows}
    assert (
        reported
        >= {keyword for keyword, count in counts.items() if count >= 0.002 * total}
        != set()
    )
    for row in rows:
        assert row["total_count"] == total and counts[row["keyword"]] >= 0.001 * total
        assert abs(row["approx_count"] - counts[row["keyword"]]) <= 0.001 * total


def test_frequent_keywords(spark, tables):
    stop_words = {row["word"] for row in read_input_rows(tables, "stop_words")}
    articles = collect_records(run_specification("build_clean", tables))
    counts = Counter(
        keyword
        for article in articles
        for keyword in extract_article_keywords(article, stop_words)
    )
    assert_frequent_keywords(
        collect_records(estimates.approx_frequent_keywords(spark, tables)), counts
    )


def test_frequent_keywords_when_cardinality_exceeds_sketch_size(spark):
    keyword = expr(
        "CASE WHEN id % 490 = 0 THEN 'spread' WHEN id < 420 THEN 'early' ELSE string(id) END"
    )
    words_df = spark.range(200_000, numPartitions=4).select(keyword.alias("keyword"))
    assert_frequent_keywords(
        collect_records(estimates.find_frequent_keywords(words_df)),
        Counter(values(words_df, "keyword")),
    )


def test_unseen_links(spark, tables):
    known_links = {
        row["link"]
        for row in read_input_rows(tables, "seen_links")
        + collect_records(run_specification("build_base", tables))
    }
    poll_times_by_link = defaultdict(list)
    for entry in by_hand.expected_feed_entries(tables):
        if entry["link"] is not None and entry["link"] not in known_links:
            poll_times_by_link[entry["link"]].append(entry["polled_at"])
    reported = values(
        estimates.approx_unseen_links(spark, tables),
        "link",
        "first_polled_at",
        "entry_count",
    )
    assert set(reported) <= {
        (link, min(times), len(times)) for link, times in poll_times_by_link.items()
    }
    assert len(poll_times_by_link) >= len(reported) >= 0.98 * len(poll_times_by_link)


def test_sampled_shares(spark, tables):
    month_by_event = {
        row["event_id"]: row["date_key"] // 100
        for row in collect_records(run_specification("build_events", tables))
    }
    labels_by_month = defaultdict(list)
    for row in collect_records(run_specification("predict_sentiment", tables)):
        labels_by_month[month_by_event[row["event_id"]]].append(
            row["predicted_sentiment"].lower()
        )
    rows = collect_records(estimates.sampled_sentiment_shares(spark, tables))
    assert len(rows) == len(labels_by_month)
    for row in rows:
        labels = labels_by_month[int(row["month"].replace("-", ""))]
        sample_size = row["sample_count"]
        assert row["article_count"] == len(labels) and abs(
            sample_size - len(labels) / 10
        ) <= 1 + 5 * math.sqrt(len(labels) / 10)
        for label in ("positive", "neutral", "negative"):
            estimate = row[f"{label}_pct"]
            exact = 100 * labels.count(label) / len(labels)
            assert (
                abs(estimate - exact) <= 250 / math.sqrt(sample_size)
                if sample_size
                else estimate is None
            )

    repartitioned_df = datasets.load_events(spark, tables).repartition(3)
    assert_same_rows(
        estimates.estimate_shares_from_sample(
            repartitioned_df, datasets.classifier(spark, tables)
        ),
        rows,
    )
