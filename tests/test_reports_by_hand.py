"""Report tests using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from feedlake.analytics.headlines import sentiment_by_engagement
from feedlake.analytics.sources import source_leaderboard
from feedlake.analytics.trends import forecast_source_sentiment
from feedlake.quality.delivery_audits import ingest_lag_by_source
from feedlake.quality.identity_audits import link_variants, source_aliases
from feedlake.quality.transport_audits import load_gaps
from feedlake.scoring.evaluation import scorer_agreement
from feedlake.scoring.reviews import review_agreement
from tests.support import add_input_file, delivery, utc, values


@pytest.fixture
def report(spark, data_dir):
    def run_report(job, deliveries: list[tuple], *columns: str) -> list:
        add_input_file(data_dir, "feed_staging", deliveries)
        return values(job(spark, data_dir), *columns)

    return run_report


def test_tied_sources_share_rank_and_next_rank_is_skipped(report):
    source_counts = {
        "half of 20": (10, 20),
        "half of 40": (20, 40),
        "quarter": (5, 20),
        "too small": (19, 19),
    }
    rows = [
        delivery(
            f"{source}{n}",
            source=source,
            title="good" if n < positive_count else "plain",
        )
        for source, (positive_count, total_count) in source_counts.items()
        for n in range(total_count)
    ]
    expected = [
        ("half of 20", 0.5, 1),
        ("half of 40", 0.5, 1),
        ("quarter", 0.25, 3),
        ("too small", 1.0, None),
    ]
    assert (
        report(source_leaderboard, rows, "source", "net_sentiment", "sentiment_rank")
        == expected
    )


def test_equal_lengths_share_decile_and_null_length_is_decile_zero(report):
    summaries = ["good", "bad", "plain", "good news", "a bad long day", None]
    rows = [
        delivery(str(n), title="One", summary=summary)
        for n, summary in enumerate(summaries)
    ]
    expected = [(0, 1, 0), (1, 3, Decimal("33.33")), (7, 1, 100), (9, 1, 0)]
    assert (
        report(sentiment_by_engagement, rows, "decile", "total_count", "positive_pct")
        == expected
    )


def test_forecast_extrapolates_linear_trend_capped_at_one(report):
    days = [("2024-01-06", "bad"), ("2024-01-10", "plain")] * 5 + [
        ("2023-12-13", "good"),
        ("2024-01-11", "bad"),
    ]
    rows = [
        delivery(str(n), published=day, title=title)
        for n, (day, title) in enumerate(days)
    ]
    expected = [
        (date(2024, 1, 10) + timedelta(n), 10, 0.25, min(n / 4, 1)) for n in range(1, 8)
    ]
    columns = "forecast_date", "article_count", "slope", "forecast_net"
    assert report(forecast_source_sentiment, rows, *columns) == expected


def test_scorer_agreement_computes_cohens_kappa(report):
    # Lexicon labels: +, -, 0, +. Classifier labels: +, -, 0, -. Observed agreement is 3/4; chance agreement is 5/16.
    texts = [("good", ""), ("bad", ""), ("plain", ""), ("fair", "bad")]
    rows = [
        delivery(title, title=title, summary=summary, source=None)
        for title, summary in texts
    ]
    expected = [("all", 3, 1, pytest.approx(7 / 11))]
    assert (
        report(
            scorer_agreement, rows, "scope", "agree_count", "opposite_count", "kappa"
        )
        == expected
    )


def test_ingest_lag_uses_first_load_per_link_and_skips_unparseable_dates(report):
    times = {
        "early": "12:00:01",
        "prompt": "12:00:00",
        "an hour": "11:00:00",
        "slow": "09:00:00",
    }
    rows = [
        delivery(link, published=f"2024-01-10T{time}") for link, time in times.items()
    ]
    rows += [
        delivery("slow", "2024-01-20", published="2024-01-10T09:00:00"),
        delivery("undated", published="soon"),
    ]
    columns = "link_count", "p50_seconds", "p90_seconds", "within_hour_pct"
    assert report(ingest_lag_by_source, rows, *columns) == [(4, 0, 10_800, 50)]


def test_link_variants_strips_only_tracking_parameters_and_fragments(report):
    links = [
        "x/a",
        "x/a",
        "x/a?utm_source=mail",
        "x/a#top",
        "x/a?page=2",
        "x/b?fbclid=1&id=7",
        "x/b?id=7",
    ]
    expected = [("x/a", 3, 4), ("x/b?id=7", 2, 2)]
    assert (
        report(
            link_variants,
            list(map(delivery, links)),
            "page",
            "link_count",
            "delivery_count",
        )
        == expected
    )


def test_placeholder_title_does_not_replace_current_source_name(report):
    names = ["Old Times", "daily ", "Daily", "Unknown"]
    rows = [
        delivery(loaded=f"2024-01-1{n}", feed_url="feed", source=name)
        for n, name in enumerate(names)
    ]
    expected = [
        ("Daily", "current"),
        ("Old Times", "former"),
        ("Unknown", "placeholder"),
        ("daily ", "spelling"),
    ]
    assert (
        report(
            source_aliases, [*rows, delivery(feed_url="steady")], "source", "relation"
        )
        == expected
    )


def test_load_gaps_excludes_interval_of_exactly_one_hour(report):
    rows = [
        delivery(loaded=f"2024-01-10 {time}")
        for time in ("08:30", "09:30", "09:45", "10:45:01")
    ]
    assert report(load_gaps, rows, "stopped_at", "gap_seconds") == [
        (utc("2024-01-10 09:45"), 3601)
    ]


def test_review_agreement_compares_reviews_of_same_link(spark, data_dir):
    labels = {
        "split": ["positive", " Positive", "negative"],
        "agreed": ["negative"] * 2,
        "once": ["neutral", "mixed"],
    }
    reviews = [
        (link, label) for link, link_labels in labels.items() for label in link_labels
    ]
    add_input_file(
        data_dir,
        "article_reviews",
        [(n, link, None, label, None) for n, (link, label) in enumerate(reviews)],
    )
    expected = [("negative", 3, pytest.approx(2 / 3)), ("positive", 2, 0.5)]
    assert (
        values(review_agreement(spark, data_dir), "label", "review_count", "agreement")
        == expected
    )
