from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from feedlake.datasets import build_current_events
from feedlake.models.deliveries import (
    latest_articles,
    get_latest_fields,
    validate_deliveries,
    parse_deliveries,
)
from feedlake.models.dimensions import build_date_dimension, source_dimension
from feedlake.models.facts import (
    derive_dimension_keys,
    enrich_events,
    join_dimension_keys,
)
from feedlake.models.history import build_revision_history
from feedlake.models.rollups import overall_labels_by_source
from tests.support import delivery, create_df, utc, values


def typed(spark, *rows):
    return parse_deliveries(create_df(spark, list(rows), "feed_staging"))


def test_latest_articles_keeps_latest_load_and_breaks_ties_by_greatest_string_id(spark):
    deliveries_df = typed(
        spark,
        delivery("a", "2024-01-02", title="newer"),
        delivery("a", "2024-01-01", id="9", title="older"),
        delivery("b", id="9", title="nine"),
        delivery("b", id="10", title="ten"),
        delivery("b", id=None, title="no id"),
        delivery(None, "2024-01-01", title="first without link"),
        delivery(None, "2024-01-02", title=None),
    )
    assert values(latest_articles(deliveries_df), "link", "title") == [
        (None, None),
        ("a", "newer"),
        ("b", "nine"),
    ]


def test_get_latest_fields_breaks_ties_by_entry_then_feed_url(spark):
    rows = [
        delivery(link, id=id, title=title)
        for link, id in [("a", "1"), (None, None)]
        for title in "mzabc"
    ]
    rows += [delivery("b", feed_url=url) for url in ("x", None, "y")] + [
        delivery("a", id="0", title="zz")
    ]
    latest_df = get_latest_fields(
        create_df(spark, rows, "feed_staging"), ["link", "title", "feed_url"]
    )
    assert values(latest_df, *latest_df.columns) == [
        (None, "z", None),
        ("a", "z", None),
        ("b", "Plain title", "y"),
    ]


def test_date_key_and_hour_use_publisher_local_time(spark):
    deliveries_df = typed(
        spark,
        delivery(
            "a",
            published="Mon, 01 Jan 2024 23:30:00 -0500",
            title="one two three",
            summary="<p>a b c d</p>",
        ),
        delivery("b", "2024-02-03 04:05", published="soon", title=None),
    )
    assert values(
        enrich_events(build_current_events(deliveries_df)),
        "date_key",
        "published_hour",
        "published_at",
        "engagement_score",
    ) == [
        (20240101, 23, utc("2024-01-02 04:30"), Decimal("0.07")),
        (20240203, 4, utc("2024-02-03 04:05"), None),
    ]


def test_source_dimension_uses_latest_non_null_url_and_flags_inactive_sources(spark):
    deliveries_df = typed(
        spark,
        delivery(
            "a",
            "2024-01-01",
            feed_url="https://old.example/feed",
            published="2024-01-01",
        ),
        delivery(
            "b",
            "2024-01-02",
            feed_url="https://new.example:80/feed",
            published="2024-01-30T23:59:59",
        ),
        delivery("c", "2024-01-03", published="2024-01-03"),
        delivery("d", "2024-01-04", source="daily", published="2024-01-31"),
        delivery("e", "2024-03-01", source=None),
    )
    sources_df = source_dimension(latest_articles(deliveries_df), deliveries_df)
    expected = [("Daily", "new.example", False), ("daily", None, True)]
    assert values(sources_df, "source_name", "domain", "active_flag") == expected


def test_date_dimension_has_no_gaps(spark):
    articles_df = typed(
        spark,
        delivery("a", published="2024-02-28"),
        delivery("b", published="2024-03-03"),
    )
    assert values(
        build_date_dimension(articles_df), "date_key", "day_of_week", "is_weekend"
    ) == [
        (20240228, 4, False),
        (20240229, 5, False),
        (20240301, 6, False),
        (20240302, 7, True),
        (20240303, 1, True),
    ]


@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_derived_keys_match_joined_dimension_keys(spark, monkeypatch, max_bytes):
    monkeypatch.setattr("feedlake.models.facts.MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr("feedlake.operators.joins.ROWS_PER_SALT", 2)
    edge_cases = delivery("b", source=None, published="2024-01-12"), delivery(
        "c", source=""
    )
    articles_df = typed(spark, *edge_cases, *map(delivery, "adefghi"))
    joined_df = join_dimension_keys(
        articles_df,
        source_dimension(articles_df, articles_df),
        build_date_dimension(articles_df),
    )
    columns = ("link", "source_id", "date_key")
    assert values(joined_df, *columns) == values(
        derive_dimension_keys(articles_df), *columns
    )
    assert values(joined_df, *columns)[:2] == [
        ("a", md5(b"Daily").hexdigest(), 20240110),
        ("b", None, 20240112),
    ]


def test_overall_label_falls_back_to_summary_only_when_title_label_is_null(spark):
    published_local = datetime(2024, 1, 1, 23)
    labels = [
        ("positive", "negative"),
        (None, "negative"),
        (None, None),
        ("mixed", "positive"),
    ]
    scored_df = create_df(
        spark,
        [
            *((published_local, "s", *pair) for pair in labels),
            (published_local, None, "neutral", None),
        ],
        "published_local timestamp_ntz, source_id string, title_sentiment_label string, summary_sentiment_label string",
    )
    columns = (
        "date",
        "date_source",
        "positive_count",
        "negative_count",
        "total_count",
        "negative_pct",
    )
    assert values(overall_labels_by_source(scored_df), *columns) == [
        (date(2024, 1, 1), None, 0, 0, 1, Decimal(0)),
        (date(2024, 1, 1), "2024-01-01_s", 1, 1, 4, Decimal(25)),
    ]


def test_validate_deliveries_splits_valid_and_rejected_rows_with_reasons(spark):
    row_without_entry = ("1", "[]", utc("2024-01-01"), None)
    valid_df, rejected_df = validate_deliveries(
        typed(
            spark,
            delivery("", title=""),
            delivery(None, source=None),
            row_without_entry,
        )
    )
    assert values(valid_df, "link") == [""]
    assert values(rejected_df, "reasons") == [
        ["no_entry"],
        ["null_link", "null_source"],
    ]


def test_reverting_to_earlier_text_creates_new_version(spark):
    titles = ["first", "first", None, "", "first"]
    deliveries = [
        delivery(loaded=f"2024-01-0{day}", title=title)
        for day, title in enumerate(titles, start=1)
    ]
    history_df = build_revision_history(typed(spark, *deliveries, deliveries[0]))
    assert values(history_df, "version", "title", "delivery_count", "valid_to") == [
        (1, "first", 3, utc("2024-01-03")),
        (2, None, 1, utc("2024-01-04")),
        (3, "", 1, utc("2024-01-05")),
        (4, "first", 1, None),
    ]
