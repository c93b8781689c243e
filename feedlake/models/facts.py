"""Article-level facts. Each step adds columns and leaves column pruning to Catalyst."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, hour, octet_length

from feedlake.functions.keys import date_key, event_key, source_key
from feedlake.functions.text import count_words_by_spaces, count_words_by_whitespace
from feedlake.functions.timestamps import publication_date
from feedlake.operators.joins import join_salted

MAX_BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per source dimension row, excluding the source name.
SOURCE_ROW_BYTES = 96


def join_dimension_keys(
    articles: DataFrame, source_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Look up ``source_id`` and ``date_key`` in the stored dimensions. Unmatched rows get null keys.

    The source keys are broadcast if their estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise a salted
    shuffle join spreads the articles of skewed sources across many tasks.
    """
    source_keys = source_dim.select(col("source_name").alias("source"), "source_id")
    estimated_bytes = (
        source_keys.agg(F.sum(octet_length("source") + SOURCE_ROW_BYTES)).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        keyed_articles = articles.join(broadcast(source_keys), "source", "left")
    else:
        keyed_articles = join_salted(
            articles, source_keys, ["source"], ["link"], "left"
        )
    date_keys = date_dim.select("full_date", "date_key")
    return keyed_articles.join(
        date_keys, publication_date() == col("full_date"), "left"
    ).drop("full_date")


def derive_dimension_keys(articles: DataFrame) -> DataFrame:
    """Compute the dimension keys directly from the articles, without building or joining the dimensions."""
    return articles.withColumns(
        {"source_id": source_key("source"), "date_key": date_key("published_local")}
    )


def articles_to_events(keyed_articles: DataFrame) -> DataFrame:
    """Add the event key and word counts. A link republished at a different time is a new event."""
    return keyed_articles.withColumns(
        {
            "event_id": event_key("link", "published_at"),
            "title_word_count": count_words_by_whitespace("title"),
            "summary_word_count": count_words_by_whitespace("summary"),
        }
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Recompute word counts, splitting on spaces only, and add the engagement score and publisher's local hour."""
    events_with_counts = events.withColumns(
        {
            "title_word_count": count_words_by_spaces("title"),
            "summary_word_count": count_words_by_spaces("summary"),
        }
    )
    engagement = expr(
        "CAST((title_word_count + summary_word_count) * 0.01 AS decimal(16,6))"
    )
    return events_with_counts.withColumns(
        {"engagement_score": engagement, "published_hour": hour("published_local")}
    )
