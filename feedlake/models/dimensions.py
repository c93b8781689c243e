"""The source and date dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    month,
    quarter,
    sequence,
    struct,
    unix_micros,
    when,
    year,
)

from feedlake.functions.keys import date_key, source_key
from feedlake.functions.text import extract_host
from feedlake.functions.timestamps import (
    MICROS_PER_DAY,
    is_weekend,
    micros_between,
    publication_date,
)

# Article fields required to build the source dimension.
SOURCE_FIELDS = ("source", "published_at", "load_timestamp", "feed_url")


def source_dimension(
    articles: DataFrame, deliveries: DataFrame, active_days: int = 30
) -> DataFrame:
    """Return one row per non-null source, with its most recently loaded feed URL.

    A source is active if it published within ``active_days`` before the latest load time in ``deliveries``.
    """
    latest_load = deliveries.agg(F.max("load_timestamp")).scalar()
    recency_sort_key = struct(-unix_micros("load_timestamp"), "feed_url")
    sources = (
        articles.filter(col("source").isNotNull())
        .groupBy(col("source").alias("source_name"))
        .agg(
            F.min(when(col("feed_url").isNotNull(), recency_sort_key))[
                "feed_url"
            ].alias("feed_url"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
            F.max("load_timestamp").alias("load_timestamp"),
        )
    )
    return sources.withColumns(
        {
            "source_id": source_key("source_name"),
            "domain": extract_host("feed_url"),
            "active_flag": micros_between("last_seen", latest_load)
            <= active_days * MICROS_PER_DAY,
        }
    )


def build_date_dimension(articles: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last publication date, including days with no articles."""
    date_range = articles.agg(
        F.min(publication_date()).alias("first"),
        F.max(publication_date()).alias("last"),
    )
    day_offsets = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    return day_offsets.select(
        date_add("first", "offset").alias("full_date")
    ).withColumns(
        {
            "date_key": date_key("full_date"),
            "year": year("full_date"),
            "month": month("full_date"),
            "day": dayofmonth("full_date"),
            "quarter": quarter("full_date"),
            "day_of_week": dayofweek("full_date"),
            "is_weekend": is_weekend(dayofweek("full_date")),
        }
    )
