"""Audits for duplicate entities, which arise because warehouse keys match links and source names exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    max_by,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    trim,
    when,
)

from feedlake import datasets
from feedlake.session import materialize
from feedlake.sources.feeds import UNKNOWN_SOURCE

# Query parameters that track referrals and do not identify the page.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid"


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages counted as multiple articles: those with distinct links that normalize to the same URL."""
    return (
        datasets.deliveries(spark, data_dir)
        .filter("link IS NOT NULL")
        .groupBy("link")
        .count()
        .groupBy(normalize_url("link").alias("page"))
        .agg(
            count("*").alias("link_count"),
            F.sum("count").alias("delivery_count"),
            F.max("link").alias("example_link"),
        )
        .filter("link_count > 1")
    )


def normalize_url(url: Column | str) -> Column:
    """Strip surrounding spaces, the fragment and tracking parameters from a URL."""
    without_fragment = substring_index(trim(url), "#", 1)
    return rtrim(
        regexp_replace(
            without_fragment, rf"(?<=[?&])(?:{TRACKING_PARAMETERS})=[^&]*&?", ""
        ),
        lit("?&"),
    )


def source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aliases of each feed that has used more than one name and is therefore counted as multiple sources.

    ``relation`` is 'current' for the latest loaded name, 'spelling' for a case or padding variant of it, or 'former'.
    The default name of an untitled feed is marked 'placeholder' and is never the current name.
    """
    aliases_df = materialize(
        datasets.deliveries(spark, data_dir)
        .filter("feed_url IS NOT NULL AND source IS NOT NULL")
        .groupBy("feed_url", "source")
        .agg(
            count("*").alias("delivery_count"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
    )
    is_placeholder = col("source") == UNKNOWN_SOURCE
    latest_name = max_by(
        "source", struct(~is_placeholder, "last_loaded", "delivery_count", "source")
    )
    feeds_df = aliases_df.groupBy("feed_url").agg(
        latest_name.alias("current_name"), count("*").alias("name_count")
    )
    is_variant = lower(trim("source")) == lower(trim("current_name"))
    is_current = col("source") == col("current_name")
    relation = (
        when(is_placeholder, "placeholder")
        .when(is_current, "current")
        .when(is_variant, "spelling")
    )
    renamed_feeds_df = feeds_df.filter("name_count > 1").drop("name_count")
    return aliases_df.join(renamed_feeds_df, "feed_url").withColumn(
        "relation", relation.otherwise("former")
    )
