"""Parse and deduplicate staged JSON into articles.

A delivery is one ingested record of a feed entry; an article is the latest delivery for a link.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from feedlake.functions.feed_dates import with_parsed_published_time
from feedlake.functions.json_text import parse_entry, parse_strict_json
from feedlake.functions.keys import link_key
from feedlake.functions.text import strip_tags
from feedlake.functions.timestamps import to_utc_ntz
from feedlake.operators.joins import join_null_safe
from feedlake.operators.ranking import first_per_group
from feedlake.operators.screens import KeyScreen
from feedlake.session import materialize

# Deliveries for a link are ranked by these columns, nulls lowest. All but the first are deterministic tie-breakers.
DELIVERY_RANK_COLUMNS = ("load_timestamp", "id", "rss_entry", "feed_url")

# An article missing any of these fields fails the warehouse checks.
REQUIRED_FIELDS = ("link", "title", "source")


class ValidatedDeliveries(NamedTuple):
    usable: DataFrame
    faulty: DataFrame


def with_entry_fields(staging: DataFrame) -> DataFrame:
    """Add the fields parsed from ``rss_entry``, plus a ``has_entry`` flag that is true if it is a JSON object."""
    return staging.select("*", parse_entry("rss_entry").alias("_entry")).selectExpr(
        *staging.columns,
        "_entry IS NOT NULL AS has_entry",
        "_entry.link",
        "_entry.source",
        "_entry.title",
        "_entry.summary AS summary_html",
        "_entry.published",
    )


def with_link(staging: DataFrame) -> DataFrame:
    """Add only the entry's ``link``, unless the column already exists."""
    if "link" in staging.columns:
        return staging
    parsed = staging.select(
        "*", parse_strict_json("rss_entry", "struct<link: string>").alias("_entry")
    )
    return parsed.select(*staging.columns, "_entry.link")


def parse_deliveries(staging: DataFrame) -> DataFrame:
    """Add each entry's fields and publication time, falling back to the load time if it cannot be parsed."""
    return with_parsed_published_time(with_entry_fields(staging)).withColumns(
        {
            "published_at": coalesce("stated_at", "load_timestamp"),
            "published_local": coalesce("stated_local", to_utc_ntz("load_timestamp")),
        }
    )


def nullify_untied_entries(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Null out ``rss_entry`` in the deliveries parsed from ``staging`` where it is not needed as a tie-breaker.

    The raw entry duplicates the parsed fields and only affects the rank when link, load time and id are all equal.
    """
    leading_rank_columns = DELIVERY_RANK_COLUMNS[:2]
    tie_candidates = with_link(
        KeyScreen.of_repeated(staging, leading_rank_columns).admitted(staging)
    )
    flagged = KeyScreen.of_repeated(
        tie_candidates, ["link", *leading_rank_columns]
    ).flagged(deliveries, "_may_tie")
    return flagged.withColumn(
        "rss_entry", when(col("_may_tie"), col("rss_entry"))
    ).drop("_may_tie")


def deliveries_to_articles(deliveries: DataFrame) -> DataFrame:
    """Add the article key and an HTML-stripped summary to parsed deliveries already deduplicated by link."""
    return deliveries.withColumns(
        {"clean_id": link_key("link"), "summary": strip_tags("summary_html")}
    )


def get_latest_deliveries(staging: DataFrame) -> DataFrame:
    """Return the latest row for each link, including the ``link`` column. Null links form a single group."""
    # Links share long prefixes. Sorting by their hash first means Spark rarely compares more than eight bytes.
    partition_keys = [xxhash64("link"), "link"]
    return first_per_group(
        with_link(staging),
        partition_keys,
        [desc(column) for column in DELIVERY_RANK_COLUMNS],
    )


def latest_articles(staging: DataFrame) -> DataFrame:
    """Return one article per link from staged rows. Only raw entries are shuffled; parsing follows deduplication."""
    latest_deliveries = get_latest_deliveries(
        with_link(staging).select("link", *DELIVERY_RANK_COLUMNS)
    )
    articles = deliveries_to_articles(
        parse_deliveries(latest_deliveries.drop("link"))
    ).drop("stated_at", "stated_local")
    # A generator blocks predicate pushdown, which would inline the whole date parser into each filter on these columns.
    time_columns = "published_at, published_local"
    return articles.selectExpr(
        f"* EXCEPT ({time_columns})", f"inline(array(struct({time_columns})))"
    )


def get_latest_typed_articles(deliveries: DataFrame) -> DataFrame:
    """Return one article per link from parsed deliveries. Links that occur only once skip the shuffle.

    This takes three scans of the deliveries, one of which reads only the links.
    """
    duplicate_link_filter = KeyScreen.of_repeated(deliveries, ["link"])
    return deliveries_to_articles(
        duplicate_link_filter.rejected(deliveries).union(
            get_latest_deliveries(duplicate_link_filter.admitted(deliveries))
        )
    )


def get_latest_fields(staging: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a few small fields from each link's latest delivery, without shuffling the raw entries.

    Deliveries are ranked by load time and id. Entries are re-read only for links that tie on both.
    """
    leading_rank_columns = list(DELIVERY_RANK_COLUMNS[:2])
    deliveries = parse_deliveries(staging).withColumn(
        "entry_hash", xxhash64("rss_entry")
    )
    top_ranked = F.max(
        struct(
            *leading_rank_columns,
            "entry_hash",
            "feed_url",
            struct(*fields).alias("fields"),
        )
    )
    lowest_hash = max_by(
        "entry_hash", struct(*leading_rank_columns, bitwise_not("entry_hash"))
    )
    latest_per_link = deliveries.groupBy(xxhash64("link"), "link").agg(
        top_ranked.alias("top"), lowest_hash.alias("lowest_hash")
    )
    tie_key = when(
        expr("top.entry_hash != lowest_hash"),
        struct("link", *(f"top.{column}" for column in leading_rank_columns)),
    )
    latest_per_link = materialize(
        latest_per_link.select("top.fields.*", tie_key.alias("tie"))
    )
    ties = materialize(
        latest_per_link.filter("tie.load_timestamp IS NOT NULL").select("tie.*")
    )
    tie_candidates = with_link(
        join_null_safe(staging, ties.drop("link"), leading_rank_columns, "left_semi")
    )
    resolved_ties = latest_articles(
        join_null_safe(tie_candidates, ties, ties.columns, "left_semi")
    )
    return (
        latest_per_link.filter("tie IS NULL")
        .select(*fields)
        .union(resolved_ties.select(*fields))
    )


def validate_deliveries(deliveries: DataFrame) -> ValidatedDeliveries:
    """Split parsed deliveries into valid rows and rows that would fail the hourly run, with their ``reasons``."""
    is_valid = expr(" AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS))
    null_reasons = array(
        *(when(col(field).isNull(), f"null_{field}") for field in REQUIRED_FIELDS)
    )
    reasons = when(col("has_entry"), array_compact(null_reasons)).otherwise(
        array(lit("no_entry"))
    )
    return ValidatedDeliveries(
        deliveries.filter(is_valid),
        deliveries.filter(~is_valid).withColumn("reasons", reasons),
    )
