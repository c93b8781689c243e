"""Article revision history (SCD Type 2), preserving the edits lost by deduplicating to the latest delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from feedlake.functions.text import content_digest
from feedlake.models.deliveries import DELIVERY_RANK_COLUMNS
from feedlake.operators.ordered import collapse_runs

REVISIONS_SCHEMA = {
    "link": "string",
    "version": "int",
    "title": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "delivery_count": "bigint",
    "is_current": "boolean",
}


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Return one row per link version. A version starts when the title or summary differs from the previous delivery.

    Exact duplicates are counted before the shuffle, and a link's remaining deliveries are sorted in blocks,
    so a live page that appears in every load does not end up in a single task.
    """
    distinct_deliveries = (
        deliveries.filter(col("link").isNotNull())
        .groupBy(
            "link",
            *DELIVERY_RANK_COLUMNS,
            "title",
            content_digest("title", "summary_html").alias("content")
        )
        .count()
    )
    versions = collapse_runs(
        distinct_deliveries,
        keys=["link"],
        order=DELIVERY_RANK_COLUMNS,
        state=col("content"),
        detail=struct("load_timestamp", "title"),
        weight=col("count"),
    )
    return versions.select(
        "link",
        col("run").alias("version"),
        "first.title",
        col("first.load_timestamp").alias("valid_from"),
        col("next.load_timestamp").alias("valid_to"),
        col("weight").alias("delivery_count"),
        col("next").isNull().alias("is_current"),
    )
