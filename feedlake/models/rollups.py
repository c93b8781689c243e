"""Daily sentiment facts. Each is a single aggregation with a map-side combine before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from feedlake.functions.keys import date_source_key
from feedlake.functions.labels import label_counts, title_label, with_label_shares
from feedlake.functions.timestamps import publication_date


def headline_labels_by_day(scored: DataFrame) -> DataFrame:
    """Return title label counts and percentages by publication date."""
    return with_label_shares(
        scored.groupBy(publication_date().alias("date")).agg(
            *label_counts(title_label())
        )
    )


def headline_labels_by_source(scored: DataFrame) -> DataFrame:
    """Return title label counts and percentages by publication date and source."""
    return _count_labels_by_source(scored, title_label())


def overall_labels_by_source(scored: DataFrame) -> DataFrame:
    """Aggregate like ``headline_labels_by_source``, falling back to the summary label if the title label is null."""
    return _count_labels_by_source(
        scored, coalesce(title_label(), "summary_sentiment_label")
    )


def _count_labels_by_source(scored: DataFrame, label: Column) -> DataFrame:
    counts = scored.groupBy(publication_date().alias("date"), "source_id").agg(
        *label_counts(label)
    )
    return with_label_shares(counts).withColumn(
        "date_source", date_source_key(col("date"), "source_id")
    )
