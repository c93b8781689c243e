"""Data quality reports that count all check failures without failing the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake import datasets
from feedlake.models.deliveries import with_entry_fields
from feedlake.models.dimensions import build_date_dimension, source_dimension
from feedlake.models.facts import articles_to_events, join_dimension_keys
from feedlake.models.rollups import headline_labels_by_day, overall_labels_by_source
from feedlake.quality.checks import (
    get_table_checks,
    not_null,
    relationship,
    run_checks,
    unique,
)
from feedlake.schemas import CLEAN_SCHEMA, conform_to_schema
from feedlake.session import materialize
from feedlake.sources.inputs import read_input, read_staging

CHECKED_EVENT_COLUMNS = (
    *(
        "event_id",
        "source_id",
        "date_key",
        "published_at",
        "published_local",
        "load_timestamp",
    ),
    *("title_sentiment_label", "summary_sentiment_label"),
)

INPUT_CHECKS = (
    *not_null("deliveries", "id", "link", "title", "source"),
    *unique("deliveries", "id", "link"),
    *unique("landing_files", "file_path"),
    *not_null("article_reviews", "link"),
    *unique("article_reviews", "link"),
    relationship("article_reviews", "link", parent="deliveries"),
    relationship("seen_links", "link", parent="deliveries"),
)


def quality_report(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Run the warehouse checks for one table, or all tables, against a dry run of the initial load from staging."""
    clean_df = materialize(
        conform_to_schema(datasets.articles(spark, data_dir), CLEAN_SCHEMA)
    )
    sources_df = materialize(source_dimension(clean_df, clean_df))
    dates_df = materialize(build_date_dimension(clean_df))
    events_df = articles_to_events(join_dimension_keys(clean_df, sources_df, dates_df))
    # No check uses the events' text columns, so drop them after scoring.
    scored_df = materialize(
        datasets.load_lexicon_scorer(spark, data_dir)
        .score(events_df)
        .select(*CHECKED_EVENT_COLUMNS)
    )
    tables = {
        "build_clean": clean_df,
        "build_source_dim": sources_df,
        "build_date_dim": dates_df,
        "build_events": scored_df,
        "daily_trends": headline_labels_by_day(scored_df),
        "overall_daily": overall_labels_by_source(scored_df),
    }
    report_df = run_checks(get_table_checks(table), tables.__getitem__)
    return report_df.drop("row_count", "example").withColumn(
        "passed", col("failures") == 0
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw inputs before any model is built, with an example value for each kind of failure."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("landing_files", "article_reviews", "seen_links")
    }
    tables["deliveries"] = with_entry_fields(read_staging(spark, data_dir))
    return run_checks(INPUT_CHECKS, tables.__getitem__)
