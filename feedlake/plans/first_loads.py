"""Jobs that build a single warehouse output from staging without running the full cycle.

Each job overwrites its table, logs the quality check results, and returns the stored rows. Failed checks do not
fail the job. Upstream models are persisted only if the output or its checks read them more than once.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake import datasets
from feedlake.models import rollups
from feedlake.models.deliveries import get_latest_fields, validate_deliveries
from feedlake.models.dimensions import (
    SOURCE_FIELDS,
    build_date_dimension,
    source_dimension,
)
from feedlake.models.facts import articles_to_events, join_dimension_keys
from feedlake.models.history import REVISIONS_SCHEMA, build_revision_history
from feedlake.plans.load_rules import LoadRule, insert_above_mark
from feedlake.plans.warehouse import Warehouse
from feedlake.quality.checks import get_table_checks
from feedlake.schemas import INPUT_SCHEMAS, PROVENANCE_COLUMNS, PUBLICATION_TIME_SCHEMA
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_staging
from feedlake.sources.table import Table


def build_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract typed columns from the staged entries and parse the publication time."""
    return _store("build_base", datasets.deliveries(spark, data_dir), output_dir).drop(
        *PROVENANCE_COLUMNS
    )


def build_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate to the latest delivery per link, add a key, and strip HTML tags from the summary."""
    return _store("build_clean", datasets.articles(spark, data_dir), output_dir).drop(
        *PROVENANCE_COLUMNS
    )


def build_source_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the source dimension: key, feed URL, first and last article, and active flag."""
    staging = read_staging(spark, data_dir)
    return _store(
        "build_source_dim",
        source_dimension(get_latest_fields(staging, SOURCE_FIELDS), staging),
        output_dir,
    )


def build_date_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension covering every publication date."""
    publication_times = get_latest_fields(
        read_staging(spark, data_dir), ["published_local"]
    )
    return _store("build_date_dim", build_date_dimension(publication_times), output_dir)


def build_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the event fact table, along with the clean table and both dimensions it references."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.table("build_clean").replace(datasets.articles(spark, data_dir))
    articles = warehouse.read("build_clean")
    warehouse.table("build_source_dim").replace(source_dimension(articles, articles))
    warehouse.table("build_date_dim").replace(build_date_dimension(articles))
    keyed_articles = join_dimension_keys(
        articles, warehouse.read("build_source_dim"), warehouse.read("build_date_dim")
    )
    return _store("build_events", articles_to_events(keyed_articles), warehouse.folder)


def build_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the enriched fact table: events with length features, an engagement score and the publication hour."""
    return _store(
        "build_enriched", datasets.load_enriched_events(spark, data_dir), output_dir
    )


def daily_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily trend fact table: counts and percentages of positive, neutral and negative headlines."""
    return _store(
        "daily_trends",
        rollups.headline_labels_by_day(datasets.load_scored_titles(spark, data_dir)),
        output_dir,
    )


def source_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily fact table by source: counts and percentages of each headline label."""
    daily_df = rollups.headline_labels_by_source(
        datasets.load_scored_titles(spark, data_dir)
    )
    return _store("source_daily", daily_df, output_dir)


def overall_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the overall daily fact table, falling back to the summary label when the title label is missing.

    Reruns on the same folder insert only rows above the stored ``date_source`` high-water mark.
    """
    daily_df = rollups.overall_labels_by_source(
        datasets.load_scored_events(spark, data_dir)
    )
    return _store("overall_daily", daily_df, output_dir, insert_above_mark)


def source_sentiment_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the view that adds source names to the daily source fact table, newest day first."""
    return _publish_views(spark, data_dir, output_dir).read("source_sentiment_view")


def source_name_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the dashboard view: daily sentiment aggregated by source name."""
    return _publish_views(spark, data_dir, output_dir).read("source_name_rollup")


def quarantine_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split staging into accepted and quarantine tables, and return the quarantined rows with rejection reasons."""
    folder = resolve_output_folder(spark, output_dir)
    valid_df, invalid_df = validate_deliveries(datasets.deliveries(spark, data_dir))
    Table(spark, f"{folder}/accepted", INPUT_SCHEMAS["feed_staging"]).replace(valid_df)
    return _store("quarantine_deliveries", invalid_df, folder)


def article_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the revision history: every version of each article with its validity period."""
    history = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/article_revisions",
        REVISIONS_SCHEMA,
    )
    history.replace(build_revision_history(datasets.deliveries(spark, data_dir)))
    return history.read()


def _store(
    table_name: str,
    df: DataFrame,
    output_dir: str | None,
    load_rule: LoadRule = Table.replace,
) -> DataFrame:
    warehouse = Warehouse(
        df.sparkSession, resolve_output_folder(df.sparkSession, output_dir)
    )
    load_rule(warehouse.table(table_name), df, None)
    if get_table_checks(table_name):
        warehouse.inspect(table_name)
    return warehouse.read(table_name)


def _publish_views(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    columns = [
        "source",
        "source_id",
        *PUBLICATION_TIME_SCHEMA,
        "load_timestamp",
        "feed_url",
        "title_sentiment_label",
    ]
    scored_df = materialize(
        datasets.load_scored_titles(spark, data_dir).select(*columns)
    )
    warehouse.table("build_source_dim").replace(source_dimension(scored_df, scored_df))
    warehouse.table("source_daily").replace(
        rollups.headline_labels_by_source(scored_df)
    )
    warehouse.publish_views()
    return warehouse
