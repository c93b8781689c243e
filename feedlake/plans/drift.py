"""Measure incremental load drift: late articles missing from daily facts and stale events left by merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from feedlake import datasets
from feedlake.functions.labels import COUNT_COLUMNS
from feedlake.models.rollups import headline_labels_by_day
from feedlake.operators.joins import join_null_safe
from feedlake.plans.incremental_loads import (
    daily_trends_incremental,
    merge_events,
    with_last_run,
)
from feedlake.plans.runs import BACKFILL_CUTOFFS, Cutoffs, plan_pending_runs
from feedlake.session import new_scratch_path
from feedlake.sources.table import Table

EVENT_TIMES_SCHEMA = {
    "event_id": "string",
    "link": "string",
    "published_at": "timestamp",
    "load_timestamp": "timestamp",
    "superseded_in_run": "int",
}


def late_article_loss(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = BACKFILL_CUTOFFS
) -> DataFrame:
    """Report the daily drift between the incrementally loaded trend table and a full rebuild."""
    incremental_df = daily_trends_incremental(
        spark, data_dir, new_scratch_path(spark), cutoffs
    )
    return compare_daily_trends(
        incremental_df,
        headline_labels_by_day(datasets.load_scored_titles(spark, data_dir)),
    )


def compare_daily_trends(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Compare stored and rebuilt trends, marking each day 'equal', 'stale', 'absent' or 'extra' in the stored table."""

    def select_metrics(trends: DataFrame, alias: str) -> DataFrame:
        return trends.select(
            "date",
            struct(*COUNT_COLUMNS).alias(alias),
            col("negative_pct").alias(f"{alias}_pct"),
        )

    stored = col("stored")
    rebuilt = col("rebuilt")
    stored_count, true_count = (
        coalesce(counts["total_count"], lit(0)) for counts in (stored, rebuilt)
    )
    status = (
        when(stored.isNull(), "absent")
        .when(rebuilt.isNull(), "extra")
        .when(stored == rebuilt, "equal")
        .otherwise("stale")
    )
    joined_df = select_metrics(stored_df, "stored").join(
        select_metrics(rebuilt_df, "rebuilt"), "date", "full"
    )
    return joined_df.select(
        "date",
        stored_count.alias("stored_count"),
        true_count.alias("true_count"),
        (true_count - stored_count).alias("missing_count"),
        col("stored_pct").alias("stored_negative_pct"),
        col("rebuilt_pct").alias("true_negative_pct"),
        status.alias("status"),
    )


def stale_events(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = BACKFILL_CUTOFFS
) -> DataFrame:
    """List stored events superseded by a different publication time for the same link, with the cause."""
    folder = new_scratch_path(spark)
    events = Table(spark, f"{folder}/event_times", EVENT_TIMES_SCHEMA, ["event_id"])
    for run in plan_pending_runs(events, data_dir, folder, cutoffs):
        merge_events(events, run)
    return find_superseded_events(with_last_run(events), events.last_step() or 0)


def find_superseded_events(events: DataFrame, latest_run: int) -> DataFrame:
    """Join each merged event that is absent from the latest run to the current event for its link."""
    is_current = col("last_run") == latest_run
    is_fallback = col("published_at") == col("load_timestamp")
    current_events = events.filter(is_current).select(
        "link",
        col("event_id").alias("current_event_id"),
        col("published_at").alias("current_published_at"),
        is_fallback.alias("current_fell_back"),
    )
    cause = when(
        is_fallback | col("current_fell_back"), "load_time_fallback"
    ).otherwise("republished")
    return join_null_safe(
        events.filter(~is_current), current_events, ["link"], "left"
    ).select(
        "event_id",
        "link",
        "published_at",
        "last_run",
        "current_event_id",
        "current_published_at",
        cause.alias("cause"),
    )
