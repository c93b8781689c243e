"""Incremental load jobs that parse only the deliveries in each run's load-time range.

This is sufficient because those deliveries supersede all earlier ones for the same links, so they include every
changed article. When restarted in the same folder, a job resumes any interrupted run and then processes new data,
regardless of arrival order. Each stored row records the run that wrote it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from feedlake import datasets, schemas
from feedlake.models.facts import enrich_events
from feedlake.models.rollups import headline_labels_by_day, headline_labels_by_source
from feedlake.operators.joins import join_null_safe
from feedlake.plans.load_rules import insert_above_mark, insert_new
from feedlake.plans.runs import BACKFILL_CUTOFFS, Cutoffs, Run, plan_pending_runs
from feedlake.plans.tally import IncrementalLabelCounter
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.table import Table

EVENT_SCORES_SCHEMA = {
    "event_id": "string",
    "source_id": "string",
    "date_key": "int",
    **schemas.SCORES_SCHEMA,
}

# Maps each table name to its schema and key columns.
TABLES = {
    "merged_events": (
        schemas.EVENTS_SCHEMA | {"superseded_in_run": "int"},
        ["event_id"],
    ),
    "appended_enriched": (schemas.ENRICHED_SCHEMA | {"first_run": "int"}, ["event_id"]),
    "appended_scores": (EVENT_SCORES_SCHEMA | {"scored_in_run": "int"}, ["event_id"]),
    "frozen_daily_trends": (
        schemas.DAILY_TRENDS_SCHEMA | {"stored_in_run": "int"},
        ["date"],
    ),
    "frozen_source_daily": (
        schemas.SOURCE_DAILY_SCHEMA | {"stored_in_run": "int"},
        ["date_source"],
    ),
    "refreshed_daily_trends": (
        schemas.DAILY_TRENDS_SCHEMA | {"changed_in_run": "int"},
        ["date"],
    ),
}


def upsert_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Upsert each run's events into the event fact table by key."""
    folder = resolve_output_folder(spark, output_dir)
    events = open_table(spark, folder, "merged_events")
    for run in plan_pending_runs(events, data_dir, folder, cutoffs):
        merge_events(events, run)
    return with_last_run(events)


def append_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Append each run's new events to the enriched fact table without updating existing rows."""
    folder = resolve_output_folder(spark, output_dir)
    enriched = open_table(spark, folder, "appended_enriched")
    for run in plan_pending_runs(enriched, data_dir, folder, cutoffs):
        _insert_enriched(enriched, run)
    return enriched.read()


def score_new_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Score only the enriched rows inserted by each run and append the results."""
    folder = resolve_output_folder(spark, output_dir)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    enriched = open_table(spark, folder, "appended_enriched")
    scores = open_table(spark, folder, "appended_scores")
    for run in plan_pending_runs(scores, data_dir, folder, cutoffs):
        _insert_enriched(enriched, run)
        new_rows = enriched.read().filter(col("first_run") == run.number)
        scores.append(
            scorer.score(new_rows).withColumnRenamed("first_run", "scored_in_run"),
            run.number,
        )
    return scores.read()


def daily_trends_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Load the daily trend fact table using a high-water mark on date. Loaded days are never updated."""
    return _load_above_watermark(
        spark,
        data_dir,
        output_dir,
        cutoffs,
        "frozen_daily_trends",
        headline_labels_by_day,
    )


def source_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Load the daily source fact table using a high-water mark on its string key."""
    return _load_above_watermark(
        spark,
        data_dir,
        output_dir,
        cutoffs,
        "frozen_source_daily",
        headline_labels_by_source,
    )


def daily_trends_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Refresh the daily trend fact table, rewriting only the days affected by new, late or edited articles."""
    folder = resolve_output_folder(spark, output_dir)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    counter = IncrementalLabelCounter(
        open_table(spark, folder, "refreshed_daily_trends")
    )
    for run in plan_pending_runs(counter.counted, data_dir, folder, cutoffs):
        articles = scorer.score_titles(datasets.build_current_events(run.staged))
        counter.apply(articles, run.number, changed_in_run=lit(run.number))
    return counter.fact.read()


def open_table(spark: SparkSession, folder: str, table_name: str) -> Table:
    """Open one of the ``TABLES`` in a job's output folder."""
    return Table(spark, f"{folder}/{table_name}", *TABLES[table_name])


def merge_events(events: Table, run: Run) -> None:
    """Merge a run's events into a table, writing only the incoming events and the ones they supersede.

    Existing rows are joined only to the incoming keys, which Spark broadcasts when they are small enough.
    """
    updates = datasets.build_current_events(run.staged).withColumn(
        "superseded_in_run", lit(None)
    )
    if events.version() > 0:
        updates = materialize(schemas.conform_to_schema(updates, events.schema))
        current = events.read().filter("superseded_in_run IS NULL")
        keys = updates.selectExpr("link", "event_id AS new")
        superseded = join_null_safe(
            current, keys, ["link"], "left_semi", col("event_id") != col("new")
        )
        updates = updates.unionByName(
            superseded.withColumn("superseded_in_run", lit(run.number))
        )
    events.patch(updates, run.number)


def with_last_run(events: Table) -> DataFrame:
    """Return the merged events with ``last_run``, the last run in which each event was current for its link."""
    last_run = coalesce(col("superseded_in_run") - 1, lit(events.last_step()))
    return events.read().withColumn("last_run", last_run).drop("superseded_in_run")


def _insert_enriched(enriched: Table, run: Run) -> None:
    rows = enrich_events(datasets.build_current_events(run.staged))
    insert_new(enriched, rows.withColumn("first_run", lit(run.number)), run.number)


def _load_above_watermark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cutoffs: Cutoffs,
    table_name: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    fact = open_table(spark, folder, table_name)
    for run in plan_pending_runs(fact, data_dir, folder, cutoffs):
        # Earlier runs have no articles above the high-water mark, so this run's counts above it are complete.
        counts = aggregate(
            scorer.score_titles(datasets.build_current_events(run.staged))
        )
        insert_above_mark(
            fact, counts.withColumn("stored_in_run", lit(run.number)), run.number
        )
    return fact.read()
