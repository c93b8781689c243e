"""Jobs that run the hourly cycle over the staged history and report on each of its stages."""

from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake import datasets
from feedlake.functions.labels import sum_or_zero
from feedlake.plans.cycle import PASSED, SKIPPED, Cycle, StageResult
from feedlake.plans.warehouse import Warehouse
from feedlake.schemas import Schema, conform_to_schema
from feedlake.session import resolve_output_folder
from feedlake.sources.inputs import read_staging

STAGE_REPORT_SCHEMA = {
    "position": "int",
    "stage": "string",
    "status": "string",
    "row_count": "bigint",
}
DAILY_STAGES = (
    "daily_trends",
    "source_daily",
    "source_sentiment_view",
    "overall_daily",
)
SECOND_CYCLE_START = datetime(2024, 3, 1, tzinfo=UTC)


def hourly_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one cycle without quarantine and return the status of each stage."""
    return build_stage_report(
        spark,
        _create_cycle(spark, data_dir, output_dir).run(read_staging(spark, data_dir)),
    )


def hourly_cycle_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_from: datetime = SECOND_CYCLE_START,
) -> DataFrame:
    """Load the history in two cycles with quarantine, restarting the second one midway, and report each stage.

    ``article_count`` is the number of articles in a daily stage, which reveals late arrivals dropped for days
    that were already loaded.
    """
    cycle = _create_cycle(spark, data_dir, output_dir, quarantine=True)
    return _run_two_cycles(
        cycle, read_staging(spark, data_dir), second_from, restart_after="build_events"
    )


def hourly_cycle_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_from: datetime = SECOND_CYCLE_START,
) -> DataFrame:
    """Load the history in two cycles with quarantine, processing only new deliveries in the second."""
    cycle = _create_cycle(
        spark, data_dir, output_dir, quarantine=True, incremental=True
    )
    return _run_two_cycles(cycle, read_staging(spark, data_dir), second_from)


def build_stage_report(
    spark: SparkSession, results: Iterable[StageResult]
) -> DataFrame:
    """Return one row per stage with its status, row count and number of failed checks."""
    rows = [
        result._asdict()
        | {
            "failed_checks": (
                None if result.status == SKIPPED else len(result.failed_checks)
            )
        }
        for result in results
    ]
    return _create_report_df(
        spark, rows, STAGE_REPORT_SCHEMA | {"failed_checks": "int"}
    )


def _create_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options: bool
) -> Cycle:
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    return Cycle(warehouse, datasets.load_lexicon_scorer(spark, data_dir), **options)


def _run_two_cycles(
    cycle: Cycle,
    staging: DataFrame,
    second_from: datetime,
    restart_after: str | None = None,
) -> DataFrame:
    def with_article_count(result: StageResult) -> dict:
        should_count = result.stage in DAILY_STAGES and result.status != SKIPPED
        count = (
            cycle.warehouse.read(result.stage)
            .agg(sum_or_zero("total_count"))
            .first()[0]
            if should_count
            else None
        )
        return result._asdict() | {"article_count": count}

    rows = [
        with_article_count(result)
        for result in cycle.run(staging.filter(col("load_timestamp") < second_from))
    ]
    second_results = cycle.run(staging, stop_after=restart_after)
    if (
        second_results[-1].stage == restart_after
        and second_results[-1].status == PASSED
    ):
        second_results = cycle.run(staging)
    rows += map(with_article_count, second_results)
    return _create_report_df(
        staging.sparkSession,
        rows,
        {"cycle": "int", **STAGE_REPORT_SCHEMA, "article_count": "bigint"},
    )


def _create_report_df(
    spark: SparkSession, rows: list[dict], schema: Schema
) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(pa.Table.from_pylist(rows).select(list(schema))), schema
    )
