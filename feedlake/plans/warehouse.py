"""The tables in a warehouse directory, with their data quality checks and reporting views.

Tables and views are identified by the name of the job that builds them.
"""

import logging
import zlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.models.views import SOURCE_NAME_ROLLUP_VIEW, SOURCE_SENTIMENT_VIEW
from feedlake.plans.runs import LoadTimeRange
from feedlake.quality.checks import UNIQUE, get_table_checks, run_checks
from feedlake.sources.table import Table

log = logging.getLogger(__name__)

# Maps each job name to its table's subfolder, schema and key columns.
TABLES = {
    "quarantine_deliveries": (
        "quarantine",
        schemas.QUARANTINE_SCHEMA,
        ("load_timestamp",),
    ),
    "build_base": ("base", schemas.BASE_SCHEMA, ("load_timestamp",)),
    "build_clean": ("clean", schemas.CLEAN_SCHEMA, ("link",)),
    "build_source_dim": ("dim_source", schemas.SOURCE_DIMENSION_SCHEMA, ("source_id",)),
    "build_date_dim": ("dim_date", schemas.DATE_DIMENSION_SCHEMA, ("date_key",)),
    "build_events": ("fact_events", schemas.EVENTS_SCHEMA, ("event_id",)),
    "build_enriched": ("fact_enriched", schemas.ENRICHED_SCHEMA, ("event_id",)),
    "score_sentiment": ("fact_sentiment", schemas.SENTIMENT_SCHEMA, ("event_id",)),
    "predict_sentiment": (
        "fact_predictions",
        schemas.PREDICTIONS_SCHEMA,
        ("event_id",),
    ),
    "daily_trends": ("fact_daily_trends", schemas.DAILY_TRENDS_SCHEMA, ("date",)),
    "source_daily": (
        "fact_source_daily",
        schemas.SOURCE_DAILY_SCHEMA,
        ("date_source",),
    ),
    "overall_daily": (
        "fact_overall_daily",
        schemas.SOURCE_DAILY_SCHEMA,
        ("date_source",),
    ),
}
VIEWS = ("source_sentiment_view", "source_name_rollup")


class ValidationResult(NamedTuple):
    row_count: int
    failed_checks: list[str]


class Warehouse:
    """Access to the tables stored in a folder. Views are persisted in ``database`` if one is given.

    Otherwise the views are temporary, and their unsuffixed SQL names refer to the warehouse that published last.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.database = database

    def table(self, name: str) -> Table:
        subfolder, schema, key_cols = TABLES[name]
        has_views = name in ("source_daily", "build_source_dim")
        return Table(
            self.spark,
            f"{self.folder}/{subfolder}",
            schema,
            key_cols,
            self._expose if has_views else None,
        )

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.table(self._view_name(name))
            if name in VIEWS
            else self.table(name).read()
        )

    def scored_articles(self) -> DataFrame:
        """Return the stored scores with the source name joined in as ``source``, as the report functions expect."""
        source_names_df = self.read("build_source_dim").selectExpr(
            "source_id", "source_name AS source"
        )
        return self.read("score_sentiment").join(source_names_df, "source_id", "left")

    def inspect(self, name: str, span: LoadTimeRange | None = None) -> ValidationResult:
        """Count the table's rows, run its checks on all rows or those loaded within ``span``, and log each result."""
        if not get_table_checks(name):
            return ValidationResult(self.read(name).count(), [])

        def read_for_checks(table: str) -> DataFrame:
            return (
                span.of(self.read(table))
                if span and table == name
                else self.read(table)
            )

        results = (
            run_checks(get_table_checks(name), read_for_checks, by_hash=True)
            .drop("example")
            .collect()
        )
        if any(result.failures and result.check_name == UNIQUE for result in results):
            results = (
                run_checks(get_table_checks(name), read_for_checks)
                .drop("example")
                .collect()
            )
        failed_checks = []
        for result in results:
            message = (
                f"{result.check_name}({result.column_name}): {result.failures} failures"
            )
            log.log(
                logging.WARNING if result.failures else logging.INFO,
                "%s %s",
                name,
                message,
            )
            if result.failures:
                failed_checks.append(message)
        return ValidationResult(
            self.read(name).count() if span else results[0].row_count, failed_checks
        )

    def publish_views(self) -> None:
        """Create or replace both reporting views. They reflect all later writes to the underlying tables."""
        fact_view = self._expose(self.table("source_daily"))
        dim_view = self._expose(self.table("build_source_dim"))
        sentiment_view, rollup_view = map(self._view_name, VIEWS)
        self._define_view(
            sentiment_view,
            SOURCE_SENTIMENT_VIEW.format(
                source_daily=fact_view, source_dimension=dim_view
            ),
        )
        self._define_view(
            rollup_view, SOURCE_NAME_ROLLUP_VIEW.format(source_sentiment=sentiment_view)
        )
        if not self.database:
            for view in VIEWS:
                self._define_view(view, f"SELECT * FROM {self._view_name(view)}")

    def _expose(self, table: Table) -> str:
        """Register the table's current data as a view named after the table, and return the view name."""
        name = self._view_name(table.folder.path.rpartition("/")[2])
        if self.database:
            self._define_view(name, table.as_sql())
        else:
            table.read().createOrReplaceTempView(name)
        return name

    def _define_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE {'VIEW' if self.database else 'TEMPORARY VIEW'} {name} AS {query}"
        )

    def _view_name(self, name: str) -> str:
        """Return the database-qualified name, or a temporary view name unique to this warehouse in the session."""
        return (
            f"{self.database}.{name}"
            if self.database
            else f"{name}_{zlib.crc32(self.folder.encode()):08x}"
        )
