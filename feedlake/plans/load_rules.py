"""Load strategies for writing a run's rows to each kind of fact table. All of them are idempotent."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedlake.operators.incremental import (
    filter_above_high_water_mark,
    anti_join_with_prefilter,
    get_new_rows,
)
from feedlake.plans.runs import LoadTimeRange
from feedlake.schemas import conform_to_schema
from feedlake.sources.table import Table

LoadRule = Callable[[Table, DataFrame, int | None], None]

# Default high-water marks, used while a table has no value in the key column.
INITIAL_WATERMARKS = {"date": date(1900, 1, 1), "date_source": "1900-01-01_0"}


def insert_new(table: Table, rows: DataFrame, step: int | None = None) -> None:
    """Insert rows with new keys. Existing rows are never updated."""
    table.append(get_new_rows(table.read(), rows, table.key), step)


def merge_rebuilt(table: Table, rows: DataFrame, step: int | None = None) -> None:
    """Upsert rows rebuilt from the full history, which cover nearly all existing keys."""
    if table.version() > 0:
        rows = conform_to_schema(rows, table.schema).unionByName(
            anti_join_with_prefilter(table.read(), rows, table.key)
        )
    table.replace(rows, step)


def insert_new_of_rebuilt(
    table: Table, rows: DataFrame, step: int | None = None
) -> None:
    """Like ``insert_new``, but optimized for input where nearly all rows already exist."""
    table.append(
        (
            anti_join_with_prefilter(rows, table.read(), table.key)
            if table.version() > 0
            else rows
        ),
        step,
    )


def replace_span(
    table: Table, rows: DataFrame, step: int | None, span: LoadTimeRange
) -> None:
    """Overwrite a load-time range with ``rows`` in a table keyed by load time."""
    existing_loads = span.of(table.read()).select("load_timestamp")
    if table.version() == 0 or existing_loads.isEmpty():
        table.append(rows, step)
        return
    tombstones = existing_loads.distinct().withColumn("is_removal", lit(True))
    changes = conform_to_schema(rows, table.schema).unionByName(
        tombstones, allowMissingColumns=True
    )
    table.patch(changes, step, removed=col("is_removal").isNotNull())


def filter_from_watermark_day(fact: Table, articles: DataFrame) -> DataFrame:
    """Return articles on or after the table's high-water mark date. The literal bound lets the scan skip old files."""
    (key_column,) = fact.key
    watermark = (
        fact.read().agg(F.max(key_column).cast("string")).first()[0]
        if fact.version() > 0
        else None
    )
    if watermark is None:
        return articles
    return articles.filter(
        col("date_key") >= int(watermark.partition("_")[0].replace("-", ""))
    )


def insert_above_mark(table: Table, rows: DataFrame, step: int | None = None) -> None:
    """Insert all rows on the initial load, then only rows above the maximum existing key.

    These rows cannot match an existing key, so an append is equivalent to a merge. Loaded days are never updated,
    so their late-arriving articles are dropped; use ``IncrementalLabelCounter`` to include them.
    """
    (key_column,) = table.key
    if table.version() > 0:
        rows = filter_above_high_water_mark(
            table.read(), rows, key_column, INITIAL_WATERMARKS[key_column]
        )
    # Sort by key so that dashboard queries can use file statistics to skip days they do not need.
    table.append(rows.sortWithinPartitions(key_column), step)
