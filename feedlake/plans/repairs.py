"""Repairs drift caused by incremental loads: superseded events, unapplied edits and stale daily aggregates."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    forall,
    lit,
    struct,
    substring,
    unix_micros,
    when,
    zip_with,
)

from feedlake import datasets, schemas
from feedlake.functions.labels import sum_or_zero
from feedlake.functions.text import content_digest
from feedlake.models.deliveries import (
    get_latest_typed_articles,
    validate_deliveries,
    parse_deliveries,
)
from feedlake.models.facts import (
    articles_to_events,
    derive_dimension_keys,
    enrich_events,
)
from feedlake.operators.screens import KeyScreen, key_hash
from feedlake.plans.cycle import DAILY_FACTS, QualityError
from feedlake.plans.hourly import hourly_cycle_rerun
from feedlake.plans.warehouse import Warehouse
from feedlake.scoring.lexicon import LexiconScorer
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_staging
from feedlake.sources.table import Table

CHANGE_TYPES = ("inserted", "updated", "deleted", "unchanged")
REPAIR_REPORT_SCHEMA = {
    "stage": "string",
    **{f"{name}_count": "bigint" for name in (*CHANGE_TYPES, "row", "article")},
}
SCORE_TOLERANCE = 1e-9
DIGEST_BYTES = 16


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a warehouse's fact tables to match a full rebuild, and return change counts per table.

    If the folder has no warehouse yet, ``hourly_cycle_rerun`` first loads one in two cycles.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    if warehouse.table("build_base").version() == 0:
        hourly_cycle_rerun(spark, data_dir, warehouse.folder)
    return repair_facts(
        warehouse,
        read_staging(spark, data_dir),
        datasets.load_lexicon_scorer(spark, data_dir),
    )


def repair_facts(
    warehouse: Warehouse, staging: DataFrame, scorer: LexiconScorer
) -> DataFrame:
    """Sync six fact tables to what an initial cycle over the valid deliveries would build, and validate each.

    Each table's expected rows are derived from its repaired upstream table. Each repair is one atomic write, so an
    interrupted run leaves all tables readable and a retry only writes the remaining changes.
    """
    read, report = warehouse.read, []
    builders = {
        "build_events": lambda: _rebuild_events(staging),
        "build_enriched": lambda: enrich_events(read("build_events")),
        "score_sentiment": lambda: scorer.score(read("build_enriched")),
    }
    for stage in (*builders, *DAILY_FACTS):
        is_daily = stage in DAILY_FACTS
        expected = (
            DAILY_FACTS[stage](read("score_sentiment"))
            if is_daily
            else builders[stage]()
        )
        # Daily fact tables are small and catalog views read their files directly, so rewrite them instead of patching.
        changes = sync_table(warehouse.table(stage), expected, rewrite=is_daily)
        row_count, failed_checks = warehouse.inspect(stage)
        if failed_checks:
            raise QualityError(f"{stage} failed its checks: {'; '.join(failed_checks)}")
        article_count = (
            read(stage).agg(sum_or_zero("total_count")).first()[0] if is_daily else None
        )
        report.append(
            dict(
                zip(
                    REPAIR_REPORT_SCHEMA,
                    (
                        stage,
                        *(changes.get(name, 0) for name in CHANGE_TYPES),
                        row_count,
                        article_count,
                    ),
                )
            )
        )
    warehouse.publish_views()
    return schemas.conform_to_schema(
        warehouse.spark.createDataFrame(pa.Table.from_pylist(report)),
        REPAIR_REPORT_SCHEMA,
    )


def sync_table(
    table: Table, expected: DataFrame, rewrite: bool = False
) -> dict[str, int]:
    """Sync a table to ``expected`` by writing the diff, and return key counts by change type (``CHANGE_TYPES``).

    Rows are compared by digest to avoid shuffling unchanged text. Unless ``rewrite`` is set, ``expected`` is
    scanned twice, and only its potentially changed rows are materialized and compared by key.
    """
    actual = table.read()
    expected = schemas.conform_to_schema(expected, table.schema)
    identical_count = 0
    if not rewrite:
        changed_key_filter = _build_changed_key_filter(actual, expected, table)
        identical_count = changed_key_filter.rejected(actual).count()
        actual = changed_key_filter.admitted(actual)
        expected = changed_key_filter.admitted(expected)
    expected = materialize(expected)
    old, new = col("stored"), col("goal")
    score_matches = zip_with(
        old.scores,
        new.scores,
        lambda a, b: a.eqNullSafe(b) | (F.abs(a - b) <= SCORE_TOLERANCE),
    )
    is_unchanged = (old.digest == new.digest) & forall(
        score_matches, lambda is_close: is_close
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(is_unchanged, "unchanged")
    )
    diff = _fingerprint_rows(actual, table, "stored").join(
        _fingerprint_rows(expected, table, "goal"), table.key, "full"
    )
    diff = materialize(
        diff.select(*table.key, change_type.otherwise("updated").alias("change"))
    )
    counts = dict(diff.groupBy("change").count().collect())
    if identical_count:
        counts["unchanged"] = counts.get("unchanged", 0) + identical_count
    if counts.keys() - {"unchanged"} and rewrite:
        table.replace(expected.sortWithinPartitions(*table.key))
    elif counts.keys() - {"unchanged"}:
        upserts = expected.join(
            materialize(diff.filter("change IN ('inserted', 'updated')")), table.key
        )
        deletes = diff.filter("change = 'deleted'")
        table.patch(
            upserts.unionByName(deletes, allowMissingColumns=True),
            removed=col("change") == "deleted",
        )
    return counts


def _rebuild_events(staging: DataFrame) -> DataFrame:
    """Rebuild events from valid deliveries, materializing them so that the comparison does not reparse staging."""
    articles = get_latest_typed_articles(
        validate_deliveries(parse_deliveries(staging)).usable
    )
    return materialize(
        schemas.conform_to_schema(
            articles_to_events(derive_dimension_keys(articles)), schemas.EVENTS_SCHEMA
        )
    )


def _build_changed_key_filter(
    actual: DataFrame, expected: DataFrame, table: Table
) -> KeyScreen:
    """Build a filter matching all keys except those with exactly one row on each side, equal in every column."""
    has_key = expr(" AND ".join(f"`{column}` IS NOT NULL" for column in table.key))
    digest = when(has_key, _digest(table.schema)).alias("digest")
    old, new = (
        df.select(key_hash(table.key), digest, lit(i).alias("n"))
        for i, df in enumerate([actual, expected])
    )
    is_exact_match = expr(
        "count(*) = 2 AND sum(n) = 1 AND count(digest) = 2 AND min(digest) = max(digest)"
    )
    # Keys rarely repeat within a task, so map-side aggregation would only widen the shuffled rows.
    keys = (
        old.union(new)
        .repartition("key_hash")
        .groupBy("key_hash")
        .agg(is_exact_match.alias("is_pair"))
    )
    return KeyScreen(
        materialize(keys.filter("NOT is_pair").select("key_hash")),
        expected.select(*table.key).schema,
    )


def _fingerprint_rows(df: DataFrame, table: Table, name: str) -> DataFrame:
    """Select the key and a struct, aliased to ``name``, of each row's ``scores`` and a ``digest`` of the rest."""
    score_columns = [
        column for column, dtype in table.schema.items() if dtype == "double"
    ]
    digest_columns = {
        column: dtype
        for column, dtype in table.schema.items()
        if column not in score_columns
    }
    fingerprint = struct(
        _digest(digest_columns).alias("digest"),
        array(*score_columns, lit(0.0)).alias("scores"),
    )
    return df.select(*table.key, fingerprint.alias(name))


def _digest(columns: schemas.Schema) -> Column:
    values = (
        unix_micros(column) if dtype == "timestamp" else col(column)
        for column, dtype in columns.items()
    )
    return substring(
        content_digest(*(value.cast("string") for value in values)), 1, DIGEST_BYTES
    )
