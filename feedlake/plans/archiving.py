"""Limit the size of staging by archiving old deliveries that no article depends on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, unix_micros, when

from feedlake.functions.labels import sum_or_zero
from feedlake.functions.timestamps import MICROS_PER_DAY, utc_date
from feedlake.models.deliveries import get_latest_deliveries
from feedlake.plans.runs import LoadTimeRange
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_staging
from feedlake.sources.table import Table
from feedlake.streaming.loader import Loader

RETENTION_DAYS = 30


def archive_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive old, superseded deliveries from a stored copy of staging; return daily retained and archived counts."""
    staging = Loader(spark, resolve_output_folder(spark, output_dir)).staging
    if staging.version() == 0:
        staging.replace(
            read_staging(spark, data_dir).withColumn("file_path", lit(None))
        )
    return archive_superseded(staging, retention_days)


def archive_superseded(
    staging: Table, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive rows loaded more than ``retention_days`` before the latest load, keeping one latest row per link.

    The archive is written first and records the staging version its rows came from. If staging has not been
    replaced since, the previous run was interrupted and this run completes it. Staging snapshots both written and
    superseded by this run are deleted; older ones are listed by ``Table.superseded_folders``.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    archive = Table(
        staging.spark,
        f"{staging.folder.path}_archive",
        staging.schema | {"staging_version": "bigint"},
    )
    if archive.has_reached(staging.last_replaced()):
        archived_df = archive.read().filter(
            col("staging_version") == archive.last_step()
        )
        staging.replace(staging.read().exceptAll(archived_df.select(*staging.schema)))

    staging_df = staging.read()
    version = staging.version()
    cutoff = (
        staging_df.agg(F.max(unix_micros("load_timestamp"))).first()[0] or 0
    ) - retention_days * MICROS_PER_DAY
    expired = LoadTimeRange(end=cutoff)
    recent = LoadTimeRange(start=cutoff)
    expired_latest = materialize(
        expired.of(get_latest_deliveries(staging_df)).select(*staging.schema)
    )
    if expired.of(staging_df).count() > expired_latest.count():
        archive.append(
            expired.of(staging_df)
            .exceptAll(expired_latest)
            .withColumn("staging_version", lit(version)),
            version,
        )
        staging.replace(recent.of(staging_df).union(expired_latest))
    staging.discard_own_superseded()
    return _count_by_day(staging.read(), archive.read())


def _count_by_day(retained_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    is_archived = col("staging_version").isNotNull()
    by_day = retained_df.unionByName(archived_df, allowMissingColumns=True).groupBy(
        utc_date("load_timestamp").alias("load_date")
    )
    return by_day.agg(
        count_if(~is_archived).alias("kept_count"),
        count_if(is_archived).alias("archived_count"),
        sum_or_zero(when(is_archived, octet_length("rss_entry"))).alias(
            "archived_bytes"
        ),
    )
