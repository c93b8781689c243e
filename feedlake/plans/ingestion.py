"""End-to-end pipelines that connect the producer, consumer, loader and hourly cycle."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from feedlake import datasets
from feedlake.functions.json_text import parse_entry
from feedlake.plans.cycle import Cycle, raise_on_failure
from feedlake.plans.producer import Producer, extract_poll_time
from feedlake.plans.warehouse import Warehouse
from feedlake.session import resolve_output_folder
from feedlake.sources.inputs import (
    read_for_parsing,
    read_input,
    read_staging,
    stream_input,
)
from feedlake.sources.landing import extract_partition_date
from feedlake.sources.table import Table
from feedlake.streaming.consumer import Consumer
from feedlake.streaming.loader import Loader

RESTART_AT = datetime(2024, 4, 15, 22, tzinfo=UTC)


def ingest(
    polls: DataFrame,
    folder: str,
    seen_links: DataFrame | None = None,
    load_time: Column | None = None,
    every: str | None = None,
) -> Table:
    """Run batch or streaming polls through the producer, consumer and loader, and return the staging table.

    Each component checkpoints its progress in the folder, so a run can be safely restarted from any point.
    Rows are stamped with the current time at load unless ``load_time`` overrides it.
    """
    spark, delivered_version = polls.sparkSession, None
    producer, consumer, loader = (
        Producer(spark, folder, seen_links),
        Consumer(spark, folder),
        Loader(spark, folder),
    )

    def consume_and_load() -> None:
        nonlocal delivered_version
        if (version := producer.outbox.version()) and version != delivered_version:
            consumer.run(producer.queue())
            loader.load_folder(
                consumer.area.path,
                current_timestamp() if load_time is None else load_time,
            )
            delivered_version = version

    if polls.isStreaming:
        producer.follow(polls, every, meanwhile=consume_and_load)
    else:
        producer.run(polls)
    consume_and_load()
    return loader.staging


def ingest_feeds_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_at: datetime | None = RESTART_AT,
) -> DataFrame:
    """Ingest the polls before ``restart_at``, restart to ingest the rest, and return the staged entries.

    As in any backfill, each entry's poll time is used as its load time.
    """
    folder = resolve_output_folder(spark, output_dir)
    polls = read_for_parsing(spark, data_dir, "feed_polls")
    seen_links = read_input(spark, data_dir, "seen_links")
    if restart_at:
        ingest(
            polls.filter(col("polled_at") < restart_at),
            folder,
            seen_links,
            extract_poll_time("message"),
        )
    staged = ingest(polls, folder, seen_links, extract_poll_time("message")).read()
    return staged.select("*", parse_entry("rss_entry").alias("entry")).select(
        "id",
        "entry.*",
        "load_timestamp",
        extract_partition_date("file_path").alias("load_date"),
    )


def landing_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new landing files to staged history, run a cycle with quality checks, and return the dashboard view."""
    folder = resolve_output_folder(spark, output_dir)
    loader = Loader(spark, folder)
    warehouse = Warehouse(spark, folder)
    if loader.staging.version() == 0:
        loader.staging.append(
            read_staging(spark, data_dir).withColumn("file_path", lit(None))
        )
    loader.load_notices(stream_input(spark, data_dir, "landing_files"))
    cycle = Cycle(
        warehouse, datasets.load_lexicon_scorer(spark, data_dir), quarantine=True
    )
    raise_on_failure(cycle.run(loader.staging.read()))
    return warehouse.read("source_name_rollup")
