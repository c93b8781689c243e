"""Streaming jobs keyed by link: new links, the latest articles, and their daily counts.

A link can be redelivered after any delay, so there is no watermark. Streaming state holds only the links; the latest
articles are upserted into stored tables, and each micro-batch writes only the links it contains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from feedlake import datasets
from feedlake.models.deliveries import (
    DELIVERY_RANK_COLUMNS,
    deliveries_to_articles,
    parse_deliveries,
    with_entry_fields,
    with_link,
)
from feedlake.models.facts import derive_dimension_keys
from feedlake.operators.joins import join_null_safe
from feedlake.plans.tally import IncrementalLabelCounter
from feedlake.schemas import INPUT_SCHEMAS, LABEL_SHARES_SCHEMA
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_input, stream_input
from feedlake.sources.table import Table
from feedlake.streaming.runner import AppendSink, run_streams

NEW_LINKS_SCHEMA = {
    "link": "string",
    "id": "string",
    "title": "string",
    "load_timestamp": "timestamp",
}

LATEST_ARTICLES_SCHEMA = {
    "link": "string",
    "id": "string",
    "clean_id": "string",
    "published_at": "timestamp",
    "source": "string",
    "summary": "string",
    "title": "string",
    "load_timestamp": "timestamp",
    "delivery_count": "bigint",
    "first_loaded": "timestamp",
}

LATEST_DELIVERIES_SCHEMA = {
    "link": "string",
    **INPUT_SCHEMAS["feed_staging"],
    "delivery_count": "bigint",
    "first_loaded": "timestamp",
}

LIVE_SOURCE_DAILY_SCHEMA = {
    "date": "date",
    "source_id": "string",
    **LABEL_SHARES_SCHEMA,
}


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each link that is not in ``seen_links`` exactly once, deduplicating across restarts."""
    folder = resolve_output_folder(spark, output_dir)
    sink = AppendSink(spark, f"{folder}/new_links", NEW_LINKS_SCHEMA)
    deliveries = with_entry_fields(
        stream_input(spark, data_dir, "feed_staging")
    ).select(*NEW_LINKS_SCHEMA)
    deduplicated = deliveries.mapInArrow(
        _deduplicate_links_per_batch, deliveries.schema
    ).dropDuplicates(["link"])
    new_links = join_null_safe(
        deduplicated, read_input(spark, data_dir, "seen_links"), ["link"], "left_anti"
    )
    run_streams(spark, {"new_links": sink.writer(new_links)}, folder, every)
    return sink.read()


def stream_latest_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert streamed deliveries into the cleaned article table, regardless of arrival order."""
    folder = resolve_output_folder(spark, output_dir)
    table = Table(
        spark,
        f"{folder}/latest_articles",
        LATEST_ARTICLES_SCHEMA | LATEST_DELIVERIES_SCHEMA,
        ["link"],
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.patch(merge_articles(table.read(), batch), batch_id)

    writer = stream_input(spark, data_dir, "feed_staging").writeStream.foreachBatch(
        merge_batch
    )
    run_streams(spark, {"latest_articles": writer}, folder, every)
    return table.read().select(*LATEST_ARTICLES_SCHEMA)


def stream_source_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily fact table by source, retracting the counts of superseded articles."""
    folder = resolve_output_folder(spark, output_dir)
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    counter = IncrementalLabelCounter(
        Table(
            spark,
            f"{folder}/live_source_daily",
            LIVE_SOURCE_DAILY_SCHEMA,
            ["date", "source_id"],
        )
    )
    latest_deliveries = Table(
        spark, f"{folder}/live_source_daily_winners", LATEST_DELIVERIES_SCHEMA, ["link"]
    )

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        articles = merge_articles(latest_deliveries.read(), batch)
        # Write latest_deliveries last, so a batch replayed after a restart is merged with the same stored rows.
        counter.apply(scorer.score_titles(derive_dimension_keys(articles)), batch_id)
        latest_deliveries.patch(articles, batch_id)

    writer = stream_input(spark, data_dir, "feed_staging").writeStream.foreachBatch(
        aggregate_batch
    )
    run_streams(spark, {"live_source_daily": writer}, folder, every)
    return counter.fact.read()


def merge_articles(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Merge staged and stored rows, returning each staged link's latest article, delivery count and first load time.

    Each task pre-aggregates to one row per link before the shuffle. Stored rows are joined only to the incoming links,
    which Spark broadcasts when small enough, and parsing is deferred until after deduplication.
    """

    def aggregate_by_link(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("delivery_count").alias("delivery_count"), F.min(
            "first_loaded"
        ).alias("first_loaded")
        links = df.groupBy("link").agg(
            F.max(struct(*DELIVERY_RANK_COLUMNS)).alias("winner"), *agg_exprs
        )
        return links.select("*", "winner.*").select(*LATEST_DELIVERIES_SCHEMA)

    deliveries = with_link(staging).withColumns(
        {"delivery_count": lit(1), "first_loaded": col("load_timestamp")}
    )
    incoming = materialize(aggregate_by_link(deliveries))
    existing = materialize(
        join_null_safe(
            stored.select(*LATEST_DELIVERIES_SCHEMA),
            incoming.select("link"),
            ["link"],
            "left_semi",
        )
    )
    inserts, updates = (
        join_null_safe(incoming, existing.select("link"), ["link"], how)
        for how in ("left_anti", "left_semi")
    )
    return deliveries_to_articles(
        parse_deliveries(
            inserts.union(aggregate_by_link(updates.union(existing))).drop("link")
        )
    )


def _deduplicate_links_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per link in each Arrow batch. Streaming deduplication alone would shuffle every duplicate to one task."""
    for batch in batches:
        link_codes = (
            batch["link"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        yield batch.take(np.unique(link_codes, return_index=True)[1])
