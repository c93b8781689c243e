"""Streaming jobs that read directly from the message queue: scoring and queue health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, window

from feedlake import datasets
from feedlake.functions.feed_dates import with_parsed_published_time
from feedlake.functions.json_text import ENTRY_TYPE, parse_strict_json
from feedlake.functions.text import strip_tags
from feedlake.models.deliveries import REQUIRED_FIELDS
from feedlake.schemas import INPUT_SCHEMAS, SCORES_SCHEMA
from feedlake.scoring.classifier import predict
from feedlake.session import cached, resolve_output_folder
from feedlake.sources.inputs import stream_input
from feedlake.sources.table import Table
from feedlake.streaming.runner import create_upsert_sink, run_streams

SCORED_MESSAGES_SCHEMA = {
    "message_no": "bigint",
    "received_at": "timestamp",
    "link": "string",
    "source": "string",
    "title": "string",
    **SCORES_SCHEMA,
    "predicted_sentiment": "string",
    "confidence": "double",
}

QUEUE_HEALTH_SCHEMA = {
    "queue_name": "string",
    "window_start": "timestamp",
    "message_count": "bigint",
    "broken_count": "bigint",
    "null_link_count": "bigint",
    "null_title_count": "bigint",
    "null_source_count": "bigint",
    "bad_time_count": "bigint",
    "would_stop_cycle": "boolean",
}


def with_message_entry(messages: DataFrame) -> DataFrame:
    """Add each message's entry fields, and ``is_broken``, which is true unless the body is a JSON object with an entry."""
    parsed = messages.select(
        "*",
        parse_strict_json("body", f"struct<rss_entry: {ENTRY_TYPE}>").alias("message"),
    )
    return parsed.selectExpr(
        *messages.columns,
        "message.rss_entry IS NULL AS is_broken",
        "message.rss_entry.*",
    )


def stream_score_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming messages with both the lexicon and the classifier, and quarantine malformed messages."""
    folder = resolve_output_folder(spark, output_dir)
    scored = Table(spark, f"{folder}/scored_messages", SCORED_MESSAGES_SCHEMA)
    unscorable = Table(
        spark, f"{folder}/unscorable_messages", INPUT_SCHEMAS["queue_messages"]
    )
    scorer = datasets.load_lexicon_scorer(spark, data_dir)
    classifier = datasets.classifier(spark, data_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            entries = messages.filter(~col("is_broken")).withColumn(
                "summary", strip_tags("summary")
            )
            scored.append(predict(scorer.score(entries), classifier), batch_id)
            unscorable.append(messages.filter("is_broken"), batch_id)

    writer = with_message_entry(
        stream_input(spark, data_dir, "queue_messages")
    ).writeStream
    run_streams(
        spark, {"scored_messages": writer.foreachBatch(score_batch)}, folder, every
    )
    return scored.read()


def stream_queue_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    close_after: str | None = None,
) -> DataFrame:
    """Count malformed messages and entries that would fail the warehouse checks, per queue and 15-minute window.

    ``close_after`` sets a watermark delay such as '1 day'; older windows are evicted from state and no longer updated.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = Table(
        spark,
        f"{folder}/queue_health",
        QUEUE_HEALTH_SCHEMA,
        ["queue_name", "window_start"],
    )
    messages = stream_input(spark, data_dir, "queue_messages")
    if close_after:
        messages = messages.withWatermark("received_at", close_after)
    is_broken = col("is_broken")
    failure_conditions = {"broken_count": is_broken}
    failure_conditions |= {
        f"null_{field}_count": ~is_broken & col(field).isNull()
        for field in REQUIRED_FIELDS
    }
    counts = (
        with_parsed_published_time(with_message_entry(messages))
        .groupBy("queue_name", window("received_at", "15 minutes"))
        .agg(
            count("*").alias("message_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if(~is_broken & col("stated_at").isNull()).alias("bad_time_count"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "would_stop_cycle": greatest(*failure_conditions) > 0,
            }
        )
    )
    run_streams(
        spark, {"queue_health": create_upsert_sink(counts, table)}, folder, every
    )
    return table.read()
