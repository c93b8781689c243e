"""Audits of ingestion into staging: feed outages, missed entries, lost messages and stalled loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from feedlake.functions.json_text import parse_strict_json
from feedlake.functions.labels import sum_or_zero
from feedlake.functions.timestamps import (
    MICROS_PER_MINUTE,
    floor_time,
    micros_between,
    whole_seconds_between,
)
from feedlake.operators.ordered import collapse_runs, with_previous_value
from feedlake.operators.ranking import first_per_group
from feedlake.session import materialize
from feedlake.sources.feeds import (
    extract_feed_entries,
    is_feed_document,
    materialize_parsed,
)
from feedlake.sources.inputs import read_for_parsing, read_staging


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive polls in which a feed returned no valid document, and its recovery time."""
    is_success = col("http_status").eqNullSafe(200) & is_feed_document("body")
    polls_df = read_for_parsing(spark, data_dir, "feed_polls").withColumn(
        "is_good", is_success
    )
    runs_df = collapse_runs(
        materialize_parsed(
            polls_df.select("feed_url", "polled_at", "poll_id", "is_good")
        ),
        keys=["feed_url"],
        order=["polled_at", "poll_id"],
        state=col("is_good"),
        detail=struct("poll_id", "polled_at", "is_good"),
        weight=lit(1),
    )
    return runs_df.filter(~col("first.is_good")).select(
        "feed_url",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        col("last.polled_at").alias("last_failed_at"),
        col("weight").alias("failed_polls"),
        col("next.polled_at").alias("recovered_at"),
    )


def message_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages, resends and producer restarts from the sequence number deltas in each queue."""
    msg_id = col("message.msg_id")
    messages_df = materialize(
        read_for_parsing(spark, data_dir, "queue_messages")
        .select(
            "queue_name",
            "message_no",
            parse_strict_json("body", "struct<msg_id: string>").alias("message"),
        )
        .withColumn(
            "counter", when(msg_id.rlike(r"\A\d{1,18}\z"), msg_id.cast("bigint"))
        )
        .drop("message")
    )
    is_numbered = col("counter").isNotNull()
    numbered_df = with_previous_value(
        messages_df.filter(is_numbered), ["queue_name"], ["message_no"], "counter"
    )
    delta = col("counter") - col("previous")
    return (
        numbered_df.unionByName(
            messages_df.filter(~is_numbered).select("queue_name"),
            allowMissingColumns=True,
        )
        .groupBy("queue_name")
        .agg(
            count("*").alias("message_count"),
            count_if(~is_numbered).alias("unnumbered_count"),
            count_if(delta == 0).alias("resend_count"),
            count_if(delta < 0).alias("restart_count"),
            count_if(delta > 1).alias("gap_count"),
            sum_or_zero(when(delta > 1, delta - 1)).alias("lost_count"),
        )
    )


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed is polled more often than necessary, or too rarely to capture every entry.

    Only polls that return links are counted. An idle poll has no new links. An overrun poll has only new links
    and is not the feed's first, so entries may have been missed since the previous poll.
    """
    entries_df = extract_feed_entries(spark, data_dir).filter("link IS NOT NULL")
    poll_links_df = materialize_parsed(
        entries_df.select("feed_url", "link", "polled_at", "poll_id").distinct()
    )
    first_seen_df = first_per_group(
        poll_links_df, ["feed_url", "link"], ["polled_at", "poll_id"]
    )
    poll_stats_df = (
        poll_links_df.withColumn("is_new", lit(False))
        .union(first_seen_df.withColumn("is_new", lit(True)))
        .groupBy("feed_url", "poll_id")
        .agg(
            count_if(~col("is_new")).alias("links"),
            count_if("is_new").alias("new_links"),
        )
    )
    return poll_stats_df.groupBy("feed_url").agg(
        count("*").alias("poll_count"),
        F.sum("new_links").alias("link_count"),
        count_if(col("new_links") == 0).alias("idle_polls"),
        (count_if(col("new_links") == col("links")) - 1).alias("overrun_polls"),
    )


def load_gaps(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``gap_minutes`` in which no rows were loaded into staging.

    Loads are bucketed by that interval, too short to contain such a gap, so the time range bounds the sort size.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    return (
        read_staging(spark, data_dir)
        .groupBy(floor_time("load_timestamp", gap_micros))
        .agg(
            F.min("load_timestamp").alias("resumed_at"),
            F.max("load_timestamp").alias("last_load"),
        )
        .withColumn("stopped_at", lag("last_load").over(Window.orderBy("resumed_at")))
        .filter(micros_between("stopped_at", "resumed_at") > gap_micros)
        .select(
            "stopped_at",
            "resumed_at",
            whole_seconds_between("stopped_at", "resumed_at").alias("gap_seconds"),
        )
    )
