"""Producer that converts polled feed documents into queue messages, skipping links that were already sent."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    struct,
    timestamp_micros,
    to_json,
    try_variant_get,
    unix_micros,
    xxhash64,
)

from feedlake.functions.json_text import MESSAGE_TYPE, parse_strict_json
from feedlake.functions.timestamps import MICROS_PER_HOUR, floor_time
from feedlake.operators.incremental import anti_join_with_prefilter
from feedlake.operators.joins import join_null_safe, join_salted
from feedlake.operators.ordered import with_preceding_sum
from feedlake.schemas import ENTRY_FIELDS, INPUT_SCHEMAS
from feedlake.session import resolve_output_folder
from feedlake.sources.feeds import parse_feed_entries, materialize_parsed
from feedlake.sources.inputs import read_for_parsing, read_input, stream_input
from feedlake.sources.table import Table
from feedlake.streaming.runner import run_streams

OUTBOX_SCHEMA = {
    "poll_id": "bigint",
    "position": "int",
    "polled_at": "timestamp",
    "link": "string",
    "body": "string",
    "is_resent": "boolean",
}
PROCESSED_POLLS_SCHEMA = {
    "poll_id": "bigint",
    "feed_url": "string",
    "polled_at": "timestamp",
    "entry_count": "bigint",
    "run": "bigint",
    "ledger_after_run": "bigint",
}
QUEUE_NAME = "outbox"
POLL_INTERVAL = "15 minutes"


def filter_first_seen_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return entries whose link is neither in the ledger nor in an earlier poll, using null-safe comparison.

    Polls with the same ``polled_at`` are treated as simultaneous, so duplicates of a new link among them are all kept.
    """
    first_polled = entries.groupBy("link").agg(F.min("polled_at").alias("polled_at"))
    unseen = join_null_safe(first_polled, ledger, ["link"], "left_anti")
    return join_salted(
        entries,
        unseen,
        ["link", "polled_at"],
        ["poll_id", "position"],
        "left_semi",
        null_safe=True,
    )


def build_message_body() -> Column:
    """Serialize an entry as a JSON message. Its ID combines the poll ID and position, so no counter is needed."""
    message = struct(
        concat_ws("-", "poll_id", "position").alias("msg_id"),
        struct(*ENTRY_FIELDS).alias("rss_entry"),
        struct("feed_url", unix_micros("polled_at").alias("epoch_micros")).alias(
            "poll"
        ),
    )
    return to_json(message, {"ignoreNullFields": "false"})


def extract_poll_time(message: Column | str) -> Column:
    """Extract the poll timestamp from a variant message column."""
    return timestamp_micros(try_variant_get(message, "$.poll.epoch_micros", "bigint"))


class Producer:
    """Appends messages to an outbox table, maintaining a ledger of sent links and a log of processed polls."""

    def __init__(
        self, spark: SparkSession, folder: str, seen_links: DataFrame | None = None
    ):
        self.spark, self.folder = spark, folder
        self.outbox = Table(spark, f"{folder}/outbox", OUTBOX_SCHEMA)
        self.ledger = Table(
            spark, f"{folder}/ledger", INPUT_SCHEMAS["seen_links"], ["link"]
        )
        self.handled = Table(spark, f"{folder}/handled_polls", PROCESSED_POLLS_SCHEMA)
        if seen_links is not None:
            self.ledger.append(seen_links, step=0)

    def run(self, polls: DataFrame) -> DataFrame:
        """Parse unprocessed polls, send their new entries, and return the sent messages."""
        self._update_ledger()
        start_version = self.outbox.version()
        if self.handled.version() > 0:
            polls = anti_join_with_prefilter(polls, self.handled.read(), ["poll_id"])
        entries = materialize_parsed(parse_feed_entries(polls, keep_empty=True))
        new_entries = filter_first_seen_entries(
            entries.filter("position IS NOT NULL"), self.ledger.read()
        )
        self._send(new_entries.dropDuplicates(["poll_id", "position"]), is_resent=False)
        self._update_ledger()
        # Mark polls as processed last. After an interruption, unmarked polls are reparsed but yield no duplicates.
        counts = entries.groupBy("poll_id", "feed_url", "polled_at").agg(
            F.max("position").alias("entry_count")
        )
        run_metadata = {
            "run": lit(self.outbox.version()),
            "ledger_after_run": lit(self.ledger.read().count()),
        }
        self.handled.append(counts.fillna(0, "entry_count").withColumns(run_metadata))
        return self.outbox.read_appended(start_version)

    def follow(
        self,
        polls: DataFrame,
        interval: str | None,
        meanwhile: Callable[[], object] = lambda: None,
    ) -> None:
        """Process a stream of polls, reading each file once. Polling rounds must arrive complete and in time order."""
        writer = polls.writeStream.foreachBatch(lambda batch, _: self.run(batch))
        run_streams(self.spark, {"producer": writer}, self.folder, interval, meanwhile)

    def resend(self, entries: DataFrame) -> None:
        """Resend entries whose links are already in the ledger, skipping links that were resent before."""
        resent = self.outbox.read().filter("is_resent").select("link")
        self._send(entries.join(resent, "link", "left_anti"), is_resent=True)

    def poll_record(self) -> DataFrame:
        """Return each processed poll with its entry count, sent count, and the ledger size after its polling round."""
        polls = self.handled.read()
        sent = (
            self.outbox.read().filter("is_resent IS NOT TRUE").select("poll_id", "link")
        )
        links = polls.join(
            sent.select("poll_id", struct("link").alias("link")), "poll_id", "left"
        )
        rounds = links.groupBy("run", "polled_at").agg(
            count_distinct("link").alias("new_links")
        )
        rounds = with_preceding_sum(
            rounds,
            ["run"],
            floor_time("polled_at", MICROS_PER_HOUR),
            "polled_at",
            "new_links",
        )
        return (
            polls.join(rounds, ["run", "polled_at"])
            .join(sent.groupBy("poll_id").count(), "poll_id", "left")
            .withColumn("sent_count", coalesce("count", lit(0)))
            .withColumn(
                "ledger_size", expr("ledger_after_run - total + below + new_links")
            )
            .select(
                "poll_id",
                "feed_url",
                "polled_at",
                "entry_count",
                "sent_count",
                "ledger_size",
            )
        )

    def queue(self) -> DataFrame:
        """Return the outbox as a stream of queue messages for the consumer."""
        return self.outbox.stream_appended().select(
            xxhash64("poll_id", "position", "is_resent").alias("message_no"),
            lit(QUEUE_NAME).alias("queue_name"),
            col("polled_at").alias("received_at"),
            "body",
        )

    def _send(self, entries: DataFrame, is_resent: bool) -> None:
        self.outbox.append(
            entries.withColumns(
                {"body": build_message_body(), "is_resent": lit(is_resent)}
            )
        )

    def _update_ledger(self) -> None:
        # The ledger's step is the last outbox version synced to it. If a run fails between the two writes,
        # the next run catches the ledger up before sending anything.
        synced_version = self.ledger.last_step() or 0
        outbox_version = self.outbox.version()
        if outbox_version > synced_version:
            first_sent = self.outbox.read_appended(synced_version).filter(
                "is_resent IS NOT TRUE"
            )
            self.ledger.append(
                first_sent.select("link").distinct(), step=outbox_version
            )


def produce_feed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the producer once and return the sent messages. A rerun in the same folder sends nothing."""
    producer = Producer(
        spark,
        resolve_output_folder(spark, output_dir),
        read_input(spark, data_dir, "seen_links"),
    )
    sent = producer.run(read_for_parsing(spark, data_dir, "feed_polls"))
    return sent.select(
        "*", parse_strict_json("body", MESSAGE_TYPE).alias("message")
    ).select(
        "poll_id", "position", "polled_at", "message.msg_id", "message.rss_entry.*"
    )


def stream_feed_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Process each incoming poll once, send its unseen entries, and return the log of all processed polls.

    With ``keep_running``, the producer checks for new polls every 15 minutes.
    """
    producer = Producer(
        spark,
        resolve_output_folder(spark, output_dir),
        read_input(spark, data_dir, "seen_links"),
    )
    polls = stream_input(spark, data_dir, "feed_polls", whole_backlog=True)
    producer.follow(polls, POLL_INTERVAL if keep_running else None)
    return producer.poll_record()
