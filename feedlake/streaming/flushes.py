"""A consumer that batches messages per queue into deterministic files and logs every flush."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from feedlake.functions.timestamps import MICROS_PER_SECOND, floor_time, utc_date
from feedlake.operators.ordered import with_row_position
from feedlake.schemas import conform_to_schema
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import stream_input
from feedlake.sources.table import Table
from feedlake.streaming.consumer import FLUSH_SECONDS, MESSAGES_SCHEMA, Consumer

FLUSH_INTERVAL_MICROS = FLUSH_SECONDS * MICROS_PER_SECOND
QUEUE_STATE_SCHEMA = {"queue_name": "string", "batches": "bigint"}
FLUSH_LOG_SCHEMA = {
    "queue_name": "string",
    "batch_no": "bigint",
    "reason": "string",
    "flushed_at": "timestamp",
    "first_message_no": "bigint",
    "last_message_no": "bigint",
    "file_sha256": "string",
}


class LoggingConsumer(Consumer):
    """Flushes a queue's batch at the size limit ('full'), at each 15-minute boundary ('timer') and on shutdown ('stop').

    Event time follows the latest message received, and advances with the clock while a long-running consumer is idle.
    The timer flushes every batch, so the files for each queue and 15-minute window are independent. Messages are
    assigned to files by distributed row numbering, so a busy queue is not processed by a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.log = Table(spark, f"{folder}/flush_log", FLUSH_LOG_SCHEMA)
        self._last_flush = self.clock()

    def _recover(self) -> None:
        super()._recover()
        if self.area.flush_number:
            self.log.append(
                self.area.state("log", FLUSH_LOG_SCHEMA), self.area.flush_number
            )

    def _flush(self, incoming: DataFrame, batch_id: int, is_last: bool) -> None:
        messages = incoming.union(self.area.state("waiting", MESSAGES_SCHEMA))
        now_micros = self._advance_time(messages)
        is_full = size("messages") == self.messages_per_file
        is_expired = unix_micros("timer") <= now_micros
        flushed_at = when(is_full, element_at("messages.received_at", -1)).when(
            is_expired, col("timer")
        )
        flush_columns = {
            "reason": when(is_full, "full")
            .when(is_expired, "timer")
            .when(lit(is_last), "stop"),
            "flushed_at": flushed_at.otherwise(timestamp_micros(lit(now_micros))),
        }
        batches = materialize(self._batches(messages).withColumns(flush_columns))
        json_array = concat(lit("[\n"), array_join("messages.body", ",\n"), lit("\n]"))
        files = batches.filter("reason IS NOT NULL").withColumn("file_text", json_array)

        log_entries = self._describe(files)
        queues = self.area.state("queues", QUEUE_STATE_SCHEMA)
        queues = queues.union(log_entries.select("queue_name", "batch_no")).groupBy(
            "queue_name"
        )
        state = {
            "log": log_entries,
            "queues": queues.agg(F.max("batches").alias("batches")),
        }
        state["time"] = self.spark.range(now_micros, now_micros + 1, numPartitions=1)
        buffered = batches.filter("reason IS NULL")
        next_timer = buffered.agg(F.min(unix_micros("timer"))).first()[0]
        if next_timer is not None:
            state["waiting"] = buffered.select("queue_name", inline("messages"))
        self.area.commit(batch_id, files, **state)
        self._deadline = (
            None
            if next_timer is None
            else self._last_flush + (next_timer - now_micros) / MICROS_PER_SECOND
        )
        self._recover()

    def _advance_time(self, messages: DataFrame) -> int:
        """Advance and return the event time in microseconds. Rejected messages also advance it."""
        previous_flush, self._last_flush = self._last_flush, self.clock()
        elapsed_micros = (
            round((self._last_flush - previous_flush) * MICROS_PER_SECOND)
            if self._keeps_running
            else 0
        )
        received_times = messages.union(self.rejected.read()).select(
            unix_micros("received_at").alias("time")
        )
        times = received_times.union(
            self.area.state("time", {"id": "bigint"}).select(col("id") + elapsed_micros)
        )
        return times.agg(F.max("time")).first()[0] or 0

    def _batches(self, messages: DataFrame) -> DataFrame:
        """Return each batch's sorted ``messages``, 15-minute window end (``timer``) and index in that window (``place``)."""
        window_end = timestamp_micros(
            unix_micros(floor_time("received_at", FLUSH_INTERVAL_MICROS))
            + FLUSH_INTERVAL_MICROS
        )
        windowed = messages.drop("body").withColumn("timer", window_end)
        numbered = with_row_position(
            windowed, ["queue_name", "timer"], ["received_at", "message_no"]
        )
        assignments = materialize(
            numbered.selectExpr(
                "message_no", "timer", f"below div {self.messages_per_file} AS place"
            )
        )
        return (
            messages.join(assignments, "message_no")
            .groupBy(
                "queue_name",
                "timer",
                "place",
                utc_date("received_at").alias("load_date"),
            )
            .agg(
                sort_array(
                    collect_list(struct("received_at", "message_no", "body"))
                ).alias("messages")
            )
        )

    def _describe(self, files: DataFrame) -> DataFrame:
        file_metadata = files.withColumns(
            {
                "first_message_no": element_at("messages.message_no", 1),
                "last_message_no": element_at("messages.message_no", -1),
                "file_sha256": sha2(concat("file_text", lit("\n")), 256),
            }
        )
        numbered = with_row_position(
            file_metadata.drop("messages", "file_text"),
            ["queue_name"],
            ["timer", "place"],
        )
        with_queue_state = numbered.join(
            self.area.state("queues", QUEUE_STATE_SCHEMA), "queue_name", "left"
        )
        batch_no = coalesce("batches", lit(0)) + col("below") + 1
        return materialize(
            conform_to_schema(
                with_queue_state.withColumn("batch_no", batch_no), FLUSH_LOG_SCHEMA
            )
        )


def stream_queue_flushes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Flush each queue when 100 messages are buffered or a 15-minute window ends, and return the flush log.

    ``message_count`` is read back from the file that matches the logged checksum.
    """
    consumer = LoggingConsumer(spark, resolve_output_folder(spark, output_dir))
    consumer.run(
        stream_input(spark, data_dir, "queue_messages", whole_backlog=True),
        keep_running,
    )
    files = consumer.landed_files().selectExpr(
        "sha2(file_text, 256) AS file_sha256", "size(bodies) AS message_count"
    )
    return (
        consumer.log.read()
        .join(files.distinct(), "file_sha256", "left")
        .select(
            "queue_name",
            "batch_no",
            "reason",
            "flushed_at",
            col("message_count").cast("bigint"),
            "first_message_no",
            "last_message_no",
        )
    )
