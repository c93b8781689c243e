"""Queue consumer that drains messages into landing files."""

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    substring_index,
    transform,
)

from feedlake.functions.json_text import MESSAGE_TYPE, parse_strict_json
from feedlake.functions.timestamps import utc_date
from feedlake.operators.ranking import top_per_group
from feedlake.schemas import INPUT_SCHEMAS, Schema, to_ddl, create_empty_df
from feedlake.session import cached, materialize, resolve_output_folder
from feedlake.sources.files import Folder
from feedlake.sources.inputs import stream_input
from feedlake.sources.landing import (
    MESSAGES_PER_FILE,
    extract_partition_date,
    pack_messages,
    read_landing_folder,
    write_landing_files,
)
from feedlake.sources.table import Table
from feedlake.streaming.runner import run_streams

MESSAGES_SCHEMA = INPUT_SCHEMAS["queue_messages"]

# Maximum time a message stays buffered, and how often a long-running consumer polls the queue.
FLUSH_SECONDS = 15 * 60
POLL_INTERVAL = "1 second"


class LandingArea:
    """Commits landing files and the consumer's recovery state in one atomic step.

    A flush writes its files and state tables to a hidden folder, then commits by renaming that folder to
    ``flushes/<flush>_<micro-batch>``. Each date partition is then moved to ``landing/load_date=<day>/<flush>``; any
    remaining moves finish on restart. The landing folder therefore never holds files from failed or duplicate attempts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, f"{folder}/landing"
        self._root = Folder(spark, folder)
        self._flushes = Folder(spark, f"{folder}/flushes")
        self._newest = next(self._flushes.names_descending("[0-9]*"), "0_-1")

    @property
    def flush_number(self) -> int:
        return int(self._newest.split("_")[0])

    @property
    def batch_number(self) -> int:
        return int(self._newest.split("_")[1])

    def has_state(self, name: str) -> bool:
        return self._flushes.contains(f"{self._newest}/{name}")

    def state(self, name: str, schema: Schema) -> DataFrame:
        if not self.has_state(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            self._flushes.child(f"{self._newest}/{name}")
        )

    def commit(self, batch_id: int, files: DataFrame, **state: DataFrame) -> None:
        pending_dir = f"_pending-{uuid.uuid4().hex}"
        flush_dir = f"{self.flush_number + 1:010d}_{batch_id}"
        write_landing_files(files, self._flushes.child(f"{pending_dir}/files"))
        for table_name, df in state.items():
            df.write.parquet(self._flushes.child(f"{pending_dir}/{table_name}"))
        self._flushes.rename(pending_dir, flush_dir)
        self._newest = flush_dir
        self.publish()

    def publish(self) -> None:
        files_dir = f"flushes/{self._newest}/files"
        for partition in list(self._root.names(f"{files_dir}/load_date=*")):
            Folder(self.spark, f"{self.path}/{partition}").create()
            self._root.rename(
                f"{files_dir}/{partition}",
                f"landing/{partition}/{self.flush_number:010d}",
            )


class Consumer:
    """Lands each message whose body is a single JSON object exactly once, partitioned by UTC date of receipt.

    A long-running consumer flushes a partition's messages as soon as they fill a file. The rest are buffered in the
    shared folder for up to 15 minutes, or until the consumer stops or restarts. Invalid messages go to ``rejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        messages_per_file: int = MESSAGES_PER_FILE,
        clock: Callable[[], float] = time.monotonic,
    ):
        self.spark = spark
        self.folder = folder
        self.messages_per_file = messages_per_file
        self.clock = clock
        self.area = LandingArea(spark, folder)
        self.rejected = Table(spark, f"{folder}/rejected_messages", MESSAGES_SCHEMA)
        self._keeps_running = False
        # Clock time by which buffered messages must be flushed; None if the buffer is empty.
        self._deadline = clock() if self.area.has_state("waiting") else None

    def run(self, queue: DataFrame, keep_running: bool = False) -> None:
        """Write a stream with the ``queue_messages`` schema to landing files."""
        self._keeps_running, flush_lock, empty_df = (
            keep_running,
            threading.Lock(),
            create_empty_df(self.spark, MESSAGES_SCHEMA),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            is_valid = col("parsed").isNotNull().alias("is_valid")
            parsed = batch.select(
                "*", parse_strict_json("body", "map<string, string>").alias("parsed")
            )
            with flush_lock, cached(
                parsed.select(*MESSAGES_SCHEMA, is_valid)
            ) as messages:
                self.rejected.append(messages.filter("NOT is_valid"), batch_id)
                if batch_id > self.area.batch_number:
                    self._flush(
                        messages.filter("is_valid").select(*MESSAGES_SCHEMA),
                        batch_id,
                        is_last=False,
                    )

        def flush_if_due() -> None:
            with flush_lock:
                if self._is_due():
                    self._flush(empty_df, self.area.batch_number, is_last=False)

        self._recover()
        writers = {"consumer": queue.writeStream.foreachBatch(process_batch)}
        run_streams(
            self.spark,
            writers,
            self.folder,
            POLL_INTERVAL if keep_running else None,
            flush_if_due,
        )
        if self._deadline is not None:
            self._flush(empty_df, self.area.batch_number, is_last=True)

    def landed_files(self) -> DataFrame:
        """Return the ``file_path``, ``file_text`` and message ``bodies`` of each landing file."""
        files = read_landing_folder(self.spark, self.area.path)
        return files.select(
            "file_path",
            "file_text",
            parse_strict_json("file_text", "array<string>").alias("bodies"),
        )

    def _is_due(self) -> bool:
        return self._deadline is not None and self.clock() >= self._deadline

    def _recover(self) -> None:
        self.area.publish()

    def _flush(self, incoming: DataFrame, batch_id: int, is_last: bool) -> None:
        messages = incoming.union(
            self.area.state("waiting", MESSAGES_SCHEMA)
        ).withColumn("load_date", utc_date("received_at"))
        can_buffer = self._keeps_running and not is_last and not self._is_due()
        buffered = self._odd_ones_out(messages) if can_buffer else None
        if buffered is None or buffered.isEmpty():
            self.area.commit(batch_id, pack_messages(messages, self.messages_per_file))
            self._deadline = None
        else:
            to_flush = messages.join(
                buffered.select("message_no"), "message_no", "left_anti"
            ).hint("rebalance", "load_date")
            self.area.commit(
                batch_id,
                pack_messages(to_flush, self.messages_per_file),
                waiting=buffered,
            )
            self._deadline = self._deadline or self.clock() + FLUSH_SECONDS

    def _odd_ones_out(self, messages: DataFrame) -> DataFrame:
        """Return the latest messages of each date partition that remain after filling complete files."""
        latest_first = [desc("received_at"), desc("message_no")]
        latest = top_per_group(
            messages.drop("body"), ["load_date"], latest_first, self.messages_per_file
        )
        remainder = latest.join(messages.groupBy("load_date").count(), "load_date")
        remainder = remainder.filter(
            col("position") <= col("count") % self.messages_per_file
        )
        return materialize(
            messages.join(
                materialize(remainder.select("message_no")), "message_no", "left_semi"
            )
        )


def land_queue_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Drain the queue into JSON array files of at most 100 messages, and return the messages read back from them."""
    consumer = Consumer(spark, resolve_output_folder(spark, output_dir))
    consumer.run(stream_input(spark, data_dir, "queue_messages"), keep_running)
    message = explode(
        transform("bodies", lambda body: from_json(body, MESSAGE_TYPE))
    ).alias("message")
    messages = consumer.landed_files().select("file_path", message)
    return messages.select(
        extract_partition_date("file_path").alias("load_date"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "message.msg_id",
        "message.rss_entry.*",
    )
