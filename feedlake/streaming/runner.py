"""Starting, draining and stopping streaming queries."""

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake.functions.json_text import VARIANT_SETTINGS
from feedlake.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from feedlake.session import default_settings, fixed_partition_settings
from feedlake.sources.files import Folder
from feedlake.sources.table import Table

# State grows with the number of links, so store it on disk. Explicit session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_streams(
    spark: SparkSession,
    writers: dict[str, DataStreamWriter],
    folder: str,
    every: str | None = None,
    on_poll: Callable[[], object] = lambda: None,
) -> None:
    """Run named queries concurrently, each resuming from its checkpoint under ``folder``.

    Without ``every``, they process the available data and stop. With a trigger interval such as '15 minutes', they
    run until the process receives SIGINT or SIGTERM, then drain the remaining data before stopping. Until that
    signal, ``on_poll`` is called about once a second, whether or not rows arrive.
    """
    if every:
        with _handle_stop_signals() as stop_event:

            def should_stop() -> bool:
                on_poll()
                return stop_event.is_set()

            _run_queries(spark, writers, folder, {"processingTime": every}, should_stop)
    _run_queries(spark, writers, folder, {"availableNow": True}, lambda: False)


def get_checkpoint_path(folder: str, query_name: str) -> str:
    return f"{folder}/checkpoints/{query_name}"


def create_upsert_sink(
    changes: DataFrame, table: Table, delete_condition: Column | None = None
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups that each micro-batch changes.

    The rows are totals, not increments, so replaying a micro-batch after a restart is idempotent.
    """
    return changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.patch(batch, removed=delete_condition)
    )


class AppendSink:
    """An append-only Parquet sink that uses the commit log of Spark's file sink for exactly-once writes."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            conform_to_schema(df, self.schema)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM within the block. Only the main thread can receive signals."""
    stop_event = threading.Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_queries(
    spark: SparkSession,
    writers: dict[str, DataStreamWriter],
    folder: str,
    trigger: dict,
    should_stop: Callable[[], bool],
) -> None:
    # By default Spark would launch one task per file in a micro-batch just to look up its size.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    queries = []
    with default_settings(
        spark,
        STATE_SETTINGS
        | VARIANT_SETTINGS
        | fixed_partition_settings(spark)
        | listing_settings,
    ):
        try:
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=get_checkpoint_path(folder, name)
                    )
                )
            # Poll the queries round-robin so that a failure in any one stops them all.
            while (
                not all([query.awaitTermination(1) for query in queries])
                and not should_stop()
            ):
                continue
        finally:
            for query in queries:
                _stop_query(query)


def _stop_query(query: StreamingQuery) -> None:
    # Spark cannot resume a query that was stopped while writing its initial offsets.
    while query.isActive and not (
        query.lastProgress
        or query.status["message"].startswith(("Processing", "Waiting"))
    ):
        time.sleep(0.05)
    query.stop()
