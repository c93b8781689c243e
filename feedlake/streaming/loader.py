"""Loader that appends messages from landing files to staging, processing each file exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    regexp_replace,
    timestamp_millis,
    try_variant_get,
    when,
)

from feedlake.functions.json_text import variant_to_json
from feedlake.models.deliveries import with_entry_fields
from feedlake.schemas import STAGING_SCHEMA
from feedlake.session import cached
from feedlake.sources.files import Folder
from feedlake.sources.landing import messages_of, parse_files, read_landing_folder
from feedlake.sources.table import Table
from feedlake.streaming.runner import get_checkpoint_path, run_streams

LOAD_HISTORY_SCHEMA = {
    "file_path": "string",
    "landed_at": "timestamp",
    "status": "string",
    "message_count": "int",
}


def with_staging_columns(messages: DataFrame, load_time: Column) -> DataFrame:
    """Add the staging columns to a DataFrame with a variant ``message`` column."""
    return messages.withColumns(
        {
            "id": try_variant_get("message", "$.msg_id", "string"),
            "rss_entry": variant_to_json(
                try_variant_get("message", "$.rss_entry", "variant")
            ),
            "load_timestamp": load_time,
            "feed_url": try_variant_get("message", "$.poll.feed_url", "string"),
        }
    )


class Loader:
    """Loads files from a landing folder, or from a stream of file notifications that include their contents.

    A file is loaded only if its entire content is one JSON array. ``history`` records every file as 'loaded' or 'skipped'.
    ``load_time`` may reference the variant column ``message``; it defaults to the time the file landed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.staging = Table(spark, f"{folder}/staging", STAGING_SCHEMA)
        self.history = Table(spark, f"{folder}/load_history", LOAD_HISTORY_SCHEMA)

    def load_folder(
        self,
        path: str,
        load_time: Column | None = None,
        every: str | None = None,
        transform_metadata: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> None:
        """Load the files in a folder. The checkpoint tracks processed files, so file contents are never shuffled.

        ``transform_metadata`` may override ``file_path`` or ``landed_at``, e.g. to restore a copied file's original values.
        """

        def load_batch(files: DataFrame, batch_id: int) -> None:
            with cached(parse_files(files)) as parsed:
                empty_files = self._listed_files(batch_id).join(
                    parsed.select("file_path"), "file_path", "left_anti"
                )
                self._store(
                    transform_metadata(parsed),
                    transform_metadata(empty_files),
                    batch_id,
                    load_time,
                )

        files = read_landing_folder(self.spark, path, as_stream=True).withColumn(
            "file_path", _normalize_uri("file_path")
        )
        run_streams(
            self.spark,
            {"loader": files.writeStream.foreachBatch(load_batch)},
            self.folder,
            every,
        )

    def load_notices(
        self,
        notifications: DataFrame,
        load_time: Column | None = None,
        every: str | None = None,
    ) -> None:
        """Load a stream with the ``landing_files`` schema, ignoring duplicate notifications for a file."""

        def load_batch(files: DataFrame, batch_id: int) -> None:
            new_files = files.dropDuplicates(["file_path"]).join(
                self.history.read(), "file_path", "left_anti"
            )
            with cached(parse_files(new_files)) as parsed:
                self._store(parsed, parsed.limit(0), batch_id, load_time)

        run_streams(
            self.spark,
            {"loader": notifications.writeStream.foreachBatch(load_batch)},
            self.folder,
            every,
        )

    def loaded_messages(self) -> DataFrame:
        """Return the staged rows that were loaded from files, with each entry's link and title."""
        messages = with_entry_fields(
            self.staging.read().filter(col("file_path").isNotNull())
        )
        return messages.select(
            "file_path", "id", "rss_entry", "link", "title", "load_timestamp"
        )

    def _listed_files(self, batch_id: int) -> DataFrame:
        """Return the files the checkpoint lists for a micro-batch, including empty files, which Spark does not read."""
        checkpoint = Folder(self.spark, get_checkpoint_path(self.folder, "loader"))

        def read_log_offset(batch_id: int) -> int:
            return (
                json.loads(checkpoint.read(f"offsets/{batch_id}").splitlines()[-1])[
                    "logOffset"
                ]
                if batch_id >= 0
                else -1
            )

        # A micro-batch spans one source log file, or more after a restart. Compacted logs repeat all earlier entries.
        first_offset = read_log_offset(batch_id - 1) + 1
        last_offset = read_log_offset(batch_id)
        log_files = ",".join(
            f"{offset},{offset}.compact"
            for offset in range(first_offset, last_offset + 1)
        )
        reader = self.spark.read.schema("path string, timestamp long, batchId long")
        entries = reader.json(checkpoint.child(f"sources/0/{{{log_files}}}")).filter(
            col("batchId") >= first_offset
        )
        return entries.distinct().select(
            _normalize_uri("path").alias("file_path"),
            timestamp_millis("timestamp").alias("landed_at"),
        )

    def _store(
        self,
        parsed: DataFrame,
        empty_files: DataFrame,
        batch_id: int,
        load_time: Column | None,
    ) -> None:
        deliveries = with_staging_columns(
            messages_of(parsed), col("landed_at") if load_time is None else load_time
        )
        status = when(col("messages").isNull(), "skipped").otherwise("loaded")
        files = parsed.unionByName(empty_files, allowMissingColumns=True)
        history_entries = files.withColumns(
            {"status": status, "message_count": array_size("messages")}
        )
        # Write the history last, so a batch replayed after a restart treats the same files as new.
        self.staging.append(deliveries, batch_id)
        self.history.append(history_entries, batch_id)


def _normalize_uri(path_column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return regexp_replace(path_column, r"\A(\w+):///", "$1:/")
