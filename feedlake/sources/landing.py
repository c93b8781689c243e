"""Queue message files partitioned by UTC date: JSON arrays on landing, and JSON Lines after compaction."""

from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, regexp_extract, to_json

from feedlake.functions.json_text import parse_array
from feedlake.schemas import create_empty_df
from feedlake.sources.files import Folder
from feedlake.sources.inputs import create_stream_reader

# Maximum number of messages per landing file.
MESSAGES_PER_FILE = 100


def pack_messages(
    messages_df: DataFrame, messages_per_file: int = MESSAGES_PER_FILE
) -> DataFrame:
    """Pack ``body`` values into JSON arrays, returning one row of ``load_date`` and ``file_text`` per file.

    Each task packs its own partition one batch at a time. This avoids a shuffle, so a high-volume date is written
    by as many tasks as read it.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = (
                pa.Table.from_batches([batch])
                .group_by("load_date", use_threads=False)
                .aggregate([("body", "list")])
            )
            for day in days.to_pylist():
                bodies = day["body_list"]
                offsets = range(0, len(bodies), messages_per_file)
                texts = [
                    "[\n"
                    + ",\n".join(bodies[offset : offset + messages_per_file])
                    + "\n]"
                    for offset in offsets
                ]
                yield pa.record_batch(
                    {"load_date": [day["load_date"]] * len(texts), "file_text": texts}
                )

    return messages_df.select("load_date", "body").mapInArrow(
        pack_batches, "load_date date, file_text string"
    )


def write_landing_files(files_df: DataFrame, path: str) -> None:
    """Write each ``file_text`` as a separate file in a new folder partitioned by ``load_date``."""
    files_df.select("load_date", "file_text").write.partitionBy("load_date").option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_landing_folder(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read a folder recursively into one row of ``file_path``, ``landed_at`` and ``file_text`` per non-empty file."""
    Folder(spark, path).create()
    reader = (
        create_stream_reader(spark, {"value": "string"})
        if as_stream
        else spark.read.schema("value string")
    )
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("file_text"),
    )


def format_partition_folder(load_date: date) -> str:
    return f"load_date={load_date}"


def extract_partition_date(file_path: Column | str) -> Column:
    """Extract the ``load_date`` partition value from a file path."""
    return regexp_extract(file_path, r".*/load_date=([^/]+)/", 1).try_cast("date")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``messages``, an array of variants that is null if the file is not a JSON array."""
    return files_df.select("*", parse_array("file_text").alias("messages")).drop(
        "file_text"
    )


def messages_of(parsed_files_df: DataFrame) -> DataFrame:
    """Explode each valid file into one row per ``message``."""
    return parsed_files_df.select("*", explode("messages").alias("message")).drop(
        "messages"
    )


def write_message_lines(
    messages_df: DataFrame, path: str, messages_per_file: int
) -> None:
    """Write the ``message`` column as JSON Lines to a new folder partitioned by ``load_date``.

    Adaptive rebalancing assigns a small partition to one task and splits a large one across several.
    """
    lines_df = messages_df.select(
        "load_date", coalesce(to_json("message"), lit("null")).alias("value")
    )
    writer = lines_df.hint("rebalance", "load_date").write.partitionBy("load_date")
    writer.option("maxRecordsPerFile", messages_per_file).text(path)


def read_message_lines(
    spark: SparkSession, path: str, load_dates: Sequence[date]
) -> DataFrame:
    """Read each message's ``load_date`` and ``body`` from the JSON Lines partitions for the given dates."""
    if not load_dates:
        return create_empty_df(spark, {"load_date": "date", "body": "string"})
    df = spark.read.text(
        [f"{path}/{format_partition_folder(load_date)}" for load_date in load_dates]
    )
    return df.select(
        extract_partition_date("_metadata.file_path").alias("load_date"),
        col("value").alias("body"),
    )
