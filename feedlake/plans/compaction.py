"""Compact small landing files into a few large JSON Lines files per day."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if

from feedlake.functions.json_text import VARIANT_SETTINGS, parse_strict_json
from feedlake.functions.labels import sum_or_zero
from feedlake.functions.timestamps import utc_date
from feedlake.session import default_settings, materialize, resolve_output_folder
from feedlake.sources.files import Folder
from feedlake.sources.inputs import read_input
from feedlake.sources.landing import (
    format_partition_folder,
    messages_of,
    parse_files,
    read_message_lines,
    write_message_lines,
)

MESSAGES_PER_COMPACT_FILE = 500_000


class MessageLossError(RuntimeError):
    """Raised when a day's compacted files and landing files have different message counts."""


def compact_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the landing files into large JSON Lines files and return daily counts."""
    return compact(
        read_input(spark, data_dir, "landing_files"),
        f"{resolve_output_folder(spark, output_dir)}/compacted",
    )


def compact(
    files: DataFrame, path: str, messages_per_file: int = MESSAGES_PER_COMPACT_FILE
) -> DataFrame:
    """Write the messages from all valid files to ``path``, partitioned by UTC date, and reconcile message counts.

    Recompacting a day overwrites its partition, so pass all files for that day. The partition is replaced only
    after the counts match, and the previous folder is kept under a hidden name. Other partitions are unchanged.
    """
    spark = files.sparkSession
    distinct_files = files.dropDuplicates(["file_path"]).withColumn(
        "load_date", utc_date("landed_at")
    )
    with default_settings(spark, VARIANT_SETTINGS):
        parsed_files = materialize(parse_files(distinct_files))
    folder = Folder(spark, path)
    run_id = uuid.uuid4().hex
    write_message_lines(
        messages_of(parsed_files), folder.child(f"_pending-{run_id}"), messages_per_file
    )

    source_counts = parsed_files.groupBy("load_date").agg(
        count("*").alias("source_files"),
        count_if(col("messages").isNull()).alias("skipped_files"),
        sum_or_zero(array_size("messages")).alias("landed_count"),
    )
    # Safe to collect: there is at most one row per calendar day.
    load_dates = [
        row.load_date for row in source_counts.filter("landed_count > 0").collect()
    ]
    written_counts = _count_messages_and_links(
        read_message_lines(spark, folder.child(f"_pending-{run_id}"), load_dates)
    )
    report = materialize(
        source_counts.join(written_counts, "load_date", "left").fillna(0)
    )
    if mismatch := report.filter("landed_count != message_count").first():
        raise MessageLossError(
            f"{mismatch.load_date}: {mismatch.landed_count} landed, {mismatch.message_count} written"
        )

    for load_date in load_dates:
        if folder.contains(format_partition_folder(load_date)):
            folder.rename(
                format_partition_folder(load_date), f"_replaced-{load_date}-{run_id}"
            )
        folder.rename(
            f"_pending-{run_id}/{format_partition_folder(load_date)}",
            format_partition_folder(load_date),
        )
    return report.drop("landed_count")


def _count_messages_and_links(lines: DataFrame) -> DataFrame:
    return (
        lines.select(
            "load_date",
            parse_strict_json("body", "struct<rss_entry: struct<link: string>>").alias(
                "message"
            ),
        )
        .groupBy("load_date", col("message.rss_entry.link").alias("link"))
        .count()
        .groupBy("load_date")
        .agg(F.sum("count").alias("message_count"), count("link").alias("link_count"))
    )
