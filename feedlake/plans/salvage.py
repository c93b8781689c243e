"""Recovers complete messages from truncated landing files, which the loader skips entirely."""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, coalesce, col, lit, posexplode

from feedlake.functions.json_text import (
    VARIANT_SETTINGS,
    parse_array,
    parse_strict_json,
)
from feedlake.models.deliveries import with_entry_fields
from feedlake.operators.incremental import get_new_rows
from feedlake.plans.load_rules import insert_new
from feedlake.session import default_settings, materialize, resolve_output_folder
from feedlake.sources.inputs import read_input
from feedlake.sources.table import Table
from feedlake.streaming.loader import Loader, with_staging_columns

SALVAGE_HISTORY_SCHEMA = {
    "file_path": "string",
    "landed_at": "timestamp",
    "rescued_count": "int",
}

ARRAY_START = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*")
ELEMENT_SEPARATOR = re.compile(r"[ \t\n\r]*,[ \t\n\r]*")


def salvage_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return the complete messages that precede the corruption in each malformed landing file.

    Every malformed file is recorded in ``salvage_history`` with its recovered message count. Source files are not
    modified, and files that were already staged or recorded are not staged again.
    """
    folder = resolve_output_folder(spark, output_dir)
    staging = Loader(spark, folder).staging
    history = Table(
        spark, f"{folder}/salvage_history", SALVAGE_HISTORY_SCHEMA, ["file_path"]
    )
    files = recover_partial_files(read_input(spark, data_dir, "landing_files"))
    messages = files.select(
        "file_path", "landed_at", posexplode("messages").alias("index", "message")
    )
    recovered = with_staging_columns(messages, col("landed_at")).drop("message")

    processed_files = (
        staging.read()
        .select("file_path")
        .distinct()
        .union(history.read().select("file_path"))
    )
    staging.append(get_new_rows(processed_files, recovered, ["file_path"]))
    insert_new(
        history,
        files.withColumn("rescued_count", coalesce(array_size("messages"), lit(0))),
    )
    position = (col("index") + 1).alias("position")
    return with_entry_fields(recovered).select(
        "file_path", position, "id", "link", "title", "load_timestamp"
    )


def recover_partial_files(files: DataFrame) -> DataFrame:
    """Return files that are not valid JSON arrays, with their recoverable ``messages``. Only these reach the UDF."""
    parsed = files.select(
        "*", parse_strict_json("file_text", "array<string>").alias("elements")
    )
    malformed = (
        parsed.filter("elements IS NULL").drop("elements").dropDuplicates(["file_path"])
    )
    repair_udf = arrow_udf(
        lambda texts: pa.array(map(closed_array, texts.to_pylist()), pa.string()),
        "string",
    )
    repaired = malformed.withColumn("file_text", repair_udf("file_text"))
    with default_settings(files.sparkSession, VARIANT_SETTINGS):
        return materialize(
            repaired.select(
                "file_path", "landed_at", parse_array("file_text").alias("messages")
            )
        )


def closed_array(text: str) -> str:
    """Return the longest valid JSON array prefix ending in ``}``, with ``]`` appended, or ``[]`` if there is none."""
    decoder = json.JSONDecoder(parse_int=str, parse_constant=_reject_json_constant)
    separator = ARRAY_START.match(text)
    end_of_last_object = None
    while separator:
        try:
            element, end = decoder.raw_decode(text, separator.end())
        except (ValueError, RecursionError):
            break
        if isinstance(element, dict):
            end_of_last_object = end
        separator = ELEMENT_SEPARATOR.match(text, end)
    return text[:end_of_last_object] + "]" if end_of_last_object else "[]"


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
