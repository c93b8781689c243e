"""The documents table and conventions shared by all corpus operators.

Operators require the columns ``doc_id`` (long) and ``text`` (string). Both may contain nulls and duplicates: null
text is treated as empty, and a null id is treated like any other id. Operators that pass input columns through
overwrite any that share a name with their output columns. Most scan their input several times and require it to be
deterministic, so pass a materialized table.
"""

import os
import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

from feedlake.operators.joins import join_salted
from feedlake.session import default_settings, materialize, new_scratch_path
from feedlake.sources.files import Folder

# Words are delimited by ASCII whitespace.
WORD_SEPARATOR = r"[\x20\x09-\x0D]+"

# Rows with the same composite key are treated as the same document and get the same results.
DOCUMENT_KEY = ["doc_id", "text_key"]

MAX_BROADCAST_KEYS = 1_000_000

# Defaults for writing intermediate tables. Explicit session settings take precedence.
MATERIALIZE_SETTINGS = {
    # Delete shuffle files as soon as the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The file only needs to exist on the machine that submits the job."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and the text. The key depends only on the row, so it is stable across task retries."""
    return select_id_and_text(docs).select(
        "doc_id", xxhash64("text").alias("text_key"), "text"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def broadcast_if_small(
    keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``max_keys`` rows, to avoid shuffling text."""
    return broadcast(keys) if keys.count() <= max_keys else keys


def join_broadcast_or_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    max_keys: int | None = None,
) -> DataFrame:
    """Broadcast-join a narrow, materialized lookup table if it is small enough; otherwise use ``join_salted``."""
    if lookup.count() <= (MAX_BROADCAST_KEYS if max_keys is None else max_keys):
        return rows.join(broadcast(lookup), join_key, how)
    return join_salted(rows, lookup, [join_key], [salt_by], how, counts)


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Materialize rows with settings that minimise memory and disk usage."""
    with default_settings(rows.sparkSession, MATERIALIZE_SETTINGS):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows in a scratch folder that is deleted on exit. Materialize derived results inside the block."""
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark))
    with default_settings(spark, MATERIALIZE_SETTINGS):
        rows.write.parquet(folder.child("rows"))
    try:
        yield spark.read.schema(rows.schema).parquet(folder.child("rows"))
    finally:
        folder.remove("rows")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
