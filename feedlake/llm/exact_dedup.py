"""Exact deduplication using a 128-bit hash, verified by byte comparison. No Python runs on the executors."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from feedlake.llm.corpus import (
    MAX_BROADCAST_KEYS,
    join_broadcast_or_salted,
    lower_ascii,
    text_or_empty,
)
from feedlake.operators.joins import join_salted
from feedlake.session import materialize

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = False,
    content_hash: Callable[[Column], Column] = md5,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, marking exactly one row per distinct text as kept.

    The row with the smallest or largest ``doc_id`` is kept. Null ids rank last, and ties are broken by a hash of
    the row. Null text is treated as empty. ``ignore_case`` applies to ASCII letters only.

    Hashes are counted first, so rows with a unique hash skip verification. The remaining candidates are grouped by
    hash and text, so a collision never merges different texts. Partial aggregation combines duplicates before the
    shuffle, and the joins back to large groups are salted by group size to handle skew.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    content = lower_ascii(text_or_empty()) if ignore_case else text_or_empty()
    hashed = docs.drop(*DEDUP_COLUMNS).select(
        struct("*").alias("row"), content_hash(content).alias("hash")
    )
    # A 64-bit hash is enough to select candidates: a false positive just ends up in its own group.
    hashed = hashed.withColumn("short_hash", xxhash64("hash"))
    dup_hashes = hashed.groupBy("hash").count().filter("count > 1")
    dup_hashes = materialize(
        dup_hashes.select(xxhash64("hash").alias("short_hash"), "count")
    )
    unique, candidates = (
        join_broadcast_or_salted(
            hashed,
            dup_hashes,
            "short_hash",
            "row.doc_id",
            how,
            counts=dup_hashes,
            max_keys=max_broadcast_keys,
        )
        for how in ("left_anti", "left_semi")
    )

    unique = unique.select(
        "row",
        col("row.doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
        lit(True).alias("kept"),
    )
    candidates = materialize(
        candidates.select(
            "row", "hash", monotonically_increasing_id().alias("row_number")
        )
    )
    candidates = candidates.withColumn("text", col("row.text")).withColumn(
        "text", content
    )
    return unique.unionByName(_verify_duplicate_candidates(candidates, keep)).select(
        "row.*", *DEDUP_COLUMNS
    )


def drop_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = False,
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all input columns unchanged."""
    other_cols = struct(
        lit(0), *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    deduped = mark_duplicates(
        docs.select("doc_id", "text", other_cols.alias("others")), keep, ignore_case
    ).filter("kept")
    return deduped.select(
        *(
            name if name == "text" else deduped["others"][name].alias(name)
            for name in docs.columns
        )
    )


def _verify_duplicate_candidates(candidates: DataFrame, keep: str) -> DataFrame:
    doc_id = col("row.doc_id")
    sort_key = struct(
        doc_id.isNull().alias("anonymous"),
        (doc_id if keep == "smallest" else bitwise_not(doc_id)).alias("rank"),
        xxhash64(to_json("row")).alias("tie_break"),
        doc_id.alias("doc_id"),
        "row_number",
    )
    groups = candidates.groupBy("hash", "text").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("winner")
    )
    groups = materialize(groups)
    group_sizes = groups.withColumnRenamed("group_size", "count")
    return join_salted(
        candidates, groups, ["hash", "text"], ["row_number"], counts=group_sizes
    ).select(
        "row",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_number") == col("winner.row_number")).alias("kept"),
    )
