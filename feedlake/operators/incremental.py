"""Incremental load strategies for merging a batch into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from feedlake.operators.joins import join_null_safe
from feedlake.operators.screens import KeyScreen
from feedlake.session import materialize


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch plus the target rows whose key is not in the batch. Null keys never match."""
    return batch.unionByName(target.join(batch.select(*key), list(key), "left_anti"))


def get_new_rows(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the target. Only the target's key columns are read."""
    return batch.join(target.select(*key), list(key), "left_anti")


def anti_join_with_prefilter(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null key is not in ``other``. Intended for wide rows of which few are unmatched.

    A plain anti join would shuffle every row with its text columns. Instead, a prefilter on the keys of ``other``
    identifies nearly all unmatched rows. Its false positives are found by shuffling only the keys, then fetched in
    an extra scan.
    """
    key_filter = KeyScreen.of(other, key)
    false_positive_keys = materialize(
        get_new_rows(other, key_filter.admitted(df.select(*key)), key)
    )
    false_positive_rows = (
        KeyScreen.of(false_positive_keys, key)
        .admitted(df)
        .join(false_positive_keys, list(key), "left_semi")
    )
    key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    return false_positive_rows.unionByName(key_filter.rejected(df).filter(key_not_null))


def filter_above_high_water_mark(
    target: DataFrame, batch: DataFrame, column: str, initial_value: object
) -> DataFrame:
    """Return the batch rows where ``column`` exceeds the target's maximum, or ``initial_value`` if there is none."""
    high_water_mark = target.agg(coalesce(F.max(column), lit(initial_value))).scalar()
    return batch.filter(col(column) > high_water_mark)


def add_counts(
    target: DataFrame, increments: DataFrame, key: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Return ``increments`` with the counts of the matching target row, if any, added to each row's own."""
    totals = {
        column: col(column) + coalesce(f"_stored.{column}", lit(0)) for column in counts
    }
    existing_counts = target.select(*key, struct(*counts).alias("_stored"))
    matched_counts = join_null_safe(
        existing_counts, increments.select(*key), key, "left_semi"
    )
    return (
        join_null_safe(increments, matched_counts, key, "left")
        .withColumns(totals)
        .drop("_stored")
    )
