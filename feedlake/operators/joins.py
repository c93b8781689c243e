"""Null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 65_536


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping only the left side's key columns.

    This is still an equi-join, so Spark broadcasts a side that is small enough and shuffles otherwise.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    condition = lit(True) if also is None else also
    for key, right_key in right_key_names.items():
        condition &= col(key).eqNullSafe(col(right_key))
    return left.join(right.withColumnsRenamed(right_key_names), condition, how).drop(
        *right_key_names.values()
    )


def join_salted(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting hot keys with a hash of the ``salt_by`` columns to reduce skew.

    Each key gets one salt per ``ROWS_PER_SALT`` rows, and its rows in ``table`` are replicated once per salt.
    Key frequencies are computed first unless ``counts`` supplies the keys with a ``count`` column. With no hot keys,
    this is a plain join. Only the ``MAX_HOT_KEYS`` most frequent keys are salted, which bounds the broadcast (two
    numbers per key); any other key has at most ``1 / MAX_HOT_KEYS`` of the rows. AQE is not required.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the table's rows")

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )

    hot_key_counts = (df.groupBy(*keys).count() if counts is None else counts).filter(
        col("count") > ROWS_PER_SALT
    )
    if hot_key_counts.isEmpty():
        return join(df, table, list(keys))
    key_hash = xxhash64(*keys).alias("_key_hash")
    num_salts = coalesce("_salts", lit(1))
    hot_keys = hot_key_counts.groupBy(key_hash).agg(
        ceil(F.max("count") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast(
        hot_keys.orderBy(desc("_salts"), "_key_hash").limit(MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    salted_df = add_salt(df, pmod(xxhash64(*salt_by), num_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
