"""Bloom filters that prefilter rows by key without a shuffle, so only candidate rows need exact matching."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

# Caps the broadcast size. Above roughly ten million keys false positives increase, but there are no false negatives.
MAX_WORDS = 2**20
BITS_PER_KEY = 3


class KeyScreen:
    """A Bloom filter over the ``key_hash`` of keys with the given schema, stored as a table of 64-bit words.

    Null is treated as a regular key value, and rows with the same key always get the same result.
    """

    def __init__(self, hashes: DataFrame, key: StructType):
        index, mask = _word_index_and_mask(col("key_hash"))
        self._words = broadcast(
            hashes.groupBy(index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        index, mask = _word_index_and_mask(
            xxhash64(*(col(field.name).try_cast(field.dataType) for field in key))
        )
        self._is_set = (col("_word") == index) & (col("_bits").bitwiseAND(mask) == mask)

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeyScreen":
        """Build a filter from the keys in ``df``."""
        return cls(df.select(key_hash(key)), df.select(*key).schema)

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Sequence[str]) -> "KeyScreen":
        """Build a filter from the duplicate keys in ``df``. Only key hashes are shuffled."""
        return cls(
            df.groupBy(key_hash(key)).count().filter("count > 1"),
            df.select(*key).schema,
        )

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``admitted``)."""
        return df.join(self._words, self._is_set, "left_anti")

    def flagged(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter."""
        joined_df = df.join(self._words, self._is_set, "left")
        return joined_df.withColumn(name, col("_word").isNotNull()).drop(
            "_word", "_bits"
        )


def key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*key).alias("key_hash")


def _word_index_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Derive a key's word index from the low bits of its hash and its bit mask from the high bits."""
    one = lit(1).cast("bigint")
    positions = (
        shiftright(hash_col, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in positions),
    )
    return pmod(hash_col, lit(MAX_WORDS)), mask
