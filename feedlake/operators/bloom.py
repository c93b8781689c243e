"""A sharded Bloom filter stored as a table of small bitmaps, so that it can scale beyond one machine's memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# The size of a bitmap built by Spark's ``bitmap_construct_agg``.
SHARD_BITS = 32_768

# These settings give a false positive rate of about 6 in 10,000.
BITS_PER_VALUE = 16
NUM_HASHES = 8

BLOOM_FILTER_SCHEMA = {"shard_count": "bigint", "shard": "bigint", "bitmap": "binary"}


def build_bloom_filter(df: DataFrame, column: str, expected_count: int) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, at two bytes each. Only 64-bit fingerprints are shuffled."""
    shard_count = max(1, math.ceil(expected_count * BITS_PER_VALUE / SHARD_BITS))
    fingerprints = (
        df.filter(col(column).isNotNull())
        .select(xxhash64(column).alias("fingerprint"))
        .distinct()
    )
    # Repartition by shard first so that tasks do not each build their own copy of every bitmap.
    return (
        fingerprints.withColumn("shard", pmod("fingerprint", lit(shard_count)))
        .repartition("shard")
        .select(
            "shard", explode(array(*_bit_positions(col("fingerprint")))).alias("bit")
        )
        .groupBy("shard")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
        .withColumn("shard_count", lit(shard_count))
    )


def filter_definitely_absent(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose value is definitely not in the Bloom filter. Inserted values are never returned."""
    first_shard = bloom_filter.select("shard_count").first()
    if first_shard is None:
        return df
    fingerprint = xxhash64(column)
    sharded = df.withColumn("shard", pmod(fingerprint, lit(first_shard.shard_count)))
    bits = [_get_bit("bitmap", position) for position in _bit_positions(fingerprint)]
    return (
        sharded.join(bloom_filter, "shard", "left")
        .filter(~least(*bits).eqNullSafe(1))
        .select(*df.columns)
    )


def _bit_positions(fingerprint: Column) -> list[Column]:
    return [
        pmod(xxhash64(fingerprint, lit(hash_index)), lit(SHARD_BITS))
        for hash_index in range(NUM_HASHES)
    ]


def _get_bit(bitmap: str, position: Column) -> Column:
    byte = substring(bitmap, shiftright(position, 3).cast("int") + 1, lit(1))
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
