"""SimHash fingerprinting and neighbour search within a Hamming radius. No Python runs on the executors.

Fingerprints follow Charikar (STOC 2002); the permuted tables follow Manku, Jain and Das Sarma (WWW 2007).
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from feedlake.llm.corpus import (
    DOCUMENT_KEY,
    WORD_SEPARATOR,
    select_key_and_text,
    lower_ascii,
    text_or_empty,
)
from feedlake.session import materialize

BITS = 64
# A word's weight is its term frequency times its length in bytes, each capped at these values.
SATURATING_FREQUENCY = 3
SATURATING_LENGTH = 12
TILE_SIZE = 2048


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` for every row, including duplicates. Texts with no words get 0."""
    return compute_fingerprints_by_key(select_key_and_text(docs), DOCUMENT_KEY).select(
        "doc_id", "fingerprint"
    )


def compute_fingerprints_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and the ``fingerprint`` of each row's ``text``. Rows with equal keys must have equal texts.

    Each word is ASCII-lowercased and casts a weighted vote for the bits set in its hash and against the rest;
    ties give 0. Long words tend to be rare, so the weight approximates TF-IDF without corpus statistics, which keeps
    fingerprints comparable across runs. Votes are aggregated map-side.
    """
    votes = df.select(
        *keys,
        posexplode_outer(_frequency_capped_words(text_or_empty())).alias(
            "_position", "_word"
        ),
    ).select(
        *keys,
        "_position",
        xxhash64("_word").alias("_hash"),
        least(octet_length("_word"), lit(SATURATING_LENGTH))
        .cast("long")
        .alias("_weight"),
    )
    # Each sum packs the counters for two bits, 32 positions apart. Texts are under 2 ** 31 bytes, so neither overflows.
    half = BITS // 2
    packed_sums = [
        expr(
            f"sum((shiftright(_hash, {bit}) & {1 << half | 1}) * _weight) as _for_{bit}"
        )
        for bit in range(half)
    ]
    vote_totals = votes.groupBy(*keys).agg(
        count_if(col("_position") == 0).alias("_copies"),
        F.sum("_weight").alias("_cast"),
        *packed_sums,
    )
    bit_weights = [f"(_for_{bit} & {(1 << half) - 1})" for bit in range(half)]
    bit_weights += [f"shiftright(_for_{bit}, {half})" for bit in range(half)]
    bits_sql = ", ".join(
        f"if(2 * {weight} > _cast, shiftleft(1L, {bit}), 0L)"
        for bit, weight in enumerate(bit_weights)
    )
    fingerprint = expr(
        f"aggregate(array({bits_sql}), 0L, (found, bit) -> found | bit)"
    ).alias("fingerprint")
    duplicate_index = explode(sequence(lit(1), "_copies")).alias("_copy")
    return (
        vote_totals.select(*keys, fingerprint, "_copies")
        .select(*keys, "fingerprint", duplicate_index)
        .drop("_copy")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """Return similarity as the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprints(
    df: DataFrame, radius: int = 3, key_blocks: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has others within ``radius``, with its sorted ``neighbours``.

    The bits are split into ``radius + key_blocks`` blocks, so neighbours match on at least ``key_blocks`` of them.
    Each such combination of blocks keys one table; masking out the other blocks is equivalent to permuting the key
    blocks to the front of a sorted table. Duplicates share one entry and can be joined back on their fingerprint.
    Skewed buckets are split into tiles of about ``tile_size`` fingerprints, which are searched in separate tasks.
    Neighbour lists are bounded by the Hamming ball size, 43,744 at radius 3. Null fingerprints are ignored.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"need radius >= 0, key_blocks >= 1, and at most {BITS} blocks"
        )
    masks = lit(_build_table_masks(radius + key_blocks, key_blocks)).cast("array<long>")
    fingerprint = col("fingerprint")
    bucket_keys = ["mask", "key"]
    distinct_fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    entries = distinct_fingerprints.withColumn("mask", explode(masks)).withColumn(
        "key", fingerprint.bitwiseAND(col("mask"))
    )
    candidate_buckets = entries.groupBy(*bucket_keys).count().filter("count > 1")
    candidate_buckets = materialize(
        candidate_buckets.select(
            *bucket_keys, ceil(col("count") / tile_size).alias("tiles")
        )
    )
    entries = materialize(entries.join(candidate_buckets, bucket_keys))

    tiles = entries.groupBy(
        *bucket_keys, pmod(xxhash64(fingerprint), "tiles").alias("tile")
    )
    tiles = tiles.agg(collect_list(fingerprint).alias("others"))
    probes = entries.withColumn(
        "tile", explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    )

    def is_first_match(candidate: Column) -> Column:
        """Check that the candidate is within the radius and this is the first table where the pair shares a bucket."""
        matching_masks = F.filter(
            masks, lambda mask: fingerprint.bitwiseXOR(candidate).bitwiseAND(mask) == 0
        )
        return hamming_distance(fingerprint, candidate).between(1, radius) & (
            get(matching_masks, 0) == col("mask")
        )

    matches = probes.join(tiles, [*bucket_keys, "tile"]).select(
        fingerprint, F.filter("others", is_first_match).alias("near")
    )
    neighbours = sort_array(flatten(collect_list("near"))).alias("neighbours")
    return matches.groupBy(fingerprint).agg(neighbours).filter(size("neighbours") > 0)


def _frequency_capped_words(text: Column) -> Column:
    """Split text into words, keeping each up to the frequency cap. Always returns at least one, possibly empty."""

    def cap_frequency(words: Column) -> Column:
        return F.filter(
            words,
            lambda word, i: ~word.eqNullSafe(get(words, i - SATURATING_FREQUENCY)),
        )

    # The outer array binds the sorted words to a lambda variable, which avoids re-sorting them for each word.
    return transform(
        array(sort_array(split(lower_ascii(text), WORD_SEPARATOR))), cap_frequency
    )[0]


def _build_table_masks(num_blocks: int, key_blocks: int) -> list[int]:
    boundaries = [BITS * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    unsigned_masks = [
        reduce(operator.or_, combination)
        for combination in combinations(block_masks, key_blocks)
    ]
    return [mask - (mask >> BITS - 1 << BITS) for mask in unsigned_masks]
