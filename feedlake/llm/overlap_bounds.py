"""Prune candidate pairs from large posting lists using upper bounds on shingle overlap.

A large near-duplicate group comes with outliers: copies edited too heavily to belong to it. Their cheapest probes
still hit the group's posting lists, so each would be compared with every member. However, an outlier shares only
*frequent* shingles with a typical member, and too few to meet the threshold. A node that probes a large list
therefore keeps only the candidates that could match on frequent shingles alone. Any other similar node must share
a rare shingle with it and is found through that shingle, so there are no false negatives.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    when,
)

from feedlake.llm.batches import offsets_to_row_indices, slice_text_batches
from feedlake.llm.corpus import (
    broadcast_if_small,
    join_broadcast_or_salted,
    materialize_compact,
)
from feedlake.llm.segments import Similarity

# A posting list is large if it has more entries than this; a shingle is frequent if it occurs in more nodes.
LARGE_GROUP_THRESHOLD = 64


def prune_by_overlap_bound(
    sides: DataFrame, nodes: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and entries that can still match, and the rare-shingle pairs (``node``, ``other``) to verify.

    In ``sides``, ``is_crowded`` flags the probes and entries of large posting lists. Retained rows gain ``reach``,
    the size of the largest set in another component that they must be compared with.
    """
    probes_large_list = bool_or(col("is_crowded") & col("is_probe")).alias("in_a_crowd")
    node_stats = materialize_compact(
        sides.groupBy("node", "component", "size").agg(probes_large_list)
    )
    shingles = _explode_shingles(
        nodes.select("node", "text").join(broadcast_if_small(node_stats), "node"),
        similarity,
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_spread"),
        count("*").alias("count"),
    )
    # Only shingles that occur in multiple components can contribute to cross-component overlap.
    shingle_stats = materialize_compact(
        shingle_stats.filter("is_spread").select("shingle", "count")
    )
    shingles = join_broadcast_or_salted(
        shingles, shingle_stats, "shingle", "node", counts=shingle_stats
    )
    shingles = materialize_compact(
        shingles.select(
            "node",
            "shingle",
            (col("count") > LARGE_GROUP_THRESHOLD).alias("is_frequent"),
        )
    )
    counts = shingles.groupBy("node").agg(
        count("*").alias("spread"), count_if("is_frequent").alias("frequent")
    )
    node_stats = broadcast_if_small(
        materialize_compact(counts.join(broadcast_if_small(node_stats), "node"))
    )

    max_overlap = when(col("in_a_crowd"), col("frequent")).otherwise(col("spread"))
    with_bounds = sides.join(
        node_stats.select(
            "node", _max_similar_set_size(max_overlap, similarity).alias("reach")
        ),
        "node",
    )
    scaled_min_size = col("size") * when(col("is_probe"), similarity.percent).otherwise(
        100
    )
    rare_shingles = (
        shingles.filter("not is_frequent").drop("is_frequent").join(node_stats, "node")
    )
    return with_bounds.filter(
        100 * col("reach") >= scaled_min_size
    ), _pairs_with_rare_shingles(rare_shingles, similarity)


def _pairs_with_rare_shingles(shingles: DataFrame, similarity: Similarity) -> DataFrame:
    other_side = shingles.toDF(
        *(f"other_{name}" for name in shingles.columns)
    ).withColumnRenamed("other_node", "other")
    is_candidate = expr(
        "component != other_component and (node < other or not other_in_a_crowd)"
    )
    is_candidate &= _max_similar_set_size(
        least("spread", "other_spread"), similarity
    ) >= col("other_size")
    matches = shingles.filter("in_a_crowd").join(
        other_side, (col("shingle") == col("other_shingle")) & is_candidate
    )
    max_overlap = (count("*") + F.min(least("frequent", "other_frequent"))).alias(
        "overlap"
    )
    pairs = matches.groupBy("node", "other", "size", "other_size").agg(max_overlap)
    return pairs.filter(
        _max_similar_set_size(col("overlap"), similarity) >= col("other_size")
    ).select("node", "other")


def _max_similar_set_size(overlap: Column, similarity: Similarity) -> Column:
    """Return the largest set size that can match a set of this row's ``size`` given ``overlap`` shared shingles."""
    return call_function(
        "div", overlap * (100 + similarity.percent), lit(similarity.percent)
    ) - col("size")


def _explode_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, offsets = similarity.hashed_shingles(batch["text"])
            node_rows = batch.select(["node", "component"]).take(
                offsets_to_row_indices(offsets)
            )
            yield node_rows.append_column("shingle", pa.array(hashes.view("int64")))

    return texts.mapInArrow(explode, "node long, component long, shingle long")
