"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Texts are split on ASCII whitespace and ASCII-lowercased. Each text is represented by its set of distinct shingles,
or by a single shingle of all its words if it is too short. Null texts and texts without words have an empty set and
never match. Candidate pairs come from ``segment_index`` and are verified against the actual words.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from feedlake.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_broadcast_or_salted,
    materialize_compact,
    text_or_empty,
)
from feedlake.llm.overlap_bounds import LARGE_GROUP_THRESHOLD, prune_by_overlap_bound
from feedlake.llm.segment_index import SegmentIndex, build_index
from feedlake.llm.segments import Similarity
from feedlake.operators.components import connected_components
from feedlake.operators.joins import join_null_safe, join_salted

log = logging.getLogger(__name__)

# Another pivot round is worthwhile while the remaining candidates exceed this multiple of the total probe count.
CANDIDATES_PER_PROBE = 8


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a membership table that maps them back to documents.

    Exact duplicates form a class identified by their smallest id. Pairs have ``class_a``, ``class_b``, ``shared``
    (intersection size) and ``united`` (union size). The membership table has ``doc_id`` and ``class_id`` for every
    row. The pair count is quadratic in the size of a near-duplicate group; ``find_near_duplicate_groups`` avoids this.
    """
    index = build_index(docs, similarity)
    classes = materialize_compact(
        index.documents.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    candidates = join_salted(
        index.probes, _rename_to_other_side(index.entries), ["list"], ["node"]
    )
    candidates = candidates.filter(_passes_size_filter(similarity))
    verified_pairs = _verify(
        candidates.select("node", "other").distinct(), index.nodes, similarity
    )
    class_ids = index.nodes.join(classes, "digest").select("node", "class_id")
    pairs = verified_pairs.join(class_ids.toDF("node", "first"), "node").join(
        class_ids.toDF("other", "second"), "other"
    )
    pair_cols = least("first", "second").alias("class_a"), greatest(
        "first", "second"
    ).alias("class_b")
    membership = join_salted(index.documents, classes, ["digest"], ["doc_id"])
    return pairs.select(*pair_cols, "shared", "united"), membership.select(
        "doc_id", "class_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for every row.

    Grouping is by text, not id: rows with the same id but unrelated texts are in different groups. A null id is
    used as the ``component_id`` only if the group has no other id.
    """
    grouped = _group_documents(docs, similarity)
    return grouped.select(
        "doc_id", "n_shingles", coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group in ``find_near_duplicate_groups``.

    Ties are broken by a hash of the text, then a hash of the whole row. Rows without words are always kept.
    """
    grouped = _group_documents(docs, similarity).filter("group_size > 1")
    is_first = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.text_key") == col("text_key")
    )
    keep_flags = broadcast_if_small(
        materialize_compact(
            grouped.select(*DOCUMENT_KEY, is_first.alias("is_first")).distinct()
        )
    )
    keys = col("doc_id").cast("long").alias("doc_id"), xxhash64(text_or_empty()).alias(
        "text_key"
    )
    flagged = join_null_safe(
        docs.select(struct("*").alias("row"), *keys), keep_flags, DOCUMENT_KEY, "left"
    )
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    representatives = (
        flagged.filter("is_first").groupBy(*DOCUMENT_KEY).agg(min_hash_row)
    )
    return (
        flagged.filter("is_first is null")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _group_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key and ``n_shingles``, plus ``group_size`` and the group's ``first`` key for duplicates."""
    index = build_index(docs, similarity)
    components = index.nodes.select("node", "digest").join(
        _find_components(index, similarity), "node"
    )
    # Unmatched texts are grouped by digest. Component ids are 8 bytes and digests are 32, so they cannot collide.
    group_key = coalesce(unhex(F.hex("component")), "digest").alias("group")
    members = join_salted(
        index.documents, materialize_compact(components), ["digest"], ["doc_id"], "left"
    )
    members = materialize_compact(
        members.select(*DOCUMENT_KEY, "n_shingles", group_key)
    )
    first_key = F.min(
        struct(col("doc_id").isNull().alias("anonymous"), *DOCUMENT_KEY)
    ).alias("first")
    groups = (
        members.filter("n_shingles > 0")
        .groupBy("group")
        .agg(first_key, F.count("*").alias("group_size"))
    )
    groups = materialize_compact(groups.filter("group_size > 1"))
    return join_salted(
        members,
        groups,
        ["group"],
        ["doc_id"],
        "left",
        groups.withColumnRenamed("group_size", "count"),
    )


def _find_components(index: SegmentIndex, similarity: Similarity) -> DataFrame:
    """Assign each ``node`` its connected ``component`` without comparing all pairs within a near-duplicate group.

    Each node is first compared with one pivot from its posting lists, which connects a group with one edge per
    member. After that, only cross-component candidates can change the result. All of those are verified unless
    ``overlap_bounds`` prunes them.
    """
    components = index.nodes.select("node", col("node").alias("component"))
    sides = index.probes.withColumn("is_probe", lit(True)).union(
        index.entries.withColumn("is_probe", lit(False))
    )
    # Start with the most typical texts as pivots: if a group has an original, every member is closest to it.
    pivot_input = index.landmarks.withColumn("component", col("node"))
    candidate_budget = CANDIDATES_PER_PROBE * index.probes.count()
    previous_count = float("inf")
    candidates = []
    for seed in count():
        components = _merge_components(
            components,
            _verify(_pivot_pairs(pivot_input, seed), index.nodes, similarity),
        )
        sides = sides.select("list", "node", "size", "is_probe").join(
            broadcast_if_small(components), "node"
        )
        sides, candidate_count = _find_cross_component_lists(sides)
        if candidate_count:
            sides, pairs = prune_by_overlap_bound(sides, index.nodes, similarity)
            sides, candidate_count = _find_cross_component_lists(sides)
            candidates.append(pairs)
        log.info(
            "after %d rounds of pivots, probes meet %d entries of other components",
            seed + 1,
            candidate_count,
        )
        if candidate_count <= candidate_budget or 2 * candidate_count > previous_count:
            break
        pivot_input = sides.withColumn("typicality", lit(0))
        previous_count = candidate_count
    if candidate_count:
        candidates.append(_find_remaining_candidates(sides, similarity))
    if not candidates:
        return components
    pairs = reduce(DataFrame.union, candidates).distinct()
    labels = broadcast_if_small(components)
    pairs = (
        pairs.join(labels, "node")
        .join(_rename_to_other_side(labels), "other")
        .filter("component != other_component")
    )
    return _merge_components(components, _verify(pairs, index.nodes, similarity))


def _pivot_pairs(sides: DataFrame, seed: int) -> DataFrame:
    """Pair each node with the most common cross-component pivot of its posting lists.

    A list's pivot is its most typical entry, with ties broken by a seeded hash.
    """
    priority = col("typicality") + xxhash64("node", lit(seed)) / 2.0**90
    pivots = (
        sides.filter("not is_probe")
        .groupBy("list")
        .agg(*(max_by(name, priority) for name in ("node", "component")))
    )
    joined = join_broadcast_or_salted(
        sides,
        materialize_compact(pivots.toDF("list", "other", "other_component")),
        "list",
        "node",
    )
    votes = (
        joined.filter("component != other_component")
        .groupBy("node", "component", "other", "other_component")
        .count()
    )
    best = votes.groupBy("node", "component").agg(
        F.max(struct("count", "other", "other_component")).alias("best")
    )
    return best.select("node", "component", "best.other", "best.other_component")


def _find_cross_component_lists(sides: DataFrame) -> tuple[DataFrame, int]:
    """Return the probes and entries of posting lists with cross-component candidates, and the candidate count."""
    counts = sides.groupBy("list", "component").agg(
        count_if("is_probe").cast("decimal(19)").alias("probes"),
        count_if(~col("is_probe")).alias("entries"),
    )
    candidate_count = F.sum("probes") * F.sum("entries") - F.sum(
        col("probes") * col("entries")
    )
    lists = counts.groupBy("list").agg(
        candidate_count.alias("meetings"),
        (F.sum("entries") > LARGE_GROUP_THRESHOLD).alias("is_crowded"),
    )
    lists = materialize_compact(lists.filter("meetings > 0"))
    sides = materialize_compact(
        join_broadcast_or_salted(
            sides.drop("is_crowded"), lists.drop("meetings"), "list", "node"
        )
    )
    return sides, int(lists.agg(F.sum("meetings")).first()[0] or 0)


def _find_remaining_candidates(sides: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all cross-component candidate pairs.

    Probes are joined to each list's components before its entries, so same-component pairs are never generated.
    """
    entries = _rename_to_other_side(sides.filter("not is_probe").drop("is_probe"))
    bound_cols = F.min("other_size").alias("least_size"), F.max("other_reach").alias(
        "greatest_reach"
    )
    bounds = materialize_compact(
        entries.groupBy("list", "other_component").agg(*bound_cols)
    )
    probes = join_salted(sides.filter("is_probe"), bounds, ["list"], ["node"]).filter(
        "component != other_component"
    )
    probes = probes.filter(
        "least_size <= least(size, reach) and size <= greatest_reach"
    )
    pairs = probes.join(entries, ["list", "other_component"]).filter(
        "other_size <= reach and size <= other_reach"
    )
    return pairs.filter(_passes_size_filter(similarity)).select("node", "other")


def _merge_components(components: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    edges = materialize_compact(
        verified_pairs.select(
            col("component").alias("a"), col("other_component").alias("b")
        )
    )
    component_mapping = connected_components(edges).toDF("component", "merged")
    merged = join_salted(components, component_mapping, ["component"], ["node"], "left")
    return materialize_compact(
        merged.select("node", coalesce("merged", "component").alias("component"))
    )


def _rename_to_other_side(entries: DataFrame) -> DataFrame:
    column_mapping = {name: f"other_{name}" for name in ("size", "component", "reach")}
    return entries.withColumnsRenamed({"node": "other"} | column_mapping)


def _passes_size_filter(similarity: Similarity) -> Column:
    """Check that the entry precedes the probe by size, then node id, and is large enough to meet the threshold."""
    is_smaller = expr("other_size < size or other_size = size and other < node")
    return is_smaller & (100 * col("other_size") >= similarity.percent * col("size"))


def _verify(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold, adding intersection (``shared``) and union (``united``) sizes."""
    columns = pairs.columns

    def compute_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_node, other_shingles = None, set()
        for batch in batches:
            intersection_sizes, union_sizes = [], []
            for text, other, other_text in zip(
                batch["text"], batch["other"].to_pylist(), batch["other_text"]
            ):
                if other != cached_node:
                    cached_node = other
                    other_shingles = similarity.shingles(other_text.as_py())
                shingles = similarity.shingles(text.as_py())
                intersection_sizes.append(len(shingles & other_shingles))
                union_sizes.append(
                    len(shingles) + len(other_shingles) - intersection_sizes[-1]
                )
            sizes = {
                "shared": pa.array(intersection_sizes, pa.int64()),
                "united": pa.array(union_sizes, pa.int64()),
            }
            yield pa.record_batch({name: batch[name] for name in columns} | sizes)

    pairs = materialize_compact(pairs)
    texts = nodes.select("node", col("text").cast("binary"))
    # Salt the join to handle skew: an entire near-duplicate group may share one pivot.
    other_texts = texts.toDF("other", "other_text")
    key_counts = pairs.groupBy("other").count()
    with_texts = join_salted(
        pairs.join(texts, "node"), other_texts, ["other"], ["node"], counts=key_counts
    )
    schema = ", ".join(f"{name} long" for name in [*columns, "shared", "united"])
    return with_texts.mapInArrow(compute_overlap, schema).filter(
        100 * col("shared") >= similarity.percent * col("united")
    )
