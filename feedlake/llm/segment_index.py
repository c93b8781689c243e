"""Inverted index of segment subsets and their one-deletion neighbours, with the probes required for each text.

See ``segments`` for the algorithm. The index is built in two passes. The first counts the subsets of all texts. A
text with more than ``H`` unique subsets can allocate all its units to those at zero cost, so it has no similar text
and is pruned. This eliminates most texts. The second pass fully indexes the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    unhex,
    when,
    xxhash64,
)

from feedlake.llm.batches import (
    rebatch_arrays,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from feedlake.llm.corpus import (
    broadcast_if_small,
    join_broadcast_or_salted,
    select_key_and_text,
    get_shuffle_partitions,
    materialize_compact,
)
from feedlake.llm.segments import Similarity, allocate_units
from feedlake.operators.joins import join_salted

# Approximate number of signatures a task sorts at once.
BUCKET_SIGNATURES = 1 << 20
GROUP_POSTINGS = 1 << 17
LANDMARK_SEGMENTS = 48
MULTIPLE_OWNERS = 0
REJECTED = -1


class SegmentIndex(NamedTuple):
    """Materialized index tables. A ``node`` is a distinct candidate text, and a ``list`` is a posting list."""

    # One row per input row: doc_id, digest, n_shingles.
    documents: DataFrame
    # One row per candidate text: node, digest, text.
    nodes: DataFrame
    # Entries of each probed posting list: list, node, size.
    entries: DataFrame
    # Posting lists each node must probe to find similar nodes of equal or smaller size: list, node, size.
    probes: DataFrame
    # Subsets in each node's first segments, used for pivot selection: list, node, is_probe, and the node's
    # typicality, a score that increases with the number of nodes sharing each of its subsets.
    landmarks: DataFrame


def build_index(docs_df: DataFrame, similarity: Similarity) -> SegmentIndex:
    texts_df = select_key_and_text(docs_df)
    digest = unhex(sha2("text", 256)).alias("digest")
    doc_stats_df = materialize_compact(
        _compute_shingle_stats(texts_df.select("*", digest), similarity)
    )
    candidates_df = materialize_compact(
        _find_candidate_texts(texts_df, doc_stats_df, similarity)
    )
    key_counts_df = doc_stats_df.groupBy("text_key").count()
    distinct_texts_df = (
        join_broadcast_or_salted(
            texts_df, candidates_df, "text_key", "doc_id", "left_semi", key_counts_df
        )
        .select("text")
        .distinct()
    )
    nodes_df = materialize_compact(
        distinct_texts_df.select(
            monotonically_increasing_id().alias("node"), digest, "text"
        )
    )

    signatures_df = _generate_signatures(nodes_df, similarity)
    in_own_band = ~col("is_guest")
    is_deletion = col("is_deletion")
    signature_counts_df = signatures_df.groupBy("signature").agg(
        count("*").alias("count"),
        count_if(in_own_band & ~is_deletion).alias("subsets"),
        count_if(in_own_band & is_deletion).alias("deletions"),
        ((count("*") > 1) & bool_or(in_own_band) & bool_or(~is_deletion)).alias(
            "can_match"
        ),
    )
    signature_counts_df = materialize_compact(
        signature_counts_df.filter("can_match").drop("can_match")
    )
    postings_df = materialize_compact(
        join_salted(
            signatures_df,
            signature_counts_df.drop("count"),
            ["signature"],
            ["node"],
            counts=signature_counts_df,
        )
    )
    # Subset posting lists are keyed by the signature, and deletion posting lists by its bitwise complement.
    list_key = (
        when(is_deletion, bitwise_not("signature"))
        .otherwise(col("signature"))
        .alias("list")
    )
    probes_df = materialize_compact(_select_cheapest_probes(postings_df, similarity))
    entries_df = postings_df.filter(in_own_band).select(list_key, "node", "size")
    entries_df = materialize_compact(
        join_salted(
            entries_df,
            probes_df.select("list").distinct(),
            ["list"],
            ["node"],
            "left_semi",
        )
    )
    typicality_df = (
        postings_df.filter(in_own_band & ~is_deletion)
        .groupBy("node")
        .agg(expr("sum(1 - 1 / subsets) typicality"))
    )
    landmarks_df = postings_df.filter(
        ~is_deletion & (col("segment") < LANDMARK_SEGMENTS)
    )
    landmarks_df = landmarks_df.select(
        list_key, "node", col("is_guest").alias("is_probe")
    )
    landmarks_df = landmarks_df.join(
        broadcast_if_small(materialize_compact(typicality_df)), "node", "left"
    )
    return SegmentIndex(doc_stats_df, nodes_df, entries_df, probes_df, landmarks_df)


def _compute_shingle_stats(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``differences``, the difference bound ``H`` for each view."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sizes = np.diff(similarity.hashed_shingles(batch["text"])[1])
            views = similarity.views(sizes)
            bounds = similarity.difference_to_any(views.sizes, views.is_guest)[
                np.argsort(views.rows, kind="stable")
            ]
            bounds = to_list_array(
                bounds,
                lengths_to_offsets(np.bincount(views.rows, minlength=len(batch))),
            )
            stats_batch = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield stats_batch.append_column("differences", bounds)

    schema = "doc_id long, text_key long, digest binary, n_shingles long, differences array<long>"
    return texts_df.mapInArrow(compute_stats, schema)


def _find_candidate_texts(
    texts_df: DataFrame, doc_stats_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``text_key`` of every text with too few unique subsets to rule out a near-duplicate.

    A subset's owner is its text key, with the lowest bit flipped for a guest view, so exact duplicates share an
    owner. Hash collisions between signatures or owners can only add candidates, never drop them.
    """
    total_shingles = doc_stats_df.agg(F.sum("n_shingles")).first()[0] or 0
    unique_counts_df = _count_unique_subsets(
        texts_df,
        similarity,
        max(get_shuffle_partitions(texts_df), total_shingles // BUCKET_SIGNATURES),
    )
    views_df = doc_stats_df.select(
        "*", posexplode("differences").alias("view", "difference")
    )
    owners_df = views_df.groupBy(
        col("text_key").bitwiseXOR(col("view")).alias("owner")
    ).agg(
        F.min("difference").alias("difference"),
        array(F.min("text_key"), F.max("text_key")).alias("text_keys"),
        (F.min(xxhash64("digest")) != F.max(xxhash64("digest"))).alias("collides"),
    )
    candidates_df = (
        owners_df.join(unique_counts_df, "owner", "left")
        .fillna(0, "own")
        .filter("collides or own <= difference")
    )
    return candidates_df.select(explode(array_distinct("text_keys")).alias("text_key"))


def _count_unique_subsets(
    texts_df: DataFrame, similarity: Similarity, num_buckets: int
) -> DataFrame:
    """Return ``own``, a lower bound on the number of subsets unique to each ``owner``.

    This is the owner's map-side unique count minus the signatures found to be shared after the shuffle. Signatures
    are shuffled to buckets in arrays, truncated to the bits that distinguish them within a bucket. A signature with
    several owners in one task is sent once, as ``MULTIPLE_OWNERS``, so common passages do not skew the buckets.
    """

    def extract_subset_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, offsets = similarity.hashed_shingles(batch["text"])
        views = similarity.views(np.diff(offsets))
        subsets = similarity.subsets(hashes, offsets, views)
        owners = batch["text_key"].to_numpy()[views.rows] ^ views.is_guest
        is_nonempty = subsets.sizes > 0
        return (
            owners,
            np.bincount(subsets.views[is_nonempty]),
            subsets.signatures[is_nonempty],
        )

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for owners, counts, signatures in rebatch_arrays(
            map(extract_subset_signatures, slice_text_batches(batches)),
            BUCKET_SIGNATURES,
        ):
            order = np.argsort(signatures)
            signatures = signatures[order]
            view_indices = offsets_to_row_indices(lengths_to_offsets(counts))[order]
            is_first, is_shared = _flag_shared_signatures(
                signatures, owners[view_indices]
            )
            signature_owners = np.where(
                is_shared, MULTIPLE_OWNERS, owners[view_indices]
            )[is_first]
            signatures = signatures[is_first]
            yield _build_bucket_batch(
                (signatures >> 32) * num_buckets >> 32,
                signature_owners,
                signatures,
                is_tally=False,
            )
            order = np.argsort(owners % num_buckets)
            local_counts = np.bincount(view_indices[~is_shared], minlength=len(owners))
            yield _build_bucket_batch(
                owners[order] % num_buckets,
                owners[order],
                local_counts[order],
                is_tally=True,
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        (owners, local_counts), (signature_owners, signatures) = (
            [
                pc.list_flatten(column).to_numpy()
                for column in bucket.filter(predicate).select(["owners", "numbers"])
            ]
            for predicate in (pc.field("is_tally"), ~pc.field("is_tally"))
        )
        order = np.argsort(signatures)
        signatures = signatures[order]
        signature_owners = signature_owners[order]
        is_rejected = _flag_shared_signatures(signatures, signature_owners)[1] & (
            signature_owners != MULTIPLE_OWNERS
        )
        signatures = signatures[is_rejected]
        signature_owners = signature_owners[is_rejected]
        # Deduplicate (owner, signature) pairs, since copies of a text in different tasks emit the same ones.
        rejected_owners = signature_owners[
            np.unique(
                mix64(signature_owners.view(np.uint64)).view(np.int64) ^ signatures,
                True,
            )[1]
        ]
        values = np.concatenate([local_counts, np.full(len(rejected_owners), REJECTED)])
        return pa.table(
            {"owner": np.concatenate([owners, rejected_owners]), "claimed": values}
        )

    schema = "bucket long, owners array<long>, numbers array<int>, is_tally boolean"
    bucketed_df = texts_df.select("text_key", "text").mapInArrow(
        bucket_signatures, schema
    )
    reduced_df = bucketed_df.groupBy("bucket").applyInArrow(
        reduce_bucket, "owner long, claimed long"
    )
    return reduced_df.groupBy("owner").agg(
        (F.max("claimed") - count_if(col("claimed") == REJECTED)).alias("own")
    )


def _flag_shared_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted signatures: first occurrences, and signatures with multiple owners."""
    is_first = np.ones(len(signatures), bool)
    is_first[1:] = signatures[1:] != signatures[:-1]
    group_ids = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(signatures), bool)
    is_shared[group_ids[~is_first & (owners != np.roll(owners, 1))]] = True
    return is_first, is_shared[group_ids]


def _build_bucket_batch(
    bucket_ids: np.ndarray, owners: np.ndarray, values: np.ndarray, is_tally: bool
) -> pa.RecordBatch:
    """Build one row per bucket from sorted ``bucket_ids``. Values are signatures, or their counts if ``is_tally``."""
    unique_buckets, starts = np.unique(bucket_ids.astype(np.int64), return_index=True)
    offsets = np.append(starts, len(owners))
    arrays = {
        "owners": to_list_array(owners, offsets),
        "numbers": to_list_array(values.astype(np.int32), offsets),
    }
    return pa.record_batch(
        {
            "bucket": unique_buckets,
            **arrays,
            "is_tally": np.full(len(unique_buckets), is_tally),
        }
    )


def _generate_signatures(nodes_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a signature row for each subset of each view and for each of its one-deletion neighbours."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 1 << 19):
            hashes, offsets = similarity.hashed_shingles(batch["text"])
            views = similarity.views(np.diff(offsets))
            subsets = similarity.subsets(hashes, offsets, views)
            subset_indices = np.arange(len(subsets.sizes))
            deletion_sources = offsets_to_row_indices(lengths_to_offsets(subsets.sizes))
            signatures = np.concatenate(
                [
                    subsets.signatures,
                    subsets.signatures[deletion_sources] - subsets.shingles,
                ]
            )
            source_subsets = np.concatenate([subset_indices, deletion_sources])
            view_indices = subsets.views[source_subsets]
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "node": batch["node"].to_numpy()[views.rows][view_indices],
                    "size": views.sizes[view_indices],
                    "segment": subsets.segments[source_subsets],
                    "is_guest": views.is_guest[view_indices],
                    "is_deletion": np.arange(len(source_subsets))
                    >= len(subset_indices),
                }
            )

    schema = "signature long, node long, size long, segment long, is_guest boolean, is_deletion boolean"
    # Repartition first, because texts expand into far more signatures than the input file size suggests.
    return (
        nodes_df.select("node", "text")
        .repartition(get_shuffle_partitions(nodes_df), "node")
        .mapInArrow(compute_signatures, schema)
    )


def _select_cheapest_probes(
    postings_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Allocate each view's units to the shortest posting lists, skipping probes of lists with no other node."""

    def select_probes(group: pa.Table) -> pa.Table:
        view_keys = 2 * group["node"].to_numpy() + group["is_guest"].to_numpy()
        order = np.argsort(view_keys)
        (
            node,
            size,
            segment,
            is_guest,
            is_deletion,
            signature,
            subset_counts,
            deletion_counts,
        ) = (
            group[name].to_numpy()[order]
            for name in (
                "node",
                "size",
                "segment",
                "is_guest",
                "is_deletion",
                "signature",
                "subsets",
                "deletions",
            )
        )
        other_node_counts = subset_counts - (~is_guest & ~is_deletion)
        first_unit_costs = np.where(is_deletion, 0, other_node_counts)
        second_unit_costs = np.where(is_deletion, other_node_counts, deletion_counts)
        starts = np.unique(view_keys[order], return_index=True)[1]
        segment_counts = similarity.segment_count(size[starts], is_guest[starts])
        required_units = (
            similarity.difference_to_smaller(size[starts], is_guest[starts]) + 1
        )
        units = np.empty(len(order), np.int64)
        for view_slice, num_segments, num_units in zip(
            map(slice, starts, [*starts[1:], None]), segment_counts, required_units
        ):
            segment_costs = (
                np.bincount(segment[view_slice], costs[view_slice], num_segments)
                for costs in (first_unit_costs, second_unit_costs)
            )
            units[view_slice] = allocate_units(*segment_costs, num_units)[
                segment[view_slice]
            ]
        subset_probes = np.flatnonzero((units > is_deletion) & (other_node_counts > 0))
        deletion_probes = np.flatnonzero(
            (units == 2) & ~is_deletion & (deletion_counts > 0)
        )
        probe_indices = np.concatenate([subset_probes, deletion_probes])
        list_keys = np.concatenate(
            [signature[subset_probes], ~signature[deletion_probes]]
        )
        return pa.table(
            {
                "list": list_keys,
                "node": node[probe_indices],
                "size": size[probe_indices],
            }
        )

    num_groups = max(
        get_shuffle_partitions(postings_df), postings_df.count() // GROUP_POSTINGS
    )
    grouped = postings_df.withColumn(
        "group", pmod(xxhash64("node"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(select_probes, "list long, node long, size long")
