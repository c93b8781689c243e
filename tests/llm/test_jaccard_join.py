import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import jaccard_join
from feedlake.llm.batches import lengths_to_offsets, offsets_to_row_indices
from feedlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from feedlake.llm.queries import jaccard_groups
from feedlake.llm.segments import Similarity, allocate_units
from feedlake.llm.statements import JACCARD_GROUPS_SQL
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    words_of,
)
from tests.support import assert_same_rows, values


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def links(texts: list[str | None], similarity: Similarity) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    pairs = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= similarity.percent * pair[3]]


def groups(rows: list[tuple]) -> list[tuple]:
    components = [{i} for i in range(len(rows))]
    for a, b, *_ in links([text for _, text in rows], Similarity()):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for i in components[b]:
                components[i] = components[a]
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles(text)), min_id)
        for (doc_id, text), min_id in zip(rows, min_ids)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts of varied lengths, truncated, extended and edited to span the similarity threshold."""
    rng, texts = random.Random(seed), set()
    for cluster_id, size in enumerate(
        [*range(1, 24), 36, 40, 68, 75, 90, 132, 150, 260, 300]
    ):
        base_words = generate_text(2 * size, seed + cluster_id).split()
        for _ in range(12):
            variant = base_words[
                rng.randint(0, size // 8) : max(1, round(size * rng.uniform(0.75, 1.3)))
            ]
            for _ in range(rng.randint(0, size // 25)):
                variant[rng.randrange(len(variant))] = f"new{rng.randrange(3)}"
            texts.add(" ".join(variant))
    return sorted(texts)


def test_hashed_shingle_counts_match_reference():
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "a a a a a a a",
        "a b c d e",
        "A b\tc",
    ]
    shingle_counts = np.diff(Similarity().hashed_shingles(pa.array(texts))[1])
    assert shingle_counts.tolist() == [len(shingles(text)) for text in texts]


def test_allocate_units_prefers_cheapest_lists_and_assigns_first_unit_before_second():
    first_costs = np.array([9, 0, 1, 5])
    second_costs = np.array([0, 2, 7, 0])
    assert [
        allocate_units(first_costs, second_costs, n).tolist() for n in (2, 3, 5)
    ] == [[0, 1, 1, 0], [0, 2, 1, 0], [0, 2, 1, 2]]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_no_allocation_produces_false_negatives(percent):
    similarity = Similarity(2, percent)
    texts = generate_near_duplicates(percent)[::2] + ["a b", "A B"]
    hashes, offsets = similarity.hashed_shingles(pa.array(texts))
    views = similarity.views(np.diff(offsets))
    sizes = np.diff(offsets)
    subsets = similarity.subsets(hashes, offsets, views)
    subset_indices = offsets_to_row_indices(lengths_to_offsets(subsets.sizes))
    deletion_signatures = subsets.signatures[subset_indices] - subsets.shingles
    bounds = similarity.difference_to_smaller(views.sizes, views.is_guest)

    def is_match_guaranteed(probe: int, entry: int) -> bool:
        """Return whether every allocation of the probe's units to segments has a lookup that hits the index entry."""
        probe_subsets = np.flatnonzero(subsets.views == probe)
        entry_signatures = subsets.signatures[subsets.views == entry]
        is_exact_match = np.isin(subsets.signatures[probe_subsets], entry_signatures)
        is_deletion_match = np.isin(
            subsets.signatures[probe_subsets],
            deletion_signatures[subsets.views[subset_indices] == entry],
        )
        is_deletion_match |= np.isin(
            probe_subsets,
            subset_indices[np.isin(deletion_signatures, entry_signatures)],
        )
        return (
            np.where(is_exact_match, 0, np.where(is_deletion_match, 1, 2)).sum()
            <= bounds[probe]
        )

    for *pair, _, _ in links(texts, similarity):
        smaller_views, larger_views = (
            np.flatnonzero(views.rows == row)
            for row in sorted(pair, key=sizes.__getitem__)
        )
        assert any(
            is_match_guaranteed(probe, smaller_views[0]) for probe in larger_views
        )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(1, 50)], ids=str)
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(1)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, [*enumerate(texts), (9999, texts[7])]), similarity
    )
    assert to_multiset(pairs_df) == to_multiset(links(texts, similarity))
    assert values(membership_df.filter("doc_id != class_id"), "doc_id", "class_id") == [
        (9999, 7)
    ]


def test_jaccard_groups_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        jaccard_groups(spark, corpus_dir),
        run_duckdb_query(JACCARD_GROUPS_SQL, corpus_dir),
    )


def test_groups_match_brute_force_for_chains_clusters_and_edge_cases(spark, salted):
    words = generate_text(400, 99).split()
    chained_texts = [" ".join(words[start : start + 60]) for start in range(0, 200, 7)]
    rows = [
        *enumerate(generate_near_duplicates(2) + chained_texts),
        *make_edge_case_rows(),
        (None, "LEAST"),
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(groups(rows))


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    candidate_dfs = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda df, *args: candidate_dfs.append(df) or original_verify(df, *args),
    )
    words = generate_text(150, 4).split()
    rows = [
        (i, " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]]))
        for i in range(1500)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            rows[0],
            (-1, None),
            (-2, None),
            (None, "x"),
            (None, "x"),
            (7, "alone"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[0], (-1, None), (-2, None), (None, "x"), (7, "alone")]
    )
    assert sum(df.count() for df in candidate_dfs) < 3 * len(rows)


def test_exact_search_groups_heavily_edited_variants_of_dense_cluster(
    spark, monkeypatch
):
    # Return no pivot pairs so that the exact search has to find every edge.
    original_pivot_pairs = jaccard_join._pivot_pairs
    monkeypatch.setattr(
        jaccard_join, "_pivot_pairs", lambda *args: original_pivot_pairs(*args).limit(0)
    )
    rng = random.Random(6)
    variants = [generate_text(100, 6).split()]
    for _ in range(500):
        words = list(rng.choice([variants[0], variants[0], rng.choice(variants)]))
        for _ in range(rng.randint(2, 6)):
            words[rng.randrange(100)] = rng.choice(["the", "of", f"own{len(variants)}"])
        variants.append(words)
    rows = list(enumerate(map(" ".join, variants)))
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(groups(rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
