import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from feedlake.llm.corpus import read_documents
from feedlake.llm.simhash import compute_fingerprints, likeness, find_near_fingerprints
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import create_df, values


def simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for word, frequency in Counter(words_of(text)).items():
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        weight = min(frequency, 3) * min(len(word.encode()), 12)
        for bit in range(64):
            bit_weights[bit] += weight if word_hash >> bit & 1 else -weight
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference_simhash(spark, corpus, corpus_dir):
    expected = [
        (row["doc_id"], to_signed_int64(simhash(row["text"]))) for row in corpus
    ]
    assert to_multiset(
        compute_fingerprints(read_documents(spark, corpus_dir))
    ) == to_multiset(expected)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    base_words = generate_text(400, 1, 10**6).split()
    other_words = generate_text(400, 2, 10**6).split()
    fingerprints_df = compute_fingerprints(
        documents(
            spark,
            [
                (n, " ".join(other_words[:n] + base_words[n:]))
                for n in (0, 20, 200, 400)
            ],
        )
    )
    similarity_df = fingerprints_df.withColumn(
        "likeness",
        likeness(
            col("fingerprint"), lit(to_signed_int64(simhash(" ".join(base_words))))
        ),
    )
    identical, edited, half_replaced, unrelated = (
        value for _, value in values(similarity_df, "doc_id", "likeness")
    )
    assert identical == 1 > edited > half_replaced > unrelated > 0.3


def test_edge_case_rows_are_fingerprinted_without_python_udfs(spark, capsys):
    fingerprints_df = compute_fingerprints(documents(spark, make_edge_case_rows()))
    assert to_multiset(fingerprints_df) == to_multiset(
        [
            (doc_id, to_signed_int64(simhash(text)))
            for doc_id, text in make_edge_case_rows()
        ]
    )
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("radius, key_blocks, tile_size", [(3, 3, 2048), (5, 1, 4)])
def test_hamming_radius_search_matches_brute_force(
    spark, radius, key_blocks, tile_size
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    fingerprints = [
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))
        for c in centres * 50
    ]
    neighbours = {
        a: sorted(
            to_signed_int64(b)
            for b in set(fingerprints)
            if 1 <= (a ^ b).bit_count() <= radius
        )
        for a in fingerprints
    }
    fingerprints_df = create_df(
        spark,
        [(None,), *((to_signed_int64(fingerprint),) for fingerprint in fingerprints)],
        "fingerprint long",
    )
    expected = [
        (to_signed_int64(fingerprint), matches)
        for fingerprint, matches in neighbours.items()
        if matches
    ]
    assert to_multiset(
        find_near_fingerprints(fingerprints_df, radius, key_blocks, tile_size)
    ) == to_multiset(expected)


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_near_fingerprints(compute_fingerprints(documents(spark, []))).count() == 0
    )
