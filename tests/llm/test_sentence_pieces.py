from hashlib import sha256

import pytest

from feedlake.llm.queries import document_token_counts, sentence_piece_round_trip
from feedlake.llm.sentence_pieces import decode_pieces, encode_pieces
from feedlake.llm.token_counts import count_tokens
from feedlake.llm.vocabulary import broadcast_common_words
from tests.llm.samples import to_multiset, documents, make_edge_case_rows
from tests.support import create_df


def test_round_trip_matches_sentencepiece(spark, corpus, corpus_dir, pieces):
    expected = []
    for row in corpus:
        ids = pieces.encode(row["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), pieces.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_multiset(sentence_piece_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_token_counts_match_sentencepiece(spark, corpus, corpus_dir, pieces):
    counts = [
        (row["doc_id"], row["text"] or "", len(pieces.encode(row["text"] or "")))
        for row in corpus
    ]
    expected = [
        (doc_id, len(text.encode()), num_tokens, num_tokens > 4096)
        for doc_id, text, num_tokens in counts
    ]
    assert to_multiset(document_token_counts(spark, corpus_dir)) == to_multiset(
        expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("max_common_words", [0, 1000])
def test_edge_case_token_ids_and_counts_are_independent_of_broadcast_vocabulary(
    spark, salted, piece_model_path, pieces, max_common_words
):
    docs_df = documents(spark, make_edge_case_rows())
    expected = [
        (doc_id, pieces.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        encode_pieces(docs_df, piece_model_path, max_common_words)
    ) == to_multiset(expected)
    token_counts_df = count_tokens(docs_df, piece_model_path, max_common_words).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(token_counts_df) == to_multiset(
        [(doc_id, len(ids)) for doc_id, ids in expected]
    )


def test_decoding_control_tokens_and_invalid_utf8_matches_sentencepiece(
    spark, piece_model_path, pieces
):
    id_lists = [None, [], [1, 264, 2], [0], [pieces.piece_to_id("<0xE2>"), 264]]
    decoded_df = decode_pieces(
        create_df(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        piece_model_path,
    )
    assert to_multiset(decoded_df) == to_multiset(
        [(ids, None if ids is None else pieces.decode(ids)) for ids in id_lists]
    )


def test_broadcast_respects_max_words_when_counts_tie(spark):
    rows = [
        (b"top", 900),
        (b"x" * 99, 800),
        (b"next", 500),
        *((bytes([i]), 7) for i in range(50)),
    ]
    common_words = broadcast_common_words(
        create_df(spark, rows, "word binary, count long"), max_words=10
    )
    assert common_words.value["word"].to_pylist() == [b"top", b"next"]


def test_empty_input_returns_no_rows(spark, piece_model_path):
    assert encode_pieces(documents(spark, []), piece_model_path).count() == 0
    assert count_tokens(documents(spark, []), piece_model_path).count() == 0
