import zlib
from collections import defaultdict

from feedlake.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from feedlake.llm.queries import harmonic_packing
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    pack_token_ids,
)
from tests.support import collect_records


def validate_sequences(pieces: list[dict], capacity: int) -> dict[int, list[dict]]:
    """Group pieces by sequence, checking contiguity, capacity, and that counts and lengths match the size class."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert 0 < piece["length"] <= capacity - piece["offset"]
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        if size_class := sequence[0]["size_class"]:
            assert [capacity // piece["length"] for piece in sequence] == [
                size_class
            ] * size_class
    return sequences


def pack(
    lengths: list[int], capacity: int, num_classes: int, max_waste: int
) -> list[list[int]]:
    packer = HarmonicPacker(capacity, num_classes, max_waste, 0)
    for length in lengths:
        packer.add(Piece(0, length, 0, length, bytes(4 * length)))
    packer.finish()
    sequences = validate_sequences(next(packer.take_closed()).to_pylist(), capacity)
    return [
        [piece["length"] for piece in sequences[sequence_id]]
        for sequence_id in sorted(sequences)
    ]


def test_packs_by_size_class_and_concatenates_remaining_pieces():
    assert pack([7, 5, 4, 4, 6, 4, 2, 29, 4], 12, 3, 12) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [12],
        [2, 5, 4],
    ]


def test_piece_exceeding_max_waste_is_split_to_next_size_class():
    assert pack([10, 10, 4], 12, 3, 1) == [[6, 6], [4, 4, 4]]


def test_packs_every_token_exactly_once_with_low_padding(
    spark, corpus, corpus_dir, byte_ids
):
    pieces = collect_records(harmonic_packing(spark, corpus_dir))
    tokens_by_doc = {row["doc_id"]: [*byte_ids(row["text"]), 0] for row in corpus}
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = (
            tokens_by_doc[piece["doc_id"]],
            packed_counts[piece["doc_id"]],
        )
        checksum = zlib.crc32(
            pack_token_ids(token_ids[start : start + piece["length"]])
        )
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.98 * 1024 * len(
        validate_sequences(pieces, 1024)
    )


def test_edge_case_rows_are_assembled_into_padded_sequences(
    spark, byte_bpe_path, byte_ids
):
    pieces_df = pack_documents(
        documents(spark, make_edge_case_rows()), byte_bpe_path, end_id=0, capacity=100
    )
    expected = [
        (doc_id, len(byte_ids(text)) + 1) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        pieces_df.filter("start = 0").select("doc_id", "doc_tokens")
    ) == to_multiset(expected)
    sequences = validate_sequences(collect_records(pieces_df), 100)
    assert sum(
        piece["length"] for sequence in sequences.values() for piece in sequence
    ) == sum(n for _, n in expected)
    padded = [
        (
            n,
            (b"".join(p["ids"] for p in sequence) + pack_token_ids([70_000] * 100))[
                :400
            ],
        )
        for n, sequence in sequences.items()
    ]
    assert to_multiset(
        assemble_sequences(pieces_df, pad_id=70_000, capacity=100).select(
            "sequence_id", "ids"
        )
    ) == to_multiset(padded)


def test_empty_input_returns_no_pieces(spark, byte_bpe_path):
    assert pack_documents(documents(spark, []), byte_bpe_path, end_id=0).count() == 0
