"""Check executor-side word splitting and tokenization against reference libraries on synthetic edge-case strings."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import byte_bpe, vocabulary
from feedlake.llm.batches import hash_words, split_lowercase_words, slice_text_batches
from feedlake.llm.sentence_pieces import SentencePieceModel
from tests.llm.samples import words_of

ALPHABET = [
    *"aBéÉ×1²_.,!'▁日😀я   \n\n\t\r\x0b\x1c\x00\x85\xa0 \u3000́",
    "'s",
    "<|endoftext|>",
    "<s>",
    "the",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(10))) for _ in range(20_000)]


def split_by_offsets(values: list, offsets: np.ndarray) -> list[list]:
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def test_splits_words_on_ascii_whitespace(texts):
    words = split_lowercase_words(pa.array(["cut off", *texts]).slice(1))
    assert split_by_offsets(
        words.values.cast(pa.string()).to_pylist(), words.offsets
    ) == list(map(words_of, texts))


def test_cached_bpe_matches_full_text_encoding_and_cache_stays_bounded(
    texts, byte_bpe_path, byte_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "MAX_CACHED_WORDS", 100)
    tokenizer = byte_bpe.ByteBpe(byte_bpe_path)
    for batch in (texts[:10_000], texts[10_000:], [""], ["a"]):
        token_ids, offsets = tokenizer.encode(pa.array(batch), end_id=7)
        assert split_by_offsets(token_ids.tolist(), offsets) == [
            [*byte_ids(text), 7] for text in batch
        ]
    assert len(tokenizer._cache) <= 100


def test_rejects_position_dependent_tokenizer(byte_bpe_path, tmp_path):
    tokenizer_config = json.loads(Path(byte_bpe_path).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.ByteBpe(str(tmp_path / "other.json"))


def test_per_word_sentencepiece_encoding_matches_full_text_encoding(
    texts, piece_model_path, pieces
):
    words = SentencePieceModel.split(pa.array(texts))
    encoded = split_by_offsets(
        SentencePieceModel(piece_model_path).encode_words(words.values).to_pylist(),
        words.offsets,
    )
    assert [sum(row, []) for row in encoded] == pieces.encode(texts)


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = [b"\0" * n for n in range(40)] + [
        b"a" * n + b"b" + b"a" * (39 - n) for n in range(40)
    ]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(words[::-1])).tolist() == hashes.tolist()[::-1]


def test_hash_collisions_do_not_cause_false_matches():
    # Synthetic collision, constructed by inverting the hash function.
    colliding_word = bytes.fromhex("36a42f6804740633")
    assert len(set(vocabulary.hash_words(pa.array([b"first", colliding_word])))) == 1
    common_words = vocabulary.CommonWords(
        pa.table({"word": [colliding_word, b"first"], "count": [2, 9]})
    )
    assert common_words.find(
        pa.array([b"first", colliding_word, b"third"])
    ).tolist() == [0, vocabulary.RARE_WORD_CODE, vocabulary.RARE_WORD_CODE]


def test_slices_keep_all_rows_and_exceed_max_bytes_only_for_single_oversized_text():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 9, "d", "eee", "f"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], max_bytes=4)
    ]
    assert slices == [["aa", "", "bb"], ["c" * 9], ["d", "eee"], ["f"]]
