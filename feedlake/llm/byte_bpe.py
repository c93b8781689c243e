"""Byte-level BPE encoding using the ``tokenizers`` library, with a per-word cache."""

import codecs
import json
import re
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlake.llm.batches import (
    WordBatch,
    filter_positions_after_visible_char,
    to_ragged_bytes,
    split_at_positions,
)

TOKEN_ID = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

PUNCTUATION = ".,;:!?"
# Alphanumeric lookup table for code points that take one or two bytes in UTF-8.
IS_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(0x800)])
# A run of Latin or Cyrillic letters is a single pre-token, so it can skip the pre-tokenizer, which halves the cost.
SINGLE_PRE_TOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# The model maps printable bytes to themselves and all other bytes to code points starting at 256.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte)
    for byte in range(256)
)


class ByteBpe:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Texts are split at the byte-level pre-tokenizer's context-independent boundaries, and each word is encoded
    separately. Broadcast an instance so that each Python worker reuses one tokenizer and one bounded cache
    across tasks.
    """

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        if not _encodes_words_independently(json.loads(config_json)):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text, followed by ``end_id``, as a ragged array."""
        words = _split_independent_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = pa.array(
            self._look_up(dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        data, word_offsets = to_ragged_bytes(ids_by_word.take(dict_encoded.indices))
        offsets = word_offsets[words.offsets] // TOKEN_ID.itemsize
        return np.insert(data.view(TOKEN_ID), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        if len(self._cache) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self._cache) - MAX_CACHED_WORDS * 3 // 4):
                self._cache.popitem()
        packed_ids = list(map(self._cache.get, words))
        model = self._tokenizer.model
        for i in [i for i, ids in enumerate(packed_ids) if ids is None]:
            word = words[i]
            text = word.decode(errors="replace")
            if SINGLE_PRE_TOKEN_PATTERN.fullmatch(text):
                ids = [
                    token.id
                    for token in model.tokenize(
                        codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            packed_ids[i] = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._cache[word] = packed_ids[i]
        return packed_ids


def _split_independent_words(texts: pa.Array) -> WordBatch:
    """Split before whitespace following a visible character, after a lone newline, and between word and punctuation."""
    data, offsets = to_ragged_bytes(texts)
    spaces, newlines = (
        filter_positions_after_visible_char(data, np.flatnonzero(data == byte))
        for byte in b" \n"
    )
    next_bytes = data.take(newlines + 1, mode="clip")
    # No whitespace character starts with one of these bytes in UTF-8.
    is_lone = (next_bytes > 0x20) & (next_bytes < 0xE1) & (next_bytes != 0xC2)

    punctuation = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in PUNCTUATION.encode()])
    )
    last, lead = (
        data.take(punctuation - n, mode="clip").astype(np.int32) for n in (1, 2)
    )
    code = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0),
    )
    return split_at_positions(
        data,
        offsets,
        spaces,
        newlines,
        newlines[is_lone] + 1,
        punctuation[IS_ALPHANUMERIC[code]],
    )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    delimiters = set(PUNCTUATION + " \n")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            delimiters & set(token["content"]) or token["rstrip"] or token["lstrip"]
            for token in added
        )
        and not any(
            token["single_word"] or token["content"].isalpha() for token in added
        )
    )
