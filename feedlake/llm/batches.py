"""Executor-side array helpers for size-bounded batching, word splitting and ragged arrays.

A ragged array is a flat array of values with ``offsets``: row ``n`` is ``values[offsets[n]:offsets[n + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# Non-ASCII whitespace code points, plus SentencePiece's space marker.
UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)


class WordBatch(NamedTuple):
    """A ragged array of words as bytes, with one row per text."""

    values: pa.BinaryArray
    offsets: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        yield from slice_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )


def slice_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(batch):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], min_length: int
) -> Iterator[list[np.ndarray]]:
    """Buffer and concatenate tuples of arrays, flushing when the last array reaches ``min_length`` or input ends."""
    buffer, buffered_length = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_length += len(chunk[-1])
        if buffered_length >= min_length:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, buffered_length = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row of a ragged array, as floats."""
    return np.bincount(
        offsets_to_row_indices(offsets), values, len(offsets) - 1
    ).astype(float)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged byte view of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_lowercase_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return WordBatch(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def split_words_keeping_spaces(texts: pa.Array) -> WordBatch:
    """Split texts losslessly before each space that follows a visible character. Words keep their leading spaces."""
    data, offsets = to_ragged_bytes(texts)
    return split_at_positions(
        data,
        offsets,
        filter_positions_after_visible_char(data, np.flatnonzero(data == 0x20)),
    )


def split_at_positions(
    data: np.ndarray, offsets: np.ndarray, *positions: np.ndarray
) -> WordBatch:
    """Split a ragged array of text bytes before each of the given positions."""
    is_boundary = np.zeros(len(data) + 1, bool)
    for boundaries in (offsets, *positions):
        is_boundary[boundaries] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordBatch(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def filter_positions_after_visible_char(
    data: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Keep the positions in UTF-8 data that are not preceded by whitespace or an ASCII control character."""
    prev_bytes = data[positions - 1]
    is_visible = prev_bytes > 0x20
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    suffixes = sum(
        data[np.maximum(positions[multibyte] - n - 1, 0)].astype(np.int32) << 8 * n
        for n in range(3)
    )
    encoded_spaces = [
        int.from_bytes(chr(code_point).encode())
        for code_point in UNICODE_SPACE_CODE_POINTS
    ]
    is_visible[multibyte] = ~(
        np.isin(suffixes, encoded_spaces) | np.isin(suffixes & 0xFFFF, encoded_spaces)
    )
    return positions[is_visible]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
    data, offsets = to_ragged_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    lengths = np.diff(offsets)
    hashes = mix64(
        uint64_view[offsets[:-1]] & masks[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[offsets[word_idx] + block_offsets]
        & masks[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(blocks) + block_offsets.view(np.uint64)))
    return mix64(hashes)
