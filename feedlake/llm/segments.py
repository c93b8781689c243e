"""Partition-based signatures for an exact Jaccard similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most ``H`` shingles, where ``H`` depends on their sizes. Shingles are hashed into
segments, which partition each set into subsets. A probing set allocates 0, 1 or 2 units to each segment, ``H + 1``
in total. By the pigeonhole principle, a similar set differs from it in some segment by fewer shingles than that
segment's units: the two subsets are equal or one deletion apart. Probing for these finds every similar set.

The segment count depends on set size, so sizes are grouped into bands. A set is indexed in its own band and probes
that band. It also probes the band below, as a "guest" view, if a similar set could be that small.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlake.llm.batches import (
    hash_words,
    split_lowercase_words,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class Views(NamedTuple):
    """One view per non-empty set in its own size band, followed by the guest views that probe the band below."""

    rows: np.ndarray
    sizes: np.ndarray
    is_guest: np.ndarray


class Subsets(NamedTuple):
    """Subsets ordered by view and segment, with their shingles in the same order."""

    views: np.ndarray
    segments: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of ``shingle_words`` words, with ``percent`` as the match threshold."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "need at least one word per shingle, and a percentage from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, as a ragged array."""
        words = split_lowercase_words(texts)
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        padded = np.insert(
            hash_words(words.values), np.repeat(words.offsets[1:], padding), 0
        )
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for i, factor in enumerate(
            mix64(np.arange(1, padding + 2, dtype=np.uint64)) | 1
        ):
            hashes += padded[i : i + len(hashes)] * factor
        shingle_counts = np.maximum(lengths - padding, lengths > 0)
        hashes = mix64(
            hashes[
                concat_ranges(
                    words.offsets[:-1] + padding * np.arange(len(lengths)),
                    shingle_counts,
                )
            ]
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first)
        return hashes[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)

    def views(self, sizes: np.ndarray) -> Views:
        own_band_rows = np.flatnonzero(sizes > 0)
        lower_band_rows = np.flatnonzero(
            self._band(-(-sizes * self.percent // 100), False)
            < self._band(sizes, False)
        )
        rows = np.concatenate([own_band_rows, lower_band_rows])
        return Views(rows, sizes[rows], np.arange(len(rows)) >= len(own_band_rows))

    def subsets(self, hashes: np.ndarray, offsets: np.ndarray, views: Views) -> Subsets:
        """Partition each view into subsets and compute their signatures.

        A signature is the sum of the subset's shingle hashes plus a hash of its band and segment, so deleting a
        shingle only requires subtracting its hash.
        """
        segment_counts = self.segment_count(views.sizes, views.is_guest)
        subset_offsets = lengths_to_offsets(segment_counts)
        shingles = hashes[concat_ranges(offsets[views.rows], views.sizes)]
        # Segments are hash ranges, so a set's sorted shingles are already ordered by subset.
        shingle_segments = (shingles >> 33).view(np.int64) * np.repeat(
            segment_counts, views.sizes
        ) >> 31
        sizes = np.bincount(
            shingle_segments + np.repeat(subset_offsets[:-1], views.sizes),
            minlength=subset_offsets[-1],
        )
        hash_sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[
                lengths_to_offsets(sizes)
            ]
        )
        segments = concat_ranges(0, segment_counts)
        segment_keys = (
            np.repeat(self._band(views.sizes, views.is_guest) + 1, segment_counts) << 40
            | segments
        )
        return Subsets(
            offsets_to_row_indices(subset_offsets),
            segments,
            hash_sums + mix64(segment_keys.view(np.uint64)),
            sizes,
            shingles,
        )

    def segment_count(self, sizes: np.ndarray, is_guest: np.ndarray) -> np.ndarray:
        """Return the segment count for each view's band, with 25% headroom so sets can skip their costliest ones."""
        return (
            self._band_tops[self._band(sizes, is_guest)]
            * (100 - self.percent)
            * 5
            // (4 * self.percent)
            + 4
        )

    def difference_to_smaller(
        self, sizes: np.ndarray, is_guest: np.ndarray
    ) -> np.ndarray:
        """Return each view's maximum symmetric difference from a similar set of equal or smaller size in its band."""
        max_other_sizes = np.minimum(
            sizes, self._band_tops[self._band(sizes, is_guest)]
        )
        return (sizes + max_other_sizes) * (100 - self.percent) // (100 + self.percent)

    def difference_to_any(self, sizes: np.ndarray, is_guest: np.ndarray) -> np.ndarray:
        """Return each view's maximum symmetric difference from any similar set that it probes or is probed by."""
        return np.where(
            is_guest,
            self.difference_to_smaller(sizes, is_guest),
            sizes * 100 // self.percent - sizes,
        )

    def _band(self, sizes: np.ndarray, is_guest: np.ndarray | bool) -> np.ndarray:
        return np.searchsorted(self._band_tops, sizes) - is_guest

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [8]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(2 * upper_bounds[-1], -(-upper_bounds[-1] * 100 // self.percent))
            )
        return np.array(upper_bounds)


def allocate_units(
    first_unit_costs: np.ndarray, second_unit_costs: np.ndarray, num_units: int
) -> np.ndarray:
    """Greedily allocate ``num_units`` across segments, lowest cost first, with at most two units per segment."""
    cost_order = np.argsort(
        np.concatenate(
            [first_unit_costs, np.maximum(first_unit_costs, second_unit_costs)]
        ),
        kind="stable",
    )
    return np.bincount(
        cost_order[:num_units] % len(first_unit_costs), minlength=len(first_unit_costs)
    )
