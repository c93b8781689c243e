"""Build vocabulary tables with one row per distinct word in a corpus, and join them back to the documents.

Word frequencies are so skewed that a plain join would send a tenth of the corpus to a handful of tasks. The join
therefore has two parts. A bounded set of the most frequent words is broadcast and looked up map-side. All other
words go through a shuffle join, salted for those that are frequent but too long to broadcast.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from feedlake.llm.batches import (
    WordBatch,
    hash_words,
    to_list_array,
    offsets_to_row_indices,
    slice_text_batches,
)
from feedlake.llm.corpus import DOCUMENT_KEY, materialize_compact
from feedlake.llm.sharing import broadcast_with_code
from feedlake.operators.joins import join_salted

MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
RARE_WORD_CODE = -1
RARE_WORDS_DDL = "rare_words array<struct<word: binary, frequency: long>>"

Splitter = Callable[[pa.Array], WordBatch]


class CommonWords:
    """Lookup table of the most frequent words, sorted by descending ``count``."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("count", "descending"), ("word", "ascending")])
        # On a hash collision, keep the first word; the others fall back to the shuffle join.
        is_first = ~pd.Index(hash_words(table["word"].combine_chunks())).duplicated()
        self._columns = {
            name: table[name].combine_chunks().filter(is_first)
            for name in table.column_names
        }

    def __getitem__(self, column: str) -> pa.Array:
        return self._columns[column]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or ``RARE_WORD_CODE`` if it is not in the table."""
        indices = self._hashes.get_indexer(hash_words(words))
        is_match = pc.equal(
            self["word"].take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        return np.where(
            is_match.to_numpy(zero_copy_only=False), indices, RARE_WORD_CODE
        ).astype(np.int32)

    @cached_property
    def _hashes(self) -> pd.Index:
        return pd.Index(hash_words(self["word"]))


def count_words(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct ``word``, as bytes, with its total ``count``. Counts are pre-aggregated map-side."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                splitter(batch["text"]).values.value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def with_word_values(
    word_counts: DataFrame,
    column: str,
    data_type: str,
    compute: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add a column of the given type to ``count_words`` output, computed once per word."""

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, compute(batch["word"]))

    return word_counts.mapInArrow(
        add_column, f"word binary, count long, {column} {data_type}"
    )


def broadcast_common_words(
    vocabulary: DataFrame, max_words: int = MAX_COMMON_WORDS
) -> Broadcast[CommonWords]:
    """Broadcast a materialized vocabulary's short words, using a count threshold that keeps at most ``max_words``."""
    candidates = vocabulary.where(
        (col("count") > 1) & (octet_length("word") <= MAX_COMMON_WORD_BYTES)
    )
    # The log-scale histogram has at most 8 * 63 buckets, so it is safe to collect.
    count_bucket = floor(8 * log2("count"))
    histogram = sorted(
        candidates.groupBy(count_bucket.alias("level")).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([num_words for _, num_words in histogram])
    selected_buckets = [
        row["level"]
        for row, total in zip(histogram, cumulative_counts)
        if total <= max_words
    ]
    common_words = candidates.where(
        count_bucket >= selected_buckets[-1] if selected_buckets else lit(False)
    )
    return broadcast_with_code(
        vocabulary.sparkSession, CommonWords(common_words.toArrow())
    )


def rare_word_positions(
    texts: DataFrame, splitter: Splitter, common_words: Broadcast[CommonWords]
) -> DataFrame:
    """Return the document key, ``word`` and ``position`` for each occurrence of a word not in ``common_words``."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = splitter(batch["text"])
            rare_indices = np.flatnonzero(
                common_words.value.find(words.values) == RARE_WORD_CODE
            )
            row_indices = offsets_to_row_indices(words.offsets)[rare_indices]
            occurrences = {
                "word": words.values.take(rare_indices),
                "position": rare_indices - words.offsets[row_indices],
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
                | occurrences
            )

    return texts.mapInArrow(
        extract_rare_words, "doc_id long, text_key long, word binary, position long"
    )


def rare_word_frequencies(words: WordBatch, codes: np.ndarray) -> pa.ListArray:
    """Return per-text frequencies of the words not found by ``CommonWords.find``, in the ``RARE_WORDS_DDL`` schema."""
    rare_indices = np.flatnonzero(codes == RARE_WORD_CODE)
    encoded = words.values.take(rare_indices).dictionary_encode()
    row_indices = np.searchsorted(words.offsets, rare_indices, "right") - 1
    row_indices, dictionary_indices, frequencies = frequencies_by_row(
        row_indices, encoded.indices.to_numpy()
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(dictionary_indices), frequencies],
        ["word", "frequency"],
    )
    return to_list_array(
        entries, np.searchsorted(row_indices, np.arange(len(words.offsets)))
    )


def with_rare_word_sums(
    docs: DataFrame, vocabulary: DataFrame, value_exprs: dict[str, Column]
) -> DataFrame:
    """Join each row's ``rare_words`` to the vocabulary and add a frequency-weighted sum of each expression.

    The expressions refer to vocabulary columns, which are null for out-of-vocabulary words.
    """
    docs = materialize_compact(docs.withColumn("row", monotonically_increasing_id()))
    rare_words = join_salted(
        docs.select("row", inline("rare_words")),
        vocabulary,
        ["word"],
        ["row"],
        "left",
        counts=vocabulary,
    )
    weighted_sums = rare_words.groupBy("row").agg(
        *(
            F.sum(col("frequency") * expr).alias(name)
            for name, expr in value_exprs.items()
        )
    )
    return (
        docs.drop("rare_words")
        .join(weighted_sums, "row", "left")
        .fillna(0, list(value_exprs))
        .drop("row")
    )


def frequencies_by_row(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, word code) pairs and their frequencies as three parallel arrays."""
    pairs, frequencies = np.unique(row_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, frequencies
