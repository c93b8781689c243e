"""Count tokens from word frequencies, without materializing each document's token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from feedlake.llm.batches import offsets_to_row_indices, slice_text_batches
from feedlake.llm.corpus import select_id_and_text, materialize_compact
from feedlake.llm.sentence_pieces import SentencePieceModel
from feedlake.llm.sharing import broadcast_with_code
from feedlake.llm.vocabulary import (
    MAX_COMMON_WORDS,
    RARE_WORD_CODE,
    RARE_WORDS_DDL,
    broadcast_common_words,
    count_words,
    frequencies_by_row,
    rare_word_frequencies,
    with_rare_word_sums,
    with_word_values,
)


def count_tokens(
    docs: DataFrame, model_path: str, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row using a SentencePiece model, excluding BOS and EOS.

    Each distinct word in the corpus is tokenized once. A document's count is the sum of frequency times token count
    over its distinct words. Null or empty text has 0 bytes and 0 tokens. Rows with null or duplicate ids are
    counted like any others.
    """
    model = broadcast_with_code(docs.sparkSession, SentencePieceModel(model_path))
    texts = select_id_and_text(docs)
    word_counts = count_words(texts, SentencePieceModel.split)
    vocabulary = materialize_compact(
        with_word_values(
            word_counts,
            "pieces",
            "int",
            lambda words: model.value.encode_words(words).value_lengths(),
        )
    )
    common_words = broadcast_common_words(vocabulary, max_common_words)

    def count_common_word_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_per_word = common_words.value["pieces"].to_numpy()
        for batch in slice_text_batches(batches):
            words = SentencePieceModel.split(batch["text"])
            codes = common_words.value.find(words.values)
            is_common = codes != RARE_WORD_CODE
            row_indices, common_codes, frequencies = frequencies_by_row(
                offsets_to_row_indices(words.offsets)[is_common], codes[is_common]
            )
            token_counts = np.bincount(
                row_indices, frequencies * tokens_per_word[common_codes], len(batch)
            ).astype(np.int64)
            output_batch = batch.drop_columns("text").append_column(
                "common_tokens", pa.array(token_counts)
            )
            yield output_batch.append_column(
                "rare_words", rare_word_frequencies(words, codes)
            )

    texts_with_size = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    doc_token_counts = texts_with_size.mapInArrow(
        count_common_word_tokens,
        f"doc_id long, n_bytes long, common_tokens long, {RARE_WORDS_DDL}",
    )
    doc_token_counts = with_rare_word_sums(
        doc_token_counts, vocabulary, {"rare_tokens": col("pieces")}
    )
    return doc_token_counts.selectExpr(
        "doc_id", "n_bytes", "common_tokens + rare_tokens AS n_tokens"
    )
