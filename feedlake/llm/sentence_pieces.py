"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array, struct
from sentencepiece import SentencePieceProcessor

from feedlake.llm.batches import (
    WordBatch,
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_batch_by_size,
    split_words_keeping_spaces,
    slice_text_batches,
)
from feedlake.llm.corpus import (
    DOCUMENT_KEY,
    select_key_and_text,
    materialize_compact,
    stored_briefly,
)
from feedlake.llm.sharing import broadcast_with_code
from feedlake.llm.vocabulary import (
    MAX_COMMON_WORDS,
    RARE_WORD_CODE,
    CommonWords,
    broadcast_common_words,
    count_words,
    rare_word_positions,
    with_word_values,
)
from feedlake.operators.joins import join_null_safe, join_salted

SPACE_MARKER = "▁"
SLICE_WORDS = 200_000


class SentencePieceModel:
    """Wrapper for a SentencePiece model whose pieces never span a word boundary."""

    def __init__(self, model_path: str):
        self._processor = SentencePieceProcessor(model_file=model_path)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that span several words")
        if self._processor.normalize(" A  ﬁ\n ") != "  A  ﬁ\n ".replace(
            " ", SPACE_MARKER
        ):
            raise ValueError(
                f"{model_path} must add a leading space and otherwise leave texts as they are"
            )
        self.id_type = np.min_scalar_type(len(pieces) - 1).newbyteorder("<")

    @staticmethod
    def split(texts: pa.Array) -> WordBatch:
        """Split texts into space-prefixed words, prepending a space to each non-empty text as the model does."""
        return split_words_keeping_spaces(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        # Strip the leading space. The model adds it back, except for empty strings.
        stripped_words = (
            pc.binary_slice(words, 1, 2**31 - 1).to_numpy(zero_copy_only=False).tolist()
        )
        space_ids = [self._processor.piece_to_id(SPACE_MARKER)]
        encoded = self._processor.encode(stripped_words, num_threads=1)
        return pa.array([ids or space_ids for ids in encoded], pa.list_(pa.int32()))

    def pack_words(self, words: pa.Array) -> pa.BinaryArray:
        """Pack each word's token ids as ``id_type`` bytes, which are much smaller to shuffle than an array."""
        ids = self.encode_words(words)
        return to_binary_array(
            ids.values.to_numpy().astype(self.id_type), ids.offsets.to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        rows = ids.to_numpy(zero_copy_only=False)
        texts = [
            None if row is None else self._processor.decode(row) if len(row) else ""
            for row in rows
        ]
        return pa.array(texts, pa.string())


def encode_pieces(
    docs_df: DataFrame,
    model_path: str,
    max_common_words: int = MAX_COMMON_WORDS,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece token ``ids`` of each row's full text, without BOS or EOS tokens.

    Each distinct word in the corpus is tokenized once, and its ids are joined back to its occurrences. Texts are
    never shuffled: each document is represented by one integer code per word. Null or empty text produces no ids.
    Rows with a null or duplicate ``doc_id`` are encoded normally. With ``decode``, the ``text`` column of
    ``decode_pieces`` is added in the same pass, which avoids a second Python worker per task.
    """
    model = broadcast_with_code(docs_df.sparkSession, SentencePieceModel(model_path))
    texts_df = select_key_and_text(docs_df)
    word_counts_df = count_words(texts_df, SentencePieceModel.split)
    with stored_briefly(
        with_word_values(
            word_counts_df, "ids", "binary", lambda words: model.value.pack_words(words)
        )
    ) as vocab_df:
        common_words = broadcast_common_words(vocab_df, max_common_words)
        occurrences_df = rare_word_positions(
            texts_df, SentencePieceModel.split, common_words
        )
        occurrences_df = join_salted(
            occurrences_df,
            vocab_df,
            ["word"],
            [*DOCUMENT_KEY, "position"],
            counts=vocab_df,
        )
        with stored_briefly(
            occurrences_df.select(*DOCUMENT_KEY, "position", "ids")
        ) as occurrences_df:
            ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
            rare_ids_df = materialize_compact(
                occurrences_df.groupBy(*DOCUMENT_KEY).agg(ordered_ids.alias("rare_ids"))
            )

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch_by_size(
                batch, batch["codes"].value_lengths().to_numpy(), SLICE_WORDS
            ):
                rare_ids = chunk["rare_ids"].flatten()
                ids = _merge_by_position(
                    chunk["codes"],
                    common_words.value["ids"],
                    rare_ids,
                    model.value.id_type,
                )
                encoded = pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
                yield (
                    encoded.append_column("text", model.value.decode(ids))
                    if decode
                    else encoded
                )

    word_codes_df = join_null_safe(
        _encode_word_codes(texts_df, common_words), rare_ids_df, DOCUMENT_KEY, "left"
    )
    schema = "doc_id long, ids array<int>" + (", text string" if decode else "")
    return word_codes_df.select("doc_id", "codes", "rare_ids").mapInArrow(
        assemble_token_ids, schema
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``. Empty arrays decode to empty strings, and nulls stay null."""
    model = broadcast_with_code(encoded_df.sparkSession, SentencePieceModel(model_path))
    return encoded_df.withColumn(
        "text", arrow_udf(lambda ids: model.value.decode(ids), "string")("ids")
    )


def _encode_word_codes(
    texts_df: DataFrame, common_words: Broadcast[CommonWords]
) -> DataFrame:
    """Dictionary-encode documents as ``codes``: each word's index in ``common_words``, or ``RARE_WORD_CODE``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = SentencePieceModel.split(batch["text"])
            codes = to_list_array(common_words.value.find(words.values), words.offsets)
            yield batch.select(DOCUMENT_KEY).append_column("codes", codes)

    return texts_df.mapInArrow(
        encode_batches, "doc_id long, text_key long, codes array<int>"
    )


def _merge_by_position(
    doc_codes: pa.ListArray, common_ids: pa.Array, rare_ids: pa.Array, id_type: np.dtype
) -> pa.ListArray:
    codes = doc_codes.flatten().to_numpy()
    is_rare = codes == RARE_WORD_CODE
    (common_bytes, common_offsets), (rare_bytes, rare_offsets) = to_ragged_bytes(
        common_ids.take(codes[~is_rare])
    ), to_ragged_bytes(rare_ids)
    lengths = np.empty(len(codes), np.int64)
    lengths[is_rare], lengths[~is_rare] = np.diff(rare_offsets), np.diff(common_offsets)
    lengths //= id_type.itemsize
    in_rare_word = np.repeat(is_rare, lengths)
    ids = np.empty(len(in_rare_word), np.int32)
    ids[in_rare_word], ids[~in_rare_word] = rare_bytes.view(id_type), common_bytes.view(
        id_type
    )
    return to_list_array(
        ids,
        lengths_to_offsets(lengths)[
            lengths_to_offsets(doc_codes.value_lengths().to_numpy())
        ],
    )
