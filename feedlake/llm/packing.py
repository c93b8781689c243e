"""Harmonic bin packing (Lee and Lee, JACM 1985) of tokenized documents into training sequences.

A piece is in size class ``k`` if exactly ``k`` pieces of its length fit in a sequence, and each sequence of that
class holds ``k`` pieces. This requires no sorting or search for free space, so each task packs its partition in a
single streaming pass with one open sequence per class. No shuffle is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.llm.batches import slice_text_batches
from feedlake.llm.byte_bpe import TOKEN_ID, ByteBpe
from feedlake.llm.corpus import select_id_and_text
from feedlake.llm.sharing import broadcast_with_code

MIXED_CLASS = 0
PIECES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "doc_tokens", "start", "length")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("sequence_id", "offset")),
        ("size_class", pa.int32()),
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def cut(self, start: int, length: int) -> "Piece":
        """Return a slice of at most ``length`` tokens, with ``start`` relative to this piece."""
        length = min(length, self.length - start)
        ids = self.ids[start * TOKEN_ID.itemsize : (start + length) * TOKEN_ID.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, length, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    classes: int = 16,
    max_waste: int = 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign every token to exactly one piece of one sequence.

    Returns a row per piece: ``doc_id``, ``doc_tokens``, ``start`` in the document, ``length``, ``ids`` as
    little-endian u32, ``sequence_id`` (unique, with gaps), ``offset`` in the sequence, and ``size_class``.

    Long documents are first split into full sequences. If the remainder would leave more than ``max_waste``
    positions of its slot unused, it is split to fill the next smaller slot exactly; ``max_waste=capacity`` disables
    this extra split. Pieces too short for any of the size ``classes``, and those still buffered when a task ends,
    are concatenated into class 0 sequences, so each task leaves at most one incomplete sequence.

    A null or empty text yields only ``end_id``. Every row is a document, even with a null or duplicate id. Task
    retries produce the same packing if they read the same rows in the same order, as with file sources.
    """
    if capacity < 1 or classes < 1 or max_waste < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_waste not negative"
        )
    tokenizer_bc = broadcast_with_code(docs.sparkSession, ByteBpe(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(
            capacity, classes, max_waste, TaskContext.get().partitionId() << 32
        )
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                packer.add(
                    Piece(doc_id, end - start, 0, end - start, ids[start:end].tobytes())
                )
            yield from packer.take_closed()
        packer.finish()
        yield from packer.take_closed()

    return select_id_and_text(docs).mapInArrow(
        pack_partition, from_arrow_schema(PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate pieces into padded ``ids`` per sequence, with ``doc_ids`` and ``lengths`` for an attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    padding = unhex(
        repeat(
            lit(pad_id.to_bytes(4, "little").hex()),
            (capacity - col("used")).cast("int"),
        )
    )
    return sequences.select(
        "sequence_id",
        concat(
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            padding,
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


class HarmonicPacker:
    """Streaming bin packer that keeps one open sequence per size class for a single task."""

    def __init__(
        self, capacity: int, classes: int, max_waste: int, first_sequence_id: int
    ):
        self._capacity = capacity
        self._classes = classes
        self._max_waste = max_waste
        self._sequence_id = first_sequence_id
        self._open: list[list[Piece]] = [[] for _ in range(classes + 1)]
        self._mixed_room = capacity
        self._closed: list[tuple] = []

    def add(self, document: Piece) -> None:
        start = 0
        while start < document.length:
            piece = document.cut(start, self._next_length(document.length - start))
            start += piece.length
            size_class = self._capacity // piece.length
            if size_class > self._classes:
                self._add_mixed(piece)
                continue
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                self._close(size_class)

    def finish(self) -> None:
        for pending in self._open[1:]:
            while pending:
                self._add_mixed(pending.pop())
        self._close(MIXED_CLASS)

    def take_closed(self) -> Iterator[pa.RecordBatch]:
        closed, self._closed = self._closed, []
        if closed:
            yield pa.record_batch(
                [list(column) for column in zip(*closed)], schema=PIECES_SCHEMA
            )

    def _next_length(self, remaining: int) -> int:
        if remaining >= self._capacity:
            return self._capacity
        size_class = self._capacity // remaining
        if (
            size_class > self._classes
            or self._capacity // size_class - remaining <= self._max_waste
        ):
            return remaining
        return self._capacity // (size_class + 1)

    def _add_mixed(self, piece: Piece) -> None:
        while piece.length:
            head = piece.cut(0, self._mixed_room)
            piece = piece.cut(head.length, piece.length)
            self._open[MIXED_CLASS].append(head)
            self._mixed_room -= head.length
            if not self._mixed_room:
                self._close(MIXED_CLASS)
                self._mixed_room = self._capacity

    def _close(self, size_class: int) -> None:
        offset = 0
        for piece in self._open[size_class]:
            self._closed.append((*piece, self._sequence_id, offset, size_class))
            offset += piece.length
        self._open[size_class] = []
        self._sequence_id += 1
