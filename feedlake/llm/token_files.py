"""Read and write a corpus as ``pfor``-compressed binary files of token ids, in ascending ``doc_id`` order.

The ``files`` directory holds the binary files. Each is self-contained and little-endian:

    header      "TOKPFOR1", file number u64, document count u64, token count u64
    documents   per document: doc_id i64, token count u32, has_id u8
    ids         the token ids of all documents in the file, packed with ``pfor``
    trailer     "TOKEND"

File numbers increase in sort order but are not consecutive. The Parquet table ``index`` is written last and has one
row per file: ``file_number``, ``file_name``, ``documents``, ``tokens`` and ``file_start``, the total token count of
all preceding files.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    shiftright,
    substring,
    substring_index,
)

from feedlake.llm import pfor
from feedlake.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    rebatch_arrays,
    lengths_to_offsets,
    slice_text_batches,
)
from feedlake.llm.byte_bpe import TOKEN_ID, ByteBpe
from feedlake.llm.corpus import select_id_and_text
from feedlake.llm.sharing import broadcast_with_code
from feedlake.operators.ordered import with_preceding_sum

MAGIC, TRAILER = b"TOKPFOR1", b"TOKEND"
HEADER_FORMAT = "<8sQQQ"
DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("has_id", "?")])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 21,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    Files roll over once they reach ``file_tokens`` tokens, but documents are never split. Null or empty text encodes
    to just ``end_id``. Rows with a null ``doc_id`` come first; rows with duplicate ids are all written, ordered by
    text. Empty input produces an empty index.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer = broadcast_with_code(spark, ByteBpe(tokenizer_path))

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, min(file_tokens, SLICE_BYTES))
        encoded = (
            _encode_documents(batch, tokenizer.value, end_id) for batch in slices
        )
        first_file_number = TaskContext.get().partitionId() << 32
        for file_number, (doc_entries, token_ids) in enumerate(
            rebatch_arrays(encoded, file_tokens), first_file_number
        ):
            header = struct.pack(
                HEADER_FORMAT, MAGIC, file_number, len(doc_entries), len(token_ids)
            )
            yield pa.record_batch(
                {
                    "content": [
                        header
                        + doc_entries.tobytes()
                        + pfor.encode(token_ids, percentile)
                    ]
                }
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = sorted_docs.mapInArrow(encode_files, "content binary").select(
        col("content").cast("string")
    )
    # The text writer passes bytes through unchanged. Unlike opening files directly in a task, it supports every file
    # system that Spark does and commits only one attempt per task.
    files.write.option("maxRecordsPerFile", 1).text(
        f"{path}/files", compression="none", lineSep=TRAILER.decode()
    )
    _index_files(spark, path).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document.

    The columns are ``doc_id``, ``file_number``, ``file_offset``, ``n_tokens`` and ``ids`` (little-endian u32).
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file_number, doc_entries, packed_ids = parse_file(
                    memoryview(content.as_buffer())
                )
                offsets = lengths_to_offsets(doc_entries["tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_entries["doc_id"].copy(), mask=~doc_entries["has_id"]
                        ),
                        "file_number": np.full(len(doc_entries), file_number),
                        "file_offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            pfor.decode(packed_ids).astype(TOKEN_ID, copy=False),
                            offsets,
                        ),
                    }
                )

    schema = (
        "doc_id long, file_number long, file_offset long, n_tokens long, ids binary"
    )
    return (
        _read_binary_files(spark, path)
        .select("content")
        .mapInArrow(decode_files, schema)
    )


def with_corpus_offset(docs: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the corpus-wide token offset, to ``read_token_files`` output. Prefer dropping ``ids`` first."""
    index = docs.sparkSession.read.parquet(f"{path}/index").select(
        "file_number", "file_start"
    )
    docs_with_offset = docs.join(index, "file_number").withColumn(
        "start", col("file_start") + col("file_offset")
    )
    return docs_with_offset.drop("file_start")


def parse_file(
    content: bytes | memoryview,
) -> tuple[int, np.ndarray, bytes | memoryview]:
    """Return the file number, document entries and packed token ids. ``pfor.decode`` can read any range of the ids."""
    if (
        bytes(content[: len(MAGIC)]) != MAGIC
        or bytes(content[-len(TRAILER) :]) != TRAILER
    ):
        raise ValueError("not a complete token file")
    _, file_number, doc_count, _ = struct.unpack_from(HEADER_FORMAT, content)
    doc_entries = np.frombuffer(
        content, DOCUMENT_ENTRY_DTYPE, doc_count, struct.calcsize(HEADER_FORMAT)
    )
    return (
        file_number,
        doc_entries,
        content[struct.calcsize(HEADER_FORMAT) + doc_entries.nbytes : -len(TRAILER)],
    )


def _encode_documents(
    batch: pa.RecordBatch, tokenizer: ByteBpe, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, offsets = tokenizer.encode(batch["text"], end_id)
    doc_entries = np.empty(len(batch), DOCUMENT_ENTRY_DTYPE)
    doc_entries["doc_id"], doc_entries["tokens"] = batch["doc_id"].fill_null(
        0
    ).to_numpy(), np.diff(offsets)
    doc_entries["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return doc_entries, token_ids


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/files").filter("length > 0")


def _index_files(spark: SparkSession, path: str) -> DataFrame:
    """Build the index from the file headers, so that it reflects what was actually committed."""

    def read_header_field(field_index: int) -> Column:
        big_endian = concat(
            *(
                substring("content", 8 * field_index + byte, 1)
                for byte in range(8, 0, -1)
            )
        )
        return conv(F.hex(big_endian), 16, 10).cast("long")

    fields = [
        read_header_field(i).alias(name)
        for i, name in enumerate(("file_number", "documents", "tokens"), 1)
    ]
    headers = _read_binary_files(spark, path).select(
        substring_index("path", "/", -1).alias("file_name"), *fields
    )
    index = with_preceding_sum(
        headers, [], shiftright("file_number", 32), "file_number", "tokens"
    )
    return index.select(*headers.columns, col("below").alias("file_start"))
