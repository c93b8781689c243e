"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, collect_records

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "  two  spaces before and one after ",
    "Über ÜBER über K K",
    "line\n\nbreaks\r\nand\xa0wide  blanks\x85 ",
    "a▁marker ▁ and <s> </s> <unk>  <|endoftext|> specials",
    "it's 12,345.6 o'clock!? \x00\x1c",
    "日本語のテキスト 😀😀",
    "x" * 5000,
]

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row hash short_hash others keep_id KEPT score lang_pred found shard slot weight below total node digest "
    "text_key component_id word count ids fingerprint _row _hash start length a.b"
).split()


def generate_text(num_words: int, seed: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Odd texts, a very long one, null ids, an id with two texts, repeated rows and the extreme ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (2000, generate_text(60_000, 1))]
    rows += [
        (None, "no id at all"),
        (None, None),
        (2001, "one id"),
        (2001, "with two texts"),
    ]
    return [
        *rows,
        *[(2002, "a row that comes three times")] * 3,
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, coalesce it to three partitions and add the conflicting columns."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        create_df(spark, rows, schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns, "map('k', 1) AS tags")
    )


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    tuples = (
        [row.values() for row in collect_records(rows)]
        if isinstance(rows, DataFrame)
        else rows
    )
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in tuples
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 0


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(Path(data_dir, "documents.parquet")))
        return pa.table(conn.sql(sql))
