import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedlake.llm.queries import hilbert_shards
from feedlake.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.samples import to_multiset, documents
from tests.support import create_df, collect_records


def validate_and_group_shards(rows: list[dict]) -> dict[int, list[dict]]:
    """Group rows by shard, checking that slots are contiguous and ordered by Hilbert index."""
    rows, shards = sorted(
        rows, key=lambda row: (row["shard"], row["slot"])
    ), defaultdict(list)
    assert [row["curve_index"] for row in rows] == sorted(
        row["curve_index"] for row in rows
    )
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    curve_indices = hilbert_index(cells, bits)
    assert sorted(curve_indices) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(curve_indices)])).sum(axis=0) == 1).all()


def test_documents_are_split_evenly_across_sixteen_shards(spark, corpus, corpus_dir):
    sharded_df = hilbert_shards(spark, corpus_dir)
    row_counts = [
        len(rows)
        for rows in validate_and_group_shards(collect_records(sharded_df)).values()
    ]
    assert len(row_counts) == 16 and max(row_counts) - min(row_counts) <= 1
    encoded_texts = [(row["doc_id"], (row["text"] or "").encode()) for row in corpus]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(expected)


def test_shard_weights_are_balanced_despite_skew_nulls_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["a", "é", "😀", None]), rng.choice([None, -3, *range(1, 50)]))
        for i in range(400)
    ]
    rows += [(None, "hot", 10)] * 400
    docs_df = documents(spark, rows, "doc_id long, source string, size int").selectExpr(
        "*", "date(NULL) AS day"
    )
    sharded_df = assign_shards(docs_df, ["source", "size", "day"], 7, weight="size")
    assert to_multiset(
        sharded_df.select("doc_id", "source", "size", "weight")
    ) == to_multiset([(*row, "weight") for row in rows])
    weights = [
        sum(max(row["size"] or 1, 1) for row in shard)
        for shard in validate_and_group_shards(collect_records(sharded_df)).values()
    ]
    assert (
        len(weights) == 7
        and max(abs(weight - sum(weights) / 7) for weight in weights) < 50
    )


def test_shard_layout_enables_data_skipping_on_either_dimension(spark, output_dir):
    grid = [(32 * x + y, x * 0.5, y) for x in range(32) for y in range(32)]
    write_shards(
        assign_shards(
            create_df(spark, grid, "doc_id long, x double, y int"), ["x", "y"], 16
        ),
        output_dir,
    )
    shards = [
        pq.read_table(shard_dir) for shard_dir in Path(output_dir).glob("shard=*")
    ]
    assert [
        (len(set(shard["x"].to_pylist())), len(set(shard["y"].to_pylist())))
        for shard in shards
    ] == [(8, 8)] * 16


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), ["text"], 4).count() == 0
