import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import pfor
from feedlake.llm.queries import pfor_token_files
from feedlake.llm.token_files import (
    parse_file,
    read_token_files,
    with_corpus_offset,
    write_token_files,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    pack_token_ids,
)
from tests.support import values


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 9),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 600),
    st.integers(0, 600),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(
    numbers, repeats, percentile, start, stop
):
    numbers = np.repeat(np.array(numbers, np.uint32), repeats)
    encoded = pfor.encode(numbers, percentile)
    assert pfor.decode(encoded).tolist() == numbers.tolist()
    assert pfor.decode(encoded, start, stop).tolist() == numbers[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    numbers = 10**6 + np.arange(12_800, dtype=np.uint32) % 16
    numbers[::64] = 2**32 - 1
    assert len(pfor.encode(numbers)) < 0.7 * len(numbers) and len(
        pfor.encode(numbers, 100)
    ) > 4 * len(numbers)


def test_token_file_round_trip_matches_reference_tokenizer(
    spark, corpus, corpus_dir, byte_ids
):
    expected, offset = [], 0
    for row in corpus:
        token_ids = [*byte_ids(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(pack_token_ids(token_ids)),
            )
        )
        offset += len(token_ids)
    assert to_multiset(pfor_token_files(spark, corpus_dir)) == to_multiset(expected)


def test_edge_case_rows_are_written_in_order_and_readable_without_spark(
    spark, output_dir, byte_bpe_path, byte_ids
):
    write_token_files(
        documents(spark, make_edge_case_rows()),
        output_dir,
        byte_bpe_path,
        end_id=9,
        file_tokens=8,
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    token_stream, expected = [], []
    for doc_id, text in sorted_rows:
        expected.append(
            (len(token_stream), doc_id, pack_token_ids([*byte_ids(text), 9]))
        )
        token_stream += [*byte_ids(text), 9]
    tokens_df = with_corpus_offset(read_token_files(spark, output_dir), output_dir)
    assert values(tokens_df, "start", "doc_id", "ids") == expected

    file_index = values(
        spark.read.parquet(f"{output_dir}/index"), "file_start", "file_name"
    )
    file_contents = [
        Path(output_dir, "files", name).read_bytes() for _, name in file_index
    ]
    assert (
        len(file_contents) > 8
        and np.concatenate(
            [pfor.decode(parse_file(content)[2]) for content in file_contents]
        ).tolist()
        == token_stream
    )
    with pytest.raises(ValueError, match="complete"):
        parse_file(file_contents[0][:-1])


def test_empty_input_writes_empty_dataset(spark, output_dir, byte_bpe_path):
    write_token_files(documents(spark, []), output_dir, byte_bpe_path, end_id=2)
    assert (
        with_corpus_offset(read_token_files(spark, output_dir), output_dir).count() == 0
    )
