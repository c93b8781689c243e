"""Tests that key prefilters keep text out of shuffles and scratch files, and false positives do not affect results."""

import pyarrow.parquet as pq
import pytest

from feedlake.models.deliveries import (
    latest_articles,
    get_latest_typed_articles,
    parse_deliveries,
)
from feedlake.operators import screens
from feedlake.operators.screens import KeyScreen
from feedlake.plans import repairs
from feedlake.schemas import CLEAN_SCHEMA
from feedlake.session import materialize
from feedlake.sources.inputs import read_staging
from feedlake.sources.table import Table
from tests.support import assert_same_rows, create_df, values


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_WORDS", 4)
    keys = [None, *range(50)]
    prefilter = KeyScreen.of(
        create_df(spark, [(key,) for key in keys], "key bigint"), ["key"]
    )
    df = create_df(spark, [(key,) for key in (None, *range(500))], "key int")
    admitted = values(prefilter.admitted(df), "key")
    rejected = values(prefilter.rejected(df), "key")
    assert set(keys) < set(admitted) and len(rejected) > 300
    assert len(admitted + rejected) == len({*admitted, *rejected}) == 501
    assert (
        values(prefilter.flagged(df, "is_admitted").filter("is_admitted"), "key")
        == admitted
    )


def test_ranking_only_duplicate_links_matches_full_deduplication(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_WORDS", 64)
    staging_df = read_staging(spark, tables)
    prefiltered_df = get_latest_typed_articles(parse_deliveries(staging_df))
    assert_same_rows(
        prefiltered_df.select(*CLEAN_SCHEMA),
        latest_articles(staging_df).select(*CLEAN_SCHEMA),
    )


def test_sync_table_materializes_only_potentially_changed_rows(
    spark, output_dir, monkeypatch
):
    table = Table(
        spark,
        output_dir,
        {"key": "string", "text": "string", "score": "double"},
        ["key"],
    )
    schema = "key string, text string, score double"
    unchanged = [(str(n), "same", None) for n in range(1000)]
    table.replace(
        create_df(
            spark,
            [
                *unchanged,
                ("edited", None, 0.0),
                ("close", "a", 0.5),
                ("gone", "a", 0.0),
            ],
            schema,
        )
    )
    expected_df = create_df(
        spark,
        [
            *unchanged,
            ("edited", "", 0.0),
            ("close", "a", 0.5 + 1e-12),
            ("new", "a", 0.0),
        ],
        schema,
    )
    materialized = []
    monkeypatch.setattr(
        repairs,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )

    assert repairs.sync_table(table, expected_df) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "unchanged": 1001,
    }
    assert_same_rows(table.read(), expected_df)
    assert max(df.count() for df in materialized) == 4


def test_tables_and_scratch_files_are_compressed_with_zstd(spark, output_dir):
    table = Table(spark, output_dir, {"id": "bigint"})
    df = spark.range(3, numPartitions=1)
    table.replace(df)
    for (file,) in (table.read().inputFiles(), materialize(df).inputFiles()):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
