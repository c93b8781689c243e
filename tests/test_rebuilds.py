"""Tests that a full rebuild avoids storing or shuffling unnecessary text."""

from feedlake import datasets
from feedlake.operators import incremental, screens
from feedlake.plans.cycle import Cycle
from feedlake.plans.warehouse import Warehouse
from feedlake.quality.checks import run_checks, unique
from feedlake.session import materialize
from feedlake.sources.inputs import read_staging
from tests.support import add_input_file, delivery, create_df, values


def test_base_table_retains_raw_entries_only_for_tie_breaking(
    spark, data_dir, output_dir
):
    # In raw JSON, the closing quote makes "a" sort after "a b", the reverse of the order of the parsed titles.
    tied = [delivery("tied", id=None, title=title) for title in ("a", "a b")]
    edited = [
        delivery("edited", title="old"),
        delivery("edited", "2024-01-11", title="new"),
    ]
    add_input_file(
        data_dir, "feed_staging", [*tied, *edited, delivery("once", title="only")]
    )
    warehouse = Warehouse(spark, output_dir)
    cycle = Cycle(warehouse, datasets.load_lexicon_scorer(spark, data_dir))
    cycle.run(read_staging(spark, data_dir), stop_after="build_clean")
    assert values(
        warehouse.read("build_base").filter("rss_entry IS NOT NULL"), "link"
    ) == ["tied", "tied"]
    assert values(warehouse.read("build_clean"), "title") == ["a", "new", "only"]


def test_prefiltered_anti_join_returns_all_unmatched_rows_and_joins_few(
    spark, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_WORDS", 32)
    materialized = []
    monkeypatch.setattr(
        incremental,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    left = create_df(
        spark,
        [(key, "text") for key in (None, *range(600), 599)],
        "key int, text string",
    )
    right = create_df(spark, [(key,) for key in range(300)], "key int")
    assert values(
        incremental.anti_join_with_prefilter(left, right, ["key"]), "key"
    ) == [*range(300, 600), 599]
    assert 0 < materialized[0].count() < 60


def test_hash_uniqueness_check_finds_duplicates_and_ignores_nulls(spark):
    df = create_df(
        spark,
        [(key,) for key in (*map(str, range(5000)), "7", "", "", None, None)],
        "key string",
    )
    report = run_checks(unique("things", "key"), lambda _: df, by_hash=True)
    assert values(report, "failures", "row_count") == [(2, 5005)]
