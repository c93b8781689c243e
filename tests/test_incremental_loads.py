from datetime import date

import pytest

from feedlake.plans import incremental_loads as loads
from tests.support import add_input_file, delivery, stopped_before_commit, values

HISTORY = [
    delivery("edited", "2024-01-10", title="good"),
    delivery("edited", "2024-02-10", title="bad"),
    delivery("moved", "2024-01-10", published="2024-01-05"),
    delivery("moved", "2024-02-10", published="2024-02-05"),
    delivery("returned", "2024-01-10", published="2024-01-06", title="good"),
    delivery("returned", "2024-02-10", published=None),
    delivery("returned", "2024-03-10", published="2024-01-06"),
    delivery("late", "2024-03-10", source="Weekly", published="2024-02-10"),
    delivery(None, "2024-01-31 23:59:59.999999", source=None),
    delivery(None, "2024-03-01", source=None, published="2024-03-01"),
]

# Maps each job to the last table it writes in a run.
LAST_WRITTEN_TABLES = {
    loads.upsert_events: "merged_events",
    loads.append_enriched: "appended_enriched",
    loads.score_new_articles: "appended_scores",
    loads.daily_trends_incremental: "frozen_daily_trends",
    loads.source_daily_incremental: "frozen_source_daily",
    loads.daily_trends_refresh: "refreshed_daily_trends_links",
}


def test_upsert_advances_last_run_without_new_deliveries(spark, data_dir):
    add_input_file(data_dir, "feed_staging", [delivery(loaded="2024-02-10")])
    assert values(loads.upsert_events(spark, data_dir), "last_run") == [3]


def test_refresh_processes_new_rows_and_rewrites_only_affected_dates(
    spark, data_dir, output_dir
):
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery("stays"), delivery("moves", published="2024-01-05")],
    )
    loads.daily_trends_refresh(spark, data_dir, output_dir, cutoffs=())
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery("moves", "2024-01-11", published="2024-01-06")],
    )
    trends_df = loads.daily_trends_refresh(spark, data_dir, output_dir, cutoffs=())
    assert values(trends_df, "date", "changed_in_run") == [
        (date(2024, 1, 6), 2),
        (date(2024, 1, 10), 1),
    ]
    patch_df = spark.read.parquet(f"{output_dir}/refreshed_daily_trends/*-patch-2")
    assert values(patch_df, "date") == [date(2024, 1, 5), date(2024, 1, 6)]


def test_upsert_merges_late_and_backfilled_rows_without_overwriting_newer_rows(
    spark, data_dir, output_dir
):
    batches = [
        [delivery("a", id="5", title="newest")],
        [delivery("b", title="same load"), delivery("a", id="4", title="lower id")],
        [
            delivery("c", "2023-06-01", title="backfill"),
            delivery("a", "2023-06-01", title="older"),
        ],
    ]
    for count, rows in enumerate(batches, start=1):
        add_input_file(data_dir, "feed_staging", rows)
        events_df = loads.upsert_events(spark, data_dir, output_dir, cutoffs=())
        assert (
            values(events_df, "link", "title")
            == [("a", "newest"), ("b", "same load"), ("c", "backfill")][:count]
        )


@pytest.mark.parametrize(
    "job", [loads.upsert_events, loads.score_new_articles, loads.daily_trends_refresh]
)
def test_cutoffs_after_latest_load_do_not_skip_subsequent_loads(
    spark, data_dir, output_dir, job
):
    add_input_file(data_dir, "feed_staging", [delivery("first", "2024-01-10")])
    job(spark, data_dir, output_dir)
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(day, day, published=day) for day in ("2024-01-20", "2024-02-20")],
    )
    assert job(spark, data_dir, output_dir).count() == 3


def test_rows_added_after_interrupted_refresh_are_counted_once(
    spark, data_dir, output_dir
):
    add_input_file(data_dir, "feed_staging", [delivery("a")])
    with stopped_before_commit("refreshed_daily_trends_links"):
        loads.daily_trends_refresh(spark, data_dir, output_dir, cutoffs=())
    add_input_file(data_dir, "feed_staging", [delivery("b")])
    assert values(
        loads.daily_trends_refresh(spark, data_dir, output_dir, cutoffs=()),
        "total_count",
    ) == [2]


def test_second_upsert_writes_only_new_and_superseded_events(
    spark, data_dir, output_dir
):
    add_input_file(data_dir, "feed_staging", [delivery("stays"), delivery("moves")])
    loads.upsert_events(spark, data_dir, output_dir, cutoffs=())
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery("moves", "2024-01-10 12:15", published="2024-01-11")],
    )
    events_df = loads.upsert_events(spark, data_dir, output_dir, cutoffs=())
    assert values(events_df, "link", "last_run") == [
        ("moves", 1),
        ("moves", 2),
        ("stays", 2),
    ]
    assert values(
        spark.read.parquet(f"{output_dir}/merged_events/*-patch-2"), "link"
    ) == ["moves", "moves"]
