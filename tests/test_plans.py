"""Tests for query plan properties that affect scalability, such as shuffles, predicate pushdown and column pruning."""

import re

import pytest

from feedlake import datasets
from feedlake.analytics import headlines, keywords, periods, trends, watchlist
from feedlake.functions.text import full_text
from feedlake.models import deliveries
from feedlake.operators.joins import join_null_safe
from feedlake.plans.first_loads import source_daily
from feedlake.plans.incremental_loads import open_table
from feedlake.plans.load_rules import filter_from_watermark_day
from feedlake.plans.runs import BACKFILL_CUTOFFS, plan_pending_runs
from feedlake.plans.warehouse import Warehouse
from feedlake.quality.reports import input_quality_report
from feedlake.scoring import evaluation
from feedlake.scoring.jobs import score_sentiment
from feedlake.session import materialize
from feedlake.sources.inputs import read_input, read_staging


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scored_articles_are_partially_deduplicated_before_single_shuffle(
    spark, tiny_tables, plan
):
    nodes = re.findall(
        r"Exchange|WindowGroupLimit|Join|Python",
        plan(datasets.load_scored_events(spark, tiny_tables)),
    )
    assert nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def extract_shuffled_columns(formatted_plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)


def test_link_shuffle_includes_raw_entries_but_not_parsed_text(
    spark, tiny_tables, plan
):
    (columns,) = extract_shuffled_columns(
        plan(datasets.load_scored_events(spark, tiny_tables), "formatted")
    )
    assert "rss_entry" in columns and not re.search(
        "title|summary|source|published", columns
    )


def test_get_latest_fields_does_not_shuffle_raw_entries(
    spark, tiny_tables, plan, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        deliveries, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    fields_df = deliveries.get_latest_fields(
        read_staging(spark, tiny_tables), ["published_local"]
    )
    (columns,) = extract_shuffled_columns(plan(materialized[0], "formatted"))
    assert (
        "rss_entry" not in columns and plan(fields_df).count("BroadcastHashJoin") == 2
    )


def test_daily_facts_push_down_watermark_filter(spark, tiny_tables, output_dir, plan):
    source_daily(spark, tiny_tables, output_dir)
    fact = Warehouse(spark, output_dir).table("source_daily")
    scored = score_sentiment(spark, tiny_tables, output_dir)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key",
        plan(filter_from_watermark_day(fact, scored)),
    )


@pytest.mark.parametrize(
    "job",
    [
        headlines.strongest_headlines,
        keywords.trending_keywords,
        periods.predicted_daily_trends,
        trends.forecast_source_sentiment,
        watchlist.watched_topic_trends,
        evaluation.scorer_accuracy,
    ],
)
def test_reports_avoid_redundant_parsing_cross_joins_and_python_udfs(
    spark, tiny_tables, plan, job
):
    plan_text = plan(job(spark, tiny_tables))
    assert plan_text.count("from_json(") == 2 and plan_text.count("RLIKE(") <= 1
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan_text)


def test_headline_report_prunes_summary_column(spark, tiny_tables, plan):
    assert "summary_html" not in plan(
        trends.rolling_source_sentiment(spark, tiny_tables)
    )


def test_keyword_extraction_tokenizes_text_once(spark, tiny_tables, plan):
    stop_words = read_input(spark, tiny_tables, "stop_words")
    keywords_df = keywords.with_keywords(
        datasets.articles(spark, tiny_tables), full_text(), stop_words
    )
    assert plan(keywords_df.select("keywords")).count("regexp_extract_all(") == 1


def test_incremental_run_pushes_down_load_timestamp_range(
    spark, tiny_tables, output_dir, plan
):
    events = open_table(spark, output_dir, "merged_events")
    _, second_run, _ = plan_pending_runs(
        events, tiny_tables, output_dir, BACKFILL_CUTOFFS
    )
    pushed_filters = re.search(
        "PushedFilters: .*", plan(second_run.staged, "formatted")
    ).group()
    assert (
        "GreaterThanOrEqual(load_timestamp" in pushed_filters
        and "LessThan(load_timestamp" in pushed_filters
    )


def test_join_with_unwritten_table_is_optimized_away(
    spark, tiny_tables, output_dir, plan
):
    links = read_input(spark, tiny_tables, "seen_links")
    empty = open_table(spark, output_dir, "merged_events").read()
    for how in ("left", "left_semi", "left_anti"):
        assert "Join" not in plan(join_null_safe(links, empty, ["link"], how))


def test_quality_checks_scan_each_table_once_and_prune_unchecked_columns(
    spark, tiny_tables, plan
):
    plan_text = plan(input_quality_report(spark, tiny_tables))
    assert (
        plan_text.count("FileScan") == 4
        and "file_text" not in plan_text
        and "Join" not in plan_text
    )
