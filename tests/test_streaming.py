import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake.operators.word_lookup import MAX_INLINE_WORDS
from feedlake.streaming import articles, messages, monitors
from tests.support import (
    add_input_file,
    assert_same_rows,
    backdate,
    delivery,
    read_input_rows,
    collect_records,
    run_specification,
    stopped_before_commit,
    utc,
    values,
)

# Maps each streaming job to (source table, last table written in a micro-batch).
STREAMS = {
    articles.stream_latest_articles: ("feed_staging", "latest_articles"),
    articles.stream_source_daily: ("feed_staging", "live_source_daily_links"),
    monitors.stream_negative_alerts: ("feed_staging", "negative_alerts"),
    monitors.stream_hourly_volume: ("feed_staging", "hourly_volume"),
    monitors.stream_source_bursts: ("feed_staging", "source_bursts"),
    messages.stream_score_messages: ("queue_messages", "unscorable_messages"),
    messages.stream_queue_health: ("queue_messages", "queue_health"),
}


def split_into_random_halves(data_dir: str, table_name: str) -> list:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    indices = random.Random(11).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[::2]), table.take(indices[1::2])]


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_independent_of_row_order_batching_file_age_and_crash(
    spark, tiny_tables, data_dir, output_dir, job
):
    source_table, last_sink_table = STREAMS[job]
    first_batch, second_batch = split_into_random_halves(tiny_tables, source_table)
    add_input_file(data_dir, source_table, first_batch)
    job(spark, data_dir, output_dir)
    backdate(add_input_file(data_dir, source_table, second_batch), days=8)
    with stopped_before_commit(last_sink_table):
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_specification(job.__name__, data_dir)
    )


def test_new_links_are_emitted_exactly_once_across_restarts(
    spark, tables, data_dir, output_dir
):
    add_input_file(
        data_dir, "seen_links", pq.read_table(f"{tables}/seen_links.parquet")
    )
    for batch in split_into_random_halves(tables, "feed_staging"):
        add_input_file(data_dir, "feed_staging", batch)
        output_df = articles.stream_new_links(spark, data_dir, output_dir)
    delivered = {
        tuple(row[c] for c in output_df.columns)
        for row in collect_records(run_specification("build_base", tables))
    }
    unseen_links = {link for link, *_ in delivered} - {
        row["link"] for row in read_input_rows(tables, "seen_links")
    }
    rows = values(output_df, *output_df.columns)
    assert set(rows) <= delivered
    assert (
        len(rows) == len(unseen_links) and {link for link, *_ in rows} == unseen_links
    )


def test_superseded_article_is_retracted_and_stale_delivery_is_ignored(
    spark, data_dir, output_dir
):
    for loaded_at, source in [
        ("2024-01-11", "First"),
        ("2024-01-12", None),
        ("2024-01-10", "Older"),
    ]:
        add_input_file(
            data_dir, "feed_staging", [delivery(None, loaded_at, source=source)]
        )
        daily_df = articles.stream_source_daily(spark, data_dir, output_dir)
    assert values(daily_df, "source_id", "total_count") == [(None, 1)]


def test_alert_is_retracted_when_negative_share_drops_below_threshold(
    spark, data_dir, output_dir
):
    add_input_file(
        data_dir, "feed_staging", [delivery(loaded="2024-01-10 05:59", title="bad")] * 3
    )
    assert monitors.stream_negative_alerts(spark, data_dir, output_dir).count() == 4
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(loaded="2024-01-10 06:00", title="good")] * 4,
    )
    alerts_df = monitors.stream_negative_alerts(spark, data_dir, output_dir)
    assert values(alerts_df, "window_start", "negative_pct") == [
        (utc("2024-01-09 06:00"), 100)
    ]


@pytest.mark.parametrize(
    "job", [monitors.stream_negative_alerts, monitors.stream_hourly_volume]
)
def test_monitors_support_lexicon_too_large_to_inline(spark, data_dir, job):
    add_input_file(
        data_dir,
        "polarity_lexicon",
        [(f"w{n}", Decimal("0.5"), None) for n in range(MAX_INLINE_WORDS + 1)],
    )
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(title=title) for title in ("bad", "bad", "so bad", "good", None)],
    )
    expected = run_specification(job.__name__, data_dir)
    assert set(expected["negative_count"].to_pylist()) == {3}
    assert_same_rows(job(spark, data_dir), expected)


def test_late_data_does_not_retract_alert_for_closed_window(
    spark, data_dir, output_dir
):
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(title="bad")] * 3 + [delivery(loaded="2024-02-01")],
    )
    monitors.stream_negative_alerts(spark, data_dir, output_dir, close_after="7 days")
    add_input_file(data_dir, "feed_staging", [delivery(title="good")] * 4)
    assert (
        monitors.stream_negative_alerts(
            spark, data_dir, output_dir, close_after="7 days"
        ).count()
        == 4
    )


def test_late_delivery_merges_adjacent_bursts(spark, data_dir, output_dir):
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(loaded=f"2024-01-10 {t}") for t in ("01:00", "05:00", "07:00:01")],
    )
    assert monitors.stream_source_bursts(spark, data_dir, output_dir).count() == 3
    add_input_file(
        data_dir, "feed_staging", [delivery(loaded="2024-01-10 03:00", title=None)]
    )
    bursts_df = monitors.stream_source_bursts(spark, data_dir, output_dir)
    assert values(bursts_df, "last_loaded", "delivery_count", "untitled_count") == [
        (utc("2024-01-10 05:00"), 3, 1),
        (utc("2024-01-10 07:00:01"), 1, 0),
    ]


def test_early_and_late_deliveries_are_quarantined(spark, data_dir, output_dir):
    times = [
        "2024-01-09T11:59:59",
        "2024-01-09T12:00:00",
        "2024-01-11T12:00:00",
        "2030-01-01",
    ]
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery(loaded="2024-01-10 12:00", published=time) for time in times],
    )
    assert (
        sum(
            values(
                monitors.stream_hourly_volume(spark, data_dir, output_dir),
                "total_count",
            )
        )
        == 2
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/untimely_deliveries/*-append-*")
    assert values(quarantined_df, "timing") == ["early", "late"]


def test_every_message_is_either_scored_or_quarantined(spark, tables, output_dir):
    scored = values(
        messages.stream_score_messages(spark, tables, output_dir), "message_no"
    )
    quarantined = values(
        spark.read.parquet(f"{output_dir}/unscorable_messages/*-append-*"), "message_no"
    )
    assert sorted(scored + quarantined) == sorted(
        row["message_no"] for row in read_input_rows(tables, "queue_messages")
    )
