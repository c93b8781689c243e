"""Tests for feed parsing and the producer. All documents defined here, including malformed ones, are synthetic."""

import json
from itertools import groupby

import pytest

from feedlake.plans.producer import Producer, produce_feed_messages, stream_feed_polls
from feedlake.quality.transport_audits import feed_outages, poll_yield
from feedlake.schemas import ENTRY_FIELDS
from feedlake.sources.feeds import extract_feed_entries, parse_feed_entries
from tests import by_hand
from tests.support import (
    add_input_file,
    assert_same_rows,
    create_df,
    read_input_rows,
    padded_poll,
    poll,
    stopped_before_commit,
    utc,
    values,
)


def collect_entries(spark, *bodies) -> list[tuple]:
    polls_df = create_df(
        spark,
        [(n, "url", utc("2024-01-01"), 500, body) for n, body in enumerate(bodies)],
        "feed_polls",
    )
    return values(parse_feed_entries(polls_df), "position", *ENTRY_FIELDS)


def test_rss_distinguishes_empty_and_missing_elements(spark):
    body = """<rss xmlns:media="urn:media"><channel><image><title>logo</title></image>
        <item><media:title>photo</media:title><title> A &amp;amp; B\n</title><title>second</title><link/>
              <description><![CDATA[<p>&amp;</p>]]></description></item>
        <item/></channel></rss>"""
    assert collect_entries(spark, body) == [
        (1, "A &amp; B", "<p>&amp;</p>", "", None, "Unknown"),
        (2, None, None, None, None, "Unknown"),
    ]


@pytest.mark.parametrize("namespace", ["", 'xmlns="http://www.w3.org/2005/Atom"'])
def test_atom_uses_first_alternate_link(spark, namespace):
    body = f"""<?xml version="1.0" encoding="ISO-8859-1"?><feed {namespace}><entry><title>Café</title>
        <link rel="self" href="no"/><link href="yes"/><link rel="alternate" href="later"/>
        <published>soon</published><summary/></entry><title>News</title></feed>"""
    assert collect_entries(spark, body) == [(1, "Café", "", "yes", "soon", "News")]


def test_malformed_and_malicious_documents_yield_no_entries(spark):
    rss = "<rss><channel><item><title>&e9;</title></item></channel></rss>"
    nested_entities = "".join(
        f'<!ENTITY e{level} "{f"&e{level - 1};" * 10}">' for level in range(1, 10)
    )
    xml_bomb = f'<!DOCTYPE rss [<!ENTITY e0 "ha">{nested_entities}]>{rss}'
    xxe_payload = f'<!DOCTYPE rss [<!ENTITY e9 SYSTEM "file:///made/up">]>{rss}'
    assert (
        collect_entries(
            spark,
            None,
            "",
            "<html><item/></html>",
            "<rss><channel><item/>",
            rss,
            xml_bomb,
            xxe_payload,
        )
        == []
    )


def test_entries_match_reference_implementation(spark, tables):
    assert_same_rows(
        extract_feed_entries(spark, tables), by_hand.expected_feed_entries(tables)
    )


def test_outages_match_reference_implementation(spark, tables):
    polls = sorted(
        read_input_rows(tables, "feed_polls"),
        key=lambda p: (p["feed_url"], p["polled_at"], p["poll_id"]),
    )
    expected = []
    for url, feed_polls in groupby(polls, lambda p: p["feed_url"]):
        streaks = [
            (is_success, list(streak))
            for is_success, streak in groupby(feed_polls, by_hand.is_good_poll)
        ]
        for (is_success, streak), next_streak in zip(streaks, [*streaks[1:], None]):
            if not is_success:
                outage = {
                    "feed_url": url,
                    "first_poll_id": streak[0]["poll_id"],
                    "started_at": streak[0]["polled_at"],
                    "last_failed_at": streak[-1]["polled_at"],
                    "failed_polls": len(streak),
                    "recovered_at": next_streak and next_streak[1][0]["polled_at"],
                }
                expected.append(outage)
    assert expected
    assert_same_rows(feed_outages(spark, tables), expected)


def test_poll_is_idle_with_no_new_links_and_overrun_with_only_new_links(
    spark, data_dir
):
    links_per_poll = [
        ("a", "a", "b"),
        ("b", "a"),
        (None,),
        ("b", "c"),
        ("d", "e"),
        ("a",),
    ]
    add_input_file(
        data_dir,
        "feed_polls",
        [
            poll(-n, f"2024-01-01 0{n}:00", *links)
            for n, links in enumerate(links_per_poll)
        ],
    )
    columns = ("poll_count", "link_count", "idle_polls", "overrun_polls")
    assert values(poll_yield(spark, data_dir), *columns) == [(5, 5, 2, 1)]


def test_poll_yield_counts_polls_from_every_slice(spark, data_dir, parsed_slices):
    add_input_file(
        data_dir,
        "feed_polls",
        [padded_poll(n, f"2024-01-01 00:{n:02d}", str(n // 2)) for n in range(40)],
    )
    columns = ("poll_count", "link_count", "idle_polls", "overrun_polls")
    assert values(poll_yield(spark, data_dir), *columns) == [(40, 20, 20, 19)]
    assert parsed_slices.value == 40


def test_producer_sends_new_links_once(spark, tables, output_dir):
    columns = ["poll_id", "position", "polled_at", *ENTRY_FIELDS]
    sent_df = produce_feed_messages(spark, tables, output_dir).filter(
        "msg_id IS NOT NULL"
    )
    assert_same_rows(
        sent_df.drop("msg_id"),
        [{c: row[c] for c in columns} for row in by_hand.expected_sent_entries(tables)],
    )
    assert produce_feed_messages(spark, tables, output_dir).count() == 0


def test_producer_keeps_duplicates_within_poll_and_treats_null_as_link(
    spark, output_dir
):
    producer = Producer(spark, output_dir, create_df(spark, [("seen",)], "seen_links"))
    polls = [
        poll(1, "2024-01-01 10:00", "a", "a", None, "seen"),
        poll(2, "2024-01-01 10:15", "a", "A", None),
    ]
    sent_df = producer.run(create_df(spark, polls, "feed_polls"))
    assert values(sent_df, "poll_id", "link") == [
        (1, None),
        (1, "a"),
        (1, "a"),
        (2, "A"),
    ]
    assert all(
        list(json.loads(body)["rss_entry"]) == list(ENTRY_FIELDS)
        for body in values(sent_df, "body")
    )


def test_producer_does_not_resend_after_crash_before_ledger_commit(spark, output_dir):
    polls_df = create_df(spark, [poll(1, "2024-01-01", "a", "b")], "feed_polls")
    with stopped_before_commit("ledger"):
        Producer(spark, output_dir).run(polls_df)
    restarted = Producer(spark, output_dir)
    assert restarted.run(polls_df).count() == 0
    assert (
        values(restarted.outbox.read(), "link")
        == values(restarted.ledger.read(), "link")
        == ["a", "b"]
    )


def test_poll_log_is_unaffected_by_batch_boundaries_crashes_and_duplicates(
    spark, tables, data_dir, output_dir
):
    polls = sorted(
        read_input_rows(tables, "feed_polls"), key=lambda row: row["polled_at"]
    )
    seen_links = [row["link"] for row in read_input_rows(tables, "seen_links")]
    rows = [tuple(row.values()) for row in polls]
    add_input_file(data_dir, "seen_links", [(link,) for link in seen_links])
    add_input_file(
        data_dir,
        "feed_polls",
        [row for row in rows if row[2] <= rows[len(rows) // 2][2]],
    )
    stream_feed_polls(spark, data_dir, output_dir)
    add_input_file(data_dir, "feed_polls", rows * 2)
    with stopped_before_commit("handled_polls"):
        stream_feed_polls(spark, data_dir, output_dir)

    entries = by_hand.expected_feed_entries(tables)
    sent = by_hand.expected_sent_entries(tables)
    expected = [
        {name: row[name] for name in ("poll_id", "feed_url", "polled_at")}
        | {
            "entry_count": sum(entry["poll_id"] == row["poll_id"] for entry in entries),
            "sent_count": sum(entry["poll_id"] == row["poll_id"] for entry in sent),
            "ledger_size": len(
                {
                    *seen_links,
                    *(
                        entry["link"]
                        for entry in sent
                        if entry["polled_at"] <= row["polled_at"]
                    ),
                }
            ),
        }
        for row in polls
    ]
    assert_same_rows(stream_feed_polls(spark, data_dir, output_dir), expected)
