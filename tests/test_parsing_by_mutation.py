"""Fuzz tests that compare the JSON and date parsers with Python's standard library on randomly mutated inputs."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest

from feedlake.functions.feed_dates import ZONE_OFFSETS, with_parsed_published_time
from feedlake.functions.json_text import ENTRY_TYPE, VARIANT_SETTINGS, parse_strict_json
from feedlake.session import default_settings
from feedlake.streaming.messages import with_message_entry
from tests.support import (
    entry,
    create_df,
    message,
    try_parse_json,
    collect_records,
    get_nested_text,
)


def generate_mutations(seeds: list[str], alphabet: str) -> list[tuple[str]]:
    """Return all prefixes and suffixes of the seeds, plus copies with up to three random single-character edits."""
    rng = random.Random(8)
    mutations = {
        part
        for text in seeds
        for i in range(len(text))
        for part in (text[:i], text[i:])
    }
    for _ in range(8_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return [(text,) for text in sorted(mutations)]


def generate_injection_payloads() -> list[tuple[str]]:
    """Return valid JSON values with suffixes that try to close and reopen any wrapper added by the parser."""
    trailers = ["", ",null", ',"seal":null']
    closings = ["", "]", "}", "]}", "}}"]
    reopenings = [
        "",
        ',"z":[1',
        ',"z":{"y":1',
        ',"value":@',
        ',"pair":[@',
        ',"seal":{"value":@',
        ',"salvaged":null',
    ]
    combinations = product(
        [json.dumps(entry()), message(1), f"[{message(1)}]"],
        trailers,
        closings,
        reopenings,
    )
    return [("".join(parts).replace("@", parts[0]),) for parts in combinations]


@pytest.fixture(scope="module")
def json_texts(spark):
    seeds = [
        json.dumps(entry(title={"a": [1, None]})),
        message(1, extra=[{}]),
        f"[{message(1)}, null, 2]",
    ]
    seeds += [
        '{"title":"a","x":[1]}',
        '{"rss_entry":{"link":"a"}}',
        '{"rss_entry":[{}]}',
        "[{},[]]",
    ]
    return create_df(
        spark,
        generate_mutations(seeds, "{}[]\",:\\ \n1a'") + generate_injection_payloads(),
        "body string",
    )


@pytest.mark.parametrize(
    "data_type, kind",
    [(ENTRY_TYPE, dict), ("map<string, string>", dict), ("array<variant>", list)],
    ids=["entry", "object", "array"],
)
def test_strict_json_accepts_valid_and_rejects_invalid_input(
    spark, json_texts, data_type, kind
):
    parsed_df = json_texts.select(
        "body", parse_strict_json("body", data_type).alias("value")
    )
    with default_settings(spark, VARIANT_SETTINGS):
        rows = collect_records(
            parsed_df.selectExpr("body", "value IS NOT NULL AS accepted")
        )
    assert [
        row
        for row in rows
        if row["accepted"] != (try_parse_json(row["body"], kind) is not None)
    ] == []


def test_message_is_flagged_broken_iff_entry_object_is_missing(json_texts):
    for row in collect_records(with_message_entry(json_texts)):
        payload = (try_parse_json(row["body"], dict) or {}).get("rss_entry")
        assert (row["is_broken"], row["link"]) == (
            not isinstance(payload, dict),
            get_nested_text(payload, "link"),
        ), row["body"]


def parse_reference_time(text: str) -> tuple[datetime | None, datetime | None]:
    rfc = re.fullmatch(
        r"(?:(?:Mon|Sat), )?(\d\d? \w{3} \d{4} \d\d:\d\d:\d\d) ([+-]\d{4}|[A-Z]{3})",
        text.strip(" "),
    )
    iso = re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text.strip(" "),
    )
    try:
        if rfc:
            parsed = datetime.strptime(
                f"{rfc[1]} {ZONE_OFFSETS.get(rfc[2], rfc[2])}", "%d %b %Y %H:%M:%S %z"
            )
        else:
            parsed = datetime.fromisoformat(iso[0] if iso else "")
    except ValueError:
        return None, None
    local_time = parsed.replace(tzinfo=None)
    return (local_time - (parsed.utcoffset() or timedelta())).replace(
        tzinfo=UTC
    ), local_time


def test_date_parsing_matches_python_reference(spark):
    seeds = [
        "Mon, 01 Jan 2024 10:00:00 +0200",
        "Sat, 29 Feb 2020 23:59:59 EST",
        "9 Dec 1969 00:30:00 -0945",
    ]
    seeds += [
        "2024-01-31T23:00:50.125-05:30",
        "2024-02-29T10:00:00Z",
        "2024-12-01T00:00:00",
        "2023-02-28",
    ]
    rows = collect_records(
        with_parsed_published_time(
            create_df(
                spark,
                generate_mutations(seeds, "0123456789 :-+.TZ"),
                "published string",
            )
        )
    )
    assert sum(row["stated_at"] is not None for row in rows) > 300
    assert [
        row
        for row in rows
        if (row["stated_at"], row["stated_local"])
        != parse_reference_time(row["published"])
    ] == []
