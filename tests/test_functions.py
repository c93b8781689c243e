import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

from pyspark.sql.functions import array, col, length, lit

from feedlake.functions import text
from feedlake.functions.exact import fraction_sort_key, percent
from feedlake.functions.feed_dates import with_parsed_published_time
from feedlake.functions.json_text import parse_entry
from feedlake.functions.keys import event_key
from feedlake.functions.labels import score_to_label, tone
from feedlake.functions.timestamps import (
    MICROS_PER_HOUR,
    floor_time,
    whole_seconds_between,
)
from tests.support import create_df, collect_records, utc


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    """Evaluate an expression on column ``x`` and return a mapping from each input to its result."""
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}").select(
        "x", expression.alias("result")
    )
    return {row["x"]: row["result"] for row in collect_records(df)}


def test_parses_published_time_to_utc_and_local_timestamps(spark):
    expected = {
        "Mon, 01 Jan 2024 10:00:00 +0200": ("2024-01-01 08:00", "2024-01-01 10:00"),
        "Fri, 1 Jan 2024 23:30:00 EST": ("2024-01-02 04:30", "2024-01-01 23:30"),
        " 29 Feb 2024 00:00:00 -0030 ": ("2024-02-29 00:30", "2024-02-29 00:00"),
        "10 Mar 2024 02:30:00 PDT": ("2024-03-10 09:30", "2024-03-10 02:30"),
        "2024-01-01T10:00:00.25-05:00": (
            "2024-01-01 15:00:00.25",
            "2024-01-01 10:00:00.25",
        ),
        "2024-01-01T10:00:00Z": ("2024-01-01 10:00", "2024-01-01 10:00"),
        "2024-01-01T10:00:00": ("2024-01-01 10:00", "2024-01-01 10:00"),
        "1969-12-31": ("1969-12-31 00:00", "1969-12-31 00:00"),
    }
    rows = collect_records(
        with_parsed_published_time(
            create_df(spark, [(value,) for value in expected], "published string")
        )
    )
    assert {
        row["published"]: (row["stated_at"], row["stated_local"]) for row in rows
    } == {
        value: (utc(utc_time), datetime.fromisoformat(local_time))
        for value, (utc_time, local_time) in expected.items()
    }


def test_unsupported_formats_and_invalid_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "junk",
        "2024",
        "2024-1-1",
        "2023-02-29",
        "2024-01-01 10:00:00",
        "2024-01-01T25:61:00Z",
    ]
    texts += [
        "2024-01-01Z",
        "2024-01-01\n",
        "31 Apr 2024 10:00:00 GMT",
        "1 Jan 2024 10:00:00 CET",
        "1 Jan 2024 10:00",
    ]
    parsed_df = with_parsed_published_time(
        create_df(spark, [(value,) for value in texts], "published string")
    )
    assert (
        collect_records(
            parsed_df.filter("stated_at IS NOT NULL OR stated_local IS NOT NULL")
        )
        == []
    )


def test_parse_entry_returns_null_for_malformed_or_non_object_json(spark):
    # The invalid inputs are synthetic.
    invalid = [
        None,
        "",
        "null",
        '"a"',
        '[{"title": "a"}]',
        '{"title": "a"',
        '{"title": "a"} x',
        "{'title': 'a'}",
    ]
    invalid += [
        '{"title": "a"}, {"title": "b"}',
        '{"title": "a"}, {"title": "b"}]',
        '{"title": NaN}',
    ]
    assert evaluate_expression(spark, parse_entry("x"), invalid) == dict.fromkeys(
        invalid
    )


def test_parse_entry_serializes_non_string_values_as_compact_json(spark):
    (entry,) = evaluate_expression(
        spark,
        parse_entry("x"),
        ['{"title": 2024, "link": {"a": [1, true]}, "Source": "x"}'],
    ).values()
    assert entry == {
        "title": "2024",
        "summary": None,
        "link": '{"a":[1,true]}',
        "published": None,
        "source": None,
    }


def test_strip_tags_matches_reference_regex(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("<<>>a\n$", k=rng.randrange(12))) for _ in range(500)]
    assert evaluate_expression(spark, text.strip_tags("x"), texts) == {
        html: re.sub("<[^>]+>", "", html) for html in texts
    }


def test_strip_tags_handles_unclosed_tags_in_linear_time(spark):
    assert list(
        evaluate_expression(
            spark, length(text.strip_tags("x")), ["<b>" + "<" * 1_000_000]
        ).values()
    ) == [1_000_000]


def test_word_counts_by_whitespace_and_by_spaces_differ(spark):
    expected = {
        None: [0, None],
        "": [1, 1],
        " a  b ": [4, 5],
        "a\tb\nc": [3, 1],
        "a\u00a0b": [1, 1],
    }
    counts = array(text.count_words_by_whitespace("x"), text.count_words_by_spaces("x"))
    assert evaluate_expression(spark, counts, expected) == expected


def test_tokens_are_runs_of_ascii_letters(spark):
    expected = {
        None: [],
        "It's 4U2": ["it", "s", "u"],
        "naïve": ["na", "ve"],
        "\u0130t \u212aing": ["t", "ing"],
    }
    assert evaluate_expression(spark, text.tokens("x"), expected) == expected


def test_tokenize_for_model_removes_urls_digits_and_accented_letters(spark):
    expected = {
        "See HTTP://a.b/c?d NOW": ["see", "now"],
        "awww.x www ok": ["a", "www", "ok"],
        "naïve café 42": ["nave", "caf"],
        "a\u00a0b-c": ["a", "bc"],
        "": [],
    }
    assert (
        evaluate_expression(spark, text.tokenize_for_model("x"), expected) == expected
    )


def test_extract_host_returns_host_without_normalizing(spark):
    expected = {
        "https://A.example:80/x": "A.example",
        "a://b?c": "b",
        "a.example/x": None,
        "a:///b": None,
        None: None,
    }
    assert evaluate_expression(spark, text.extract_host("x"), expected) == expected


def test_event_key_truncates_utc_timestamp_to_milliseconds(spark):
    times = {
        utc("2024-03-10 05:45:00.1239"): "2024-03-10 05:45:00.123",
        utc("1969-12-31"): "1969-12-31 00:00:00.000",
    }
    expected = {
        time: md5(f"-{formatted}".encode()).hexdigest()
        for time, formatted in times.items()
    }
    assert (
        evaluate_expression(spark, event_key(lit(None), "x"), times, "timestamp")
        == expected
    )


def test_neutral_score_range_is_inclusive(spark):
    expected = {0.1: 0, 0.1000001: 1, -0.1: 0, -0.1000001: -1, 0.0: 0}
    assert (
        evaluate_expression(spark, tone(score_to_label(col("x"))), expected, "double")
        == expected
    )


def test_percent_rounds_exact_value_half_up(spark):
    expected = {
        (1, 800): "0.13",
        (1, 3): "33.33",
        (201, 20_000): "1.01",
        (10**9, 8 * 10**11 + 1): "0.12",
        (0, 0): None,
    }
    df = create_df(spark, list(expected), "part long, whole long").withColumn(
        "pct", percent(col("part"), "whole")
    )
    assert {(row["part"], row["whole"]): row["pct"] for row in collect_records(df)} == {
        pair: pct and Decimal(pct) for pair, pct in expected.items()
    }


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    base = 10**17
    pairs = [
        (base + 1, base),
        (base + 2, base + 1),
        (-base - 1, base),
        (-base - 2, base + 1),
        (-1, 3),
        (1, 3),
        (0, 5),
    ]
    sorted_df = create_df(spark, pairs, "a long, b long").orderBy(
        fraction_sort_key(col("a"), col("b"))
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_timestamp_functions_round_down_before_epoch(spark):
    df = create_df(
        spark,
        [(utc("1970-01-01"), utc("1969-12-31 23:59:59.5"))],
        "a timestamp, b timestamp",
    )
    result_df = df.select(
        whole_seconds_between("a", "b").alias("seconds"),
        floor_time("b", MICROS_PER_HOUR).alias("hour"),
    )
    assert collect_records(result_df) == [
        {"seconds": -1, "hour": utc("1969-12-31 23:00")}
    ]
