"""Analytics tests for edge cases and data volumes that the sample tables do not cover."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import combinations

import pytest

from feedlake.analytics import cooccurrence, trends
from feedlake.analytics.attribution import compute_weekly_tone_effects
from feedlake.analytics.cooccurrence import TitleKeywords
from feedlake.analytics.sources import build_source_leaderboard
from feedlake.analytics.watchlist import with_watched_topics
from feedlake.plans.first_loads import build_source_dim
from feedlake.plans.warehouse import Warehouse
from feedlake.scoring.jobs import score_sentiment
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    run_specification,
    values,
)

START = date(2024, 1, 1)


def days(spark, *rows):
    """Build daily aggregates for one source from (day offset, article count, tone sum, non-neutral count) rows."""
    dated_rows = [("source", START + timedelta(day), *sums) for day, *sums in rows]
    return create_df(
        spark,
        dated_rows,
        "source_id string, date date, articles long, tone long, polar long",
    )


@pytest.mark.parametrize(
    "tile_keywords, inline_words", [(3, 100), (128, 100), (128, 2)]
)
def test_pair_counts_are_independent_of_tiling_and_lookup_strategy(
    spark, monkeypatch, tile_keywords, inline_words
):
    monkeypatch.setattr(
        cooccurrence,
        "WordLookup",
        partial(cooccurrence.WordLookup, max_inline_words=inline_words),
    )
    rng = random.Random(2)
    words = [letter * 3 for letter in "abcdefghijklmnop"]
    titles = [rng.sample(words, rng.randrange(12)) for _ in range(12)] * 2
    articles_df = create_df(
        spark, [(" the ".join(title) or None,) for title in titles], "title string"
    )
    pairs_df = TitleKeywords(
        articles_df, create_df(spark, [("the",)], "stop_words"), tile_keywords
    ).pairs(min_titles=3)
    counts = Counter(
        pair for title in titles for pair in combinations(sorted(title), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert values(pairs_df, "keyword_a", "keyword_b", "pair_count") == expected


def test_watch_terms_match_whole_phrases_within_one_field(spark):
    terms_df = create_df(
        spark,
        [("Solar  grid", "energy"), ("solar-grid", "energy"), ("grid", "networks")],
        "watch_terms",
    )
    rows = [
        (1, "SOLAR, grid!", None),
        (2, "solar", "grid"),
        (3, "solar grids", "lunisolar gridlock"),
    ]
    tagged_df = with_watched_topics(
        create_df(spark, rows, "id int, title string, summary string"), terms_df
    )
    assert values(tagged_df, "id", "topics") == [
        (1, ["energy", "networks"]),
        (2, ["networks"]),
        (3, []),
    ]


def test_exponential_smoothing_matches_recurrence_over_decades(spark):
    rng = random.Random(4)
    day_offsets = sorted(rng.sample(range(-3_000, 3_000), 2_000)) + [30_000]
    rows = [(day, 4, rng.randint(-4, 4), 4) for day in day_offsets]
    expected = [rows[0][2] / 4]
    for previous_row, (day, _, tone, _) in zip(rows, rows[1:]):
        decay = 0.8 ** (day - previous_row[0])
        expected.append(decay * expected[-1] + (1 - decay) * tone / 4)
    smoothed = [
        value
        for _, value in values(
            trends.apply_exponential_smoothing(days(spark, *rows)), "date", "smoothed"
        )
    ]
    assert smoothed == pytest.approx(expected, abs=1e-9)


def test_z_score_of_exactly_three_is_flagged(spark):
    anomalies_df = trends.detect_anomalies(
        days(spark, (0, 20, 0, 20), (14, 9, -9, 9), (29, 9, 9, 9))
    )
    assert values(anomalies_df, "scope", "z", "flag") == [
        ("all", -3.0, "drop"),
        ("source", -3.0, "drop"),
    ]


def test_counts_in_the_billions_do_not_overflow(spark):
    billion = 10**9
    daily_df = days(
        spark,
        *(
            (day, 20 * billion, (1 if day < 10 else -9) * billion, 10 * billion)
            for day in range(12)
        ),
    )
    flags = values(trends.detect_anomalies(daily_df), "scope", "date", "flag")
    assert [flag for *_, flag in flags] == (["none"] * 9 + ["drop"] * 2) * 2
    assert collect_records(trends.detect_change_points(daily_df))[0][
        "shift_date"
    ] == START + timedelta(10)


def test_change_point_ties_resolve_to_earliest_date(spark):
    change_points_df = trends.detect_change_points(
        days(spark, (0, 10, 1, 1), (1, 10, 8, 8), (2, 10, 1, 1))
    )
    assert values(change_points_df, "shift_date") == [START + timedelta(1)]


def test_change_point_comparison_is_exact_for_large_counts(spark):
    large_count = 10**17
    change_points_df = trends.detect_change_points(
        days(
            spark,
            (0, large_count, 1, 1),
            (1, large_count, large_count, large_count),
            (2, large_count, 0, 0),
        )
    )
    assert values(change_points_df, "shift_date") == [START + timedelta(2)]


def test_tone_change_is_decomposed_into_tone_and_mix_effects(spark):
    rows = [
        ("a", 0, 2, 2),
        (None, 6, 2, -2),
        ("a", 7, 3, 0),
        ("new", 13, 1, 1),
        ("a", 21, 5, 5),
    ]
    rows = [(source, START + timedelta(day), *sums) for source, day, *sums in rows]
    effects_df = compute_weekly_tone_effects(
        create_df(spark, rows, "source_id string, date date, articles long, tone long")
    )
    expected = [
        (None, 0, 2, 0.0, 0.5),
        ("a", 3, 2, -0.75, 0.25),
        ("new", 1, 0, 0.0, 0.25),
    ]
    assert values(effects_df, *effects_df.columns[1:]) == expected


def test_reports_from_stored_tables_match_specifications(
    spark, tiny_tables, output_dir
):
    score_sentiment(spark, tiny_tables, output_dir)
    build_source_dim(spark, tiny_tables, output_dir)
    scored_df = Warehouse(spark, output_dir).scored_articles()
    reports = {
        "source_leaderboard": build_source_leaderboard(scored_df),
        "rolling_source_sentiment": trends.compute_rolling_weekly_tone(
            trends.aggregate_daily_tone(scored_df)
        ),
    }
    for name, report_df in reports.items():
        assert_same_rows(report_df, run_specification(name, tiny_tables))
