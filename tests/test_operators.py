import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    length,
    lit,
    sort_array,
    spark_partition_id,
)

from feedlake.operators import joins
from feedlake.operators.bloom import build_bloom_filter, filter_definitely_absent
from feedlake.operators.components import connected_components
from feedlake.operators.incremental import (
    filter_above_high_water_mark,
    get_new_rows,
    upsert,
)
from feedlake.operators.joins import join_null_safe, join_salted
from feedlake.operators.ordered import (
    collapse_runs,
    with_previous_value,
    with_preceding_sum,
)
from feedlake.operators.word_lookup import WordLookup
from tests.support import assert_same_rows, create_df, values


@pytest.fixture(scope="module")
def sequence() -> list[tuple]:
    """Return time-ordered (key, time, state) rows, skewed so that about half share one hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 5 + [f"rare-{i}" for i in range(25)]
    return [
        (rng.choice(keys), time, rng.choice([1, 1, 1, 1, 2, None]))
        for time in range(400)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


@pytest.mark.parametrize("block_rows", [1, 8, 1024])
def test_collapse_runs_is_independent_of_block_size(spark, sequence, block_rows):
    expected = []
    for key, rows in group_by_key(sequence).items():
        runs = [
            [time for _, time, _ in run] for _, run in groupby(rows, lambda row: row[2])
        ]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [None]]), start=1
        ):
            times = {"first": run[0], "last": run[-1], "next": next_run[0]}
            expected.append(
                {"key": key, "run": run_number, "weight": len(run), **times}
            )
    rows = create_df(spark, sequence, "key string, time int, state int").repartition(5)
    runs = collapse_runs(
        rows, ["key"], ["time"], col("state"), col("time"), lit(1), block_rows
    )
    assert_same_rows(runs, expected)


def test_previous_value_is_carried_across_blocks(spark, sequence):
    expected = [
        {"key": key, "time": row[1], "previous": prev_row and prev_row[1]}
        for key, rows in group_by_key(sequence).items()
        for prev_row, row in zip([None, *rows], rows)
    ]
    df = create_df(spark, sequence, "key string, time int, state int").repartition(5)
    assert_same_rows(
        with_previous_value(df, ["key"], ["time"], "time", block_rows=8), expected
    )


def test_preceding_sum_is_carried_across_blocks(spark, sequence):
    expected = [
        {
            "key": key,
            "time": time,
            "below": sum(r[1] for r in rows if r[1] < time),
            "total": sum(r[1] for r in rows),
        }
        for key, rows in group_by_key(sequence).items()
        for _, time, _ in rows
    ]
    df = create_df(spark, sequence, "key string, time int, state int").drop("state")
    assert_same_rows(
        with_preceding_sum(df, ["key"], floor(col("time") / 50), "time", "time"),
        expected,
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    chain = list(range(60))
    star = list(range(100, 130))
    random.Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((100, node) for node in star[1:]),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    components_df = connected_components(create_df(spark, edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(members_df, "nodes") == [sorted(chain), star, [200, 201], [300]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000).select("id", col("id").cast("string").alias("link"))
    bloom_filter = build_bloom_filter(df.filter("id < 20000"), "link", 20_000)
    absent_ids = values(filter_definitely_absent(df, "link", bloom_filter), "id")
    assert min(absent_ids) >= 20_000 and len(absent_ids) >= 9_950
    assert bloom_filter.agg(F.sum(length("bitmap"))).first()[0] < 3 * 20_000


@pytest.mark.parametrize("max_inline_words", [100, 2])
def test_word_lookup_matches_in_inline_and_join_modes(spark, max_inline_words):
    lookup_df = create_df(
        spark, [("a", 1), ('quo"te', 2), ("été", 3)], "word string, value int"
    )
    texts = [(1, ["été", "x", "a", "a"]), (2, []), (3, ['quo"te']), (4, ['quo"te'])]
    lookup = WordLookup(lookup_df, max_inline_words)
    result_df = lookup.attach(
        create_df(spark, texts, "id int, words array<string>"), "found", col("words")
    )
    assert lookup.is_inline == (max_inline_words == 100)
    assert values(result_df, "id", "found") == [
        (1, [3, None, 1, 1]),
        (2, []),
        (3, [2]),
        (4, [2]),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, [("a",), ("",), (None,)], "key string")
    right = create_df(spark, [(None,)], "key string")
    assert values(join_null_safe(left, right, ["key"], "left_anti"), "key") == ["", "a"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_broadcast_limit(
    spark, sequence, how, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    left = create_df(spark, sequence + sequence[:50], "key string, time int, state int")
    right = create_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("rare-7", 4), ("unused", 5)],
        "key string, value int",
    )
    for null_safe, plain in [
        (False, left.join(right, "key", how)),
        (True, join_null_safe(left, right, ["key"], how)),
    ]:
        salted = join_salted(left, right, ["key"], ["time"], how, null_safe=null_safe)
        assert salted.columns == plain.columns and Counter(salted.collect()) == Counter(
            plain.collect()
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    right = session.range(30_000)
    joined_df = join_salted(left, right.toDF("key"), ["key"], ["id"])
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 5_000


def test_incremental_load_modes(spark):
    target_df = create_df(
        spark, [("b", "old"), ("c", "old"), (None, "old")], "key string, value string"
    )
    batch_df = create_df(
        spark,
        [("a", "new"), ("c", "new"), ("d", "new"), (None, "new")],
        "key string, value string",
    )
    expected = [
        (None, "new"),
        (None, "old"),
        ("a", "new"),
        ("b", "old"),
        ("c", "new"),
        ("d", "new"),
    ]
    assert values(upsert(target_df, batch_df, ["key"]), "key", "value") == expected
    assert values(get_new_rows(target_df, batch_df, ["key"]), "key") == [None, "a", "d"]
    assert values(
        filter_above_high_water_mark(target_df, batch_df, "key", ""), "key"
    ) == ["d"]
    assert values(
        filter_above_high_water_mark(target_df.limit(0), batch_df, "key", "a"), "key"
    ) == ["c", "d"]
