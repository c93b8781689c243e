from datetime import date

import pytest

from feedlake import datasets
from feedlake.plans import first_loads
from feedlake.plans.cycle import LOAD_RULES, Cycle, QualityError, raise_on_failure
from feedlake.plans.warehouse import Warehouse
from feedlake.sources.inputs import read_input
from tests.support import (
    add_input_file,
    assert_same_rows,
    delivery,
    stopped_before_commit,
    values,
)


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def run_cycle(spark, data_dir, warehouse):
    def run(target: Warehouse = warehouse, **options: bool):
        cycle = Cycle(target, datasets.load_lexicon_scorer(spark, data_dir), **options)
        return cycle.run(read_input(spark, data_dir, "feed_staging"))

    return run


def test_failed_stage_keeps_its_output_and_skips_remaining_stages(
    data_dir, warehouse, run_cycle
):
    add_input_file(
        data_dir, "feed_staging", [delivery("a"), delivery("b", source=None)]
    )
    results = run_cycle()
    assert [result.status for result in results] == ["passed"] * 4 + ["failed"] + [
        "skipped"
    ] * 6
    assert warehouse.read("build_events").count() == 2
    assert warehouse.table("build_enriched").version() == 0
    with pytest.raises(QualityError, match=r"build_events .* not_null\(source_id\): 1"):
        raise_on_failure(results)


@pytest.mark.parametrize("incremental", [False, True], ids=["full", "incremental"])
def test_second_cycle_resumes_after_crash_without_duplicate_loads(
    data_dir, warehouse, run_cycle, incremental
):
    first_batch = [
        delivery("a", title="good"),
        delivery("b", source="Gone", published="2024-01-09"),
        delivery(None),
    ]
    add_input_file(data_dir, "feed_staging", first_batch)
    run_cycle(quarantine=True, incremental=incremental)

    second_batch = [
        delivery("a", "2024-01-11", title="bad"),
        delivery("b", "2024-01-11", published="2024-01-11"),
    ]
    add_input_file(
        data_dir,
        "feed_staging",
        [*second_batch, delivery("late", "2024-01-11"), delivery(None, "2024-01-11")],
    )
    with stopped_before_commit("fact_source_daily"):
        run_cycle(quarantine=True, incremental=incremental)
    assert warehouse.read("source_name_rollup").count() == 2
    results = run_cycle(quarantine=True, incremental=incremental)

    assert {(result.cycle, result.status) for result in results} == {(2, "passed")}
    assert (
        values(warehouse.read("quarantine_deliveries"), "reasons")
        == [["null_link"]] * 2
    )
    assert values(warehouse.read("build_source_dim"), "source_name") == [
        "Daily",
        "Gone",
    ]
    assert values(warehouse.read("build_events"), "title") == ["Plain title"] * 3 + [
        "bad"
    ]
    assert values(warehouse.read("build_enriched"), "title") == ["Plain title"] * 3 + [
        "good"
    ]
    assert values(warehouse.read("daily_trends"), "date", "total_count") == [
        (date(2024, 1, d), 1) for d in (9, 10, 11)
    ]


def test_incremental_cycles_match_full_cycles_and_catch_up_after_failure(
    spark, data_dir, tmp_path, run_cycle
):
    full = Warehouse(spark, tmp_path / "full")
    incremental = Warehouse(spark, tmp_path / "incremental")
    batches = [
        [
            delivery("edited", title="good"),
            delivery("moved", source="Gone"),
            delivery("untouched"),
        ],
        [
            delivery("edited", "2024-01-11", title=None),
            delivery("moved", "2024-01-11", published="2024-01-11"),
        ],
        [
            delivery("edited", "2024-01-12", title="bad"),
            delivery("new", "2024-01-12", published=None),
        ],
    ]
    for rows, last_status in zip(batches, ["passed", "skipped", "passed"]):
        add_input_file(data_dir, "feed_staging", rows)
        results = run_cycle(incremental, incremental=True)
        assert results == run_cycle(full) and results[-1].status == last_status
    for table in LOAD_RULES:
        assert_same_rows(incremental.read(table), full.read(table))
    assert values(
        spark.read.parquet(f"{incremental.folder}/clean/*-patch-3"), "link"
    ) == ["edited", "new"]


def test_incremental_cycle_processes_late_arriving_and_backfilled_rows(
    spark, data_dir, tmp_path, run_cycle
):
    full = Warehouse(spark, tmp_path / "full")
    incremental = Warehouse(spark, tmp_path / "incremental")
    first_batch = [
        delivery("old", "2024-01-01"),
        delivery("a", title="good"),
        delivery(None),
    ]
    late_batch = [
        delivery("b"),
        delivery(None),
        delivery("a", "2024-01-05", title="bad"),
        delivery("c", "2024-01-05"),
    ]
    for rows in (first_batch, late_batch):
        add_input_file(data_dir, "feed_staging", rows)
        assert run_cycle(incremental, quarantine=True, incremental=True) == run_cycle(
            full, quarantine=True
        )
    for table in LOAD_RULES:
        assert_same_rows(incremental.read(table), full.read(table))
    assert values(
        spark.read.parquet(f"{incremental.folder}/clean/*-patch-2"), "link"
    ) == ["a", "b", "c"]


@pytest.mark.parametrize(
    "database", [None, "default"], ids=["temporary", "in the catalog"]
)
def test_views_are_sorted_and_reflect_table_updates(
    spark, data_dir, output_dir, database
):
    warehouse = Warehouse(spark, output_dir, database)
    warehouse.publish_views()
    assert warehouse.read("source_name_rollup").count() == 0

    rows = [delivery(str(source), source=source) for source in ("a", None, "B")]
    add_input_file(
        data_dir,
        "feed_staging",
        [*rows, delivery("newer", source="a", published="2024-01-11")],
    )
    warehouse.table("source_daily").replace(first_loads.source_daily(spark, data_dir))
    warehouse.table("build_source_dim").replace(
        first_loads.build_source_dim(spark, data_dir)
    )
    for view in ("source_sentiment_view", "source_name_rollup"):
        for rows in (
            warehouse.read(view),
            spark.table(f"{database}.{view}" if database else view),
        ):
            actual = [(row.date.day, row.source_name) for row in rows.collect()]
            assert actual == [(11, "a"), (10, "B"), (10, "a"), (10, None)]

    Warehouse(spark, f"{output_dir}/another").publish_views()
    assert warehouse.read("source_name_rollup").count() == 4


def test_rollup_computes_percentages_from_summed_counts(spark, data_dir, warehouse):
    rows = [
        delivery("good", title="good", source="Small"),
        *(delivery(str(n), source="Large") for n in range(7)),
    ]
    add_input_file(data_dir, "feed_staging", rows)
    warehouse.table("source_daily").replace(first_loads.source_daily(spark, data_dir))
    warehouse.publish_views()
    assert values(
        warehouse.read("source_name_rollup"), "source_name", "positive_pct"
    ) == [(None, 12.5)]


def test_overall_daily_appends_only_rows_above_max_key(spark, data_dir, output_dir):
    add_input_file(
        data_dir, "feed_staging", [delivery("a"), delivery("b", source=None)]
    )
    first_loads.overall_daily(spark, data_dir, output_dir)
    new_rows = [
        delivery("c"),
        delivery("d", published="2024-01-11"),
        delivery("e", published="2024-01-11", source=None),
    ]
    add_input_file(data_dir, "feed_staging", new_rows)
    stored_df = first_loads.overall_daily(spark, data_dir, output_dir)
    assert values(stored_df, "date", "total_count") == [
        (date(2024, 1, day), 1) for day in (10, 10, 11)
    ]
