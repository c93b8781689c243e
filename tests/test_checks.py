from collections import Counter

import pytest

from feedlake.models.dimensions import source_dimension
from feedlake.quality.checks import (
    WAREHOUSE_CHECKS,
    get_table_checks,
    not_null,
    relationship,
    run_checks,
    unique,
)
from feedlake.quality.reports import quality_report
from tests.support import add_input_file, delivery, create_df, values

CHECKS = [
    *not_null("child", "key"),
    *unique("child", "key"),
    relationship("child", "key", parent="parent"),
]


def collect_check_results(spark, child_keys: list, parent_keys: list) -> list[tuple]:
    keys_by_table = {"child": child_keys, "parent": parent_keys}
    report_df = run_checks(
        CHECKS,
        lambda table: create_df(
            spark, [(key,) for key in keys_by_table[table]], "key string"
        ),
    )
    return values(report_df, "check_name", "failures", "row_count", "example")


def test_failures_are_counted_per_check_type(spark):
    assert collect_check_results(
        spark, ["b", "b", "b", "z", "z", "", None, None], ["b", "b", "unused", None]
    ) == [
        ("not_null", 2, 8, None),
        ("relationships", 3, 8, ""),
        ("unique", 2, 8, "b"),
    ]


def test_empty_table_passes_all_checks(spark):
    assert collect_check_results(spark, [], ["a"]) == [
        (kind, 0, 0, None) for kind in ("not_null", "relationships", "unique")
    ]


def test_warehouse_declares_29_checks():
    assert Counter(check.kind for check in WAREHOUSE_CHECKS) == {
        "not_null": 21,
        "unique": 6,
        "relationships": 2,
    }


def test_quality_report_can_check_single_table(spark, data_dir):
    add_input_file(
        data_dir, "feed_staging", [delivery("a", source=None), delivery("b")]
    )
    report_df = quality_report(spark, data_dir, "build_events")
    assert values(report_df, "table_name") == ["build_events"] * 8
    assert values(
        report_df.filter("NOT passed"), "column_name", "check_name", "failures"
    ) == [("source_id", "not_null", 1)]


def test_table_without_checks_raises_error():
    with pytest.raises(ValueError, match="no checks"):
        run_checks(get_table_checks("misspelt"), read=None)


def test_duplicate_dimension_row_causes_duplicate_events(spark, data_dir, monkeypatch):
    def build_duplicated_dimension(*tables):
        return source_dimension(*tables).union(source_dimension(*tables))

    monkeypatch.setattr(
        "feedlake.quality.reports.source_dimension", build_duplicated_dimension
    )
    add_input_file(data_dir, "feed_staging", [delivery("a"), delivery("b")])
    failed_df = quality_report(spark, data_dir).filter("NOT passed")
    assert values(failed_df, "column_name", "failures") == [
        ("event_id", 2),
        ("source_id", 1),
    ]
