from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from feedlake.session import default_settings, get_shared_folder
from feedlake.sources import table as table_module
from feedlake.sources.table import Table
from tests.support import create_df, stopped_before_commit, values


@pytest.fixture
def table(spark, output_dir) -> Table:
    return Table(
        spark, f"{output_dir}/things", {"key": "string", "value": "bigint"}, ["key"]
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, list(pairs), "key string, value int")


def content(table: Table) -> list[tuple]:
    return values(table.read(), "key", "value")


def test_table_has_declared_schema_before_and_after_write(table, rows):
    assert (table.read().dtypes, content(table)) == (
        [("key", "string"), ("value", "bigint")],
        [],
    )
    table.replace(rows(("a", 1)).select("value", lit("other").alias("extra"), "key"))
    assert (table.read().dtypes, content(table)) == (
        [("key", "string"), ("value", "bigint")],
        [("a", 1)],
    )


def test_append_is_idempotent_per_step(table, rows):
    for step, value in [(1, 1), (1, 2), (3, 3), (2, 4)]:
        table.append(rows(("a", value)), step)
    assert content(table) == [("a", 1), ("a", 3)]
    assert values(table.read_appended(after_version=1), "value") == [3]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.replace(rows(("a", 1), ("b", 1)), step=1)
    with stopped_before_commit("things"):
        table.merge(rows(("b", 2), ("c", 2)), step=2)
    assert content(table) == [("a", 1), ("b", 1)]
    table.merge(rows(("b", 2), ("c", 2)), step=2)
    assert content(table) == [("a", 1), ("b", 2), ("c", 2)]


def test_replace_preserves_snapshot_isolation(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert (values(snapshot_df, "key"), content(table)) == (["a"], [("b", 2)])
    assert len(table.superseded_folders()) == 1


def test_patches_update_delete_and_reinsert_keys_and_are_compacted(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLD_AT", 3)
    is_removed = col("value") == 0
    table.patch(rows(("a", 1), ("b", 1), (None, 1), ("never", 0)), 1, is_removed)
    table.patch(rows(("a", 0), (None, 2)), 2, is_removed)
    assert content(table) == [(None, 2), ("b", 1)]
    table.patch(rows(("a", 3)), 3, is_removed)
    table.patch(rows(("b", 0)), 4, is_removed)
    assert content(table) == [(None, 2), ("a", 3)]
    assert (len(table.superseded_folders()), table.last_step()) == (4, 4)


def test_merge_on_read_joins_only_potentially_patched_rows(spark, table, rows):
    table.replace(
        spark.range(200_000)
        .selectExpr("string(id) AS key", "xxhash64(id) AS value")
        .union(rows((None, 1)))
    )
    table.patch(rows(("1", 0), ("2", 5), (None, 2)), removed=col("value") == 0)
    table.patch(rows(("2", 6), ("new", 7)))
    with mock.patch.object(
        table_module, "join_null_safe", wraps=table_module.join_null_safe
    ) as join_spy:
        current_df = table.read()
    assert values(join_spy.call_args.args[0], "key") == [None, None, "1", "1", "2", "2"]
    assert values(current_df.filter("value BETWEEN 0 AND 7"), "key", "value") == [
        (None, 2),
        ("2", 6),
        ("new", 7),
    ]
    assert current_df.count() == 200_001


def test_tiered_compaction_of_appends_preserves_incremental_reads(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLD_AT", 2)
    for step in range(7):
        version = table.version()
        table.append(rows(("a", step)), step)
        assert values(table.read_appended(version), "value") == [step]
    assert (
        content(table) == [("a", step) for step in range(7)] and table.last_step() == 6
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert values(table.read_appended(0), "value") == list(range(7))


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLD_AT", 2)
    table.replace(
        spark.range(100_000).selectExpr("string(id) AS key", "xxhash64(id) AS value")
    )
    for change in [("1", 0), ("2", 5), ("2", 6), ("3", 7)]:
        table.patch(rows(change), removed=col("value") == 0)
    assert values(table.read().filter("key IN ('1', '2', '3')"), "key", "value") == [
        ("2", 6),
        ("3", 7),
    ]
    assert (
        table.last_replaced() == 1
        and len(table.superseded_folders()) == table.version() - 2
    )


def test_table_instance_discards_only_its_own_superseded_versions(spark, table, rows):
    Table(spark, table.folder.path, table.schema).replace(rows(("earlier run", 1)))
    for value in (2, 3):
        table.replace(rows(("this run", value)))
    table.discard_own_superseded()
    assert list(table.folder.names("0*")) == ["00000001-full", "00000003-full"]


def test_concurrent_write_of_same_version_fails(table, rows):
    table.append(rows(("a", 1)))
    with mock.patch.object(
        table.folder, "names_descending", lambda _: iter([])
    ), pytest.raises(FileExistsError):
        table.append(rows(("b", 2)))
    assert content(table) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["8", "5"]
    assert [spark.conf.get(name) for name in settings] == ["8", "0"]
