"""Tests for the consumer, loader, compaction and end-to-end ingestion. Malformed messages and files are synthetic."""

import json
import signal
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from feedlake import commands
from feedlake.plans import compaction
from feedlake.plans.ingestion import (
    ingest,
    ingest_feeds_to_staging,
    landing_to_dashboard,
)
from feedlake.schemas import ENTRY_FIELDS
from feedlake.session import default_settings
from feedlake.sources.inputs import stream_input
from feedlake.sources.landing import messages_of
from feedlake.streaming.consumer import Consumer, land_queue_batches
from feedlake.streaming.loader import Loader
from tests import by_hand
from tests.support import (
    add_input_file,
    assert_same_rows,
    backdate,
    create_df,
    read_input_rows,
    message,
    try_parse_json,
    poll,
    collect_records,
    stopped_before_commit,
    get_nested_text,
    utc,
    values,
    while_running,
)


def queued(message_numbers: range, received_at: str) -> list[tuple]:
    return [
        (number, "queue", utc(received_at), message(number))
        for number in message_numbers
    ]


def test_consumer_lands_json_objects_and_rejects_other_messages(
    spark, tables, output_dir
):
    landed_df = land_queue_batches(spark, tables, output_dir)
    expected = []
    rejected = []
    for row in read_input_rows(tables, "queue_messages"):
        if (body := try_parse_json(row["body"], dict)) is None:
            rejected.append(row["message_no"])
        else:
            fields = {
                field: get_nested_text(body, "rss_entry", field)
                for field in ENTRY_FIELDS
            }
            expected.append(
                {
                    "load_date": row["received_at"].date(),
                    "msg_id": get_nested_text(body, "msg_id"),
                    **fields,
                }
            )
    assert_same_rows(landed_df.drop("file_name"), expected)
    assert values(Consumer(spark, output_dir).rejected.read(), "message_no") == sorted(
        rejected
    )


def test_landing_files_are_partitioned_by_date_with_at_most_100_messages(
    spark, data_dir, output_dir
):
    add_input_file(
        data_dir, "queue_messages", queued(range(250), "2024-04-01 23:59:59")
    )
    land_queue_batches(spark, data_dir, output_dir)
    add_input_file(
        data_dir, "queue_messages", queued(range(250, 260), "2024-04-02 00:00")
    )
    assert sorted(
        map(int, values(land_queue_batches(spark, data_dir, output_dir), "msg_id"))
    ) == list(range(260))
    files = Path(output_dir, "landing").glob("load_date=*/*/part-*")
    sizes = Counter(
        (file.parent.parent.name[-5:], len(json.loads(file.read_text())))
        for file in files
    )
    assert sizes == {("04-01", 100): 2, ("04-01", 50): 1, ("04-02", 10): 1}


@pytest.mark.parametrize("stop_signal", [signal.SIGINT, signal.SIGTERM])
def test_consumer_flushes_pending_messages_on_shutdown_signal(
    spark, data_dir, output_dir, monkeypatch, stop_signal
):
    def enqueue_and_raise_signal(query, timeout):
        monkeypatch.undo()
        add_input_file(data_dir, "queue_messages", queued(range(3, 5), "2024-04-01"))
        signal.raise_signal(stop_signal)

    add_input_file(data_dir, "queue_messages", queued(range(3), "2024-04-01"))
    monkeypatch.setattr(StreamingQuery, "awaitTermination", enqueue_and_raise_signal)
    assert values(
        land_queue_batches(spark, data_dir, output_dir, keep_running=True), "msg_id"
    ) == list("01234")


def test_consumer_rejects_json_injection_and_lands_rest_of_batch(
    spark, data_dir, output_dir
):
    injection_row = (99, "queue", utc("2024-04-01"), '{"msg_id":"x"},null],"z":[1')
    add_input_file(
        data_dir, "queue_messages", [*queued(range(99), "2024-04-01"), injection_row]
    )
    assert land_queue_batches(spark, data_dir, output_dir).count() == 99
    assert values(Consumer(spark, output_dir).rejected.read(), "message_no") == [99]


def test_consumer_flushes_full_batch_immediately_and_partial_batch_on_timeout(
    spark, data_dir, output_dir
):
    now = [0]
    consumer = Consumer(spark, output_dir, clock=lambda: now[0])

    def count_messages_per_file() -> list[int]:
        return sorted(
            len(json.loads(file.read_text()))
            for file in Path(consumer.area.path).rglob("part-*")
        )

    def run_scenario():
        yield lambda: consumer.area.flush_number == 1
        assert count_messages_per_file() == []
        add_input_file(data_dir, "queue_messages", queued(range(60, 130), "2024-04-01"))
        yield lambda: count_messages_per_file() == [100]
        now[0] = 900
        yield lambda: count_messages_per_file() == [30, 100]

    add_input_file(data_dir, "queue_messages", queued(range(60), "2024-04-01"))
    with while_running(run_scenario()):
        consumer.run(stream_input(spark, data_dir, "queue_messages"), keep_running=True)
    assert sorted(
        map(int, values(land_queue_batches(spark, data_dir, output_dir), "msg_id"))
    ) == list(range(130))


@pytest.mark.parametrize(
    "last_rename", ["flushes", "output"], ids=["before its commit", "after its commit"]
)
def test_files_from_interrupted_flush_are_loaded_once(
    spark, data_dir, output_dir, last_rename
):
    add_input_file(data_dir, "queue_messages", queued(range(1), "2024-04-01"))
    with stopped_before_commit(last_rename):
        land_queue_batches(spark, data_dir, output_dir)
    land_queue_batches(spark, data_dir, output_dir)
    loader = Loader(spark, output_dir)
    loader.load_folder(Consumer(spark, output_dir).area.path)
    assert values(loader.staging.read(), "id") == ["0"]


def test_loader_loads_valid_files_once_and_skips_malformed_files(
    spark, tables, output_dir
):
    for _ in range(2):
        loader = Loader(spark, output_dir)
        loader.load_notices(stream_input(spark, tables, "landing_files"))
    assert_same_rows(
        by_hand.with_canonical_entries(collect_records(loader.loaded_messages())),
        by_hand.loaded_messages(tables),
    )
    files = read_input_rows(tables, "landing_files")
    malformed_paths = {
        file["file_path"]
        for file in files
        if try_parse_json(file["file_text"], list) is None
    }
    assert values(
        loader.history.read().filter("status = 'skipped'"), "file_path"
    ) == sorted(malformed_paths)


def test_loader_ignores_duplicate_file_notification_in_later_batch(
    spark, data_dir, output_dir
):
    loader = Loader(spark, output_dir)
    for _ in range(2):
        add_input_file(
            data_dir,
            "landing_files",
            [("a.json", utc("2024-04-01"), f"[{message(1)}, {message(1)}]")],
        )
        loader.load_notices(stream_input(spark, data_dir, "landing_files"))
    assert values(loader.staging.read(), "id") == ["1", "1"]


def test_loader_discovers_new_files_after_crash(spark, tmp_path, output_dir):
    partition_dir = tmp_path / "landing" / "2024-04-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "first.json").write_text(
        f'[\n  {message(1)},\n  {{"msg_id": 0, "msg_id": 2}}\n]'
    )
    (partition_dir / "cut.json").write_text(f"[{message(9)},")
    loader = Loader(spark, output_dir)
    with stopped_before_commit("load_history"):
        loader.load_folder(str(partition_dir.parent))
    (partition_dir / "second.json").write_text(f"[{message(3)}]")
    loader.load_folder(str(partition_dir.parent))
    assert values(loader.staging.read(), "id") == ["1", "2", "3"]
    assert values(loader.history.read(), "status") == ["loaded", "loaded", "skipped"]


def test_load_history_includes_old_and_empty_files(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batches = [
        {"a b+é%.json": f"[{message(1)}]", "none.json": ""},
        {"old.json": f"[{message(2)}]"},
        {"void": ""},
    ]
    with default_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "3"}
    ):
        for batch_index, files in enumerate(batches):
            for name, text in files.items():
                (landing_dir / name).write_text(text)
                backdate(landing_dir / name, days=8 * batch_index)
            history_df = commands.load(spark, str(landing_dir), output_dir)
    assert values(history_df, "status") == ["loaded", "loaded", "skipped", "skipped"]
    assert values(Loader(spark, output_dir).staging.read(), "id") == ["1", "2"]


def test_loader_records_each_file_once_when_interrupted_after_listing(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    loader = Loader(spark, output_dir)
    landing_dir.mkdir()
    for name in "abcd":
        (landing_dir / name).write_text("" if name == "b" else "[]")
        if name == "b":
            with stopped_before_commit("staging"):
                loader.load_folder(str(landing_dir))
            for offset_file in ("1", ".1.crc"):
                Path(
                    output_dir, "checkpoints", "loader", "offsets", offset_file
                ).unlink()
        else:
            loader.load_folder(str(landing_dir))
    assert values(loader.history.read(), "status") == ["loaded"] * 3 + ["skipped"]


def test_continuous_ingestion_processes_each_poll_once(spark, data_dir, output_dir):
    staging = Loader(spark, output_dir).staging

    def run_scenario():
        yield lambda: staging.read().count() == 1
        add_input_file(
            data_dir,
            "feed_polls",
            [
                poll(1, "2024-01-01", "not parsed again"),
                poll(2, "2024-01-02", "a", "b"),
            ],
        )
        yield lambda: staging.read().count() > 1

    add_input_file(data_dir, "feed_polls", [poll(1, "2024-01-01", "a")])
    with while_running(run_scenario()):
        staged_df = commands.ingest(spark, data_dir, output_dir, every="1 second")
    assert values(staged_df, "id") == ["1-1", "2-2"]


def test_ingestion_stages_entries_unchanged_and_is_idempotent(
    spark, tables, output_dir
):
    expected = [
        {field: entry[field] for field in ENTRY_FIELDS}
        | {"load_timestamp": entry["polled_at"], "load_date": entry["polled_at"].date()}
        for entry in by_hand.expected_sent_entries(tables)
    ]
    assert_same_rows(
        ingest_feeds_to_staging(spark, tables, output_dir)
        .filter("id IS NOT NULL")
        .drop("id"),
        expected,
    )
    assert_same_rows(
        ingest_feeds_to_staging(spark, tables, output_dir, restart_at=None).drop("id"),
        expected,
    )


def test_ingestion_recovers_all_entries_after_crash_before_staging_commit(
    spark, output_dir
):
    polls_df = create_df(
        spark, [poll(1, "2024-01-01", '"quoted"\n\\ 新闻', "", None)], "feed_polls"
    )
    with stopped_before_commit("staging"):
        ingest(polls_df, output_dir)
    staged_df = ingest(polls_df, output_dir).read()
    assert Counter(
        json.loads(entry)["link"] for entry in values(staged_df, "rss_entry")
    ) == Counter(['"quoted"\n\\ 新闻', "", None])
    assert set(values(staged_df, "feed_url")) == {"https://daily.example/feed"}


def test_compaction_limits_records_per_file_and_overwrites_only_input_partitions(
    spark, output_dir
):
    def make_landing_file(date: str, message_count: int) -> tuple:
        return (
            date,
            utc(date),
            "["
            + ",".join(
                message(number, extra=[number]) for number in range(message_count)
            )
            + "]",
        )

    compaction.compact(
        create_df(
            spark,
            [make_landing_file("2024-04-01", 5), make_landing_file("2024-04-02", 9)],
            "landing_files",
        ),
        output_dir,
        4,
    )
    compaction.compact(
        create_df(spark, [make_landing_file("2024-04-02", 2)] * 2, "landing_files"),
        output_dir,
        4,
    )
    lines_by_file = {
        file: file.read_text().splitlines()
        for file in Path(output_dir).glob("load_date=*/part-*")
    }
    assert sorted(
        (file.parent.name[-2:], len(lines)) for file, lines in lines_by_file.items()
    ) == [("01", 1), ("01", 4), ("02", 2)]
    assert all(
        json.loads(line)["rss_entry"]["extra"]
        for lines in lines_by_file.values()
        for line in lines
    )


def test_compaction_raises_on_message_loss_and_leaves_partition_unchanged(
    spark, output_dir, monkeypatch
):
    files_df = create_df(spark, [("a", utc("2024-04-01"), "[1, 2]")], "landing_files")
    compaction.compact(files_df, output_dir)
    monkeypatch.setattr(
        compaction, "messages_of", lambda parsed_df: messages_of(parsed_df).limit(1)
    )
    with pytest.raises(compaction.MessageLossError, match="2 landed, 1 written"):
        compaction.compact(files_df, output_dir)
    assert values(spark.read.text(output_dir), "value") == ["1", "2"]
