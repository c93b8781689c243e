"""Tests for archiving, salvage, reconciliation and repair. Malformed files and messages are synthetic."""

import json
from pathlib import Path

import pytest

from feedlake import commands
from feedlake.plans.archiving import archive_staging
from feedlake.plans.producer import Producer
from feedlake.plans.reconciliation import reconcile_ledger
from feedlake.plans.repairs import repair_warehouse
from feedlake.plans.salvage import closed_array, salvage_landing_files
from feedlake.streaming.loader import Loader
from tests.support import (
    add_input_file,
    assert_same_rows,
    delivery,
    read_input_rows,
    padded_poll,
    message,
    try_parse_json,
    poll,
    stopped_before_commit,
    get_nested_text,
    utc,
    values,
)


def recover_array_elements(text: str) -> list:
    parsed_prefixes = (
        try_parse_json(text[:end] + "]", list)
        for end in range(len(text), 0, -1)
        if text[end - 1] == "}"
    )
    return next((elements for elements in parsed_prefixes if elements is not None), [])


@pytest.mark.parametrize("dies", [False, True], ids=["in one run", "after dying"])
def test_archiving_retains_latest_row_per_link_without_data_loss(
    spark, data_dir, output_dir, dies
):
    expired_rows = [
        delivery("a", "2024-01-01"),
        *[delivery("b", "2024-01-01")] * 3,
        ("1", "broken", utc("2024-01-01"), None),
    ]
    add_input_file(
        data_dir,
        "feed_staging",
        [*expired_rows, delivery("a", "2024-01-31"), delivery("a", "2024-03-01")],
    )
    if dies:
        with stopped_before_commit("staging", after=1):
            archive_staging(spark, data_dir, output_dir)
    for _ in range(2):
        counts_df = archive_staging(spark, data_dir, output_dir)
        assert values(counts_df, "kept_count", "archived_count") == [
            (1, 0),
            (1, 0),
            (2, 3),
        ]
    staging = Loader(spark, output_dir).staging
    combined_df = staging.read().union(
        spark.read.parquet(f"{output_dir}/staging_archive/0*").drop("staging_version")
    )
    assert_same_rows(
        combined_df.drop("file_path"), read_input_rows(data_dir, "feed_staging")
    )
    assert len(staging.superseded_folders()) == dies
    assert (
        sum(
            values(
                commands.archive(spark, output_dir, retention_days=0), "archived_count"
            )
        )
        == 4
    )


def test_closed_array_ends_at_last_complete_object_for_any_truncation():
    full_json = json.dumps(
        [{"a": '}]"\\'}, 7, {"b": {"c": [{}]}}, [{}], {}, None], indent=1
    )
    for text in [
        *(full_json[:end] for end in range(len(full_json))),
        "[{}] junk}",
        "[{} {}]",
        "{}",
        "[{},,{}",
        '[{},{"a":01}',
    ]:
        assert json.loads(closed_array(text)) == recover_array_elements(text), text
    assert closed_array('[{}, {"a": NaN}') == "[{}]"


def test_salvage_stages_recoverable_messages_once(spark, tables, output_dir):
    files = {
        file["file_path"]: file for file in read_input_rows(tables, "landing_files")
    }
    malformed_files = {
        path: file
        for path, file in files.items()
        if try_parse_json(file["file_text"], list) is None
    }
    expected = [
        {
            "file_path": path,
            "position": position,
            "id": get_nested_text(element, "msg_id"),
        }
        | {
            field: get_nested_text(element, "rss_entry", field)
            for field in ("link", "title")
        }
        | {"load_timestamp": file["landed_at"]}
        for path, file in malformed_files.items()
        for position, element in enumerate(
            recover_array_elements(file["file_text"]), start=1
        )
    ]
    with stopped_before_commit("salvage_history"):
        salvage_landing_files(spark, tables, output_dir)
    assert_same_rows(salvage_landing_files(spark, tables, output_dir), expected)
    assert Loader(spark, output_dir).staging.read().count() == len(expected) > 0
    history_rows = values(
        spark.read.parquet(f"{output_dir}/salvage_history/0*"),
        "file_path",
        "rescued_count",
    )
    assert history_rows == sorted(
        (path, len(recover_array_elements(file["file_text"])))
        for path, file in malformed_files.items()
    )


def test_reconciliation_resends_lost_links_once_and_adds_untracked_links_to_ledger(
    spark, data_dir, output_dir
):
    timestamp = utc("2024-04-01")
    add_input_file(
        data_dir,
        "seen_links",
        [("staged",), ("queued",), ("resent",), ("lost",), (None,)],
    )
    add_input_file(
        data_dir,
        "feed_staging",
        [delivery("staged"), delivery("staged"), delivery(None)],
    )
    valid_json = f"[{message(1, 'landed')}, {message(2, 'staged')}]"
    add_input_file(
        data_dir,
        "landing_files",
        [
            ("whole", timestamp, valid_json),
            ("cut", timestamp, f"[{message(3, 'lost')},"),
        ],
    )
    bodies = [message(4, "queued"), message(5, "lost")[:-1]]
    add_input_file(
        data_dir,
        "queue_messages",
        [(n, "queue", timestamp, body) for n, body in enumerate(bodies)],
    )
    latest_poll = poll(1, "2024-04-02", "only polled", "resent", "resent", "queued")
    add_input_file(
        data_dir, "feed_polls", [latest_poll, poll(2, "2024-04-01", "resent")]
    )
    with stopped_before_commit("lost_links"):
        reconcile_ledger(spark, data_dir, output_dir)

    assert values(
        reconcile_ledger(spark, data_dir, output_dir),
        "link",
        "status",
        "in_ledger",
        "position",
    ) == [
        ("landed", "landed", False, None),
        ("lost", "lost", True, None),
        ("queued", "queued", True, None),
        ("resent", "resent", True, 2),
        ("staged", "staged", True, None),
    ]
    producer = Producer(spark, output_dir)
    assert [
        json.loads(body)["msg_id"] for body in values(producer.outbox.read(), "body")
    ] == ["1-2"]
    assert values(producer.ledger.read(), "link") == [
        None,
        "landed",
        "lost",
        "queued",
        "resent",
        "staged",
    ]
    assert values(
        spark.read.parquet(str(max(Path(output_dir, "lost_links").glob("0*")))), "link"
    ) == ["lost"]


def test_reconciliation_resends_latest_entry_across_slices(
    spark, data_dir, output_dir, parsed_slices
):
    add_input_file(data_dir, "seen_links", [("always",), ("7",)])
    add_input_file(
        data_dir,
        "feed_polls",
        [padded_poll(n, f"2024-01-01 00:{n:02d}", "always", str(n)) for n in range(40)],
    )
    actual = values(
        reconcile_ledger(spark, data_dir, output_dir),
        "link",
        "status",
        "poll_id",
        "position",
    )
    assert actual == [("7", "resent", 7, 2), ("always", "resent", 39, 1)]
    assert parsed_slices.value == 40
