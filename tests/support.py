"""Helpers that build small inputs and compare results."""

import json
import math
import os
import re
import signal
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlake.schemas import INPUT_SCHEMAS, to_ddl
from feedlake.sources.feeds import SLICE_CHARACTERS
from feedlake.sources.files import Folder
from feedlake.specifications import load_specification


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def entry(link="a", **fields) -> dict:
    """Build a feed entry with valid defaults for any unspecified fields."""
    return {
        "title": "Plain title",
        "summary": "",
        "link": link,
        "published": "2024-01-10",
        "source": "Daily",
    } | fields


def delivery(
    link="a", loaded="2024-01-10 12:00", id="1", feed_url=None, **fields
) -> tuple:
    return id, json.dumps(entry(link, **fields)), utc(loaded), feed_url


def message(msg_id, link="a", **fields) -> str:
    return json.dumps({"msg_id": msg_id, "rss_entry": entry(link, **fields)})


def poll(poll_id: int, polled_at: str, *links: str | None) -> tuple:
    """Build a ``feed_polls`` row whose RSS document has one item per link."""
    items = "".join(
        "<item/>" if link is None else f"<item><link>{link}</link></item>"
        for link in links
    )
    return (
        poll_id,
        "https://daily.example/feed",
        utc(polled_at),
        200,
        f"<rss><channel>{items}</channel></rss>",
    )


def padded_poll(poll_id: int, polled_at: str, *links: str | None) -> tuple:
    """Build a ``poll`` row with the document padded to fill an entire parser slice."""
    *metadata, body = poll(poll_id, polled_at, *links)
    return *metadata, body + " " * SLICE_CHARACTERS


def try_parse_json(text: str | None, expected_type: type) -> dict | list | None:
    """Parse JSON, returning None if it is malformed or not of the expected type."""
    try:
        value = json.loads(text or "")
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, expected_type) else None


def get_nested_text(value: object, *keys: str) -> str | None:
    """Return the value at a nested key path as a string, or None if it is missing or null."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def extract_article_keywords(article: dict, stop_words: set[str]) -> list[str]:
    words = re.findall(
        "[A-Za-z]{3,}", f"{article['title'] or ''} {article['summary'] or ''}"
    )
    return [word.lower() for word in words if word.lower() not in stop_words]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopped_before_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash between a table's write and commit, allowing ``after`` commits first."""
    original_rename = Folder.rename
    commit_counter = count()

    def failing_rename(folder: Folder, name: str, new_name: str) -> None:
        if folder.path.endswith(f"/{table_name}") and next(commit_counter) == after:
            raise SimulatedCrash("stopped on purpose")
        original_rename(folder, name, new_name)

    with mock.patch.object(Folder, "rename", failing_rename), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def while_running(
    script: Iterator[Callable[[], bool]], seconds: int = 120
) -> Iterator[None]:
    """Wait for each condition yielded by ``script`` while a streaming query runs, then stop it with SIGTERM."""
    original_await = StreamingQuery.awaitTermination
    deadline = time.monotonic() + seconds
    pending = [lambda: True]
    queries = []

    def advance_and_await(query: StreamingQuery, timeout: int) -> bool:
        queries.append(query)
        if query is queries[0] and pending[0]:
            assert time.monotonic() < deadline, "the stream did not get there in time"
            if pending[0]():
                pending[0] = next(script, None)
                if not pending[0]:
                    signal.raise_signal(signal.SIGTERM)
        return original_await(query, timeout)

    with mock.patch.object(StreamingQuery, "awaitTermination", advance_and_await):
        yield
    assert pending == [None]


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_arrow_table(
            rows, to_ddl(INPUT_SCHEMAS[schema]) if schema in INPUT_SCHEMAS else schema
        )
    )


def add_input_file(
    data_dir: Path | str, table: str, rows: list[tuple] | pa.Table
) -> Path:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(rows, to_ddl(INPUT_SCHEMAS[table]))
    )
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_writing")
    return (table_dir / "_writing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def read_input_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries, using Arrow so the local time zone does not affect timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    tuples = _sorted_tuples(collect_records(df.select(*columns)))
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def run_specification(name: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                conn.register(path.stem, pq.read_table(path))
        return pa.table(conn.sql(load_specification(name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual = collect_records(actual)
    expected = collect_records(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    for got, wanted in zip(_sorted_tuples(actual), _sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} differs from {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sorted_tuples(rows: list[dict]) -> list[tuple]:
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
