import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake.schemas import INPUT_SCHEMAS
from feedlake.session import build_session
from feedlake.sources import feeds
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_input_file

LEXICON = [
    ("good", Decimal("0.70"), None),
    ("bad", Decimal("-0.70"), None),
    ("fine", Decimal("0.10"), None),
    ("fair", Decimal("0.20"), None),
    ("plain", Decimal("0.00"), None),
    ("not", None, Decimal("-0.50")),
    ("very", Decimal("0.20"), Decimal("1.50")),
]
WEIGHTS = [
    ("[bias]", "neutral", Decimal("0.500")),
    ("good", "positive", Decimal("2.000")),
    ("bad", "negative", Decimal("2.000")),
    ("odd", "mixed", Decimal("900.000")),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a half-hour UTC offset and DST, to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_tables(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def tables(samples, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in INPUT_SCHEMAS:
        add_input_file(
            tables_dir, name, pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        )
        if name in EDGE_CASE_ROWS:
            add_input_file(tables_dir, name, EDGE_CASE_ROWS[name])
    return str(tables_dir)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return a data directory with small word lists and otherwise empty tables for tests to populate."""
    word_lists = {
        "polarity_lexicon": LEXICON,
        "classifier_weights": WEIGHTS,
        "stop_words": [("the",), ("and",)],
    }
    for name in INPUT_SCHEMAS:
        add_input_file(tmp_path / "data", name, word_lists.get(name, []))
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def parsed_slices(spark, monkeypatch):
    """Return an accumulator that counts the batch slices of parsed feed entries yielded by Python workers."""
    slice_count = spark.sparkContext.accumulator(0)
    original_parse = feeds._with_entries

    def parse_and_count(batches):
        for parsed_batch in original_parse(batches):
            slice_count.add(1)
            yield parsed_batch

    monkeypatch.setattr(feeds, "_with_entries", parse_and_count)
    return slice_count
