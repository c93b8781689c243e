"""Parse entries from fetched RSS and Atom documents.

Spark's XML functions either fail on a malformed document or cannot distinguish an empty element from a missing
one, so documents are parsed with Python's XML parser, in Arrow batches on the executors.
"""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, posexplode_outer

from feedlake.functions.json_text import ENTRY_TYPE
from feedlake.schemas import ENTRY_FIELDS
from feedlake.session import default_settings, materialize
from feedlake.sources.inputs import read_for_parsing

UNKNOWN_SOURCE = "Unknown"
ASCII_WHITE_SPACE = " \t\n\r\f\v"

# Parsed entries use far more memory than their documents, so flush them after this many input characters or rows.
SLICE_CHARACTERS = 2**19
SLICE_ROWS = 1024

# By default, the Arrow batch that Spark sends to a worker grows with the task's input, up to 64 MB.
PARSER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# Mappings from entry field to XML element.
RSS_ELEMENTS = {
    "title": "title",
    "summary": "description",
    "link": "link",
    "published": "pubDate",
}
ATOM_ELEMENTS = {"title": "title", "summary": "summary", "published": "published"}


def extract_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched feed documents into entries. Malformed documents are skipped without failing the job."""
    return parse_feed_entries(read_for_parsing(spark, data_dir, "feed_polls"))


def parse_feed_entries(polls_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry in each poll's ``body``, with a 1-based ``position``.

    With ``keep_empty``, a poll without entries produces one row with a null position.
    """
    documents_df = polls_df.select("poll_id", "feed_url", "polled_at", "body")
    schema = (
        documents_df.drop("body")
        .withColumn("entries", lit(None).cast(f"array<{ENTRY_TYPE}>"))
        .schema
    )
    parsed_df = documents_df.mapInArrow(_with_entries, schema)
    exploded_entries = (posexplode_outer if keep_empty else posexplode)(
        "entries"
    ).alias("index", "entry")
    return parsed_df.select(
        "poll_id", "feed_url", "polled_at", exploded_entries
    ).select(
        "poll_id",
        (col("index") + 1).alias("position"),
        "feed_url",
        "polled_at",
        "entry.*",
    )


def is_feed_document(body: Column | str) -> Column:
    """Check whether ``body`` is well-formed XML with an ``rss`` or ``feed`` root."""
    return arrow_udf(_feeds_in_batch, "boolean")(body)


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from feed documents, limiting the parser's input batches to about 1 MB.

    Spark reads the batch size at execution time, so functions that only build the plan cannot set it.
    """
    with default_settings(df.sparkSession, PARSER_SETTINGS):
        return materialize(df)


def _with_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``body`` with parsed ``entries``, yielding slices of bounded size regardless of the input batch size."""
    entries_type = pa.list_(pa.struct([(field, pa.string()) for field in ENTRY_FIELDS]))
    for batch in batches:
        polls = batch.drop_columns(["body"])
        entries = []
        char_count = 0
        for end, body in enumerate(_iter_texts(batch["body"]), start=1):
            entries.append(_parse_entries(body))
            char_count += len(body or "")
            if (
                char_count >= SLICE_CHARACTERS
                or len(entries) == SLICE_ROWS
                or end == len(batch)
            ):
                yield polls[end - len(entries) : end].append_column(
                    "entries", pa.array(entries, entries_type)
                )
                entries, char_count = [], 0


def _feeds_in_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [
            _get_root_name(_parse_xml(body)) in ("rss", "feed")
            for body in _iter_texts(bodies)
        ],
        pa.bool_(),
    )


def _iter_texts(bodies: pa.Array) -> Iterator[str | None]:
    return (body.as_py() for body in bodies)


def _parse_xml(body: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None


def _get_root_name(root: ElementTree.Element | None) -> str:
    return "" if root is None else root.tag.rpartition("}")[2]


def _parse_entries(body: str | None) -> list[dict]:
    root = _parse_xml(body)
    root_name = _get_root_name(root)
    if root_name not in ("rss", "feed"):
        return []
    # Match only elements in the root's namespace, so that <media:title> is not mistaken for the title.
    namespace = root.tag.removesuffix(root_name)
    entries = []
    for channel in (
        root.findall(namespace + "channel") if root_name == "rss" else [root]
    ):
        source = _get_child_text(channel, namespace + "title", UNKNOWN_SOURCE)
        for item in channel.findall(
            namespace + ("item" if root_name == "rss" else "entry")
        ):
            if root_name == "rss":
                entry = {
                    field: _get_child_text(item, namespace + tag)
                    for field, tag in RSS_ELEMENTS.items()
                }
            else:
                entry = {
                    field: _get_child_text(item, namespace + tag)
                    for field, tag in ATOM_ELEMENTS.items()
                }
                entry["link"] = _get_alternate_link(item, namespace)
            entries.append(entry | {"source": source})
    return entries


def _get_child_text(
    parent: ElementTree.Element, tag: str, default: str | None = None
) -> str | None:
    child = parent.find(tag)
    return (
        default if child is None else "".join(child.itertext()).strip(ASCII_WHITE_SPACE)
    )


def _get_alternate_link(entry: ElementTree.Element, namespace: str) -> str | None:
    for link in entry.findall(namespace + "link"):
        if link.get("rel", "alternate") == "alternate":
            href = link.get("href")
            return href and href.strip(ASCII_WHITE_SPACE)
    return None
