"""Deterministic surrogate keys, derived from each row's own values so that no job needs a global sequence."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    md5,
    pmod,
    substring_index,
    unix_millis,
)

from feedlake.functions.timestamps import to_utc_ntz


def link_key(link: Column | str) -> Column:
    return md5(link)


def source_key(source_name: Column | str) -> Column:
    return md5(source_name)


def date_key(column: str) -> Column:
    """Convert a date or local timestamp to a YYYYMMDD integer key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def event_key(link: Column | str, published_at: Column | str) -> Column:
    """Hash a link with its UTC publication time, truncated to milliseconds."""
    datetime_str = substring_index(to_utc_ntz(published_at), ".", 1)
    millis = lpad(pmod(unix_millis(published_at), lit(1000)), 3, "0")
    return md5(
        concat(coalesce(link, lit("")), lit("-"), datetime_str, lit("."), millis)
    )


def date_source_key(date: Column, source_id: Column | str) -> Column:
    """Build the composite string key for daily per-source facts. The key is null if the source is null."""
    return concat(date.cast("string"), lit("_"), source_id)
