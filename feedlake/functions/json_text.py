"""Strict JSON parsing for feed entries, queue messages and message arrays.

The ``parse_*`` functions return single-row generator expressions. Select and alias one, then access its fields in
the next projection. Catalyst cannot push a filter through a generator, so each string is parsed exactly once.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    is_variant_null,
    schema_of_variant,
    to_json,
    when,
)

from feedlake.schemas import ENTRY_SCHEMA, to_ddl

ENTRY_TYPE = f"struct<{to_ddl(ENTRY_SCHEMA)}>"
MESSAGE_TYPE = f"struct<msg_id: string, rss_entry: {ENTRY_TYPE}>"
STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'salvaged')"

# JSON allows duplicate keys, but variant parsing treats them as malformed unless this setting is enabled.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The sentinel key is random so that input data cannot forge it.
END_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_strict_json(column: str, data_type: str) -> Column:
    """Parse a string as exactly one JSON value of the given type, returning null for any other input.

    By default, Spark ignores trailing content and returns partial results for malformed JSON. To detect both, the
    input is wrapped as the first entry of a two-entry map, inside a struct with a corrupt record column. The map's
    field name and second key are a random sentinel, so input that closes the map early cannot complete or reopen it.
    """
    wrapped = f"""concat('{{"{END_SENTINEL}":{{"value":', {column}, ',"{END_SENTINEL}":null}}}}')"""
    parsed = f"from_json({wrapped}, '{END_SENTINEL} map<string, {data_type}>, salvaged string', {STRICT_OPTIONS})"
    is_valid = f"json.salvaged IS NULL AND map_keys(json.{END_SENTINEL}) = array('value', '{END_SENTINEL}')"
    return expr(
        f"explode_outer(transform(array({parsed}), json -> if({is_valid}, json.{END_SENTINEL}['value'], NULL)))"
    )


def parse_entry(column: str) -> Column:
    """Parse a feed entry into five string fields, returning null if the input is not a JSON object.

    Non-string field values are serialized as compact JSON.
    """
    return parse_strict_json(column, ENTRY_TYPE)


def parse_array(column: str) -> Column:
    """Parse a JSON array into variants, returning null for any other input. Requires ``VARIANT_SETTINGS``."""
    return parse_strict_json(column, "array<variant>")


def variant_to_json(value: Column) -> Column:
    """Serialize a variant to a JSON string, mapping JSON null to SQL null."""
    return when(~is_variant_null(value), to_json(value))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
