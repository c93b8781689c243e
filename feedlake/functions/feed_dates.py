"""Parsing of feed publication timestamps: RFC 822 for RSS and ISO 8601 for Atom."""

from pyspark.sql import DataFrame

from feedlake.functions.timestamps import EPOCH_NTZ

# Weekday names, month names and fixed time zone offsets of the RFC 822 date format.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UTC": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET_HOURS = r"[+-](?:[01]\d|2[0-3])"
_ZONE = rf"(?:{_OFFSET_HOURS}[0-5]\d|{'|'.join(ZONE_OFFSETS)})"
RFC_822 = rf"\A(?:(?:{'|'.join(WEEKDAYS)}), )?\d\d? (?:{'|'.join(MONTHS)}) {_YEAR} {_TIME} {_ZONE}\z"
ISO_8601 = (
    rf"\A({_YEAR}-\d\d-\d\d(?:\z|T{_TIME}(?:\.\d+)?))(?:Z|{_OFFSET_HOURS}:[0-5]\d)?\z"
)


def with_parsed_published_time(df: DataFrame) -> DataFrame:
    """Parse ``published`` into ``stated_at`` (timestamp) and ``stated_local`` (local time as timestamp_ntz).

    Values without a time zone are treated as UTC. Both columns are null for unsupported formats and invalid dates.
    Spark's built-in parsers are avoided because they accept other formats too and discard the offset.
    """
    zone_cases = " ".join(
        f"WHEN '{name}' THEN '{offset}'" for name, offset in ZONE_OFFSETS.items()
    )
    # Split RFC 822 values into [day, month, year, time, zone].
    rfc_fields = f"if(trim(published) RLIKE r'{RFC_822}', split(substring_index(trim(published), ', ', -1), ' '), NULL)"
    local_time = f"""
        CASE WHEN _rfc IS NULL THEN regexp_extract(trim(published), r'{ISO_8601}', 1)
             ELSE concat(_rfc[2], '-', array_position(array{MONTHS}, _rfc[1]), '-', _rfc[0], ' ', _rfc[3])
        END"""
    offset = rf"""
        CASE WHEN _rfc IS NULL THEN replace(regexp_extract(right(trim(published), 6), r'[+-]\d\d:\d\d', 0), ':')
             ELSE CASE _rfc[4] {zone_cases} ELSE _rfc[4] END
        END"""
    utc_timestamp = f"""
        timestamp_seconds(
            CAST(stated_local - {EPOCH_NTZ} AS decimal(18,6)) - (_hhmm div 100 * 3600 + _hhmm % 100 * 60))"""
    # Use a separate projection per step so that each regex is evaluated only once.
    return (
        df.selectExpr("*", f"{rfc_fields} AS _rfc")
        .selectExpr(
            "* EXCEPT (_rfc)", f"{local_time} AS _clock", f"{offset} AS _offset"
        )
        .selectExpr(
            "* EXCEPT (_clock, _offset)",
            "try_cast(nullif(_clock, '') AS timestamp_ntz) AS stated_local",
            "if(_offset = '', 0, int(_offset)) AS _hhmm",
        )
        .selectExpr("* EXCEPT (_hhmm)", f"{utc_timestamp} AS stated_at")
    )
