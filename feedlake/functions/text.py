"""Text cleaning, word counts and tokenization for titles and summaries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    contains,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    to_json,
    unhex,
    when,
)

# Patterns for HTML tags and for noise in classifier input: URLs and anything other than letters and whitespace.
HTML_TAG = r"<[^>]+>"
MODEL_NOISE = r"(?U)http\S+|www\S+|[^a-z\s]+"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
DOTTED_CAPITAL_I = "\u0130"
KELVIN_SIGN = "\u212a"


def strip_tags(html: Column | str) -> Column:
    """Remove HTML tags in a single pass, preserving entities and script content."""
    # With the plain pattern, every unclosed '<' would trigger a rescan of the rest of the string.
    has_unclosed_tag = contains(substring_index(html, ">", -1), lit("<"))
    stripped_with_suffix = regexp_replace(html, rf"{HTML_TAG}|(<[^>]*+\z)", "$1")
    return when(has_unclosed_tag, stripped_with_suffix).otherwise(
        regexp_replace(html, HTML_TAG, "")
    )


def count_words_by_whitespace(column: str) -> Column:
    """Count words for the event fact table as the number of ASCII whitespace runs plus one. Null input gives 0."""
    return expr(rf"coalesce(regexp_count({column}, r'\s+') + 1, 0)")


def count_words_by_spaces(column: str) -> Column:
    """Count words for the enriched fact table as the number of spaces plus one. Null input gives null."""
    return expr(f"octet_length({column}) - octet_length(replace({column}, ' ')) + 1")


def tokens(text: Column | str, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, preserving order. Null input gives an empty array."""
    space = lit(" ")
    cleaned = replace(
        replace(coalesce(text, space), lit(DOTTED_CAPITAL_I), space),
        lit(KELVIN_SIGN),
        space,
    )
    return regexp_extract_all(lower(cleaned), lit(f"[a-z]{{{min_length},}}"), 0)


def full_text() -> Column:
    """Concatenate an article's title and summary. The result is never null."""
    return concat_ws(" ", "title", "summary")


def tokenize_for_model(text: Column | str) -> Column:
    """Tokenize classifier input. Unlike ``tokens``, this strips digits and punctuation without splitting on them."""
    return regexp_extract_all(
        regexp_replace(lower(text), MODEL_NOISE, ""), lit("[a-z]+"), 0
    )


def extract_host(url: Column | str) -> Column:
    """Extract a URL's host without normalizing it, returning null if the scheme or host is missing."""
    return nullif(regexp_extract(url, r"://([^/:?#]*)", 1), lit(""))


def content_digest(*columns: Column | str) -> Column:
    """Compute a SHA-256 digest to shuffle in place of long values. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(array(*columns)), 256))
