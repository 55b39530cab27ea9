"""Text cleaning and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, substr, trim, when

from marketlens.functions.columns import ColumnOrName, as_column

# Matches ASCII whitespace, ASCII separator controls, next line (NEL) and Unicode separators.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"

# Signs of an encoding error: the Unicode replacement character, or '?' inside a word.
MOJIBAKE_PATTERN = r"\x{FFFD}|\p{L}\?\p{L}"


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim whitespace, including the tabs, line breaks and Unicode spaces that ``trim`` ignores."""
    # The lookbehind avoids retrying the match at every character of a long internal whitespace run.
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def non_blank(text: ColumnOrName) -> Column:
    """Trim spaces, returning null if the result is empty."""
    return non_empty(trim(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim spaces, for comparing names and email addresses."""
    return lower(trim(text))


def contains_ignore_case(text: ColumnOrName, term: str) -> Column:
    """Check whether the text contains ``term`` as a literal substring, ignoring case."""
    return lower(text).contains(lower(lit(term)))


def is_garbled(text: ColumnOrName) -> Column:
    """Check whether the text shows signs of a lossy encoding conversion."""
    return as_column(text).rlike(MOJIBAKE_PATTERN)


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, if present."""
    value = as_column(text)
    stripped = substr(value, lit(len(prefix) + 1))
    return when(value.startswith(prefix), stripped).otherwise(value)
