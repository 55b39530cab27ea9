"""Strict JSON parsers for string columns that mix JSON with arbitrary text.

Each returns null unless the entire text is a single JSON value and the requested value has the
expected JSON type. ``from_json`` and ``get_json_object`` alone are too lenient: they accept single
quotes and trailing text, and coerce numbers to strings. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from marketlens.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_string(text: ColumnOrName, field: str | None = None) -> Column:
    """Decode a JSON string from the text itself or, if given, from its top-level ``field``."""
    return _read(text, field, _variant_as_string)


def json_integer(text: ColumnOrName, field: str, allow_quoted: bool = False) -> Column:
    """Extract an integer from a top-level ``field``; ``allow_quoted`` also accepts digit strings."""

    def to_integer(value: Column) -> Column:
        is_valid = schema_of_variant(value) == "BIGINT"
        if allow_quoted:
            is_valid |= _variant_as_string(value).rlike(r"\A[0-9]+\z")
        return when(is_valid, value.try_cast("bigint"))

    return _read(text, field, to_integer)


def json_string_array(text: ColumnOrName) -> Column:
    """Parse the text as a JSON array of strings; null if any element is not a string."""

    def to_string_array(value: Column) -> Column:
        elements = transform(value.try_cast("array<variant>"), _variant_as_string)
        return when(forall(elements, isnotnull), elements)

    return _read(text, None, to_string_array)


def _variant_as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _read(
    text: ColumnOrName, field: str | None, convert: Callable[[Column], Column]
) -> Column:
    # The parser ignores anything after the first value. To detect trailing content, parse
    # "[text,hash]" and check that the second element is the text's own hash, used as a sentinel.
    text = as_column(text)
    sentinel = xxhash64(text)
    separator, suffix = (f',{{"{field}":', "}]") if field else (",", "]")
    wrapped = concat(
        lit("["), text, lit(separator), sentinel.cast("string"), lit(suffix)
    )
    if field:
        # Parse only the field as a variant, since variants don't support duplicate object keys.
        values = from_json(
            wrapped, f"array<struct<`{field}`: variant>>", _STRICT_JSON_OPTIONS
        )[field]
    else:
        values = try_parse_json(wrapped).try_cast("array<variant>")

    def validate_and_convert(pair: Column) -> Column:
        return when(get(pair, 1).try_cast("bigint") == sentinel, convert(get(pair, 0)))

    # Transforming a one-element array parses the text once, however often the result is referenced.
    return transform(array(values), validate_and_convert)[0]
