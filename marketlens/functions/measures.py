"""Aggregates, ratios and rounding that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    isnull,
    lit,
    mode,
    nullif,
    struct,
    substr,
    try_divide,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column


def as_exact_decimal(column: ColumnOrName) -> Column:
    """Cast a double to a decimal so that sums don't depend on row order."""
    return as_column(column).try_cast("decimal(28,10)")


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for an empty or all-null group."""
    return coalesce(F.sum(column), lit(0))


def most_frequent_value(column: ColumnOrName, count_nulls: bool = False) -> Column:
    """Return the most frequent string in a group, breaking ties by the smallest value.

    Nulls are ignored unless ``count_nulls`` is set, in which case they rank last in ties. Tasks
    shuffle one count per distinct value, so shuffle size doesn't depend on group size.
    """
    if not count_nulls:
        return mode(column, deterministic=True)
    # mode skips nulls, so prefix each value with a one-character null flag.
    encoded = coalesce(concat(lit("0"), column), lit("1"))
    return substr(nullif(mode(encoded, deterministic=True), lit("1")), lit(2))


def weighted_mode(value: ColumnOrName, weight: Column) -> Column:
    """Like :func:`most_frequent_value`, for pre-aggregated rows of a value and its total count.

    Null values are counted but rank last in ties; rows with a null ``weight`` are ignored.
    """
    sort_key = struct(-weight, isnull(value), as_column(value).alias("value"))
    return F.min(when(weight.isNotNull(), sort_key))["value"]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null on division by zero.

    Multiplies before dividing, so a value exactly on a threshold compares equal to it.
    """
    return ratio(as_column(numerator) * 100, denominator)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage of counts, rounded half up to one decimal; null on division by zero."""
    scaled = (as_column(numerator) * 100).cast("decimal(20,0)")
    return try_divide(scaled, as_column(denominator)).cast("decimal(5,1)")


def whole_units(quantity: ColumnOrName) -> Column:
    """Round a possibly fractional quantity to an integer, half to even."""
    return bround(quantity).cast("bigint")


def whole_number(column: ColumnOrName) -> Column:
    """Cast an id stored as a double to an integer; null if it is fractional or overflows."""
    value = as_column(column)
    int_value = value.try_cast("bigint")
    return when(int_value == value, int_value)
