"""Small helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column arguments unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_all(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false, for non-nullable flags."""
    return condition.eqNullSafe(True)


def recode(
    column: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Map values using a small lookup; null and unmapped values return ``default``."""
    if not mapping:
        return lit(default)
    value = as_column(column)
    (first_code, first_replacement), *remaining = mapping.items()
    case_expr = when(value == first_code, first_replacement)
    for code, replacement in remaining:
        case_expr = case_expr.when(value == code, replacement)
    return case_expr.otherwise(default)
