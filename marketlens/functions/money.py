"""Money expressions. Amounts are decimals paired with a currency; no currency conversion is done."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, when

from marketlens.functions.columns import ColumnOrName, as_column, recode
from marketlens.functions.measures import as_exact_decimal, total

MONEY_TYPE = "decimal(18,2)"
SHARE_TYPE = "decimal(26,8)"
UNSPECIFIED = "UNSPECIFIED"

# Marketplaces outside the euro area, with their currencies.
MARKETPLACE_CURRENCIES = {"UK": "GBP", "US": "USD", "Canada": "CAD"}

# Below this magnitude a double has enough precision to distinguish every cent.
_MAX_EXACT_AMOUNT = 1e13


def cents(amount: ColumnOrName) -> Column:
    """Round an amount half up to cents; null if it is null, not a number or overflows."""
    return as_column(amount).try_cast(MONEY_TYPE)


def cents_or_zero(amount: ColumnOrName) -> Column:
    """Like :func:`cents`, but return 0 instead of null."""
    return coalesce(cents(amount), lit(0).cast(MONEY_TYPE))


def minor_units(amount: ColumnOrName) -> Column:
    """Return :func:`cents` as an integer (19.99 as 1999), which is several times faster to sum.

    Nearly all stored amounts are already whole cents and take a fast path with no decimal cast.
    """
    value = as_column(amount).cast("double")
    double_units = rint(value * 100)
    decimal_units = cents(amount) * 100
    is_whole_cents = (double_units / 100 == value) & (F.abs(value) < _MAX_EXACT_AMOUNT)
    return when(is_whole_cents, double_units.cast("bigint")).otherwise(
        decimal_units.cast("bigint")
    )


def from_minor_units(units: ColumnOrName) -> Column:
    """Convert :func:`minor_units` back to a decimal amount."""
    return (as_column(units) * expr("0.01")).cast(MONEY_TYPE)


def money_total(amount: ColumnOrName) -> Column:
    """Sum amounts stored as doubles, rounding each to cents first; nulls count as 0."""
    return from_minor_units(total(minor_units(amount)))


def rounded_total(amount: ColumnOrName) -> Column:
    """Sum decimal amounts or shares, then round the total to cents; nulls count as 0."""
    return total(amount).cast(MONEY_TYPE)


def even_share(amount: ColumnOrName, num_parts: Column) -> Column:
    """Divide an amount by ``num_parts``, rounding half up to eight decimal places."""
    value = as_exact_decimal(amount)
    return when(num_parts == 1, value.cast(SHARE_TYPE)).otherwise(
        (value / num_parts).cast(SHARE_TYPE)
    )


def currency_label(currency: ColumnOrName) -> Column:
    """Fill null currencies with ``UNSPECIFIED`` so those rows are grouped separately, not dropped."""
    return coalesce(as_column(currency), lit(UNSPECIFIED))


def marketplace_currency(marketplace: ColumnOrName) -> Column:
    """Derive the currency from the marketplace, since order lines and ad metrics don't store one."""
    has_marketplace = as_column(marketplace).isNotNull()
    return currency_label(
        when(has_marketplace, recode(marketplace, MARKETPLACE_CURRENCIES, "EUR"))
    )
