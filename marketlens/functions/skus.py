"""Normalize listing SKUs to inventory SKUs.

Channels require a distinct SKU per offer, so listings add suffixes such as ``_AMX``, ``-FBA`` or
`` UK`` to the inventory SKU. Two rules for stripping them are in use, and neither is correct for
every SKU; :mod:`marketlens.plans.listings.skus` validates their results against inventory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.functions.text import WHITE_SPACE, non_empty, trim_white_space

# Prefix of Amazon-generated SKUs for regraded stock, which match no inventory item.
ALIAS_PREFIX = "amzn.gr."

# Suffixes that the allowlist rule removes: country, account and fulfilment codes.
ALLOWED_SUFFIXES = ("[A-Z]{1,2}", "ADE", "AFR", "FB[A-Z]", "AM[A-Z0-9]{0,4}")

# Marketplace suffixes that the segments rule removes.
MARKETPLACE_ENDINGS = ("-IDE", "-CA", "-IFR", "-NL")

_SUFFIX_PATTERN = rf"_*[_\- ]{WHITE_SPACE}*(?:{'|'.join(ALLOWED_SUFFIXES)})\z"
_MARKETPLACE_ENDING_PATTERN = rf"(?:{'|'.join(MARKETPLACE_ENDINGS)})\z"
_FROM_LAST_DOUBLE_UNDERSCORE = r"(?s)_(?!.*__)_.*"
_FROM_LAST_UNDERSCORE = r"_[^_]*\z"


def resolved_sku() -> Column:
    """Return a listing's manual SKU override, falling back to the listed SKU."""
    return coalesce(non_empty("mapped_sku"), col("sku"))


def is_alias(sku: ColumnOrName) -> Column:
    """Check whether the SKU is an Amazon-generated alias."""
    return as_column(sku).startswith(ALIAS_PREFIX)


def has_suffix(sku: ColumnOrName) -> Column:
    """Check whether the SKU has a suffix that the segments rule would remove."""
    return as_column(sku).rlike(f"_|{_MARKETPLACE_ENDING_PATTERN}")


def base_by_allowlist(sku: ColumnOrName, passes: int = 2) -> Column:
    """Strip up to ``passes`` allowlisted suffixes, each preceded by ``_``, ``-`` or a space.

    Returns null for an alias or an empty result. Bundles (``A+B``) are not split.
    """
    base = trim_white_space(sku)
    for _ in range(passes):
        base = _strip_suffix(base, _SUFFIX_PATTERN)
    return _null_if_alias(sku, _strip_suffix(base, r"_+\z"))


def base_by_segments(sku: ColumnOrName) -> Column:
    """Strip a marketplace suffix, then the last ``__`` segment, then the last ``_`` segment.

    Returns null for an alias or an empty result. Bundles (``A+B``) are not split.
    """
    base = trim_white_space(sku)
    for pattern in (
        _MARKETPLACE_ENDING_PATTERN,
        _FROM_LAST_DOUBLE_UNDERSCORE,
        _FROM_LAST_UNDERSCORE,
    ):
        base = _strip_suffix(base, pattern)
    return _null_if_alias(sku, base)


def sku_type(sku: ColumnOrName) -> Column:
    """Classify a SKU as ``combo`` (bundle of different items), ``pack`` (multipack) or ``single``."""
    is_bundle = as_column(sku).contains("+")
    is_pack = as_column(sku).endswith("PK")
    return when(is_bundle, "combo").when(is_pack, "pack").otherwise("single")


def _strip_suffix(sku: Column, pattern: str) -> Column:
    return regexp_replace(sku, f"{WHITE_SPACE}*{pattern}", "")


def _null_if_alias(sku: ColumnOrName, base: Column) -> Column:
    return non_empty(when(~is_alias(trim_white_space(sku)), base))
