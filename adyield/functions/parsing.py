"""Parsing of raw upload text: white-space trimming, strict numbers and ISO days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip sees it: Java's Unicode \s plus the
# four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+\z"

# A number: optional sign, digits with an optional point, optional exponent; or
# nan / inf / infinity in any case.  Nothing else is a number, not even white space.
_NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z"
_NAN = r"(?i)^[+-]?nan\z"

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _TRIM, "")


def parse_number(c: Column) -> Column:
    """Text to double under the strict grammar; anything else is null.

    NaN and infinities are kept so that the completeness check can reject them.
    The grammar check gates the cast, which would also accept forms such as '1d'.
    """
    return F.when(c.rlike(_NUMBER), F.when(c.rlike(_NAN), F.lit(float("nan"))).otherwise(c.try_cast("double")))


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def truncate_count(d: Column) -> Column:
    """A parsed double truncated toward zero as bigint, at most the type's limits; null unless finite."""
    limit = 2.0**63
    return F.when(
        is_finite(d), F.when(d >= limit, F.lit((1 << 63) - 1)).when(d <= -limit, F.lit(-(1 << 63))).otherwise(d.try_cast("bigint"))
    )


def parse_iso_day(c: Column) -> Column:
    """A real calendar day written exactly yyyy-MM-dd, else null."""
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
