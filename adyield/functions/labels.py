"""Display labels for exported reports, as native string expressions.

All rounding is half away from zero on the exact decimals (ROUND), done before
FORMAT_NUMBER, which would otherwise round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adyield.functions.exact import rounded_ratio

DASH = "—"  # shown for a missing ratio or change
DOT = " · "  # separates the parts of a segment label


def _fixed(c: Column, places: int) -> Column:
    """A decimal rounded to `places` and written without thousands separators."""
    return F.round(c, places).cast(f"decimal(38,{places})").cast("string")


def compact_money(c: Column) -> Column:
    """'$6.3M', '$1.5K' or '$950' from an exact decimal amount."""
    v = c.cast("decimal(38,2)")
    big = F.abs(v) >= F.lit(1_000_000)
    mid = F.abs(v) >= F.lit(1_000)
    # Exact quotients rounded once: decimal division would round to 6 places first.
    text = (
        F.when(big, F.concat(rounded_ratio(v, F.lit(1_000_000), 1).cast("string"), F.lit("M")))
        .when(mid, F.concat(rounded_ratio(v, F.lit(1_000), 1).cast("string"), F.lit("K")))
        .otherwise(_fixed(v, 0))
    )
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(F.lit("$"), text))


def whole_dollars(c: Column) -> Column:
    """'$1,235': whole dollars with comma thousands."""
    return F.when(c.isNull(), F.lit(DASH)).otherwise(
        F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(38,2)"), 0), 0))
    )


def roas_text(c: Column) -> Column:
    """'7.62x'."""
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.concat(_fixed(c, 2), F.lit("x")))


def signed_percent(c: Column) -> Column:
    """'+2.5%', '-40.0%', '0.0%'."""
    sign = F.when(c > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.concat(sign, _fixed(c, 1), F.lit("%")))


def short_date(c: Column) -> Column:
    """'Jan 5': English month abbreviation and unpadded day."""
    return F.date_format(c, "MMM d")
