"""Exact decimal arithmetic for ratios of money.

Spark divides decimals to a limited scale and then rounds; rounding that result
again to four places can round twice.  These helpers work on whole numbers of the
smallest unit instead, so every ratio is the exact quotient rounded once, half away
from zero, as the reports require.  Everything stays a native expression.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def units(c: Column, scale: int) -> Column:
    """A decimal column as a whole number of 10^-scale units, as decimal(38,0)."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int, scale: int = 2) -> Column:
    """num / den rounded half away from zero to `places`, as decimal(18, places).

    Null when den is 0 or either side is null.  `scale` must be at least the scale
    of both inputs so that converting them to whole units is exact.
    """
    n = units(num, scale)
    d = units(den, scale)
    a = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    # floor(a / b) in decimals: a - a % b is a multiple of b, so the division is
    # exact and no 64-bit intermediate can overflow.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(18,{places})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(18,{places})")).otherwise(value)


def pct_change(current: Column, prior: Column, places: int = 2) -> Column:
    """(current - prior) / prior * 100 from 4-place values, rounded half away from zero."""
    return rounded_ratio((current - prior) * F.lit(100), prior, places, scale=4)


def change_contribution(revenue: Column, spend: Column, prior_revenue: Column, prior_spend: Column,
                        total_spend: Column, prior_total_spend: Column, prior_total_revenue: Column, places: int = 6) -> Column:
    """What one part adds to the change of a whole's revenue / spend, rounded half away from zero.

    With R = prior_total_revenue / prior_total_spend it is
    (revenue - R spend) / total_spend - (prior_revenue - R prior_spend) / prior_total_spend; over all
    parts this adds up to the change of the whole.  Money has two decimals and both totals are above 0.
    The product total_spend * prior_total_spend**2, in cents, must fit into 38 digits.
    """
    s, p, v = units(total_spend, 2), units(prior_total_spend, 2), units(prior_total_revenue, 2)
    whole = lambda c: c.cast("decimal(38,0)")
    scaled = lambda r, a: whole(whole(units(r, 2) * p - v * units(a, 2)) * F.lit(10**places))
    now, before = scaled(revenue, spend), scaled(prior_revenue, prior_spend)
    of_now, of_before = whole(s * p), whole(p * p)
    # Whole quotients first; the two remainders then share the divisor s * p * p.
    quotient = whole((now - now % of_now) / of_now) - whole((before - before % of_before) / of_before)
    divisor = whole(of_now * p)
    rest = whole(whole((now % of_now) * p) - whole((before % of_before) * s))
    carry = F.when(rest >= divisor, 1).when(rest >= 0, 0).when(rest >= -divisor, -1).otherwise(-2)
    floor, rest = quotient + carry, whole(rest - carry * divisor)
    up = F.when(floor >= 0, rest >= divisor - rest).otherwise(rest > divisor - rest)
    return (whole(floor + up.cast("int")) * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(24,{places})")


# Relative rank error of the sketch that brackets a percentile, and the width of the bracket beyond it.
SKETCH_ERROR = 10_000
MARGIN = 3 / SKETCH_ERROR


def exact_percentiles(df: DataFrame, wanted: dict[str, tuple[str, int, float]], keys: list[str] | None = None) -> DataFrame:
    """Exact interpolated percentiles per key: keys, rows (their number) and one column per name.

    wanted maps a name to a decimal column, its scale and a quantile, a multiple of 1/4.  Nulls are
    ignored; without values the percentile is null.  Values must stay below 2**53 units of their scale.  A mergeable sketch first brackets each percentile.
    Values outside the bracket, and those equal to one of its ends, are only counted.  What lies
    between is a few ten-thousandths of the rows, however often single values repeat, and only that is
    gathered and sorted.  The next value on either side serves where the sketch rounds a rank otherwise.  With keys, no key may be null.
    """
    keys = keys or []
    values = df.select(*keys, *(units(F.col(c), scale).cast("bigint").alias(f"_{name}") for name, (c, scale, _) in wanted.items()))
    ends = lambda q: F.array(F.lit(max(0.0, q - MARGIN)), F.lit(min(1.0, q + MARGIN)))
    brackets = values.groupBy(*keys).agg(*(F.percentile_approx(f"_{name}", ends(q), SKETCH_ERROR).alias(f"_{name}_ends") for name, (_, _, q) in wanted.items()))
    if keys:
        values = values.join(brackets, keys)
    else:
        bracket = brackets.select(F.struct("*")).scalar()
        values = values.withColumn("_ends", bracket).select("*", "_ends.*")
    counts = [F.count("*").alias("rows")]
    for name in wanted:
        value, low, high = F.col(f"_{name}"), F.col(f"_{name}_ends")[0], F.col(f"_{name}_ends")[1]
        counts.append(F.struct(
            F.count(value).alias("n"), F.count_if(value < low).alias("below"), F.count_if(value == low).alias("at_low"), F.count_if((value == high) & (high > low)).alias("at_high"), F.min(low).alias("low"),
            F.min(high).alias("high"), F.max(F.when(value < low, value)).alias("under"), F.min(F.when(value > high, value)).alias("over"),
            F.sort_array(F.collect_list(F.when((value > low) & (value < high), value))).alias("between"),
        ).alias(name))
    found = values.groupBy(*keys).agg(*counts)

    def percentile(name: str, scale: int, q: float) -> Column:
        c = F.col(name)
        quarters = (c["n"] - 1) * F.lit(round(4 * q))
        first = F.shiftright(quarters, 2).cast("int") - c["below"].cast("int")

        def at(place: Column) -> Column:
            after, size = (place - c["at_low"]).cast("int"), F.size(c["between"])
            value = F.when(place < 0, c["under"]).when(after < 0, c["low"]).when(after < size, F.get(c["between"], after))
            return value.when(after < size + c["at_high"], c["high"]).otherwise(F.coalesce(c["over"], c["high"])).cast("decimal(38,0)")

        value = at(first) * 4 + (at(first + 1) - at(first)) * (quarters % 4)
        return F.when(c["n"] > 0, (value.cast("decimal(36,0)") * F.lit(Decimal("0.25").scaleb(-scale))).cast("decimal(24,6)")).alias(name)

    return found.select(*keys, "rows", *(percentile(name, scale, q) for name, (_, scale, q) in wanted.items()))
