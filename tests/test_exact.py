"""The exact ratio helper against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import random

from pyspark.sql import functions as F

from fractions import Fraction

from adyield.functions.exact import change_contribution, exact_percentiles, pct_change, rounded_ratio


def expected(n, d, places):
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_rounded_ratio_is_exact(spark):
    rnd = random.Random(11)
    big = 10**20
    pairs = [(rnd.randint(-big, big), rnd.randint(-big, big)) for _ in range(200)]
    pairs += [(rnd.randint(0, 10**6), rnd.randint(1, 10**3)) for _ in range(200)]
    pairs += [(100004_96, 100000_00), (100005_00, 100000_00), (-1, 2), (1, 0), (0, 7), (10**17, 3)]
    # Keep quotients inside decimal(18,4), the type of every ratio column.
    pairs = [(n, d) for n, d in pairs if d == 0 or abs(n) < abs(d) * 10**13]
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(24,2), d decimal(22,2)")
    got = [r.q for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 4).alias("q")).collect()]
    want = [expected(n, d, 4) for n, d in pairs]
    bad = [(p, g, w) for p, g, w in zip(pairs, got, want) if g != w]
    assert not bad, bad[:5]


def test_pct_change_from_four_place_values(spark):
    rows = [(Decimal("5.0000"), Decimal("1.3333")), (Decimal("3.0000"), Decimal("5.0000")),
            (Decimal("1.0000"), Decimal("0.0000")), (None, Decimal("1.0000"))]
    df = spark.createDataFrame(rows, "c decimal(18,4), p decimal(18,4)")
    got = [r.x for r in df.select(pct_change(F.col("c"), F.col("p")).alias("x")).collect()]
    assert got == [Decimal("275.01"), Decimal("-40.00"), None, None]


def test_unrepresentable_ratio_fails_instead_of_wrapping(spark):
    import pytest

    df = spark.createDataFrame([(Decimal("1000000000000000000.00"), Decimal("0.03"))], "n decimal(24,2), d decimal(22,2)")
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            df.select(rounded_ratio(F.col("n"), F.col("d"), 4)).collect()


def test_change_contribution_equals_fractions(spark):
    """Made-up weeks in cents: small ones with ties and losses, and weekly spend of 30 billion."""
    rnd = random.Random(12)
    rows = [(15, 10, 0, 0, 20, 20, 0), (0, 0, 1, 0, 8, 1_000_000, 5), (0, 0, 0, 0, 1, 1, 0), (5, 0, 0, 0, 10_000_000, 1, 0), (0, 0, 5, 0, 1, 10_000_000, 0)]
    for top in (30, 10**6, 3 * 10**12):
        for _ in range(150):
            s, p = rnd.randint(1, top), rnd.randint(1, top)
            rows.append((rnd.randint(0, 4 * s), rnd.randint(0, s), rnd.randint(0, 4 * p), rnd.randint(0, p), s, p, rnd.randint(0, 5 * p)))
    names = ["r", "a", "pr", "pa", "s", "p", "v"]
    df = spark.createDataFrame([tuple(Decimal(x).scaleb(-2) for x in row) for row in rows], ", ".join(f"{n} decimal(24,2)" for n in names))
    got = [x.c for x in df.select(change_contribution(*(F.col(n) for n in names)).alias("c")).collect()]
    for (r, a, pr, pa, s, p, v), c in zip(rows, got):
        exact = Fraction(r * p - v * a, s * p) - Fraction(pr * p - v * pa, p * p)
        away = (2 * abs(exact) * 10**6 + 1) // 2 * (1 if exact >= 0 else -1)
        assert c == Decimal(int(away)).scaleb(-6), (r, a, pr, pa, s, p, v)


def test_percentiles_equal_sorted_values(spark):
    """Made-up values: many, with one value on a third of the rows, a few, equal ones, and none."""
    rnd = random.Random(13)
    groups = {
        "many": [rnd.choice([777, rnd.randint(-10**9, 10**9), rnd.randint(0, 50)]) for _ in range(40_000)],
        "large": [10**15 + i for i in range(4)], "two": [1, 4], "one": [5], "same": [3] * 9, "none": [None, None], "some": [None, 1, 2, None, 9],
    }
    df = spark.createDataFrame([(k, None if x is None else Decimal(x).scaleb(-2)) for k, xs in groups.items() for x in xs], "k string, x decimal(24,2)")
    wanted = {"q1": ("x", 2, 0.25), "q2": ("x", 2, 0.5), "q3": ("x", 2, 0.75), "low": ("x", 2, 0.0), "high": ("x", 2, 1.0)}

    def expected(values):
        xs = sorted(x for x in values if x is not None)
        for q in (1, 2, 3, 0, 4):
            place, rest = divmod((len(xs) - 1) * q, 4)
            yield (Decimal(4 * xs[place] + rest * (xs[min(place + 1, len(xs) - 1)] - xs[place])) / 400) if xs else None

    for row in exact_percentiles(df.repartition(6), wanted, ["k"]).collect():
        assert row.rows == len(groups[row.k]) and [row[n] for n in wanted] == list(expected(groups[row.k])), row.k
    whole = exact_percentiles(df, wanted).first()
    assert [whole[n] for n in wanted] == list(expected([x for xs in groups.values() for x in xs]))
    assert exact_percentiles(df.limit(0), wanted).first().q1 is None
