"""Merging uploads, unifying spellings, comparing channels and bounding waste, on made-up rows against plain Python."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adyield.operators import moves, spellings
from adyield.operators.scope import Scope
from adyield.schema import DIMENSIONS
from factrows import fact_rows

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03"]


def test_spellings_are_unified(spark):
    names = ["Google Ads", "google  ads", " GOOGLE ADS ", "Google Ads", "Méta", "MÉTA", "Meta", "a\tb", "A B", ""]
    rng = random.Random(6)
    rows = [("2024-01-01", rng.choice(names), "Search", f"{rng.randrange(99)}.10", 1, "5.00", rng.choice(names), "UAE") for _ in range(120)]
    fact = fact_rows(spark, rows)
    found = spellings.canonical_spellings(fact)
    by_dimension = {(r.dimension, r.value): r for r in found.collect()}
    for dimension, at in (("platform", 1), ("campaign_type", 2), ("industry", 6), ("country", 7)):
        counts, same = Counter(r[at] for r in rows), defaultdict(list)
        for value, n in counts.items():
            same[" ".join(value.split()).lower()].append((-n, value))
        for value, n in counts.items():
            r = by_dimension.pop((dimension, value))
            assert r.canonical_value == min(same[" ".join(value.split()).lower()])[1]
            assert (r.row_count, r.total_spend) == (n, sum(Decimal(x[3]) for x in rows if x[at] == value))
    assert not by_dimension
    unified = spellings.with_canonical_values(fact, found)
    assert unified.schema.names == fact.schema.names and unified.count() == fact.count()
    new = {(d, r.value): r.canonical_value for d in DIMENSIONS for r in found.filter(F.col("dimension") == d).collect()}
    want = {r.id: tuple(new.get((c, r[c]), r[c]) if c in DIMENSIONS else r[c] for c in fact.columns) for r in fact.collect()}
    assert {r.id: tuple(r) for r in unified.collect()} == want
    assert spellings.canonical_spellings(unified).filter("value != canonical_value").count() == 0


def test_channels_are_compared_over_shared_markets(spark):
    """A and B share Search and Video; Display is A's alone, B has no spend in Shopping, and C shares nothing."""
    fact = fact_rows(spark, [
        ("2024-01-01", "A", "Search", "60.00", 1, "100.00"), ("2024-01-02", "A", "Search", "40.00", 1, "100.00"),
        ("2024-01-01", "B", "Search", "300.00", 1, "300.00"), ("2024-01-01", "A", "Video", "50.00", 1, "200.00"),
        ("2024-01-01", "B", "Video", "50.00", 1, "300.00"), ("2024-01-01", "A", "Display", "999.00", 1, "1.00"),
        ("2024-01-01", "A", "Shopping", "10.00", 1, "1.00"), ("2024-01-01", "B", "Shopping", "0.00", 1, "50.00"),
        ("2024-01-01", "C", "Search", "10.00", 1, "50.00", "Retail"),
    ])
    [r] = moves.channel_like_for_like(fact).collect()
    assert (r.platform_a, r.platform_b, r.shared_markets, r.shared_spend) == ("A", "B", 2, Decimal(500))
    assert (r.roas_a, r.roas_b) == (pytest.approx((400 * 2 + 100 * 4) / 500), pytest.approx((400 * 1 + 100 * 6) / 500))
    assert moves.channel_like_for_like(fact, Scope(channel="A")).count() == 0


def test_waste_pockets_equal_comparing_all_slices(spark):
    rng = random.Random(8)
    rows = [
        ("2024-01-01", rng.choice("AB"), rng.choice(["Search", "Video"]), f"{rng.randrange(5) * 10}.00", 1, f"{rng.randrange(9) * 10}.01", rng.choice("xy"), rng.choice("uvw"))
        for _ in range(60)
    ]
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for _, platform, kind, spend, _, revenue, industry, country in rows:
        values = (platform, kind, industry, country)
        for size in range(5):
            for fixed in combinations(range(4), size):
                s = sums[tuple(v if i in fixed else None for i, v in enumerate(values))]
                s[0] += Decimal(spend)
                s[1] += Decimal(revenue)
    spend, revenue = sums.pop((None,) * 4)
    short = {k: Fraction(s) * Fraction(revenue) / Fraction(spend) - Fraction(r) for k, (s, r) in sums.items()}
    inside = lambda a, b: a != b and all(y in (None, x) for x, y in zip(a, b))
    want = {
        k for k, v in short.items()
        if v > 0 and all(v > short[o] for o in short if inside(k, o)) and all(v >= short[o] for o in short if inside(o, k))
    }
    found = {tuple(r)[:4]: r for r in moves.waste_pockets(fact_rows(spark, rows)).collect()}
    assert set(found) == want and want
    for k, r in found.items():
        assert [r.total_spend, r.total_revenue] == sums[k]
        assert r.roas == (r.total_revenue / r.total_spend).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert r.shortfall == Decimal(int(short[k] * 100 + Fraction(1, 2))) / 100
    assert moves.waste_pockets(fact_rows(spark, rows), Scope(channel="none")).count() == 0
    assert moves.waste_pockets(fact_rows(spark, [("2024-01-01", "A", "Search", "0.00", 1, "5.00")])).count() == 0
