"""Where budget could move, how revenue answers to spend, and what a reload changed in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.exact import rounded_ratio, units
from adyield.operators.cuts import flag_columns, thresholds_scalar
from adyield.operators.reports import segment_totals, totals
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import CPA_OUT, REVENUE_SUM, ROAS_OUT, SEGMENT, SPEND_SUM
from adyield.session import cut_lineage

MARKET = ["industry", "country"]


def reallocation_targets(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Each segment of the strict cut, with the segment of its market that earns most per unit of spend.

    A market is an industry in a country.  A target needs at least the median segment spend and a
    higher ROAS; ties go to the first platform and campaign type.  revenue_gain is what the same
    spend would have earned more there.  Without a target these columns are null.
    """
    segments = segment_totals(fact, scope)
    t = thresholds_scalar(segments)
    # The best segment of a market is the target of all its flagged segments that earn less, so
    # one row per market is enough and no pairs of segments are compared.
    best = (
        segments.filter((F.col("total_spend") >= t.getField("median_spend")) & F.col("roas").isNotNull())
        .groupBy(*MARKET).agg(F.min(F.struct((-F.col("roas")).alias("loss"), "platform", "campaign_type")).alias("best"))
        .select(*[F.col(c).alias(f"_{c}") for c in MARKET], "best", (-F.col("best.loss")).cast(ROAS_OUT).alias("best_roas"))
    )
    same_market = F.col("industry").eqNullSafe(F.col("_industry")) & F.col("country").eqNullSafe(F.col("_country"))
    flagged = flag_columns(segments, t).filter("is_flagged")
    return flagged.join(best, same_market & (F.col("best_roas") > F.col("roas")), "left").select(
        *SEGMENT, "total_spend", "roas",
        F.col("best.platform").alias("target_platform"),
        F.col("best.campaign_type").alias("target_campaign_type"),
        F.col("best_roas").alias("target_roas"),
        F.round(F.col("total_spend") * (F.col("best_roas") - F.col("roas")), 2).cast(REVENUE_SUM).alias("revenue_gain"),
    )


def spend_response(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """How much more revenue each segment brings for more spend.

    elasticity is the slope of log daily revenue over log daily spend, on the days where both are
    above 0; marginal_roas is that share of the days' blended ROAS.  Both are null if all days have
    the same spend.
    """
    daily = totals(apply_scope(fact, scope), SEGMENT + ["event_date"], conversions=False).filter("total_spend > 0 and total_revenue > 0")
    spend, revenue = F.col("total_spend").cast("double"), F.col("total_revenue").cast("double")
    fitted = daily.groupBy(*SEGMENT).agg(
        F.count("*").alias("days"),
        F.when(F.min("total_spend") < F.max("total_spend"), F.regr_slope(F.log(revenue), F.log(spend))).alias("elasticity"),
        (F.sum("total_revenue").cast("double") / F.sum("total_spend").cast("double")).alias("blended"),
    )
    return fitted.select(*SEGMENT, "days", "elasticity", (F.col("elasticity") * F.col("blended")).alias("marginal_roas"))


def reload_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Channel and segment report rows whose spend, revenue or conversions differ between two fact tables.

    change tells whether a row was added, removed or changed; the columns of a missing side are null.
    """
    measures = {"spend": ("ad_spend", SPEND_SUM), "revenue": ("revenue", REVENUE_SUM), "conversions": ("conversions", "bigint")}
    columns = [*SEGMENT, *(c for c, _ in measures.values())]
    rows = old.select(*columns, F.lit("old").alias("side")).unionByName(new.select(*columns, F.lit("new").alias("side")))
    segments = rows.groupBy(*SEGMENT).agg(
        *(F.sum(F.when(F.col("side") == side, F.col(c))).cast(kind).alias(f"{side}_{name}") for name, (c, kind) in measures.items() for side in ("old", "new")),
        *(F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in ("old", "new")),
    )
    sums = [c for c in segments.columns if c not in SEGMENT]
    channels = segments.groupBy("platform").agg(*(F.sum(c).cast(segments.schema[c].dataType).alias(c) for c in sums))
    both = segments.withColumn("level", F.lit("segment")).unionByName(channels.withColumn("level", F.lit("channel")), allowMissingColumns=True)
    same = F.lit(True)
    for name in measures:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").when(~same, "changed")
    ratios = [
        rounded_ratio(F.col(f"{side}_{a}"), F.col(f"{side}_{b}"), places).cast(kind).alias(f"{side}_{name}")
        for name, a, b, places, kind in (("roas", "revenue", "spend", 4, ROAS_OUT), ("cpa", "spend", "conversions", 2, CPA_OUT))
        for side in ("old", "new")
    ]
    return both.select(
        "level", *SEGMENT, change.alias("change"), *(f"{side}_{name}" for name in measures for side in ("old", "new")), *ratios
    ).filter("change is not null")


def channel_like_for_like(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """ROAS of every two channels over the markets where both spend, with the same weights for both.

    A market is a campaign type, industry and country; it weighs what both channels spend there, so
    neither looks better for serving better markets.  Repeated observations count.
    """
    market = [c for c in SEGMENT if c != "platform"]
    spending = apply_scope(fact, scope).groupBy(*SEGMENT).agg(F.sum("ad_spend").alias("spend"), F.sum("revenue").alias("revenue")).filter("spend > 0")
    # The join sees one row per channel and market, however many observations these have.
    a, b = (spending.select(*(F.col(c).alias(f"{c}_{side}") for c in spending.columns)) for side in "ab")
    both = F.col("platform_a") < F.col("platform_b")
    for c in market:
        both = both & F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
    weight = F.col("spend_a") + F.col("spend_b")
    mean = lambda side: F.sum(
        weight.cast("double") * F.col(f"revenue_{side}").cast("double") / F.col(f"spend_{side}").cast("double")
    ) / F.sum(weight.cast("double"))
    return a.join(b, both).groupBy("platform_a", "platform_b").agg(
        F.count("*").alias("shared_markets"), F.sum(weight).cast(REVENUE_SUM).alias("shared_spend"), mean("a").alias("roas_a"), mean("b").alias("roas_b")
    )


def waste_pockets(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The slices of the business that bound weak return best.

    A slice fixes one to four of the segment's dimensions (the others are null) and holds all rows with
    those values.  Its shortfall is what its spend would have earned more at the average ROAS of the
    scope.  A slice is returned if its shortfall is positive, above that of every wider slice around it
    and no less than that of any narrower one inside it.  Shortfalls are compared as exact fractions.
    A scope without spend has no such slices.
    """
    sets = range(1, 1 << len(SEGMENT))
    fixed = lambda mask, value: F.struct(F.lit(mask).alias("mask"), *((value(c) if mask >> i & 1 else F.lit(None).cast("string")).alias(c) for i, c in enumerate(SEGMENT)))
    segments = apply_scope(fact, scope).groupBy(*SEGMENT).agg(F.sum("ad_spend").alias("spend"), F.sum("revenue").alias("revenue"))
    slices = cut_lineage(
        segments.select(F.explode(F.array(*(fixed(m, F.col) for m in sets))).alias("slice"), "spend", "revenue")
        .groupBy("slice").agg(F.sum("spend").cast(SPEND_SUM).alias("total_spend"), F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"))
    )
    # The slices that fix the platform alone make up the whole scope.
    whole = slices.filter("slice.mask = 1").agg(F.sum("total_spend").alias("spend"), F.sum("total_revenue").alias("revenue")).first()
    spend, revenue = units(F.lit(whole.spend), 2), units(F.lit(whole.revenue), 2)
    # The shortfall in cents, times the scope's spend.
    short = slices.withColumn("_short", units(F.col("total_spend"), 2) * revenue - units(F.col("total_revenue"), 2) * spend)
    within = F.array(*(
        F.when((F.col("slice.mask") != m) & (F.col("slice.mask").bitwiseAND(m) == m), fixed(m, lambda c: F.col(f"slice.{c}"))) for m in sets
    ))
    around = short.select(F.col("slice").alias("_inner"), F.col("_short").alias("_inner_short"), F.explode(F.array_compact(within)).alias("_outer"))
    inside = around.groupBy("_outer").agg(F.max("_inner_short").alias("_most_inside"))
    wider = around.join(short.select(F.col("slice").alias("_outer"), F.col("_short").alias("_outer_short")), "_outer").groupBy("_inner").agg(F.max("_outer_short").alias("_most_around"))
    best = (
        short.filter("_short > 0").join(inside, F.col("slice") == F.col("_outer"), "left").join(wider, F.col("slice") == F.col("_inner"), "left")
        .filter("(_most_inside is null or _short >= _most_inside) and (_most_around is null or _short > _most_around)")
    )
    doubled = 2 * F.col("_short") + spend
    shortfall = (doubled - doubled % (2 * spend)) / (2 * spend) / 100
    return best.select(
        *(F.col(f"slice.{c}").alias(c) for c in SEGMENT), "total_spend", "total_revenue",
        rounded_ratio(F.col("total_revenue"), F.col("total_spend"), 4).cast(ROAS_OUT).alias("roas"), shortfall.cast(REVENUE_SUM).alias("shortfall"),
    )
