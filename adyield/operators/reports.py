"""The channel, segment, daily and weekly reports and their windows.

Each report is an ordinary partial-plus-final aggregate over the scoped fact rows,
so a hot segment or channel is combined map-side before the shuffle.  Ratios are
ratios of sums ("blended"), never averages of row ratios, and are computed exactly
from the decimal sums (see adyield.functions.exact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.exact import change_contribution, pct_change, rounded_ratio
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import CPA_OUT, REVENUE_SUM, ROAS_OUT, SEGMENT, SPEND_SUM


def totals(fact: DataFrame, keys: list, conversions: bool = True) -> DataFrame:
    """Exact spend, revenue (and conversion) sums per key."""
    aggs = [
        F.sum("ad_spend").cast(SPEND_SUM).alias("total_spend"),
        F.sum("revenue").cast(REVENUE_SUM).alias("total_revenue"),
    ]
    if conversions:
        aggs.append(F.sum("conversions").cast("bigint").alias("total_conversions"))
    return fact.groupBy(*keys).agg(*aggs)


def with_ratios(df: DataFrame, spend="total_spend", revenue="total_revenue", conversions="total_conversions") -> DataFrame:
    """Add blended roas (4 places) and cpa (2 places); null where the divisor is 0."""
    return df.withColumns(
        {
            "roas": rounded_ratio(F.col(revenue), F.col(spend), 4).cast(ROAS_OUT),
            "cpa": rounded_ratio(F.col(spend), F.col(conversions), 2).cast(CPA_OUT),
        }
    )


def roas_by_channel(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Spend, revenue, conversions, blended ROAS and CPA per channel, best ROAS first."""
    out = with_ratios(totals(apply_scope(fact, scope), ["platform"]))
    return out.select(
        "platform", "total_spend", "total_revenue", "total_conversions", "roas", "cpa"
    ).orderBy(F.col("roas").desc_nulls_first(), F.col("platform").asc())


def segment_totals(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The unordered segment rows of roas_by_campaign: the input of every cut."""
    out = with_ratios(totals(apply_scope(fact, scope), SEGMENT))
    return out.select(*SEGMENT, "total_spend", "total_revenue", "total_conversions", "roas", "cpa")


def campaign_order() -> list:
    """Report order of segments: worst ROAS first, null ROAS last, ties by key."""
    return [F.col("roas").asc_nulls_last()] + [F.col(k).asc() for k in SEGMENT]


def roas_by_campaign(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The channel measures per campaign segment, worst ROAS first."""
    return segment_totals(fact, scope).orderBy(*campaign_order())


def daily_channel(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Spend and revenue per channel and day that has rows; missing days stay absent."""
    out = totals(apply_scope(fact, scope), ["platform", "event_date"], conversions=False)
    return out.select(
        "platform", "event_date",
        F.col("total_spend").alias("daily_spend"), F.col("total_revenue").alias("daily_revenue"),
    )


def rolling_roas(fact: DataFrame, scope: Scope | None = None, days: int = 7) -> DataFrame:
    """Blended ROAS over the trailing `days` calendar days per channel, per day with data.

    The window is a RANGE frame over the day number, so gaps shorten the window
    instead of reaching further back.  It runs on the daily aggregate: one row per
    channel and day, so a window partition is one channel's calendar.
    """
    daily = daily_channel(fact, scope)
    w = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    out = daily.withColumn(
        "rolling_7d_roas",
        rounded_ratio(F.sum("daily_revenue").over(w), F.sum("daily_spend").over(w), 4).cast(ROAS_OUT),
    )
    return out.orderBy("platform", "event_date")


def rolling_roas_by_segment(fact: DataFrame, scope: Scope | None = None, days: int = 7) -> DataFrame:
    """Trailing `days`-calendar-day blended ROAS per campaign segment, per day with data.

    Runs on (segment, day) sums, so a window partition is one segment's calendar:
    bounded by the number of days however many rows the segment has.
    """
    daily = totals(apply_scope(fact, scope), SEGMENT + ["event_date"], conversions=False)
    w = Window.partitionBy(*SEGMENT).orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        *SEGMENT, "event_date",
        F.col("total_spend").alias("daily_spend"), F.col("total_revenue").alias("daily_revenue"),
        rounded_ratio(F.sum("total_revenue").over(w), F.sum("total_spend").over(w), 4).cast(ROAS_OUT).alias("rolling_7d_roas"),
    )


def week_start(date_col: str = "event_date"):
    """The Monday on or before a date."""
    return F.trunc(F.col(date_col), "week")


def weekly_channel(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Spend, revenue and ROAS per channel and Monday-start week with rows."""
    scoped = apply_scope(fact, scope).withColumn("week_start", week_start())
    out = totals(scoped, ["platform", "week_start"], conversions=False)
    return out.select(
        "platform", "week_start",
        F.col("total_spend").alias("weekly_spend"),
        F.col("total_revenue").alias("weekly_revenue"),
        rounded_ratio(F.col("total_revenue"), F.col("total_spend"), 4).cast(ROAS_OUT).alias("weekly_roas"),
    )


def wow_efficiency(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Weekly ROAS against the channel's previous week with data, as a percent change."""
    weekly = weekly_channel(fact, scope)
    w = Window.partitionBy("platform").orderBy("week_start")
    prior = F.lag("weekly_roas").over(w)
    out = weekly.withColumn("prior_week_roas", prior.cast(ROAS_OUT)).withColumn(
        "roas_wow_pct_change",
        pct_change(F.col("weekly_roas"), F.col("prior_week_roas")).cast("decimal(18,2)"),
    )
    return out.orderBy("platform", "week_start")


def roas_change_drivers(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """How much each segment added to its channel's change of weekly ROAS, or took from it.

    A week is compared with the channel's previous week with rows; both need spend.  A segment with
    rows in either week adds what it earned above the channel's prior ROAS, per unit of the channel's
    spend, less the same of the prior week: it counts if it earns better or worse than before, and if
    spend moves to or from it.  A channel's contributions of a week add up to its change of ROAS.
    """
    scoped = apply_scope(fact, scope).withColumn("week_start", week_start())
    weekly = totals(scoped, [*SEGMENT, "week_start"], conversions=False)
    by_week = Window.partitionBy("platform").orderBy("week_start")
    channels = weekly.groupBy("platform", "week_start").agg(F.sum("total_spend").alias("s"), F.sum("total_revenue").alias("r")).withColumns({
        "next_week": F.lead("week_start").over(by_week), "prior_s": F.lag("s").over(by_week), "prior_r": F.lag("r").over(by_week),
    })
    # Each segment week counts as the current week, and as the prior one of the channel's next week.
    money = ["spend", "revenue", "prior_spend", "prior_revenue"]
    none = F.lit(0)
    sides = weekly.join(channels.select("platform", "week_start", "next_week"), ["platform", "week_start"]).select(*SEGMENT, F.explode(F.array(
        F.struct("week_start", F.col("total_spend").alias("spend"), F.col("total_revenue").alias("revenue"), none.alias("prior_spend"), none.alias("prior_revenue")),
        F.struct(F.col("next_week").alias("week_start"), none.alias("spend"), none.alias("revenue"), F.col("total_spend").alias("prior_spend"), F.col("total_revenue").alias("prior_revenue")),
    )).alias("side")).select(*SEGMENT, "side.*")
    pairs = sides.groupBy("platform", "week_start", *SEGMENT[1:]).agg(
        *(F.sum(c).cast(REVENUE_SUM if "revenue" in c else SPEND_SUM).alias(c) for c in money)
    )
    compared = channels.where("s > 0 and prior_s > 0").select("platform", "week_start", "s", "prior_s", "prior_r")
    contribution = change_contribution(*(F.col(c) for c in ("revenue", "spend", "prior_revenue", "prior_spend", "s", "prior_s", "prior_r")))
    return pairs.join(compared, ["platform", "week_start"]).select(
        "platform", "week_start", *SEGMENT[1:], *money, contribution.alias("roas_contribution")
    )


def weekly_totals(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Weekly spend and revenue summed over every channel in scope."""
    scoped = apply_scope(fact, scope).withColumn("week_start", week_start())
    out = totals(scoped, ["week_start"], conversions=False)
    return out.select(
        "week_start", F.col("total_spend").alias("spend"), F.col("total_revenue").alias("revenue")
    ).orderBy("week_start")


def channel_share_shift(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Each channel's share of weekly spend, and its change from the channel's previous week with data.

    Shares are percentages of the week's spend over all channels in scope, rounded
    half away from zero to 2 places; the shift is the difference of the two rounded
    shares (percentage points).  Both windows run on the weekly aggregate: a week
    partition holds one row per channel and a channel partition one row per week.
    """
    weekly = weekly_channel(fact, scope)
    week_total = F.sum("weekly_spend").over(Window.partitionBy("week_start"))
    shares = weekly.withColumn(
        "spend_share_pct", rounded_ratio(F.col("weekly_spend") * F.lit(100), week_total, 2).cast("decimal(18,2)")
    )
    prior = F.lag("spend_share_pct").over(Window.partitionBy("platform").orderBy("week_start"))
    return shares.select(
        "platform", "week_start", "weekly_spend", "spend_share_pct",
        prior.alias("prior_share_pct"),
        (F.col("spend_share_pct") - prior).cast("decimal(18,2)").alias("share_shift_pct"),
    ).orderBy("platform", "week_start")
