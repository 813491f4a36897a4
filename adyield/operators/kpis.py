"""Dashboard figures: portfolio totals, waste, flagged segment tables and pages."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.exact import rounded_ratio
from adyield.operators.cuts import flag_columns, thresholds_scalar
from adyield.operators.ranking import number_rows
from adyield.operators.reports import campaign_order, segment_totals
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import REVENUE_SUM, SEGMENT, SPEND_SUM, THRESHOLD


def portfolio_kpis(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """One row: total spend and revenue (0.00 when empty) and unrounded blended ROAS."""
    agg = apply_scope(fact, scope).agg(
        F.coalesce(F.sum("ad_spend"), F.lit(0)).cast(SPEND_SUM).alias("total_spend"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM).alias("total_revenue"),
    )
    return agg.withColumn(
        "blended_roas",
        F.when(F.col("total_spend") == 0, F.lit(0.0)).otherwise(
            F.col("total_revenue").cast("double") / F.col("total_spend").cast("double")
        ),
    )


def wasted_spend_kpi(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """One row: thresholds of the strict cut, how many segments it flags and their spend."""
    segments = segment_totals(fact, scope)
    t = thresholds_scalar(segments)
    flagged = flag_columns(segments, t)
    counts = flagged.agg(
        F.count("*").alias("segments"),
        F.count_if("is_flagged").cast("bigint").alias("flagged_segments"),
        F.coalesce(F.sum(F.when(F.col("is_flagged"), F.col("total_spend"))), F.lit(0)).cast(SPEND_SUM).alias("wasted_spend"),
    )
    empty = F.col("segments") == 0
    zero = F.lit(0).cast(THRESHOLD)
    return counts.select(
        F.when(empty, zero).otherwise(t.getField("median_spend")).alias("median_spend"),
        F.when(empty, zero).otherwise(t.getField("p25_roas")).alias("p25_roas"),
        "flagged_segments",
        "wasted_spend",
    )


def campaign_rank(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Segments numbered 1..n in report order (worst ROAS first, null last, ties by key)."""
    return number_rows(segment_totals(fact, scope), campaign_order()).orderBy("position")


def campaign_page(fact: DataFrame, scope: Scope | None = None, page: int = 0, size: int = 10) -> DataFrame:
    """One zero-based page of the flagged campaign table, with the page count.

    The page is a top-(page+1)*size selection (each task keeps only that many rows),
    so no global numbering is needed for the few rows a page shows.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    flagged = flag_columns(segment_totals(fact, scope)).drop("is_loose")
    n = flagged.select(F.count("*").alias("n")).scalar()
    page_rows = flagged.orderBy(*campaign_order()).offset(page * size).limit(size)
    within = Window.orderBy(*campaign_order())
    return page_rows.select(
        *SEGMENT, "total_spend", "total_revenue", "roas", "is_flagged",
        (F.row_number().over(within) + F.lit(page * size)).cast("bigint").alias("position"),
        F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("bigint").alias("page_count"),
    ).orderBy("position")


def flagged_spend_by_channel(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Per cut and channel: flagged segments, their spend and its share of the channel.

    Thresholds are over all segments in scope; one aggregation per channel feeds
    both cuts, which are then unpivoted into rows.
    """
    flagged = flag_columns(segment_totals(fact, scope))
    per_channel = flagged.groupBy("platform").agg(
        F.sum("total_spend").cast(SPEND_SUM).alias("channel_spend"),
        F.count_if("is_loose").cast("bigint").alias("loose_n"),
        F.coalesce(F.sum(F.when(F.col("is_loose"), F.col("total_spend"))), F.lit(0)).cast(SPEND_SUM).alias("loose_s"),
        F.count_if("is_flagged").cast("bigint").alias("strict_n"),
        F.coalesce(F.sum(F.when(F.col("is_flagged"), F.col("total_spend"))), F.lit(0)).cast(SPEND_SUM).alias("strict_s"),
    )
    rows = per_channel.select(
        "platform", "channel_spend",
        F.explode(
            F.array(
                F.struct(F.lit("loose").alias("cut"), F.col("loose_n").alias("n"), F.col("loose_s").alias("s")),
                F.struct(F.lit("strict").alias("cut"), F.col("strict_n").alias("n"), F.col("strict_s").alias("s")),
            )
        ).alias("c"),
    )
    return rows.select(
        F.col("c.cut").alias("cut"),
        "platform",
        F.col("c.n").alias("flagged_segments"),
        F.col("c.s").alias("flagged_spend"),
        "channel_spend",
        rounded_ratio(F.col("c.s") * F.lit(100), F.col("channel_spend"), 2).alias("share_pct"),
    ).orderBy("cut", "platform")


def spend_pacing(fact: DataFrame, as_of=None) -> DataFrame:
    """Month-to-date spend and revenue per channel against the same days of the previous month.

    as_of defaults to the latest event date.  The previous window runs from the first
    of the previous month to the same day of month (the month's last day when it is
    shorter).  Both windows become literal date ranges pushed into the scan.
    """
    if as_of is None:
        as_of = fact.agg(F.max("event_date")).first()[0]
        if as_of is None:
            return fact.sparkSession.createDataFrame(
                [], "platform string, mtd_spend decimal(22,2), mtd_revenue decimal(24,2), "
                "prior_spend decimal(22,2), prior_revenue decimal(24,2), spend_change_pct decimal(18,2)"
            )
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = as_of.replace(day=1)
    prior_start = (start - dt.timedelta(days=1)).replace(day=1)
    prior_end = prior_start.replace(day=min(as_of.day, calendar.monthrange(prior_start.year, prior_start.month)[1]))
    in_mtd = F.col("event_date").between(F.lit(start), F.lit(as_of))
    in_prior = F.col("event_date").between(F.lit(prior_start), F.lit(prior_end))
    rows = fact.filter(in_mtd | in_prior)
    zero_s, zero_r = F.lit(0).cast(SPEND_SUM), F.lit(0).cast(REVENUE_SUM)
    per = rows.groupBy("platform").agg(
        F.coalesce(F.sum(F.when(in_mtd, F.col("ad_spend"))), zero_s).cast(SPEND_SUM).alias("mtd_spend"),
        F.coalesce(F.sum(F.when(in_mtd, F.col("revenue"))), zero_r).cast(REVENUE_SUM).alias("mtd_revenue"),
        F.coalesce(F.sum(F.when(in_prior, F.col("ad_spend"))), zero_s).cast(SPEND_SUM).alias("prior_spend"),
        F.coalesce(F.sum(F.when(in_prior, F.col("revenue"))), zero_r).cast(REVENUE_SUM).alias("prior_revenue"),
    )
    return per.withColumn(
        "spend_change_pct",
        rounded_ratio((F.col("mtd_spend") - F.col("prior_spend")) * F.lit(100), F.col("prior_spend"), 2),
    ).orderBy("platform")
