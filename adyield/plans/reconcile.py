"""Cross-checks between reports that must agree on each channel's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.operators.reports import daily_channel, roas_by_channel, segment_totals, weekly_channel
from adyield.operators.scope import Scope
from adyield.schema import REVENUE_SUM, SPEND_SUM


def reconcile_report_totals(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Per channel: spend from the channel, segment, daily and weekly reports, and whether all agree.

    Each report is computed on its own (its own grouping), then rolled up to the
    channel; the four small channel rows are joined on platform.
    """
    def rolled(df, spend, revenue, tag):
        return df.groupBy("platform").agg(
            F.sum(spend).cast(SPEND_SUM).alias(f"spend_{tag}"),
            F.sum(revenue).cast(REVENUE_SUM).alias(f"revenue_{tag}"),
        )

    channel = roas_by_channel(fact, scope).select(
        "platform", F.col("total_spend").alias("spend_channel"), F.col("total_revenue").alias("revenue_channel")
    )
    seg = rolled(segment_totals(fact, scope), "total_spend", "total_revenue", "segments")
    day = rolled(daily_channel(fact, scope), "daily_spend", "daily_revenue", "daily")
    week = rolled(weekly_channel(fact, scope), "weekly_spend", "weekly_revenue", "weekly")
    joined = channel.join(seg, "platform", "full").join(day, "platform", "full").join(week, "platform", "full")
    agree = (
        (F.col("spend_channel") == F.col("spend_segments"))
        & (F.col("spend_channel") == F.col("spend_daily"))
        & (F.col("spend_channel") == F.col("spend_weekly"))
        & (F.col("revenue_channel") == F.col("revenue_segments"))
        & (F.col("revenue_channel") == F.col("revenue_daily"))
        & (F.col("revenue_channel") == F.col("revenue_weekly"))
    )
    return joined.select(
        "platform", "spend_channel", "spend_segments", "spend_daily", "spend_weekly", "revenue_channel",
        F.coalesce(agree, F.lit(False)).alias("agree"),
    ).orderBy("platform")
