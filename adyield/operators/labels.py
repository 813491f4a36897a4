"""Display-ready versions of the channel, week-over-week and campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.labels import DOT, compact_money, roas_text, short_date, signed_percent, whole_dollars
from adyield.operators.cuts import flag_segments
from adyield.operators.reports import roas_by_channel, wow_efficiency
from adyield.operators.scope import Scope
from adyield.schema import SEGMENT


def label_report(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The channel report as labels: compact spend and revenue, ROAS and whole-dollar CPA."""
    return roas_by_channel(fact, scope).select(
        "platform",
        compact_money(F.col("total_spend")).alias("spend_label"),
        compact_money(F.col("total_revenue")).alias("revenue_label"),
        roas_text(F.col("roas")).alias("roas_label"),
        whole_dollars(F.col("cpa")).alias("cpa_label"),
    )


def label_wow_report(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The week-over-week report as labels: 'Jan 5', '1.33x', '+2.5%'."""
    return wow_efficiency(fact, scope).select(
        "platform", "week_start",
        short_date(F.col("week_start")).alias("week_label"),
        roas_text(F.col("weekly_roas")).alias("roas_label"),
        signed_percent(F.col("roas_wow_pct_change")).alias("change_label"),
    )


def label_campaign_report(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """The flagged campaign table as labels: segment key, two-line title, money and ROAS."""
    return flag_segments(fact, scope).select(
        *SEGMENT,
        F.concat_ws("|", *SEGMENT).alias("segment_key"),
        F.concat(F.col("platform"), F.lit(DOT), F.col("campaign_type")).alias("title_label"),
        F.concat(F.col("industry"), F.lit(DOT), F.col("country")).alias("detail_label"),
        whole_dollars(F.col("total_spend")).alias("spend_label"),
        whole_dollars(F.col("total_revenue")).alias("revenue_label"),
        roas_text(F.col("roas")).alias("roas_label"),
    )
