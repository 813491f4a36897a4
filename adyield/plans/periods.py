"""Reports for every named period (full years and quarters) in one run.

Fact rows are first rolled up to one row per key and day, then joined on the date to
the days of each preset and rolled up again per preset; the join touches the small
daily aggregate, never the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.operators.cuts import flag_columns, thresholds_of
from adyield.operators.reports import with_ratios
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import REVENUE_SUM, SEGMENT, SPEND_SUM
from adyield.session import cut_lineage


def _per_preset(fact: DataFrame, presets: DataFrame, keys: list) -> DataFrame:
    daily = fact.groupBy(*keys, "event_date").agg(
        F.sum("ad_spend").alias("s"), F.sum("revenue").alias("r"), F.sum("conversions").alias("c")
    )
    days = presets.select("preset_id", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    return daily.join(days, "event_date").groupBy("preset_id", *keys).agg(
        F.sum("s").cast(SPEND_SUM).alias("total_spend"),
        F.sum("r").cast(REVENUE_SUM).alias("total_revenue"),
        F.sum("c").cast("bigint").alias("total_conversions"),
    )


def roas_by_channel_per_period(fact: DataFrame, presets: DataFrame) -> DataFrame:
    """The channel report for every preset, tagged with preset_id."""
    out = with_ratios(_per_preset(fact, presets, ["platform"]))
    return out.select(
        "preset_id", "platform", "total_spend", "total_revenue", "total_conversions", "roas", "cpa"
    ).orderBy("preset_id", F.col("roas").desc_nulls_first(), "platform")


def underperformers_per_period(fact: DataFrame, presets: DataFrame) -> DataFrame:
    """Per preset: segments, spend, and how many segments and how much spend each cut flags."""
    segs = with_ratios(_per_preset(fact, presets, SEGMENT))
    thresholds = thresholds_of(segs, ["preset_id"]).drop("segments")
    # One thresholds row per preset; adaptive execution broadcasts it once measured.
    flagged = segs.join(thresholds, "preset_id")
    spend_ok = F.col("total_spend") >= F.col("median_spend")
    loose = spend_ok & (F.col("roas") < F.col("median_roas"))
    strict = spend_ok & (F.col("roas") < F.col("p25_roas"))
    per = flagged.groupBy("preset_id").agg(
        F.count("*").cast("bigint").alias("segments"),
        F.sum("total_spend").cast(SPEND_SUM).alias("total_spend"),
        F.count_if(loose).cast("bigint").alias("loose_segments"),
        F.coalesce(F.sum(F.when(loose, F.col("total_spend"))), F.lit(0)).cast(SPEND_SUM).alias("loose_spend"),
        F.count_if(strict).cast("bigint").alias("strict_segments"),
        F.coalesce(F.sum(F.when(strict, F.col("total_spend"))), F.lit(0)).cast(SPEND_SUM).alias("strict_spend"),
    )
    zero = F.lit(0).cast(SPEND_SUM)
    return presets.select("preset_id").join(per, "preset_id", "left").select(
        "preset_id",
        F.coalesce("segments", F.lit(0).cast("bigint")).alias("segments"),
        F.coalesce("total_spend", zero).alias("total_spend"),
        F.coalesce("loose_segments", F.lit(0).cast("bigint")).alias("loose_segments"),
        F.coalesce("loose_spend", zero).alias("loose_spend"),
        F.coalesce("strict_segments", F.lit(0).cast("bigint")).alias("strict_segments"),
        F.coalesce("strict_spend", zero).alias("strict_spend"),
    ).orderBy("preset_id")


def report_checkpoints(fact: DataFrame, presets: DataFrame, channel: str = "Google Ads", preset_id: str = "2024_q1") -> DataFrame:
    """Reconciliation figures as (check_name, value) rows."""
    bounds = presets.filter(F.col("preset_id") == preset_id).select("start_date", "end_date").collect()
    if len(bounds) != 1:
        raise ValueError(f"unknown preset {preset_id!r}")
    in_period = Scope(bounds[0]["start_date"], bounds[0]["end_date"]).predicate()
    # One pass over the fact table: each segment's totals, and those of the period beside them.
    measures = {"total_spend": "ad_spend", "total_revenue": "revenue", "total_conversions": "conversions"}
    segments = cut_lineage(apply_scope(fact, None).groupBy(*SEGMENT).agg(
        *(F.sum(c).alias(name) for name, c in measures.items()),
        *(F.sum(F.when(in_period, F.col(c))).alias(f"period_{name}") for name, c in measures.items()),
        F.count_if(in_period).alias("period_rows"),
    ))
    of_period = segments.where("period_rows > 0").select(*SEGMENT, *(F.col(f"period_{name}").alias(name) for name in measures))
    value = "decimal(24,4)"

    def checks(rows: DataFrame, **counts) -> DataFrame:
        figures = rows.agg(*(F.count_if(c).cast(value).alias(name) for name, c in counts.items()))
        return figures.select(F.explode(F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("value")) for name in counts))).alias("c")).select("c.*")

    per_channel = with_ratios(segments.groupBy("platform").agg(*(F.sum(name).alias(name) for name in measures)))
    return (
        checks(flag_columns(with_ratios(segments)), segments_in_channel=F.col("platform") == channel, segments_all=F.lit(True), loose_all=F.col("is_loose"))
        .unionByName(checks(flag_columns(with_ratios(of_period)), loose_period=F.col("is_loose")))
        .unionByName(per_channel.select(F.concat(F.lit("roas:"), F.col("platform")).alias("check_name"), F.col("roas").cast(value).alias("value")))
    )
