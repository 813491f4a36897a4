"""Audits of the loaded fact table: shape, repeated keys, copies and ratio drift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.functions.exact import rounded_ratio
from adyield.schema import FACT_COLUMNS, REVENUE_SUM, SEGMENT, SPEND_SUM

OBSERVATION_KEY = ["event_date"] + SEGMENT
# Every column but the row id: two rows equal in all of these are copies.
COPY_COLUMNS = [c for c in FACT_COLUMNS if c != "id"]
# Every column but id and loaded_at: distinct values of these are versions of a key.
VERSION_COLUMNS = [c for c in FACT_COLUMNS if c not in ("id", "loaded_at")]


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One row: rows, date range, days, channels, segments, repeated keys and copies.

    Copies are counted by one aggregation over all non-id columns; its output (one
    row per distinct observation) is rolled up to the observation key and then to
    one row, so each shuffle carries pre-aggregated data.
    """
    distinct_rows = fact.groupBy(*COPY_COLUMNS).agg(F.count("*").alias("n"))
    per_key = distinct_rows.groupBy(*OBSERVATION_KEY).agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("days_with_data"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct(*SEGMENT).alias("segments"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_in_repeated_keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("bigint").alias("exact_duplicates"),
    )


def dataset_profile_by_channel(fact: DataFrame) -> DataFrame:
    """dataset_profile per channel: which channel's rows carry the repeated keys and copies."""
    distinct_rows = fact.groupBy(*COPY_COLUMNS).agg(F.count("*").alias("n"))
    per_key = distinct_rows.groupBy(*OBSERVATION_KEY).agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return per_key.groupBy("platform").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("days_with_data"),
        F.count_distinct("campaign_type", "industry", "country").alias("segments"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_in_repeated_keys"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_duplicates"),
    ).orderBy("platform")


def repeated_observation_keys(fact: DataFrame) -> DataFrame:
    """(event_date, segment) keys held by two or more rows, with rows, versions and sums."""
    versions = fact.groupBy(*VERSION_COLUMNS).agg(
        F.count("*").alias("n"),
        F.sum("ad_spend").alias("spend"),
        F.sum("revenue").alias("revenue_sum"),
    )
    per_key = versions.groupBy(*OBSERVATION_KEY).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("*").cast("bigint").alias("versions"),
        F.sum("spend").cast(SPEND_SUM).alias("total_spend"),
        F.sum("revenue_sum").cast(REVENUE_SUM).alias("total_revenue"),
    )
    # Unordered: the result grows with the data and no consumer needs an order.
    return per_key.filter(F.col("row_count") >= 2)


def exact_duplicate_observations(fact: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but id, with their ids ascending.

    collect_list is partially aggregated per map task before the shuffle; the id
    list of a group is as long as the group itself, which is what the report asks for.
    """
    groups = fact.groupBy(*COPY_COLUMNS).agg(
        F.count("*").cast("bigint").alias("copies"),
        F.collect_list("id").alias("ids"),
    )
    return groups.filter(F.col("copies") >= 2).withColumn("ids", F.array_sort("ids"))


def exact_duplicate_rows(fact: DataFrame) -> DataFrame:
    """Every row that equals another in all columns but id, with the number of such rows.

    The long form of exact_duplicate_observations: no value or task grows with a group of copies.
    """
    groups = fact.groupBy(*COPY_COLUMNS).agg(F.count("*").cast("bigint").alias("copies")).filter(F.col("copies") >= 2)
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"copied.{c}")) for c in COPY_COLUMNS]
    return fact.alias("row").join(groups.alias("copied"), same).select("row.*", "copied.copies")


def _drifts(num: Column, den: Column, stated: Column, tolerance: Decimal) -> Column:
    """|num/den - stated| > tolerance * max(|num/den|, 1e-9), with num/den = 0 when den = 0.

    Multiplied through by the (positive) divisor, so the test is exact decimal
    arithmetic with no division at all.
    """
    tol = F.lit(tolerance)
    eps = F.lit(Decimal("0.000000001"))
    when_zero = F.abs(stated) > tol * eps
    scaled = F.abs(num - stated * den) > tol * F.greatest(F.abs(num), eps * F.abs(den))
    return F.when(den == 0, when_zero).otherwise(scaled)


def fact_ratio_drift(fact: DataFrame, tolerance: Decimal = Decimal("0.02")) -> DataFrame:
    """Fact rows whose stored CTR, CPA or ROAS is off its counts by more than tolerance."""
    flags = fact.select(
        "id",
        _drifts(F.col("clicks").cast("decimal(10,0)"), F.col("impressions").cast("decimal(10,0)"), F.col("ctr"), tolerance).alias("ctr_drift"),
        _drifts(F.col("ad_spend"), F.col("conversions").cast("decimal(10,0)"), F.col("cpa"), tolerance).alias("cpa_drift"),
        _drifts(F.col("revenue"), F.col("ad_spend"), F.col("roas"), tolerance).alias("roas_drift"),
    )
    return flags.filter(F.col("ctr_drift") | F.col("cpa_drift") | F.col("roas_drift"))


def load_summary(fact: DataFrame) -> DataFrame:
    """One row: rows in the table and its first and last event date."""
    return fact.agg(
        F.count("*").cast("bigint").alias("row_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def missing_channel_days(fact: DataFrame) -> DataFrame:
    """Per channel, the calendar days between its first and last day that have no rows.

    Rolling and weekly reports skip such days rather than counting them as zero;
    this lists them.  The calendar per channel is bounded by its date range, and the
    days present come from a per-channel daily aggregate.
    """
    present = fact.groupBy("platform", "event_date").agg(F.count("*").alias("_n"))
    spans = present.groupBy("platform").agg(F.min("event_date").alias("_a"), F.max("event_date").alias("_b"))
    calendar = spans.select("platform", F.explode(F.sequence("_a", "_b")).alias("event_date"))
    return calendar.join(present, ["platform", "event_date"], "left_anti").orderBy("platform", "event_date")


def late_arrivals(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per channel and event month: rows, rows loaded more than `days` days after their event, and their share.

    A late row changes reports that were already produced for its month; the share
    shows how much a month's figures may still move.  Load days are taken in UTC.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    late = F.datediff(load_day, F.col("event_date")) > F.lit(days)
    per = fact.groupBy("platform", F.trunc("event_date", "month").alias("event_month")).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
    )
    return per.withColumn(
        "late_pct", rounded_ratio(F.col("late_rows") * F.lit(100), F.col("rows"), 2, scale=0)
    ).orderBy("platform", "event_month")
