"""Daily spend and revenue of the coming weeks per channel, with a backtest on the latest ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.operators.scope import Scope, apply_scope
from adyield.schema import REVENUE_SUM, SPEND_SUM

WEEKS = 8


def _predicted(daily: DataFrame, last: Column, period: str, horizon: int) -> DataFrame:
    """The horizon days after `last`, predicted from the WEEKS weeks that end with it.

    Each day gets the mean of its weekday, days without rows counting as 0, or the mean of all days
    where a channel is younger than a week.
    """
    start = F.date_sub(last, 7 * WEEKS - 1)
    known = daily.filter(F.col("event_date") <= last)
    channels = known.groupBy("platform").agg(F.greatest(F.min("event_date"), start).alias("first"))
    days = channels.select("platform", F.explode(F.sequence("first", last)).alias("event_date"))
    filled = days.join(known, ["platform", "event_date"], "left").select(
        "platform", F.dayofweek("event_date").alias("weekday"), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("spend", "revenue"))
    )
    by_weekday = filled.groupBy("platform", "weekday").agg(F.count("*").alias("n"), F.sum("spend").alias("s"), F.sum("revenue").alias("r"))
    means = by_weekday.select("platform", "weekday", (F.col("s") / F.col("n")).alias("_spend"), (F.col("r") / F.col("n")).alias("_revenue"))
    overall = by_weekday.groupBy("platform").agg((F.sum("s") / F.sum("n")).alias("_any_spend"), (F.sum("r") / F.sum("n")).alias("_any_revenue"))
    coming = overall.withColumn("event_date", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))))
    return coming.withColumn("weekday", F.dayofweek("event_date")).join(means, ["platform", "weekday"], "left").select(
        "platform", F.lit(period).alias("period"), "event_date",
        F.coalesce("_spend", "_any_spend").alias("predicted_spend"), F.coalesce("_revenue", "_any_revenue").alias("predicted_revenue"),
    )


def revenue_forecast(fact: DataFrame, scope: Scope | None = None, horizon: int = 28) -> DataFrame:
    """Predicted daily spend and revenue per channel for the `horizon` days after the last one in scope.

    The period 'backtest' predicts the last `horizon` days from older rows alone and holds their true
    sums beside the predictions, which shows how far to trust the period 'forecast'.
    """
    daily = apply_scope(fact, scope).groupBy("platform", "event_date").agg(
        F.sum("ad_spend").cast(SPEND_SUM).alias("spend"), F.sum("revenue").cast(REVENUE_SUM).alias("revenue")
    )
    last = F.lit(daily.agg(F.max("event_date").alias("last")).first().last).cast("date")
    predicted = _predicted(daily, F.date_sub(last, horizon), "backtest", horizon).unionByName(_predicted(daily, last, "forecast", horizon))
    actual = lambda c: F.when(F.col("period") == "backtest", F.coalesce(c, F.lit(0))).cast(daily.schema[c].dataType).alias(c)
    return predicted.join(daily, ["platform", "event_date"], "left").select(
        "platform", "period", "event_date", actual("spend"), actual("revenue"), "predicted_spend", "predicted_revenue"
    )
