"""Forecasts of made-up channels."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adyield import jobs
from adyield.operators.forecast import revenue_forecast
from adyield.operators.scope import Scope
from factrows import fact_rows

START = dt.date(2024, 1, 1)


def test_a_weekly_pattern_is_continued(spark):
    """A spends 10 times the weekday's number and nothing on Sundays; B has two days of rows, C only old ones."""
    day = lambda i: str(START + dt.timedelta(days=i))
    rows = [(day(i), "A", "Search", f"{10 * (i % 7)}.00", 1, f"{20 * (i % 7)}.00") for i in range(84) if i % 7]
    rows += [(day(82), "B", "Search", "6.00", 1, "2.00"), (day(83), "B", "Search", "8.00", 1, "4.00"), (day(0), "C", "Search", "5.00", 1, "5.00")]
    changed = [(d, p, k, "999.00" if d > day(55) else s, n, r) for d, p, k, s, n, r in rows]
    found = {(r.platform, r.period, str(r.event_date)): r for r in revenue_forecast(fact_rows(spark, rows)).collect()}
    assert len(found) == 28 * 5
    for i in range(28):
        back, coming = found["A", "backtest", day(56 + i)], found["A", "forecast", day(84 + i)]
        assert (back.spend, back.predicted_spend, back.predicted_revenue) == (10 * (i % 7), 10 * (i % 7), 20 * (i % 7))
        assert (coming.spend, coming.revenue, coming.predicted_spend) == (None, None, 10 * (i % 7))
        assert found["B", "forecast", day(84 + i)].predicted_spend == {5: 6, 6: 8}.get(i % 7, 7)
        assert found["C", "forecast", day(84 + i)].predicted_revenue == 0
    later = revenue_forecast(fact_rows(spark, changed)).filter("period = 'backtest'").collect()
    assert all(r.predicted_spend == found[r.platform, r.period, str(r.event_date)].predicted_spend for r in later)
    assert revenue_forecast(fact_rows(spark, rows), Scope(channel="none")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_backtest_beats_repeating_the_last_weeks(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    back = jobs.revenue_forecast(spark, folder).filter("period = 'backtest'")
    daily = jobs.daily_channel(spark, folder).select("platform", F.date_add("event_date", 28).alias("event_date"), *(F.col(f"daily_{c}").alias(f"old_{c}") for c in ("spend", "revenue")))
    error = lambda c, guess: F.sum(F.abs(F.col(c) - F.coalesce(guess, F.lit(0)))).cast("double")
    r = back.join(daily, ["platform", "event_date"], "left").agg(*(error(c, f"{g}_{c}").alias(f"{g}_{c}") for c in ("spend", "revenue") for g in ("predicted", "old"))).first()
    assert r.predicted_spend < r.old_spend and r.predicted_revenue < r.old_revenue
