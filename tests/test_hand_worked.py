"""Reports and audits of a small made-up fact table, with results worked out by hand or by plain loops."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield import jobs
from adyield.operators import audit, cuts, reports
from adyield.operators.scope import Scope
from adyield.plans import loads, periods, serving
from factrows import fact_rows

D, day = Decimal, dt.date.fromisoformat
GOOGLE, META = "Google Ads", "Meta Ads"
ROWS = [
    ("2024-01-01", GOOGLE, "Search", "100.00", 4, "400.00"),
    ("2024-01-01", GOOGLE, "Search", "100.00", 4, "400.00"),
    ("2024-01-01", GOOGLE, "Search", "50.00", 1, "25.00"),
    ("2024-01-04", GOOGLE, "Video", "200.00", 2, "300.00"),
    ("2024-01-30", GOOGLE, "Video", "100.00", 0, "0.00"),
    ("2024-01-01", META, "Search", "10.00", 1, "90.00"),
]


@pytest.fixture(scope="module")
def fact(spark):
    return fact_rows(spark, ROWS).cache()


@pytest.fixture(scope="module")
def presets(spark):
    return spark.createDataFrame([("early", day("2024-01-01"), day("2024-01-15")), ("none", day("2025-01-01"), day("2025-02-01"))], "preset_id string, start_date date, end_date date")


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_audits(fact):
    first, last = day("2024-01-01"), day("2024-01-30")
    assert rows(audit.dataset_profile(fact)) == [(6, first, last, 3, 2, 3, 1, 3, 1)]
    assert rows(audit.dataset_profile_by_channel(fact)) == [(GOOGLE, 5, first, last, 3, 2, 1, 3, 1), (META, 1, first, first, 1, 1, 0, 0, 0)]
    assert rows(audit.repeated_observation_keys(fact)) == [(first, GOOGLE, "Search", "Fintech", "UAE", 3, 2, D(250), D(825))]
    assert rows(audit.exact_duplicate_observations(fact), "copies", "ids") == [(2, [1, 2])]
    assert rows(audit.exact_duplicate_rows(fact), "id", "copies") == [(1, 2), (2, 2)]
    assert rows(audit.load_summary(fact)) == [(6, first, last)]
    gaps = [day(f"2024-01-{i:02}") for i in (2, 3, *range(5, 30))]
    assert rows(audit.missing_channel_days(fact)) == [(GOOGLE, d) for d in gaps]
    assert rows(audit.late_arrivals(fact)) == [(GOOGLE, first, 5, 4, D(80)), (META, first, 1, 1, D(100))]


def test_ratio_drift(fact):
    """Stated ratios are set right, but for the ROAS of row 4; row 5 states a CTR without impressions."""
    roas = F.when(F.col("id") == 4, D("1.54")).otherwise(F.col("revenue") / F.col("ad_spend"))
    cpa = F.when(F.col("conversions") == 0, 0).otherwise(F.col("ad_spend") / F.when(F.col("conversions") > 0, F.col("conversions")))
    stated = fact.withColumns({"roas": roas.cast("decimal(10,4)"), "cpa": cpa.cast("decimal(10,2)")})
    assert rows(audit.fact_ratio_drift(stated)) == [(4, False, False, True), (5, True, False, False)]


def test_weekly_and_rolling_reports(fact):
    one, five = day("2024-01-01"), day("2024-01-29")
    shares = {(r.platform, r.week_start): tuple(r)[2:] for r in reports.channel_share_shift(fact).collect()}
    assert shares == {
        (GOOGLE, one): (D(450), D("97.83"), None, None), (GOOGLE, five): (D(100), D(100), D("97.83"), D("2.17")), (META, one): (D(10), D("2.17"), None, None),
    }
    rolling = rows(reports.rolling_roas_by_segment(fact), "platform", "campaign_type", "event_date", "rolling_7d_roas")
    assert rolling == [(GOOGLE, "Search", one, D("3.3")), (GOOGLE, "Video", day("2024-01-04"), D("1.5")), (GOOGLE, "Video", day("2024-01-30"), D(0)), (META, "Search", one, D(9))]
    # The channel's ROAS fell from 2.5 to 0, to which both segments add up.
    drivers = rows(reports.roas_change_drivers(fact), "platform", "week_start", "campaign_type", "spend", "revenue", "prior_spend", "prior_revenue", "roas_contribution")
    assert drivers == [
        (GOOGLE, five, "Search", D(0), D(0), D(250), D(825), D("-0.444444")), (GOOGLE, five, "Video", D(100), D(0), D(200), D(300), D("-2.055556")),
    ]
    assert reports.roas_change_drivers(fact, Scope(end_date="2024-01-10")).count() == 0


def test_cuts_per_channel_and_period(fact, presets):
    found = rows(cuts.underperformers_per_channel(fact), "cut", "platform", "campaign_type", "roas", "median_spend", "roas_threshold", "roas_gap")
    assert found == [("loose", GOOGLE, "Video", D(1), D(275), D("2.15"), D("1.15")), ("strict", GOOGLE, "Video", D(1), D(275), D("1.575"), D("0.575"))]
    assert rows(periods.underperformers_per_period(fact, presets)) == [("early", 3, D(460), 1, D(200), 1, D(200)), ("none", 0, D(0), 0, D(0), 0, D(0))]
    assert rows(periods.roas_by_channel_per_period(fact, presets)) == [
        ("early", GOOGLE, D(450), D(1125), 11, D("2.5"), D("40.91")), ("early", META, D(10), D(90), 1, D(9), D(10)),
    ]


def test_jobs_take_scopes_and_thresholds(spark, fact, scratch):
    fact.write.parquet(f"{scratch}/ad_facts.parquet")
    late = jobs.roas_by_channel(spark, scratch, within=Scope("2024-01-30", channel=GOOGLE)).collect()
    assert [(r.platform, r.total_spend) for r in late] == [(GOOGLE, D(100))]
    assert jobs.run_report(spark, scratch, "rolling-roas", Scope(channel=META)).count() == 1
    cut = lambda **limits: rows(jobs.join_thresholds(spark, scratch, **limits), "platform", "campaign_type", "roas_gap")
    assert cut(min_spend=D(10), max_roas=D("3.3")) == [(GOOGLE, "Video", D("2.3"))]
    assert cut(min_spend=D(10), max_roas=D(10)) == [(GOOGLE, "Search", D("6.7")), (GOOGLE, "Video", D(9)), (META, "Search", D(1))]
    assert cut(min_spend=D(10), max_roas=D(10), within=Scope(channel=META)) == [(META, "Search", D(1))]


def test_requests_equal_plain_loops(spark):
    rng = random.Random(21)
    start = day("2024-01-01")
    data = [
        (str(start + dt.timedelta(days=rng.choice([rng.randint(0, 40), 7]))), rng.choice(["A", "A", "B"]), rng.choice(["Search", "Video"]),
         f"{rng.randint(0, 900)}.00", 1, f"{rng.randint(0, 3000)}.00", rng.choice("xyz"), rng.choice("uvw"))
        for _ in range(260)
    ]
    bounds = [None, "1999-01-01", "2024-01-01", "2024-01-08", "2024-01-20", "2024-02-10", "2030-01-01"]
    asked = [(i, dt.datetime(2025, 1, 1), rng.choice(["/roas-by-campaign", "/underperformers"]), rng.choice(bounds), rng.choice(bounds), rng.choice([None, "A", "B", "C", ""])) for i in range(150)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, route string, start_date string, end_date string, channel string")
    fact = fact_rows(spark, data)
    counts = {r.request_id: r.row_count for r in serving.serve_report_requests(requests, fact).collect()}
    totals = {r.request_id: (r.total_spend, r.total_revenue) for r in serving.kpis_per_request(requests, fact).collect()}
    for i, _, route, first, last, channel in asked:
        segments = {}
        for d, platform, kind, spend, _, revenue, industry, country in data:
            if (first or "") <= d <= (last or "9") and channel in (None, platform):
                s = segments.setdefault((platform, kind, industry, country), [D(0), D(0)])
                s[0] += D(spend)
                s[1] += D(revenue)
        assert totals[i] == (sum(s for s, _ in segments.values()), sum(r for _, r in segments.values()))
        roas = {k: (r / s).quantize(D("0.0001"), ROUND_HALF_UP) for k, (s, r) in segments.items() if s}
        if route == "/roas-by-campaign":
            want = len(segments)
        else:
            want = sum(segments[k][0] >= median(s for s, _ in segments.values()) and r < median(roas.values()) for k, r in roas.items())
        assert counts[i] == want, (route, first, last, channel)


def test_underperformer_counts_shuffle_no_row_per_scope_and_segment(spark, fact, capsys):
    cal = serving._Calendar(fact)
    scopes = spark.createDataFrame([(day("2024-01-01"), day("2024-02-10"), True, "")], "_s date, _e date, _all boolean, _ch string")
    serving.loose_counts(scopes, cal).explain()
    shuffles = re.findall(r"hashpartitioning\((.*)", capsys.readouterr().out)
    assert shuffles and not any("_s#" in keys and "country#" in keys for keys in shuffles)


def test_loose_cut_is_exact_in_whole_cents():
    """Sums near the largest that are supported, halves that round away from zero, and segments without spend."""
    spend = np.array([2**53 - 1, 2**53 - 3, 20000, 20000, 0, 3])
    revenue = np.array([2**53 - 2, 1, 1, -1, 5, 2])
    rated = spend != 0
    exact = [(D(int(r)) / D(int(s))).quantize(D("0.0001"), ROUND_HALF_UP) for r, s in zip(revenue[rated], spend[rated])]
    assert [D(int(u)).scaleb(-4) for u in serving._roas_units(revenue[rated], spend[rated])] == exact
    assert exact[2:4] == [D("0.0001"), D("-0.0001")]
    assert serving._loose_cut(spend, revenue) == sum(s >= 20000 and r < median(exact) for s, r in zip(spend[rated], exact))
    assert serving._loose_cut(np.array([0, 0]), np.array([1, 2])) == 0
