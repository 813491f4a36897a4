"""Queries without reference SQL, checked against exact or brute-force versions."""

import math
import os

from pyspark.sql import functions as F

from adyield import jobs
from adyield.operators import cuts, kpis, reports
from adyield.operators.scope import Scope
from adyield.plans import dashboard, serving
from adyield.plans.routes import SERVED, route
from conftest import data_root


def sf(name="sf0.01"):
    return os.path.join(data_root(), name)


def within_rank_error(values, q, answer, err=0.01):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.ceil((q - err) * n), 1), n)
    hi = min(max(math.ceil((q + err) * n), 1), n)
    return values[lo - 1] <= answer <= values[hi - 1]


def test_approx_thresholds_within_stated_rank_error(spark):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    segs = reports.segment_totals(fact).collect()
    t = cuts.approx_segment_thresholds(fact).first()
    spend = [float(r.total_spend) for r in segs]
    roas = [float(r.roas) for r in segs if r.roas is not None]
    assert t.segments == len(segs)
    assert within_rank_error(spend, 0.5, t.median_spend)
    assert within_rank_error(roas, 0.5, t.median_roas)
    assert within_rank_error(roas, 0.25, t.p25_roas)


def test_approx_distinct_segments_within_five_percent(spark):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    exact = {r.platform: r.n for r in fact.groupBy("platform").agg(F.count_distinct("campaign_type", "industry", "country").alias("n")).collect()}
    approx = {r.platform: r.approx_segments for r in cuts.approx_distinct_segments(fact).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approx_cuts_are_close_to_exact_cuts(spark):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    approx = jobs.approx_underperformers(spark, sf())
    key = ["platform", "campaign_type", "industry", "country"]
    exact_loose = {tuple(r) for r in cuts.underperformers_loose(fact).select(*key).collect()}
    approx_loose = {tuple(r) for r in approx.filter("cut = 'loose'").select(*key).collect()}
    assert len(exact_loose ^ approx_loose) <= 0.05 * len(exact_loose)
    strict = {tuple(r) for r in approx.filter("cut = 'strict'").select(*key).collect()}
    assert strict <= approx_loose


def test_dashboard_summary_agrees_with_each_kpi(spark):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    scope = Scope("2024-01-01", "2024-06-30")
    tables = dashboard.dashboard_tables(fact, scope)
    row = tables.summary().first()
    p = kpis.portfolio_kpis(fact, scope).first()
    w = kpis.wasted_spend_kpi(fact, scope).first()
    assert (row.total_spend, row.total_revenue) == (p.total_spend, p.total_revenue)
    assert (row.median_spend, row.p25_roas, row.flagged_segments, row.wasted_spend) == tuple(w)
    assert row.segments == reports.roas_by_campaign(fact, scope).count()
    assert sorted(tables.channel_report.collect()) == sorted(reports.roas_by_channel(fact, scope).collect())


def test_bundle_counts_equal_report_counts(spark, scratch):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    scope = Scope(channel="Meta Ads")
    got = {r.route: r["count"] for r in serving.export_report_bundle(spark, fact, scope, os.path.join(scratch, "b")).collect()}
    assert got == {name: route(name).build(fact, scope).count() for name in SERVED}


def test_load_columns_unique_ids_one_timestamp(spark):
    rows = jobs.add_load_columns(spark, sf())
    agg = rows.agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids"), F.count_distinct("loaded_at").alias("ts")).first()
    assert agg.n == agg.ids and agg.ts == 1


def test_report_checkpoints_match_the_reports(spark):
    fact = spark.read.parquet(os.path.join(sf(), "ad_facts.parquet"))
    presets = spark.read.parquet(os.path.join(sf(), "period_presets.parquet"))
    from adyield.plans.periods import report_checkpoints

    got = {r.check_name: r.value for r in report_checkpoints(fact, presets).collect()}
    q1 = presets.filter("preset_id = '2024_q1'").first()
    assert got["segments_in_channel"] == reports.roas_by_campaign(fact, Scope(channel="Google Ads")).count()
    assert got["segments_all"] == reports.roas_by_campaign(fact).count()
    assert got["loose_all"] == cuts.underperformers_loose(fact).count()
    assert got["loose_period"] == cuts.underperformers_loose(fact, Scope(q1.start_date, q1.end_date)).count()
    for r in reports.roas_by_channel(fact).collect():
        assert got["roas:" + r.platform] == r.roas
