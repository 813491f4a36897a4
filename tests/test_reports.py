"""Reports on small hand-worked fact tables."""

import datetime as dt
import json
from decimal import Decimal as D

from adyield.operators import audit, cuts, kpis, reports
from adyield.operators.scope import Scope
from adyield.plans import dashboard, serving
from adyield.schema import FACT_COLUMNS, FACT_SCHEMA
from factrows import EDGE_ROWS, fact_rows


def col(df, name):
    return [r[name] for r in df.collect()]


def test_channel_report_ratios_and_order(spark):
    out = reports.roas_by_channel(fact_rows(spark, EDGE_ROWS)).collect()
    assert [r.platform for r in out] == ["TikTok Ads", "Meta Ads", "Google Ads"]
    assert [(r.roas, r.cpa) for r in out] == [(None, None), (D("4.8000"), D("83.33")), (D("2.3333"), D("48.00"))]
    assert out[2].total_spend == D("1200.00") and out[2].total_conversions == 25


def test_campaign_report_worst_first_with_null_last(spark):
    out = reports.roas_by_campaign(fact_rows(spark, EDGE_ROWS))
    assert col(out, "roas") == [D("0.0000"), D("1.0000"), D("2.0000"), D("3.0000"), D("5.0000"), D("6.0001"), None]


def test_thresholds_and_cuts(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    t = cuts.segment_thresholds(fact).first()
    assert (t.segments, t.median_spend, t.median_roas, t.p25_roas) == (7, D("200"), D("2.5"), D("1.25"))
    loose = cuts.underperformers_loose(fact).collect()
    assert [(r.campaign_type, r.roas_gap_below_median) for r in loose] == [("Search", D("1.5000")), ("Video", D("0.5000"))]
    strict = cuts.underperformers_strict(fact).collect()
    assert [(r.platform, r.campaign_type, r.roas_gap_below_p25) for r in strict] == [("Google Ads", "Search", D("0.2500"))]
    w = kpis.wasted_spend_kpi(fact).first()
    assert (w.flagged_segments, w.wasted_spend) == (1, D("400.00"))


def test_rolling_uses_calendar_days(spark):
    out = reports.rolling_roas(fact_rows(spark, EDGE_ROWS))
    assert col(out, "rolling_7d_roas") == [D("1.0000"), D("1.3333"), D("3.0000"), D("3.0000"), D("0.0000"), D("6.0001"), None]


def test_week_over_week_lags_rounded_roas(spark):
    out = reports.wow_efficiency(fact_rows(spark, EDGE_ROWS))
    assert col(out, "weekly_roas") == [D("1.3333"), D("5.0000"), D("3.0000"), D("0.0000"), D("6.0001"), None]
    assert col(out, "roas_wow_pct_change") == [None, D("275.01"), D("-40.00"), None, None, None]


def test_weekly_totals_and_portfolio(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    wk = reports.weekly_totals(fact).collect()
    assert [(str(r.week_start), r.spend, r.revenue) for r in wk] == [
        ("2024-01-01", D("650.00"), D("800.00")), ("2024-01-08", D("300.00"), D("1700.01")),
        ("2024-01-22", D("500.00"), D("1500.00")), ("2024-12-30", D("0.00"), D("10.00")),
    ]
    p = kpis.portfolio_kpis(fact).first()
    assert (p.total_spend, p.total_revenue) == (D("1450.00"), D("4010.01"))
    assert abs(p.blended_roas - 4010.01 / 1450) < 1e-12


def test_single_day_scope_is_never_flagged(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    day = Scope("2024-01-22", "2024-01-22")
    assert reports.roas_by_campaign(fact, day).count() == 1
    assert cuts.underperformers_loose(fact, day).count() == 0
    assert cuts.underperformers_strict(fact, day).count() == 0


def test_scope_from_midweek_keeps_monday_label(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    s = Scope(start_date="2024-01-07", channel="Google Ads")
    assert col(reports.rolling_roas(fact, s), "rolling_7d_roas")[:2] == [D("2.0000"), D("3.0000")]
    assert str(reports.wow_efficiency(fact, s).first().week_start) == "2024-01-01"


def test_unknown_and_empty_channel_give_empty_reports_and_zero_kpis(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    for channel in ("Orbit Ads", "", "google ads"):
        s = Scope(channel=channel)
        assert reports.roas_by_channel(fact, s).count() == 0
        p = kpis.portfolio_kpis(fact, s).first()
        assert (p.total_spend, p.total_revenue, p.blended_roas) == (D("0.00"), D("0.00"), 0.0)
        w = kpis.wasted_spend_kpi(fact, s).first()
        assert (w.median_spend, w.p25_roas, w.flagged_segments, w.wasted_spend) == (D(0), D(0), 0, D("0.00"))


def test_start_after_end_selects_nothing(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    assert reports.daily_channel(fact, Scope("2024-02-01", "2024-01-01")).count() == 0


def test_golden_channel_totals(spark):
    # Published channel totals, fed in as one fact row per channel.
    rows = [
        ("2024-06-01", "TikTok Ads", "Search", "2653418.51", 122452, "20223540.07"),
        ("2024-06-01", "Meta Ads", "Search", "2106061.67", 73262, "11926045.79"),
        ("2024-06-01", "Google Ads", "Search", "6349268.91", 131098, "22033744.95"),
    ]
    out = reports.roas_by_channel(fact_rows(spark, rows)).collect()
    assert [(r.platform, r.roas, r.cpa) for r in out] == [
        ("TikTok Ads", D("7.6217"), D("21.67")), ("Meta Ads", D("5.6627"), D("28.75")), ("Google Ads", D("3.4703"), D("48.43")),
    ]


def test_ratio_rounds_exactly_on_large_sums(spark):
    # 100004.96 / 100000 is 1.0000496: a second rounding would give 1.0001.
    rows = [("2024-01-01", "Google Ads", "Search", "100000.00", 1, "100004.96")]
    assert reports.roas_by_channel(fact_rows(spark, rows)).first().roas == D("1.0000")
    # Ties round away from zero: 1.00005 -> 1.0001.
    rows = [("2024-01-01", "Google Ads", "Search", "100000.00", 1, "100005.00")]
    assert reports.roas_by_channel(fact_rows(spark, rows)).first().roas == D("1.0001")


def test_flags_and_pages(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    flags = cuts.flag_segments(fact).collect()
    assert sum(r.is_flagged for r in flags) == 1 and all(r.is_flagged is not None for r in flags)
    page = kpis.campaign_page(fact, None, 0, 3).collect()
    assert [r.position for r in page] == [1, 2, 3] and {r.page_count for r in page} == {3}
    assert kpis.campaign_page(fact, None, 5, 3).count() == 0
    ranked = kpis.campaign_rank(fact).collect()
    assert [r.position for r in ranked] == list(range(1, 8))
    assert [r.roas for r in ranked] == [r.roas for r in reports.roas_by_campaign(fact).collect()]


def test_flagged_spend_by_channel_shares(spark):
    out = {(r.cut, r.platform): r for r in kpis.flagged_spend_by_channel(fact_rows(spark, EDGE_ROWS)).collect()}
    assert out[("strict", "Google Ads")].flagged_spend == D("400.00")
    assert out[("strict", "Google Ads")].share_pct == D("33.33")
    assert out[("loose", "Google Ads")].flagged_segments == 2
    assert out[("strict", "TikTok Ads")].share_pct is None


def test_spend_pacing_clamps_the_prior_window_to_month_end(spark):
    rows = [
        ("2024-03-01", "Google Ads", "Search", "100.00", 1, "300.00"),
        ("2024-03-31", "Google Ads", "Search", "50.00", 1, "100.00"),
        ("2024-02-29", "Google Ads", "Search", "40.00", 1, "80.00"),
        ("2024-02-01", "Google Ads", "Search", "60.00", 1, "90.00"),
        ("2024-01-31", "Google Ads", "Search", "999.00", 1, "1.00"),
        ("2024-02-10", "Meta Ads", "Video", "0.00", 0, "5.00"),
    ]
    out = {r.platform: r for r in kpis.spend_pacing(fact_rows(spark, rows), "2024-03-31").collect()}
    g = out["Google Ads"]
    assert (g.mtd_spend, g.prior_spend, g.spend_change_pct) == (D("150.00"), D("100.00"), D("50.00"))
    m = out["Meta Ads"]
    assert (m.mtd_spend, m.prior_spend, m.spend_change_pct) == (D("0.00"), D("0.00"), None)


def test_empty_scope_page_and_rank(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    empty = Scope(channel="Orbit Ads")
    assert kpis.campaign_page(fact, empty).count() == 0
    assert kpis.campaign_rank(fact, empty).count() == 0
    assert cuts.segment_thresholds(fact, empty).first().asDict() == {
        "segments": 0, "median_spend": None, "median_roas": None, "p25_roas": None,
    }


SEARCH = ("Google Ads", "Search", "Retail", "India")
VIDEO = ("Google Ads", "Video", "Retail", "India")


def _day(i, day, segment, spend, revenue):
    """A made-up fact row with only the columns that the reports read."""
    return (i, dt.date(2024, 1, day), *segment, D(spend), D(revenue), 1)


def _facts(spark, rows):
    return spark.createDataFrame(
        rows, "id long, event_date date, platform string, campaign_type string, industry string, country string, ad_spend decimal(12,2), revenue decimal(14,2), conversions int"
    )


def test_segment_breaks_below_the_channel_median(spark):
    rows = [_day(1, 1, SEARCH, 100, 500), _day(2, 2, SEARCH, 100, 100), _day(3, 1, VIDEO, 100, 100), _day(4, 20, VIDEO, 100, 500)]
    # Both segments earn 3.0 over all days, so that is the median.
    found = {r.campaign_type: r for r in cuts.segment_roas_breaks(_facts(spark, rows)).collect()}
    assert set(found) == {"Video"}
    assert (found["Video"].first_break_date, found["Video"].rolling_7d_roas, found["Video"].days_below) == (dt.date(2024, 1, 1), D("1.0000"), 1)


def test_tiny_blended_ratio_keeps_its_digits(spark):
    row = kpis.portfolio_kpis(_facts(spark, [_day(1, 1, SEARCH, "9999999999.99", "0.01")])).first()
    assert row.blended_roas == 0.01 / 9999999999.99


def test_dashboard_rows_equal_each_report(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    rows = dashboard.dashboard_tables(fact).rows().orderBy("table_name", "position").collect()
    of = lambda name: [json.loads(r.row_values) for r in rows if r.table_name == name]
    assert [r["platform"] for r in of("channel_report")] == [r.platform for r in reports.roas_by_channel(fact).collect()]
    assert [r["country"] for r in of("campaigns")] == [r.country for r in reports.roas_by_campaign(fact).collect()]
    assert len(of("weekly_totals")) == reports.weekly_totals(fact).count() and len(of("portfolio")) == len(of("waste")) == 1


def test_every_request_gets_an_envelope(spark, scratch):
    """Made-up requests: each route, an unknown one, a bad date, reversed dates and an empty channel."""
    fact = _facts(spark, [_day(1, 3, SEARCH, 100, 500), _day(2, 10, SEARCH, 100, 100), _day(3, 10, VIDEO, 50, 100)])
    asked = [
        (1, "/roas-by-channel", None, None, None), (2, "/roas-by-campaign", "2024-01-01", "2024-01-05", None),
        (3, "/underperformers", None, None, "Google Ads"), (4, "/rolling-roas", "2024-01-03", None, None), (5, "/wow-efficiency", None, None, None),
        (6, "/nothing", None, None, None), (7, "/rolling-roas", "soon", None, None), (8, "/rolling-roas", "2024-02-01", "2024-01-01", None),
        (9, "/roas-by-channel", None, None, ""),
    ]
    requests = spark.createDataFrame(asked, "request_id long, route string, start_date string, end_date string, channel string")
    answers = {r.request_id: (r.status, r.row_count) for r in serving.write_responses(spark, requests, fact, f"{scratch}/answers").collect()}
    assert answers == {1: (200, 1), 2: (200, 1), 3: (200, 0), 4: (200, 2), 5: (200, 2), 6: (404, None), 7: (500, None), 8: (200, 0), 9: (200, 0)}
    written = {r["request_id"]: r for r in map(json.loads, (r.value for r in spark.read.text(f"{scratch}/answers").collect()))}
    assert "/rolling-roas" in written[6]["valid_routes"] and written[7]["error"] == "invalid date" and written[2]["end_date"] == "2024-01-05"


def test_every_copy_is_a_row(spark):
    """Three copies, two copies that hold a null, and a row of its own."""
    rows = [tuple(r) for r in fact_rows(spark, [EDGE_ROWS[0]] * 3 + [EDGE_ROWS[2]] * 2 + [EDGE_ROWS[3]]).collect()]
    rows[3:5] = [(*r[:-2], None, r[-1]) for r in rows[3:5]]
    found = audit.exact_duplicate_rows(spark.createDataFrame(rows, FACT_SCHEMA))
    assert found.columns == [*FACT_COLUMNS, "copies"]
    assert sorted((r.id, r.copies) for r in found.collect()) == [(1, 3), (2, 3), (3, 3), (4, 2), (5, 2)]
