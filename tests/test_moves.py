"""Reallocation targets, spend response and reload impact on small hand-worked tables."""

import math
from decimal import Decimal as D

import pytest

from adyield.operators import moves
from adyield.plans import loads
from factrows import fact_rows

def test_targets_take_the_best_segment_of_the_market(spark):
    rows = [
        ("2024-01-01", "Google Ads", "Search", "100.00", 1, "50.00"),
        ("2024-01-01", "Meta Ads", "Video", "100.00", 1, "300.00"),
        ("2024-01-01", "Google Ads", "Video", "100.00", 1, "300.00"),
        ("2024-01-01", "TikTok Ads", "Video", "10.00", 1, "900.00"),  # earns most, but spends too little
        ("2024-01-01", "Google Ads", "Search", "100.00", 1, "60.00", "Fintech", "Egypt"),
        *[("2024-01-01", f"p{i}", "Search", "100.00", 1, "200.00", "Retail", "UAE") for i in range(5)],
    ]
    found = {r.country: r for r in moves.reallocation_targets(fact_rows(spark, rows)).collect()}
    uae, egypt = found["UAE"], found["Egypt"]
    assert (uae.target_platform, uae.target_campaign_type, uae.target_roas, uae.revenue_gain) == ("Google Ads", "Video", D("3.0000"), D("250.00"))
    assert (egypt.roas, egypt.target_platform, egypt.target_roas, egypt.revenue_gain) == (D("0.6000"), None, None, None)


def test_response_is_the_slope_of_the_logarithms(spark):
    rows = [
        ("2024-01-01", "Google Ads", "Search", "50.00", 1, "10.00"),
        ("2024-01-01", "Google Ads", "Search", "50.00", 1, "10.00"),
        ("2024-01-02", "Google Ads", "Search", "400.00", 1, "40.00"),
        ("2024-01-03", "Google Ads", "Search", "0.00", 1, "40.00"),
        ("2024-01-01", "Meta Ads", "Search", "5.00", 1, "1.00"),
        ("2024-01-02", "Meta Ads", "Search", "5.00", 1, "2.00"),
        ("2024-01-02", "TikTok Ads", "Search", "5.00", 1, "0.00"),
    ]
    found = {r.platform: r for r in moves.spend_response(fact_rows(spark, rows)).collect()}
    assert set(found) == {"Google Ads", "Meta Ads"}
    google, slope = found["Google Ads"], math.log(2) / math.log(4)
    assert (google.days, google.elasticity, google.marginal_roas) == (2, pytest.approx(slope), pytest.approx(slope * 60 / 500))
    assert (found["Meta Ads"].days, found["Meta Ads"].elasticity, found["Meta Ads"].marginal_roas) == (2, None, None)
