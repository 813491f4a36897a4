"""Small fact tables built by the tests."""

import datetime as dt
from decimal import Decimal

from adyield.schema import FACT_SCHEMA

LOADED = dt.datetime(2024, 2, 1, 12, 0, 0)


def fact_rows(spark, rows):
    """rows: (event_date, platform, campaign_type, ad_spend, conversions, revenue[, industry, country])."""
    out = []
    for i, r in enumerate(rows, start=1):
        d, platform, ctype, spend, conv, rev = r[:6]
        industry = r[6] if len(r) > 6 else "Fintech"
        country = r[7] if len(r) > 7 else "UAE"
        spend, rev = Decimal(spend), Decimal(rev)
        clicks = conv * 10
        out.append(
            (
                i, dt.date.fromisoformat(d), platform, ctype, industry, country,
                clicks * 20, clicks, Decimal("0.0500"), Decimal("1.00"), spend, conv,
                Decimal("0.00"), rev, Decimal("0.0000"), LOADED,
            )
        )
    return spark.createDataFrame(out, FACT_SCHEMA)


# Hand-worked report edge cases: repeated keys, a zero prior ROAS, a rounding tie at
# 6.00005, a null ROAS, a skipped week and a Sunday at the end of a seven-day frame.
EDGE_ROWS = [
    ("2024-01-01", "Google Ads", "Search", "100.00", 4, "100.00"),
    ("2024-01-01", "Google Ads", "Search", "300.00", 6, "300.00"),
    ("2024-01-07", "Google Ads", "Video", "200.00", 0, "400.00"),
    ("2024-01-08", "Google Ads", "Display", "100.00", 5, "500.00"),
    ("2024-01-22", "Google Ads", "Shopping", "500.00", 10, "1500.00"),
    ("2024-01-01", "Meta Ads", "Search", "50.00", 1, "0.00"),
    ("2024-01-08", "Meta Ads", "Video", "200.00", 2, "1200.01"),
    ("2024-12-30", "TikTok Ads", "Search", "0.00", 0, "10.00"),
]
