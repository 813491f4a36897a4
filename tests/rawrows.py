"""Raw upload lines and notifications built by the tests."""

import datetime as dt

from adyield.schema import CSV_HEADER, RAW_COLUMNS

# One valid line; each case below changes one thing about it.
BASE = dict(
    date_text="2024-01-01", platform="Google Ads", campaign_type="Search", industry="Fintech", country="UAE",
    impressions="1000", clicks="50", ctr="0.05", cpc="2.00", ad_spend="100.00", conversions="5", cpa="20.00",
    revenue="400.00", roas="4.0",
)

# (change, expected outcome): invented dirty lines covering every cleaning rule.
CASES = [
    ({}, "kept"),
    ({}, "kept"),
    ({"platform": " \tGoogle Ads  "}, "kept"),
    ({"impressions": "1000.9"}, "kept"),
    ({"roas": "4.07"}, "kept"),
    ({"cpc": "99.00"}, "kept"),
    ({"conversions": "0", "cpa": "0"}, "kept"),
    ({"roas": "4.09"}, "flagged"),
    ({"conversions": "0", "cpa": "20.00"}, "flagged"),
    ({"ad_spend": "-0.001"}, "negative"),
    ({"revenue": ""}, "incomplete"),
    ({"clicks": "abc"}, "incomplete"),
    ({"country": ""}, "incomplete"),
    ({"date_text": "2024-02-30"}, "incomplete"),
    ({"revenue": "NaN"}, "incomplete"),
]


def raw_line(file_id, **change):
    values = {**BASE, **change}
    return tuple([file_id] + [values[c] for c in RAW_COLUMNS[1:]])


def raw_frame(spark, lines):
    schema = "file_id bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[1:])
    return spark.createDataFrame(lines, schema)


def notification(file_id, key, minute, header=tuple(CSV_HEADER)):
    at = dt.datetime(2024, 3, 1, 12, minute)
    return (file_id, key, at, 1000, "0" * 32, list(header) if header is not None else None)
