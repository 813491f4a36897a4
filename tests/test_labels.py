"""Display labels at their rounding and unit boundaries."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from adyield.functions.labels import compact_money, roas_text, short_date, signed_percent, whole_dollars


def labels(spark, fn, values, typ):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r.l for r in df.select(fn(F.col("v")).alias("l")).collect()]


def test_compact_money(spark):
    values = [D("950.00"), D("999.49"), D("999.50"), D("1500.00"), D("999999.96"), D("6300000.00"), D("1049999.99"), None]
    assert labels(spark, compact_money, values, "decimal(22,2)") == [
        "$950", "$999", "$1000", "$1.5K", "$1000.0K", "$6.3M", "$1.0M", "—",
    ]


def test_whole_dollars_and_roas(spark):
    assert labels(spark, whole_dollars, [D("1234.50"), D("0.49"), D("1234567.00"), None], "decimal(18,2)") == [
        "$1,235", "$0", "$1,234,567", "—",
    ]
    assert labels(spark, roas_text, [D("7.6250"), D("7.6249"), D("0.0000"), None], "decimal(18,4)") == [
        "7.63x", "7.62x", "0.00x", "—",
    ]


def test_signed_percent(spark):
    assert labels(spark, signed_percent, [D("2.45"), D("-40.00"), D("0.00"), D("-0.04"), D("0.04"), None], "decimal(18,2)") == [
        "+2.5%", "-40.0%", "0.0%", "0.0%", "+0.0%", "—",
    ]


def test_short_date(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 12, 30),)], "d date")
    assert [r.l for r in df.select(short_date(F.col("d")).alias("l")).collect()] == ["Jan 5", "Dec 30"]
