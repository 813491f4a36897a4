"""Column names and types of the fact table, the raw upload lines and the reports."""

from pyspark.sql import types as T

# A campaign segment: the grouping key of every segment-level report.
SEGMENT = ["platform", "campaign_type", "industry", "country"]

# The fact table, in table order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("ctr", T.DecimalType(6, 4)),
        T.StructField("cpc", T.DecimalType(8, 2)),
        T.StructField("ad_spend", T.DecimalType(12, 2)),
        T.StructField("conversions", T.IntegerType()),
        T.StructField("cpa", T.DecimalType(10, 2)),
        T.StructField("revenue", T.DecimalType(14, 2)),
        T.StructField("roas", T.DecimalType(10, 4)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Fact columns produced by a load before id and loaded_at are added.
LOAD_COLUMNS = [c for c in FACT_COLUMNS if c not in ("id", "loaded_at")]

# The header names an upload must carry (exact, case-sensitive, any order).
CSV_HEADER = [
    "date", "platform", "campaign_type", "industry", "country", "impressions", "clicks",
    "CTR", "CPC", "ad_spend", "conversions", "CPA", "revenue", "ROAS",
]

# Header name -> column name of a raw line.
CSV_TO_RAW = {
    "date": "date_text", "CTR": "ctr", "CPC": "cpc", "CPA": "cpa", "ROAS": "roas",
}

# Raw upload lines: every value as written, as text.
RAW_VALUE_COLUMNS = [CSV_TO_RAW.get(h, h) for h in CSV_HEADER]
RAW_COLUMNS = ["file_id"] + RAW_VALUE_COLUMNS

DIMENSIONS = ["platform", "campaign_type", "industry", "country"]
COUNTS = ["impressions", "clicks", "conversions"]
METRICS = ["ctr", "cpc", "ad_spend", "cpa", "revenue", "roas"]

# Decimal scale and exclusive upper bound of each fact metric, from its column type.
METRIC_SCALE = {"ctr": 4, "cpc": 2, "ad_spend": 2, "cpa": 2, "revenue": 2, "roas": 4}
METRIC_TYPE = {
    "ctr": T.DecimalType(6, 4), "cpc": T.DecimalType(8, 2), "ad_spend": T.DecimalType(12, 2),
    "cpa": T.DecimalType(10, 2), "revenue": T.DecimalType(14, 2), "roas": T.DecimalType(10, 4),
}
METRIC_LIMIT = {m: 10 ** (t.precision - t.scale) for m, t in METRIC_TYPE.items()}
INT_MAX = 2147483647

# Report column types.
SPEND_SUM = T.DecimalType(22, 2)
REVENUE_SUM = T.DecimalType(24, 2)
ROAS_OUT = T.DecimalType(18, 4)
CPA_OUT = T.DecimalType(18, 2)
THRESHOLD = T.DecimalType(24, 6)
