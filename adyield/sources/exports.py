"""JSON exports: the row extract of the fact table and report envelopes."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.operators.scope import Scope
from adyield.session import cut_lineage

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ad_spend", T.DoubleType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

_JSON = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def export_fact_json(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the eight-column row extract as JSON lines at path; return it read back."""
    extract = fact.select(
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        "platform", "campaign_type", "industry", "country", "ad_spend", "conversions", "revenue",
    )
    extract.write.mode("errorifexists").json(path)
    return spark.read.schema(EXTRACT_SCHEMA).json(path)


def envelope(report: DataFrame, route: str, scope: Scope, sort_key: Column) -> DataFrame:
    """One row: route, applied bounds, channel, count and the rows as a JSON array in order.

    A report is an aggregate (channels, segments or channel-days), and the envelope
    is one document by definition, so its rows are gathered into one value here;
    the rows are also written as JSON lines by export_report_json.
    """
    row = F.struct(*[F.col(c) for c in report.columns])
    gathered = report.agg(
        F.count("*").cast("bigint").alias("count"),
        F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), row.alias("r")))).alias("rows"),
    )
    return gathered.select(
        F.lit(route).alias("route"),
        F.lit(scope.start.isoformat()).alias("start_date"),
        F.lit(scope.end.isoformat()).alias("end_date"),
        F.lit(scope.channel).cast("string").alias("channel"),
        "count",
        F.to_json(F.transform("rows", lambda x: x["r"]), _JSON).alias("results"),
    )


MANIFEST_SCHEMA = "route string, start_date string, end_date string, channel string, count bigint"


def write_report(spark: SparkSession, report: DataFrame, route: str, scope: Scope, sort_key: Column, path: str) -> DataFrame:
    """Write a report as an envelope folder; return its manifest read back.

    path/results holds the rows as JSON lines in report order (a distributed, range-partitioned write;
    part files sort in row order), path/manifest one row with the route, applied bounds, channel and
    row count, and path/envelope the whole envelope as one JSON document.  The report is computed once.
    """
    return _write_stored(spark, cut_lineage(report), route, scope, sort_key, path)


def _write_stored(spark: SparkSession, report: DataFrame, route: str, scope: Scope, sort_key: Column, path: str) -> DataFrame:
    seen = Observation(f"report_{abs(hash(path))}")
    ordered = report.orderBy(sort_key).observe(seen, F.count(F.lit(1)).alias("n"))
    ordered.write.mode("errorifexists").options(**_JSON).json(f"{path}/results")
    n = int(seen.get["n"])
    manifest = spark.createDataFrame(
        [(route, scope.start.isoformat(), scope.end.isoformat(), scope.channel, n)], MANIFEST_SCHEMA
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    write_document(report, route, scope, sort_key, n, f"{path}/envelope")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


def write_document(report: DataFrame, route: str, scope: Scope, sort_key: Column, count: int, path: str) -> None:
    """Write one JSON document: route, bounds, channel, count and the rows as an array, a row per line.

    One task sorts the rows and writes them one after the other; they are never held in one value.
    """
    head = {"route": route, "start_date": scope.start.isoformat(), "end_date": scope.end.isoformat(), "channel": scope.channel, "count": count}
    place = F.row_number().over(Window.orderBy(sort_key)).cast("long")
    rows = report.select(place.alias("line"), F.to_json(F.struct(*report.columns), _JSON).alias("value"))
    rows = rows.withColumn("value", F.when(F.col("line") > 1, F.concat(F.lit(","), "value")).otherwise(F.col("value")))
    frame = [(0, json.dumps(head, ensure_ascii=False)[:-1] + ', "results": ['), (count + 1, "]}")]
    ends = report.sparkSession.createDataFrame(frame, "line long, value string")
    ends.unionByName(rows).repartition(1).sortWithinPartitions("line").select("value").write.text(path)


def export_report_json(spark: SparkSession, report: DataFrame, route: str, scope: Scope, sort_key: Column, path: str) -> DataFrame:
    """Write a report as an envelope folder; return the envelope as one row, its rows as JSON text."""
    report = cut_lineage(report)
    _write_stored(spark, report, route, scope, sort_key, path)
    return envelope(report, route, scope, sort_key)
