"""Snapshots, loads, CSV reading, exports and the arrival streams."""

import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from adyield.operators.scope import Scope
from adyield.plans import loads, routes
from adyield.schema import FACT_COLUMNS
from adyield.sources import exports, snapshots
from factrows import EDGE_ROWS, fact_rows


def test_replace_table_is_all_or_nothing(spark, scratch):
    root = os.path.join(scratch, "table")
    fact = fact_rows(spark, EDGE_ROWS)
    assert snapshots.replace_table(spark, fact, root).first().rows_written == 8
    assert snapshots.read_current_snapshot(spark, root).count() == 8
    bad = fact.withColumn("ad_spend", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("ad_spend")))
    with pytest.raises(Exception):
        snapshots.replace_table(spark, bad, root)
    assert snapshots.read_current_snapshot(spark, root).count() == 8
    snapshots.replace_table(spark, fact.limit(2), root)
    after = snapshots.read_current_snapshot(spark, root)
    assert after.count() == 2 and after.columns == FACT_COLUMNS


def write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_export_fact_json_round_trip(spark, scratch):
    fact = fact_rows(spark, EDGE_ROWS)
    back = exports.export_fact_json(spark, fact, os.path.join(scratch, "extract"))
    assert back.count() == 8
    got = sorted((r.event_date, r.ad_spend, r.revenue) for r in back.collect())
    want = sorted((str(r.event_date), float(r.ad_spend), float(r.revenue)) for r in fact.collect())
    assert got == want


def test_report_envelope_keeps_order_and_nulls(spark, scratch):
    fact = fact_rows(spark, EDGE_ROWS)
    r = routes.route("/roas-by-channel")
    env = exports.export_report_json(spark, r.build(fact, Scope()), "/roas-by-channel", Scope(), r.sort_key(), os.path.join(scratch, "env")).first()
    assert env["count"] == 3 and env.start_date == "1970-01-01" and env.channel is None
    results = json.loads(env.results)
    assert [x["platform"] for x in results] == ["TikTok Ads", "Meta Ads", "Google Ads"]
    assert results[0]["roas"] is None and results[1]["roas"] == 4.8
    document = json.loads("".join(r.value for r in spark.read.text(os.path.join(scratch, "env", "envelope"), wholetext=True).collect()))
    assert document["count"] == len(document["results"]) == 3 and document["results"] == results and document["channel"] is None


def test_unknown_report_lists_valid_names(spark):
    with pytest.raises(ValueError, match="roas-by-channel"):
        routes.run_report(fact_rows(spark, EDGE_ROWS), "/roas-by-country")


def test_create_table_starts_empty_and_keeps_existing(spark, scratch):
    root = os.path.join(scratch, "table")
    snapshots.create_table(spark, root)
    assert snapshots.read_current_snapshot(spark, root).count() == 0
    snapshots.replace_table(spark, fact_rows(spark, EDGE_ROWS), root)
    snapshots.create_table(spark, root)
    assert snapshots.read_current_snapshot(spark, root).count() == 8
    snapshots.create_table(spark, root, replace=True)
    assert snapshots.read_current_snapshot(spark, root).count() == 0


def test_order_report_matches_route_order(spark):
    fact = fact_rows(spark, EDGE_ROWS)
    shuffled = routes.run_report(fact, "roas-by-campaign").repartition(3)
    ordered = routes.order_report(shuffled, "roas-by-campaign").collect()
    assert ordered == routes.run_report(fact, "roas-by-campaign").collect()


def test_fact_extract_lines_hold_exactly_eight_fields(spark, scratch):
    path = os.path.join(scratch, "extract")
    exports.export_fact_json(spark, fact_rows(spark, EDGE_ROWS), path)
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(lines) == 8
    assert all(set(x) == {"event_date", "platform", "campaign_type", "industry", "country", "ad_spend", "conversions", "revenue"} for x in lines)
    assert all(isinstance(x["ad_spend"], (int, float)) and isinstance(x["conversions"], int) for x in lines)


def test_each_snapshot_of_many_is_gathered_before_it_is_written(spark, scratch):
    store = snapshots.FactStore(spark, scratch)
    rows = spark.range(0, 240, 1, 8).select("id", F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("snapshot"))
    assert store.write_many(rows, ["s0", "s1", "s2", "s3"]) == {"s0": 80, "s1": 80, "s2": 80, "s3": 0}
    assert [len(glob.glob(f"{store.snapshot_path(name)}/*.parquet")) for name in ("s0", "s1", "s2")] == [1, 1, 1]
