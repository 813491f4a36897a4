"""Laws between reports, order and partitioning invariance, exact numbering, and plan shape."""

import os
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from adyield.operators import cuts, kpis, reports
from adyield.operators.ranking import number_rows
from adyield.operators.scope import Scope
from adyield.plans.reconcile import reconcile_report_totals
from conftest import data_root
from factrows import fact_rows


def facts(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "ad_facts.parquet"))


def test_segments_sum_to_channels_and_strict_within_loose(spark):
    fact = facts(spark)
    assert all(r.agree for r in reconcile_report_totals(fact).collect())
    key = ["platform", "campaign_type", "industry", "country"]
    loose = cuts.underperformers_loose(fact).select(*key)
    strict = cuts.underperformers_strict(fact).select(*key)
    assert strict.subtract(loose).count() == 0
    w = kpis.wasted_spend_kpi(fact).first()
    total = kpis.portfolio_kpis(fact).first().total_spend
    assert w.wasted_spend <= total and w.flagged_segments == strict.count()


def test_results_do_not_depend_on_partitioning(spark):
    fact = facts(spark)
    a = sorted(cuts.underperformers_strict(fact).collect())
    b = sorted(cuts.underperformers_strict(fact.repartition(13, "industry")).collect())
    assert a == b


def test_splitting_a_row_in_two_changes_nothing(spark):
    rows = [("2024-01-01", "Google Ads", "Search", "100.00", 4, "250.00"),
            ("2024-01-02", "Meta Ads", "Video", "80.00", 1, "90.00")]
    split = [("2024-01-01", "Google Ads", "Search", "60.00", 1, "100.00"),
             ("2024-01-01", "Google Ads", "Search", "40.00", 3, "150.00"),
             ("2024-01-02", "Meta Ads", "Video", "80.00", 1, "90.00")]
    one = reports.roas_by_campaign(fact_rows(spark, rows)).collect()
    two = reports.roas_by_campaign(fact_rows(spark, split)).collect()
    assert one == two


def test_adjacent_ranges_split_the_filter(spark):
    fact = facts(spark)
    whole = kpis.portfolio_kpis(fact, Scope("2023-03-01", "2024-05-31")).first().total_spend
    left = kpis.portfolio_kpis(fact, Scope("2023-03-01", "2023-12-31")).first().total_spend
    right = kpis.portfolio_kpis(fact, Scope("2024-01-01", "2024-05-31")).first().total_spend
    assert whole == left + right


def test_numbering_matches_a_single_sorted_pass(spark):
    # Many ties and nulls in the first key; the second key makes the order total.
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc()]
    got = {r.b: r.position for r in number_rows(df, order, partitions=7).collect()}
    want = {r.b: r.position for r in df.withColumn("position", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_scope_reaches_the_parquet_scan(spark):
    fact = facts(spark)
    plan = reports.roas_by_channel(fact, Scope("2024-01-01", "2024-03-31", "Google Ads"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_date), IsNotNull(platform), GreaterThanOrEqual(event_date" in plan
    assert "ReadSchema: struct<event_date:date,platform:string,ad_spend:decimal(12,2),conversions:int,revenue:decimal(14,2)>" in plan


def test_no_python_functions_in_plans(spark):
    fact = facts(spark)
    for df in (cuts.underperformers_strict(fact), reports.rolling_roas(fact), kpis.flagged_spend_by_channel(fact)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_rounding_of_cpa(spark):
    rows = [("2024-01-01", "Google Ads", "Search", "100.00", 3, "1.00")]
    assert reports.roas_by_channel(fact_rows(spark, rows)).first().cpa == Decimal("33.33")


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cut_reuses_the_segment_aggregate_for_its_thresholds(spark):
    plan = _final_plan(cuts.underperformers_strict(facts(spark)))
    assert "ReusedExchange" in plan


def test_weekly_totals_equal_weekly_channels_summed(spark):
    fact = facts(spark)
    summed = reports.weekly_channel(fact).groupBy("week_start").agg(
        F.sum("weekly_spend").cast("decimal(22,2)").alias("spend"), F.sum("weekly_revenue").cast("decimal(24,2)").alias("revenue")
    )
    assert sorted(summed.collect()) == sorted(reports.weekly_totals(fact).collect())


def test_unknown_period_fails_and_known_period_is_inclusive(spark):
    import pytest

    from adyield.operators.scope import filter_period

    fact = facts(spark)
    presets = spark.read.parquet(os.path.join(data_root(), "sf0.01", "period_presets.parquet"))
    with pytest.raises(ValueError, match="q5"):
        filter_period(fact, presets, "q5", 2024)
    q1 = filter_period(fact, presets, "q1", 2024)
    bounds = q1.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b")).first()
    assert str(bounds.a) >= "2024-01-01" and str(bounds.b) <= "2024-03-31"
    assert q1.count() == fact.filter(F.col("event_date").between("2024-01-01", "2024-03-31")).count()
