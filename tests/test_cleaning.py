"""Cleaning of raw upload lines: trimming, parsing, rejection, drift and overflow."""

import math

from pyspark.sql import functions as F

from adyield.functions.parsing import parse_iso_day, parse_number, strip_ws
from adyield.operators import cleaning
from adyield.plans import loads
from rawrows import CASES, raw_frame, raw_line


def case_lines(spark):
    return raw_frame(spark, [raw_line(1, **change) for change, _ in CASES])


def test_cleaning_counts_per_rule(spark):
    summary = cleaning.cleaning_summary(cleaning.classify(case_lines(spark))).first()
    assert summary.asDict() == {"seen": 15, "kept": 9, "incomplete": 5, "negative": 1, "flagged": 2}


def test_each_line_gets_its_expected_fate(spark):
    kept = cleaning.kept_lines(cleaning.classify(case_lines(spark)))
    assert kept.filter("drift_flag").count() == 2
    platforms = {r.platform for r in kept.collect()}
    assert platforms == {"Google Ads"}
    assert sorted(r.impressions for r in kept.collect())[-1] == 1000
    rejects = cleaning.rejected_lines(cleaning.classify(case_lines(spark))).collect()
    assert sorted(r.reject_reason for r in rejects) == ["incomplete"] * 5 + ["negative"]
    assert any(r.date_text == "2024-02-30" for r in rejects)


def test_number_and_date_grammar(spark):
    values = ["1e3", "NaN", "-nan", "inf", "-Infinity", "1,204", "$12.40", "1.2.3", "", ".5", "5.", "1d", " 12", "0x10", "-0.5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_number(F.col("s")).alias("d")).collect()]
    want = [1000.0, "nan", "nan", math.inf, -math.inf, None, None, None, None, 0.5, 5.0, None, None, None, -0.5]
    for g, w in zip(got, want):
        assert (math.isnan(g) if w == "nan" else g == w), (g, w)
    days = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("03/15/2024",), ("2024-1-05",)], "s string")
    assert [r.d is not None for r in days.select(parse_iso_day(F.col("s")).alias("d")).collect()] == [True, False, False, False]


def test_trim_keeps_case_and_inner_space_and_is_idempotent(spark):
    df = spark.createDataFrame([("  Real Estate\t",), ("   ",), (None,), ("Côte d'Ivoire",)], "s string")
    once = df.select(strip_ws(F.col("s")).alias("s"))
    twice = once.select(strip_ws(F.col("s")).alias("s"))
    assert [r.s for r in once.collect()] == ["Real Estate", "", None, "Côte d'Ivoire"]
    assert once.collect() == twice.collect()


def test_counts_truncate_toward_zero(spark):
    lines = raw_frame(spark, [raw_line(1, impressions="1000.9", clicks="-0.5")])
    typed = cleaning.coerce_types(cleaning.trim_dimensions(lines)).first()
    assert (typed.impressions, typed.clicks) == (1000, 0)


def test_overflow_fails_the_whole_upload(spark):
    lines = raw_frame(spark, [raw_line(1), raw_line(1, ctr="100"), raw_line(2)])
    kept = cleaning.kept_lines(cleaning.classify(lines))
    typed = cleaning.enforce_constraints(kept)
    assert [r.file_id for r in typed.collect()] == [2]


def test_clean_splits_one_classification(spark):
    kept, rejected = cleaning.clean(case_lines(spark))
    assert kept.count() + rejected.count() == len(CASES)


def test_cpc_drift_lists_lines_off_spend_per_click(spark):
    lines = raw_frame(spark, [raw_line(1), raw_line(2, cpc="2.10"), raw_line(3, clicks="0", ctr="0", cpc="1"), raw_line(4, clicks="0", ctr="0", cpc="0")])
    found = {r.file_id: (r.cpc, r.actual_cpc) for r in cleaning.cpc_drift(cleaning.kept_lines(cleaning.classify(lines))).collect()}
    assert found == {2: (2.1, 2.0), 3: (1.0, 0.0)}
