"""Segment thresholds and the underperformer cuts built on them.

Thresholds are exact interpolated percentiles over segment rows (each segment
counts once), computed as a scalar subquery.  Spark reuses the segment aggregate's
shuffle for the subquery, so the fact table is scanned once, and the cut itself is
a plain filter: there is no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.functions.exact import exact_percentiles
from adyield.operators.reports import campaign_order, rolling_roas_by_segment, segment_totals
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import ROAS_OUT, SEGMENT, THRESHOLD


# The cut-off values of the cuts: column, scale and quantile of each.
THRESHOLDS = {"median_spend": ("total_spend", 2, 0.5), "median_roas": ("roas", 4, 0.5), "p25_roas": ("roas", 4, 0.25)}


def thresholds_of(segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """segments, median_spend, median_roas and p25_roas of segment rows, in all or per key.

    Percentiles are exact (linear interpolation) over total_spend and over the already rounded,
    non-null segment roas; no task gathers all segments.
    """
    return exact_percentiles(segments, THRESHOLDS, keys).withColumnRenamed("rows", "segments")


def segment_thresholds(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """segments, median_spend, median_roas and p25_roas of the scoped segments."""
    return thresholds_of(segment_totals(fact, scope))


def _scalar(thresholds: DataFrame) -> Column:
    return thresholds.select(F.struct(*thresholds.columns).alias("t")).scalar()


def join_thresholds(segments: DataFrame, min_spend, max_roas, gap_name: str = "roas_gap") -> DataFrame:
    """Segments with total_spend >= min_spend and roas < max_roas, with the ROAS gap.

    min_spend and max_roas are values or columns (for example fields of a scalar
    subquery).  Null roas never qualifies.
    """
    min_spend = min_spend if isinstance(min_spend, Column) else F.lit(min_spend)
    max_roas = max_roas if isinstance(max_roas, Column) else F.lit(max_roas)
    hit = (F.col("total_spend") >= min_spend) & (F.col("roas") < max_roas)
    return segments.filter(hit).withColumn(
        gap_name, F.round(max_roas - F.col("roas"), 4).cast(ROAS_OUT)
    )


def _cut(fact, scope, roas_name, gap_name):
    segments = segment_totals(fact, scope)
    t = _scalar(thresholds_of(segments))
    median_spend = t.getField("median_spend")
    roas_threshold = t.getField(roas_name)
    out = join_thresholds(segments, median_spend, roas_threshold, gap_name)
    return out.select(
        *SEGMENT, "total_spend", "total_revenue", "roas",
        median_spend.cast(THRESHOLD).alias("median_spend"),
        roas_threshold.cast(THRESHOLD).alias(roas_name),
        gap_name,
    ).orderBy(F.col("total_spend").desc(), *[F.col(k).asc() for k in SEGMENT])


def underperformers_loose(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Spend at or above the median and ROAS strictly below the median ROAS."""
    return _cut(fact, scope, "median_roas", "roas_gap_below_median")


def underperformers_strict(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Spend at or above the median and ROAS strictly below the 25th-percentile ROAS."""
    return _cut(fact, scope, "p25_roas", "roas_gap_below_p25")


def thresholds_scalar(segments: DataFrame) -> Column:
    """The thresholds of segments as one struct-valued scalar subquery."""
    return _scalar(thresholds_of(segments))


def flag_columns(segments: DataFrame, t: Column | None = None) -> DataFrame:
    """Segment rows plus is_loose and is_flagged (the strict cut), never null."""
    t = thresholds_scalar(segments) if t is None else t
    spend_ok = F.col("total_spend") >= t.getField("median_spend")
    return segments.withColumns(
        {
            "is_loose": F.coalesce(spend_ok & (F.col("roas") < t.getField("median_roas")), F.lit(False)),
            "is_flagged": F.coalesce(spend_ok & (F.col("roas") < t.getField("p25_roas")), F.lit(False)),
        }
    )


def flag_segments(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Every segment of roas_by_campaign with is_flagged for the strict cut."""
    out = flag_columns(segment_totals(fact, scope)).drop("is_loose")
    return out.orderBy(*campaign_order())


def underperformers_per_channel(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Both cuts with thresholds computed within each channel, one row per (cut, flagged segment).

    Channels differ widely in typical ROAS, so a segment is judged against its own
    channel's median spend and median or 25th-percentile ROAS.  The thresholds are
    one row per channel, joined back on platform (adaptive execution broadcasts them).
    """
    segments = segment_totals(fact, scope)
    joined = segments.join(thresholds_of(segments, ["platform"]), "platform")
    spend_ok = F.col("total_spend") >= F.col("median_spend")
    tagged = joined.withColumn(
        "cut",
        F.explode(F.array_compact(F.array(
            F.when(spend_ok & (F.col("roas") < F.col("median_roas")), F.lit("loose")),
            F.when(spend_ok & (F.col("roas") < F.col("p25_roas")), F.lit("strict")),
        ))),
    )
    threshold = F.when(F.col("cut") == "loose", F.col("median_roas")).otherwise(F.col("p25_roas"))
    return tagged.select(
        "cut", *SEGMENT, "total_spend", "total_revenue", "roas", "median_spend",
        threshold.alias("roas_threshold"),
        F.round(threshold - F.col("roas"), 4).cast(ROAS_OUT).alias("roas_gap"),
    ).orderBy("cut", "platform", F.col("total_spend").desc(), *SEGMENT[1:])


# Relative rank error of the approximate percentiles: 1 / accuracy.
APPROX_ACCURACY = 10000


def approx_thresholds_of(segments: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Like thresholds_of, from mergeable quantile sketches (rank error 1/accuracy).

    Memory per task is bounded by the sketch, not by the number of segments.
    """
    spend = F.col("total_spend").cast("double")
    roas = F.col("roas").cast("double")
    return segments.agg(
        F.count("*").alias("segments"),
        F.percentile_approx(spend, 0.5, accuracy).alias("median_spend"),
        F.percentile_approx(roas, 0.5, accuracy).alias("median_roas"),
        F.percentile_approx(roas, 0.25, accuracy).alias("p25_roas"),
    )


def approx_segment_thresholds(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Approximate median spend, median ROAS and p25 ROAS of the scoped segments."""
    return approx_thresholds_of(segment_totals(fact, scope))


def approx_underperformers(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Both cuts against approximate thresholds, one row per (cut, flagged segment)."""
    segments = segment_totals(fact, scope)
    t = _scalar(approx_thresholds_of(segments))
    spend_ok = F.col("total_spend") >= t.getField("median_spend")
    roas = F.col("roas").cast("double")
    tagged = segments.withColumn(
        "cut",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(spend_ok & (roas < t.getField("median_roas")), F.lit("loose")),
                    F.when(spend_ok & (roas < t.getField("p25_roas")), F.lit("strict")),
                )
            )
        ),
    )
    threshold = F.when(F.col("cut") == "loose", t.getField("median_roas")).otherwise(t.getField("p25_roas"))
    return tagged.select(
        "cut", *SEGMENT, "total_spend", "total_revenue", "roas",
        t.getField("median_spend").alias("median_spend"),
        threshold.alias("roas_threshold"),
        F.round(threshold - roas, 4).alias("roas_gap"),
    ).orderBy("cut", F.col("total_spend").desc(), *SEGMENT)


def approx_distinct_segments(fact: DataFrame, scope: Scope | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (campaign_type, industry, country) per channel (HyperLogLog++)."""
    key = F.xxhash64("campaign_type", "industry", "country")
    return (
        apply_scope(fact, scope)
        .groupBy("platform")
        .agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_segments"))
        .orderBy("platform")
    )


def segment_roas_breaks(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Segments with a rolling seven-day ROAS below their channel's median segment ROAS.

    One row per such segment: the median, the first day below it with that day's
    rolling ROAS, and the number of days below it.
    """
    medians = exact_percentiles(segment_totals(fact, scope), {"channel_median_roas": THRESHOLDS["median_roas"]}, ["platform"]).drop("rows")
    below = rolling_roas_by_segment(fact, scope).join(medians, "platform").filter(F.col("rolling_7d_roas") < F.col("channel_median_roas"))
    return below.groupBy(*SEGMENT, "channel_median_roas").agg(
        F.min("event_date").alias("first_break_date"),
        F.min_by("rolling_7d_roas", "event_date").alias("rolling_7d_roas"),
        F.count("*").cast("bigint").alias("days_below"),
    )
