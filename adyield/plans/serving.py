"""Answering logged report requests, and materialising report bundles.

Requests are answered set-wise, never one Spark job per request.  Their bounds are cut to the days
with data, which leaves few distinct scopes, and each scope's figures come from tables whose size is
set by the calendar:

* Channel figures are running totals per channel and day: the total at a scope's last day minus the
  one at the day before its first.
* A scope's segments are counted without looking at any one of them.  A segment has rows in the scope
  if one of its days with data is the first since the scope's start, so it is enough to know, per
  channel, start and day, how many segments have their first day since that start.
* Only the underperformer report needs each segment's totals in each scope, for the percentiles.
  They are differences of running totals at the scopes' boundary days, taken where the totals of
  those days are, so that no row per scope and segment is ever made.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield.functions.exact import units
from adyield.functions.parsing import parse_iso_day
from adyield.operators.scope import DEFAULT_END, DEFAULT_START, Scope
from adyield.plans.dashboard import segment_days
from adyield.plans.routes import SERVED, route
from adyield.schema import REVENUE_SUM, SEGMENT, SPEND_SUM
from adyield.session import cut_lineage
from adyield.sources.exports import write_report

SCOPE_KEY = ["_s", "_e", "_all", "_ch"]

# Running totals (segments x days) in one stretch of the calendar; a task holds two stretches, 24 bytes a total.
STRETCH_TOTALS = 1 << 19


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Each request with its status (404 unknown route, 500 bad bound, else 200) and scope."""
    bad = lambda c: F.col(c).isNotNull() & parse_iso_day(F.col(c)).isNull()
    status = (
        F.when(~F.col("route").isin(SERVED), F.lit(404))
        .when(bad("start_date") | bad("end_date"), F.lit(500))
        .otherwise(F.lit(200))
    )
    return requests.select(
        "request_id", "route", status.cast("int").alias("status"),
        F.coalesce(parse_iso_day(F.col("start_date")), F.lit(DEFAULT_START)).alias("_s"),
        F.coalesce(parse_iso_day(F.col("end_date")), F.lit(DEFAULT_END)).alias("_e"),
        F.col("channel").isNull().alias("_all"),
        F.coalesce(F.col("channel"), F.lit("")).alias("_ch"),
    )


def _dense_running(daily: DataFrame, keys: list, first_day: Column, last_day: Column, measures: list) -> DataFrame:
    """Running sums of `measures` per key over every day from first_day - 1 to last_day."""
    calendar = daily.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.date_sub(first_day, 1), last_day)).alias("day")
    )
    filled = calendar.join(daily.withColumnRenamed("event_date", "day"), keys + ["day"], "left")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        *keys, "day", *[F.coalesce(F.sum(m).over(w), F.lit(0)).alias(m) for m in measures]
    )


def _lookup(pairs: DataFrame, running: DataFrame, keys: list, day: Column, tag: str, measures: list) -> DataFrame:
    right = running.select(*keys, F.col("day").alias(f"_{tag}_day"), *[F.col(m).alias(f"{m}_{tag}") for m in measures])
    left = pairs.withColumn(f"_{tag}_day", day)
    out = left.join(right, keys + [f"_{tag}_day"], "left")
    return out.fillna(0, subset=[f"{m}_{tag}" for m in measures])


class _Calendar:
    """Per-channel and per-segment running totals of one fact table.

    The calendar bounds and the channel names are read once (two dates and a
    list bounded by the number of channels) and used as literals, so the many
    plans built on them do not each re-run a subquery.
    """

    def __init__(self, fact: DataFrame):
        per_day = fact.groupBy("platform", "event_date").agg(
            F.sum("ad_spend").alias("spend"), F.sum("revenue").alias("revenue"), F.count("*").alias("rows")
        )
        info = per_day.agg(
            F.min("event_date").alias("d0"), F.max("event_date").alias("d1"), F.collect_set("platform").alias("p")
        ).first()
        self.empty = info["d0"] is None
        self.first, self.last = info["d0"] or DEFAULT_START, info["d1"] or DEFAULT_START
        self.d0, self.d1 = F.lit(self.first), F.lit(self.last)
        self.platforms = F.array(*[F.lit(p) for p in sorted(info["p"] or [])]).cast("array<string>")
        week_first = F.row_number().over(Window.partitionBy("platform", F.trunc("event_date", "week")).orderBy("event_date")) == 1
        per_day = per_day.withColumns({"days": F.lit(1), "week_firsts": week_first.cast("int")})
        self.channel_measures = ["spend", "revenue", "rows", "days", "week_firsts"]
        # Channels x calendar days: bounded by the calendar, not by fact rows.
        self.channels = _dense_running(per_day, ["platform"], self.d0, self.d1, self.channel_measures)
        self.fact = fact

    def segment_days(self) -> DataFrame:
        """Spend and revenue per segment and day with data, with the segment's day before (_before) and after (_after)."""
        by_segment = Window.partitionBy(*SEGMENT).orderBy("event_date")
        return segment_days(self.fact).select(
            *SEGMENT, "event_date", F.col("ad_spend").alias("spend"), "revenue",
            F.lag("event_date").over(by_segment).alias("_before"), F.lead("event_date").over(by_segment).alias("_after"),
        )

    def segments_at(self, days: list) -> DataFrame:
        """Per segment, running spend, revenue and number of days with data at each of `days` (ascending).

        A segment-day row carries its running total until the segment's next day with data, and is
        emitted once for each requested day in between.  Before its first day a segment does not appear.
        """
        upto = Window.partitionBy(*SEGMENT).orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
        running = self.segment_days().withColumns(
            {"rows": F.count("*").over(upto), **{m: F.sum(m).over(upto) for m in ("spend", "revenue")}}
        )
        # How many requested days lie before each day of the calendar: the rows' share of `days` is one slice.
        calendar = [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 2)]
        before = F.lit([bisect_left(days, day) for day in calendar])
        place = lambda day: before[F.date_diff(day, self.d0)]
        begin, end = place(F.col("event_date")), place(F.coalesce("_after", F.date_add(self.d1, 1)))
        wanted = F.slice(F.lit(days), begin + 1, end - begin)
        return running.select(*SEGMENT, F.explode(wanted).alias("day"), "spend", "revenue", "rows")


def _clamped(scopes: DataFrame, cal: _Calendar) -> DataFrame:
    s = F.greatest(F.col("_s"), cal.d0)
    e = F.least(F.col("_e"), cal.d1)
    return scopes.withColumns({"_lo": F.date_sub(s, 1), "_hi": e, "_sun": F.date_add(F.trunc(s, "week"), 6)}).filter(
        F.col("_lo") < F.col("_hi")
    )


def _channel_pairs(scopes: DataFrame, cal: _Calendar) -> DataFrame:
    """(scope, platform) pairs: every platform for all-channel scopes, else the named one."""
    platform = F.explode(F.when(F.col("_all"), cal.platforms).otherwise(F.array(F.col("_ch"))))
    return _clamped(scopes, cal).select(*SCOPE_KEY, "_lo", "_hi", "_sun", platform.alias("platform"))


def channel_figures(scopes: DataFrame, cal: _Calendar) -> DataFrame:
    """Per scope: channels, channel-days and channel-weeks with rows, and spend and revenue."""
    m = cal.channel_measures
    running = cal.channels
    pairs = _channel_pairs(scopes, cal)
    pairs = _lookup(pairs, running, ["platform"], F.col("_hi"), "hi", m)
    pairs = _lookup(pairs, running, ["platform"], F.col("_lo"), "lo", m)
    pairs = _lookup(pairs, running, ["platform"], F.least(F.col("_hi"), F.col("_sun")), "wk", ["days", "week_firsts"])
    first_week = (F.col("days_wk") - F.col("days_lo") > 0).cast("bigint")
    later_weeks = F.when(F.col("_hi") > F.col("_sun"), F.col("week_firsts_hi") - F.col("week_firsts_wk")).otherwise(0)
    return pairs.groupBy(*SCOPE_KEY).agg(
        F.count_if(F.col("rows_hi") - F.col("rows_lo") > 0).cast("bigint").alias("channels"),
        F.sum(F.col("days_hi") - F.col("days_lo")).cast("bigint").alias("channel_days"),
        F.sum(first_week + later_weeks).cast("bigint").alias("channel_weeks"),
        F.sum(F.col("spend_hi") - F.col("spend_lo")).cast(SPEND_SUM).alias("total_spend"),
        F.sum(F.col("revenue_hi") - F.col("revenue_lo")).cast(REVENUE_SUM).alias("total_revenue"),
    )


def segment_counts(scopes: DataFrame, cal: _Calendar) -> DataFrame:
    """Per scope: segments with rows."""
    pairs = _channel_pairs(scopes, cal).withColumn("start", F.date_add("_lo", 1))
    # Days with the same day before them count together: at most one row per channel and pair of days.
    gaps = cal.segment_days().groupBy("platform", "event_date", "_before").agg(F.count("*").alias("n"))
    since = F.coalesce(F.date_add("_before", 1), cal.d0)
    first = gaps.select("platform", "event_date", "n", F.explode(F.sequence(since, "event_date")).alias("start"))
    first = first.join(pairs.select("platform", "start").distinct(), ["platform", "start"], "left_semi")
    first = first.groupBy("platform", "start", "event_date").agg(F.sum("n").alias("n"))
    by_start = Window.partitionBy("platform", "start").orderBy("event_date")
    until = F.coalesce(F.date_sub(F.lead("event_date").over(by_start), 1), cal.d1)
    seen = first.select("platform", "start", "event_date", until.alias("until"), F.sum("n").over(by_start).alias("segments"))
    seen = seen.select("platform", "start", F.explode(F.sequence("event_date", "until")).alias("_hi"), "segments")
    return pairs.join(seen, ["platform", "start", "_hi"]).groupBy(*SCOPE_KEY).agg(F.sum("segments").cast("bigint").alias("segments"))


def _twice_median(values: np.ndarray) -> int:
    middle = [(len(values) - 1) // 2, len(values) // 2]
    return int(np.partition(values, middle)[middle].sum())


def _roas_units(revenue: np.ndarray, spend: np.ndarray) -> np.ndarray:
    """revenue / spend in ten-thousandths, rounded half away from zero; spend is never 0.

    Both are whole cents below 2**53.  Long division, two digits at a time, keeps within 64 bits.
    """
    divisor = np.abs(spend)
    quotient, rest = np.divmod(np.abs(revenue), divisor)
    for _ in range(2):
        digits, rest = np.divmod(rest * 100, divisor)
        quotient = quotient * 100 + digits
    quotient += 2 * rest >= divisor
    return np.where((revenue < 0) != (spend < 0), -quotient, quotient)


def _loose_cut(spend: np.ndarray, revenue: np.ndarray) -> int:
    """How many segments spend the median or more and have a ROAS below the median."""
    rated = spend != 0
    if not rated.any():
        return 0
    roas = _roas_units(revenue[rated], spend[rated])
    return int(np.count_nonzero((2 * spend[rated] >= _twice_median(spend)) & (2 * roas < _twice_median(roas))))


def _loose_of_scopes(scopes: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """The loose cut's size for scopes (SCOPE_KEY, lo, hi) from the running totals of the days they use."""
    loose = np.zeros(len(scopes), dtype=np.int64)
    if len(totals):
        days = np.unique(scopes[["lo", "hi"]].to_numpy())
        number = totals.groupby(SEGMENT, dropna=False, sort=False).ngroup().to_numpy()
        day, segment = np.concatenate(totals["day"].to_list()), np.repeat(number, totals["day"].str.len())
        place = np.minimum(np.searchsorted(days, day), len(days) - 1)
        used = days[place] == day
        # Running totals by measure, day and segment; before its first day a segment has none.
        table = np.zeros((3, len(days), number.max() + 1), dtype=np.int64)
        for i, measure in enumerate(["rows", "spend", "revenue"]):
            table[i, place[used], segment[used]] = np.concatenate(totals[measure].to_list())[used]
        channel = np.empty(table.shape[2], dtype=object)
        channel[number] = totals["platform"].to_numpy()
        lo, hi = (np.searchsorted(days, scopes[c].to_numpy()) for c in ("lo", "hi"))
        for (every, name), rows in scopes.groupby(["_all", "_ch"]).indices.items():
            part = table if every else table[:, :, channel == name]
            for i in rows:
                present, spend, revenue = part[:, hi[i]] - part[:, lo[i]]
                loose[i] = _loose_cut(spend[present > 0], revenue[present > 0])
    return scopes[SCOPE_KEY].assign(loose=loose)


def loose_counts(scopes: DataFrame, cal: _Calendar) -> DataFrame:
    """Per scope: the size of the loose underperformer cut.

    A segment's totals in a scope are its running totals at the scope's last day minus those at the
    day before its first.  Scopes whose two days lie in the same two stretches of the calendar are
    answered together, so the running totals are sent once per pair of stretches, not once per scope.
    """
    number = lambda day: F.date_diff(day, cal.d0) + 1
    bounds = _clamped(scopes, cal).select(*SCOPE_KEY, "_lo", "_hi")
    # The distinct boundary days in use: at most one per calendar day.
    days = sorted(r["day"] for r in bounds.select(F.explode(F.array("_lo", "_hi")).alias("day")).distinct().collect())
    if not days:
        return scopes.select(*SCOPE_KEY, F.lit(0).cast("bigint").alias("loose"))
    segments = cal.fact.agg(F.approx_count_distinct(F.xxhash64(*SEGMENT))).first()[0]
    stretch = lambda day: F.floor(day / max(1, STRETCH_TOTALS // max(1, segments))).cast("int")
    bounds = bounds.select(*SCOPE_KEY, number(F.col("_lo")).alias("lo"), number(F.col("_hi")).alias("hi"))
    bounds = bounds.withColumns({"from": stretch(F.col("lo")), "to": stretch(F.col("hi"))})
    totals = cal.segments_at(days).select(
        *SEGMENT, number(F.col("day")).alias("day"), "rows", *(units(F.col(m), 2).cast("bigint").alias(m) for m in ("spend", "revenue"))
    )
    totals = totals.groupBy(*SEGMENT, stretch(F.col("day")).alias("stretch")).agg(F.collect_list(F.struct("day", "rows", "spend", "revenue")).alias("t"))
    wanted = bounds.select(F.col("from").alias("first"), F.col("to").alias("last"), F.explode(F.array("from", "to")).alias("stretch")).distinct()
    totals = totals.join(wanted, "stretch").select("first", "last", *SEGMENT, *(F.col(f"t.{c}").alias(c) for c in ("day", "rows", "spend", "revenue")))
    return bounds.groupBy("from", "to").cogroup(totals.groupBy("first", "last")).applyInPandas(
        _loose_of_scopes, "_s date, _e date, _all boolean, _ch string, loose bigint"
    )


def serve_report_requests(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Per request: route, status and the number of rows its report returns under its scope."""
    cal = _Calendar(fact)
    resolved = resolve_requests(requests).withColumns({"_s": F.greatest("_s", cal.d0), "_e": F.least("_e", cal.d1)})
    ok = resolved.filter(F.col("status") == 200)
    of_route = lambda name: ok.filter(F.col("route") == name).select(*SCOPE_KEY).distinct()
    scopes = ok.select(*SCOPE_KEY).distinct()
    figures = (
        scopes.join(channel_figures(scopes, cal), SCOPE_KEY, "left")
        .join(segment_counts(of_route("/roas-by-campaign"), cal), SCOPE_KEY, "left")
        .join(loose_counts(of_route("/underperformers"), cal), SCOPE_KEY, "left")
    )
    figures = figures.fillna(0, subset=["channels", "channel_days", "channel_weeks", "segments", "loose"])
    answered = resolved.join(figures, SCOPE_KEY, "left")
    count = (
        F.when(F.col("status") != 200, F.lit(None))
        .when(F.col("route") == "/roas-by-channel", F.col("channels"))
        .when(F.col("route") == "/roas-by-campaign", F.col("segments"))
        .when(F.col("route") == "/underperformers", F.col("loose"))
        .when(F.col("route") == "/rolling-roas", F.col("channel_days"))
        .when(F.col("route") == "/wow-efficiency", F.col("channel_weeks"))
    )
    return answered.select("request_id", "route", "status", count.cast("bigint").alias("row_count")).orderBy("request_id")


RESPONSE_SCHEMA = "request_id bigint, route string, status int, row_count bigint"


def write_responses(spark: SparkSession, requests: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Answer every request and write one JSON line each under path; returns the answers read back.

    An envelope holds the route and status, then either the applied bounds, the channel
    and the number of report rows, or the error, with the valid routes if the route is unknown.
    """
    scopes = resolve_requests(requests).select("request_id", "_s", "_e", F.when(~F.col("_all"), F.col("_ch")).alias("_channel"))
    served = lambda c: F.when(F.col("status") == 200, c)
    envelopes = serve_report_requests(requests, fact).join(scopes, "request_id").select(
        "request_id", "route", "status",
        served(F.col("_s")).alias("start_date"), served(F.col("_e")).alias("end_date"), served(F.col("_channel")).alias("channel"), "row_count",
        F.when(F.col("status") == 404, F.lit("unknown route")).when(F.col("status") == 500, F.lit("invalid date")).alias("error"),
        F.when(F.col("status") == 404, F.array(*[F.lit(r) for r in SERVED])).alias("valid_routes"),
    )
    envelopes.write.json(path)
    return spark.read.schema(RESPONSE_SCHEMA).json(path)


def kpis_per_request(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Portfolio totals and blended ROAS under the scope of every request answered with 200."""
    ok = resolve_requests(requests).filter(F.col("status") == 200)
    cal = _Calendar(fact)
    scopes = ok.select(*SCOPE_KEY).distinct()
    figures = channel_figures(scopes, cal).select(*SCOPE_KEY, "total_spend", "total_revenue")
    out = ok.join(figures, SCOPE_KEY, "left")
    spend = F.coalesce(F.col("total_spend"), F.lit(0).cast(SPEND_SUM))
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0).cast(REVENUE_SUM))
    return out.select(
        "request_id",
        spend.alias("total_spend"),
        revenue.alias("total_revenue"),
        F.when(spend == 0, F.lit(0.0)).otherwise(revenue.cast("double") / spend.cast("double")).alias("blended_roas"),
    ).orderBy("request_id")


BUNDLE_ROUTES = SERVED


def export_report_bundle(spark: SparkSession, fact: DataFrame, scope: Scope, out_dir: str) -> DataFrame:
    """Write the five served reports for one scope as envelope folders; one row per route with its count.

    The scope is applied once and rolled up to (segment, day) sums, checkpointed,
    and every report reads that shared input.  Each envelope is a manifest plus
    its rows as JSON lines in report order, so no report is gathered into one task.
    """
    shared = cut_lineage(segment_days(fact, scope))
    counts = []
    for i, name in enumerate(BUNDLE_ROUTES):
        r = route(name)
        manifest = write_report(spark, r.build(shared, None), name, scope, r.sort_key(), f"{out_dir}/{i}-{r.name}")
        counts.append(manifest.select("route", "count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
