"""Batch jobs over a data folder: each reads its tables and runs one operator.

Every job takes (spark, data_dir), where data_dir holds the Parquet tables
ad_facts, ad_rows_raw, landing_files, report_requests and period_presets, and
returns the result as a DataFrame.  Jobs that write (snapshots, exports) put their
output in a new folder under the shared folder named by spark.checkpoint.dir.
Report jobs take a Scope (within); by default they cover every date and every channel.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.operators import audit, cleaning, cuts, forecast, kpis, labels, moves, reports, scope, spellings, uploads
from adyield.operators.scope import Scope
from adyield.plans import dashboard as dash
from adyield.plans import loads, periods, reconcile, routes, serving
from adyield.session import cut_lineage, work_dir
from adyield.sources import exports, snapshots
from adyield.sources.tables import read_table


def _fact(spark, data_dir):
    return read_table(spark, data_dir, "ad_facts")


def _landing(spark, data_dir):
    return read_table(spark, data_dir, "landing_files")


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "ad_rows_raw")


def _presets(spark, data_dir):
    return read_table(spark, data_dir, "period_presets")


# Fact-table filters and reports.
def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows inside the default date range (every row dated 1970-01-01..2100-01-01)."""
    return scope.filter_dates(_fact(spark, data_dir))


def filter_channel(spark: SparkSession, data_dir: str, channel: str | None = None) -> DataFrame:
    """Fact rows of one channel, matched exactly; no channel keeps every row."""
    return scope.filter_channel(_fact(spark, data_dir), channel)


def filter_period(spark: SparkSession, data_dir: str, preset_key: str = "full_year", year: int = 2024) -> DataFrame:
    """Fact rows of a named period (by default the full year 2024)."""
    return scope.filter_period(_fact(spark, data_dir), _presets(spark, data_dir), preset_key, year)


def roas_by_channel(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Spend, revenue, conversions, blended ROAS and CPA per channel."""
    return reports.roas_by_channel(_fact(spark, data_dir), within)


def roas_by_campaign(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """The channel measures per campaign segment, worst ROAS first."""
    return reports.roas_by_campaign(_fact(spark, data_dir), within)


def segment_thresholds(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Median segment spend and the median and 25th-percentile segment ROAS."""
    return cuts.segment_thresholds(_fact(spark, data_dir), within)


def underperformers_loose(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Segments at or above median spend with ROAS below the median ROAS."""
    return cuts.underperformers_loose(_fact(spark, data_dir), within)


def underperformers_strict(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Segments at or above median spend with ROAS below the 25th-percentile ROAS."""
    return cuts.underperformers_strict(_fact(spark, data_dir), within)


def underperformers_per_channel(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Both cuts with each channel's own thresholds."""
    return cuts.underperformers_per_channel(_fact(spark, data_dir), within)


def join_thresholds(spark: SparkSession, data_dir: str, min_spend: Decimal | None = None, max_roas: Decimal | None = None,
                    within: Scope | None = None) -> DataFrame:
    """Segments with at least min_spend and a ROAS below max_roas; by default the medians of all segments."""
    segments = reports.segment_totals(_fact(spark, data_dir), within)
    medians = cuts.thresholds_scalar(segments)
    least = medians.getField("median_spend") if min_spend is None else min_spend
    most = medians.getField("median_roas") if max_roas is None else max_roas
    return cuts.join_thresholds(segments, least, most).select(
        "platform", "campaign_type", "industry", "country", "total_spend", "total_revenue", "roas", "roas_gap"
    )


def daily_channel(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Spend and revenue per channel and day with rows."""
    return reports.daily_channel(_fact(spark, data_dir), within).orderBy("platform", "event_date")


def rolling_roas(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Trailing seven-calendar-day ROAS per channel and day."""
    return reports.rolling_roas(_fact(spark, data_dir), within)


def segment_roas_breaks(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Segments whose rolling ROAS fell below their channel's median segment ROAS, and when first."""
    return cuts.segment_roas_breaks(_fact(spark, data_dir), within)


def rolling_roas_by_segment(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Trailing seven-calendar-day ROAS per campaign segment and day."""
    return reports.rolling_roas_by_segment(_fact(spark, data_dir), within)


def weekly_channel(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Spend, revenue and ROAS per channel and Monday-start week."""
    return reports.weekly_channel(_fact(spark, data_dir), within).orderBy("platform", "week_start")


def wow_efficiency(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Weekly ROAS with its change against the channel's previous week with data."""
    return reports.wow_efficiency(_fact(spark, data_dir), within)


def roas_change_drivers(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """What each segment added to its channel's week-over-week change of ROAS."""
    return reports.roas_change_drivers(_fact(spark, data_dir), within)


def channel_share_shift(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Each channel's share of weekly spend and its change from the previous week."""
    return reports.channel_share_shift(_fact(spark, data_dir), within)


def weekly_totals(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Weekly spend and revenue over every channel."""
    return reports.weekly_totals(_fact(spark, data_dir), within)


def portfolio_kpis(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Total spend, total revenue and unrounded blended ROAS."""
    return kpis.portfolio_kpis(_fact(spark, data_dir), within)


def wasted_spend_kpi(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Strict-cut thresholds, flagged segments and their whole spend."""
    return kpis.wasted_spend_kpi(_fact(spark, data_dir), within)


def flag_segments(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Every segment with whether the strict cut flags it."""
    return cuts.flag_segments(_fact(spark, data_dir), within)


def campaign_rank(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Segments numbered 1..n, worst ROAS first."""
    return kpis.campaign_rank(_fact(spark, data_dir), within)


def campaign_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = 10, within: Scope | None = None) -> DataFrame:
    """One page of the flagged campaign table with the page count."""
    return kpis.campaign_page(_fact(spark, data_dir), within, page, size)


def spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date spend per channel against the same days of the previous month."""
    return kpis.spend_pacing(_fact(spark, data_dir))


def flagged_spend_by_channel(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Per cut and channel: flagged segments, their spend and its share."""
    return kpis.flagged_spend_by_channel(_fact(spark, data_dir), within)


def reallocation_targets(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Where the spend of each strictly flagged segment would earn most in the same market."""
    return moves.reallocation_targets(_fact(spark, data_dir), within)


def spend_response(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Elasticity of revenue and marginal ROAS per segment."""
    return moves.spend_response(_fact(spark, data_dir), within)


def channel_like_for_like(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """ROAS of every two channels over the markets both serve, weighted alike."""
    return moves.channel_like_for_like(_fact(spark, data_dir), within)


def waste_pockets(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Where weak return sits: the channels, markets or combinations that bound it best."""
    return moves.waste_pockets(_fact(spark, data_dir), within)


def revenue_forecast(spark: SparkSession, data_dir: str, within: Scope | None = None, horizon: int = 28) -> DataFrame:
    """Daily spend and revenue per channel for the coming weeks, with a backtest on the last ones."""
    return forecast.revenue_forecast(_fact(spark, data_dir), within, horizon)


def dashboard_tables(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Every row of the dashboard's five tables for the full scope, as JSON with its table and position."""
    return dash.dashboard_tables(_fact(spark, data_dir), within).rows()


def label_report(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """The channel report as display labels."""
    return labels.label_report(_fact(spark, data_dir), within)


def label_wow_report(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """The week-over-week report as display labels."""
    return labels.label_wow_report(_fact(spark, data_dir), within)


def label_campaign_report(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """The flagged campaign table as display labels."""
    return labels.label_campaign_report(_fact(spark, data_dir), within)


def reconcile_report_totals(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Whether channel, segment, daily and weekly reports agree per channel."""
    return reconcile.reconcile_report_totals(_fact(spark, data_dir), within)


def approx_segment_thresholds(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Segment thresholds from quantile sketches, for very many segments."""
    return cuts.approx_segment_thresholds(_fact(spark, data_dir), within)


def approx_distinct_segments(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Estimated distinct segments per channel."""
    return cuts.approx_distinct_segments(_fact(spark, data_dir), within)


def approx_underperformers(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Both cuts against approximate thresholds."""
    return cuts.approx_underperformers(_fact(spark, data_dir), within)


def run_report(spark: SparkSession, data_dir: str, name: str = "underperformers-strict", within: Scope | None = None) -> DataFrame:
    """A named report under the full scope (by default the strict cut); unknown names fail."""
    return routes.run_report(_fact(spark, data_dir), name, within)


# Audits of the fact table.
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, dates, days, channels, segments, repeated keys and copies of the fact table."""
    return audit.dataset_profile(_fact(spark, data_dir))


def dataset_profile_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset profile per channel."""
    return audit.dataset_profile_by_channel(_fact(spark, data_dir))


def repeated_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-and-segment keys held by two or more rows."""
    return audit.repeated_observation_keys(_fact(spark, data_dir))


def exact_duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once under different ids."""
    return audit.exact_duplicate_observations(_fact(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of the rows stored more than once under different ids."""
    return audit.exact_duplicate_rows(_fact(spark, data_dir))


def fact_ratio_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose stored CTR, CPA or ROAS is more than 2% off the counts."""
    return audit.fact_ratio_drift(_fact(spark, data_dir))


def missing_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each channel's date range without rows."""
    return audit.missing_channel_days(_fact(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than seven days after their event, per channel and month."""
    return audit.late_arrivals(_fact(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last event date of the fact table."""
    return audit.load_summary(_fact(spark, data_dir))


# Periods.
def roas_by_channel_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report for every named period."""
    return periods.roas_by_channel_per_period(_fact(spark, data_dir), _presets(spark, data_dir))


def underperformers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and both cuts' counts and spend for every named period."""
    return periods.underperformers_per_period(_fact(spark, data_dir), _presets(spark, data_dir))


def report_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation figures as (check_name, value) rows."""
    return periods.report_checkpoints(_fact(spark, data_dir), _presets(spark, data_dir))


# Upload cleaning.
def canonicalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra header names of every upload with a header."""
    return uploads.canonicalize_columns(_landing(spark, data_dir))


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each upload is ignored, failed (header or overflow) or loaded."""
    return uploads.upload_outcomes(_landing(spark, data_dir), _raw(spark, data_dir))


def trim_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with white space stripped around the date and dimensions."""
    return cleaning.trim_dimensions(_raw(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed to a date, whole counts and doubles."""
    return cleaning.coerce_types(cleaning.trim_dimensions(_raw(spark, data_dir)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with all 14 values present and finite."""
    return cleaning.drop_incomplete(coerce_types(spark, data_dir))


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines with no value below zero."""
    return cleaning.drop_negative(drop_incomplete(spark, data_dir))


def flag_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with the ratio drift flag."""
    return cleaning.flag_metric_drift(drop_negative(spark, data_dir))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines typed to the fact schema; overflowing uploads recorded as failed and dropped whole."""
    return loads.enforce_constraints(spark, flag_metric_drift(spark, data_dir), work_dir(spark, "constraints"))


def add_load_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with a unique id and the load's timestamp."""
    return cleaning.add_load_columns(enforce_constraints(spark, data_dir).drop("file_id"))


def clean_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed kept lines of readable uploads with the drift flag."""
    return loads.clean_ads(_landing(spark, data_dir), _raw(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines of readable uploads with the reason; returns them read back."""
    rejects = loads.quarantine_rejects(_landing(spark, data_dir), _raw(spark, data_dir))
    return loads.store_quarantine(spark, rejects, work_dir(spark, "fact-table"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines seen, kept, rejected per reason and flagged."""
    return loads.cleaning_summary(_landing(spark, data_dir), _raw(spark, data_dir))


def cleaning_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning counts per readable upload."""
    return loads.cleaning_summary_by_file(_landing(spark, data_dir), _raw(spark, data_dir))


def upload_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object key: latest upload, its outcome and the days it covers."""
    return loads.upload_freshness(_landing(spark, data_dir), _raw(spark, data_dir))


def cpc_drift(spark: SparkSession, data_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Kept lines whose stated CPC is off spend divided by clicks by more than the tolerance."""
    return cleaning.cpc_drift(clean_ads(spark, data_dir), tolerance)


# Loads and snapshots.
def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as a new snapshot in a new table folder; rows written."""
    return snapshots.replace_table(spark, _fact(spark, data_dir), work_dir(spark, "fact-table"))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with one spelling per dimension value; every stored value and its spelling there."""
    fact = _fact(spark, data_dir)
    found = cut_lineage(spellings.canonical_spellings(fact))
    snapshots.replace_table(spark, spellings.with_canonical_values(fact, found), work_dir(spark, "fact-table"))
    return found


def load_ads_file(spark: SparkSession, data_dir: str, file_id: int | None = None) -> DataFrame:
    """Load one upload (by default the latest upload that loads cleanly) as the whole table."""
    landing, raw = _landing(spark, data_dir), _raw(spark, data_dir)
    if file_id is None:
        latest = (
            uploads.upload_outcomes(landing, raw).filter(F.col("outcome") == "loaded")
            .orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc()).select("file_id").limit(1).collect()
        )
        if not latest:
            raise loads.LoadError("no upload can be loaded")
        file_id = latest[0]["file_id"]
    return loads.load_ads_file(spark, landing, raw, file_id, work_dir(spark, "fact-table")).table


def load_ads_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest good upload of every object key as one snapshot; the table."""
    return loads.load_ads_batch(spark, _landing(spark, data_dir), _raw(spark, data_dir), work_dir(spark, "fact-table")).table


def reload_impact(spark: SparkSession, data_dir: str, since: datetime | None = None) -> DataFrame:
    """Report rows that the uploads from `since` on (by default, the latest loaded upload) have changed."""
    landing, raw = _landing(spark, data_dir), _raw(spark, data_dir)
    return loads.reload_impact(spark, landing, raw, work_dir(spark, "reload"), since)


# Exports.
def export_fact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight-column row extract as JSON lines and read it back."""
    return exports.export_fact_json(spark, _fact(spark, data_dir), work_dir(spark, "fact-extract"))


def export_report_json(spark: SparkSession, data_dir: str, route: str = "/roas-by-channel", within: Scope | None = None) -> DataFrame:
    """Write one report envelope (by default the channel report) and return it."""
    r = routes.route(route)
    s = within or Scope()
    return exports.export_report_json(spark, r.build(_fact(spark, data_dir), s), route, s, r.sort_key(), work_dir(spark, "report"))


def export_report_bundle(spark: SparkSession, data_dir: str, within: Scope | None = None) -> DataFrame:
    """Write the five served reports as envelope folders; rows per route."""
    return serving.export_report_bundle(spark, _fact(spark, data_dir), within or Scope(), work_dir(spark, "bundle"))


# Serving logged requests.
def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response envelope for every logged request; status and report row count of each."""
    return serving.write_responses(spark, read_table(spark, data_dir, "report_requests"), _fact(spark, data_dir), work_dir(spark, "responses"))


def kpis_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals under the scope of every request answered with 200."""
    return serving.kpis_per_request(read_table(spark, data_dir, "report_requests"), _fact(spark, data_dir))
