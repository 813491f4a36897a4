"""Report scope: an inclusive date range and an optional channel.

The scope is applied to fact rows before anything is summed, so Catalyst pushes
both predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = dt.date(1970, 1, 1)
DEFAULT_END = dt.date(2100, 1, 1)

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(value) -> dt.date | None:
    """A date, or text written yyyy-MM-dd that names a real day; anything else raises."""
    if value is None or isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.match(value):
        raise ValueError(f"not a yyyy-MM-dd date: {value!r}")
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Scope:
    """start_date..end_date inclusive, and channel matched exactly (None means all).

    An empty-string channel matches only rows stored with an empty platform, and a
    start after the end selects nothing.
    """

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    channel: str | None = None

    @property
    def start(self) -> dt.date:
        day = parse_day(self.start_date)
        return DEFAULT_START if day is None else day

    @property
    def end(self) -> dt.date:
        day = parse_day(self.end_date)
        return DEFAULT_END if day is None else day

    def predicate(self, date_col: str = "event_date", channel_col: str = "platform") -> Column:
        cond = F.col(date_col).between(F.lit(self.start), F.lit(self.end))
        if self.channel is not None:
            cond = cond & (F.col(channel_col) == F.lit(self.channel))
        return cond


ALL = Scope()


def filter_dates(fact: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Fact rows with start_date <= event_date <= end_date, unchanged."""
    scope = Scope(start_date, end_date)
    return fact.filter(F.col("event_date").between(F.lit(scope.start), F.lit(scope.end)))


def filter_channel(fact: DataFrame, channel: str | None) -> DataFrame:
    """Fact rows whose platform equals channel exactly; None keeps every row."""
    if channel is None:
        return fact
    return fact.filter(F.col("platform") == F.lit(channel))


def apply_scope(fact: DataFrame, scope: Scope | None) -> DataFrame:
    """Fact rows inside the scope (dates always bounded by the defaults)."""
    return fact.filter((scope or ALL).predicate())


def preset_bounds(presets: DataFrame, preset_key: str, year: int) -> DataFrame:
    """The one preset row for (preset_key, year), or an error when there is none."""
    return presets.filter((F.col("preset_key") == preset_key) & (F.col("year") == year)).select(
        "preset_id", "start_date", "end_date"
    )


def period_scope(presets: DataFrame, preset_key: str, year: int) -> Scope:
    """The Scope of one named period; an unknown (or ambiguous) preset fails.

    The preset table is read for that one row, so the period becomes literal dates
    that Catalyst pushes into the fact scan (and uses for partition pruning).
    """
    rows = preset_bounds(presets, preset_key, year).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"unknown period preset {preset_key!r} for {year}")
    return Scope(rows[0]["start_date"], rows[0]["end_date"])


def filter_period(fact: DataFrame, presets: DataFrame, preset_key: str, year: int = 2024) -> DataFrame:
    """Fact rows inside a named period ('full_year' or 'q1'..'q4' of a year), unchanged."""
    s = period_scope(presets, preset_key, year)
    return filter_dates(fact, s.start, s.end)
