"""Named reports: the five served routes plus the strict cut."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.operators import cuts, reports
from adyield.operators.scope import Scope
from adyield.schema import SEGMENT


@dataclass(frozen=True)
class Route:
    name: str
    build: Callable[[DataFrame, Scope], DataFrame]
    sort_key: Callable[[], Column]


def _segment_key():
    return [F.col(k) for k in SEGMENT]


ROUTES = {
    r.name: r
    for r in [
        Route(
            "roas-by-channel", reports.roas_by_channel,
            lambda: F.struct(F.col("roas").isNotNull(), -F.col("roas"), F.col("platform")),
        ),
        Route(
            "roas-by-campaign", reports.roas_by_campaign,
            lambda: F.struct(F.col("roas").isNull(), F.col("roas"), *_segment_key()),
        ),
        Route(
            "underperformers", cuts.underperformers_loose,
            lambda: F.struct(-F.col("total_spend"), *_segment_key()),
        ),
        Route(
            "rolling-roas", reports.rolling_roas,
            lambda: F.struct(F.col("platform"), F.col("event_date")),
        ),
        Route(
            "wow-efficiency", reports.wow_efficiency,
            lambda: F.struct(F.col("platform"), F.col("week_start")),
        ),
        Route(
            "underperformers-strict", cuts.underperformers_strict,
            lambda: F.struct(-F.col("total_spend"), *_segment_key()),
        ),
    ]
}

# The routes the report service answers, in path form.
SERVED = ["/roas-by-channel", "/roas-by-campaign", "/underperformers", "/rolling-roas", "/wow-efficiency"]


def route(name: str) -> Route:
    """The route called `name` (with or without a leading '/'); unknown names fail."""
    key = name[1:] if name.startswith("/") else name
    if key not in ROUTES:
        raise ValueError(f"unknown report {name!r}; valid reports: {', '.join(sorted(ROUTES))}")
    return ROUTES[key]


def run_report(fact: DataFrame, name: str, scope: Scope | None = None) -> DataFrame:
    """Run the named report under scope."""
    return route(name).build(fact, scope or Scope())


def order_report(report: DataFrame, name: str) -> DataFrame:
    """A report in its route's order: the sort key encodes nulls-first/last and descending keys."""
    return report.orderBy(route(name).sort_key())
