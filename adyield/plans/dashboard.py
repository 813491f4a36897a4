"""Everything the dashboard shows for one scope, from one shared pre-aggregate.

The scoped fact rows are rolled up once to (segment, day) sums and checkpointed
in the shared folder; the channel report, weekly totals, KPIs and the flagged
campaign table all read that much smaller frame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.operators import cuts, kpis, reports
from adyield.operators.ranking import number_rows
from adyield.operators.scope import Scope, apply_scope
from adyield.schema import SEGMENT
from adyield.session import cut_lineage


def segment_days(fact: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Scoped fact rows summed per (segment, day): a fact-shaped frame for re-aggregation."""
    return (
        apply_scope(fact, scope)
        .groupBy(*SEGMENT, "event_date")
        .agg(
            F.sum("ad_spend").alias("ad_spend"),
            F.sum("revenue").alias("revenue"),
            F.sum("conversions").alias("conversions"),
        )
    )


@dataclass
class DashboardTables:
    channel_report: DataFrame
    weekly_totals: DataFrame
    portfolio: DataFrame
    waste: DataFrame
    campaigns: DataFrame

    def rows(self) -> DataFrame:
        """Every row of the five tables: table_name, position in the table's order, and the row as JSON."""
        roas = F.col("roas")
        tables = {
            "channel_report": (self.channel_report, {"last": roas.isNotNull(), "number": -roas, "platform": F.col("platform")}),
            "weekly_totals": (self.weekly_totals, {"day": F.col("week_start")}),
            "portfolio": (self.portfolio, {}),
            "waste": (self.waste, {}),
            "campaigns": (self.campaigns, {"last": roas.isNull(), "number": roas, **{k: F.col(k) for k in SEGMENT}}),
        }
        types = {"last": "boolean", "number": "decimal(24,4)", "day": "date", **dict.fromkeys(SEGMENT, "string")}
        parts = [
            table.select(
                F.lit(name).alias("table_name"), F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row_values"),
                *(order.get(k, F.lit(None)).cast(t).alias(f"_{k}") for k, t in types.items()),
            )
            for name, (table, order) in tables.items()
        ]
        # One numbering serves all tables: each table's rows follow one another.
        numbered = number_rows(reduce(DataFrame.unionByName, parts), ["table_name", *(f"_{k}" for k in types)], "_place")
        first = numbered.groupBy("table_name").agg(F.min("_place").alias("_first"))
        return numbered.join(F.broadcast(first), "table_name").select("table_name", (F.col("_place") - F.col("_first") + 1).alias("position"), "row_values")

    def summary(self) -> DataFrame:
        """One headline row: portfolio and waste KPIs and the size of each table.

        The waste KPI comes from one struct-valued scalar subquery and each table
        size from a count subquery, all over the shared pre-aggregate.
        """
        waste = self.waste.select(F.struct(*self.waste.columns)).scalar()
        count = lambda df: df.select(F.count("*")).scalar()
        return self.portfolio.select(
            "total_spend", "total_revenue", "blended_roas",
            count(self.channel_report).alias("channels"),
            count(self.weekly_totals).alias("weeks"),
            count(self.campaigns).alias("segments"),
            *[waste.getField(c).alias(c) for c in self.waste.columns],
        )


def dashboard_tables(fact: DataFrame, scope: Scope | None = None) -> DashboardTables:
    """Channel report, weekly totals, portfolio and waste KPIs and the flagged campaign table."""
    shared = cut_lineage(segment_days(fact, scope))
    return DashboardTables(
        channel_report=reports.roas_by_channel(shared),
        weekly_totals=reports.weekly_totals(shared),
        portfolio=kpis.portfolio_kpis(shared),
        waste=kpis.wasted_spend_kpi(shared),
        campaigns=cuts.flag_segments(shared),
    )
