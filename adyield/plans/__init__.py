"""Composed jobs: report routing, loads, per-period reports, dashboards and request serving."""
