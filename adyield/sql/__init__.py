"""DuckDB SQL stating what a query returns, kept beside the library as test references.

Each <query>.sql file in this folder computes the same rows as the job of that
name over tables registered as views (ad_facts, ad_rows_raw, landing_files,
report_requests, period_presets).  Decimal ratios use whole-unit integer
arithmetic so that rounding is exact, matching the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """query name -> SQL text, for every .sql file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
