"""adyield: advertising-spend analytics on Apache Spark.

Cleans uploaded campaign-performance exports, loads them into a fact table as
atomic snapshots (in batch or as uploads arrive), and reports blended return on
ad spend (ROAS) and cost per acquisition (CPA) by channel and campaign segment,
rolling and week-over-week efficiency, and the high-spend, low-return segments
whose budget could be moved.  Every operator is a DataFrame transformation, and
money stays in exact decimals from the scan to the report.
"""

from adyield.operators.scope import Scope

__all__ = ["Scope"]
