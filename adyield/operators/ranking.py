"""Dense 1..n positions in a global order, without moving every row to one task.

Rows are range-partitioned on the order and sorted within each partition; a row's
place inside its partition comes from monotonically_increasing_id, and each
partition's offset from a tiny per-partition count (one row per partition, a
proven bound).  The numbered frame is checkpointed to the shared folder first, so
a recomputation after a lost executor cannot renumber it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """df plus `name`: the 1-based position of each row under `order` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rowid", F.monotonically_increasing_id())
        .withColumns({"_part": F.shiftright("_rowid", 33), "_local": F.col("_rowid").bitwiseAND(F.lit(_LOW_BITS))})
    )
    numbered = cut_lineage(numbered)
    per_part = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # offsets has one row per partition of `numbered`, so its size is bounded by n.
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_rowid", "_part", "_local", "_offset"
    )
