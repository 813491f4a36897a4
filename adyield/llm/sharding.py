"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key.  A sample drawn in proportion to record size gives quantile
boundaries that cut the key range into many pieces of similar weight; each piece is summed by one
task.  A piece that would overfill its shard is subdivided at the record where the shard is full.
The key is the text's checksum, then the document id, so equal texts lie side by side but a text
that fills a large part of the table is still spread over several pieces and shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 64
SLOTS = 1 << 30


def record_size(text: Column | str) -> Column:
    """UTF-8 bytes of the text plus one; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sampled_splitters(records: DataFrame, ranges: int) -> list[tuple]:
    """Up to ranges - 1 keys (check, id) that cut the records into ranges of similar total size.

    The chance to be drawn grows with the record's size, so about ranges * SAMPLES_PER_RANGE
    records are drawn whatever the table's size.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    draws = ranges * SAMPLES_PER_RANGE
    chance = F.least(F.lit(1.0), F.col("size") * draws / F.lit(float(max(total, 1))))
    drawn = records.where(F.pmod(F.xxhash64("check", "id"), F.lit(SLOTS)) < chance * SLOTS).select("check", "id")
    keys = sorted(((r["check"], r["id"]) for r in drawn.collect()), key=lambda k: (k[0], k[1] is not None, k[1]))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}, key=lambda k: (k[0], k[1] is not None, k[1])) if keys else []


def _range_of(splitters: list[tuple]) -> Column:
    """The number of splitters at or below a record's key; null ids come first."""
    if not splitters:
        return F.lit(0)
    low = -(1 << 63)
    bounds = F.array(*[F.struct(F.lit(c).cast("long").alias("check"), F.lit(low if i is None else i).cast("long").alias("id")) for c, i in splitters])
    key = F.struct(F.col("check").alias("check"), F.coalesce(F.col("id"), F.lit(low)).alias("id"))
    return F.size(F.filter(bounds, lambda b: b <= key))


def shard_by_size(docs: DataFrame, shards: int, ranges: int = 256) -> DataFrame:
    """Assign every row of docs (doc_id, text) to a shard; returns doc_id, size, text_crc32, shard and slot.

    Slots number a shard's rows from 0 without gaps, in key order.  Shards differ in size by at
    most about one record.  Null texts count as empty; repeated rows are placed one by one; a null
    id sorts first.  An empty table gives no rows.
    Rows with equal texts lie side by side; such a group is split only where it crosses a shard's border.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(F.col("doc_id").alias("id"), record_size("text").alias("size"), F.crc32(text.cast("binary")).alias("check"))
    pieces = records.withColumn("piece", _range_of(sampled_splitters(records, ranges)))

    # Bytes before each piece: one row per piece, at most `ranges` of them.
    sums = pieces.groupBy("piece").agg(F.sum("size").alias("bytes"))
    in_order = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = sums.select(
        "piece",
        (F.sum("bytes").over(in_order) - F.col("bytes")).alias("before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    running = Window.partitionBy("piece").orderBy("check", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The middle of a record decides on which side of a shard's border it lies.
    middle = 2 * (F.col("before") + F.sum("size").over(running)) - F.col("size")
    placed = pieces.join(F.broadcast(before), "piece").withColumn("middle", middle).withColumn(
        "shard", F.least(F.lit(shards - 1), F.expr(f"middle * {shards} div (2 * total)").cast("int"))
    )
    parts = placed.groupBy("piece", "shard").agg(F.count("*").alias("rows"))
    earlier = parts.select(
        "piece", "shard",
        (F.sum("rows").over(Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")).alias("first_slot"),
    )
    within = F.row_number().over(Window.partitionBy("piece", "shard").orderBy("check", "id", "size"))
    return placed.join(F.broadcast(earlier), ["piece", "shard"]).select(
        F.col("id").alias("doc_id"), "size", F.col("check").alias("text_crc32"), "shard", (F.col("first_slot") + within - 1).cast("long").alias("slot")
    )
