"""Connected components of a large graph, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node, component.

    links has the long columns a and b.  Alternating star steps hang every node's larger neighbours,
    then its smaller ones, on the smallest node around, until each node has one link, to the
    smallest node of its component.  Nodes that are their component's smallest are listed too.
    Joins merge sorted rows: a hash table of all nodes would have to pass through the driver.
    A round shuffles rows three times.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        # Only a node's smaller neighbours decide what its larger ones are hung on.
        low = edges.groupBy("u").agg(F.min("v").alias("low")).withColumnRenamed("u", "v")
        large = edges.join(low.hint("merge"), "v", "left").select("u", F.coalesce("low", "v").alias("v"))
        # The smallest neighbour stands for itself, every other one is hung on it.
        large = large.repartition("u").distinct().withColumn("low", F.min("v").over(Window.partitionBy("u").orderBy("v")))
        edges = cut_lineage(large.select(F.when(F.col("v") != F.col("low"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("low").alias("v")))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
