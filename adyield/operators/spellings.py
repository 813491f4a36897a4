"""One spelling for channels, campaign types, industries and countries that are stored in several."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.schema import DIMENSIONS, SPEND_SUM
from adyield.session import cut_lineage


def same_spelling(value: Column) -> Column:
    """What all spellings of a value share: lower case, no outer white space, single inner blanks."""
    blanks = F.regexp_replace(value, r"(?U)\s+", " ")
    return F.lower(F.trim(blanks))


def canonical_spellings(fact: DataFrame) -> DataFrame:
    """Every stored value of each dimension with the spelling that most rows hold (ties: the first by code point)."""
    segments = fact.groupBy(*DIMENSIONS).agg(F.count("*").alias("n"), F.sum("ad_spend").alias("spend"))
    named = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)))
    values = (
        segments.select(named.alias("_v"), "n", "spend").groupBy("_v.dimension", "_v.value")
        .agg(F.sum("n").alias("row_count"), F.sum("spend").cast(SPEND_SUM).alias("total_spend"))
        .withColumn("_same", same_spelling(F.col("value")))
    )
    # Few spellings share a value, so the group's best one is joined back instead of ranked in a window.
    best = values.groupBy("dimension", F.col("_same").alias("_key")).agg(
        F.min(F.struct((-F.col("row_count")).alias("n"), "value")).getField("value").alias("canonical_value")
    ).withColumnRenamed("dimension", "_dimension")
    match = (F.col("dimension") == F.col("_dimension")) & F.col("_same").eqNullSafe(F.col("_key"))
    return values.join(best, match).select("dimension", "value", "canonical_value", "row_count", "total_spend")


def with_canonical_values(fact: DataFrame, spellings: DataFrame) -> DataFrame:
    """The fact rows with their dimensions in canonical spelling and all else unchanged.

    Only segments with another spelling are joined.  Their table is stored first, so Spark knows its
    size and sends it to every task only if it is small.
    """
    changes = spellings.filter("value != canonical_value")
    renamed = fact.select(*DIMENSIONS).distinct()
    for d in DIMENSIONS:
        of_dimension = changes.filter(F.col("dimension") == d).select(F.col("value").alias(d), F.col("canonical_value").alias(f"_new_{d}"))
        renamed = renamed.join(of_dimension, d, "left")
    changed = reduce(Column.__or__, (F.col(f"_new_{d}").isNotNull() for d in DIMENSIONS))
    renamed = cut_lineage(renamed.filter(changed).withColumnsRenamed({d: f"_old_{d}" for d in DIMENSIONS}))
    match = reduce(Column.__and__, (F.col(d).eqNullSafe(F.col(f"_old_{d}")) for d in DIMENSIONS))
    values = [F.coalesce(f"_new_{c}", c).alias(c) if c in DIMENSIONS else F.col(c) for c in fact.columns]
    return fact.join(renamed, match, "left").select(*values)
