"""Bounded, repeatable samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 30


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All of df if it has at most `rows` rows, else about `rows` of them, chosen by a hash of key.

    The choice depends on the key alone, so a task that runs again picks the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(SLOTS)) < int(SLOTS * rows / total))


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo the number of folds; -1 without a key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))
