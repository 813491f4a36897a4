"""Computing a column for the rows that a later join needs, and keeping the others out of its shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import BATCH_ROWS

PART_BITS = 1 << 15  # of one row of Spark's bitmap functions
LEAST_PARTS, MOST_PARTS = 1 << 5, 1 << 12  # 128 KB to 16 MB


def _slot(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts * PART_BITS)) + 1


def values_of(keys: DataFrame, key: str, per_value: Callable, return_type: str) -> Callable:
    """A column function of (key, value) that applies per_value to the values of rows whose `key` is in keys.

    Nearly all other rows get null.  Which rows count is told by a bitmap of 32 bits per key, within
    fixed bounds.  With more keys than the largest bitmap is made for, more other rows get a result
    too; those wanted always do.  Test and function share one Python worker, which halves the number
    of workers that a task needs.
    """
    parts = LEAST_PARTS
    wanted = keys.count() * 32
    while parts * PART_BITS < wanted and parts < MOST_PARTS:
        parts *= 2
    slots = keys.select(_slot(F.col(key), parts).alias("slot"))
    rows = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bitmap = np.zeros((parts, PART_BITS // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    flat = bitmap.ravel()

    def values(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for slots, column in batches:
            at = slots.to_numpy() - 1
            known = (flat[at >> 3] >> (at & 7)) & 1 == 1
            for i in range(0, len(column), BATCH_ROWS):
                pairs = zip(known[i:i + BATCH_ROWS], column.iloc[i:i + BATCH_ROWS])
                yield pd.Series([per_value(x) if likely else None for likely, x in pairs], dtype=object)

    # A filter on the result of a deterministic function would be pushed below it and compute it twice.
    of_slot = F.pandas_udf(values, return_type).asNondeterministic()
    return lambda key, value: of_slot(_slot(F.col(key), parts), F.col(value))
