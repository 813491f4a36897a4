"""Python functions over columns in small batches, so that few results are in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import functions as F

BATCH_ROWS = 256


def small_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows, at most BATCH_ROWS at a time."""
    for batch in batches:
        for i in range(0, len(batch), BATCH_ROWS):
            yield batch.iloc[i:i + BATCH_ROWS]


def column_function(per_value: Callable, return_type: str) -> Callable:
    """A column function that applies per_value to each value; struct results are tuples in the type's order."""
    if return_type.startswith(("array", "binary")):

        def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in small_batches(batches):
                yield pd.Series([per_value(x) for x in batch], dtype=object)

        return F.pandas_udf(values, return_type)

    names = [field.split()[0] for field in return_type.split(", ")]

    def structs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.DataFrame([per_value(x) for x in batch], columns=names)

    return F.pandas_udf(structs, return_type)
