"""Short codes for vectors of whole numbers: every part of a vector becomes the number of its nearest codebook entry.

The codebooks start as parts of given vectors.  A round assigns every part to its nearest entry and
moves each entry to the mean of its parts.  Nearest entries are found as in LAESA: the distances from
each part to a few fixed pivots are computed once and stored; a round computes those from the pivots
to its entries.  By the triangle inequality, the difference of the two is a lower bound of the
distance from part to entry.  Entries are tried in the order of their bounds, in exact whole numbers,
until no bound allows a nearer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.session import cut_lineage

PIVOTS = 4
BATCH_ROWS = 2_048
# Below this, sums of squared differences fit a long; larger numbers are computed as Python integers.
SMALL = 1 << 26
LARGEST = (1 << 63) - 1


def split(vectors, parts: int, width: int) -> np.ndarray:
    """Vectors as an array (vector, part, position); missing trailing components count as 0."""
    out = np.zeros((len(vectors), parts * width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out.reshape(len(vectors), parts, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    if max((np.abs(x.astype(float)).max(initial=0) for x in (a, b))) >= SMALL:
        a, b = a.astype(object), b.astype(object)
    difference = a - b
    return (difference * difference).sum(axis=-1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of every point (rows) to all others (columns), as doubles."""
    return np.sqrt(squared(points[:, None], others[None]).astype(float))


def spread_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to count entries that lie far apart: each next one has the largest distance sum to those before."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        sums = distances(entries, entries[chosen]).sum(axis=1)
        sums[chosen] = -1
        chosen.append(int(sums.argmax()))
    return entries[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, the first of equal ones, and its squared distance."""
    from_pivots = distances(pivots, entries)
    low = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        # The share taken off is far above the rounding errors of the two distances.
        low = np.maximum(low, np.abs(to_pivots[:, p, None] - from_pivots[p]) - 1e-9 * (to_pivots[:, p, None] + from_pivots[p]))
    order = np.argsort(low, axis=1)
    low = np.take_along_axis(low, order, axis=1) ** 2
    best = order[:, 0].copy()
    least = squared(points, entries[best])
    active = np.arange(len(points))
    for tried in range(1, len(entries)):
        active = active[low[active, tried] <= least[active].astype(float) * (1 + 1e-9)]
        if not len(active):
            break
        entry = order[active, tried]
        found = squared(points[active], entries[entry])
        nearer = (found < least[active]) | ((found == least[active]) & (entry < best[active]))
        if found.dtype == object:
            least = least.astype(object)
        best[active[nearer]], least[active[nearer]] = entry[nearer], found[nearer]
    return best, least


@dataclass
class Codebooks:
    entries: np.ndarray  # part, entry, position
    pivots: np.ndarray  # part, pivot, position

    @property
    def shape(self) -> tuple[int, int]:
        """Parts and their width."""
        return self.entries.shape[0], self.entries.shape[2]

    def assign(self, vectors, to_pivots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors' parts, and the nearest entry of each with its squared distance (both: vector, part)."""
        parts = split(vectors, *self.shape)
        known = np.stack(list(to_pivots)).reshape(len(parts), len(self.pivots), -1)
        found = [nearest(parts[:, p], known[:, p], self.entries[p], self.pivots[p]) for p in range(len(self.entries))]
        return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _with_pivot_distances(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = split(batch, *books.shape)
            found = [distances(parts[:, p], books.pivots[p]) for p in range(len(books.pivots))]
            yield pd.Series(list(np.concatenate(found, axis=1)))

    return cut_lineage(vectors.withColumn("to_pivots", F.pandas_udf(measure, "array<double>")("vector")))


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after a round.  Tasks send one sum per entry, and the driver gets one row per entry."""
    parts, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.entries.shape, dtype=object), np.zeros(books.entries.shape[:2], dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), BATCH_ROWS):
                rows = batch.iloc[i:i + BATCH_ROWS]
                points, entry, _ = books.assign(rows["vector"], rows["to_pivots"])
                if np.abs(points.astype(float)).max(initial=0) >= SMALL:
                    points = points.astype(object)
                for p in range(parts):
                    moved = np.zeros(books.entries.shape[1:], dtype=points.dtype)
                    np.add.at(moved, entry[:, p], points[:, p])
                    total[p] += moved
                    count[p] += np.bincount(entry[:, p], minlength=len(count[p]))
        yield pd.DataFrame(
            [(p, e, int(count[p, e]), [str(x) for x in total[p, e]]) for p, e in zip(*np.nonzero(count))], columns=["part", "entry", "n", "total"]
        )

    per_task = vectors.select("vector", "to_pivots").mapInPandas(sums, "part int, entry int, n long, total array<string>")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
    entries = books.entries.copy()
    for row in per_task.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        entries[row["part"], row["entry"]] = [int(row[f"t{i}"]) // row["n"] for i in range(width)]
    return Codebooks(entries, books.pivots)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors (vec_id, vector: array of longs, further columns), and the codebooks.

    The result has the columns of vectors, and code (an entry number per part) and error: the squared
    distance between the vector and its entries.  Rows with a null vector are left out.  The codebooks
    start as the parts of the `entries` smallest vec_ids, nulls last and equal ids by vector; later
    entries are means rounded down, and unused ones stay.  Vectors are padded with zeros to the
    longest one's length and to a multiple of `parts`.  Columns named code, error or to_pivots are
    replaced.  Without vectors there are no codes and no entries.
    """
    vectors = vectors.drop("code", "error", "to_pivots").where("vector is not null")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = [r["vector"] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    start = split(first, parts, width).transpose(1, 0, 2)
    if not first:
        none = vectors.withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")})
        return none, Codebooks(start, start)
    books = Codebooks(start, np.stack([spread_pivots(part) for part in start]))
    vectors = _with_pivot_distances(vectors, books)
    for _ in range(rounds):
        books = _moved(vectors, books)

    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch[0]), BATCH_ROWS):
                _, entry, error = books.assign(*(column.iloc[i:i + BATCH_ROWS] for column in batch))
                errors = [min(int(e), LARGEST) for e in error.astype(object).sum(axis=1)]
                yield pd.DataFrame({"code": list(entry.astype(np.int32)), "error": np.array(errors, dtype=np.int64)})

    coded = vectors.withColumn("_c", F.pandas_udf(encode, "code array<int>, error long")("vector", "to_pivots"))
    return coded.select(*(c for c in vectors.columns if c != "to_pivots"), "_c.code", "_c.error"), books
