"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are processed by descending length.  A query's best possible score with a vector is the
product of their lengths; once that cannot reach the k-th best score found, no later vector can.
For the others an SVD rotation gathers most of the length in the first dimensions: the partial
sum over these plus the product of the remaining lengths (Cauchy-Schwarz) bounds the score.  Only
pairs whose bound reaches the k-th best score are scored exactly, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.llm.sampling import bounded_sample
from adyield.session import cut_lineage

QUERY_BLOCK = 2_048
SAMPLE_ROWS = 4_096
CHUNK_ROWS = 1_024
EXACT_DOUBLE = float(1 << 53)
NO_SCORE = -np.inf
RESULT_TYPE = "query_id long, vec_id long, score long"


def whole_number_vector(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of every component as an array of longs; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing trailing components count as 0."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


class BlockSearch:
    """The k best vectors for a block of queries, over any number of added chunks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.real = vectors.astype(float)
        self.rotated = self.real @ rotation
        self.head = max(1, len(rotation) // 4)
        self.norms = np.linalg.norm(self.real, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head:], axis=1)
        self.floor = np.full(len(ids), NO_SCORE)
        self.best = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in vectors, which may come in any order; long ones first prune most."""
        real = vectors.astype(float)
        norms = np.linalg.norm(real, axis=1)
        # Rounding errors of the bounds stay far below this share of the largest possible score.
        slack = 1e-9 * self.norms * norms.max(initial=0) + 1e-6
        active = np.flatnonzero(self.norms * norms.max(initial=0) + slack >= self.floor)
        if not len(active) or not len(ids):
            return
        rotated = real @ self.rotation
        rest = np.linalg.norm(rotated[:, self.head:], axis=1)
        bound = self.rotated[active, : self.head] @ rotated[:, : self.head].T + self.rest[active, None] * rest + slack[active, None]
        q, v = np.nonzero((bound >= self.floor[active, None]) & (self.ids[active, None] != ids))
        q = active[q]
        self._keep(q, ids[v], self._scores(q, vectors, real, v, norms))

    def _scores(self, q, vectors, real, v, norms) -> np.ndarray:
        if self.norms.max(initial=0) * norms.max(initial=0) < EXACT_DOUBLE:
            step = 1 << 18
            parts = [np.einsum("ij,ij->i", self.real[q[i:i + step]], real[v[i:i + step]]) for i in range(0, len(q), step)]
            return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, dtype=np.int64)
        low, high = -(1 << 63), (1 << 63) - 1
        return np.array([min(max(sum(a * b for a, b in zip(self.vectors[i].tolist(), vectors[j].tolist())), low), high) for i, j in zip(q, v)], dtype=np.int64)

    def _keep(self, q, ids, scores) -> None:
        q, ids, scores = (np.concatenate(pair) for pair in zip(self.best, (q, ids, scores)))
        order = np.lexsort([ids, ~scores, q])
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == self.k - 1
        self.floor[q[last]] = np.maximum(self.floor[q[last]], scores[last])
        self.best = tuple(a[rank < self.k] for a in (q, ids, scores))

    def results(self) -> pd.DataFrame:
        q, ids, scores = self.best
        return pd.DataFrame({"query_id": self.ids[q], "vec_id": ids, "score": scores})


def exact_top_k(vectors: DataFrame, queries: Column, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The k highest inner products of every query with all other vectors: query_id, rank, vec_id, score.

    vectors holds an id and an array of whole numbers per row; `queries` marks the rows that are
    queries too.  Ties go to the smaller id.  Rows without an id or vector take no part; of rows that
    repeat an id, the smallest vector counts.  Shorter vectors are filled up with zeros.  Products
    beyond the range of a long count as its limit.

    Queries are taken in blocks of about QUERY_BLOCK, and each block meets all vectors.
    """
    known = (
        vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"), queries.alias("is_query"))
        .where("id is not null and v is not null")
        .groupBy("id").agg(F.min(F.struct("v", "is_query")).alias("row"))
        .select("id", "row.*", F.sqrt(F.aggregate("row.v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm"))
    )
    known = cut_lineage(known.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id"))
    sizes = known.agg(F.max(F.size("v")).alias("width"), F.count_if("is_query").alias("queries")).first()
    width = max(sizes["width"] or 0, 1)
    seeds = bounded_sample(known, "id", SAMPLE_ROWS).select("id", "v").orderBy("id").toPandas()
    seed_ids, seed_vectors = seeds["id"].to_numpy(dtype=np.int64), _matrix(seeds["v"], width)
    # Any rotation keeps inner products; the one that fits a sample gathers length best.
    rotation = np.linalg.svd(seed_vectors.astype(float), full_matrices=True)[2].T if len(seeds) >= width else np.eye(width)

    blocks = (sizes["queries"] or 0) // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        rows = known.where(F.col("is_query") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "v").toPandas()
        ids, matrix = rows["id"].to_numpy(dtype=np.int64), _matrix(rows["v"], width)
        # The k-th best score within the sample is a first lower limit for the whole table.
        first = BlockSearch(ids, matrix, rotation, k)
        for i in range(0, len(seed_ids), CHUNK_ROWS):
            first.add(seed_ids[i:i + CHUNK_ROWS], seed_vectors[i:i + CHUNK_ROWS])
        part = known.select("id", "v").mapInPandas(_search(ids, matrix, rotation, k, first.floor, width), RESULT_TYPE)
        found = part if found is None else found.unionByName(part)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(ids, matrix, rotation, k, floor, width):
    def run(batches):
        search = BlockSearch(ids, matrix, rotation, k)
        search.floor = floor.copy()
        for batch in batches:
            for i in range(0, len(batch), CHUNK_ROWS):
                rows = batch.iloc[i:i + CHUNK_ROWS]
                search.add(rows["id"].to_numpy(dtype=np.int64), _matrix(rows["v"], width))
        yield search.results()

    return run
