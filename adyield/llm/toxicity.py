"""Toxicity: cumulative-link ordinal regression over sparse text features.

A document's severity is one of the grades 0 (clean) to GRADES - 1.  One weight per term is shared
by all grades; ordered thresholds on the weighted sum separate them:
P(grade <= k) = sigmoid(threshold_k - weights . terms).  Terms are whole words and their first
letters, so that unseen endings of a known insult still count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import column_function
from adyield.llm.sampling import bounded_sample

GRADES = 4
TRAINING_ROWS = 20_000
MAX_TERMS = 8_192
MIN_DOCUMENTS = 4
PREFIXES = (4, 5, 6)
TOXIC_PROBABILITY = 0.5

WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> Counter:
    """How often each word and each word beginning (marked with *) occurs in a whole text."""
    words = Counter(WORD.findall((text or "").lower()))
    terms = Counter(words)
    for word, n in words.items():
        for size in PREFIXES:
            if len(word) > size:
                terms[word[:size] + "*"] += n
    return terms


@dataclass
class SeverityModel:
    terms: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts) -> np.ndarray:
        """A row per text with the probability of each grade."""
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = {}
            for word, n in Counter(WORD.findall((text or "").lower())).items():
                for term in (word, *(word[:size] + "*" for size in PREFIXES if len(word) > size)):
                    at = self.terms.get(term)
                    if at is not None:
                        found[at] = found.get(at, 0) + n
            if found:
                sums[i] = self.weights[list(found)] @ use_weight(np.fromiter(found.values(), float))
        return _grade_probabilities(sums, self.thresholds)


def use_weight(count: np.ndarray) -> np.ndarray:
    """One use of a term counts fully, each further one less."""
    return 1 + np.log(count)


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _grade_probabilities(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    below = _sigmoid(thresholds[None, :] - sums[:, None])
    return np.diff(np.hstack([np.zeros((len(sums), 1)), below, np.ones((len(sums), 1))]), axis=1)


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_terms: int, steps: int = 600, ridge: float = 1e-4, rate: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by Adam on the likelihood; (rows, columns, values) is the sparse term matrix."""
    n, cuts = len(grades), GRADES - 1
    share = np.clip([(grades <= k).mean() for k in range(cuts)], 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    # Thresholds are a first value plus positive gaps, so they stay in order.
    params = np.concatenate([np.zeros(n_terms), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        weights, gaps = params[:n_terms], np.exp(params[n_terms + 1:])
        thresholds = params[n_terms] + np.concatenate([[0], np.cumsum(gaps)])
        sums = np.bincount(rows, values * weights[columns], n)
        below = _sigmoid(thresholds[None, :] - sums[:, None])
        edges = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        slopes = edges * (1 - edges)
        at = np.arange(n)
        p = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-12)
        up, down = slopes[at, grades + 1] / p, slopes[at, grades] / p
        by_sum = (up - down) / n
        by_threshold = np.array([(down[grades == k + 1].sum() - up[grades == k].sum()) / n for k in range(cuts)])
        gradient = np.concatenate([
            np.bincount(columns, values * by_sum[rows], n_terms) + ridge * weights,
            [by_threshold.sum()],
            [by_threshold[k:].sum() * gaps[k - 1] for k in range(1, cuts)],
        ])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params = params - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return params[:n_terms], params[n_terms] + np.concatenate([[0], np.cumsum(np.exp(params[n_terms + 1:]))])


def train_severity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
                         max_terms: int = MAX_TERMS, min_documents: int = MIN_DOCUMENTS) -> SeverityModel:
    """Fit the model on about max_rows labelled documents at most (docs: doc_id, text; labels: doc_id, toxic).

    Labels only say whether a document is toxic.  Toxic documents are graded from 1 upwards by how often
    they use terms that set toxic documents apart, in groups of equal size.  Labels without an id or
    a value are left out; of repeated labels the highest counts.  Without toxic or without clean
    labels the model knows no terms, and documents are clean unless every label is toxic.  The model
    has weights for the max_terms terms that set toxic documents apart most, of those in at least
    min_documents of the labelled documents; every text is scored whole.
    """
    rated = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    picked = F.broadcast(bounded_sample(rated, "doc_id", max_rows))
    known = docs.select("doc_id", "text").join(picked, "doc_id")

    terms = column_function(lambda text: list(text_terms(text)), "array<string>")
    toxic = (F.col("_toxic") > 0).cast("long")
    sizes = known.agg(F.count("*").alias("n"), F.sum(toxic).alias("toxic")).first()
    n, n_toxic = sizes["n"], sizes["toxic"] or 0
    if n_toxic in (0, n):
        return SeverityModel({}, np.zeros(0), np.full(GRADES - 1, -30.0 if n_toxic else 30.0))
    share = n_toxic / n
    counted = (
        known.select(F.explode(terms("text")).alias("term"), toxic.alias("toxic"))
        .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .where(F.col("n") >= min_documents)
        .withColumn("lift", (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share + 1))
    )
    # Terms that clean documents use as often tell nothing, and would fill the driver's memory.
    chosen = counted.where("lift > 0").orderBy(F.desc("lift"), "term").limit(max_terms).collect()
    index = {r["term"]: i for i, r in enumerate(chosen)}
    marked = np.array([r["toxic"] > 0.5 * r["n"] for r in chosen], dtype=bool)

    def encode(text: str | None) -> list[int]:
        return [v for pair in sorted((index[t], c) for t, c in text_terms(text).items() if t in index) for v in pair]

    rows = known.select("doc_id", "_toxic", column_function(encode, "array<int>")("text").alias("terms")).toPandas().sort_values("doc_id")
    sparse = np.concatenate(rows["terms"].to_list()).astype(np.int64).reshape(-1, 2)
    row = np.repeat(np.arange(len(rows)), [len(t) // 2 for t in rows["terms"]])
    uses = np.bincount(row, sparse[:, 1] * marked[sparse[:, 0]], len(rows))
    is_toxic = rows["_toxic"].to_numpy() > 0
    steps = np.quantile(uses[is_toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(is_toxic, 1 + np.searchsorted(steps, uses, side="left"), 0)
    weights, thresholds = fit_ordinal(row, sparse[:, 0], use_weight(sparse[:, 1]), grades, len(index))
    return SeverityModel(index, weights, thresholds)


def severity(text: Column | str, model: SeverityModel) -> Column:
    """A struct per text: expected severity (0 to GRADES - 1), probability of any toxicity, and toxic (0 or 1).

    Null and empty texts hold no terms and count as clean.
    """

    def score(texts: pd.Series) -> pd.DataFrame:
        p = model.grade_probabilities(list(texts)).reshape(len(texts), GRADES)
        chance = 1 - p[:, 0]
        return pd.DataFrame({
            "severity": p @ np.arange(GRADES, dtype=float), "probability": chance, "toxic": (chance >= TOXIC_PROBABILITY).astype("int32"),
        })

    return F.pandas_udf(score, "severity double, probability double, toxic int")(text)
