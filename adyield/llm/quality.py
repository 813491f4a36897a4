"""Document quality: a generalised additive model with pairwise interactions.

A document becomes a few numbers about its form (word lengths, repetition, symbols, lines).
Shallow trees, boosted one feature after the other, add up to one lookup table per feature and
one per chosen pair of features.  A score is the sum of the looked-up values, so every part of it
can be read off a table.  Language, source and ids are never looked at.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import column_function
from adyield.llm.sampling import bounded_sample

TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7

FEATURES = [
    "words", "word_length", "distinct_words", "distinct_word_pairs", "upper_case", "digits", "punctuation",
    "exclamations", "symbols", "lines", "distinct_lines", "words_per_line", "longest_word",
]

# Byte classes counted in every text; the rest (white space, bytes of non-ASCII letters) is class 0.
LOWER, UPPER, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = range(1, 7)
BYTE_CLASS = np.zeros(256, dtype=np.uint8)
BYTE_CLASS[33:127] = SYMBOL
BYTE_CLASS[ord("a"):ord("z") + 1] = LOWER
BYTE_CLASS[ord("A"):ord("Z") + 1] = UPPER
BYTE_CLASS[ord("0"):ord("9") + 1] = DIGIT
BYTE_CLASS[list(b".,;:'\"-()")] = PUNCTUATION
BYTE_CLASS[list(b"!?")] = EXCLAMATION


def text_features(text: str | None) -> list[float]:
    """The numbers in FEATURES for one whole text; a null text counts as empty."""
    text = text or ""
    words = text.split()
    n = len(words) or 1
    lines = [line for line in text.split("\n") if line]
    n_lines = len(lines) or 1
    counts = np.bincount(BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)], minlength=7)
    letters = counts[LOWER] + counts[UPPER] or 1
    return [
        math.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        counts[UPPER] / letters,
        counts[DIGIT] / n,
        counts[PUNCTUATION] / n,
        counts[EXCLAMATION] / n,
        counts[SYMBOL] / n,
        math.log1p(len(lines)),
        len(set(lines)) / n_lines,
        math.log1p(len(words) / n_lines),
        math.log1p(max(map(len, words), default=0)),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and value tables; pair tables are indexed by the bins of both features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a high-quality document for each row of features."""
        total = np.full(len(x), self.intercept)
        if self.tables:
            at = self.bins(x)
            for f, table in enumerate(self.tables):
                total += table[at[:, f]]
            for (f, g), table in self.pairs.items():
                total += table[at[:, f], at[:, g]]
        return _sigmoid(total)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """The value per bin of a tree of the given depth, from summed gradients and curvatures per bin."""
    flat = np.full(len(g), g.sum() / (h.sum() + ridge))
    if depth == 0 or len(g) < 2:
        return flat
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
        return flat
    return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1, ridge), _shallow_tree(g[cut:], h[cut:], depth - 1, ridge)])


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best split of a two-feature table into four quadrants: its gain and its value per cell."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    gain, parts = 0.0, []
    for sums in (cg, ch):
        a = sums[:-1, :-1]
        top, left, total = sums[:-1, -1:], sums[-1:, :-1], sums[-1, -1]
        parts.append([a, top - a, left - a, total - top - left + a])
    gains = sum(pg**2 / (ph + ridge) for pg, ph in zip(*parts))
    if not gains.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    gain = float(gains[i, j] - cg[-1, -1] ** 2 / (ch[-1, -1] + ridge))
    values = np.empty_like(g)
    for k, (rows, cols) in enumerate(
        [(slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None))]
    ):
        values[rows, cols] = parts[0][k][i, j] / (parts[1][k][i, j] + ridge)
    return gain, values


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 8, ridge: float = 2.0
) -> AdditiveModel:
    """Boost the features in turn, then the pairs with the largest gain left.

    With rows of one class only, or none, every document scores the share of that class (0.5 without rows).
    """
    base = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    model = AdditiveModel(math.log(base / (1 - base)), [], [], {})
    if len(np.unique(y)) < 2:
        return model
    model.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = model.bins(x)
    total = np.full(len(y), model.intercept)

    def gradients():
        p = _sigmoid(total)
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            g, h = gradients()
            step = rate * _shallow_tree(np.bincount(at[:, f], g, len(table)), np.bincount(at[:, f], h, len(table)), 2, ridge)
            table += step
            total += step[at[:, f]]

    def pair_sums(f, g_, values):
        shape = len(model.tables[f]), len(model.tables[g_])
        return np.bincount(at[:, f] * shape[1] + at[:, g_], values, shape[0] * shape[1]).reshape(shape)

    g, h = gradients()
    gains = {(a, b): _quadrants(pair_sums(a, b, g), pair_sums(a, b, h), ridge)[0] for a in range(x.shape[1]) for b in range(a)}
    chosen = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in chosen}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            g, h = gradients()
            step = rate * _quadrants(pair_sums(a, b, g), pair_sums(a, b, h), ridge)[1]
            table += step
            total += step[at[:, a], at[:, b]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on about max_rows labelled documents at most (docs: doc_id, text; labels: doc_id, quality).

    Labels without an id or a quality are left out; of repeated labels the lowest counts.
    """
    rated = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    picked = F.broadcast(bounded_sample(rated, "doc_id", max_rows))
    features = column_function(text_features, "array<double>")
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "_quality", features("text").alias("x")).toPandas()
    if rows.empty:
        return fit_additive_model(np.zeros((0, len(FEATURES))), np.zeros(0))
    x = np.stack(rows["x"].to_numpy())
    order = np.lexsort([*x.T, rows["doc_id"]])
    return fit_additive_model(x[order], (rows["_quality"].to_numpy()[order] > 0).astype(float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Quality of a text, from 0 to 1; null and empty texts get the score of an empty document."""

    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.predict(np.array([text_features(t) for t in texts])))

    return F.pandas_udf(score, "double")(text)
