"""A language model over runs of words with recursive Katz backoff.

Runs of up to `order` neighbouring tokens are counted in the training texts.  Good-Turing discounts
take some weight from runs seen 1 to CUTOFF times; that weight, plus one count per context, goes to
tokens never seen after the context h, in proportion to their probability after the context h' that
lacks the first token of h:

    p(w | h) = discounted count(h w) / (count(h) + 1)                 if h w was seen,
    p(w | h) = weight(h) / (count(h) + 1) * p(w | h')                 if only h was seen,
    p(w | h) = p(w | h')                                              otherwise,

where weight(h) makes the probabilities after every context add up to exactly 1.  The last context is
empty: p(w) is built the same way from single tokens and leaves its rest to one unknown token.  The
model lies in tables that are spread over the cluster and joined with the tokens to score: tokens, and
for each longer run one of runs and one of contexts.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from statistics import linear_regression

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import column_function
from adyield.session import cut_lineage

CUTOFF = 5
# Types seen r times become rarer as r to this power: where one count alone gives no slope, and at
# least, as a flatter line would discount nothing.
ZIPF_SLOPE, FLATTEST_SLOPE = -2.0, -1.001


def _token(word: bytes) -> int:
    h = xxhash.xxh3_64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


# A blank can be no word, so these two hashes stand for the borders of a text.
START, END = _token(b"\t"), _token(b" ")


def run_columns(order: int) -> list[str]:
    """Columns of a run: its context from the farthest token to the nearest (h), and the token w."""
    return [*(f"h{i}" for i in range(order - 1, 1, -1)), *["h"][: order - 1], "w"]


def text_runs(text: str | None, order: int) -> tuple[list[int], ...]:
    """The distinct runs of a whole text, a list per column, and their counts; null counts as empty.

    A-Z are lower-cased, words end at ASCII white space, and one end token follows the last word.
    """
    tokens = [START] * (order - 1) + [_token(w) for w in (text or "").encode("utf-8", "replace").lower().split()] + [END]
    runs = Counter(zip(*(tokens[i:] for i in range(order))))
    return *(list(column) for column in zip(*runs)), list(runs.values())


def runs_of(docs: DataFrame, order: int) -> DataFrame:
    """A row per document and distinct run, with its count n; docs keeps its other columns."""
    columns = run_columns(order)
    fields = ", ".join([*(f"{c} array<long>" for c in columns), "n array<int>"])
    runs = column_function(partial(text_runs, order=order), fields)("text")
    keep = [c for c in docs.columns if c != "text"]
    zipped = F.arrays_zip(*(F.col(f"_runs.{c}") for c in [*columns, "n"]))
    rows = docs.select(*keep, runs.alias("_runs")).select(*keep, F.explode(zipped).alias("_run"))
    return rows.select(*keep, *(F.col(f"_run.{c}").alias(c) for c in columns), F.col("_run.n").cast("long").alias("n"))


def good_turing(counts: dict[int, int]) -> list[float]:
    """The share of their counts that types seen 1 to CUTOFF times keep.

    counts tells how many types were seen r times.  Copied texts make some r far more common than
    their neighbours, so the shares follow a line through the logarithms (Simple Good-Turing): every
    r is discounted, and what is kept of it rises with r.
    """
    seen = sorted(counts)
    points = []
    for i, r in enumerate(seen):
        # Types are spread over the gap between the neighbouring counts.
        before = seen[i - 1] if i else 0
        after = seen[i + 1] if i + 1 < len(seen) else 2 * r - before
        points.append((math.log(r), math.log(2 * counts[r] / (after - before))))
    slope = linear_regression(*zip(*points)).slope if len(points) > 1 else ZIPF_SLOPE
    power = min(slope, FLATTEST_SLOPE) + 1
    rest = (CUTOFF + 1) ** power
    return [((1 + 1 / r) ** power - rest) / (1 - rest) for r in range(1, CUTOFF + 1)]


def _discounted(count: str, shares: list[float]) -> Column:
    share = F.lit(1.0)
    for r, s in enumerate(shares, 1):
        share = F.when(F.col(count) == r, s).otherwise(share)
    return F.col(count) * share


def _seen_times(table: DataFrame) -> dict[int, int]:
    """How many rows have each count; N tokens have at most sqrt(2 N) different counts."""
    return {r["c"]: r["n"] for r in table.groupBy("c").agg(F.count("*").alias("n")).collect()}


@dataclass
class Level:
    """Runs of one length."""

    runs: DataFrame  # the run's columns, gain: log10 of the discounted count, total: count of the context plus 1
    contexts: DataFrame  # the context's columns, weight: log10 of the weight for unseen tokens, total


@dataclass
class KatzModel:
    levels: list[Level]  # runs of 2, 3, ... tokens
    tokens: DataFrame  # w, c, p: log10 p(w)
    unknown: float  # log10 p of the unknown token
    n_tokens: int
    n_types: int

    @property
    def pairs(self) -> DataFrame:
        return self.levels[0].runs

    @property
    def contexts(self) -> DataFrame:
        return self.levels[0].contexts


def _probability(level: Level) -> DataFrame:
    """The level's runs with p: log10 p(w | h)."""
    return level.runs.select(*(c for c in level.runs.columns if c not in ("gain", "total")), (F.col("gain") - F.log10("total")).alias("p"))


def _level(counted: DataFrame, shorter: DataFrame) -> Level:
    """counted: runs with their counts c; shorter: p of the runs without the first token."""
    context = [x for x in counted.columns if x not in ("w", "c")]
    kept = counted.withColumn("kept", _discounted("c", good_turing(_seen_times(counted))))
    contexts = cut_lineage(kept.join(shorter, [*context[1:], "w"]).groupBy(*context).agg(
        (F.log10(1 + F.sum(F.col("c") - F.col("kept"))) - F.log10(1 - F.sum(F.pow(F.lit(10.0), "p")))).alias("weight"),
        (F.sum("c") + 1).alias("total"),
    ))
    return Level(kept.join(contexts, context).select(*context, "w", F.log10("kept").alias("gain"), "total"), contexts)


def train(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count every text of docs (text) and build the tables for runs of up to `order` tokens."""
    columns = run_columns(order)
    counted = [cut_lineage(runs_of(docs.select("text"), order).groupBy(*columns).agg(F.sum("n").alias("c")))]
    for i in range(1, order):
        counted.append(cut_lineage(counted[-1].groupBy(*columns[i:]).agg(F.sum("c").alias("c"))))
    tokens = counted.pop()
    sums = tokens.agg(F.sum("c").alias("n"), F.count("*").alias("types")).first()
    total = sums["n"] or 0
    seen = _seen_times(tokens)
    shares = good_turing(seen)
    left = 1 + sum((1 - s) * r * seen.get(r, 0) for r, s in enumerate(shares, 1))
    tokens = tokens.withColumn("p", F.log10(_discounted("c", shares) / (total + 1)))
    levels, shorter = [], tokens.select("w", "p")
    for runs in reversed(counted):
        levels.append(_level(runs, shorter))
        shorter = _probability(levels[-1])
    return KatzModel(levels, tokens, math.log10(left / (total + 1)), total, sums["types"])


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """A row per document (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

    score is the log10 probability of the whole text; base_score that of single tokens with 0.1 added
    to every count.  Null and empty texts consist of the end token.  Rows that repeat an id, or have
    none, count as one document.
    """
    left = runs_of(docs.select("doc_id", "text"), len(model.levels) + 1)
    n = F.col("n")
    c = F.coalesce("c", F.lit(0))
    by_token = left.groupBy("doc_id", "w").agg(F.sum("n").alias("n")).join(model.tokens, "w", "left").select(
        "doc_id",
        n.alias("n_tokens"),
        F.when(c > 0, n).otherwise(0).alias("n_known"),
        (n * F.log10((c + 0.1) / (model.n_tokens + 0.1 * (model.n_types + 1)))).alias("base_score"),
    )
    scores, passed = [], F.lit(0.0)  # passed: log10 of the weights on the way to a shorter run
    for level in reversed(model.levels):
        context = [x for x in level.contexts.columns if x not in ("weight", "total")]
        found = left.join(_probability(level), [*context, "w"], "left")
        # Unseen runs add 0 instead of being filtered out, so that both uses of found share one shuffle.
        scores.append(found.select("doc_id", F.coalesce(n * (passed + F.col("p")), F.lit(0.0)).alias("score")))
        weights = level.contexts.select(*context, (F.col("weight") - F.log10("total")).alias("weight"))
        left = found.where("p is null").join(weights, context, "left").select(
            "doc_id", *context[1:], "w", "n", (passed + F.coalesce("weight", F.lit(0.0))).alias("passed")
        )
        passed = F.col("passed")
    p = F.coalesce("p", F.lit(model.unknown))
    scores.append(left.join(model.tokens.select("w", "p"), "w", "left").select("doc_id", (n * (passed + p)).alias("score")))
    parts = by_token
    for part in scores:
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("doc_id").agg(*(F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")))
