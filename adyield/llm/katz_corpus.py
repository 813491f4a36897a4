"""The backoff model of `katz`, trained and applied in one go on a corpus that is scored whole.

Joining every run of every document with tables of runs moves each run several times.  Here documents
are gathered in blocks of about `block_tokens` tokens, and a block asks for each of its distinct runs once:

1. A block sends its runs of k tokens, with their counts in its own training texts, to the parts of
   the model table.  A part holds whole contexts, so it knows the counts of their runs, and answers with them.
2. The answers are stored as a table with a row per block and part.  The Good-Turing discounts come
   from its counts of counts.  Each block works out the probabilities of its runs from the answers and
   from its probabilities for runs of k - 1 tokens, and goes on with k + 1.

Runs travel as columns of small numbers, compressed: words are numbered by falling count within each
part.  However often a run occurs, a block sends it once, so copied texts and common lines make no part
large.  A block holds whole documents; one longer than that makes a block of its own.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.katz import CUTOFF, END, START, _token, good_turing
from adyield.session import work_dir

BLOCK_TOKENS = 1_000_000
RUNS_PER_PART = 1_000_000
ANSWER = "block string, part long, data binary, counts array<long>, types array<long>"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers or doubles, compressed byte by byte; high bytes that no number uses are left out."""
    header, planes = [len(columns)], []
    for column in columns:
        is_float = column.dtype.kind == "f"
        column = column.astype(float if is_float else np.int64)
        width = 8 if is_float or not len(column) or column.min() < 0 else max(1, (int(column.max()).bit_length() + 7) // 8)
        header += [len(column), width, is_float]
        planes.append(np.ascontiguousarray(column.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes())
    return zstandard.compress(b"".join([np.array(header, np.int64).tobytes(), *planes]), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    at, columns = 8 * (1 + 3 * n), []
    for size, width, is_float in np.frombuffer(raw, np.int64, 3 * n, 8).reshape(n, 3).tolist():
        column = np.zeros((size, 8), np.uint8)
        column[:, :width] = np.frombuffer(raw, np.uint8, width * size, at).reshape(width, size).T
        columns.append(column.reshape(-1).view(float if is_float else np.int64))
        at += width * size
    return columns


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct value, in ascending order, and the number of the value at each place."""
    bits = len(key).bit_length()
    top = int(key.max()) if len(key) and key.min() >= 0 else 1 << 62
    if top < 2 * len(key):
        place = np.full(top + 1, -1)
        place[key] = np.arange(len(key))
        found = place >= 0
        return place[found], (np.cumsum(found) - 1)[key]
    if top.bit_length() + bits < 63:
        # Values that carry their places sort three times as fast as places by value.
        ascending = np.sort(key << bits | np.arange(len(key)))
        order = ascending & ((1 << bits) - 1)
        ascending >>= bits
    else:
        order = np.argsort(key)
        ascending = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ascending[1:] != ascending[:-1]
    number = np.empty(len(key), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct row, in ascending order of rows, and the number of the row at each place."""
    key, size = np.zeros(len(columns[0]), np.int64), 1
    if not len(key):
        return key, key
    most = 1 << 62 - len(key).bit_length()
    for column in columns:
        low, width = int(column.min()), int(column.max()) - int(column.min()) + 1
        if size > 1 and size * width >= most:
            key = _ranked(key)[1]
            size = int(key.max()) + 1
        if size * width >= most:
            column, low = _ranked(column)[1], 0
            width = int(column.max()) + 1
        key, size = key * width + (column - low), size * width
    return _ranked(key)


def _parts_of(columns: list[np.ndarray], parts: int) -> np.ndarray:
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(parts)).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows, with about `size` bytes of text at a time, or one longer text."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                yield batch.slice(start, end - start)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found, doc = split.flatten(), pc.list_parent_indices(split)
    # White space at a text's borders gives empty words.
    full = pc.greater(pc.binary_length(found), 0)
    return found.filter(full), np.bincount(doc.filter(full).to_numpy(), minlength=len(texts))


def _block_data(words: list[pa.Array], counts: list[np.ndarray], training: list[bool], order: int) -> bytes:
    """The hashes of the distinct words, and the texts as numbers of words: order - 1 start tokens before each, an end token after it."""
    encoded, count = pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)
    hashes = [START, END, *map(_token, encoded.dictionary.cast(pa.binary()).to_pylist())]
    ends = np.cumsum(count + order)
    tokens = np.zeros(ends[-1], np.int32)
    tokens[np.arange(len(encoded)) + np.repeat(np.arange(len(count)) * order + order - 1, count)] = encoded.indices.to_numpy() + 2
    tokens[ends - 1] = 1
    return pack(np.array(hashes, np.int64), tokens, ends, np.array(training, np.int64))


def _blocks(batches: Iterator[pa.RecordBatch], order: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their ids, and as data the numbered words, the texts' ends and training marks."""
    words, counts, training, ids = [], [], [], []

    def block() -> pa.RecordBatch:
        data = _block_data(words, counts, training, order)
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(kind)), pa.array([data], pa.binary())], ["block", "ids", "data"])

    for rows in _slices(batches, max(1, block_tokens // 2)):
        kind = rows.column("doc_id").type
        found, count = _words(rows.column("text"))
        words.append(found)
        counts.append(count)
        training += rows.column("training").fill_null(False).to_pylist()
        ids += rows.column("doc_id").to_pylist()
        if sum(map(len, words)) + order * len(ids) >= block_tokens:
            yield block()
            words, counts, training, ids = [], [], [], []
    if ids:
        yield block()


class _Block:
    """Documents as one row of numbered tokens, each text after order - 1 start tokens."""

    def __init__(self, data: bytes, order: int):
        self.words, self.tokens, self.ends, self.training, *self.known = unpack(data)
        lengths = np.diff(self.ends, prepend=0)
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.repeat(self.ends - lengths, lengths)
        self.places = np.flatnonzero(np.arange(len(self.tokens)) - starts >= order - 1)

    def runs(self, k: int, parts: int):
        """Of the distinct runs of k tokens: a place of each, the number of the run at each place, the ends
        of the parts' shares, and the words; runs are in ascending order of part and tokens."""
        tokens = [self.tokens[self.places - i] for i in range(k - 1, -1, -1)]
        first, number = numbered(*tokens)
        runs = [self.words[t[first]] for t in tokens]
        part = _parts_of(runs[:-1] or runs, parts)
        order = np.argsort(part.astype(np.int16) if parts < 1 << 15 else part, kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return first[order], back[number], np.searchsorted(part[order], np.arange(parts + 1)), [r[order] for r in runs]


def _questions(batches: Iterator[pa.RecordBatch], k: int, order: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's runs of k tokens for each part: the words, their count in the block's training texts
    and, beyond single words, the count of the run without its first token."""
    for batch in batches:
        for name, data in zip(batch.column("block"), batch.column("data")):
            b = _Block(data.as_py(), order)
            first, number, ends, words = b.runs(k, parts)
            counts = np.bincount(number, b.training[b.doc[b.places]], len(first)).astype(np.int64)
            sent = [*words, counts]
            if k > 1:
                sent.append(b.known[1][b.runs(k - 1, parts)[1][first]])
            for p in range(parts):
                if ends[p] < ends[p + 1]:
                    share = pack(*(c[ends[p]:ends[p + 1]] for c in sent))
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([p]), pa.array([share], pa.binary())], ["block", "part", "data"])


def _answers(questions: pa.Table, k: int, parts: int, shares: list[float]) -> pa.Table:
    """The counts of one part's runs.  Single words also get a number; longer runs the total of their context
    and, where a block asks for runs that no training text holds, the weight's ingredients."""
    asked = [unpack(data.as_py()) for data in questions.column("data")]
    columns = [np.concatenate(c) for c in zip(*asked)]
    first, number = numbered(*columns[:k])
    count = np.bincount(number, columns[k], len(first)).astype(np.int64)
    if k == 1:
        rank = np.empty_like(count)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        replies = [(rank * parts + questions.column("part")[0].as_py() + 1)[number], count[number]]
    else:
        # Runs are in ascending order, so those of one context are neighbours.
        new = np.zeros(len(first), bool)
        for c in columns[:k - 1]:
            new[1:] |= c[first[1:]] != c[first[:-1]]
        of_run = np.cumsum(new)
        context, n = of_run[number], int(of_run[-1]) + 1
        total = np.bincount(of_run, count, n).astype(np.int64) + 1
        seen = count > 0
        # All runs of a context have the same total once their first token is gone, by which the blocks divide.
        covered = np.bincount(of_run[seen], _kept(columns[k + 1][first[seen]], shares), n)
        few = [np.bincount(of_run[count == r], minlength=n) for r in range(1, CUTOFF + 1)]
        replies = [count[number], total[context]]
    rows, at = [], 0
    for question in asked:
        own = slice(at, at + len(question[0]))
        at = own.stop
        reply = [r[own] for r in replies]
        if k > 1:
            unseen = context[own][reply[0] == 0]
            reply += [covered[unseen], *(f[unseen] for f in few)]
        rows.append(pack(*reply))
    counts, types = np.unique(count[count > 0], return_counts=True)
    nothing = [[]] * (len(rows) - 1)
    return pa.table({
        "block": questions.column("block"), "part": questions.column("part"), "data": pa.array(rows, pa.binary()),
        "counts": pa.array([counts.tolist(), *nothing], pa.list_(pa.int64())), "types": pa.array([types.tolist(), *nothing], pa.list_(pa.int64())),
    })


def _kept(count: np.ndarray, shares: list[float]) -> np.ndarray:
    """Discounted counts."""
    return count * np.array([1.0, *shares, 1.0])[np.minimum(count, CUTOFF + 1)]


def _log_p(count: np.ndarray, totals: np.ndarray, shares: list[float], unseen: np.ndarray) -> np.ndarray:
    """log10 probabilities of runs: from the counts of those in training texts, as given for the others."""
    p = np.log10(np.maximum(_kept(count, shares), 1e-300) / totals)
    p[count == 0] = unseen
    return p


def _joined(answers: pa.Table) -> list[np.ndarray]:
    """A block's answers, part after part."""
    replies = sorted(zip(answers.column("part").to_pylist(), answers.column("data").to_pylist()))
    return [np.concatenate(c) for c in zip(*(unpack(data) for _, data in replies))]


def _learn_words(block: pa.Table, answers: pa.Table, order: int, parts: int, total: int, unknown: float) -> pa.Table:
    """The block with its words' new numbers and, for its single words, count, context's total and log10 p of unseen ones."""
    b = _Block(block.column("data")[0].as_py(), order)
    ids, counts = _joined(answers)
    word = b.tokens[b.places][b.runs(1, parts)[0]]
    # Start tokens are no runs of their own; they get number 0, which is no word's.
    b.words, by_word = np.zeros(len(b.words), np.int64), np.zeros(len(b.words), np.int64)
    b.words[word], by_word[word] = ids, counts
    # Tokens in the words' order make sorted runs, which take less space.
    ascending = np.argsort(b.words)
    b.words, by_word = b.words[ascending], by_word[ascending]
    b.tokens = np.argsort(ascending)[b.tokens]
    count = by_word[b.tokens[b.places][b.runs(1, parts)[0]]]
    data = pack(b.words, b.tokens, b.ends, b.training, by_word, count, np.full(len(count), total + 1), np.full(np.sum(count == 0), unknown))
    return pa.table({"block": block.column("block"), "ids": block.column("ids"), "data": pa.array([data], pa.binary())})


def _learn_runs(b: _Block, answers: pa.Table, k: int, parts: int, shorter_shares: list[float], shares: list[float]) -> tuple:
    """For the block's runs of k tokens: count, context's total, log10 p of unseen ones, and the run at each place."""
    count, totals, covered, *few = _joined(answers)
    first, number, _, _ = b.runs(k, parts)
    unseen = count == 0
    shorter = b.runs(k - 1, parts)[1][first[unseen]]
    taken = 1 + sum((1 - s) * r * n for r, (s, n) in enumerate(zip(shares, few), 1))
    weight = taken / (1 - covered / b.known[2][shorter]) / totals[unseen]
    return count, totals, np.log10(weight) + _log_p(*b.known[1:3], shorter_shares, b.known[3])[shorter], number


def _learn(block: pa.Table, answers: pa.Table, k: int, order: int, parts: int, shorter_shares: list[float], shares: list[float]) -> pa.Table:
    b = _Block(block.column("data")[0].as_py(), order)
    *known, _ = _learn_runs(b, answers, k, parts, shorter_shares, shares)
    data = pack(b.words, b.tokens, b.ends, b.training, b.known[0], *known)
    return pa.table({"block": block.column("block"), "ids": block.column("ids"), "data": pa.array([data], pa.binary())})


def _scores(block: pa.Table, answers: pa.Table, order: int, parts: int, shorter_shares: list[float], shares: list[float], total: int, types: int) -> pa.Table:
    """A row per document of the block, from the answers for its longest runs."""
    b = _Block(block.column("data")[0].as_py(), order)
    count, totals, unseen, number = _learn_runs(b, answers, order, parts, shorter_shares, shares)
    p = _log_p(count, totals, shares, unseen)[number]
    doc, n = b.doc[b.places], len(b.ends)
    seen = b.known[0][b.tokens[b.places]]
    base = np.log10((seen + 0.1) / (total + 0.1 * (types + 1)))
    return pa.table({
        "doc_id": block.column("ids").combine_chunks().flatten(), "n_tokens": np.bincount(doc, minlength=n),
        "n_known": np.bincount(doc, seen > 0, n).astype(np.int64), "base_score": np.bincount(doc, base, n), "score": np.bincount(doc, p, n),
    })


class _Steps:
    """Tables of one run, in a new folder of its own under the shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, work_dir(spark, "blocks")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        """Remove tables that this run wrote and whose successor is complete."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def score_corpus(docs: DataFrame, order: int = 3, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Score every text of docs (doc_id, text, training) by the runs of up to `order` (2 or more) tokens in its training rows.

    A row per doc_id: n_tokens, n_known (tokens that training texts hold), train_tokens, base_score and
    score, as in `katz.score` with a model from `katz.train`.  Null and empty texts consist of the end
    token; rows that repeat an id, or have none, count as one document; a null training mark is false.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"block string, ids array<{kind}>, data binary"
    steps = _Steps(docs.sparkSession)
    state = steps.write(docs.select("doc_id", "text", "training").mapInArrow(partial(_blocks, order=order, block_tokens=block_tokens), shape), "blocks-0")
    size = state.agg(F.sum(F.length("data"))).first()[0] or 0
    # A token takes two to three bytes in a block.
    parts = max(8, math.ceil(size / 2.5 / RUNS_PER_PART))
    shares, total, types = [], 0, 0
    for k in range(1, order + 1):
        questions = state.select("block", "data").mapInArrow(partial(_questions, k=k, order=order, parts=parts), "block string, part long, data binary")
        answers = steps.write(questions.groupBy("part").applyInArrow(lambda asked: _answers(asked, k, parts, shares), ANSWER), f"answers-{k}")
        seen = answers.select(F.explode(F.arrays_zip("counts", "types")).alias("_c")).groupBy("_c.counts").agg(F.sum("_c.types").alias("n"))
        # N tokens have at most sqrt(2 N) different counts.
        seen = Counter({r["counts"]: r["n"] for r in seen.collect()})
        shorter_shares, shares = shares, good_turing(seen)
        both = state.groupBy("block").cogroup(answers.select("block", "part", "data").groupBy("block"))
        if k == 1:
            total, types = sum(c * n for c, n in seen.items()), sum(seen.values())
            left = 1 + sum((1 - s) * r * seen[r] for r, s in enumerate(shares, 1))
            unknown = math.log10(left / (total + 1))
            learned = both.applyInArrow(lambda block, found: _learn_words(block, found, order, parts, total, unknown), shape)
        elif k < order:
            learned = both.applyInArrow(lambda block, found: _learn(block, found, k, order, parts, shorter_shares, shares), shape)
        if k < order:
            state = steps.write(learned, f"blocks-{k}")
            steps.remove(f"blocks-{k - 1}", f"answers-{k}")
    columns = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = both.applyInArrow(lambda block, found: _scores(block, found, order, parts, shorter_shares, shares, total, types), columns)
    sums = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.withColumn("train_tokens", F.lit(total).cast("long"))
