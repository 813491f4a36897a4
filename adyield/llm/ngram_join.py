"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Two sets of n and m n-grams with enough in common share at least T of them, so a document's partners
occur on at least T of the inverted lists of its n-grams.  That search for T occurrences runs in
three steps:

1. Of each document, only the first n-grams by hash are listed.  A document with too few of them on
   the list of any other has no partner and is done; its text is not read again.
2. The rest are put into regions: documents that share one of their rarest n-grams.  All partners lie
   in one region.  Large regions are cut into blocks, so that a task holds a bounded number of sets.
3. In a block, DivideSkip finds the partners of each document: its short lists are merged with a heap,
   and documents that occur there often enough are probed for in its long lists by binary search.

Tables with a row per document are merged, never broadcast: their compressed files look small, but
as a hash table they would fill the driver.

Only links between parts that are not yet connected are looked for.  That leaves out no link which
would join two groups, and a large group of copies costs little more than its size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.llm.batches import column_function
from adyield.llm.bitmaps import values_of
from adyield.llm.components import connected_components
from adyield.llm.near_duplicates import shingle_set
from adyield.session import cut_lineage

NGRAM_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK_DOCS = 1_024
SKIP_WEIGHT = 0.01  # DivideSkip's weight of merging against probing
LINK_TYPE = "a long, b long"


def least_common(n: int, percent: int) -> int:
    """How many n-grams a set of n shares at least with any similar one."""
    return -(-percent * n // 100)


def _listed(n: int, percent: int) -> int:
    """How many of a set's n-grams must be on the list of another set, among those listed."""
    return (100 - percent) * n // 200 + 1


def summary(text: str | None, words: int, percent: int) -> tuple:
    """Of a text's set of n-grams: size, digest, the n-grams to list, and how many others must have in common.

    The first k n-grams that two similar sets of sizes n and m share are among the first n - T + k of
    one and m - T + k of the other.  k grows with the size, and no partner is smaller than T.
    """
    grams = shingle_set(text, words)
    n = len(grams)
    if not n:
        return 0, None, None, None
    common = least_common(n, percent)
    first = grams[: n - common + _listed(n, percent)].view(np.int64)
    return n, xxhash.xxh3_128_digest(grams.tobytes()), first, _listed(common, percent)


def _on_several_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The doc_id of every row (gram, doc_id), sorted by gram, whose gram has a neighbour row too.

    Lists can begin or end in another partition: the first and the last row always count.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, doc = (batch.column(c).to_numpy() for c in ("gram", "doc_id"))
        if last:
            gram, doc = np.append(last[0], gram), np.append(last[1], doc)
        same = gram[1:] == gram[:-1]
        several = np.append(same, False) | np.append(last is None, same)
        found = several.copy()
        if last and last[2]:
            found[0] = False  # counted with the batch before
        last = gram[-1], doc[-1], several[-1]
        yield pa.RecordBatch.from_arrays([pa.array(doc[found])], ["doc_id"])
    if last and not last[2]:
        yield pa.RecordBatch.from_arrays([pa.array([last[1]])], ["doc_id"])


def _with_possible_partners(listed: DataFrame) -> DataFrame:
    """The doc_ids of the listed sets (doc_id, first, needed) that share enough n-grams with others."""
    rows = listed.select("doc_id", F.explode("first").alias("gram"))
    # Ranges of n-gram and document split the list of a frequent n-gram over several tasks.
    rows = rows.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram").mapInArrow(_on_several_lists, "doc_id long")
    shared = rows.groupBy("doc_id").agg(F.count("*").alias("shared"))
    return shared.join(listed.select("doc_id", "needed").hint("merge"), "doc_id").where("shared >= needed").select("doc_id").distinct()


def divide_skip(lists: list[np.ndarray], needed: int, skip: int) -> Iterator[tuple[int, int]]:
    """Numbers that are on at least `needed` of the sorted lists, with how many lists they are on.

    The `skip` longest lists (fewer than needed) are not merged, but searched for the numbers that can
    still reach `needed`.
    """
    lists = sorted(lists, key=len)
    merged = groupby(heapq.merge(*(x.tolist() for x in lists[: len(lists) - skip])))
    counted = [(number, sum(1 for _ in copies)) for number, copies in merged]
    number, count = np.array([c for c in counted if c[1] + skip >= needed], dtype=np.int64).reshape(-1, 2).T
    for left in range(skip, 0, -1):
        likely = count + left >= needed
        number, count = number[likely], count[likely]
        if not len(number):
            return
        longest = lists[left - skip - 1]
        at = np.minimum(np.searchsorted(longest, number), len(longest) - 1)
        count = count + (longest[at] == number)
    yield from ((n, c) for n, c in zip(number.tolist(), count.tolist()) if c >= needed)


def block_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets (by their places) that connect parts; parts numbers what is connected already."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    on_list = owner[np.argsort(gram, kind="stable")]
    ends = np.cumsum(lengths)
    parts, links, start = parts.copy(), [], np.cumsum(sizes) - sizes
    for a in range(len(sets)):
        if (parts == parts[a]).all():
            break
        own = gram[start[a]:start[a] + sizes[a]]
        own = own[lengths[own] > 1]
        needed = least_common(int(sizes[a]), percent)
        if len(own) < needed:
            continue
        # Sets before this one have looked for it, and connected ones need no more links.
        open_to = (parts != parts[a]) & (100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a]))
        open_to[:a] = False
        if not open_to.any():
            continue
        lists = [x[open_to[x]] for x in (on_list[ends[g] - lengths[g]:ends[g]] for g in own)]
        lists = [x for x in lists if len(x)]
        if len(lists) < needed:
            continue
        longest = max(map(len, lists))
        skip = min(needed - 1, int(needed / (1 + SKIP_WEIGHT * math.log2(longest + 1))))
        for b, common in divide_skip(lists, needed, skip):
            if parts[b] != parts[a] and 100 * common >= percent * (sizes[a] + sizes[b] - common):
                links.append((a, b))
                parts[parts == parts[b]] = parts[a]
    return links


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within blocks of documents: blocks has region, i, j (its name), doc_id and part; sets has doc_id and grams."""

    def search(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        grams = [x.values.to_numpy(zero_copy_only=False) for x in block["grams"]]
        found = block_links(grams, np.unique(block["part"].to_numpy(), return_inverse=True)[1], percent)
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return cut_lineage(blocks.join(sets.hint("merge"), "doc_id").groupBy("region", "i", "j").applyInArrow(search, LINK_TYPE))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id and region of the sets that share one of their rarest n-grams with another."""
    grams = sets.select("doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    lists = grams.groupBy("gram").agg(F.count("*").alias("length"), F.min("doc_id").alias("low")).where("length > 1")
    of_doc = Window.partitionBy("doc_id", "n")
    ranked = grams.join(lists, "gram").select(
        "doc_id", "low", "n", F.row_number().over(of_doc.orderBy("length", "gram")).alias("rank"), F.count("*").over(of_doc).alias("shared")
    )
    # The n - shared n-grams that no other set has come before these.
    rarest = ranked.where(F.col("rank") <= F.col("shared") - F.ceil(percent * F.col("n") / 100) + 1)
    found = connected_components(rarest.select(F.col("low").alias("a"), F.col("doc_id").alias("b")))
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("region"))


def _chunk(count: Column) -> Column:
    """One of as many chunks as count documents need, by a hash of the document."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(count / BLOCK_DOCS))


def similar_links(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links (a, b) that connect all sets (doc_id, grams: sorted distinct longs) with similar ones, directly or through others."""
    regions = cut_lineage(_regions(sets, percent))
    sized = regions.join(regions.groupBy("region").agg(F.count("*").alias("size")).hint("merge"), "region")
    # Each chunk also gets the region's first document, which most members of a large group resemble.
    first = sized.where("doc_id = region").select(
        "region", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / BLOCK_DOCS) - 1)).alias("i")
    )
    chunks = sized.where("doc_id != region").select("region", "doc_id", _chunk(F.col("size")).alias("i")).unionByName(first)
    links = _links(chunks.select("region", "i", F.lit(0).alias("j"), "doc_id", F.col("doc_id").alias("part")), sets, percent)

    large = sized.where(F.col("size") > BLOCK_DOCS)
    if large.isEmpty():
        return links
    # What is not connected with the first document by now meets every other chunk of its region.
    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    large = cut_lineage(large.join(groups.hint("merge"), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
    apart = large.where("part != region")
    counts = apart.groupBy("region").agg(F.count("*").alias("apart"))
    chunked = large.join(counts, "region").withColumns({"chunk": _chunk(F.col("size")), "own": _chunk(F.col("apart"))})
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / BLOCK_DOCS) - 1))
    meet = chunked.where("part != region").select("region", F.col("own").alias("i"), every("size").alias("j"), "doc_id", "part").unionByName(
        chunked.select("region", every("apart").alias("i"), F.col("chunk").alias("j"), "doc_id", "part")
    )
    return links.unionByName(_links(meet.distinct(), sets, percent))


def jaccard_groups(docs: DataFrame, words: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """For every row of docs (doc_id, text): doc_id, n_shingles and component_id.

    n_shingles is the number of distinct n-grams of `words` words; a shorter text is one n-gram as a
    whole.  Documents whose sets have at least `percent` % of their union in common are linked, and
    component_id is the smallest doc_id that can be reached over links.  Null texts and texts without
    words have no n-grams and no links.  Rows that repeat a doc_id count as one document with the
    links of all of them; a row without doc_id has no component_id and links nothing.
    """
    docs = docs.select("doc_id", "text")
    columns = "n_shingles long, set_key binary, first array<long>, needed int"
    of_text = column_function(lambda text: summary(text, words, percent), columns)
    summaries = cut_lineage(docs.select("doc_id", of_text("text").alias("s")).select("doc_id", "s.*"))
    usable = summaries.where("doc_id is not null and n_shingles > 0")
    classes = cut_lineage(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))

    possible = cut_lineage(_with_possible_partners(usable).join(classes.hint("merge"), "doc_id", "left_semi"))
    # The few other documents that get a set too add only true links.
    grams = values_of(possible, "doc_id", lambda text: shingle_set(text, words).view(np.int64), "array<long>")
    sets = docs.where("doc_id is not null").select("doc_id", grams("doc_id", "text").alias("grams"))
    groups = connected_components(similar_links(cut_lineage(sets.where(F.size("grams") > 0)), percent))

    component = classes.join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    found = summaries.select("doc_id", "n_shingles", "set_key").join(component.hint("merge"), "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
