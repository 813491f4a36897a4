"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  Documents with equal sets form a class, and one
document stands for it.  Its MinHash samples are cut into bands; two documents that share a band
are candidates.  The samples are also folded into a parity bitmap (an odd sketch): each sample
flips one bit, so equal samples cancel out, and the number of differing bits of two sketches tells
how many samples differ.  A second bitmap holds all shingles, which is sharper for small sets.  Both
sort out nearly all candidates that are not similar enough; the rest are confirmed on their full
shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import column_function
from adyield.llm.bitmaps import values_of
from adyield.llm.components import connected_components
from adyield.session import cut_lineage

BANDS, BAND_ROWS = 40, 5  # a pair with similarity 0.8 shares no band with a chance of about 1e-7
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
FULL_BITS = 1024
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    A-Z are lower-cased; words end at ASCII white space.  A text with fewer words than a shingle is
    one shingle; a null text or one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(words_per_shingle, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = _mixed(out + hashes[i:len(words) - size + 1 + i])
    return np.unique(out)


def odd_sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap, as longs, in which every hash has flipped one bit."""
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signature(shingles: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A digest of the set, its band keys, and the odd sketches of its samples and of the full set."""
    low = np.full((SAMPLES, 1), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        low = np.minimum(low, ((short[i:i + 2048] ^ FLIPS) * FACTORS).min(axis=1, keepdims=True))
    samples = _mixed(low[:, 0].astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bands = samples.reshape(BANDS, BAND_ROWS)
    keys = bands[:, 0]
    for i in range(1, BAND_ROWS):
        keys = _mixed(keys + bands[:, i])
    return xxhash.xxh3_128_digest(shingles.tobytes()), keys.view(np.int64), odd_sketch(samples, SKETCH_BITS), odd_sketch(shingles, FULL_BITS)


def most_differing_bits(percent: int = SIMILAR_PERCENT, deviations: float = 6.0) -> int:
    """Differing sketch bits that a pair of the given similarity stays below, up to `deviations` standard deviations."""
    miss = 1 - percent / 100
    differing = 2 * (SAMPLES * miss + deviations * math.sqrt(SAMPLES * miss * (1 - miss)))
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))


def _signatures(words_per_shingle: int):
    def sign(text: str | None) -> tuple:
        shingles = shingle_set(text, words_per_shingle)
        return (len(shingles), *(signature(shingles) if len(shingles) else (None,) * 4))

    return column_function(sign, "n_shingles long, set_key binary, bands array<long>, sketch array<long>, full array<long>")


def _differing_bits(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)


def _may_be_similar(a: str, b: str, percent: int, deviations: float = 6.0) -> Column:
    """Whether sizes and sketches of two documents (structs n, sketch, full) allow the wanted similarity.

    The bitmap of the full sets tells small sets apart best, that of the samples large ones.
    """
    # Similar sets differ in at most this many shingles.  Each flips one of FULL_BITS bits, so never
    # more bits differ than shingles, and in large sets fewer, as flips of the same bit cancel out.
    n, differing = float(FULL_BITS), (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100.0 - percent) / (100.0 + percent)
    once, twice = F.pow(F.lit(1 - 2 / n), differing), F.pow(F.lit(1 - 4 / n), differing)
    spread = F.sqrt(F.greatest(n / 4 * (1 - once * once) + n * (n - 1) / 4 * (twice - once * once), F.lit(0.0)))
    return (
        (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))
        & (_differing_bits(f"{a}.sketch", f"{b}.sketch") <= most_differing_bits(percent, deviations))
        & (_differing_bits(f"{a}.full", f"{b}.full") <= F.least(differing + 1e-6, n / 2 * (1 - once) + deviations * spread + 1))
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = values_of(ids, "id", lambda text: shingle_set(text, words_per_shingle).view(np.int64), "array<long>")
    full = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), sets("doc_id", "text").alias("set"))
    full = cut_lineage(full.where("set is not null")).hint("merge")
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        full.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return cut_lineage(
        both.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"), common.alias("common"))
        .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b").distinct()
    )


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of every row of docs (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets have at least `percent` % of their union in common.
    component_id is the smallest document reachable over links; the document with that id is kept.
    Null texts and texts without words are linked with nothing.  Rows that repeat an id count as one
    document; rows without an id are kept and stand alone.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.withColumn("s", _signatures(words_per_shingle)("text")).select("doc_id", "s.*"))
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    known = cut_lineage(
        usable.join(classes.select("set_key", F.col("first").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
        .select("doc_id", "bands", F.struct(F.col("n_shingles").alias("n"), "sketch", "full").alias("s"))
    )
    sketches = known.select("doc_id", "s")

    def similar(pairs: DataFrame) -> DataFrame:
        side = {x: sketches.select(F.col("doc_id").alias(x), F.col("s").alias(f"s_{x}")) for x in "ab"}
        likely = pairs.join(side["a"], "a").join(side["b"], "b").where(_may_be_similar("s_a", "s_b", percent))
        return _confirmed(cut_lineage(likely.select("a", "b")), docs, words_per_shingle, percent)

    def with_groups(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
        named = groups.select(F.col("node").alias(column), F.col("component").alias("_component"))
        return rows.join(named, column, "left").withColumn(f"{column}_group", F.coalesce("_component", column)).drop("_component")

    def linked(groups: DataFrame) -> DataFrame:
        """One link per document of the groups found so far, which later links only have to extend."""
        return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))

    members = known.select("doc_id", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    members = cut_lineage(members.join(bands, "band").select("band", "low", "high", "doc_id"))

    # A large group must not be compared pair by pair.  First each document meets one other: the
    # smallest that it shares a band with, then, if they are still apart, the largest.
    links = similar(members.where("low != doc_id").groupBy("doc_id").agg(F.min("low").alias("a")).select("a", F.col("doc_id").alias("b")))
    groups = connected_components(links)
    apart = with_groups(with_groups(members, groups, "doc_id"), groups, "high").where("doc_id_group != high_group")
    links = similar(apart.groupBy("doc_id").agg(F.max("high").alias("b")).select(F.col("doc_id").alias("a"), "b"))
    groups = connected_components(linked(groups).unionByName(links))

    # Then only members of one band in different groups are left to compare.
    grouped = with_groups(with_groups(members, groups, "doc_id"), groups, "low").select(
        "band", "doc_id", F.col("doc_id_group").alias("component"), (F.col("doc_id_group") != F.col("low_group")).alias("apart")
    )
    mixed = grouped.where("apart").select("band").distinct()
    rest = cut_lineage(grouped.join(mixed, "band", "left_semi").join(sketches, "doc_id"))
    left, right = rest.where("apart").alias("l"), rest.alias("r")
    pairs = cut_lineage(left.join(
        right,
        (F.col("l.band") == F.col("r.band")) & (F.col("l.component") != F.col("r.component"))
        & (~F.col("r.apart") | (F.col("l.doc_id") < F.col("r.doc_id"))) & _may_be_similar("l.s", "r.s", percent),
    ).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), _differing_bits("l.s.full", "r.s.full").alias("bits")).distinct())
    # The closest pair of each document joins most groups that belong together; the pairs that are
    # still between two groups after that are all confirmed.
    for every_pair in (False, False, True):
        if pairs.isEmpty():
            break
        chosen = pairs.select("a", "b") if every_pair else pairs.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("_nearest")).select("a", "_nearest.b")
        more = _confirmed(chosen, docs, words_per_shingle, percent)
        if not more.isEmpty():
            groups = connected_components(linked(groups).unionByName(more))
            pairs = cut_lineage(with_groups(with_groups(pairs, groups, "a"), groups, "b").where("a_group != b_group").select("a", "b", "bits"))

    component = with_groups(classes, groups, "first").select("set_key", F.col("first_group").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(component, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )
