"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each group of rows is a binary tree of digests over its rows in order; the groups' subroots are the
leaves of one more tree, whose root stands for the whole dataset.

The trees are built by time-forward processing.  A node's label is its level and its place there.
Digests are messages to the parent's label and wait in a priority queue ordered by label, so a node
is reached when all its inputs have arrived.  The queue is external: Spark writes the messages that
leave a block of 2**block_levels neighbouring nodes as a table, which the next pass reads sorted by
label.  A sweep in reverse order then delivers to each node what lies above it: the siblings on the
way to the root.  A task holds one block at a time, however large a group is.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.operators.ranking import number_rows
from adyield.session import cut_lineage

BLOCK_LEVELS = 12
NODE_TYPE = "tree long, nodes long, place long, digest string"
PROOF_TYPE = "subroot string, root string, proof array<string>"
# In a proof, LEFT or RIGHT tells on which side the sibling stands; a node without one has an empty entry.
LEFT, RIGHT = "<", ">"


def digest(parts: list[str]) -> str:
    """Lowercase hex sha256 of the concatenated texts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def rise(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of all nodes over neighbouring leaves, by label (level, place)."""
    nodes = {(0, place): d for place, d in enumerate(digests)}
    queue = [(1, place >> 1, place, d) for place, d in enumerate(digests)]
    while queue[0][0] <= levels:
        label, received = queue[0][:2], []
        while queue and queue[0][:2] == label:
            received.append(heappop(queue)[3])
        nodes[label] = digest(received)
        heappush(queue, (label[0] + 1, label[1] >> 1, label[1], nodes[label]))
    return nodes


def siblings(nodes: dict[tuple[int, int], str], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of every leaf: its siblings from the leaf up, then those above the top node."""
    proofs, queue = [], [(-levels, 0, above)]
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        for child in (2 * place, 2 * place + 1):
            if (-level - 1, child) in nodes:
                sibling = nodes.get((-level - 1, child ^ 1))
                entry = (LEFT if child & 1 else RIGHT) + sibling if sibling else ""
                heappush(queue, (level + 1, child, [entry, *proof]))
    return proofs


def _levels(nodes: pa.Table, block_levels: int) -> int:
    """How many levels lie between these nodes and the top of their block: fewer where the tree ends."""
    return min(block_levels, (nodes["nodes"][0].as_py() - 1).bit_length())


def _block_top(nodes: pa.Table, block_levels: int) -> pa.Table:
    nodes = nodes.sort_by("place")
    levels = _levels(nodes, block_levels)
    top = rise(nodes["digest"].to_pylist(), levels)[levels, 0]
    left = -(-nodes["nodes"][0].as_py() >> block_levels)
    row = {"tree": nodes["tree"][0].as_py(), "nodes": max(left, 1), "place": nodes["place"][0].as_py() >> block_levels, "digest": top}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.int64()), ("nodes", pa.int64()), ("place", pa.int64()), ("digest", pa.string())]))


def _block_proofs(nodes: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    nodes, top = nodes.sort_by("place"), above.to_pylist()[0]
    levels = _levels(nodes, block_levels)
    proofs = siblings(rise(nodes["digest"].to_pylist(), levels), levels, top["proof"])
    out = nodes.append_column("subroot", pa.array([top["subroot"]] * len(nodes), pa.string()))
    out = out.append_column("root", pa.array([top["root"]] * len(nodes), pa.string()))
    return out.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _passes(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The leaves, then the tops of their blocks, and so on up to one node per tree."""
    passes = [leaves]
    while (passes[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        below = passes[-1].select("tree", "nodes", "place", "digest")
        blocks = below.groupBy("tree", F.shiftright("place", block_levels).alias("block"))
        passes.append(cut_lineage(blocks.applyInArrow(lambda nodes: _block_top(nodes, block_levels), NODE_TYPE)))
    return passes


def _proofs(passes: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The leaves with subroot, root and proof, given those of each tree's top node."""
    for nodes in reversed(passes[:-1]):
        found = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(PROOF_TYPE).fields])
        blocks = nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block"))
        above = blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(lambda nodes, top: _block_proofs(nodes, top, block_levels), found)
    return above


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """rows with subroot, root and proof, which replace columns of these names.

    leaf names the column with each row's digest.  Rows form a tree per value of `group`, in the order
    of `order`, then of their digests; nulls come first and form a group of their own.  While a tree
    has several nodes, every two neighbours become the digest of both, and one left over the digest of
    itself; a lone leaf is its own subroot.  The subroots, by ascending group, form the tree of root.
    An empty table gives an empty manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # Equal rows are told apart by a number, so that no run of them must lie in one partition.
    leaves = cut_lineage(rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
        F.monotonically_increasing_id().alias("number"), F.struct(*kept).alias("row"),
    ))
    leaves = number_rows(leaves, [F.col(c).asc_nulls_first() for c in ("group", "order", "digest", "number")])
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("nodes"))
    trees = cut_lineage(number_rows(groups, [F.col("first")], "tree"))
    leaves = leaves.alias("l").join(trees.alias("t"), F.col("l.group").eqNullSafe(F.col("t.group"))).select(
        "tree", "nodes", (F.col("position") - F.col("first")).alias("place"), "digest", "row"
    )
    passes = _passes(leaves, block_levels)
    subroots = passes[-1].select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("nodes"), (F.col("tree") - 1).alias("place"), "digest"
    )
    top = _passes(subroots, block_levels)
    root = top[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    of_groups = root.withColumn("digest", F.col("root")) if len(top) == 1 else _proofs(top, root, block_levels)
    above = of_groups.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    if len(passes) == 1:
        found = leaves.join(above.drop("place"), "tree")
    else:
        found = _proofs(passes, above, block_levels)
    return found.select("row.*", "subroot", "root", "proof")


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf's digest and its siblings lead to."""
    for entry in proof:
        sibling = entry[1:]
        leaf = digest([sibling, leaf] if entry[:1] == LEFT else [leaf, sibling])
    return leaf


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that each leaf and its proof lead to; it is not the manifest's if the row was changed."""

    def roots(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold(leaf, proof) for leaf, proof in zip(leaves, proofs)], dtype=object)

    return F.pandas_udf(roots, "string")(leaf, proof)
