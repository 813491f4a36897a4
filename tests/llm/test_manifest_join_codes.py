"""The Merkle manifest, the n-gram join and the vector codes, against plain versions on made-up rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adyield.llm import merkle, ngram_join, topk, vector_codes


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def test_manifest_equals_a_plain_tree(spark):
    """Blocks of four nodes, so that trees take several passes; one group has a single row, one no name."""
    groups = {None: [4, 9], "a": list(range(100, 141)), "b": [7], "é": [1, 2, 3, 3]}
    rows = [(g, i, f"text {i}", "x") for g, ids in groups.items() for i in ids]
    table = spark.createDataFrame(rows, "lang string, doc_id long, text string, root string").repartition(5)
    table = table.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.lit(None), F.col("text")))
    found = merkle.merkle_manifest(table, "leaf", "lang", "doc_id", block_levels=2).withColumns({
        "same": merkle.folded_root("leaf", "proof"), "changed": merkle.folded_root(F.sha2("leaf", 256), "proof"),
    }).collect()
    leaf = lambda i: sha(f"{len(str(i))}:{i}", "-", f"{5 + len(str(i))}:text {i}")
    subroots = {g: plain_root([leaf(i) for i in ids]) for g, ids in groups.items()}
    root = plain_root(list(subroots.values()))
    assert Counter((r.lang, r.doc_id) for r in found) == Counter((g, i) for g, i, *_ in rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.same) == (leaf(r.doc_id), subroots[r.lang], root, root) and r.changed != root
    assert merkle.merkle_manifest(table.limit(0), "leaf", "lang", "doc_id").count() == 0
    only = merkle.merkle_manifest(table.where("doc_id = 7"), "leaf", "lang", "doc_id").first()
    assert only.root == only.subroot == only.leaf and only.proof == []


def components(links, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def documents():
    """Made-up families with growing numbers of changed words, a passage that many share, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    rows = []
    for family in range(8):
        text = [rng.choice(words) for _ in range(80)]
        for copy in range(25):
            new = list(text)
            for _ in range(copy % 6):
                new[rng.randrange(80)] = rng.choice(words)
            rows.append((family * 100 + copy, " ".join(new)))
    rows += [(900 + i, " ".join(rng.choice(words) for _ in range(20)) + " " + passage) for i in range(40)]
    rows += [(2000, "one"), (2001, "ONE"), (2002, ""), (2003, None), (2004, " \n"), (2005, "a b c"), (2006, "a b c d"), (2007, "a b c d e"), (2008, "x " * 60_000)]
    return rows + [(0, rows[0][1])]


def test_join_equals_brute_force(spark, monkeypatch):
    rows = documents()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(links, sets)
    assert len(set(want.values())) < len(want) - 50
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, rows[0][1], "x")], "doc_id long, text string, component_id string")
    for block in (ngram_join.BLOCK_DOCS, 10):
        monkeypatch.setattr(ngram_join, "BLOCK_DOCS", block)
        found = ngram_join.jaccard_groups(docs).collect()
        assert len(found) == len(rows) + 1
        for r in found:
            assert (r.n_shingles, r.component_id) == ((len(sets[r.doc_id]), want[r.doc_id]) if r.doc_id is not None else (len(sets[0]), None))
    assert ngram_join.jaccard_groups(docs.limit(0)).count() == 0


def test_divide_skip_finds_all_frequent_numbers():
    rng = random.Random(5)
    lists = [np.array(sorted(rng.sample(range(60), rng.randint(1, 50)))) for _ in range(30)]
    counts = Counter(x for one in lists for x in one.tolist())
    for needed in (1, 5, 12, 31):
        for skip in {0, needed // 2, min(needed - 1, 29)}:
            assert dict(ngram_join.divide_skip(lists, needed, skip)) == {x: c for x, c in counts.items() if c >= needed}


def plain_codes(vectors, parts, entries, rounds):
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]
    for step in range(rounds + 1):
        near = [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), j) for j, e in enumerate(books[p])) for p in range(parts)] for v in cut]
        for p in range(parts) if step < rounds else ():
            for j in range(len(books[p])):
                own = [v[p] for v, n in zip(cut, near) if n[p][1] == j]
                if own:
                    books[p][j] = [sum(x) // len(own) for x in zip(*own)]
    return [([j for _, j in n], sum(d for d, _ in n)) for n in near], books


def test_vector_codes_equal_plain_search(spark):
    """Made-up vectors with repeated rows and ties; the second table has components beyond 2**26."""
    rng = random.Random(9)
    for scale, bound in ((1, 5), (1 << 27, 9)):
        vectors = [[scale * rng.randint(-bound, bound) for _ in range(8)] for _ in range(200)]
        vectors += vectors[:20]
        rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(500, None, "x"), (None, None, "x")]
        table = spark.createDataFrame(rows, "vec_id long, vector array<long>, code string").repartition(7)
        coded, books = vector_codes.compress_vectors(table, parts=4, entries=12, rounds=2)
        want, entries = plain_codes(vectors, 4, 12, 2)
        assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == dict(enumerate(want))
        assert books.entries.tolist() == entries
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    odd = spark.createDataFrame([(1, [1.0, math.nan]), (2, [0.5, -0.001]), (3, [0.5])], "vec_id long, v array<double>")
    coded, _ = vector_codes.compress_vectors(odd.select("vec_id", topk.whole_number_vector("v").alias("vector")), parts=4)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {2: ([0, 0, 0, 0], 0), 3: ([0, 1, 0, 0], 0)}


def test_tables_of_documents_are_never_broadcast(spark):
    """They would have to fit into the driver as hash tables, however small their files are."""
    texts = [f"made up words {i // 2} in a text of some length with number {i // 2}" for i in range(40)]
    found = ngram_join.jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i // 2 * 2) for i in range(40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
