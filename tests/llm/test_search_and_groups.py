"""Near duplicates, components, top-k search, shards, tokens, WARC records and the language model."""

import base64
import gzip
import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adyield.llm import byte_bpe, katz, katz_corpus, near_duplicates, sharding, topk, warc
from adyield.llm.components import connected_components


def grouped(links, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(45)] + [(200, i) for i in range(201, 260)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = grouped(links, {n for link in links for n in link})
    assert found == {n: c for n, c in want.items() if n in found} and all(n in found or c == n for n, c in want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_need_few_stages(spark):
    """Every round runs over few rows at its end, so its stages decide how long it takes."""
    links = spark.createDataFrame([(1, i) for i in range(2, 40)], "a long, b long")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("components", "")
    connected_components(links)
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    spark.sparkContext.setJobGroup("others", "")
    assert len(stages) <= 30


def test_near_duplicates_equal_brute_force(spark):
    """Made-up families of copies with growing numbers of changed words, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(6):
        text = [rng.choice(words) for _ in range(60)]
        for copy in range(20):
            new = list(text)
            for _ in range(copy % 7):
                new[rng.randrange(60)] = rng.choice(words)
            rows.append((family * 100 + copy, " ".join(new)))
    rows += [(700, "one"), (701, "ONE"), (702, ""), (703, None), (704, " \n"), (705, "a b"), (706, "b a"), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, "lone text here", "x")], "doc_id long, text string, component_id string")
    found = near_duplicates.near_duplicate_groups(docs, words_per_shingle=2).collect()
    assert len(found) == len(rows) + 1
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = grouped(links, sets)
    for r in found:
        if r.doc_id is None:
            assert r.kept
        else:
            assert (r.component_id, r.n_shingles, r.kept) == (want[r.doc_id], len(sets[r.doc_id]), want[r.doc_id] == r.doc_id)


def test_top_k_equals_brute_force(spark):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1 + i % 3) for _ in range(6)] for i in range(300)}
    vectors |= {300 + i: vectors[0] for i in range(8)}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(900, None, "x"), (901, [1.0, None], "x"), (902, [math.inf] * 6, "x"), (903, [math.nan] * 6, "x"), (None, [1.0] * 6, "x"), (5, vectors[5], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").withColumn("vector", topk.whole_number_vector("embedding"))
    found = defaultdict(list)
    for r in topk.exact_top_k(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert found[q] == [(i, -s) for s, i in scores[:5]]
    assert topk.exact_top_k(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(6)
    texts = ["same text" * 5] * 300 + ["é" * rng.randint(1, 80) for _ in range(500)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1), (0, texts[0], 1)], "doc_id long, text string, size int")
    rows = sharding.shard_by_size(docs, 4, ranges=16).collect()
    assert len(rows) == len(texts) + 2
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * 161
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for t in texts) + 2 + 46
    assert sharding.shard_by_size(docs.limit(0), 4).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_cut_texts_give_the_ids_of_uncut_texts(ranks):
    encoding = byte_bpe.load_encoding(ranks)
    rng = random.Random(8)
    for _ in range(40):
        text = "".join(rng.choice(["ab", "Z9", "'s", " ", "  ", "\n", "é", "…", "12", "　", "\x1c", "don't"]) for _ in range(400))
        parts = list(byte_bpe.safe_parts(text, 20))
        assert "".join(parts) == text and len(parts) > 1
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    spaces = "a" + " " * 9000 + "b" + "\n" * 5000
    assert byte_bpe.encode_text(spaces, encoding).tolist() == encoding.encode_ordinary(spaces)
    assert encoding.decode_bytes(byte_bpe.encode_text(" " * 1_500_000 + "x", encoding).tolist()) == b" " * 1_500_000 + b"x"


def test_tokens_round_trip(spark, ranks):
    texts = ["", None, "Hello  world\n", "<|endoftext|> ünï", "x" * 100_000]
    ids = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", byte_bpe.encode("text", ranks).alias("ids"))
    rows = ids.select("i", "ids", byte_bpe.decode("ids", ranks).alias("raw")).orderBy("i").collect()
    assert [bytes(r.raw).decode() for r in rows] == [t or "" for t in texts] and rows[0].ids == rows[1].ids == []


def test_derivatives_refer_to_their_source(spark, scratch):
    page = "<html><head><title>A &amp; B</title><script>var x = '<p>';</script></head><body><p>One<br>two <b>three</b></p><a href='/next'>next</a></body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Long: a\r\n b\r\n\r\n{page}"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:ABC"
    record = f"{head}\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n".encode()
    rows = [(1, record), (2, None), (3, b"junk"), (4, record.replace(b"response", b"request")), (5, b"")]
    found = warc.build_derivatives(spark.createDataFrame(rows, "page_id long, record binary"), "page_id")
    by_type = {r.record_type: r for r in found.collect()}
    assert set(by_type) == {"metadata", "conversion"} and found.count() == 2
    assert by_type["conversion"].block == "One\ntwo three\nnext"
    for r in by_type.values():
        assert (r.page_id, r.refers_to, r.source_payload_digest) == (1, "<urn:x:1>", "sha1:ABC")
        assert r.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(r.block.encode()).digest()).decode()
    assert "http-header-X-Long: a b\r\n" in by_type["metadata"].block and "title: A & B\r\noutlink: /next\r\n" in by_type["metadata"].block
    warc.write_records(found.coalesce(1), f"{scratch}/warc")
    written = b"".join(open(f"{scratch}/warc/{f}", "rb").read() for f in os.listdir(f"{scratch}/warc") if f.startswith("part"))
    assert written.count(b"WARC/1.1\r\n") == 2 and written.endswith(b"\r\n\r\n")


def test_packed_chunked_and_endless_pages():
    """Made-up pages: packed, in chunks, cut off, wrongly labelled, and with a megabyte of tags that never end."""
    page = ("<title>T</title><p>" + " ".join(f"word{i}" for i in range(30_000)) + "<a title='x' href=/n>next</a>").encode()
    text = page.decode().split("<p>")[1].split("<a")[0] + "next"

    def derived(body, *headers):
        http = "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers]).encode() + b"\r\n\r\n" + body
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {len(http)}\r\n\r\n".encode()
        return [r["block"] for r in warc.derive(head + http)]

    packed, chunked = "Content-Encoding: gzip", "Transfer-Encoding: chunked"
    chunks = lambda body: b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[i:i + 999]), body[i:i + 999]) for i in range(0, len(body), 999)) + b"0\r\n\r\n"
    zipped = gzip.compress(page[:500]) + gzip.compress(page[500:])
    for body, *headers in (
        (page,), (zipped, packed), (chunks(page), chunked), (chunks(zipped), packed, chunked), (page, packed, chunked),
        (zlib.compress(page), "Content-Encoding: deflate"), (zlib.compress(page)[2:-4], "Content-Encoding: deflate"),
    ):
        about, shown = derived(body, *headers)
        assert shown == text and "title: T\r\noutlink: /n\r\n" in about
    broken = derived(gzip.compress(page, mtime=0)[:-9_000], packed)[1]
    assert len(broken) > 1_000 and text.startswith(broken)
    for tag in ("<a ", "<a href=", "<p ", "<title>", "<title ", "<!-- ", "</p"):
        start = time.process_time()
        assert len(derived(tag.encode() * (1_000_000 // len(tag)))) == 2
        assert time.process_time() - start < 3, tag


def test_language_model_is_normalised_and_counts_are_right(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(words[i:i + 30]) for i in range(0, 3000, 30)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    model = katz.train(docs)
    tokens = {r.w: r.p for r in model.tokens.collect()}
    assert sum(10**p for p in tokens.values()) + 10**model.unknown == pytest.approx(1)
    gains, totals = defaultdict(dict), Counter()
    for r in model.pairs.collect():
        gains[r.h][r.w] = 10**r.gain
    counts = Counter(t for text in texts for t in (text or "").split())
    totals.update({katz._token(w.encode()): n for w, n in counts.items()})
    totals[katz.START] = len(texts)
    weights = {r.h: 10**r.weight for r in model.contexts.collect()}
    for h, seen in gains.items():
        rest = 1 - sum(10 ** tokens[w] for w in seen)
        assert (sum(seen.values()) + weights[h] * rest) / (totals[h] + 1) == pytest.approx(1)

    new = spark.createDataFrame([(1, "w1 unheard w1", "x"), (2, None, "x")], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in katz.score(new, model).collect()}
    path = [katz.START, katz._token(b"w1"), katz._token(b"unheard"), katz._token(b"w1"), katz.END]
    want = 0.0
    for h, w in zip(path, path[1:]):
        p = gains[h][w] if w in gains[h] else weights.get(h, 1.0) * 10 ** tokens.get(w, model.unknown)
        want += math.log10(p / (totals[h] + 1))
    assert rows[1].score == pytest.approx(want) and (rows[1].n_tokens, rows[1].n_known) == (4, 3)
    assert rows[2].n_tokens == 1 and rows[2].score == pytest.approx(math.log10(gains[katz.START][katz.END] / (len(texts) + 1)))


def test_kept_counts_rise_on_a_corpus_with_copies(spark):
    """Made-up texts, a third of them stored four times."""
    rng = random.Random(12)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(30)) for _ in range(90)]
    docs = spark.createDataFrame([(t,) for t in texts + texts[:30] * 3], "text string")
    pairs = Counter()
    for text in texts + texts[:30] * 3:
        for h, w, n in zip(*katz.text_runs(text, 2)):
            pairs[h, w] += n
    kept = {pairs[r.h, r.w]: 10**r.gain for r in katz.train(docs).pairs.collect()}
    few = [kept[r] for r in range(1, katz.CUTOFF + 2)]
    assert few == sorted(few) and all(0 < k < r for r, k in enumerate(few[:-1], 1))
    for counts in ({1: 9}, {4: 9}, {1: 5, 2: 5, 3: 5}, {1: 1, 9: 400}):
        assert all(0 < share < 1 for share in katz.good_turing(counts))


def test_longer_runs_back_off_to_shorter_ones(spark):
    """Made-up texts, against a plain recursion; the first two new ones hold the same pairs in another order."""
    rng = random.Random(13)
    texts = ["a b a c a"] * 3 + [" ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(20)) for _ in range(120)]
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    counts = {1: Counter(), 2: Counter(), 3: Counter()}
    for text in texts:
        path = [katz.START] * 2 + [katz._token(w.encode()) for w in text.split()] + [katz.END]
        for i in range(2, len(path)):
            for size in counts:
                counts[size][tuple(path[i - size + 1:i + 1])] += 1
    shares = {size: katz.good_turing(Counter(c.values())) for size, c in counts.items()}
    after = defaultdict(list)
    for c in counts.values():
        for run in c:
            after[run[:-1]].append(run)

    def kept(run):
        c = counts[len(run)][run]
        return c * (shares[len(run)][c - 1] if c <= katz.CUTOFF else 1)

    def p(run):
        seen = after[run[:-1]]
        total = sum(counts[len(run)][r] for r in seen) + 1
        if run in seen:
            return kept(run) / total
        rest = total - sum(kept(r) for r in seen)
        if len(run) == 1:
            return rest / total
        return rest / total / (1 - sum(p(r[1:]) for r in seen)) * p(run[1:])

    new = ["a b a c a", "a c a b a", "w1 w1 w2 unheard w1 w3", texts[-1], ""]
    found = {r.doc_id: r.score for r in katz.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(new):
        path = [katz.START] * 2 + [katz._token(w.encode()) for w in text.split()] + [katz.END]
        assert found[i] == pytest.approx(sum(math.log10(p(tuple(path[k - 2:k + 1]))) for k in range(2, len(path))))
    assert found[0] > found[1] + 0.1


@pytest.mark.parametrize("order, block_tokens", [(2, 2_000_000), (3, 300)])
def test_blocks_score_like_the_tables_of_the_model(spark, order, block_tokens):
    """Made-up texts in one block or many, with copies, empty texts, a repeated id and rows without one."""
    rng = random.Random(14)
    texts = [" ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [None, "", " A\u00a0a  a", *["a b a c a"] * 30]
    rows = [(i, t, i % 10 != 0, "x") for i, t in enumerate(texts)] + [(7, "w1 w2 new", False, "x"), (None, "w1", None, "x"), (None, "w1 w1", False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean, score string")
    model = katz.train(docs.where("training"), order)
    want = {r.doc_id: r for r in katz.score(docs, model).collect()}
    found = katz_corpus.score_corpus(docs, order, block_tokens).collect()
    assert len(found) == len(want) == len(texts) + 1
    for r in found:
        same = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (same.n_tokens, same.n_known, model.n_tokens)
        assert (r.score, r.base_score) == pytest.approx((same.score, same.base_score))


def test_blocks_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, training boolean")
    rows = {r.doc_id: r for r in katz_corpus.score_corpus(docs).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[1].train_tokens, rows[1].score) == (3, 0, 0, 0.0) and rows[2].n_tokens == 1
    assert katz_corpus.score_corpus(docs.where("doc_id > 5")).count() == 0
