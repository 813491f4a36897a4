"""Stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def test_documents_without_an_id_are_removed_too(spark, scratch):
    rng = random.Random(5)
    copied, leaked, lone, other = (" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(4))
    rows = [(None, copied), (None, copied), (None, leaked), (3, other), (None, other), (None, lone), (None, ""), (None, ""), (4, None)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    key = lambda r: (r[0] or 0, r[1] or "")
    want = [(None, copied), (None, leaked), (3, other), (None, lone), (None, ""), (None, ""), (4, None)]
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=key) == sorted(want, key=key)

    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=key) == sorted((r for r in rows if r[1] != leaked), key=key)
