"""Quality and toxicity models, license scans and decontamination on small made-up texts."""

import random

import pytest

from adyield.llm import decontamination, licenses, quality, toxicity
from pyspark.sql import functions as F

WORDS = "river stone market window garden letter paper morning station bridge silver animal".split()
DOCS = "doc_id long, text string, score string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: good prose, shouted junk, and texts with made-up insults; odd rows at the end."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        text = prose(rng, rng.randint(20, 60))
        bad, toxic = i % 4 == 0, i % 5 == 0
        if bad:
            text = " ".join(w.upper() + "!!" for w in text.split())
        if toxic:
            text += " zorbak " + rng.choice(["zorbaks", "zorbakly", "zorbakish"])
        rows.append((i, text, "x"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(None, "stone", None), (900, None, None), (901, "", "y"), (902, "word " * 50_000, "y"), (3, rows[3][1], "x")]
    labels += [(None, 1, 0), (5, None, None), (7, 1, 0)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_separates_held_out_documents(corpus):
    docs, labels = corpus
    model = quality.train_quality_model(docs, labels.where("doc_id % 3 != 0 or doc_id is null"))
    rows = docs.select("doc_id", quality.quality_score("text", model).alias("s")).collect()
    assert len(rows) == docs.count() and all(0 <= r.s <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 0]
    assert sum((r.s >= 0.7) == (r.doc_id % 4 != 0) for r in held) >= 0.97 * len(held)


def test_severity_knows_unseen_endings_and_stays_ordered(corpus, spark):
    docs, labels = corpus
    model = toxicity.train_severity_model(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    texts = ["stone zorbakness river", "stone river", "zorbak zorbak zorbaks zorbakly zorbak", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity.severity("text", model).alias("s")).orderBy("i").collect()
    assert [r.s.toxic for r in rows] == [1, 0, 1, 0, 0]
    assert rows[2].s.severity >= rows[0].s.severity > rows[1].s.severity


def test_models_without_labels_or_documents(corpus, spark):
    docs, labels = corpus
    model = quality.train_quality_model(docs, labels.limit(0))
    assert docs.select(quality.quality_score("text", model).alias("s")).distinct().collect()[0].s == pytest.approx(0.5)
    mild = toxicity.train_severity_model(docs, labels.limit(0))
    assert docs.where(toxicity.severity("text", mild)["toxic"] == 1).count() == 0
    assert docs.limit(0).select(quality.quality_score("text", model)).count() == 0


def test_license_phrases_templates_and_places():
    found = licenses.scan_text("x CC-BY and\nAll Rights, reserved. cc by")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (9, 3, 1, 7)
    assert found["base_labels"] == "cc-by,reserved"
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"
    assert licenses.scan_text(text)["labels"] == "mit-opening"
    assert licenses.scan_text(text.replace("free of charge", "for a fee"))["labels"] == ""
    assert licenses.scan_text("Licensed under the Apache License, Version 2.0")["score"] == 1.0
    assert licenses.scan_text(None)["n_words"] == licenses.scan_text("")["n_words"] == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_only_whole_licenses_get_their_label():
    """The changes to the license texts are made up."""
    for label, text in {"mit": MIT, "isc": ISC, "bsd": BSD}.items():
        found = licenses.scan_text(text)
        assert (found["labels"], found["score"]) == (label, 1.0)
        for changed in (text.replace("IN NO EVENT", "IN ANY EVENT"), text[:text.index("AS IS")]):
            assert licenses.scan_text(changed)["labels"] == f"{label}-opening"
        assert licenses.scan_text(f"{text} {text[:400]}")["labels"] == f"{label},{label}-opening"
    for old, new in {"conditions:": "conditions: The Software shall not be used for war.", "AND NONINFRINGEMENT": "AND"}.items():
        assert licenses.scan_text(MIT.replace(old, new))["labels"] == "mit-opening"
    assert licenses.scan_text(MIT.replace("NONINF", "NON-INF"))["labels"] == "mit"


def test_license_scan_of_odd_rows(corpus):
    docs, _ = corpus
    rows = docs.select("doc_id", licenses.scan_licenses("text").alias("f")).collect()
    assert len(rows) == docs.count() and all(r.f.first_word is None and r.f.labels == "" for r in rows)


def edit_distance_in(pattern, text):
    """The smallest edit distance of pattern to any part of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != c), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choice("ab c") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("ab c") for _ in range(rng.randint(1, 30)))
        limit = rng.randint(0, len(pattern) - 1)
        best, found = edit_distance_in(pattern, text), decontamination.closest_end(pattern, text, limit)
        assert (found[0] if found else None) == (best if best <= limit else None)


def test_items_with_edits_are_found(spark):
    rng = random.Random(9)
    item = prose(rng, 30)
    edited = item.replace("river", "rivers", 1).replace("stone", "stome", 1)
    docs = [(1, "Before. " + item + " After."), (2, prose(rng, 80) + edited.upper()), (3, prose(rng, 200)), (4, None), (5, ""), (None, item), (1, "Before. " + item + " After.")]
    bench = [(7, item), (7, item), (8, None), (9, ""), (None, item)]
    found = decontamination.contaminated_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 7), (1, 7), (1, 7), (2, 7)]
    exact = next(r for r in found if r.doc_id == 1)
    assert (exact.distance, exact.first_word, exact.last_word) == (0, 1, 30)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0
