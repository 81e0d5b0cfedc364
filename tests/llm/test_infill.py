"""Cuts equal those of Python's own strings, and every text comes back from its example."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from netgauge.llm.infill import Exceptions, document_infill, infill_examples, restored
from netgauge.llm.words import blocks


def by_characters(doc_id, text, percent=90, seed=1):
    """The same example, cut from a Python string."""
    text = text or ""
    if doc_id is None:
        return len(text), "plain", None, None, text
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: characters of one to four bytes, marks and parts of marks.
TEXTS = [None, "", "a", "é", "𝄞", "plain words", "naïve – 東京 𝄞𝄞 x", "holds <S> itself", "<P", "<<P", "S><M", "<M>", "\n\x00\n", "é" * 50,
         "wörd 東 " * 30_000]


def test_examples_equal_those_cut_from_strings(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 8)] + [(3, TEXTS[3], "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    got = infill_examples(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *by_characters(i, t), t or "") for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_other_marks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infill_examples(docs).collect() == []
    marks = ("[pre]", "[suf]", "[mid]")
    docs = spark.createDataFrame([(i, f"text <P> {i}") for i in range(40)], "doc_id long, text string")
    out = infill_examples(docs, percent=100, marks=marks).select("form", "output", restored(F.col("output"), F.col("form"), marks).alias("text"))
    rows = out.collect()
    assert sorted(r.text for r in rows) == sorted(f"text <P> {i}" for i in range(40))
    assert all(r.form != "plain" and "[mid]" in r.output for r in rows)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=1))
def test_places_convert_both_ways(texts):
    for block in blocks(pa.array(texts, pa.string())):
        found, text = Exceptions.of(block), block.data.tobytes().decode()
        begins = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert found.to_characters(begins).tolist() == list(range(len(text) + 1))
        assert found.to_bytes(np.arange(len(text) + 1)).tolist() == begins.tolist()


def test_every_document_comes_back(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = {r.doc_id: by_characters(r.doc_id, r.text) + (r.text or "",) for r in docs.collect()}
    got = document_infill(spark, small_dir).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(want)
    for r in got:
        n, form, prefix, middle, output, text = want[r.doc_id]
        assert tuple(r)[1:] == (n, form, prefix, middle, digest(output), digest(text))
