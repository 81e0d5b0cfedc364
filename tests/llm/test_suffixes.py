"""Removed bytes equal those of a scan over every string of every document."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from netgauge.llm.suffixes import _anchor_rows, _repeats, remove_repeats

SCHEMA = "doc_id long, text string, lead string, rank long"


def brute_force(rows, length=50):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for p in range(len(b) - length + 1):
            s = b[p:p + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, b in data:
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if first[b[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        spans, p = [], 0
        while p < len(b):
            q = p
            while q < len(b) and gone[q] == gone[p]:
                q += 1
            if gone[p]:
                spans.append((p, q))
            p = q
        out.append((i, len(b), bytes(x for x, g in zip(b, gone) if not g), spans))
    return sorted(out)


def result(df):
    return sorted((r[0], r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in remove_repeats(df).collect())


def made_up_texts(seed):
    """Invented texts that share strings of about 50 bytes, and odd ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé日", k=r.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (9, 12, 14, 60, 300)]
    rows = [None, "", "x", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 100, "ab" * 130, passages[4], passages[4]]
    for _ in range(60):
        own = text(r.choice([3, 20, 100]))
        shared = r.choice(passages)
        cut = r.randrange(len(shared))
        rows.append(own[:r.randrange(len(own) + 1)] + shared[cut // 3:] + own)
        exact = passages[3][10:10 + r.choice([48, 49, 50, 51, 70])]
        rows.append(text(4) + exact + text(4))
    r.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_matches_brute_force(spark):
    for seed in (1, 2, 3):
        rows = made_up_texts(seed)
        assert result(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)) == brute_force(rows)


def test_matches_brute_force_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert result(docs) == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_a_passage_that_spans_pieces_and_buckets(spark, monkeypatch):
    passage = "one passage that every single document of this made-up table holds in full length"
    rows = [(i, f"{i * 7919} {passage} {i * 104729}") for i in range(3000)]
    monkeypatch.setattr("netgauge.llm.suffixes._PIECE", 100)
    assert result(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)) == brute_force(rows)


def test_a_frequent_lead_with_many_continuations(spark):
    """Invented lines, each behind the same indentation and in several documents."""
    r = random.Random(6)
    lines = [" " * 14 + "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=38)) for _ in range(150)]
    # A number of its own before each line keeps windows from reaching over two lines.
    rows = [(i, "\n".join(f"{r.random()}\n{line}" for line in r.sample(lines, 6))) for i in range(600)]
    got, expected = result(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)), brute_force(rows)
    assert sum(len(row[2]) for row in got) == sum(len(row[2]) for row in expected)
    assert got == expected


def test_suffixes_under_a_lead_of_several_buckets_are_compared_again():
    """Invented words behind one lead of eight spaces, which fills buckets 0 to 3."""
    tails = [f"{i:02} is how this made-up line of text goes on until its end" for i in range(20)]
    rows = [(bucket, 10 * bucket + 1, " " * 8 + tail) for bucket in range(4) for tail in tails]
    piece = pa.table({"bucket": pa.array([b for b, _, _ in rows], pa.int32()), "rank": [k for _, k, _ in rows],
                      "row_key": [k for _, k, _ in rows], "start": pa.array([0] * 80, pa.int32()),
                      "skip": pa.array([0] * 80, pa.int32()), "segment": pa.array([t.encode() for _, _, t in rows], pa.binary())})
    sent_on = _repeats(piece, 50, True)
    places = {}
    for row in sent_on.to_pylist():
        places.setdefault(row["segment"], []).append(row["place"])
    assert len(places) == 20
    assert all(len(p) == 4 and len(set(p)) == 1 for p in places.values())


def test_anchors_take_five_bytes_each():
    texts = pa.array([t for _, t in made_up_texts(4)])
    batch = pa.record_batch([pa.array(range(len(texts))), texts], names=["row_key", "text"])
    values = [v for rows in _anchor_rows(50)(iter([batch])) for v in rows["anchor"].to_pylist()]
    assert values and 0 <= min(values) and max(values) < 1 << 40


def test_anchors_that_fall_together_change_nothing(spark, monkeypatch):
    # Sixteen values for all anchors, so that nearly every text shares each with others.
    monkeypatch.setattr("netgauge.llm.suffixes._ANCHOR", np.uint64(15))
    rows = made_up_texts(5)
    assert result(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)) == brute_force(rows)


def test_empty_table_and_repeated_ids(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a text of over fifty bytes that appears under one id twice, and once without an id"
    got = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (1, len(text)), (1, len(text))]
