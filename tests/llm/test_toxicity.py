"""Toxicity scores separate held-out texts and cope with missing data."""

from __future__ import annotations

import random

import pytest

from netgauge.llm.toxicity import fit_toxicity, held_out, toxicity_scores, without_toxic


def made_up_rows(n: int = 900):
    """Invented texts; the toxic ones hold some of a few made-up insults."""
    r = random.Random(3)
    words = ["".join(r.choices("aeioumnrst", k=r.randint(2, 8))) for _ in range(500)]
    insults = ["zorkface", "blighthead", "grubnose"]
    rows = []
    for i in range(n):
        toxic = i % 8 == 0
        text = r.choices(words, k=r.choice([20, 80, 300]))
        for _ in range(3 * toxic):
            text[r.randrange(len(text))] = r.choice(insults)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (5000, "", "x"), (5000, "", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = toxicity_scores(docs, model).collect()
    assert len(got) == len(rows) + 3
    assert all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows}
    judged = [(r.score >= 0.7, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    assert len(judged) > 200
    assert sum(p != bool(y) for p, y in judged) <= 0.03 * len(judged)
    assert all(r.score < 0.5 for r in got if r.doc_id in (None, 5000))
    kept = without_toxic(docs, model).collect()
    assert len(kept) == sum(r.score < 0.7 for r in got) and kept[0].toxic == "x"


def test_without_toxic_examples_or_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, fit_toxicity(docs, none)).collect()] == pytest.approx([0, 0])
    assert toxicity_scores(docs.limit(0), fit_toxicity(docs.limit(0), none)).collect() == []


def test_a_third_of_the_ids_is_held_out(spark):
    import zlib

    ids = spark.range(300).withColumn("out", held_out("id")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in ids)
