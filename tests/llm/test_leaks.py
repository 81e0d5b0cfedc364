"""Copied and reworded benchmark items are found, clean documents are not."""

from __future__ import annotations

import random

from netgauge.llm.leaks import benchmark_leaks

DOCS = "doc_id long, text string, item_id string, cosine int"


def made_up_rows():
    """Invented documents, some of which hold an invented benchmark item, whole or reworded."""
    r = random.Random(21)
    common = ["the", "of", "and", "to", "in", "it", "is"]
    word = lambda: r.choice(common) if r.random() < 0.5 else "".join(r.choices("abcdefghijklmn", k=r.randint(3, 9)))
    text = lambda n: [word() for _ in range(n)]
    items = [(i, text(r.choice([15, 30, 59]))) for i in range(30)]
    docs, planted = [], set()
    for i in range(400):
        own = text(r.choice([20, 200, 900]))
        if i % 10 == 0:
            item, passage = r.choice(items)
            passage = list(passage)
            if i % 20 == 0:
                passage[len(passage) // 3] = "reworded"
                passage.insert(len(passage) // 2, "indeed")
            at = r.randrange(len(own) + 1)
            own = own[:at] + passage + own[at:]
            planted.add((i, item))
        docs.append((i, " ".join(own)))
    return docs, [(i, " ".join(t)) for i, t in items], planted


def test_finds_planted_items_only(spark):
    docs, items, planted = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs] + [(None, None, "x", 1), (900, "", "x", 1)], DOCS)
    benchmark = spark.createDataFrame(items + [(None, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(df, benchmark).collect()}
    assert found <= planted
    assert len(found) >= 0.95 * len(planted)


def test_finds_copies_of_any_of_a_thousand_items(spark):
    """All texts are invented for the test."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdefghijklmn", k=r.randint(2, 9))) for _ in range(6000)]
    often = [1 / (i + 10) for i in range(len(vocabulary))]
    text = lambda n: " ".join(r.choices(vocabulary, often, k=n))
    items = [(i, text(r.randint(15, 59))) for i in range(1000)]
    docs = [(i, f"{text(r.randint(5, 150))} {items[i][1] if i < 1000 else ''} {text(60)}") for i in range(1500)]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert all(0.35 <= row.cosine <= 1 for row in rows)
    found, planted = {(row.doc_id, row.item_id) for row in rows}, {(i, i) for i in range(1000)}
    assert len(found & planted) == 1000
    # Frequent words of a short item may stand in another text by chance.
    assert len(found - planted) <= 5


def test_finds_an_item_that_many_documents_hold(spark):
    """All texts are invented for the test."""
    r = random.Random(8)
    text = lambda n: " ".join("".join(r.choices("abcdefghijklmn", k=r.randint(2, 9))) for _ in range(n))
    for n_docs, n_words in ((300, 15), (300, 50), (10, 30)):
        item = text(n_words)
        docs = [(i, f"{text(r.randint(5, 90))} {item if i % 3 == 0 else ''} {text(60)}") for i in range(n_docs)]
        found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([(1, item), (2, text(30))], "item_id long, text string"))
        assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(i, 1) for i in range(0, n_docs, 3)]


def test_finds_long_items(spark):
    """All texts are invented for the test."""
    r = random.Random(9)
    text = lambda n: ["".join(r.choices("abcdefghijklmn", k=r.randint(2, 9))) for _ in range(n)]
    items = [(i, text(n)) for i, n in enumerate([150, 300, 600, 1500] * 5)]
    docs = [(i, " ".join(text(r.randint(5, 90)) + items[i][1] + text(60))) for i in range(20)]
    # A part of an item is not the item.
    docs += [(100 + i, " ".join(text(50) + items[i][1][:60] + text(50))) for i in range(20)]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(i, i) for i in range(20)]


def test_all_documents_shape_the_latent_space(spark):
    """Ids say nothing about texts, so they can't change a similarity.  All texts are invented for the test."""
    r = random.Random(12)
    vocabulary = ["".join(r.choices("abcdefghijklmn", k=r.randint(3, 9))) for _ in range(1500)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    items = [(i, text(20)) for i in range(40)]
    texts = [f"{text(12)} {items[i][1] if i < 40 else ''}" for i in range(12_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = []
    for shift in (0, 1_000_000):
        docs = spark.createDataFrame([(i + shift, t) for i, t in enumerate(texts)], "doc_id long, text string")
        rows = benchmark_leaks(docs, benchmark, rank=24).collect()
        found.append({(row.doc_id - shift, row.item_id): row.cosine for row in rows})
    assert len(found[0]) >= 30
    assert found[0].keys() == found[1].keys()
    assert all(abs(found[0][pair] - found[1][pair]) < 1e-3 for pair in found[0])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words stand here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert benchmark_leaks(docs, none).collect() == []
    assert benchmark_leaks(docs.limit(0), items).collect() == []
