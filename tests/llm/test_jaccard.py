"""The near-copy groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from netgauge.llm import jaccard
from netgauge.llm.graph import connected_components
from netgauge.llm.jaccard import jaccard_groups

SCHEMA = "doc_id long, text string, component string, n long"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    edges = [(a, b) for a, x in sets for b, y in sets
             if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y)]
    label = components([i for i, _ in sets], edges)
    return sorted((i, len(s), label[i]) for i, s in sets)


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Invented texts with families of edited copies, shared passages and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = r.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "one two three four", "one two three four five",
                               "É x y z w v", "é x y z w v", "a\x85b c\x0bd e f g", "a\x85b c d e f g", "same " * 300]
    for family in range(12):
        base = r.choices(vocabulary, k=r.choice([6, 20, 80, 200]))
        if family % 3 == 0:
            base += passage
        for _ in range(r.choice([1, 4, 9])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 2, len(base) // 30])):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append((" " if r.random() < 0.8 else " \n ").join(copy))
    r.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_groups_match_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_texts(seed)
        df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
        got = sorted(tuple(r) for r in jaccard_groups(df).collect())
        assert got == brute_force(rows)


def test_groups_match_all_pairs_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in jaccard_groups(docs).collect()) == brute_force(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a b c d e f g"
    df = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "only this one has no id")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard_groups(df).collect()), key=str)
    assert got == sorted([(3, 3, 3), (3, 3, 3), (None, 3, 3), (None, 2, None)], key=str)


def test_texts_just_below_the_threshold_do_not_become_all_pairs(spark, monkeypatch):
    # Invented texts: each is the same 200 words with four of them changed, so any two are two thirds alike.
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(80):
        changed = random.Random(i).sample(range(5, 195, 6), 4)
        rows.append((i, " ".join(f"x{i}" if at in changed else word for at, word in enumerate(base))))
    counts, keep = [], jaccard.keep

    def counted(df):
        kept = keep(df)
        if df.columns[:2] == ["a", "b"]:
            counts.append(kept.count())
        return kept

    monkeypatch.setattr(jaccard, "keep", counted)
    assert sorted(map(tuple, jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_force(rows)
    assert sum(counts) <= jaccard.LEADERS * jaccard.CHOSEN * len(rows) + 200, counts


def test_a_text_that_many_pairs_share_is_read_once(monkeypatch):
    hub = " ".join(f"w{i}" for i in range(200))
    near, far = [f"{hub} end{i}" for i in range(30)], " ".join(f"v{i}" for i in range(200))
    pairs = [(text, hub) for text in near] + [(far, hub), (hub, hub), (near[0], near[1]), (hub, far), (far, far), ("one", "one"), ("one", "two")]
    batch = pa.record_batch([pa.array(range(len(pairs))), pa.array(range(len(pairs))), *map(pa.array, zip(*pairs))], names=["a", "b", "a_text", "b_text"])
    read, shingle_sets = [], jaccard.shingle_sets
    monkeypatch.setattr(jaccard, "shingle_sets", lambda block, k: read.append(len(block)) or shingle_sets(block, k))
    widths = SimpleNamespace(value=np.zeros(1 << jaccard.COUNTER_BITS, np.uint8))
    stay = [i for out in jaccard._similar(5, 75, widths)(iter([batch, batch.slice(0, 0)])) for i in out["a"].to_pylist()]
    assert [pairs[i] for i in stay] == [*((text, hub) for text in near), (hub, hub), (near[0], near[1]), (far, far), ("one", "one")]
    assert sum(read) == 36 + 5


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
