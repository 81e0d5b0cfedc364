"""Phrases, counts and scores equal those of a count of all runs in plain Python."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from netgauge.llm import collocations as mod
from netgauge.llm.collocations import Automaton, Runs, collocations
from netgauge.llm.graph import store


def by_counting(rows, least, most=2000, longest=5, absorbed=100):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= absorbed * count[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, left, right = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_texts(seed=3, texts=300):
    """Invented word sequences with set phrases, odd gaps, other scripts and repeated rows."""
    r = np.random.default_rng(seed)
    vocabulary = ["a", "B", "the", "of", "Über", "東京", "x-y", "<d>", "e f", "Q"]
    phrases = ["New York City", "as a matter of fact", "one two three four five six", "the the the the", "東京 the"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "; ", "\x0b", " ! ", " "]
    rows = [(None, None), ("en", ""), ("en", " .,. "), ("", "the of the of"), ("und", "the of"), (None, "The Of The"), ("en", "the " * 4000)]
    for _ in range(texts):
        parts = []
        for _ in range(r.integers(1, 60)):
            parts += [str(r.choice(phrases if r.random() < 0.2 else vocabulary)), str(r.choice(gaps))]
        rows.append((["en", "de", None][r.integers(3)], "".join(parts)))
    return rows + rows[20:40] * 3


def test_equals_a_count_of_all_runs(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    for least, most, absorbed in ((5, 2000, 100), (20, 7, 100), (3, 50, 60)):
        got = collocations(docs, least=least, most=most, absorbed=absorbed)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == by_counting(rows, least, most, absorbed=absorbed)


def test_words_that_name_another_language(spark):
    # Made-up texts in which each language's code is a word of the other.
    rows = [("es", "la casa de la luna"), ("de", "es war so"), ("de", "so es war")] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, collocations(docs, least=3).collect())) == by_counting(rows, 3)


def test_empty_tables(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations(spark.createDataFrame([("en", None), (None, "")], schema), least=1).collect() == []


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    big = 3_000_000_007
    counts = spark.createDataFrame([("en", "x y", 2, big), ("en", "x", 1, big * 2 + 1), ("en", "y", 1, big + 5)], "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 10 ** 14 + 7)], "lang string, total long")
    monkeypatch.setattr(mod, "phrase_counts", lambda *_: (counts, totals))
    assert [r.score for r in collocations(counts).collect()] == [1000 * big * (10 ** 14 + 7) // ((2 * big + 1) * (big + 5))]


def test_rare_runs_of_frequent_pairs_stay_behind(spark, monkeypatch):
    # Invented text: each pair of eight words stands some 60 times, each run of three some 8 times.
    text = " ".join(np.random.default_rng(1).choice(list("abcdefgh"), 4000))
    kept = {}
    monkeypatch.setattr(mod, "store", lambda df, label: kept.setdefault(label, store(df, label)))
    rows = [("en", text), ("en", "x y z " * 40), (None, None)]
    got = collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1), least=30)
    assert sorted(map(tuple, got.collect())) == by_counting(rows, 30)
    longer = set()
    for row in kept["phrases"].where("range is not null").collect():
        made = Automaton(np.frombuffer(row["first"], "<i4"), np.frombuffer(row["edges"], mod._EDGE))
        for runs, _, _ in list(made.phrases(5))[2:]:
            longer |= {"".join(["", *row["words"]][w] for w in run) for run in runs.tolist()}
    assert longer == {run[:n] for run in ("xyzxy", "yzxyz", "zxyzx") for n in (3, 4, 5)}


def test_texts_of_few_words(spark):
    for text in ("a", "a b", "a b c", "a b c d"):
        rows = [("en", text)]
        docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
        assert sorted(map(tuple, collocations(docs, least=1).collect())) == by_counting(rows, 1)


def test_automaton_keeps_runs_and_shares_endings():
    r = np.random.default_rng(5)
    gathered = Runs(4)
    want = Counter()
    for _ in range(50):
        runs = r.integers(1, 5, (40, 4)) * (np.arange(4) < r.integers(1, 5, (40, 1)))
        gathered.add(runs, np.ones(40, np.int64))
        want.update(map(tuple, runs.tolist()))
    made = Automaton.of(*gathered.merge())
    got = Counter()
    for size, (runs, count, ends) in enumerate(made.phrases(4), 1):
        got.update({tuple(p): int(n) for p, n in zip(runs.tolist(), ends) if n})
        starts = Counter()
        for p, n in want.items():
            if p[size - 1]:
                starts[p[:size]] += n
        assert {tuple(p[:size]): int(n) for p, n in zip(runs.tolist(), count)} == starts
    assert got == want
    twice = Automaton.of(np.array([[1, 3, 4, 0], [2, 3, 4, 0]]), np.array([7, 7]))
    assert len(twice.edges) == 4


def test_merging_holds_runs_twice_at_most():
    tracemalloc.start()
    try:
        gathered = Runs(6)
        for seed in range(4):
            gathered.add(np.random.default_rng(seed).integers(1, 1 << 40, (50_000, 6)), np.ones(50_000, np.int64))
        runs, _ = gathered.merge()
        assert tracemalloc.get_traced_memory()[1] < 2.8 * runs.nbytes
    finally:
        tracemalloc.stop()
