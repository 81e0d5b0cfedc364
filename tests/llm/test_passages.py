"""Shared passages are found at their place, and clean documents are left alone."""

from __future__ import annotations

import random
import re

import numpy as np

from netgauge.llm.passages import chains, common_length, repeated_passages, without_repeated_passages

SCHEMA = "doc_id long, text string, row string, place int"


def made_up_rows():
    """Invented documents; some hold a passage of an earlier one, whole or with words changed."""
    r = random.Random(11)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(3000)]
    text = lambda n: r.choices(vocabulary, k=n)
    passages = [text(n) for n in (51, 60, 90, 400)]
    rows, expected = [], {}
    for i in range(160):
        own = text(r.choice([0, 5, 100, 500]))
        if i % 4 == 0:
            which = r.randrange(4)
            passage = list(passages[which])
            if i % 8 == 0 and which:
                for at in range(20, len(passage) - 20, 25):
                    passage[at] = "changed"
            cut = r.randrange(len(own) + 1)
            if any(w == which for w, _ in expected.values()):
                expected[i] = (which, " ".join(passage))
            else:
                expected[i] = (which, None)
            own = own[:cut] + passage + own[cut:]
        rows.append((i, " ".join(own)))
    return rows, {i: p for i, (_, p) in expected.items() if p}


def test_finds_planted_passages_and_nothing_else(spark):
    rows, expected = made_up_rows()
    odd = [(900, None), (901, ""), (902, "the " * 400), (None, "a b c")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows + odd], SCHEMA)
    found = {}
    for p in repeated_passages(df).collect():
        assert p.source_id < p.doc_id
        found.setdefault(p.doc_id, []).append(dict(rows)[p.doc_id].encode()[p.start:p.end].decode())
    assert set(found) == set(expected)
    for i, passage in expected.items():
        longest = max(found[i], key=len)
        assert abs(len(longest.split()) - len(passage.split())) <= 6, (i, longest, passage)
    cut = {r.doc_id: r.text for r in without_repeated_passages(df).collect()}
    assert len(cut) == len(rows) + len(odd)
    for i, text in rows + odd:
        if i not in expected:
            assert cut[i] == text
        else:
            assert len(cut[i].split()) <= len(text.split()) - len(expected[i].split()) + 12


def test_empty_table_and_repeated_rows(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(f"w{i}" for i in range(80))
    df = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id long, text string")
    assert [(r.doc_id, r.source_id, r.n_words) for r in repeated_passages(df).collect()] == [(2, 1, 80)] * 2
    assert sorted(r.text for r in without_repeated_passages(df).collect()) == ["", "", text]


def test_common_length_matches_a_table():
    r = random.Random(4)
    for _ in range(200):
        a, b = (r.choices(range(6), k=r.randint(0, 30)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_length(a, b) == best[-1, -1]


def test_chains_run_forward_in_both_texts():
    x = np.array([0, 10, 20, 300, 40, 50])
    y = np.array([5, 15, 25, 8, 47, 57])
    found = chains(x, y)
    assert [(0, 5, 25), (40, 47, 15)] in found
    assert [(300, 8, 5)] in found


def test_finds_passages_with_every_tenth_word_changed(spark):
    r = random.Random(5)
    text = lambda n: [f"w{r.randrange(20_000)}" for _ in range(n)]
    rows, length = [], {}
    for i in range(120):
        passage = text(60 if i % 2 else 100)
        changed = [f"other{r.random()}" if at % 10 == i % 10 else w for at, w in enumerate(passage)]
        rows += [(i, " ".join(text(40) + passage + text(40))), (1000 + i, " ".join(text(70) + changed + text(10)))]
    found = {(p.doc_id, p.source_id) for p in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= {(1000 + i, i) for i in range(120)}
    assert len(found) >= 108


def test_finds_whole_copies_whose_halves_stand_in_earlier_texts(spark):
    r = random.Random(6)
    text = lambda n: [f"w{r.randrange(20_000)}" for _ in range(n)]
    rows = []
    for i in range(60):
        left, right = text(30), text(30)
        for step, middle in enumerate((left, right, left + right, left + right)):
            rows.append((1000 * step + i, " ".join(text(20) + middle + text(20))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((p.doc_id, p.source_id, p.n_words) for p in found) == [(3000 + i, 2000 + i, 60) for i in range(60)]


def test_finds_copies_where_earlier_texts_hold_nearly_all_of_them(spark):
    r = random.Random(8)
    text = lambda n: [f"w{r.randrange(20_000)}" for _ in range(n)]
    rows = []
    for i in range(40):
        passage = text(50)
        # Each part is too short to be a passage, and together they hold every seed of the whole.
        for step, part in enumerate((passage[:46], passage[4:], passage[2:48], passage, passage)):
            rows.append((1000 * step + i, " ".join(text(20) + part + text(20))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((p.doc_id, p.source_id, p.n_words) for p in found) == [(4000 + i, 3000 + i, 50) for i in range(40)]


def test_very_long_texts_and_distant_beginnings(spark):
    r = random.Random(7)
    words = [f"w{r.randrange(50_000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(1, " ".join(words)), (2, "new " + " ".join(words))], "doc_id long, text string")
    assert [(p.start, p.n_words) for p in repeated_passages(df).collect()] == [(4, 60_000)]


def test_rows_carry_their_text_once_while_passages_are_cut(spark):
    text = " ".join(f"w{i}" for i in range(60))
    cut = without_repeated_passages(spark.createDataFrame([(1, text, "a", 0), (2, text, "b", 1)], SCHEMA))
    assert sorted(map(tuple, cut.collect())) == [(1, text, "a", 0), (2, "", "b", 1)]
    structs = re.findall(r"struct\(([^()]*)\) AS row#", cut._jdf.queryExecution().optimizedPlan().toString())
    assert structs and not any("text" in fields for fields in structs)
