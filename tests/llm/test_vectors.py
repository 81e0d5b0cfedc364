"""Links and groups of vectors equal those of a double-precision comparison of all pairs."""

from __future__ import annotations

import numpy as np

from netgauge.llm.vectors import linked_pairs, near_vectors
from tests.llm.test_jaccard import components

SCHEMA = "vec_id long, embedding array<float>, label int, key string, n long"


def brute_force(rows):
    good = []
    for i, v, label in rows:
        x = np.array([np.nan if e is None else e for e in v], dtype=np.float64) if v is not None else np.zeros(0)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            good.append((i, x / np.linalg.norm(x), label))
    edges = [(a, b) for n, (a, x, k) in enumerate(good) for b, y, m in good[n + 1:] if k == m and len(x) == len(y) and x @ y >= 0.93]
    count = {}
    for a, b in edges:
        count[a] = count.get(a, 0) + 1
        count[b] = count.get(b, 0) + 1
    label = components([i for i, _, _ in rows], edges)
    return sorted((i, count.get(i, 0), label[i], label[i] == i) for i, _, _ in rows)


def made_up_vectors(seed=1):
    r = np.random.default_rng(seed)
    rows = []
    for family in range(40):
        base = r.normal(size=16)
        for _ in range(r.integers(1, 12)):
            rows.append(((base + r.normal(size=16) * r.choice([0, 0.1, 0.25, 0.4])).astype(np.float32).tolist(), int(family % 3)))
    rows += [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([1.0] * 15 + [None], 1), ([float("inf")] + [1.0] * 15, 1),
             ([], 1), (rows[0][0], None), ([1.0] * 8, 0), ([1e-30] * 16, 2), ([1e30] * 16, 2)]
    order = r.permutation(len(rows))
    return [(int(i) + 1, *rows[j]) for i, j in enumerate(order)]


def test_matches_all_pairs_in_one_and_in_many_blocks(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame([(i, v, k, "x", 1) for i, v, k in rows], SCHEMA)
    assert sorted(map(tuple, near_vectors(df).collect())) == brute_force(rows)
    assert sorted(map(tuple, near_vectors(df, block_rows=16).collect())) == brute_force(rows)


def test_no_pair_at_the_threshold_is_lost():
    r = np.random.default_rng(2)
    a = r.normal(size=(300, 1500))
    b = a[:200] + r.normal(size=(200, 1500)) * 0.4
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    exact = np.einsum("ij,ij->i", a[:200], b)
    threshold = float(np.sort(exact)[100])
    i, j = linked_pairs(a, b, threshold)
    assert {(k, k) for k in np.flatnonzero(exact >= threshold)} <= set(zip(i.tolist(), j.tolist()))


def test_empty_table_and_rows_without_ids(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    df = spark.createDataFrame([(None, [1.0, 0.0], 1), (2, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_vectors(df).collect()), key=str) == sorted([(None, 0, None, True), (2, 0, 2, True)], key=str)
