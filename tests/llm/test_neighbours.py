"""Neighbours are compared with those of a double-precision search through all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from netgauge.llm.neighbours import graph_search, nearest_embeddings, nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id int"


def all_distances(rows, asks, k=10):
    """(query, rank, id, score) by comparing each query with every vector."""
    good = {}
    for i, v in rows:
        x = None if i is None or v is None or None in v else np.array(v, dtype=np.float32).astype(np.float64)
        if x is not None and len(x) and np.isfinite(x).all() and x.any():
            good[i] = min(good.get(i, tuple(x)), tuple(x))
    out = []
    for q, x in good.items():
        if asks(q):
            near = sorted((float(np.sqrt(((np.array(x) - np.array(y)) ** 2).sum())), i) for i, y in good.items() if i != q and len(y) == len(x))
            out += [(q, n, i, round(d, 9)) for n, (d, i) in enumerate(near[:k], 1)]
    return sorted(out)


def got(df):
    return sorted((q, n, i, round(d, 9)) for q, n, i, d in df.collect())


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA)


def test_odd_rows_copies_and_ties(spark):
    r = np.random.default_rng(4)
    base = [r.normal(size=8).astype(np.float32).tolist() for _ in range(30)]
    rows = [(i, base[i % 30]) for i in range(90)] + [(100 + i, base[0]) for i in range(60)]
    rows += [(200, None), (205, [0.0] * 8), (210, [float("nan")] * 8), (215, [1.0] * 7 + [None]), (220, [float("inf")] * 8), (225, []),
             (None, base[1]), (230, [1.0, 2.0]), (235, [1.0, 2.5]), (5, base[5]), (10, base[11]), (240, [1e30] * 8), (245, [1e-30] * 8)]
    asks = lambda i: i % 5 == 0
    assert got(nearest_neighbours(table(spark, rows), F.col("vec_id") % 5 == 0)) == all_distances(rows, asks)


def test_empty_and_tiny_tables(spark):
    assert nearest_neighbours(table(spark, []), F.col("vec_id") >= 0).collect() == []
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])]
    assert got(nearest_neighbours(table(spark, rows), F.col("vec_id") < 3)) == all_distances(rows, lambda i: i < 3)
    assert nearest_neighbours(table(spark, rows[:1]), F.lit(True)).collect() == []


def test_search_finds_what_blocks_and_rounds_missed(spark):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=24).astype(np.float32).tolist()) for i in range(3000)]
    points = spark.createDataFrame(rows, "point long, vector array<double>")
    graph = neighbour_graph(points, links=12, tables=3, block_rows=256, meeting=24)
    starts = spark.range(0, 3000, 50).select(F.col("id").alias("query"))
    found = graph_search(points, graph, starts, beam=96).where("point <> query").collect()
    want = all_distances(rows, lambda i: i % 50 == 0)
    near = {(f.query, f.point) for f in found}
    assert sum((q, i) in near for q, _, i, _ in want) >= 0.9 * len(want)


def test_most_true_neighbours_of_the_embeddings_are_found(spark, medium_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found, want = got(nearest_embeddings(spark, medium_dir)), all_distances(rows, lambda i: i % 100 == 0)
    assert len(found) == len(want) and len(set(found) & set(want)) >= 0.9 * len(want)
