"""Nearest neighbours by greedy search in a graph that a descent has built.

The graph links each vector with its nearest ones as far as they are known.  A few
random partitions into blocks of similar vectors give the first links.  Then,
as neighbours of a neighbour are likely neighbours too, each round compares those
that meet at a vector and keeps the nearest (Dong et al., 2011).

A query walks the graph from its own vector: it keeps the nearest vectors seen so
far, looks at the links of those not looked at yet, and ends when none is nearer.

Equal vectors are one point of the graph, so a large group of copies can't fill
the links around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netgauge.llm.graph import keep

# Vectors that fix where the random partitions are cut; all vectors are partitioned.
FITTED_ON = 10_000
_LINKS = "point long, others array<long>, squares array<float>"
_GROUPS_AT_ONCE = 1024


def _lists(owner: np.ndarray, other: np.ndarray, square: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest others of each owner, each once."""
    order = np.lexsort((square, other, owner))
    owner, other, square = owner[order], other[order], square[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])
    owner, other, square = owner[new], other[new], square[new]
    order = np.lexsort((other, square, owner))
    owner, other, square = owner[order], other[order], square[order]
    near = np.arange(len(owner)) - np.searchsorted(owner, owner) < most
    owner, other, square = owner[near], other[near], square[near]
    point, first = np.unique(owner, return_index=True)
    offsets = pa.array(np.append(first, len(owner)).astype(np.int32))
    return pa.record_batch([pa.array(point), *(pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (other, square.astype(np.float32)))],
                           names=["point", "others", "squares"])


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and y, also of stacks of such matrices."""
    x, y = x.astype(np.float32), y.astype(np.float32)
    length = lambda v: np.einsum("...ij,...ij->...i", v, v)
    return np.maximum(length(x)[..., :, None] + length(y)[..., None, :] - 2 * x @ np.swapaxes(y, -1, -2), 0)


def _coded(cuts: dict[int, tuple[np.ndarray, np.ndarray]], tables: int, largest: float):
    """Each vector once for each random partition, with the block it falls into, in half precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, vectors = batch["point"].to_numpy(), batch["vector"]
            size = vectors.value_lengths().to_numpy()
            for length in np.unique(size):
                own = np.flatnonzero(size == length)
                rows = vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), length) / largest
                small = [r.tobytes() for r in rows.astype(np.float16)]
                planes, middle = cuts.get(int(length), (np.zeros((length, 0)), np.zeros(0)))
                side = (rows @ planes > middle).reshape(len(own), tables, -1)
                code = side @ (1 << np.arange(side.shape[2], dtype=np.int64))
                for table in range(tables):
                    yield pa.record_batch(
                        [pa.array(points[own]), pa.array(np.full(len(own), length, np.int32)), pa.array(np.full(len(own), table, np.int32)),
                         pa.array(code[:, table]), pa.array(small, pa.binary())], names=["point", "size", "table", "code", "vector"])

    return run


def _within_block(most: int):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        points = np.concatenate([p["point"].to_numpy() for p in parts])
        rows = np.frombuffer(b"".join(v.as_buffer() for p in parts for v in p["vector"]), np.float16).reshape(len(points), -1)
        for at in range(0, len(rows), _GROUPS_AT_ONCE):
            square = _squares(rows[at:at + _GROUPS_AT_ONCE], rows)
            here = np.arange(len(square))
            square[here, at + here] = np.inf
            nearest = min(most, len(rows) - 1)
            if nearest:
                found = np.argpartition(square, nearest - 1, axis=1)[:, :nearest]
                yield _lists(np.repeat(points[at:at + len(here)], nearest), points[found].ravel(), np.take_along_axis(square, found, 1).ravel(), most)

    return run


def _nearest(most: int):
    """Merge lists of links and keep the nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(batch["point"].to_numpy(), batch["others"].value_lengths().to_numpy())
            yield _lists(owner, batch["others"].flatten().to_numpy(), batch["squares"].flatten().to_numpy(), most)

    return run


def _meet(most: int):
    """Compare the neighbours that meet at a point; pass on what is nearer than their farthest link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["met"].value_lengths().to_numpy()
            met = batch["met"].flatten()
            point, reach, vector = (met.field(i) for i in range(3))
            point, reach = point.to_numpy(), reach.to_numpy()
            length = np.array([len(v.as_buffer()) for v in vector])
            first = np.cumsum(count) - count
            kind = count * (length.max(initial=0) + 1) + length[first]
            found = []
            for one in np.unique(kind):
                groups = np.flatnonzero(kind == one)
                for at in range(0, len(groups), _GROUPS_AT_ONCE):
                    member = first[groups[at:at + _GROUPS_AT_ONCE]][:, None] + np.arange(count[groups[0]])
                    data = b"".join(vector[int(i)].as_buffer() for i in member.ravel())
                    rows = np.frombuffer(data, np.float16).reshape(*member.shape, -1)
                    square = _squares(rows, rows)
                    square[:, np.arange(member.shape[1]), np.arange(member.shape[1])] = np.inf
                    group, a, b = np.nonzero(square < reach[member][:, :, None])
                    found.append((point[member[group, a]], point[member[group, b]], square[group, a, b]))
            if found:
                yield _lists(*map(np.concatenate, zip(*found)), most)

    return run


def _merged(lists: DataFrame, most: int) -> DataFrame:
    gathered = lists.groupBy("point").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("others", "squares")))
    return keep(gathered.mapInArrow(_nearest(most), _LINKS))


def neighbour_graph(points: DataFrame, links: int = 24, tables: int = 6, block_rows: int = 4096, meeting: int = 40,
                    gain: float = 0.01) -> DataFrame:
    """Link each point (point, vector) with about its ``links`` nearest: (point, others, squares).

    ``tables`` random partitions into blocks of about ``block_rows`` similar vectors
    begin.  In each round up to ``meeting`` neighbours, in either direction, are
    compared at each point.  The descent ends when a round brings the farthest links
    less than ``gain`` nearer on average.
    """
    size = points.agg(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    bits = max(0, ceil(log2(max(size[0], 1) / block_rows)))
    tables, largest = tables if bits else 1, size[1] or 1.0
    sample: dict[int, list] = {}
    for row in points.orderBy(F.xxhash64("point")).limit(FITTED_ON).select("vector").collect() if bits else []:
        sample.setdefault(len(row.vector), []).append(row.vector)
    cuts = {}
    for length, rows in sample.items():
        planes = np.random.default_rng(length).normal(size=(length, tables * bits))
        cuts[length] = planes, np.median(np.array(rows) / largest @ planes, axis=0)

    block = ["size", "table", "code"]
    coded = points.mapInArrow(_coded(cuts, tables, largest), "point long, size int, table int, code long, vector binary")
    parts = coded.groupBy(block).agg(F.ceil(F.count("*") / (2 * block_rows)).alias("parts"))
    dealt = coded.join(parts, block).withColumn("part", F.pmod(F.xxhash64("point", "table"), "parts"))
    graph = _merged(dealt.groupBy(*block, "part").applyInArrow(_within_block(links), _LINKS), links)

    small = keep(coded.where("table = 0").select("point", "vector"))
    farthest = F.when(F.size("squares") >= links, F.array_max("squares")).otherwise(F.lit(float("inf")))
    before = graph.agg(F.avg(F.array_max("squares"))).first()[0]
    while before:
        pairs = graph.select("point", F.explode("others").alias("other"))
        both = pairs.union(pairs.select("other", "point")).distinct()
        drawn = Window.partitionBy("point").orderBy(F.xxhash64("point", "other", F.lit(before)))
        both = both.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= meeting)
        known = small.join(graph.select("point", farthest.alias("reach")), "point").select(F.col("point").alias("other"), "reach", "vector")
        met = both.join(known, "other").groupBy("point").agg(F.collect_list(F.struct("other", "reach", "vector")).alias("met"))
        graph = _merged(graph.union(met.select("met").mapInArrow(_meet(links), _LINKS)), links)
        now = graph.agg(F.avg(F.array_max("squares"))).first()[0]
        if now > before * (1 - gain):
            break
        before = now
    return graph


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length = batch["a"].value_lengths().to_numpy()
        apart = (batch["a"].flatten().to_numpy() - batch["b"].flatten().to_numpy()) ** 2
        square = np.add.reduceat(apart, np.cumsum(length) - length) if len(length) else apart
        yield pa.record_batch([batch["query"], batch["point"], pa.array(square)], names=["query", "point", "square"])


def graph_search(points: DataFrame, graph: DataFrame, starts: DataFrame, beam: int = 128) -> DataFrame:
    """The ``beam`` nearest points found for each start: (query, point, square).

    ``starts`` has points in column query.  They are searched at once; each step
    follows the links of all points that came near to their query in the step before.
    """
    edges = graph.select("point", F.explode(F.arrays_zip("others", "squares")).alias("e")).select("point", "e.others", "e.squares")
    edges = edges.union(edges.select("others", "point", "squares")).groupBy("point", "others").agg(F.min("squares").alias("square"))
    # Links lead both ways; of a point that very many others link with, the nearest are followed.
    near = Window.partitionBy("point").orderBy("square", "others")
    edges = edges.withColumn("n", F.row_number().over(near)).where(F.col("n") <= beam)
    edges = keep(edges.groupBy("point").agg(F.collect_list("others").alias("others")))

    asked = keep(starts.select("query").distinct().join(points.select(F.col("point").alias("query"), F.col("vector").alias("a")), "query"))
    found = keep(asked.select("query", F.col("query").alias("point"), F.lit(0.0).alias("square"), F.lit(False).alias("done")))
    best = Window.partitionBy("query").orderBy("square", "point")
    while not found.where("not done").isEmpty():
        seen = found.where("not done").select("query", "point").join(edges, "point").select("query", F.explode("others").alias("point")).distinct()
        seen = seen.join(found.select("query", "point"), ["query", "point"], "left_anti")
        seen = seen.join(points.select("point", F.col("vector").alias("b")), "point").join(asked, "query")
        new = seen.select("query", "point", "a", "b").mapInArrow(_distances, "query long, point long, square double")
        both = found.withColumn("done", F.lit(True)).union(new.withColumn("done", F.lit(False)))
        found = keep(both.withColumn("n", F.row_number().over(best)).where(F.col("n") <= beam).drop("n"))
    return found.drop("done")


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                       beam: int = 128) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` marks: (query_id, rank, id, score).

    The score is the Euclidean distance in double precision, ties go to the smaller
    id, and a row isn't its own neighbour.  With fewer rows, all are returned.  The
    search is approximate; a wider ``beam`` finds more of the true neighbours.

    Vectors that are null, empty, zero or hold a null or non-finite number take no
    part, nor do rows without an id; vectors of different lengths are no neighbours.
    Of an id's repeated rows, the least vector counts.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    points = keep(rows.groupBy("vector").agg(F.min("id").alias("point")).select("point", "vector"))
    members = keep(rows.join(points, "vector").select("id", "point", "asks"))

    queries = members.where("asks").select(F.col("id").alias("query_id"), F.col("point").alias("query"))
    found = graph_search(points, neighbour_graph(points), queries, max(beam, k + 1))
    # Of equal vectors the first ids are enough, and one more for the query's own.
    top = lambda df, key, most: df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("square", "id"))).where(F.col("rank") <= most)
    copies = top(members.select("id", "point", F.lit(0).alias("square")), "point", k + 1).select("id", "point")
    near = top(found.join(copies, "point"), "query", k + 1).select("query", "id", "square")
    ranked = top(queries.join(near, "query").where("id <> query_id"), "query_id", k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), F.sqrt("square").alias("score"))


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by id, among all."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
