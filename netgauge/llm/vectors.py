"""Near-duplicate embeddings by tiles of quantised products.

Vectors of one label are cut into blocks, and every pair of blocks is a tile
that one task multiplies.  The product runs on values rounded to 8 bits.  Each
vector's rounding error is known exactly, which bounds how far a product can be
off; only pairs that may reach the threshold are computed again in double
precision.

A tile passes on how many links each vector has and one link to the group it
lies in, never the pairs, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.graph import connected_components, keep

_STEPS = 127
_BLOCK = "label int, block int, keys binary, vectors binary"


def _rows(column: pa.Array) -> list[np.ndarray | None]:
    """Each embedding as doubles, scaled to length one; None for one that links with nothing."""
    out = []
    for own in column:
        values = own.values if own.is_valid else None
        row = None if values is None or values.null_count else values.to_numpy(zero_copy_only=False).astype(np.float64)
        largest = np.abs(row).max() if row is not None and len(row) else 0.0
        if not np.isfinite(largest) or largest == 0:
            out.append(None)
            continue
        row = row / largest
        out.append(row / np.sqrt(row @ row))
    return out


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _rows(batch["vector"])
        stay = [i for i, r in enumerate(rows) if r is not None]
        kept = batch.select(["key", "label"]).take(pa.array(stay, pa.int64()))
        yield pa.record_batch([*kept.columns, pa.array([len(rows[i]) for i in stay], pa.int32()),
                               pa.array([rows[i].tobytes() for i in stay], pa.binary())], names=["key", "label", "size", "vector"])


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the step of each row, and the length of what rounding left over."""
    step = np.abs(rows).max(axis=1) / _STEPS
    whole = np.rint(rows / step[:, None])
    rest = np.sqrt(((rows - whole * step[:, None]) ** 2).sum(axis=1))
    return whole.astype(np.int8), step, rest


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All places (i, j) where the cosine of unit rows a[i] and b[j] reaches the threshold."""
    (x, x_step, x_rest), (y, y_step, y_rest) = quantise(a), quantise(b)
    # Sums of up to 1,024 products of 8-bit integers are exact in single precision.
    rough = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1024):
        rough += x[:, at:at + 1024].astype(np.float32) @ y[:, at:at + 1024].astype(np.float32).T
    rough *= x_step[:, None] * y_step
    # a.b = (x + dx).(y + dy), so the error is at most |dx||b| + |dy||x|, with |x| <= 1 + |dx|.
    error = x_rest[:, None] + y_rest * (1 + x_rest[:, None]) + 1e-9
    i, j = np.nonzero(rough + error >= threshold)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _tile(threshold: float):
    """(key, n, other): how many links a vector has in a tile, and the least vector it is joined with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, others = (np.frombuffer(row[c], np.int64) for c in ("a_keys", "b_keys"))
                a, b = (np.frombuffer(row[c], np.float64).reshape(-1, row["size"]) for c in ("a_vectors", "b_vectors"))
                i, j = linked_pairs(a, b, threshold)
                if row["same"]:
                    i, j = i[i != j], j[i != j]
                    count, nodes = np.bincount(i, minlength=len(keys)), keys
                    first = i
                    second = j
                else:
                    nodes = np.concatenate((keys, others))
                    first, second = i, j + len(keys)
                    count = np.bincount(first, minlength=len(nodes)) + np.bincount(second, minlength=len(nodes))
                least = np.argsort(np.argsort(nodes, kind="stable"), kind="stable")
                while True:
                    after = least.copy()
                    np.minimum.at(after, first, least[second])
                    np.minimum.at(after, second, after[first])
                    if (after == least).all():
                        break
                    least = after
                has = np.flatnonzero(count)
                yield pa.record_batch([pa.array(nodes[has]), pa.array(count[has]), pa.array(np.sort(nodes)[least[has]])],
                                      names=["key", "n", "other"])

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, block_rows: int = 2048) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``threshold``, and group them by their links.

    Returns (id, n_links, component_id, kept) per input row: the number of other
    rows linked directly, the smallest id reachable by links, and whether that is
    the row's own.  The cosine is computed in double precision.

    Vectors that are null, empty, zero or hold a null or non-finite number, and
    those without a label or an id, link with nothing; so do vectors of different
    lengths.  Repeated rows count as vectors of their own.  Other columns are
    ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where("id is not null and label is not null").select(F.col("id").alias("key"), "label", "vector").mapInArrow(
        _usable, f"key long, label {dict(rows.dtypes)['label']}, size int, vector binary")
    groups = usable.groupBy("label", "size").agg(F.count("*").alias("rows"))
    # Blocks by hash: about as many as a label's rows need, of any number of labels.
    dealt = usable.join(groups, ["label", "size"]).withColumn("blocks", F.ceil(F.col("rows") / block_rows)).withColumn(
        "block", F.pmod(F.xxhash64("key", "vector"), "blocks"))
    packed = keep(dealt.groupBy("label", "size", "block", "blocks").applyInArrow(
        _pack, f"label {dict(rows.dtypes)['label']}, size int, block long, blocks long, keys binary, vectors binary"))

    # Every block meets itself and the later ones, each pair once.
    pairs = packed.select("label", "size", "block", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("later"))
    side = lambda name, block: packed.select("label", "size", F.col("block").alias(block), F.col("keys").alias(f"{name}_keys"),
                                             F.col("vectors").alias(f"{name}_vectors"))
    tiles = pairs.join(side("a", "block"), ["label", "size", "block"]).join(side("b", "later"), ["label", "size", "later"])
    tiles = tiles.select("size", (F.col("block") == F.col("later")).alias("same"), "a_keys", "a_vectors", "b_keys", "b_vectors")
    found = keep(tiles.repartition(F.xxhash64("a_keys", "b_keys")).mapInArrow(_tile(threshold), "key long, n long, other long"))

    links = found.groupBy("key").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    return (rows.join(links, F.col("id") == F.col("key"), "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of a block."""
    parts = list(batches)
    first = parts[0].slice(0, 1)
    keys = b"".join(p["key"].to_numpy().tobytes() for p in parts)
    rows = b"".join(v.as_buffer() for p in parts for v in p["vector"])
    yield pa.record_batch([*(first[c] for c in ("label", "size", "block", "blocks")), pa.array([keys]), pa.array([rows])],
                          names=["label", "size", "block", "blocks", "keys", "vectors"])


def near_duplicate_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
