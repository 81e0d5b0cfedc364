"""Telling short byte strings of texts, for classifiers that read whole texts.

A gram is a run of five bytes of the text with A-Z lower-cased, so it covers
word beginnings and endings and works alike in every language.  A gram that a
text holds at least ``OFTEN`` times counts as one more gram of its own: some
strings are harmless once and telling when they come again and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.llm.words import _LOWER, BLOCK_BYTES, Block, blocks, byte_runs

SIZE = 5
OFTEN = 3
_MARK = np.uint64(1)


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The gram hash at each place of a block, and whether it lies in one text."""
    value = byte_runs(_LOWER[block.data], SIZE)
    inside = np.ones(len(block.data) + 1, dtype=bool)
    for back in range(1, SIZE):
        inside[np.maximum(block.offsets[1:] - back, 0)] = False
    return value & ~_MARK, inside[:len(value)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either class that hold each gram, counted within a block."""
    for batch in batches:
        marked = batch["marked"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"], 4 * BLOCK_BYTES):
            found: dict[bool, list[np.ndarray]] = {True: [], False: []}
            value, inside = grams(block)
            for i, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                own, times = np.unique(value[start:end][inside[start:end]], return_counts=True)
                found[bool(marked[block.first + i])].append(np.concatenate((own, own[times >= OFTEN] | _MARK)))
            for flag, held in found.items():
                if held:
                    gram, times = np.unique(np.concatenate(held), return_counts=True)
                    counts = [pa.array(times if flag is side else np.zeros_like(times)) for side in (True, False)]
                    yield pa.record_batch([pa.array(gram.view(np.int64)), *counts], names=["gram", "marked", "other"])


def telling_grams(sample: DataFrame, marked: Column, most: int, prior: float | None = None) -> np.ndarray:
    """The ``most`` grams that best tell marked texts of a sample from the others.

    ``sample`` has a column text.  Grams are ranked by how far their share among
    the marked texts differs from that among the others, in standard errors.
    With ``prior``, the share of marked texts among the others, grams must mostly
    stand in such texts, and those that find the most of them come first.
    """
    flagged = sample.select("text", marked.alias("marked"))
    counts = flagged.mapInArrow(_count, "gram long, marked long, other long").groupBy("gram").agg(
        F.sum("marked").alias("m"), F.sum("other").alias("o")).where("m + o >= 5")
    size = flagged.agg(F.sum(F.col("marked").cast("long")).alias("m"), F.sum((~F.col("marked")).cast("long")).alias("o")).first()
    m, o = max(size.m or 0, 1), max(size.o or 0, 1)
    share = (F.col("m") + F.col("o") + 1) / (m + o + 2)
    distance = F.abs(F.col("m") / m - F.col("o") / o) / F.sqrt(share * (1 - share) * (1 / m + 1 / o) + 1e-12)
    if prior is not None:
        distance = prior * F.col("m") / m - 0.5 * F.col("o") / o
        counts = counts.where(distance > 0)
    chosen = counts.orderBy(distance.desc(), "gram").select("gram").limit(most).collect()
    return np.sort(np.array([r.gram for r in chosen], dtype=np.int64).view(np.uint64))


def presence(block: Block, chosen: np.ndarray) -> np.ndarray:
    """Which of the chosen grams each text of a block holds, as a matrix of booleans."""
    if not len(chosen) or not len(block.data):
        return np.zeros((len(block), len(chosen)), dtype=bool)
    value, inside = grams(block)
    plain, column = np.unique(chosen & ~_MARK, return_inverse=True)
    coarse = np.zeros(1 << 16, dtype=bool)
    coarse[(plain >> np.uint64(48)).astype(np.int64)] = True
    place = np.flatnonzero(coarse[(value >> np.uint64(48)).astype(np.int64)] & inside)
    found = np.minimum(np.searchsorted(plain, value[place]), len(plain) - 1)
    exact = plain[found] == value[place]
    text = np.searchsorted(block.offsets, place[exact], side="right") - 1
    times = np.bincount(text * len(plain) + found[exact], minlength=len(block) * len(plain)).reshape(len(block), -1)
    return times[:, column] >= np.where(chosen & _MARK, OFTEN, 1)


def packed_presence(chosen: np.ndarray):
    """A mapInArrow function that replaces the column text by its packed presence bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [row.tobytes() for block in blocks(batch["text"]) for row in np.packbits(presence(block, chosen), axis=1)]
            at = batch.schema.get_field_index("text")
            columns = [pa.array(bits, pa.binary()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, names=batch.schema.names)

    return run


def unpack(bits: list[bytes], columns: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(bits), dtype=np.uint8).reshape(len(bits), -1)
    return np.unpackbits(packed, axis=1)[:, :columns].astype(np.float32)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all rows if there are fewer."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))
