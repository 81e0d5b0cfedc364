"""Benchmark items that stand in documents, copied or reworded.

1. Documents are cut into overlapping passages of ``_PASSAGE`` words, weighted by
   TF-IDF.  Words are hashed to a fixed number of cells, and how many documents
   hold each cell is counted over the whole corpus.
   Items are cut into pieces of at most that length.
2. A randomised SVD finds the directions that matter most in the passages of all
   documents and the items together.  One pass over the documents adds up how often
   the items' words stand together; the iterations read only these sums, and the
   driver only ever holds matrices of fixed size.
3. Every passage is compared with every piece in that latent space.
4. What comes close is checked word by word against the whole item: the longest common subsequence of
   telling words, and the item's answer, must be there.

Words that many documents hold tell little and are left out.  An item that
consists of such words, as it does once many documents hold the item itself, is
searched by its pairs of neighbouring words instead, all of equal weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.graph import keep
from netgauge.llm.passages import common_length
from netgauge.llm.words import Block, Words, blocks, runs, words

_BITS = 15
_PASSAGE = 32
_STEP = _PASSAGE // 2
_PIECES_AT_ONCE = 1000
# The parts that a word product matrix is cut into, and how many of its places a task holds before it adds them up.
_BANDS = 64
_PLACES_AT_ONCE = 1 << 22


def _cells(found: Words) -> np.ndarray:
    return (found.hash >> np.uint64(64 - _BITS)).astype(np.int64)


def _paired(found: Words) -> Words:
    """At each word the pair that begins there."""
    return replace(found, hash=runs(found.hash, found.offsets, 2)[0])


def _terms(block: Block, pairs: bool) -> Words:
    """The words of a block, or at each word the pair that begins there."""
    found = words(block)
    return _paired(found) if pairs else found


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each cell."""
    total = np.zeros(1 << _BITS, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch["text"]):
            found = words(block)
            text = np.repeat(np.arange(len(block)), np.diff(found.offsets))
            # Much faster than np.unique here.
            every = np.sort(text << _BITS | _cells(found))
            total += np.bincount(every[np.diff(every, prepend=-1) > 0] & ((1 << _BITS) - 1), minlength=len(total))
    held = np.flatnonzero(total)
    yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["cell", "n"])


def _bins(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each half passage, and the text it belongs to."""
    length = np.diff(found.offsets)
    count = -(-length // _STEP)
    text = np.repeat(np.arange(len(length)), count)
    return found.offsets[:-1][text] + _STEP * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)), text


def _known(found: Words, first: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The half passage and the column of each word that some item holds."""
    half = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(found.hash))))
    at = column[_cells(found)]
    return half[at >= 0], at[at >= 0]


def _spread(row: np.ndarray, at: np.ndarray, weight: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """X'(X basis) for the normalised rows of X that have these columns; ``row`` ascends."""
    out = np.zeros_like(basis)
    if len(row):
        start = np.flatnonzero(np.concatenate(([True], np.diff(row) > 0)))
        row = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(row))))
        value = weight[at] / np.sqrt(np.bincount(row, weight[at] ** 2))[row]
        value = value.astype(np.float32)[:, None]
        made = np.add.reduceat(basis[at] * value, start, axis=0)
        order = np.argsort(at, kind="stable")
        edge = np.flatnonzero(np.concatenate(([True], np.diff(at[order]) > 0)))
        out[at[order][edge]] = np.add.reduceat(made[row[order]] * value[order], edge, axis=0)
    return out


def _together(row: np.ndarray, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """X'X for the normalised rows of X that have these columns, as places in the matrix and what each adds; ``row`` ascends."""
    value = weight[at]
    value = value / np.sqrt(np.maximum(np.bincount(row, value ** 2), 1e-9))[row]
    at = at.astype(np.int64)
    place, adds, step = [at * len(weight) + at], [value ** 2], 1
    while len(same := np.flatnonzero(row[step:] == row[:-step])):
        one, other, product = at[same], at[same + step], value[same] * value[same + step]
        place += [one * len(weight) + other, other * len(weight) + one]
        adds += [product, product]
        step += 1
    return np.concatenate(place), np.concatenate(adds)


def _add_places(place: list[np.ndarray], adds: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each place once, in order, with the sum of what it gets."""
    every = np.concatenate(place)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return every[first], np.add.reduceat(np.concatenate(adds)[order], first)


def _band(columns: int) -> int:
    """The rows of a word product matrix that lie together."""
    return -(-columns // _BANDS)


def _products(spaces: list[tuple[bool, np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[list, list]] = [([], []) for _ in spaces]

        def flush(space: int) -> pa.RecordBatch:
            columns = len(spaces[space][2])
            place, adds = _add_places(*waiting[space])
            waiting[space] = ([], [])
            size = _band(columns) * columns
            cut = np.searchsorted(place, size * np.arange(1, _BANDS))
            places = [p.astype(np.int32).tobytes() for p in np.split(place % size, cut)]
            sums = [v.astype(np.float32).tobytes() for v in np.split(adds, cut)]
            return pa.record_batch([pa.array([space] * _BANDS, pa.int32()), pa.array(range(_BANDS), pa.int32()),
                                    pa.array(places), pa.array(sums)], names=["space", "band", "places", "sums"])

        for batch in batches:
            for block in blocks(batch["text"]):
                found = words(block)
                first = _bins(found)[0]
                for i, (pairs, column, weight) in enumerate(spaces):
                    row, at = _known(_paired(found) if pairs else found, first, column)
                    if len(row):
                        for kept, more in zip(waiting[i], _together(row, at, weight)):
                            kept.append(more)
                    if sum(map(len, waiting[i][0])) > _PLACES_AT_ONCE:
                        yield flush(i)
        for i in range(len(spaces)):
            if waiting[i][0]:
                yield flush(i)

    return run


def _add_bands(columns: list[int]):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, band = (k.as_py() for k in key)
        total = np.zeros(_band(columns[space]) * columns[space])
        for batch in batches:
            for places, sums in zip(batch["places"], batch["sums"]):
                total[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer(), np.float32)
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array([space], pa.int32()), pa.array([band], pa.int32()), pa.array([place.astype(np.int32).tobytes()]),
                               pa.array([total[place].astype(np.float32).tobytes()])], names=["space", "band", "places", "sums"])

    return run


def word_products(texts: DataFrame, spaces: list[tuple[bool, np.ndarray, np.ndarray]]) -> DataFrame:
    """X'X for the TF-IDF half passages X of all texts: (space, band, places, sums).

    A space says whether its terms are pairs of words, and gives the column of each
    cell and the weight of each column.  A row has a band of the matrix's rows, as
    int32 places and float32 values.  However many texts there are, the
    matrix has one row and column for each term that some item holds.
    """
    schema = "space int, band int, places binary, sums binary"
    parts = texts.select("text").mapInArrow(_products(spaces), schema)
    return keep(parts.groupBy("space", "band").applyInArrow(_add_bands([len(weight) for _, _, weight in spaces]), schema))


def _times(basis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for places, sums in zip(batch["places"], batch["sums"]):
                band = np.zeros(_band(len(basis)) * len(basis), dtype=np.float32)
                band[np.frombuffer(places.as_buffer(), np.int32)] = np.frombuffer(sums.as_buffer(), np.float32)
                out.append((band.reshape(-1, len(basis)) @ basis).tobytes())
            yield pa.record_batch([batch["band"], pa.array(out, pa.binary())], names=["band", "product"])

    return run


def latent_directions(products: DataFrame, items: list[np.ndarray], column: np.ndarray, weight: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of TF-IDF passages and benchmark items, by subspace iteration.

    ``products`` has the passages' rows of :func:`word_products` for these columns.
    """
    basis = np.random.default_rng(7).normal(size=(len(weight), min(rank, len(weight)))).astype(np.float32)
    row = np.repeat(np.arange(len(items)), [len(i) for i in items])
    for _ in range(2):
        total = np.zeros((_band(len(weight)) * _BANDS, basis.shape[1]), dtype=np.float32)
        for r in products.mapInArrow(_times(basis), "band int, product binary").collect():
            part = np.frombuffer(r.product, np.float32).reshape(-1, basis.shape[1])
            total[r.band * len(part):(r.band + 1) * len(part)] = part
        total = total[:len(weight)]
        # Items are few beside the passages; they weigh as much as all of those together.
        own = _spread(row, column[np.concatenate(items)], weight, basis)
        total = total / max(np.linalg.norm(total), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
        basis = np.linalg.qr(total)[0].astype(np.float32)
    return basis


def _matches(items: list[tuple], column: np.ndarray, every: np.ndarray, weight: np.ndarray, basis: np.ndarray, telling: np.ndarray,
             cosine: float, alike: float, pairs: bool):
    """(id, item_id, cosine, matched) for texts that hold an item.

    ``every`` has the weight of all cells, for the length of a passage, and
    ``weight`` that of the columns.
    """
    vectors, owner = [], [q for q, item in enumerate(items) for _ in item[2]]
    for cells in (piece for item in items for piece in item[2]):
        v = np.bincount(column[cells], minlength=len(weight)) * weight
        v = (v / max(np.linalg.norm(v), 1e-9)) @ basis
        # Many items share few directions, so each keeps only a part of its length.
        # Scaled by that part, a whole copy has the product 1 however many there are.
        vectors.append(v / max(v @ v, 1e-9))
    vectors = np.array(vectors, dtype=np.float32).T
    # What a word adds to a passage's product with each piece; the sum over its words
    # is the product of the passage and the piece in the latent space.
    rows = ((basis * weight[:, None]) @ vectors).astype(np.float32)
    peak = np.maximum(rows.max(axis=1), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch["id"], []
            for block in blocks(batch["text"], 1 << 19):
                found = _terms(block, pairs)
                first, text = _bins(found)
                if not len(first):
                    continue
                half = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(found.hash))))
                length = np.bincount(half, every[_cells(found)] ** 2, len(first))
                half, at = _known(found, first, column)
                joined = np.append(text[1:] == text[:-1], False)
                most = np.bincount(half, peak[at], len(first))
                most[joined] += most[1:][joined[:-1]]
                length[joined] += length[1:][joined[:-1]]
                length = np.sqrt(np.maximum(length, 1e-9))
                # The other passages can't come close to any piece.
                likely = np.flatnonzero(most >= (cosine - 1e-3) * length)
                if not len(likely):
                    continue
                after = joined[likely]
                needed = np.zeros(len(first), dtype=bool)
                needed[likely] = needed[likely[after] + 1] = True
                slot = np.cumsum(needed) - 1
                half, at = slot[half[needed[half]]], at[needed[half]]
                sums = np.zeros((slot[-1] + 1, rows.shape[1]), dtype=np.float32)
                if len(half):
                    edge = np.flatnonzero(np.concatenate(([True], np.diff(half) > 0)))
                    sums[half[edge]] = np.add.reduceat(rows[at], edge, axis=0)
                near = sums[slot[likely]]
                near[after] += sums[slot[likely[after] + 1]]
                near /= length[likely, None].astype(np.float32)
                best: dict[tuple[int, int], float] = {}
                where: dict[tuple[int, int], set[int]] = {}
                for p, q in zip(*np.nonzero(near >= cosine)):
                    pair = (int(text[likely[p]]), owner[q])
                    best[pair] = max(best.get(pair, 0.0), min(float(near[p, q]), 1.0))
                    where.setdefault(pair, set()).add(int(first[likely[p]]))
                for (t, q), value in best.items():
                    item_id, told, _, answer, size = items[q]
                    share = max(_held(found, t, at, told, answer, size, telling) for at in where[t, q])
                    if share >= alike:
                        out.append((ids[block.first + t].as_py(), item_id, value, share))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                                  names=["id", "item_id", "cosine", "matched"])

    return run


def _held(found: Words, text: int, at: int, told: list[int], answer: list[int], size: int, telling: np.ndarray) -> float:
    """The share of an item's telling words around a passage, 0 if the answer isn't among them."""
    reach = 2 * _PASSAGE + max(2 * len(told), size)
    start, end = max(found.offsets[text], at - reach), min(found.offsets[text + 1], at + reach)
    near = found.hash[start:end]
    near = near[telling[(near >> np.uint64(64 - _BITS)).astype(np.int64)]].tolist()
    if answer and common_length(answer, near) < 0.5 * len(answer):
        return 0.0
    return common_length(told, near) / max(len(told), 1)


def _groups(items: list[tuple]) -> list[list[tuple]]:
    """Runs of items that have about ``_PIECES_AT_ONCE`` pieces together."""
    groups: dict[int, list[tuple]] = {}
    before = 0
    for item in items:
        groups.setdefault(before // _PIECES_AT_ONCE, []).append(item)
        before += len(item[2])
    return list(groups.values())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
                    rank: int = 256, cosine: float = 0.35, alike: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items: (id, item_id, cosine, matched).

    ``cosine`` is the least similarity of a passage and a piece of an item in the latent
    space, ``alike`` the least share of the item's telling words that the document
    holds in order.  Without ``answer_col`` the last quarter of an item's telling
    words counts as its answer; half of the answer must be found.  The latent
    directions are fitted on all documents and items.

    Items are compared in blocks.  Null or empty texts and items match nothing, nor
    do items of fewer than five words if most of these are frequent.
    Repeated rows each give their rows.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = texts.select("text").mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(1 << _BITS)
    held[[r.cell for r in counts]] = [r.n for r in counts]
    total = max(texts.count(), 1)
    weight = np.log((1 + total) / (1 + held))
    telling = held <= max(0.1 * total, 1)

    columns = [F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"),
               (F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer")]
    items: dict[bool, list[tuple]] = {False: [], True: []}
    for r in benchmark.select(*columns).collect():
        found = [words(b) for t in (r.text, r.answer) for b in blocks(pa.array([t], pa.string()))]
        pairs = 4 * np.count_nonzero(telling[_cells(found[0])]) < len(found[0].hash)
        if pairs:
            found = [replace(w, hash=runs(w.hash, w.offsets, 2)[0][:-1]) for w in found]
        told, answer = (w.hash[telling[_cells(w)] | pairs].tolist() for w in found)
        if told:
            cells = _cells(found[0])
            pieces = [c[telling[c] | pairs] for c in np.array_split(cells, -(-len(cells) // _PASSAGE))]
            items[pairs].append((r.item_id, told, [c for c in pieces if len(c)],
                                 answer or told[-(len(told) // 4):] * (len(told) >= 4), len(cells)))
    groups, spaces = [(pairs, some) for pairs in items for some in _groups(items[pairs])], []
    for pairs, some in groups:
        # Terms that no item holds can't bring a passage nearer to one.
        held = np.unique(np.concatenate([piece for item in some for piece in item[2]]))
        column = np.full(1 << _BITS, -1, dtype=np.int32)
        column[held] = np.arange(len(held))
        spaces.append((pairs, column, np.ones(len(held)) if pairs else weight[held]))
    schema = "id long, item_id long, cosine double, matched double"
    result = docs.sparkSession.createDataFrame([], schema)
    products = word_products(texts, spaces) if spaces else None
    for i, ((pairs, some), (_, column, own)) in enumerate(zip(groups, spaces)):
        every, tells = (np.ones_like(weight), np.ones_like(telling)) if pairs else (weight, telling)
        pieces = [piece for item in some for piece in item[2]]
        basis = latent_directions(products.where(F.col("space") == i), pieces, column, own, rank)
        result = result.union(texts.mapInArrow(_matches(some, column, every, own, basis, tells, cosine, alike, pairs), schema))
    return result.withColumnRenamed("id", id_col)


def document_leaks(spark, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
