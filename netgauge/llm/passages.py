"""Passages that documents share word for word or nearly so.

1. Short seeds are runs of five words, of which a fifth is chosen by hash; they find
   passages with words changed.  Long seeds are nearly as long as the shortest
   passage, and every unchanged passage holds one at a place it chooses itself.
2. Each seed is matched with the first document that holds it, so a passage in
   very many documents gives one match for each of them and not all pairs.  Long
   seeds lead to a document that holds a passage whole, even where others hold
   its parts.
3. A long seed may go on in another way in its first holder than in later ones.  There
   every run of ``least_words`` words around it is matched with the first document that
   holds that whole run, so no unchanged passage is missed.
4. The matches between two documents are joined into chains that run forward in
   both.  A match adds its words, a gap costs some; a Fenwick tree over the
   second document's places finds the best chain to go on from.
5. Each chain is aligned word by word: over its gaps, and outwards from its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.graph import keep, only_with, store
from netgauge.llm.words import Block, blocks, mix, places, runs, text_bytes, words

_SEED = 5
_ONE_IN = np.uint64(5)
_WINDOW = 16
# Seeds on one diagonal belong together up to this many words apart.
_REACH = 25
_GAP_COST = 0.1
# The least words from the first to the last seed of a chain worth aligning.
_SPAN = 12
_LAST = (1 << 63) - 1


def _long_run(least_words: int) -> int:
    return max(least_words - _WINDOW + 1, _SEED)


def seeds(block: Block, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chosen seeds of a block: hash, text, place and surroundings.

    The place is twice the word of the text where a seed begins, plus one if it is long.
    The surroundings of a long seed are a hash of the windows that chose it.  Its lowest
    byte says how many words before the seed the first one begins, and how many follow it.
    """
    found = words(block)
    size = np.diff(found.offsets)
    text = np.repeat(np.arange(len(block)), size)
    short, whole = runs(found.hash, found.offsets, _SEED)
    chosen = np.flatnonzero(whole & (short % _ONE_IN == 0))

    # Of each _WINDOW long runs in a row, the one with the smallest hash.
    long_run = _long_run(least_words)
    value, whole = runs(found.hash, found.offsets, long_run)
    low = np.uint64(0xFFFFFFFF)
    least = np.where(whole, (value & ~low) | np.arange(len(value), dtype=np.uint64), ~np.uint64(0))
    have = 1
    while have < _WINDOW:
        step = min(have, _WINDOW - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    room = np.repeat(found.offsets[1:], size) - np.arange(len(value))
    window = np.flatnonzero(room[:len(least)] >= long_run + _WINDOW - 1)
    owner = (least[window] & low).astype(np.int64)
    place, at = np.unique(owner, return_index=True)
    first, last = window[at], window[np.append(at[1:], len(window))[:len(at)] - 1]
    spread = ((place - first) << 4 | (last - first)).astype(np.uint64)
    whole_run = runs(found.hash, found.offsets, long_run + _WINDOW - 1)[0]
    around = mix(whole_run[first] ^ mix(whole_run[last] + spread)) & ~np.uint64(255) | spread

    every = np.concatenate((chosen, place))
    at = 2 * (every - found.offsets[text[every]]) + (np.arange(len(every)) >= len(chosen))
    around = np.concatenate((np.zeros(len(chosen), np.uint64), around))
    return np.concatenate((short[chosen], value[place])), text[every], at, around


def _seed_rows(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank = batch["row_key"].to_numpy(), batch["rank"].to_numpy()
            for block in blocks(batch["text"]):
                value, text, place, around = seeds(block, least_words)
                yield pa.record_batch([pa.array(value.view(np.int64)), pa.array(rank[text + block.first]),
                                       pa.array(key[text + block.first]), pa.array(place.astype(np.int32)), pa.array(around.view(np.int64))],
                                      names=["seed", "rank", "row_key", "place", "around"])

    return run


def _window_rows(least_words: int):
    """The windows that chose the listed long seeds, each as a seed of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank = batch["row_key"].to_numpy(), batch["rank"].to_numpy()
            for block in blocks(batch["text"]):
                found = words(block)
                value = runs(found.hash, found.offsets, _long_run(least_words) + _WINDOW - 1)[0]
                spots = batch["spots"].slice(block.first, len(block))
                spot = spots.flatten().to_numpy()
                length = (spot & 15) + 1
                text = np.repeat(np.repeat(np.arange(len(block)), spots.value_lengths().to_numpy()), length)
                window = places((spot >> 9) - (spot >> 4 & 15), length)
                yield pa.record_batch([pa.array(value[found.offsets[text] + window].view(np.int64)), pa.array(rank[text + block.first]),
                                       pa.array(key[text + block.first]), pa.array((2 * window + 1).astype(np.int32))],
                                      names=["seed", "rank", "row_key", "place"])

    return run


class _Fenwick:
    """The best value at any place up to a given one."""

    def __init__(self, size: int) -> None:
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: float, what: int) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place][0]:
                self.best[place] = (value, what)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        best = (-np.inf, -1)
        while place > 0:
            best = max(best, self.best[place])
            place -= place & -place
        return best


def chains(x: np.ndarray, y: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chain seeds that begin at word x[i] of one text and y[i] of another.

    Returns chains of blocks (x, y, words), each a stretch of both texts that
    matches word for word at its seeds, in the order of both texts.
    """
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    new = np.concatenate(([True], (np.diff(y - x) != 0) | (np.diff(x) > _REACH)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(x)) - 1
    begin = np.lexsort((y[first], x[first]))
    xs, ys = x[first][begin].tolist(), y[first][begin].tolist()
    size = (x[last] + _SEED - x[first])[begin].tolist()

    places = sorted({b + n for b, n in zip(ys, size)})
    at = {b: i for i, b in enumerate(places)}
    count_to = np.searchsorted(places, ys, side="right").tolist()
    by_end = sorted(range(len(xs)), key=lambda i: xs[i] + size[i])
    tree, done = _Fenwick(len(places)), 0
    score, before = [0.0] * len(xs), [-1] * len(xs)
    for i, (a, b, n) in enumerate(zip(xs, ys, size)):
        while done < len(by_end) and xs[by_end[done]] + size[by_end[done]] <= a:
            j = by_end[done]
            tree.put(at[ys[j] + size[j]], score[j] + _GAP_COST * (xs[j] + ys[j] + 2 * size[j]), j)
            done += 1
        value, j = tree.up_to(count_to[i])
        value -= _GAP_COST * (a + b)
        score[i], before[i] = (n + value, j) if value > 0 else (float(n), -1)

    used, out = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((xs[i], ys[i], size[i]))
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_length(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, one machine word of ``a`` at a time."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_ = every
    for word in b:
        met = open_ & where.get(word, 0)
        open_ = (open_ + met | open_ - met) & every
    return len(a) - open_.bit_count()


def _extend(a: list[int], b: list[int], i: int, j: int) -> tuple[int, int, int]:
    """How far two texts go on alike from words i and j: words of either, and how many of them match.

    Up to three words may differ where four equal ones follow.
    """
    from_i, from_j, matched = i, j, 0
    while True:
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j, matched = i + 1, j + 1, matched + 1
        jump = next(((d, e) for s in range(1, 7) for d in range(max(0, s - 3), min(s, 3) + 1) for e in (s - d,)
                     if len(a) >= i + d + 4 and a[i + d:i + d + 4] == b[j + e:j + e + 4]), None)
        if jump is None:
            return i - from_i, j - from_j, matched
        i, j = i + jump[0], j + jump[1]


def align(a: list[int], b: list[int], chains_: list[list[tuple[int, int, int]]], accept) -> list[tuple[int, int, int, int, int]]:
    """Align two texts along chains: the range in ``a``, the range in ``b``, the words that match.

    Returns the passages that ``accept`` takes.  A chain inside such a passage of
    ``b`` adds none, so a text that repeats itself doesn't give one for each repetition.
    """
    turned_a, turned_b, found = a[::-1], b[::-1], []
    for chain in chains_:
        if not any(y0 <= chain[0][1] and chain[-1][1] + chain[-1][2] <= y1 for _, _, y0, y1, _ in found):
            passage = _align(a, b, turned_a, turned_b, chain)
            if accept(*passage):
                found.append(passage)
    return found


def _align(a: list[int], b: list[int], turned_a: list[int], turned_b: list[int],
           chain: list[tuple[int, int, int]]) -> tuple[int, int, int, int, int]:
    x, y, _ = chain[0]
    back_a, back_b, matched = _extend(turned_a, turned_b, len(a) - x, len(b) - y)
    for (x0, y0, n), (x1, y1, _) in zip(chain, chain[1:]):
        matched += common_length(a[x0:x1], b[y0:y1])
    x1, y1, n = chain[-1]
    # Within its last stretch both texts run side by side, with single words changed.
    matched += sum(v == w for v, w in zip(a[x1:x1 + n], b[y1:y1 + n]))
    on_a, on_b, more = _extend(a, b, x1 + n, y1 + n)
    return x - back_a, x1 + n + on_a, y - back_b, y1 + n + on_b, matched + more


def _chain_rows(least_words: int):
    # A long seed counts as a row of short ones from its first words to its last.
    last = _long_run(least_words) - _SEED
    steps = np.append(np.arange(0, last, _REACH), last)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sources, out = [], [], []
            for key, source, places in zip(batch["row_key"].to_pylist(), batch["source_key"].to_pylist(), batch["places"]):
                packed = places.values.to_numpy()
                x, y, is_long = packed >> 33, (packed & 0xFFFFFFFF) >> 1, (packed & 1) == 1
                short = np.stack((x, y))
                rows = (short[:, is_long, None] + steps).reshape(2, -1)
                found = [[v for block in chain for v in block]
                         for chain in chains(*np.unique(np.concatenate((short, rows), axis=1), axis=1))
                         if chain[-1][1] + chain[-1][2] - chain[0][1] >= _SPAN]
                if found:
                    keys.append(key)
                    sources.append(source)
                    out.append(found)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sources, pa.int64()),
                                   pa.array(out, pa.list_(pa.list_(pa.int32())))], names=["row_key", "source_key", "chains"])

    return run


def _aligned(least_words: int, alike: float):
    def accept(x0: int, x1: int, y0: int, y1: int, matched: int) -> bool:
        return y1 - y0 >= least_words and matched >= alike * max(x1 - x0, y1 - y0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_key", "source_id", "start", "end", "n_words", "matched"]
        for batch in batches:
            rows = []
            for key, source, source_id, text, all_chains in zip(*(batch[c] for c in (
                    "row_key", "source", "source_id", "text", "chains"))):
                data = pa.array([source.as_py(), text.as_py()], pa.large_string())
                flat, offsets = text_bytes(data)
                found = words(Block(flat, offsets, 0))
                middle = found.offsets[1]
                a, b = found.hash[:middle].tolist(), found.hash[middle:].tolist()
                triples = [list(zip(c[::3], c[1::3], c[2::3])) for c in all_chains.as_py()]
                for _, _, y0, y1, matched in align(a, b, triples, accept):
                    start = int(found.start[middle + y0] - offsets[1])
                    end = int(found.end[middle + y1 - 1] - offsets[1])
                    rows.append((key.as_py(), source_id.as_py(), start, end, int(y1 - y0), int(matched)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.withColumn("row_key", F.xxhash64("id", "text"))


def _passages(texts: DataFrame, least_words: int, alike: float) -> DataFrame:
    rank = F.coalesce("id", F.lit(_LAST)).alias("rank")
    every = texts.select("row_key", rank, "text").mapInArrow(
        _seed_rows(least_words), "seed long, rank long, row_key long, place int, around long")
    # The same rows on both sides, so that one exchange serves the first holders and the join.
    every = every.where("seed is not null and rank is not null and row_key is not null and place is not null and around is not null").repartition("seed")
    firsts = every.groupBy("seed").agg(F.min(F.struct("rank", "row_key", "place", "around")).alias("first"), F.max("rank").alias("last"),
                                       (F.count("*") > 2).alias("several"))
    firsts = firsts.where("first.rank < last").select("seed", "first", "several")
    both_places = F.expr("shiftleft(bigint(first.place), 32) + place").alias("places")
    # With the first holder's windows, those that it holds too lead to it and to no later document.
    spot = F.expr("case when several and (rank = first.rank or around <> first.around) then shiftleft(bigint(place), 8) + (around & 255) end")
    held = every.join(firsts.hint("shuffle_hash"), "seed").select(
        "row_key", F.col("first.row_key").alias("source_key"), both_places, F.expr("rank > first.rank").alias("later"),
        F.when(F.expr("place % 2 = 1"), spot).alias("spot"))
    held = store(held.where("later or spot is not null"), "shared-seeds")

    # Here and below, texts that aren't needed stay where they are.
    spots = keep(held.where("spot is not null").groupBy("row_key").agg(F.collect_set("spot").alias("spots")))
    windows = spots.join(only_with(texts, spots, "row_key"), "row_key").select("row_key", rank, "text", "spots").mapInArrow(
        _window_rows(least_words), "seed long, rank long, row_key long, place int")
    windows = windows.where("seed is not null and rank is not null and row_key is not null and place is not null").repartition("seed")
    firsts = windows.groupBy("seed").agg(F.min(F.struct("rank", "row_key", "place")).alias("first"), F.max("rank").alias("last"))
    firsts = firsts.where("first.rank < last").select("seed", "first")
    whole = windows.join(firsts.hint("shuffle_hash"), "seed").where("rank > first.rank").select(
        "row_key", F.col("first.row_key").alias("source_key"), both_places)

    matches = held.where("later").select("row_key", "source_key", "places").union(whole)
    pairs = matches.groupBy("row_key", "source_key").agg(F.collect_set("places").alias("places"))
    chained = keep(pairs.mapInArrow(_chain_rows(least_words), "row_key long, source_key long, chains array<array<int>>"))

    texts = only_with(texts, chained.select(F.explode(F.array("row_key", "source_key")).alias("row_key")), "row_key")
    # Both joins take the same columns of the texts, so that one exchange serves them.
    own = chained.join(texts, "row_key").select(F.col("row_key").alias("own_key"), "source_key", "chains",
                                                F.col("text").alias("own"), F.col("id").alias("own_id"))
    both = own.join(texts, F.col("source_key") == F.col("row_key")).select(
        F.col("own_key").alias("row_key"), "chains", "own_id", F.col("own").alias("text"),
        F.col("id").alias("source_id"), F.col("text").alias("source"))
    return both.mapInArrow(_aligned(least_words, alike),
                           "row_key long, source_id long, start int, end int, n_words int, matched int").distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = 50, alike: float = 0.8) -> DataFrame:
    """Passages that an earlier document holds too, exactly or with a few words changed.

    Returns a row for each: (id, source_id, start, end, n_words, matched), with
    start and end as byte offsets in the UTF-8 text.  A passage has at least
    ``least_words`` words, of which at least the share ``alike`` matches the
    source in order.  The source is the document with the smallest id that holds
    the passage's seeds, so the first holder of a passage has no row for it.
    Every run of ``least_words`` unchanged words (20 at least) that an earlier document
    holds lies in a passage found.  A passage with words changed is found by several runs
    of five unchanged ones; it can be missed where few are left or where yet earlier
    documents hold them.

    Null, empty and short texts have no passages.  A row without an id comes
    after all others; rows with equal ids are not compared.  Repeated rows each
    give their rows.  Other columns of ``docs`` are ignored.
    """
    texts = _keyed(docs, id_col, text_col)
    found = texts.select("row_key", "id").join(_passages(texts, least_words, alike), "row_key")
    return found.select(F.col("id").alias(id_col), "source_id", "start", "end", "n_words", "matched")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data, done, parts = text.as_py(), 0, []
            if data is not None and ranges.is_valid:
                data = data.encode()
                for packed in sorted(ranges.as_py()):
                    start, end = packed >> 32, packed & 0xFFFFFFFF
                    parts.append(data[done:max(start, done)])
                    done = max(done, end)
                data = b"".join([*parts, data[done:]]).decode()
            texts.append(data)
        yield pa.record_batch([pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)],
                              names=batch.schema.names)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              least_words: int = 50, alike: float = 0.8) -> DataFrame:
    """The documents with every passage cut out that ``repeated_passages`` finds.

    All rows and columns stay; a text that is one repeated passage becomes empty.
    """
    found = _passages(_keyed(docs, id_col, text_col), least_words, alike)
    ranges = found.groupBy("row_key").agg(F.collect_set(F.expr("shiftleft(bigint(start), 32) + end")).alias("ranges"))
    key = F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)).alias("row_key")
    others = F.struct(*(c for c in docs.columns if c != text_col)).alias("row")
    rows = docs.select(key, others, F.col(text_col).alias("text")).join(ranges, "row_key", "left")
    cut = rows.select("row", "text", "ranges").mapInArrow(_cut, rows.select("row", "text", "ranges").schema)
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def document_passages(spark, tables_dir: str) -> DataFrame:
    """Every passage of over 50 words that a document of ``documents`` shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
