"""Phrases whose words stand together far more often than chance would have it.

Counting every run of words of a corpus would exchange several times its size.
Here each shard of the texts is summed up first, in three steps:

1. Words and pairs of neighbours are counted in a fixed number of cells, several to
   a cell.  A cell's count is never below that of anything in it, so what stands in
   a small cell is rare, and so is every longer run that holds it.  Runs of three words
   whose pairs may be frequent are counted the same way: in a large corpus most pairs
   are, while few of the runs that they chain up to stand anywhere again.
2. At each word begins the longest run, up to five words, that may still be
   frequent.  A shard sorts its runs and builds a weighted acyclic automaton of them:
   each path spells a run, each edge carries how often the runs through it stand in
   the shard, and states with equal continuations are one.
3. Automata are cut by ranges of their first words.  Those of one range meet in one
   task, which unites them and sums their weights.  The weight of each edge then is
   the exact count of the phrase that leads to it.

A phrase's parts are phrases as well, so their counts come from the same automata.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.llm.graph import store
from netgauge.llm.words import _BASE, _LOWER, Block, blocks, hash_ranges, mix, places

# What each byte is: part of a word, a gap between words, or the end of a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2

_CELL_BITS = 26
_LOW_BITS = 16
# These bound what a task holds at once, however many texts it reads.
_CELLS_AT_ONCE = 1 << 21
_RUNS_AT_ONCE = 1 << 18
_WORDS_A_RANGE = 1 << 21
_EDGE = np.dtype([("word", "<i4"), ("target", "<i4"), ("weight", "<i8")])


@dataclass
class Pieces:
    """The words of a block: place, code, and how many words the piece still has from there on."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    left: np.ndarray
    text: np.ndarray


def pieces(block: Block, language: np.ndarray) -> Pieces:
    """Cut a block into words.  Codes of equal words of different languages differ."""
    kind = _KIND[block.data]
    edge = np.ones(len(kind) + 1, dtype=bool)
    edge[1:-1] = (kind[1:] == 0) != (kind[:-1] == 0)
    edge[block.offsets] = True
    at = np.flatnonzero(edge)
    keep = np.append(kind, 1)[at] == 0
    start, end = at[keep], np.append(at, 0)[1:][keep]
    text = np.searchsorted(block.offsets, start, side="right") - 1
    piece = np.cumsum(kind == 2)[start] + text
    left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))
    # The factor tells the word "de" of language "es" from the word "es" of language "de".
    code = mix(hash_ranges(_LOWER[block.data], start, end) + language[text] * np.uint64(_BASE))
    return Pieces(start, end, code, left, text)


def _pairs(code: np.ndarray) -> np.ndarray:
    return mix(code[:-1] * np.uint64(_BASE) + code[1:])


def _threes(code: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each run of three words that begins at ``at``."""
    return mix(mix(code[at] * np.uint64(_BASE) + code[at + 1]) * np.uint64(_BASE) + code[at + 2])


def _row_hash(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of 64-bit numbers."""
    value = np.zeros(len(rows), np.uint64)
    for column in rows.view(np.uint64).T:
        value = mix(value * np.uint64(_BASE) + column)
    return value


def _cell(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - _CELL_BITS)).astype(np.uint32)


def _grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """The rows of sorted batches, one key after the other, never all at once."""
    rows = ({c: v[i].as_py() for c, v in zip(batch.schema.names, batch.columns)} for batch in batches for i in range(batch.num_rows))
    return groupby(rows, lambda row: tuple(row[k] for k in keys))


def _is_full(full: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value's cell reaches the least count; ``full`` has a bit for each cell."""
    cell = _cell(value)
    return (full[cell >> np.uint32(3)] << (cell & np.uint32(7)).astype(np.uint8) & 0x80).astype(bool)


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of a batch, the number of each text's, and a hash for each text's."""
    found = batch["lang"].dictionary_encode()
    names = found.dictionary.to_pylist()
    number = found.indices.to_numpy(zero_copy_only=False)
    block = next(blocks(found.dictionary, 1 << 40), None)
    own = hash_ranges(block.data, block.offsets[:-1], block.offsets[1:]) if block else np.zeros(0, np.uint64)
    return names, number, own[number]


def _may_go_on(found: Pieces, full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a word, a pair and a run of three begins that may be frequent by its words and pairs."""
    word = _is_full(full, found.code)
    pair = np.append(_is_full(full, _pairs(found.code)) & (found.left[:-1] > 1) & word[:-1] & word[1:], False)
    return word, pair, np.append(pair[:-1] & pair[1:], False)


def _count_cells(least: int, full: np.ndarray | None = None):
    """The cells of all words and pairs, by range; each at most ``least`` times from one block of them.

    With ``full``, the cells of the runs of three words that may be frequent by it.
    """

    def packed(cells: np.ndarray, words: int) -> pa.RecordBatch:
        cell, times = np.unique(cells, return_counts=True)
        cell = np.repeat(cell, np.minimum(times, least))
        cuts = np.searchsorted(cell, np.arange(0, (1 << _CELL_BITS) + 1, 1 << _LOW_BITS))
        low = cell.astype("<u2")
        rows = [low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        total = np.zeros(len(rows), np.int64)
        total[0] = words
        return pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary()), pa.array(total)],
                               names=["range", "cells", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, words = [], 0, 0
        for batch in batches:
            _, _, language = _languages(batch)
            for block in blocks(batch["text"]):
                found = pieces(block, language[block.first:block.first + len(block)])
                if not len(found.code):
                    continue
                if full is None:
                    values = np.concatenate([found.code, _pairs(found.code)[found.left[:-1] > 1]])
                else:
                    values = _threes(found.code, np.flatnonzero(_may_go_on(found, full)[2]))
                waiting.append(_cell(values))
                size, words = size + len(values), words + len(found.code)
                if size >= _CELLS_AT_ONCE:
                    yield packed(np.concatenate(waiting), words)
                    waiting, size, words = [], 0, 0
        if waiting:
            yield packed(np.concatenate(waiting), words)

    return run


def _full_cells(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (own,), rows in _grouped(batches, "range"):
            count, words = np.zeros(1 << _LOW_BITS, np.int64), 0
            for row in rows:
                words += row["words"]
                count += np.bincount(np.frombuffer(row["cells"], "<u2"), minlength=len(count))
            yield pa.record_batch([pa.array([own], pa.int32()), pa.array([np.packbits(count >= least).tobytes()]), pa.array([words])],
                                  names=["range", "full", "words"])

    return run


class Runs:
    """Distinct runs of words with their counts, gathered block by block.

    With ``in_order=False`` runs come in any order, which takes one sort instead of one
    for each word.  A run can then be there twice in the rare case that hashes collide.
    """

    def __init__(self, longest: int, in_order: bool = True) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0
        self.longest = longest
        self.in_order = in_order

    def add(self, runs: np.ndarray, count: np.ndarray) -> None:
        self.parts.append((runs, count))
        self.waiting += len(runs)
        if self.waiting > 2 * _RUNS_AT_ONCE:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All runs gathered so far, each once."""
        runs = np.concatenate([r for r, _ in self.parts] or [np.zeros((0, self.longest), np.int64)])
        count = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        self.parts = []
        order = np.lexsort(runs.T[::-1]) if self.in_order else np.argsort(_row_hash(runs))
        runs, count = runs[order], count[order]
        new = np.flatnonzero(np.concatenate(([True], (runs[1:] != runs[:-1]).any(axis=1)))[:len(runs)])
        if len(new):
            runs, count = runs[new], np.add.reduceat(count, new)
        # What is new since the last merge may take as much room as what was there.
        self.parts, self.waiting = [(runs, count)], 0
        return runs, count


@dataclass
class Automaton:
    """A weighted acyclic automaton: state s has the edges first[s]:first[s + 1], and the last state is the root.

    State 0 has none.  An edge's weight is the sum over all runs that lead through it.
    """

    first: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, runs: np.ndarray, count: np.ndarray) -> Automaton:
        """Build it from runs in order, the last words first; 0 stands for no word."""
        begins = np.ones(len(runs), dtype=bool)
        levels = []
        for depth in range(runs.shape[1]):
            begins[1:] = begins[1:] & (depth > 0) | (runs[1:, depth] != runs[:-1, depth])
            levels.append(np.flatnonzero(begins & (runs[:, depth] > 0)))
        before = np.concatenate(([0], np.cumsum(count)))
        parts, sizes, states = [], [np.zeros(1, np.int64)], 1
        target = np.zeros(len(levels[-1]), np.int64)
        for depth in range(runs.shape[1] - 1, -1, -1):
            at = levels[depth]
            edges = np.zeros(len(at), _EDGE)
            edges["word"], edges["target"] = runs[at, depth], target
            # A node ends with the next one of its level or above; a run that ends above has no word here.
            change = np.flatnonzero(np.concatenate(([True], (runs[1:, :depth + 1] != runs[:-1, :depth + 1]).any(axis=1), [True])))
            edges["weight"] = before[change[np.searchsorted(change, at, side="right")]] - before[at]
            above = levels[depth - 1] if depth else np.zeros(1, np.int64)
            parent = np.searchsorted(above, at, side="right") - 1
            own = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1]))[:len(at)])
            target = np.zeros(len(above), np.int64)
            if len(at):
                value = edges["word"].astype(np.uint64) * np.uint64(_BASE) + edges["weight"].astype(np.uint64)
                value = mix(mix(value) + edges["target"].astype(np.uint64))
                _, one, state = np.unique(np.add.reduceat(value, own), return_index=True, return_inverse=True)
                degree = np.diff(np.append(own, len(at)))
                target[parent[own]] = states + state
                parts.append(edges[places(own[one], degree[one])])
                sizes.append(degree[one])
                states += len(one)
        return cls(np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype("<i4"), np.concatenate([np.zeros(0, _EDGE), *parts]))

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For one word, two words and so on: all phrases, their counts, and how often a run ends with them."""
        total = np.concatenate(([0], np.cumsum(self.edges["weight"])))
        total = total[self.first[1:]] - total[self.first[:-1]]
        runs, state = np.zeros((1, longest), np.int64), np.array([len(self.first) - 2])
        for depth in range(longest):
            degree = self.first[state + 1] - self.first[state]
            edge = self.edges[places(self.first[state].astype(np.int64), degree)]
            runs = np.repeat(runs, degree, axis=0)
            runs[:, depth] = edge["word"]
            state = edge["target"]
            yield runs, edge["weight"], edge["weight"] - total[state]


_SHARD = "lang string, range int, total long, words array<string>, first binary, edges binary"


def _summed_up(full: np.ndarray, full_threes: np.ndarray, ranges: int, longest: int):
    """One automaton for each language and range of first words of a shard."""

    def automata(names: list[str], runs: np.ndarray, count: np.ndarray, text_of: dict[int, str]) -> Iterator[pa.RecordBatch]:
        code = runs[:, 1:].view(np.uint64)
        part = (mix(code[:, 0] + code[:, 1] * np.uint64(_BASE)) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        key = runs[:, 0] * ranges + part.astype(np.int64)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        for rows in np.split(order, cuts) if len(order) else []:
            table, number = np.unique(np.append(code[rows].ravel(), np.uint64(0)), return_inverse=True)
            gathered = Runs(longest)
            gathered.add(number[:-1].reshape(-1, longest), count[rows])
            made = Automaton.of(*gathered.merge())
            spelt = [text_of[c] for c in table[1:].tolist()]
            yield pa.record_batch(
                [pa.array([names[runs[rows[0], 0]]]), pa.array([int(part[rows[0]])], pa.int32()), pa.array([0]),
                 pa.array([spelt], pa.list_(pa.string())), pa.array([made.first.tobytes()]), pa.array([made.edges.tobytes()])],
                names=["lang", "range", "total", "words", "first", "edges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        total: dict[str, int] = {}
        text_of: dict[int, str] = {}
        gathered = Runs(longest + 1, in_order=False)
        for batch in batches:
            own, number, language = _languages(batch)
            known = np.array([names.setdefault(name, len(names)) for name in own], np.int64)[number]
            for block in blocks(batch["text"]):
                here = slice(block.first, block.first + len(block))
                found = pieces(block, language[here])
                for i, n in enumerate(np.bincount(known[here][found.text], minlength=len(names))):
                    total[list(names)[i]] = total.get(list(names)[i], 0) + int(n)
                code, size = found.code, len(found.code)
                if not size:
                    continue
                goes_on, pair, three = _may_go_on(found, full)
                at = np.flatnonzero(three)
                three[at] = _is_full(full_threes, _threes(code, at))
                value = np.where(goes_on, code, 0).astype(np.uint64)
                runs = np.zeros((size, longest + 1), np.uint64)
                runs[:, 1] = value
                for k in range(1, min(longest, size)):
                    goes_on[:size - k] &= pair[:size - 1] if k == 1 else three[k - 2:size - 2]
                    goes_on[size - k:] = False
                    runs[:size - k, k + 1] = np.where(goes_on[:size - k], code[k:], 0)
                    value = mix(value + runs[:, k + 1] * np.uint64(_BASE))
                some = np.flatnonzero(runs[:, 1])
                _, one, times = np.unique(value[some], return_index=True, return_counts=True)
                chosen = runs[some[one]].view(np.int64)
                chosen[:, 0] = known[here][found.text[some[one]]]
                gathered.add(chosen, times)
                word, at = np.unique(code[some], return_index=True)
                lower = _LOWER[block.data]
                for c, i in zip(word.tolist(), some[at].tolist()):
                    if c not in text_of:
                        text_of[c] = lower[found.start[i]:found.end[i]].tobytes().decode()
            if sum(len(r) for r, _ in gathered.parts) > 4 * _RUNS_AT_ONCE:
                yield from automata(list(names), *gathered.merge(), text_of)
                gathered, text_of = Runs(longest + 1, in_order=False), {}
        yield from automata(list(names), *gathered.merge(), text_of)
        rows = len(total)
        yield pa.record_batch(
            [pa.array(list(total), pa.string()), pa.array([None] * rows, pa.int32()), pa.array(list(total.values()), pa.int64()),
             pa.array([None] * rows, pa.list_(pa.string())), *[pa.array([None] * rows, pa.binary())] * 2],
            names=["lang", "range", "total", "words", "first", "edges"])

    return run


def _united(least: int, longest: int):
    """The phrases of a range with their counts over all shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _), rows in _grouped(batches, "lang", "range"):
            numbers: dict[str, int] = {}
            gathered = Runs(longest)
            for row in rows:
                shard = Automaton(np.frombuffer(row["first"], "<i4"), np.frombuffer(row["edges"], _EDGE))
                number = np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in row["words"])], np.int64)
                for runs, _, ends in shard.phrases(longest):
                    gathered.add(number[runs[ends > 0]], ends[ends > 0])
            spelt = ["", *numbers]
            for size, (runs, count, _) in enumerate(Automaton.of(*gathered.merge()).phrases(longest), 1):
                # Runs that begin with the same word may lie in several ranges.
                keep = np.flatnonzero(count >= (least if size > 1 else 1))
                for at in range(0, len(keep), 65536):
                    some = keep[at:at + 65536]
                    phrase = [" ".join([spelt[w] for w in run[:size]]) for run in runs[some].tolist()]
                    yield pa.record_batch([pa.array([lang] * len(some), pa.string()), pa.array(phrase, pa.string()),
                                           pa.array([size] * len(some), pa.int32()), pa.array(count[some])], names=["lang", "phrase", "size", "n"])

    return run


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100,
                  longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that stand at least ``least`` times in a language.

    Returns (lang, phrase, size, n), a phrase's words joined by spaces, and (lang,
    total) with the number of all words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def full_cells(*known: np.ndarray) -> tuple[np.ndarray, int]:
        """One bit for each cell (8 MB, whatever the size of the corpus), and the number of words."""
        cells = texts.mapInArrow(_count_cells(least, *known), "range int, cells binary, words long").repartition("range")
        cells = cells.sortWithinPartitions("range").mapInArrow(_full_cells(least), "range int, full binary, words long").collect()
        bits = b"".join(bytes(row.full) for row in sorted(cells))
        return np.frombuffer(bits, np.uint8), sum(row.words for row in cells)

    full, words = full_cells()
    full_threes, _ = full_cells(full)
    ranges = 8 + words // _WORDS_A_RANGE
    shards = store(texts.mapInArrow(_summed_up(full, full_threes, ranges, longest), _SHARD), "phrases")
    counts = shards.where("range is not null").repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(
        _united(least, longest), "lang string, phrase string, size int, n long")
    counts = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return store(counts, "phrase-counts"), shards.where("range is null").groupBy("lang").agg(F.sum("total").alias("total"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, longest: int = 5,
                 most: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``most`` most telling phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs.  A phrase has 2 to ``longest``
    words of one piece and stands ``a >= least`` times; overlaps count.  Cut in two,
    its parts stand l and r times by themselves, and with n words in the language its
    score is floor(1000 * a * n / (l * r)).  The cut with the lowest score counts, of
    several the first.  A phrase goes if a longer one that holds it stands at least
    ``absorbed`` percent as often.

    Ranks go by score, then a, then the phrase in byte order.  Null texts have no
    words, and documents without a language count as ``und``.  Repeated rows each
    count; other columns are ignored.
    """
    counts, totals = phrase_counts(docs, lang_col, text_col, least, longest)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    # A longer phrase holds one that is a word shorter and stands as often at least.
    inner = F.explode(F.array(F.slice(words, F.lit(1), F.col("size") - 1), F.slice(words, F.lit(2), F.col("size") - 1)))
    longer = phrases.where("size > 2").select("lang", inner.alias("inner"), "a").groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))).drop("longer")

    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumns({
        "l_part": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "r_part": F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above = (wide("a") * 1000).cast("decimal(23,0)") * F.col("total").cast("decimal(15,0)")
    scored = cuts.withColumns({"above": above, "below": wide("l") * wide("r")}).withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, tables_dir: str) -> DataFrame:
    """The leading phrases of each language of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
