"""Groups of near-copies: documents joined by the Jaccard similarity of their shingles.

A document is the set of its distinct five-word shingles.  Two sets of
similarity t can only exist if, with all shingles in one global order, both
hold a common shingle among their first (1 - t) * n.  That must be true of
*every* global order, so the join finds candidates by the prefixes of one
order and keeps those whose prefixes meet in further orders too, before it
counts any full intersection.  Before texts are fetched, pairs also pass a bound:
each set has one bit for each of many cells, which says whether it holds an odd number
of shingles there.  Where the bits of two sets differ, the sets do too, so counting
those bits says in how many shingles two sets differ at least.

All orders put rare shingles first.  How often a shingle occurs is read from a
table of counters of fixed size, summed over the whole corpus; an inexact count
can make a prefix less selective but never loses a pair.

Groups of many near-copies do not become all pairs of them.  The documents
under one shingle are first compared with a single one of them, then those that
are still apart with another one.  Only what remains is compared in all pairs,
inside the task that holds a shingle, and only likely pairs leave it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.graph import connected_components, keep, only_with, store
from netgauge.llm.words import Block, blocks, mix, runs, words

COUNTER_BITS = 23
ORDERS = 3
LEADERS = 4
# With how many leaders a set is compared in one turn.
CHOSEN = 3
_SLICES = 64
_SIGNATURE_CELLS = 1024
_TILE_ROWS = 1024


def shingle_sets(block: Block, k: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block.

    A text of fewer than ``k`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    found = words(block)
    value, whole = runs(found.hash, found.offsets, k)
    sets = []
    for i, j in zip(found.offsets[:-1], found.offsets[1:]):
        if j - i >= k:
            own = value[i:j][whole[i:j]]
        elif j > i:
            own = runs(found.hash[i:j], np.array([0, j - i]), k)[0][:1] ^ np.uint64(j - i)
        else:
            own = value[:0]
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def set_id(own: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; equal sets have equal ones."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], dtype=np.uint64))[0].astype(np.int64))


def _cells(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _signature(own: np.ndarray) -> bytes:
    """One bit for each cell: whether an odd number of shingles falls into it.

    There are at least four times as many cells as shingles, so few of them meet.
    """
    cells = max(_SIGNATURE_CELLS, 1 << (4 * len(own)).bit_length())
    counts = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits(counts & 1).tobytes()


def _folded(signature: bytes, size: int = _SIGNATURE_CELLS // 8) -> np.ndarray:
    """The signature that the same set has with fewer cells, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint64).reshape(-1, size // 8), axis=0)


def _near(differ: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``total`` shingles together that differ in so many may be similar enough."""
    return (100 + percent) * (total - differ) >= 2 * percent * total


def _describe(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text its set's id, size and signature; per task also its counts of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for block in blocks(batch["text"]):
                sets = shingle_sets(block, k)
                sizes += map(len, sets)
                ids += map(set_id, sets)
                signatures += map(_signature, sets)
                cells, times = np.unique(_cells(np.concatenate(sets)), return_counts=True)
                counts[cells] += times.astype(np.int32)
            yield pa.record_batch([batch["row_key"], batch["id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                   pa.array(signatures, pa.binary()), pa.array([_folded(v).tobytes() for v in signatures], pa.binary()),
                                   pa.nulls(len(sizes), pa.int32())], names=_DESCRIBED)
        none = pa.nulls(_SLICES, pa.int64())
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, _SLICES)]
        yield pa.record_batch([none, none, none, none, pa.array(parts, pa.binary()), pa.nulls(_SLICES, pa.binary()),
                               pa.array(range(_SLICES), pa.int32())],
                              names=_DESCRIBED)

    return run


_DESCRIBED = ["row_key", "id", "n", "set_id", "counts", "brief", "slice"]
_DESCRIBED_TYPE = "row_key long, id long, n long, set_id long, counts binary, brief binary, slice int"


def _add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << COUNTER_BITS) // _SLICES, dtype=np.int64)
    for batch in batches:
        for part in batch["counts"]:
            total += np.frombuffer(zlib.decompress(part.as_buffer()), dtype=np.int32)
    width = np.round(4 * np.log2(total + 1)).astype(np.uint8)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([width.tobytes()], pa.binary())],
                          names=["slice", "widths"])


def _ordered(own: np.ndarray, widths: np.ndarray, order: int) -> np.ndarray:
    """A set in the given global order: rare shingles first, ties in an order of its own."""
    tie = mix(own + np.uint64(order)) >> np.uint64(8)
    return own[np.argsort(widths[_cells(own)].astype(np.uint64) << np.uint64(56) | tie)]


def _probe_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _prefixes(k: int, percent: int, widths: Broadcast) -> Callable:
    """(shingle, set_id, spot) for the prefix in the first order of each text's set.

    ``spot`` holds the size of the set in its upper half and the place in the lower.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text within a task give their rows once
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = {set_id(s): s for s in shingle_sets(block, k) if len(s)}
                sets = {i: s for i, s in sets.items() if i not in seen}
                seen.update(sets)
                if not sets:
                    continue
                size = np.array([len(s) for s in sets.values()], dtype=np.int64)
                length = np.array([_probe_length(n, percent) for n in size.tolist()], dtype=np.int64)
                first = np.concatenate([_ordered(s, widths.value, 0)[:m] for s, m in zip(sets.values(), length.tolist())])
                place = np.arange(len(first)) - np.repeat(np.cumsum(length) - length, length)
                yield pa.record_batch([
                    pa.array(first.view(np.int64)), pa.array(np.repeat(np.array(list(sets), dtype=np.int64), length)),
                    pa.array(np.repeat(size, length) << 32 | place)], names=["shingle", "set_id", "spot"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows, sorted by shingle and set, of shingles that several sets hold.

    Of a shingle's rows only the first is carried from one batch to the next.
    """
    carried, written = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([carried, batch] if carried else [batch]).combine_chunks()
        shingle, owner = table["shingle"].to_numpy(), table["set_id"].to_numpy()
        edge = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1], [True])))
        several = owner[edge[:-1]] != owner[edge[1:] - 1]
        length = np.diff(edge)
        keep_row = np.repeat(several, length)
        last = edge[-2]
        if written:
            keep_row[0] = False
        written = bool(several[-1]) or (written and last == 0)
        carried = table.slice(last, 1).to_batches()[0]
        yield from table.filter(pa.array(keep_row)).to_batches()


def _may_link(percent: int) -> Callable:
    """Drop pairs whose signatures differ too much for sets above the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for x, y in zip(batch["a_signature"].to_pylist(), batch["b_signature"].to_pylist()):
                size = min(len(x), len(y))
                differ.append(int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum(dtype=np.int64)))
            stay = _near(np.array(differ, dtype=np.int64), batch["total"].to_numpy(), percent)
            yield batch.select(["a", "b", "a_key", "b_key"]).filter(pa.array(stay))

    return run


def _apart(percent: int) -> Callable:
    """Likely pairs of sets under one shingle whose labels still differ, tile by tile.

    A pair stays if sizes and places leave room for enough common shingles behind the
    one at hand, which may be the first that both prefixes share, and so do the signatures.
    """

    def likely(tile: pa.Table) -> pa.RecordBatch:
        own, label, n, place, part = (tile[c].to_numpy() for c in ("set_id", "label", "n", "place", "part"))
        left = n - place
        total = n[:, None] + n
        pair = (n[:, None] < n) | (n[:, None] == n) & (own[:, None] < own)
        pair &= (label[:, None] != label) & (percent * n <= 100 * n[:, None])
        pair &= percent * total <= (100 + percent) * np.minimum(left[:, None], left)
        if tile["low"][0] != tile["high"][0]:
            pair &= part[:, None] != part
        a, b = np.nonzero(pair)
        if len(a):
            bits = np.frombuffer(b"".join(tile["brief"].to_pylist()), np.uint64).reshape(len(own), -1)
            stay = [_near(np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64), total[i, j], percent)
                    for i, j in ((a[at:at + 65536], b[at:at + 65536]) for at in range(0, len(a), 65536))]
            a, b = a[np.concatenate(stay)], b[np.concatenate(stay)]
        return pa.record_batch([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch])
            key = np.stack([table[c].to_numpy() for c in ("shingle", "low", "high")])
            edge = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, end in zip(np.append(0, edge), edge):
                yield likely(table.slice(start, end - start))
            waiting = table.slice(edge[-1] if len(edge) else 0).to_batches()
        if waiting:
            yield likely(pa.Table.from_batches(waiting))

    return run


def _similar(k: int, percent: int, widths: Broadcast) -> Callable:
    """Keep pairs whose prefixes meet in every further order and whose sets are similar enough."""

    def sets_of(column: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Each text's set and its prefixes.  Pairs lie sorted by one end, so a text that
        many pairs share stands in rows that follow each other and is read once."""
        texts = pc.run_end_encode(column)
        times = iter(np.diff(texts.run_ends.to_numpy(), prepend=0).tolist())
        for block in blocks(texts.values):
            for own in shingle_sets(block, k):
                length = _probe_length(len(own), percent)
                yield from repeat((own, [_ordered(own, widths.value, order)[:length] for order in range(1, ORDERS)]), next(times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = []
            for (x, x_first), (y, y_first) in zip(sets_of(batch["a_text"]), sets_of(batch["b_text"])):
                meet = all(len(np.intersect1d(*ends, assume_unique=True)) for ends in zip(x_first, y_first))
                shared = len(np.intersect1d(x, y, assume_unique=True)) if meet else 0
                stay.append(meet and (100 + percent) * shared >= percent * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(stay, pa.bool_()))

    return run


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Group documents that a chain of near-copies joins.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` of the union.  Returns one row per input row:
    (id, n_shingles, component_id), where component_id is the smallest id
    reachable by links, the document's own included.

    A null or empty text, or one without words, has an empty set and is
    linked with nothing.  A text shorter than ``shingle_words`` is one shingle.
    Repeated rows each give a row.  A row without an id takes part in links but
    never names a group; a group without any id has a null component_id.
    Other columns of ``docs`` are ignored.  Sets are told apart by a 64-bit
    fingerprint and shingles by a 64-bit hash.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))

    described = keep(texts.mapInArrow(_describe(shingle_words), _DESCRIBED_TYPE))
    rows = described.where("slice is null").select("row_key", "id", "n", "set_id")
    counted = (described.where("slice is not null").select("slice", "counts").groupBy("slice")
               .applyInArrow(_add_counts, "slice int, widths binary"))
    # One byte for each of the counters, whatever the size of the corpus.
    by_slice = {r["slice"]: bytes(r["widths"]) for r in counted.collect()}
    widths = np.frombuffer(b"".join(by_slice[i] for i in sorted(by_slice)), dtype=np.uint8)
    widths = docs.sparkSession.sparkContext.broadcast(widths)

    held = (texts.select("text").mapInArrow(_prefixes(shingle_words, percent, widths),
                                            "shingle long, set_id long, spot long")
            .repartition("shingle").sortWithinPartitions("shingle", "set_id")
            .mapInArrow(_shared, "shingle long, set_id long, spot long"))
    held = store(held, "shared-shingles")

    members = held.select("set_id").distinct()
    known = keep(described.where("slice is null").join(members, "set_id").groupBy("set_id").agg(
        F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.first("counts").alias("signature"), F.first("brief").alias("brief")))

    def linked(pairs: DataFrame) -> DataFrame:
        ends = only_with(known, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id")
        for end in ("a", "b"):
            pairs = pairs.join(ends.select(F.col("set_id").alias(end), F.col("row_key").alias(f"{end}_key"),
                                            F.col("n").alias(f"{end}_n"), F.col("signature").alias(f"{end}_signature")), end)
        likely = pairs.select("a", "b", "a_key", "b_key", "a_signature", "b_signature", (F.col("a_n") + F.col("b_n")).alias("total"))
        likely = keep(likely.mapInArrow(_may_link(percent), "a long, b long, a_key long, b_key long"))
        # Only these texts leave their place; of repeated rows one is enough.
        needed = only_with(texts.select("row_key", "text"), likely.select(F.explode(F.array("a_key", "b_key")).alias("row_key")), "row_key")
        needed = needed.dropDuplicates(["row_key"])
        for end in ("a", "b"):
            likely = likely.join(needed.select(F.col("row_key").alias(f"{end}_key"), F.col("text").alias(f"{end}_text")), f"{end}_key")
        return likely.select("a", "b", "a_text", "b_text").mapInArrow(_similar(shingle_words, percent, widths), "a long, b long")

    # Equal labels mean that links join two sets; different ones are still open.
    labels, links = known.select("set_id", F.col("set_id").alias("label")), []
    tested = keep(known.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0))
    # Sizes and places must leave room for enough common shingles from the one at hand on.
    n, place = ([F.expr(part.format(spot)) for spot in ("spot", "lead.spot")] for part in ("shiftright({}, 32)", "({} & 4294967295)"))
    room = (percent * F.greatest(*n) <= 100 * F.least(*n)) & (
        percent * (n[0] + n[1]) <= (100 + percent) * F.least(n[0] - place[0], n[1] - place[1]))
    for turn in range(LEADERS):
        open_ = held.join(labels, "set_id").repartition("shingle")
        lead = F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "label", "spot"))
        leads = open_.groupBy("shingle").agg(lead.alias("lead"), F.min("label").alias("x"), F.max("label").alias("y"), (F.count("*") == 2).alias("two"))
        # Where all labels under a shingle are equal, they stay so: it is done with.
        open_ = store(open_.join(leads.where("x < y").select("shingle", "lead", "two"), "shingle"), "open-shingles")
        # The only pair under a shingle is compared at once, which settles that shingle.
        held = open_.where("not two").select("shingle", "set_id", "spot")
        # A set may meet another leader under each shingle; those it meets most often are the likeliest copies.
        met = open_.where("label <> lead.label").where(room).groupBy(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b")).agg(
            F.max("two").alias("two"), F.count("*").alias("times")).join(tested, ["a", "b"], "left_anti")
        best = F.filter(F.sort_array(F.collect_list(F.struct("times", "a", "two")), False), lambda v, i: v["two"] | (i < CHOSEN))
        pairs = keep(met.groupBy("b").agg(best.alias("best")).select(F.explode("best.a").alias("a"), "b"))
        tested = tested.union(pairs).union(pairs.select("b", "a"))
        found = keep(linked(pairs))
        links.append(found)
        moved = found.join(labels, F.col("a") == F.col("set_id")).groupBy("b").agg(F.min("label").alias("moved"))
        labels = keep(labels.join(moved, F.col("set_id") == F.col("b"), "left").select(
            "set_id", F.coalesce("moved", "label").alias("label")))
        # A label is a set itself; where that one has moved on, its followers go along.
        ahead = labels.select(F.col("set_id").alias("label"), F.col("label").alias("next"))
        labels = keep(labels.join(ahead, "label").select("set_id", F.least("label", "next").alias("label")))

    # What is left: sets under one shingle whose labels still differ.  Large groups are
    # cut into parts, and each two parts are compared in a tile of their own.
    grouped = held.join(labels, "set_id")
    still = grouped.groupBy("shingle").agg(F.ceil(F.count("*") / (_TILE_ROWS // 2)).alias("parts"), F.min("label").alias("x"), F.max("label").alias("y"))
    rest = grouped.join(still.where("x < y").select("shingle", "parts"), "shingle").join(known.select("set_id", "brief"), "set_id")
    rest = rest.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).select(
        "shingle", "set_id", "label", "brief", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
        F.expr("shiftright(spot, 32)").alias("n"), F.expr("spot & 4294967295").alias("place"))
    tile = ["shingle", "low", "high"]
    rest = rest.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    pairs = rest.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_apart(percent), "a long, b long")
    links.append(keep(linked(keep(pairs.distinct().join(tested, ["a", "b"], "left_anti")))))
    whole = connected_components(reduce(DataFrame.union, links))

    labelled = rows.join(whole, F.col("set_id") == F.col("node"), "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("label"))
    first = labelled.where("n > 0").groupBy("label").agg(F.min("id").alias("first"))
    return labelled.join(first, "label", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def near_copy_groups(spark, tables_dir: str) -> DataFrame:
    """The near-copy group of every document of the ``documents`` table."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
