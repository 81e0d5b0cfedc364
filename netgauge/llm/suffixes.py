"""Exact substring deduplication with a sparse suffix array.

A byte is removed if a string of ``length`` bytes that covers it also starts in
a document with a smaller id.  Indexing the suffix at every byte would multiply
the corpus, so suffixes start only at anchors: of the ``_LEAD``-byte strings in
a window of ``length`` bytes, the one with the smallest hash.  Equal windows
choose equal anchors, so every repeated window is found through its anchor.

1. Copies of a whole text only wait for the end; the first of them stands in.
2. Anchors whose leading bytes occur in a single document are left out.
3. The others become suffixes with the windows that chose them.  Splitters
   sampled from the corpus deal them out by their leading bytes.
4. Each bucket is sorted by eight bytes at a time, refining only what is still
   tied (multikey quicksort), and equal windows keep their first document.
5. Leading bytes shared by very many documents span several buckets.  What
   each bucket keeps under the leads at its edges is compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.words import Block, blocks, byte_runs, gather, mix

_LEAD = 20
# Anchors are exchanged by five bytes of their hash, as the zeros above them take no room.
# Anchors that fall together only become suffixes, whose bytes are then compared.
_ANCHOR = np.uint64((1 << 40) - 1)
_PIECE = 100_000
_LAST = (1 << 63) - 1
_SAMPLED = 64
_BUCKETS = 512
_SUFFIX = "bucket int, rank long, row_key long, start int, skip int, segment binary"
_FOUND = "place long, rank long, row_key long, start int, skip int, segment binary, end int"


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a block's windows of ``length`` bytes.

    Returns their positions, the first and the last window that chose each, and
    the hashes of their leading bytes.
    """
    n = len(block.data) - length + 1
    none = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return none, none, none, none.astype(np.uint64)
    value = byte_runs(block.data, _LEAD)
    low = np.uint64(0xFFFFFFFF)
    least = (value & ~low) | np.arange(len(value), dtype=np.uint64)
    width, have = length - _LEAD + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    opens = np.zeros(len(block.data) + 1, dtype=np.int8)
    long_enough = np.diff(block.offsets) >= length
    opens[block.offsets[:-1][long_enough]] += 1
    opens[block.offsets[1:][long_enough] - length + 1] -= 1
    window = np.flatnonzero(np.cumsum(opens[:n], dtype=np.int8))
    chosen = (least[window] & low).astype(np.int64)
    if not len(chosen):
        return none, none, none, none.astype(np.uint64)
    edge = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1], [True])))
    place = chosen[edge[:-1]]
    return place, window[edge[:-1]], window[edge[1:] - 1], value[place]


def _owner(block: Block, place: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.offsets, place, side="right") - 1


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["row_key"].to_numpy()
            for block in blocks(batch["text"]):
                place, _, _, value = anchors(block, length)
                # In this order the zeros of an anchor meet those at the start of the next row.
                yield pa.record_batch([pa.array(key[_owner(block, place) + block.first]), pa.array((value & _ANCHOR).view(np.int64))],
                                      names=["row_key", "anchor"])

    return run


def _lead_rows(length: int):
    """The leading eight bytes of every anchor, as a signed number that sorts as they do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                place = anchors(block, length)[0]
                yield pa.record_batch([pa.array(_signed(_words_at(np.ascontiguousarray(block.data), place)))], names=["lead"])

    return run


def _signed(value: np.ndarray) -> np.ndarray:
    return (value ^ np.uint64(1 << 63)).view(np.int64)


def _words_at(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one number that sorts as they do."""
    every = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    return every[place].astype(np.uint64)


def _suffix_rows(length: int, splitters: np.ndarray):
    """Suffixes at the anchors listed in ``shared``, with the windows around them.

    A lead that is a splitter several times over is so frequent that it gets all
    the buckets between; its suffixes are spread over them by document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank = batch["row_key"].to_numpy(), batch["rank"].to_numpy()
            for block in blocks(batch["text"], 1 << 20):
                place, first, last, value = anchors(block, length)
                shared = batch["shared"].slice(block.first, len(block)).flatten().to_numpy().view(np.uint64)
                own = np.isin(value & _ANCHOR, shared)
                place, first, last = place[own], first[own], last[own]
                row = _owner(block, place)
                data = np.ascontiguousarray(block.data)
                lead = _signed(_words_at(data, place))
                low, high = np.searchsorted(splitters, lead, "left"), np.searchsorted(splitters, lead, "right")
                owner = key[row + block.first]
                bucket = low + (owner & 0xFFFFFF) % (np.maximum(high - low, 1))
                yield pa.record_batch([
                    pa.array(bucket.astype(np.int32)), pa.array(rank[row + block.first]), pa.array(owner),
                    pa.array((first - block.offsets[row]).astype(np.int32)), pa.array((place - first).astype(np.int32)),
                    gather(data, first, last + length)],
                    names=["bucket", "rank", "row_key", "start", "skip", "segment"])

    return run


def multikey_sort(keys: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by several keys, looking at a key only where all before it tie.

    Returns the order and the places in it where a run of equal rows begins,
    with the number of rows at the end.
    """
    order = edge = None
    for key in keys:
        if order is None:
            order = np.argsort(key, kind="stable")
            tied, run = np.arange(len(key)), np.zeros(len(key), dtype=np.int64)
            fresh = np.zeros(len(key) + 1, dtype=bool)
            fresh[[0, -1]] = True
        else:
            length = np.diff(edge)
            run = np.repeat(np.arange(len(length)), length)
            tied = np.flatnonzero(np.repeat(length > 1, length))
            run = run[tied]
            rows = order[tied]
            order[tied] = rows[np.lexsort((key[rows], run))]
        value = key[order[tied]]
        fresh[tied[1:]] |= (value[1:] != value[:-1]) & (run[1:] == run[:-1])
        edge = np.flatnonzero(fresh)
    return order, edge


def _later(rank: np.ndarray, order: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Whether an equal row has a smaller rank, for each row."""
    later = np.zeros(len(rank), dtype=bool)
    if len(rank):
        least = np.minimum.reduceat(rank[order], edge[:-1])
        later[order] = rank[order] > np.repeat(least, np.diff(edge))
    return later


def _lead_hash(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One number for the ``_LEAD`` bytes at each place, which equal windows have at their anchor."""
    value = np.zeros(len(place), dtype=np.uint64)
    for at in (0, 8, _LEAD - 8):
        value = mix(value ^ _words_at(data, place + at))
    return value.view(np.int64)


def _repeats(piece: pa.Table, length: int, edges: bool) -> pa.Table:
    """The byte ranges of a sorted piece that an earlier document holds too.

    With ``edges``, also the suffixes kept under the first and the last lead of
    each bucket.  ``place`` says where a row is needed next: the text to cut, or
    the suffixes with the same ``_LEAD`` bytes.
    """
    rank, skip = piece["rank"].to_numpy(), piece["skip"].to_numpy()
    start = piece["start"].to_numpy()
    segment = piece["segment"].combine_chunks()
    offsets = np.frombuffer(segment.buffers()[1], np.int32)[segment.offset:segment.offset + len(segment) + 1].astype(np.int64)
    # Zeros behind the last segment, so that eight bytes can be read at any place in it.
    data = np.concatenate((np.frombuffer(segment.buffers()[2], np.uint8)[:offsets[-1]], np.zeros(8, np.uint8)))
    size = np.diff(offsets)
    lead, after = (_words_at(data, offsets[:-1] + skip + at) for at in (0, 8))

    bucket = piece["bucket"].to_numpy() if edges else np.zeros(len(lead), dtype=np.int32)

    def whole():
        yield lead
        yield after
        yield (skip * (2 * length) + size) * _BUCKETS + bucket
        for at in range(0, int(size.max()), 8):
            # Segments of equal size end at the same place; the last word overlaps the one before.
            yield _words_at(data, offsets[:-1] + np.clip(size - 8, 0, at))

    covered = _later(rank, *multikey_sort(whole()))
    kept = np.flatnonzero(~covered)
    turn = bucket[1:] != bucket[:-1]
    group = np.cumsum(np.concatenate(([False], turn | (lead[1:] != lead[:-1]) | (after[1:] != after[:-1]))))
    alone = np.bincount(group[kept], minlength=group[-1] + 1) < 2
    several = kept[~alone[group[kept]]]

    count = size[several] - length + 1
    owner = np.repeat(several, count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = offsets[owner] + inner

    def windows():
        yield group[owner] * length + skip[owner] - inner
        for at in [*range(0, length - 8, 8), length - 8]:
            yield _words_at(data, place + at)

    repeated = np.flatnonzero(_later(rank[owner], *multikey_sort(windows()))) if len(owner) else place
    joined = (np.diff(repeated) == 1) & (owner[repeated[1:]] == owner[repeated[:-1]])
    first = repeated[np.concatenate(([True], ~joined))] if len(repeated) else repeated
    last = repeated[np.concatenate((~joined, [True]))] if len(repeated) else repeated

    whole_rows = np.flatnonzero(covered)
    rows = np.concatenate((whole_rows, owner[first]))
    begin = np.concatenate((start[whole_rows], start[owner[first]] + inner[first]))
    end = np.concatenate((start[whole_rows] + size[whole_rows], start[owner[last]] + inner[last] + length))
    none = pa.nulls(len(rows))
    owner_key = piece["row_key"].take(pa.array(rows)).combine_chunks()
    names = ["place", "rank", "row_key", "start", "skip", "segment", "end"]
    found = pa.table([owner_key, none.cast(pa.int64()), owner_key, pa.array(begin.astype(np.int32)), none.cast(pa.int32()),
                      none.cast(pa.binary()), pa.array(end.astype(np.int32))], names=names)
    if edges:
        # Other buckets and pieces may hold any string that begins with the first or the last lead.
        opens = np.flatnonzero(np.concatenate(([True], turn)))
        closes = np.append(opens[1:], len(lead)) - 1
        own = np.repeat(np.arange(len(opens)), closes - opens + 1)
        outer = kept[((lead == lead[opens][own]) | (lead == lead[closes][own]))[kept]]
        rest = piece.select(names[1:-1]).take(pa.array(outer))
        rest = rest.add_column(0, "place", pa.array(_lead_hash(data, offsets[outer] + skip[outer]))).append_column("end", pa.nulls(len(outer), pa.int32()))
        found = pa.concat_tables([found, rest])
    return found


def _sorted_bucket(length: int):
    """Compare a sorted bucket piece by piece, so that its size doesn't matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= _PIECE:
                yield from _repeats(pa.Table.from_batches(held), length, True).to_batches()
                held = []
        if held:
            yield from _repeats(pa.Table.from_batches(held), length, True).to_batches()

    return run


def _leads(piece: pa.Table) -> Iterator[np.ndarray]:
    for at in (0, 8):
        yield np.array([int.from_bytes(s.as_buffer()[k + at:k + at + 8].to_pybytes(), "big")
                        for s, k in zip(piece["segment"], piece["skip"].to_pylist())], dtype=np.uint64)


def _edge_group(length: int):
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.Table.from_batches(list(batches))
        piece = piece.take(pa.array(multikey_sort(_leads(piece))[0]))
        yield from _repeats(piece, length, False).select(["row_key", "start", "end"]).to_batches()

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's ranges into spans and take them out."""
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            if not len(ranges.values):
                kept.append(data)
                spans.append([])
                continue
            packed = np.sort(ranges.values.to_numpy())
            start, end = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
            opens = np.concatenate(([True], start[1:] > end[:-1]))
            start, end = start[opens], end[np.concatenate((opens[1:], [True]))]
            spans.append(list(zip(start.tolist(), end.tolist())))
            bounds = [0, *np.stack((start, end), 1).ravel().tolist(), len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(bounds[::2], bounds[1::2])))
        pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        yield pa.record_batch([batch["id"], pa.array(map(len_of, batch["text"]), pa.int64()), pa.array(kept, pa.binary()),
                               pa.array([[{"start": i, "end": j} for i, j in own] for own in spans], pa.list_(pair))],
                              names=["id", "n_bytes", "kept", "spans"])


def len_of(text: pa.StringScalar) -> int:
    return len(text.as_buffer()) if text.is_valid else 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut out bytes that an earlier document has in a string of ``length`` bytes.

    Returns (id, n_bytes, kept, spans) per input row: the size of the UTF-8
    text, the bytes left, and the maximal removed ranges as [start, end) byte
    offsets.  Strings are judged on the input; matches don't cross documents.
    ``kept`` is binary, as a cut may fall inside a character.

    A null text counts as empty.  Rows with equal ids count as one document:
    they lose nothing to each other.  A row without an id comes after all
    others.  Other columns of ``docs`` are ignored.  ``length`` is from 28 to 200.
    """
    if not 28 <= length <= 200:
        raise ValueError("length must be from 28 to 200")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))
    rank = F.coalesce("id", F.lit(_LAST)).alias("rank")

    digests = texts.select(rank, "row_key", F.octet_length("text").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = digests.join(firsts, "digest").where("rank > first").groupBy("row_key").agg(F.max("size").alias("copied"))

    splitters = np.array(texts.where(F.pmod("row_key", F.lit(_SAMPLED)) == 0).select("text").mapInArrow(
        _lead_rows(length), "lead long").agg(
            F.percentile_approx("lead", [i / _BUCKETS for i in range(1, _BUCKETS)], 10000)).first()[0] or [], dtype=np.int64)

    # All joins below are on row_key and take the same columns, so that one
    # exchange of the texts serves the anchors, the suffixes and the cut.
    originals = texts.join(copies.select("row_key"), "row_key", "left_anti").select("id", "row_key", "text")
    every = originals.mapInArrow(_anchor_rows(length), "row_key long, anchor long")
    every = every.where("anchor is not null and row_key is not null").repartition("anchor")
    shared = every.groupBy("anchor").agg(F.min("row_key").alias("x"), F.max("row_key").alias("y")).where("x < y").select("anchor")
    shared = every.join(shared.hint("shuffle_hash"), "anchor").groupBy("row_key").agg(F.collect_set("anchor").alias("shared"))
    suffixes = originals.join(shared, "row_key").select(rank, "row_key", "text", "shared").mapInArrow(
        _suffix_rows(length, splitters), _SUFFIX)

    sorted_ = suffixes.repartition("bucket").withColumn("lead", F.expr("substring(segment, skip + 1, 16)"))
    sorted_ = sorted_.sortWithinPartitions("bucket", "lead").select("bucket", "rank", "row_key", "start", "skip", "segment")
    found = sorted_.mapInArrow(_sorted_bucket(length), _FOUND).repartition("place")
    packed = F.collect_set(F.expr("shiftleft(bigint(start), 32) + end"))
    inner = found.where("segment is null and row_key is not null and rank is null and skip is null").groupBy("place").agg(
        packed.alias("inner")).withColumnRenamed("place", "row_key")
    outer = found.where("segment is not null").groupBy("place").applyInArrow(
        _edge_group(length), "row_key long, start int, end int").groupBy("row_key").agg(packed.alias("outer"))

    none = F.array().cast("array<long>")
    whole = F.when(F.col("copied") >= length, F.array(F.col("copied").cast("long"))).otherwise(none)
    ranges = F.concat(F.coalesce("inner", none), F.coalesce("outer", none), whole)
    cut = (texts.join(inner, "row_key", "left").join(outer, "row_key", "left").join(copies, "row_key", "left")
           .select("id", "text", ranges.alias("ranges")).mapInArrow(
               _cut, "id long, n_bytes long, kept binary, spans array<struct<start:int,end:int>>"))
    return cut.withColumnRenamed("id", id_col)


def repeated_bytes(spark, tables_dir: str) -> DataFrame:
    """What the ``documents`` table loses to repeated strings of 50 bytes, with a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
