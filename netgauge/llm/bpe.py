"""Byte-pair encoding of a corpus through a table of its distinct words.

Most words of a corpus are repetitions, and byte-pair merges never cross the
beginning of white space.  So texts are split there, every distinct word is
encoded once, and its ids go back to each position where it stood:

1. Each block of documents lists its distinct words once and notes, for every
   position, which of them stands there.
2. The lists are dealt out by the words' hashes.  All copies of a word meet in
   one task, which has the tokenizer encode it once.
3. A block's lists come back with ids and are joined with its positions.

Decoding is a join of ids with the vocabulary's pieces, which has a fixed size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from netgauge.llm.words import _IS_SPACE, Block, blocks, gather, hash_ranges, places

_BLOCK_BYTES = 8 << 20
_TOKENS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 256
_TEXT, _ORDER = -1, -2
_DEALT = "target long, block long, list int, id long, data binary"
# White space outside ASCII, as code points.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WIDE_SPACE_BYTES = np.array([int.from_bytes(chr(c).encode(), "big") for c in _WIDE_SPACES])


def word_starts(block: Block) -> np.ndarray:
    """Where the words of a block begin: at texts, and at white space after something else.

    No token of a byte-level vocabulary reaches over such a place, so the ids of
    a text are those of its words one after the other.
    """
    data = block.data
    space = _IS_SPACE[data]
    cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    one, two, three = (data[np.maximum(cut - back, 0)].astype(np.int64) for back in (1, 2, 3))
    wide = np.isin(two << 8 | one, _WIDE_SPACE_BYTES) | np.isin(three << 16 | two << 8 | one, _WIDE_SPACE_BYTES)
    return np.union1d(cut[~wide], block.offsets[:-1][np.diff(block.offsets) > 0])


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then the next ones: mostly zeros at the end."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unsqueeze(data: pa.Buffer) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), codec="zstd", asbytes=True)


def _from_planes(data: bytes | np.ndarray) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _list_words(bits: int):
    """Rows of two kinds for each block: its distinct words by list, and each text's positions.

    A list goes to the task of its number, with the count of its words as id.
    Texts go to the task of their block, together with the order of its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for whole in blocks(batch["text"], _BLOCK_BYTES):
                ids = batch["id"].slice(whole.first, len(whole))
                column = batch["text"].slice(whole.first, len(whole))
                found, words, at, counts = [], [], [], []
                for block in blocks(column):
                    start = word_starts(block)
                    end = np.append(start[1:], len(block.data))[:len(start)]
                    value, first, position = np.unique(hash_ranges(block.data, start, end), return_index=True, return_inverse=True)
                    at.append(position + sum(map(len, found)))
                    found.append(value)
                    words.append(gather(block.data, start[first], end[first]))
                    counts.append(np.diff(np.searchsorted(start, block.offsets)))
                value, first, merged = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
                distinct = pa.concat_arrays(words).take(pa.array(first))
                _, offsets, data = distinct.buffers()
                offsets = np.frombuffer(offsets, np.int32)[:len(distinct) + 1]
                edge = np.searchsorted(value >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                lists = np.flatnonzero(np.diff(edge))
                packed = [_squeeze(_planes(np.diff(offsets[i:j + 1])) + data[int(offsets[i]):int(offsets[j])].to_pybytes())
                          for i, j in zip(edge[lists], edge[lists + 1])]
                yield pa.record_batch([pa.array(-1 - lists), pa.array(np.full(len(lists), number)), pa.array(lists.astype(np.int32)),
                                       pa.array(np.diff(edge)[lists]), pa.array(packed, pa.binary())], names=_NAMES)
                bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
                # Frequent words get small numbers, which take little room.
                position = merged[np.concatenate(at)]
                order = np.argsort(-np.bincount(position, minlength=len(value)), kind="stable")
                small = np.empty_like(order)
                small[order] = np.arange(len(order))
                position = small[position]
                packed = [_squeeze(_planes(position[i:j])) for i, j in zip(bounds[:-1], bounds[1:])]
                own = pa.array(np.full(len(ids) + 1, number))
                kind = pa.array([_TEXT] * len(ids) + [_ORDER], pa.int32())
                yield pa.record_batch([own, own, kind, pa.concat_arrays([ids, pa.nulls(1, pa.int64())]),
                                       pa.array([*packed, _squeeze(_planes(order))], pa.binary())], names=_NAMES)
                number += 1

    return run


_NAMES = [c.split()[0] for c in _DEALT.split(", ")]


def _encode_words(tokenizer_json: str):
    """Give each list of words its ids; a word of several lists is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, number, count, data in zip(*(batch[c] for c in ("block", "list", "id", "data"))):
                if number.as_py() < 0:
                    continue
                data, count = _unsqueeze(data.as_buffer()), count.as_py()
                bounds = np.concatenate(([0], np.cumsum(_from_planes(data[:4 * count]), dtype=np.int64))).tolist()
                text = data[4 * count:]
                words = [text[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
                fresh = [w for w in words if w not in known]
                for word, found in zip(fresh, tokenizer.encode_batch([w.decode() for w in fresh], add_special_tokens=False)):
                    known[word] = np.array(found.ids, dtype="<u4").tobytes()
                ids = [known[w] for w in words]
                yield pa.record_batch([pa.array([block.as_py()]), pa.array([number.as_py()], pa.int32()),
                                       pa.array([_planes(np.array([len(x) // 4 for x in ids]))], pa.binary()),
                                       pa.array([_squeeze(_planes(np.frombuffer(b"".join(ids), "<u4")))], pa.binary())], names=["target", "list", "counts", "ids"])

    return run


def _put_back(key: tuple, texts: pa.Table, lists: pa.Table) -> pa.Table:
    """Join a block's positions with the ids of its words."""
    if key[0].as_py() < 0:
        return pa.table({"id": pa.array([], pa.int64()), "token_ids": pa.array([], pa.binary())})
    lists = lists.sort_by("list")
    counts = [_from_planes(c.as_buffer()).astype(np.int64) for c in lists["counts"]]
    count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    start = np.cumsum(count) - count
    ids = np.concatenate([np.zeros(0, "<u4"), *(_from_planes(_unsqueeze(i.as_buffer())) for i in lists["ids"])])
    is_order = pc.equal(texts["list"], _ORDER)
    order = _from_planes(_unsqueeze(texts.filter(is_order)["data"][0].as_buffer()))
    texts = texts.filter(pc.invert(is_order))
    start, count = start[order], count[order]
    encoded = []
    for positions in texts["data"]:
        at = _from_planes(_unsqueeze(positions.as_buffer()))
        encoded.append(ids[places(start[at], count[at])].tobytes())
    return pa.table({"id": texts["id"], "token_ids": pa.array(encoded, pa.binary())})


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer of the tokenizers library.

    ``tokenizer_json`` is the content of the tokenizer's file; truncation and
    padding set in it are not used, and no special tokens are added.  Returns
    (id, token_ids) per input row; token_ids holds the ids as little-endian
    unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Null and repeated ids are kept
    as they are; other columns of ``docs`` are ignored.
    """
    spec = json.loads(tokenizer_json)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer") or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level vocabularies without a normalizer or an added first space can be encoded word by word")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(6, (4 * tasks).bit_length())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dealt = texts.mapInArrow(_list_words(bits), _DEALT).repartition("target")
    lists = dealt.mapInArrow(_encode_words(tokenizer_json), "target long, list int, counts binary, ids binary")
    return (dealt.groupBy("target").cogroup(lists.groupBy("target")).applyInArrow(_put_back, "id long, token_ids binary")
            .withColumnRenamed("id", id_col))


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    # Such vocabularies write each byte as one letter: printable ones as
    # themselves, the others as the letters from 256 on.
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - plain))}
    spec = json.loads(tokenizer_json)
    by_id = {i: bytes(letters[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the column decoded: the text that ``token_ids`` stand for.

    Special tokens are written out.  Bytes that are not UTF-8 become U+FFFD.
    A null ``token_ids`` gives a null text.
    """
    table = pieces(tokenizer_json)
    data = np.frombuffer(b"".join(table), dtype=np.uint8)
    length = np.array([len(p) for p in table], dtype=np.int64)
    start = np.cumsum(length) - length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, as ids and texts of a batch are large together.
        for batch in (b.slice(at, _ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _ROWS_AT_ONCE)):
            texts = []
            for own in batch["token_ids"]:
                if not own.is_valid:
                    texts.append(None)
                    continue
                ids = np.frombuffer(own.as_buffer(), dtype="<u4")
                parts = [data[places(start[ids[i:i + _TOKENS_AT_ONCE]], length[ids[i:i + _TOKENS_AT_ONCE]])].tobytes()
                         for i in range(0, len(ids), _TOKENS_AT_ONCE)]
                texts.append(b"".join(parts).decode("utf-8", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    tokenizer = tokenizer_file()
    both = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer), tokenizer)
    return both.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
