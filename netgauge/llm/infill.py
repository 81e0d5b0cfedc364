"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and reordered.

Cuts are chosen in code points, but texts lie in memory as UTF-8 bytes.  Most
characters take one byte, so only the exceptions are recorded: where each
character of several bytes begins, and how many bytes beyond the first all those
before it have.  A search in that short list turns a cut from code points into
bytes; between exceptions both count alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.llm.words import Block, blocks

# Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


@dataclass
class Exceptions:
    """The characters of several bytes in a block of texts."""

    place: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Exceptions:
        place = np.flatnonzero(block.data >= 0xC0)
        lead = block.data[place]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(place, np.concatenate(([0], np.cumsum(more))))

    def to_characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters lie before each byte, where a character begins."""
        return byte - self.excess[np.searchsorted(self.place, byte)]

    def to_bytes(self, character: np.ndarray) -> np.ndarray:
        """Where each character begins."""
        return character + self.excess[np.searchsorted(self.place - self.excess[:-1], character)]


def _rearrange(marks: tuple[bytes, bytes, bytes]):
    before, after, between = marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                rows = batch.slice(block.first, len(block))
                form = rows["form"].to_pylist()
                draws = np.stack([rows[c].to_numpy(zero_copy_only=False) for c in ("one", "two")])
                found = Exceptions.of(block)
                first = found.to_characters(block.offsets)
                length = np.diff(first)
                start, end = np.sort(draws % (length + 1), axis=0)
                cuts = found.to_bytes(first[:-1] + np.stack((start, end)))
                text, out = block.data.tobytes(), []
                for kind, a, b, c, d in zip(form, block.offsets, *cuts, block.offsets[1:]):
                    if kind == "plain":
                        out.append(text[a:d])
                    elif kind == "psm":
                        out.append(b"".join((before, text[a:b], after, text[c:d], between, text[b:c])))
                    else:
                        out.append(b"".join((after, text[c:d], before, text[a:b], between, text[b:c])))
                plain = np.array([kind == "plain" for kind in form], dtype=bool)
                yield pa.record_batch(
                    [rows["id"], pa.array(length), rows["form"], pa.array(start, mask=plain), pa.array(end - start, mask=plain),
                     pa.array(out, pa.binary()).cast(pa.string())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def infill_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90,
                    suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Reorder ``percent`` of the texts so that a model learns to fill in their middle.

    Returns (id, n, form, prefix_chars, middle_chars, output), one row per input
    row.  n counts the text's code points.  Two draws from a hash of seed and id cut
    the text into prefix, middle and suffix, any of which may be empty.  Of the
    reordered texts, ``suffix_first`` percent have form ``spm``: suffix, prefix,
    middle.  The others have ``psm``: prefix, suffix, middle.  ``marks`` stand before
    prefix, suffix and middle.  :func:`restored` gives the text back.

    A null text counts as empty.  An empty text, one that holds a mark, and one
    without an id stay ``plain``: output is the text and no part has a length.
    Repeated rows are cut alike; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest.alias("digest"))
    draw = lambda n: F.conv(F.substring("digest", 8 * n + 1, 8), 16, 10).cast("long")
    holds_mark = F.lit(False)
    for mark in marks:
        holds_mark |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | F.col("digest").isNull() | holds_mark | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    kind = dict(rows.dtypes)["id"]
    drawn = rows.select("id", "text", form.alias("form"), *(F.coalesce(draw(n), F.lit(0)).alias(c) for n, c in enumerate(("one", "two"))))
    out = drawn.mapInArrow(_rearrange(tuple(m.encode() for m in marks)),
                           f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of :func:`infill_examples` was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    part = lambda n: F.get(parts, F.lit(n))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(
        F.concat(part(2), part(3), part(1)))


def document_infill(spark, tables_dir: str) -> DataFrame:
    """The form, cuts and digests of every document's example, and of the text rebuilt from it."""
    examples = infill_examples(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                           digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
