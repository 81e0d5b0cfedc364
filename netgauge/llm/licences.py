"""Which licence each file of a source tree is under.

A file's own licence is the template whose TF-IDF vector is nearest to one of its
lines or to its whole text.  Vectors are sparse: only words of templates can add
to a product.  A file without one inherits the licence of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.words import Block, blocks, words

# Short notices by SPDX name, as authors put them into headers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
}
# Lines that only one licence's full text or standard header holds, as these are
# usually wrapped, and the whole text of short licences.
STANDARD_TEXTS = {
    "AGPL-3.0": ["The GNU Affero General Public License is a free, copyleft license for"],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License");', "Version 2.0, January 2004"],
    "BSD-3-Clause": ["3. Neither the name of the copyright holder nor the names of its"],
    "GPL-2.0": ["Version 2, June 1991"],
    "GPL-3.0": ["The GNU General Public License is a free, copyleft license for"],
    "LGPL-3.0": ["This version of the GNU Lesser General Public License incorporates"],
    "MIT": ["MIT License", "The MIT License (MIT)", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public", "Mozilla Public License Version 2.0"],
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)"
_LINE_END = ord("\n")


def _vocabulary(templates: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    own = [words(next(blocks(pa.array([t])))).hash for t in templates]
    return np.unique(np.concatenate(own)), own


def _find(vocabulary: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
    return at, vocabulary[at] == value


def _count(vocabulary: np.ndarray):
    """How many texts hold each word of the templates; the last number counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                found = words(block)
                at, known = _find(vocabulary, found.hash)
                text = np.repeat(np.arange(len(block)), np.diff(found.offsets))
                pairs = np.unique(text[known] * len(vocabulary) + at[known])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-1] += len(block)
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["word", "n"])

    return run


def _cosines(found_hash: np.ndarray, part: np.ndarray, parts: int, vocabulary: np.ndarray, weight: np.ndarray, rare: float,
             vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest template of each part of the texts, and its cosine."""
    at, known = _find(vocabulary, found_hash)
    # A word's weight counts as often as the word stands in the part.
    pair, times = np.unique(part[known] * len(vocabulary) + at[known], return_counts=True)
    row, column = pair // len(vocabulary), pair % len(vocabulary)
    value = times * weight[column]
    length = np.bincount(row, value ** 2, parts)
    near = np.zeros((parts, len(vectors)))
    np.add.at(near, row, value[:, None] * vectors.T[column])
    # Words of no template only make a part longer: by once each at least, which
    # already rules out most parts; for the others, their repetitions count too.
    others = np.bincount(part[~known], minlength=parts)
    open_ = near.max(axis=1) >= least * np.sqrt(length + rare ** 2 * others)
    rest = np.flatnonzero(~known & open_[part])
    order = rest[np.lexsort((found_hash[rest], part[rest]))]
    edge = np.flatnonzero(np.concatenate(([True], (np.diff(part[order]) > 0) | (np.diff(found_hash[order]) > 0)))) if len(order) else order
    repeated = np.bincount(part[order][edge], np.diff(np.append(edge, len(order))) ** 2.0, parts)
    length = length + rare ** 2 * np.where(open_, repeated, others)
    near /= np.sqrt(np.maximum(length, 1e-12))[:, None]
    best = near.argmax(axis=1)
    return best, near[np.arange(parts), best]


def _own_licence(vocabulary: np.ndarray, weight: np.ndarray, rare: float, vectors: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, cosine = [], []
            for block in blocks(batch["text"]):
                found = words(block)
                ends = np.flatnonzero(block.data == _LINE_END)
                line = np.searchsorted(np.union1d(ends, block.offsets[1:-1]), found.start, side="right")
                text = np.repeat(np.arange(len(block)), np.diff(found.offsets))
                # Only lines with several words of a template can be near one.
                _, known = _find(vocabulary, found.hash)
                busy = np.bincount(line[known], minlength=line.max(initial=0) + 1) >= 2
                stay = busy[line] if len(line) else known
                lines, row = np.unique(line[stay], return_inverse=True)
                owner = text[stay][np.searchsorted(row, np.arange(len(lines)))]
                by_text = _cosines(found.hash, text, len(block), vocabulary, weight, rare, vectors, least)
                by_line = _cosines(found.hash[stay], row, len(lines), vocabulary, weight, rare, vectors, least)
                which, near = by_text
                order = np.argsort(by_line[1], kind="stable")
                for i in order[by_line[1][order] >= least]:
                    if by_line[1][i] > near[owner[i]]:
                        which[owner[i]], near[owner[i]] = by_line[0][i], by_line[1][i]
                best += [int(w) if n >= least else None for w, n in zip(which, near)]
                cosine += [float(n) if n >= least else None for n in near]
            yield pa.record_batch([batch["path"], pa.array(best, pa.int32()), pa.array(cosine, pa.float64())],
                                  names=["path", "template", "cosine"])

    return run


def file_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, path_col: str = "path", text_col: str = "text",
                  least: float = 0.8) -> DataFrame:
    """The licence of every file: (path, licence, cosine, inherited_from).

    ``templates`` holds texts or lines by licence; by default, ``NOTICES`` and
    ``STANDARD_TEXTS``.  ``least`` is the least cosine of a line or a text with a template.  A file whose
    name begins like LICENSE, LICENCE, COPYING or NOTICE and that is near a
    template gives its licence to its directory and those below; of several, the
    nearest to its template counts, then the first by path.  inherited_from names
    that file, and is null for a file's own licence.

    Files without a licence have nulls.  Null or empty texts have none of their
    own; a row without a path can't inherit.  Repeated rows each give a row; other
    columns are ignored.
    """
    if templates is None:
        templates = {name: [NOTICES[name]] if name in NOTICES else [] for name in {**NOTICES, **STANDARD_TEXTS}}
        templates = {name: texts + STANDARD_TEXTS.get(name, []) for name, texts in templates.items()}
    names = [name for name, texts in templates.items() for _ in texts]
    vocabulary, own = _vocabulary([text for texts in templates.values() for text in texts])
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    counts = {r.word: r.n for r in rows.select("text").mapInArrow(_count(vocabulary), "word int, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()}
    held = np.array([counts.get(i, 0) for i in range(len(vocabulary) + 1)], dtype=np.float64)
    weight = np.log((2 + held[-1]) / (1 + held[:-1])) + 1
    rare = float(np.log(2 + held[-1]) + 1)
    vectors = np.array([np.bincount(np.searchsorted(vocabulary, h), minlength=len(vocabulary)) * weight for h in own])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    found = rows.mapInArrow(_own_licence(vocabulary, weight, rare, vectors, least), "path string, template int, cosine double")
    found = found.withColumn("licence", F.get(F.array(*map(F.lit, names)), F.col("template")))
    found = found.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))

    given = found.where(F.col("licence").isNotNull() & F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENCE_FILE))
    given = given.groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "path", "licence")).alias("given"))
    # Each directory once, with all those above it.
    steps = F.filter(F.split("directory", "/"), lambda s: s != "")
    above = F.transform(F.sequence(F.lit(0), F.size("steps")), lambda n: F.struct(
        n.alias("depth"), F.concat(F.when(F.col("directory").startswith("/"), "/").otherwise(""),
                                   F.array_join(F.slice("steps", F.lit(1), n), "/")).alias("above")))
    directories = found.where("licence is null and path is not null").select("directory").distinct().withColumn("steps", steps)
    directories = directories.select("directory", F.inline(above))
    nearest = directories.join(given, "above").groupBy("directory").agg(F.max_by("given", "depth").alias("given"))
    # A file with a licence of its own has no directory to ask.
    asked = found.withColumn("directory", F.when(F.col("licence").isNull(), F.col("directory")))
    return asked.join(nearest, "directory", "left").select(
        F.col("path").alias(path_col), F.coalesce("licence", "given.licence").alias("licence"),
        F.coalesce("cosine", -F.col("given.far")).alias("cosine"), F.col("given.path").alias("inherited_from"))
