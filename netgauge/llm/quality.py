"""Document quality from two views that teach each other.

One classifier reads what a text says, by its telling grams.  The other sees only
what is known about the page: where it comes from, its language, and the layout
that a crawler records.  Each round, both label the unlabelled documents they are
surest about for the other one (co-training, Blum and Mitchell, 1998).  In the
end each view is calibrated on labels that neither was fitted on, and the two are
combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.grams import bounded_sample, presence, telling_grams, unpack
from netgauge.llm.graph import keep, only_with, store
from netgauge.llm.words import Block, blocks, words

GRAMS = 256
_BINS = 8
_NAMES = 32
# Upper case, digits, letters and bytes of letters beyond ASCII, line ends, other space, signs.
_KIND = np.full(256, 5, dtype=np.int64)
_KIND[ord("A"):ord("Z") + 1] = 0
_KIND[ord("0"):ord("9") + 1] = 1
_KIND[ord("a"):ord("z") + 1] = _KIND[0x80:] = 2
_KIND[ord("\n")] = 3
_KIND[ord(" ")] = _KIND[ord("\t")] = _KIND[ord("\r")] = 4


def layout(block: Block) -> np.ndarray:
    """Facts about each page: size, shares of kinds of bytes, words, and how many of them are distinct."""
    size = np.diff(block.offsets)
    text = np.repeat(np.arange(len(block)), size)
    kinds = np.bincount(text * 6 + _KIND[block.data], minlength=6 * len(block)).reshape(-1, 6)
    found = words(block)
    count = np.diff(found.offsets)
    owner = np.repeat(np.arange(len(block)), count)
    _, first = np.unique(found.hash ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(owner[first], minlength=len(block))
    return np.column_stack((np.log1p(size), kinds / np.maximum(size, 1)[:, None], size / np.maximum(count, 1),
                            distinct / np.maximum(count, 1))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the bias last, of a ridge logistic regression by Newton's method."""
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float64)
    ridge = np.full(x.shape[1], decay)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return weights


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


@dataclass
class QualityModel:
    """Two fitted views and their calibration."""

    chosen: np.ndarray
    bounds: np.ndarray
    views: list[np.ndarray]
    scales: list[np.ndarray]
    prior: float

    def page_view(self, facts: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Facts as steps of their own, so that any share can be good or bad; names as columns."""
        bins = [np.searchsorted(b, f) for b, f in zip(self.bounds, facts.T)]
        columns = [np.eye(_BINS)[b] for b in bins] + [np.eye(_NAMES)[n] for n in names.T]
        return np.concatenate(columns, axis=1)

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The calibrated score by text, by page, and by both."""
        one, two = (s[0] * _logit(x, w) + s[1] for x, w, s in zip(views, self.views, self.scales))
        return _sigmoid(one), _sigmoid(two), _sigmoid(one + two - self.prior)


def co_train(views: list[np.ndarray], y: np.ndarray, known: np.ndarray, rounds: int = 5, share: float = 0.05) -> list[np.ndarray]:
    """Fit both views; ``y`` is read only where ``known``.

    Each round, a view passes on the unlabelled rows of both classes that it is
    surest about, in the classes' proportion and at most ``share`` of the rows.
    """
    labels = [np.where(known, y, -1.0) for _ in views]
    rate = float(y[known].mean())
    for turn in range(rounds + 1):
        fitted = [fit_logistic(x[own >= 0], own[own >= 0]) for x, own in zip(views, labels)]
        if turn == rounds:
            return fitted
        for x, weights, other in zip(views, fitted, labels[::-1]):
            score = _sigmoid(_logit(x, weights))
            free = np.flatnonzero(other < 0)
            order = free[np.argsort(score[free], kind="stable")]
            low, high = (int(share * len(free) * r) for r in (1 - rate, rate))
            other[[i for i in order[:low] if score[i] < 0.1]] = 0
            other[[i for i in order[len(order) - high:] if score[i] > 0.9]] = 1
    return fitted


def _features(chosen: np.ndarray):
    """A mapInArrow function that turns texts into both views' raw features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, facts = [], []
            for block in blocks(batch["text"]):
                bits += [row.tobytes() for row in np.packbits(presence(block, chosen), axis=1)]
                facts += [row.tobytes() for row in layout(block)]
            yield pa.record_batch([pa.array(bits, pa.binary()), pa.array(facts, pa.binary()), batch["names"], batch["good"], batch["part"]],
                                  names=["bits", "facts", "names", "good", "part"])

    return run


def _prepare(docs: DataFrame, id_col: str, text_col: str, name_cols: tuple[str, ...]) -> DataFrame:
    """Ids, texts, and the page's names (such as its source) as one of a few numbers each."""
    names = [F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(_NAMES)).cast("int") for c in name_cols]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array(*names).cast("array<int>").alias("names"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                name_cols: tuple[str, ...] = ("lang", "source"), most_documents: int = 10_000) -> QualityModel | None:
    """Fit both views on about ``most_documents`` labelled and as many unlabelled documents.

    A fifth of the labels is kept for calibration.  Null ids or labels teach
    nothing.  Returns None unless there are documents of both classes.
    """
    pages = _prepare(docs, id_col, text_col, name_cols)
    known = labels.where(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(quality_col) == 1).cast("int").alias("good")).dropDuplicates(["id"])
    some = bounded_sample(known, "id", most_documents)
    free = bounded_sample(pages.select("id").join(known, "id", "left_anti"), "id", most_documents)
    picked = some.union(free.where("id is not null").distinct().select("id", F.lit(-1).alias("good")))
    picked = keep(picked)
    sample = only_with(pages, picked, "id").join(picked, "id").select("text", "names", "good", F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(5)).cast("int").alias("part"))
    sample = store(sample, "quality-sample")
    chosen = telling_grams(sample.where("good >= 0 and part > 0"), F.col("good") == 0, GRAMS)
    rows = sample.mapInArrow(_features(chosen), "bits binary, facts binary, names array<int>, good int, part int").collect()
    y = np.array([r.good for r in rows], dtype=np.float64)
    fold = np.array([r.part for r in rows])
    fitted, held = (y >= 0) & (fold > 0), (y >= 0) & (fold == 0)
    if len(set(y[fitted])) < 2 or len(set(y[held])) < 2:
        return None
    facts = np.array([np.frombuffer(r.facts, np.float32) for r in rows])
    rate = y[fitted].mean()
    model = QualityModel(chosen, np.quantile(facts, np.arange(1, _BINS) / _BINS, axis=0).T, [], [], float(np.log(rate / (1 - rate))))
    views = [unpack([bytes(r.bits) for r in rows], len(chosen)), model.page_view(facts, np.array([r.names for r in rows]))]
    model.views = co_train(views, y, fitted)
    model.scales = [fit_logistic(_logit(x[held], w)[:, None], y[held]) for x, w in zip(views, model.views)]
    return model


def quality_scores(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                   name_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Score every document from 0 to 1; higher is likelier good.

    Returns (id, text_score, page_score, score) per input row.  Null and empty
    texts are scored as empty pages, null names as a name of their own.  Without a
    model all scores are null.  Repeated rows each give a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0)] for _ in range(3)]
            for block in blocks(batch["text"]):
                names = np.array(batch["names"].slice(block.first, len(block)).to_pylist())
                views = [presence(block, model.chosen).astype(np.float32), model.page_view(layout(block), names)]
                for part, score in zip(parts, model.scores(views)):
                    part.append(score)
            yield pa.record_batch([batch["id"], *(pa.array(np.concatenate(p)) for p in parts)],
                                  names=["id", "text_score", "page_score", "score"])

    pages = _prepare(docs, id_col, text_col, name_cols).withColumn("id", F.col("id").cast("long"))
    if model is None:
        none = F.lit(None).cast("double")
        return pages.select(F.col("id").alias(id_col), none.alias("text_score"), none.alias("page_score"), none.alias("score"))
    return pages.mapInArrow(run, "id long, text_score double, page_score double, score double").withColumnRenamed("id", id_col)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality score of every document of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = quality_scores(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.withColumn("keep", F.col("score") >= 0.5)
