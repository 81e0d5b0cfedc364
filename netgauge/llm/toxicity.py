"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Nobody labels a corpus's clean texts, so the classifier learns from two sets:
texts confirmed as toxic, and texts of which nothing is known.  The known share
of toxic texts turns these into an estimate of the ordinary risk: what the
positives say about a text being called clean is taken off the unlabelled part.
That part can't truly be negative; where it falls below zero the model has begun
to memorise, and the step goes the other way (Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.grams import bounded_sample, packed_presence, presence, telling_grams, unpack
from netgauge.llm.graph import keep, only_with, store
from netgauge.llm.words import blocks

GRAMS = 256
THRESHOLD = 0.7


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk under logistic loss."""
    columns = unlabelled.shape[1]
    weights = np.zeros(columns + 1, dtype=np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(x: np.ndarray, pull: np.ndarray) -> np.ndarray:
        return np.append(pull @ x, pull.sum()) / len(x)

    for step in range(1, steps + 1):
        p = _sigmoid(positive @ weights[:-1] + weights[-1]).astype(np.float32)
        u = _sigmoid(unlabelled @ weights[:-1] + weights[-1]).astype(np.float32)
        # Loss of calling a text clean: -log(1 - score); its slope is the score.
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        clean = slope(unlabelled, u) - prior * slope(positive, p)
        gradient = prior * slope(positive, p - 1) + clean if clean_risk >= 0 else -clean
        gradient = gradient + decay * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _scores(texts: pa.Array, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(_sigmoid(presence(block, chosen).astype(np.float32) @ weights[:-1] + weights[-1])
                                          for block in blocks(texts))])


def held_out(id_col: str):
    """Ids whose labels are kept for measuring: a third, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic", most_texts: int = 12_000) -> tuple[np.ndarray, np.ndarray]:
    """The telling grams and their weights, learned from the labels that aren't held out.

    Used are the confirmed toxic texts, and the share of toxic ones among all
    labels as the class prior.  At most about ``most_texts`` toxic and as many
    unlabelled texts (any label ignored) are read to fit.  Null ids or labels
    teach nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    known = known.select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).alias("toxic"))
    counted = known.agg(F.avg(F.col("toxic").cast("double")).alias("prior")).first()
    toxic_ids = bounded_sample(known.where("toxic").select("id").distinct(), "id", most_texts)
    free_ids = bounded_sample(texts.where(~held_out("id")).select("id"), "id", most_texts).where("id is not null").distinct()
    picked = toxic_ids.select("id", F.lit(True).alias("toxic")).union(free_ids.select("id", F.lit(False).alias("toxic")))
    picked = keep(picked)
    sample = store(only_with(texts, picked, "id").join(picked, "id").select("text", "toxic"), "toxicity-sample")

    prior = min(max(counted.prior or 0, 1e-3), 0.999)
    chosen = telling_grams(sample, F.col("toxic"), GRAMS, prior)
    rows = sample.mapInArrow(packed_presence(chosen), "text binary, toxic boolean").collect()
    positive, unlabelled = ([bytes(r.text) for r in rows if r.toxic is side] for side in (True, False))
    if positive and unlabelled and len(chosen):
        weights = fit_positive_unlabelled(unpack(positive, len(chosen)), unpack(unlabelled, len(chosen)), prior)
    else:
        weights = np.append(np.zeros(len(chosen), dtype=np.float32), np.float32(-np.inf))
    return chosen, weights


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher is likelier toxic.

    Returns (id, held_out, score) per input row.  The score sees the whole text
    and nothing else.  A null or empty text gets the score of a text without any
    telling gram.  A model without a confirmed toxic text scores next to 0.
    Repeated rows each give a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], batch["held_out"], pa.array(_scores(batch["text"], *model))], names=["id", "held_out", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, held_out boolean, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    score = F.arrow_udf(lambda texts: pa.array(_scores(texts, *model)), "double")
    return docs.where(score(F.col(text_col)) < threshold)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it reaches the threshold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = toxicity_scores(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
