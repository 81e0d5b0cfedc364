"""Prepare the documents of a corpus for training a language model.

STAGES names the steps in order.  Each takes (spark, docs, tables_dir), works on
all documents that its predecessor kept and returns a DataFrame, which is written
as Parquet and read again as the next one's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.llm import bpe, jaccard, leaks, passages, toxicity
from netgauge.llm.graph import keep, only_with, store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies stays: the one with the smallest id."""
    later = keep(jaccard.jaccard_groups(docs).where("doc_id <> component_id").select("doc_id"))
    return only_with(docs, later, "doc_id", how="left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out; every document stays."""
    cut = passages.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    found = leaks.benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return only_with(docs, keep(found.select("doc_id")), "doc_id", how="left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    encoded = bpe.encode(docs, bpe.tokenizer_file())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
