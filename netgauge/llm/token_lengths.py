"""Token totals for any context length, from one histogram of document lengths.

Documents are encoded once and counted by their number of tokens.  Sums from the
longest length down then give, for every context limit, how many tokens the
corpus holds when texts are cut off there, how many documents are cut, and any
quantile, without another look at the texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How byte-level vocabularies of this family split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RANGE = 4096


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """The content of a file of merge ranks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


def token_counts(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """(n_tokens) per row of ``docs``; a null text has no tokens.

    ``ranks`` is the content of a rank file.  Strings of special tokens count as text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py())) if t.is_valid else 0 for t in batch["text"]]
            yield pa.record_batch([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Totals for every context limit that is the length of some document.

    Takes (n_tokens) rows and returns, per distinct length, ascending:
    n_tokens, n_documents of that length, n_longer documents that a limit of this
    length cuts, total_tokens up to this length, truncated_tokens of the whole
    corpus under this limit, and quantile, the share of documents not longer.

    Rows without a count are left out.  An empty table gives no rows.  Running
    sums go range by range of lengths, so no task sees the whole histogram.
    """
    lengths = counts.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    lengths = lengths.withColumn("range", F.floor(F.col("n_tokens") / _RANGE)).withColumn("tokens", F.col("n_tokens") * F.col("n_documents"))
    # Few rows: one for each range up to the longest text.
    after = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = lengths.groupBy("range").agg(F.sum("n_documents").alias("d"), F.sum("tokens").alias("t")).select(
        "range", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"), F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
        F.sum("d").over(every).alias("d_all"), F.sum("t").over(every).alias("t_all"))
    own = Window.partitionBy("range").orderBy(F.desc("n_tokens"))
    summed = lengths.join(ranges, "range").withColumn("longer_or_equal", F.sum("n_documents").over(own) + F.col("d_after"))
    summed = summed.withColumn("n_longer", F.col("longer_or_equal") - F.col("n_documents")).withColumn(
        "total_tokens", F.col("t_all") - F.sum("tokens").over(own) - F.col("t_after") + F.col("tokens"))
    return summed.select("n_tokens", "n_documents", "n_longer", "total_tokens",
                         (F.col("total_tokens") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens"),
                         (1 - F.col("n_longer") / F.col("d_all")).alias("quantile"))


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """One row (n_tokens): the tokens left when every text is cut off at any ``limit``."""
    return histogram.agg(F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_documents")), F.lit(0)).alias("n_tokens"))


def document_lengths(spark, tables_dir: str) -> DataFrame:
    """The length histogram of the whole ``documents`` table."""
    return length_histogram(token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file()))
