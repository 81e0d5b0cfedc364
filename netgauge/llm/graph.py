"""Connected components of a large graph, and intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.session import run_folder, shared_root


def keep(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint.

    The rows lie in the shared folder, so a lost executor costs nothing.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a large intermediate result as Parquet in the shared folder and read it back.

    Smaller on disk than a checkpoint, and each reader fetches only its columns.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_with(df: DataFrame, keys: DataFrame, key: str, most: int = 1_000_000, how: str = "left_semi") -> DataFrame:
    """The rows of a large frame whose ``key`` stands in ``keys``, which is already computed.

    With ``how="left_anti"``, those whose key doesn't.

    Up to ``most`` numbers (8 MB) go to every executor, so that the large frame
    stays where it is; more are joined through an exchange of both.
    """
    keys = keys.select(key).distinct()
    return df.join(F.broadcast(keys) if keys.count() <= most else keys, key, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node it reaches.

    ``edges`` has the long columns ``a`` and ``b``; self-loops, repeated edges
    and nulls are allowed (an edge with a null end is ignored).  Returns
    (node, component) for every node that has an edge to another node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014): each
    moves edges closer to the smallest node of their component, until every
    node points at it.  Each step deals the edges out once; what its aggregation
    and its join need then lies together.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before = None
    while True:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.union(turned).repartition("a").distinct()
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = large.repartition("a").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = keep(large.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"),
                                                   F.col("m").alias("b")))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            ends = F.explode(F.array("a", "b")).alias("node")
            return edges.select(ends, F.col("b").alias("component")).distinct()
        before = state
