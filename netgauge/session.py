"""Session settings and the shared working folder.

Event times are UTC throughout: calendar parts, date text and window bounds
are computed in the session time zone, so every job pins it to UTC first.

Jobs that write tables or streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of this session.

    On a local session without that setting a temporary folder is created and
    registered as the checkpoint folder.  A cluster session must name one.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no context object; use the session setting.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
        return root.rstrip("/")
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="netgauge-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/netgauge/{label}-{uuid.uuid4().hex[:12]}"
