"""Data-quality jobs over the landed files and the raw measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import audit, curate
from netgauge.plans.common import CURATED_SQL, raw_measurements
from netgauge.session import use_utc
from netgauge.sources.json_docs import parse_documents
from netgauge.sources.tables import load_table, spread


def landing_file_audit(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """One row per landed file: shape, records versus rows ingested, mistyped
    leaves and the earliest file with the same body."""
    use_utc(spark)
    return audit.landing_file_audit(spread(load_table(spark, tables_dir, "landing_files"), partitions))


def undeclared_field_report(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Fields carried by landed records outside the declared schema, with
    how many files and records hold each."""
    use_utc(spark)
    return audit.undeclared_fields(spread(load_table(spark, tables_dir, "landing_files"), partitions))


def repeated_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result ids held by several raw rows, telling replays from reused ids."""
    return audit.repeated_result_ids(raw_measurements(spark, tables_dir))


REPEATED_RESULT_IDS_SQL = """
SELECT "result".id AS result_id, count(*)::BIGINT AS rows,
       count(DISTINCT row(download, upload, ping, server, "result", "timestamp", interface, isp, "type"))::BIGINT
         AS distinct_rows
FROM speed_tests WHERE "result".id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def unparsed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time texts that do not convert to an event time, with their row counts."""
    return audit.unparsed_timestamps(raw_measurements(spark, tables_dir))


UNPARSED_TIMESTAMPS_SQL = CURATED_SQL + """
SELECT "timestamp" AS timestamp_text, count(*)::BIGINT AS rows
FROM parsed WHERE ts IS NULL GROUP BY 1
"""


def _node():
    return F.regexp_extract("path", r"^(?:.*/)?raw/([^/]+)/", 1)


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed record: its node, file path and delay in seconds
    from event time to landing (NULL without an event time)."""
    use_utc(spark)
    files = load_table(spark, tables_dir, "landing_files")
    rows = parse_documents(files, keep=["path", "modified"])
    cur = curate(rows, {"path": "path", "modified": "modified"})
    delay = F.unix_micros(F.col("modified").cast("timestamp")) - F.unix_micros("timestamp")
    return cur.select(_node().alias("node"), "path", (delay / F.lit(1_000_000.0)).alias("delay_s"))


def landing_delay_by_node(spark: SparkSession, tables_dir: str, watermark_seconds: int = 60) -> DataFrame:
    """How long results take to land, per landing node.

    Every record of every landed file is read as ingestion reads it; its
    delay is the file's landing time minus the record's event time.  Per node
    (the folder under ``raw/`` in the file path): files (those without a record too), records, records
    with an event time, mean and largest delay in seconds, and the records
    that land later than ``watermark_seconds`` - the ones an event-time
    watermark of that size would call late.
    """
    files = load_table(spark, tables_dir, "landing_files").groupBy(_node().alias("node")).agg(F.count(F.lit(1)).alias("files"))
    timed = landing_delays(spark, tables_dir).groupBy("node").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("delay_s").alias("timed_records"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count(F.when(F.col("delay_s") > F.lit(float(watermark_seconds)), True)).alias("late_records"),
    )
    none = {"records": 0, "timed_records": 0, "late_records": 0}
    return files.join(timed, "node", "left").fillna(none)


def landing_delay_percentiles_by_node(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 99th percentile landing delay (seconds) per node.

    Mergeable quantile sketches (rank error at most ``1 / accuracy`` of the
    node's records); records without an event time are left out.
    """
    timed = landing_delays(spark, tables_dir).where(F.col("delay_s").isNotNull())
    q = F.percentile_approx("delay_s", F.array(F.lit(0.5), F.lit(0.99)), accuracy)
    return timed.groupBy("node").agg(q.alias("_q")).select(
        "node", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")
    )
