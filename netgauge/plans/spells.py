"""Spells of slow service, as evidence of what a provider delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netgauge.functions import event_time
from netgauge.operators.evidence import tidy_name
from netgauge.plans.common import CURATED_SQL, raw_measurements


def _readings(raw: DataFrame, start: str, end: str) -> DataFrame:
    """The highest download rate (Mbit/s) of each probe at each instant from ``start`` to before ``end``."""
    rate = F.col("download.bandwidth") * F.lit(8) / F.lit(1_000_000)
    rows = raw.select(F.col("interface.macAddr").alias("mac_addr"), event_time(F.col("timestamp")).alias("time"), rate.alias("rate"))
    inside = (F.col("time") >= F.lit(start).cast("timestamp")) & (F.col("time") < F.lit(end).cast("timestamp"))
    readings = rows.where(F.col("mac_addr").isNotNull() & F.col("rate").isNotNull() & inside)
    return readings.groupBy("mac_addr", "time").agg(F.max("rate").alias("rate"))


def _numbered(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Number the runs of rows that are equally slow."""
    within = Window.partitionBy(*keys).orderBy(order)
    turn = (F.col("slow") != F.lag("slow").over(within)).cast("int")
    return df.withColumn("turn", F.coalesce(turn, F.lit(0))).withColumn("run", F.sum("turn").over(within))


def slow_spells(spark: SparkSession, tables_dir: str, start: str = "2026-06-01 00:00:00", end: str = "2026-06-29 00:00:00",
                slow_below: float = 50.0) -> DataFrame:
    """Every spell in which a probe measured only slow downloads.

    A reading is the highest download rate (Mbit/s) of a probe at an instant from
    ``start`` to before ``end``.  A spell is a longest run of readings below
    ``slow_below``: when it started, when the first good reading after it ended it
    (NULL if none did), its readings, and their mean and lowest rate.

    Runs are first formed within each probe's days, so the busiest probe is never
    sorted in one task; only the runs meet per probe, to be joined over midnight.
    """
    raw = raw_measurements(spark, tables_dir)
    readings = _readings(raw, start, end)
    readings = readings.withColumn("slow", F.col("rate") < slow_below).withColumn("day", F.to_date("time"))

    runs = _numbered(readings, ["mac_addr", "day"], "time").groupBy("mac_addr", "day", "run", "slow").agg(
        F.min("time").alias("started"), F.count(F.lit(1)).alias("readings"), F.sum("rate").alias("total"), F.min("rate").alias("lowest_rate"))
    whole = _numbered(runs.drop("run"), ["mac_addr"], "started").groupBy("mac_addr", "run", "slow").agg(
        F.min("started").alias("started"), F.sum("readings").alias("readings"), F.sum("total").alias("total"),
        F.min("lowest_rate").alias("lowest_rate"))
    after = F.lead("started").over(Window.partitionBy("mac_addr").orderBy("run"))
    return whole.withColumn("ended", after).where("slow").select(
        "mac_addr", "started", "ended", "readings", (F.col("total") / F.col("readings")).alias("mean_rate"), "lowest_rate")


def _probe_providers(raw: DataFrame) -> DataFrame:
    """The provider that most of a probe's rows name, of several the first by name: (mac_addr, provider)."""
    spelt = raw.select(F.col("interface.macAddr").alias("mac_addr"), "isp").where("mac_addr is not null and isp is not null")
    # Each probe's few spellings are tidied, not its rows.
    spelt = spelt.groupBy("mac_addr", "isp").agg(F.count("*").alias("rows"))
    named = spelt.withColumn("provider", F.lower(tidy_name("isp"))).where("provider <> ''")
    named = named.groupBy("mac_addr", "provider").agg(F.sum("rows").alias("rows"))
    most = F.min(F.struct((-F.col("rows")).alias("rows"), "provider")).alias("most")
    return named.groupBy("mac_addr").agg(most).select("mac_addr", "most.provider")


def shared_slowdowns(spark: SparkSession, tables_dir: str, start: str = "2026-06-01 00:00:00", end: str = "2026-06-29 00:00:00",
                     slow_below: float = 50.0, least_probes: int = 2, least_share: float = 0.5) -> DataFrame:
    """Periods in which many probes of one provider were slow at once, so that the fault is likely the provider's.

    A probe is slow during its ``slow_spells``; a spell without an end lasts until
    ``end``.  A period is a longest one in which at every instant at least
    ``least_probes`` probes, and at least ``least_share`` of the provider's probes with
    a reading, are slow; which ones may change.  Returns the provider, when the period
    started and ended, its probes with a reading, and the most that were slow at once.

    Providers' spellings that differ in case, accents' composition or outer white space
    are one; probes that never name a provider are left out.  The number of slow
    probes is summed up within each day and carried over midnight by the days' totals,
    so no task sorts all spells of a large provider.
    """
    raw = raw_measurements(spark, tables_dir)
    providers = _probe_providers(raw)
    probes = _readings(raw, start, end).select("mac_addr").distinct().join(providers, "mac_addr").groupBy("provider").agg(
        F.count("*").alias("probes"))

    until = F.coalesce("ended", F.lit(end).cast("timestamp"))
    turns = F.inline(F.array(F.struct(F.col("started").alias("time"), F.lit(1).alias("step")), F.struct(until.alias("time"), F.lit(-1).alias("step"))))
    steps = slow_spells(spark, tables_dir, start, end, slow_below).join(providers, "mac_addr").select("provider", turns)
    steps = steps.groupBy("provider", "time").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("time"))
    earlier = Window.partitionBy("provider").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("provider", "day").agg(F.sum("step").alias("total"))
    days = days.select("provider", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    today = Window.partitionBy("provider", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    levels = steps.join(days, ["provider", "day"]).join(probes, "provider").withColumn("n_slow", F.col("before") + F.sum("step").over(today))
    levels = levels.withColumn("slow", (F.col("n_slow") >= least_probes) & (F.col("n_slow") >= F.lit(least_share) * F.col("probes")))

    runs = _numbered(levels, ["provider", "day"], "time").groupBy("provider", "day", "run", "slow", "probes").agg(
        F.min("time").alias("started"), F.max("n_slow").alias("most_slow"))
    whole = _numbered(runs.drop("run"), ["provider"], "started").groupBy("provider", "run", "slow", "probes").agg(
        F.min("started").alias("started"), F.max("most_slow").alias("most_slow"))
    after = F.lead("started").over(Window.partitionBy("provider").orderBy("run"))
    return whole.withColumn("ended", after).where("slow").select("provider", "started", "ended", "probes", "most_slow")


# DuckDB: spells below 50 Mbit/s in June 2026.
_MARKED_SQL = CURATED_SQL + """,
readings AS (
  SELECT mac_addr, "timestamp" AS t, max(download_bandwidth * 8 / 1e6) AS rate
  FROM curated
  WHERE mac_addr IS NOT NULL AND download_bandwidth IS NOT NULL
    AND "timestamp" >= TIMESTAMP '2026-06-01' AND "timestamp" < TIMESTAMP '2026-06-29'
  GROUP BY 1, 2
),
marked AS (
  SELECT *,
         count(*) FILTER (WHERE rate >= 50) OVER (PARTITION BY mac_addr ORDER BY t) AS good_before,
         min(CASE WHEN rate >= 50 THEN t END) OVER (
           PARTITION BY mac_addr ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_good
  FROM readings
),
spells AS (
SELECT mac_addr, min(t)::TIMESTAMP AS started, min(next_good)::TIMESTAMP AS ended, count(*)::BIGINT AS readings,
       avg(rate) AS mean_rate, min(rate) AS lowest_rate
FROM marked WHERE rate < 50 GROUP BY mac_addr, good_before
)
"""
SLOW_SPELLS_SQL = _MARKED_SQL + "SELECT * FROM spells"

# DuckDB: instants at which the slow probes change, each with a count of the spells over it.
SHARED_SLOWDOWNS_SQL = _MARKED_SQL + r""",
named AS (
  SELECT mac_addr, lower(regexp_replace(nfc_normalize(isp), '^\s+|\s+$', '', 'g')) AS provider, count(*) AS n
  FROM curated WHERE mac_addr IS NOT NULL AND isp IS NOT NULL GROUP BY 1, 2
),
providers AS (
  SELECT mac_addr, provider FROM named WHERE provider <> ''
  QUALIFY row_number() OVER (PARTITION BY mac_addr ORDER BY n DESC, encode(provider)) = 1
),
sizes AS (SELECT provider, count(DISTINCT mac_addr) AS probes FROM readings JOIN providers USING (mac_addr) GROUP BY 1),
slow AS (SELECT provider, started, coalesce(ended, TIMESTAMP '2026-06-29') AS ended FROM spells JOIN providers USING (mac_addr)),
instants AS (SELECT provider, started AS t FROM slow UNION SELECT provider, ended FROM slow),
levels AS (
  SELECT i.provider, i.t, probes, count(s.started) AS n_slow
  FROM instants i JOIN sizes USING (provider) LEFT JOIN slow s ON s.provider = i.provider AND s.started <= i.t AND i.t < s.ended
  GROUP BY ALL
),
judged AS (
  SELECT *, n_slow >= 2 AND 2 * n_slow >= probes AS shared,
         min(CASE WHEN NOT (n_slow >= 2 AND 2 * n_slow >= probes) THEN t END) OVER (
           PARTITION BY provider ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS over_at
  FROM levels
)
SELECT provider, min(t)::TIMESTAMP AS started, over_at::TIMESTAMP AS ended, probes::BIGINT AS probes, max(n_slow)::BIGINT AS most_slow
FROM judged WHERE shared GROUP BY provider, over_at, probes
"""
