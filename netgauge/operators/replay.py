"""What the gauges showed at each refresh, reconstructed from when files landed.

A 5-second window changes whenever a late file adds to it, so it has two time
axes: the time it covers and the time from which each of its values was known.
Each value is valid for a span of refreshes.  It ends when the next file changes
it, when the window is too old, or when enough newer windows are known.  What is
left of the spans holds as many windows as a refresh shows, so only that much is
ever joined with the refresh times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.functions import quality_band
from netgauge.operators.durations import seconds
from netgauge.operators.reports import GAUGE_EDGES


def gauge_history(curated: DataFrame, start, end, landed_col: str = "landed", every: str = "15s", lookback: str = "60min",
                  width: str = "5s", n: int = 3, edges: Sequence[float] = GAUGE_EDGES) -> DataFrame:
    """The gauges at every refresh from ``start`` to ``end``: (refresh_time, metric, value, band).

    Refreshes are the multiples of ``every`` since the epoch.  Each sees the rows
    whose ``landed_col`` it has passed, as windows that have ended and began within the
    lookback.  ``value`` is the mean of the latest ``n`` windows' means, NULL if none has
    one.  A refresh without a window gives no row.

    Rows without an event time or a landing time are left out; repeated rows count.
    """
    step, span, back = (seconds(v) * 1_000_000 for v in (every, width, lookback))
    first = F.ceil(F.unix_micros(F.lit(start).cast("timestamp")) / step)
    last = F.floor(F.unix_micros(F.lit(end).cast("timestamp")) / step)

    window = F.floor(F.unix_micros("timestamp") / span)
    rows = curated.where(F.col("timestamp").isNotNull() & F.col(landed_col).isNotNull()).select(
        window.alias("window"), F.col(landed_col).alias("landed"), "download_Mbytes", "upload_Mbytes")
    # Numbers of refreshes: the first that sees a row, and the last that sees its window.
    seen = F.greatest(F.ceil(F.unix_micros("landed") / step), F.ceil((F.col("window") + 1) * span / step))
    rows = rows.withColumns({"seen": seen, "last": F.floor((F.col("window") * span + back) / step)})
    rows = rows.where((F.col("seen") <= F.least("last", last)) & (F.col("last") >= first))
    sums = rows.groupBy("window", "last", "seen").agg(
        F.sum("download_Mbytes").alias("downloads"), F.count("download_Mbytes").alias("n_downloads"),
        F.sum("upload_Mbytes").alias("uploads"), F.count("upload_Mbytes").alias("n_uploads"))

    # When the n-th newer window is known, a window is shown no more.  Time is cut into
    # blocks, and each window copied into the one before, where it may be the newer.
    known = sums.groupBy("window").agg(F.min("seen").alias("known"))
    block = F.floor(F.col("window") * span / back)
    copies = known.select("*", F.explode(F.array(block, block - 1)).alias("block"))
    newer = Window.partitionBy("block").orderBy("window").rangeBetween(1, back // span)
    shown = copies.withColumn("until", F.get(F.sort_array(F.collect_list("known").over(newer)), F.lit(n - 1)))
    shown = shown.where(F.col("block") == block).select("window", "until")

    so_far = Window.partitionBy("window").orderBy("seen")
    total = lambda c: F.sum(c).over(so_far)
    values = sums.select(
        "window", F.col("seen").alias("since"), F.coalesce(F.lead("seen").over(so_far), F.col("last") + 1).alias("changed"),
        F.try_divide(total("downloads"), total("n_downloads")).alias("download"),
        F.try_divide(total("uploads"), total("n_uploads")).alias("upload"))
    spans = values.join(shown, "window").withColumns({
        "since": F.greatest("since", first), "until": F.least("changed", "until", last + 1)}).where("since < until")
    refreshes = spans.select(F.explode(F.sequence("since", F.col("until") - 1)).alias("refresh"), "download", "upload")
    levels = refreshes.groupBy("refresh").agg(F.avg("download").alias("download"), F.avg("upload").alias("upload"))
    long = levels.select(F.timestamp_micros(F.col("refresh") * step).alias("refresh_time"), "download", "upload").unpivot(
        "refresh_time", ["download", "upload"], "metric", "value")
    return long.withColumn("band", quality_band("value", edges))
