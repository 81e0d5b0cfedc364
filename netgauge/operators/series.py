"""Time-series operators over window summaries.

A series is a DataFrame with a time column (``window_start``), the metric
triple and optional key columns; each key combination is a series of its own.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netgauge.functions import event_time
from netgauge.operators.durations import interval_text, is_none, seconds
from netgauge.operators.summaries import _keys

TRIPLE = ["avg_download_speed", "avg_upload_speed", "count_of_test"]

# The resample and rolling settings a dashboard offers ("raw" skips the step).
RESAMPLE_SETTINGS = ["raw", "30s", "1min", "5min", "10min", "15min"]
ROLLING_SETTINGS = ["raw", "1min", "2min", "5min", "10min"]


def as_of_column(as_of: str | _dt.datetime | Column | None) -> Column:
    """The reporting instant: ``None`` means the current time.

    Text is ISO-8601; text or a naive datetime without an offset means UTC.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return event_time(F.lit(str(as_of)))


def lookback_bound(as_of=None, lookback: str | int = "60min") -> Column:
    """``as_of - lookback`` as a timestamp column."""
    return as_of_column(as_of) - F.expr(f"INTERVAL '{seconds(lookback)}' SECOND")


def recent(df: DataFrame, as_of=None, lookback: str | int = "60min",
           time_col: str = "timestamp") -> DataFrame:
    """Rows with ``time_col >= as_of - lookback``.

    The bound is inclusive and there is no upper bound, so future-dated rows
    stay; rows without a time are dropped.  ``as_of`` defaults to now.
    """
    return df.where(F.col(time_col) >= lookback_bound(as_of, lookback))


def resample(series: DataFrame, width, keys=(), time_col: str = "window_start") -> DataFrame:
    """Coarsen a series to epoch-aligned buckets ``[b, b + width)`` labelled ``b``.

    Means are unweighted means of the non-NULL input means (counts are not
    used as weights); counts are summed.  A bucket lacking either mean is
    dropped with its count, and empty buckets are never created.  A width of
    ``None``/``"raw"`` returns the series unchanged.
    """
    keys = _keys(keys)
    if is_none(width):
        return series.select(*keys, time_col, *TRIPLE)
    bucket = F.window(time_col, interval_text(width)).start
    return (
        series.groupBy(*keys, bucket.alias(time_col))
        .agg(
            F.avg("avg_download_speed").alias("avg_download_speed"),
            F.avg("avg_upload_speed").alias("avg_upload_speed"),
            F.sum("count_of_test").alias("count_of_test"),
        )
        .where(F.col("avg_download_speed").isNotNull() & F.col("avg_upload_speed").isNotNull())
    )


def rolling(series: DataFrame, width, keys=(), time_col: str = "window_start",
            block: str | int = "1h") -> DataFrame:
    """Trailing time-based smoothing over ``(t - width, t]`` for each row.

    Speeds become the mean of the non-NULL means in the frame (NULL if none)
    and ``count_of_test`` the sum of counts; the row count is unchanged.  The
    left edge is excluded.  Times must be unique within a series.

    To keep one long series from landing in a single task, time is cut into
    blocks: each row is copied into every block that its next ``width`` of
    time reaches, the window runs per (keys, block), and each row is kept only
    in its own block.  Copies add ``width / block`` of the input.
    """
    keys = _keys(keys)
    if is_none(width):
        return series.select(*keys, time_col, *TRIPLE)
    w_us = seconds(width) * 1_000_000
    b_us = max(seconds(block), seconds(width)) * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    copied = (
        series.select(*keys, time_col, *TRIPLE)
        .withColumn("_t", t_us)
        .withColumn("_own", F.floor(F.col("_t") / F.lit(b_us)))
        .withColumn(
            "_blk",
            F.explode(F.sequence(F.col("_own"), F.floor((F.col("_t") + F.lit(w_us - 1)) / F.lit(b_us)))),
        )
    )
    frame = Window.partitionBy(*keys, "_blk").orderBy("_t").rangeBetween(-(w_us - 1), 0)
    return (
        copied.select(
            *keys,
            time_col,
            "_own",
            "_blk",
            F.avg("avg_download_speed").over(frame).alias("avg_download_speed"),
            F.avg("avg_upload_speed").over(frame).alias("avg_upload_speed"),
            F.sum("count_of_test").over(frame).alias("count_of_test"),
        )
        .where(F.col("_own") == F.col("_blk"))
        .drop("_own", "_blk")
    )


def trend(windows: DataFrame, as_of=None, resample_width=None, rolling_width=None,
          keys=(), lookback: str | int = "60min", ordered: bool = True) -> DataFrame:
    """The last-hour trend: recent windows, resampled first and rolled second.

    ``windows`` holds 5-second window summaries (``window_start`` and the
    triple).  Windows starting at or after ``as_of - lookback`` are kept, then
    :func:`resample` and :func:`rolling` apply in that order.  The unkeyed
    result is ordered by time.
    """
    keys = _keys(keys)
    kept = recent(windows, as_of, lookback, time_col="window_start")
    out = rolling(resample(kept, resample_width, keys), rolling_width, keys)
    out = out.select(*keys, "window_start", *TRIPLE)
    if ordered and not keys:
        out = out.orderBy("window_start")
    return out


def latest_n(series: DataFrame, n: int = 3, keys=(), time_col: str = "window_start",
             spread: int = 16) -> DataFrame:
    """The ``n`` rows with the latest times per series, or all if fewer.

    Unkeyed this is a distributed top-k (``TakeOrderedAndProject``).  Keyed,
    ranking runs in two stages so a series holding a large share of the rows
    is never sorted in one task: rows are first ranked within ``spread``
    hash buckets of their time per series, only the top ``n`` of each bucket
    survive, and those few are ranked per series.
    """
    keys = _keys(keys)
    if not keys:
        return series.orderBy(F.col(time_col).desc()).limit(n)
    latest_first = F.col(time_col).desc()
    bucket = F.pmod(F.xxhash64(F.col(time_col)), F.lit(max(spread, 1)))
    staged = (
        series.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(latest_first)))
        .where(F.col("_rank") <= n)
        .drop("_bucket")
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(latest_first))
    return staged.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def latest_mean(series: DataFrame, n: int = 3, keys=(), time_col: str = "window_start") -> DataFrame:
    """Mean of each speed over the latest ``n`` points, NULLs skipped.

    Returns ``download`` and ``upload`` columns per series (one row unkeyed,
    NULLs when the series is empty).
    """
    keys = _keys(keys)
    top = latest_n(series, n, keys, time_col)
    return top.groupBy(*keys).agg(
        F.avg("avg_download_speed").alias("download"),
        F.avg("avg_upload_speed").alias("upload"),
    )


def trend_settings(windows: DataFrame, as_of=None, resample_widths: Sequence[str] = tuple(RESAMPLE_SETTINGS),
                   rolling_widths: Sequence[str] = tuple(ROLLING_SETTINGS), keys=(),
                   lookback: str = "60min", block: str = "1h") -> DataFrame:
    """The trend for every (resample, rolling) pair of settings in one pass.

    The recent windows are copied once per resample setting and resampled in
    a single aggregation keyed by the setting; every rolling width is then a
    window expression over the same partitioning (setting, keys, time
    block), so all of them run in one window operator.  Output rows carry the
    setting names in ``resample`` and ``rolling``.
    """
    keys = list(keys)
    kept = recent(windows, as_of, lookback, time_col="window_start").select(
        *keys, "window_start", *TRIPLE
    )
    r_rows = [(name, 0 if is_none(name) else seconds(name)) for name in resample_widths]
    settings = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(s).alias("secs")) for n, s in r_rows])
    copies = kept.withColumn("_r", F.explode(settings))
    t_s = F.unix_micros("window_start")
    bucket_us = F.when(F.col("_r.secs") == 0, t_s).otherwise(
        F.floor(t_s / (F.col("_r.secs") * 1_000_000)) * (F.col("_r.secs") * 1_000_000)
    )
    resampled = (
        copies.groupBy(F.col("_r.name").alias("resample"), *keys, bucket_us.alias("_t"))
        .agg(
            F.avg("avg_download_speed").alias("avg_download_speed"),
            F.avg("avg_upload_speed").alias("avg_upload_speed"),
            F.sum("count_of_test").alias("count_of_test"),
            F.first(F.col("_r.secs")).alias("_secs"),
        )
        .where(
            (F.col("_secs") == 0)
            | (F.col("avg_download_speed").isNotNull() & F.col("avg_upload_speed").isNotNull())
        )
    )
    widths = [(name, 0 if is_none(name) else seconds(name) * 1_000_000) for name in rolling_widths]
    w_max = max([w for _, w in widths] + [1])
    b_us = max(seconds(block) * 1_000_000, w_max)
    blocked = (
        resampled.withColumn("_own", F.floor(F.col("_t") / F.lit(b_us)))
        .withColumn("_blk", F.explode(F.sequence(F.col("_own"),
                                                  F.floor((F.col("_t") + F.lit(w_max - 1)) / F.lit(b_us)))))
    )
    base = Window.partitionBy("resample", *keys, "_blk").orderBy("_t")
    rolled = []
    for name, w_us in widths:
        if w_us == 0:
            rolled.append(F.struct(F.lit(name).alias("rolling"), F.col("avg_download_speed").alias("d"),
                                   F.col("avg_upload_speed").alias("u"), F.col("count_of_test").alias("c")))
        else:
            frame = base.rangeBetween(-(w_us - 1), 0)
            rolled.append(F.struct(F.lit(name).alias("rolling"),
                                   F.avg("avg_download_speed").over(frame).alias("d"),
                                   F.avg("avg_upload_speed").over(frame).alias("u"),
                                   F.sum("count_of_test").over(frame).alias("c")))
    out = (
        blocked.select("resample", *keys, "_t", "_own", "_blk", F.array(*rolled).alias("_rows"))
        .where(F.col("_own") == F.col("_blk"))
        .select("resample", *keys, "_t", F.explode("_rows").alias("_x"))
    )
    return out.select(
        "resample",
        F.col("_x.rolling").alias("rolling"),
        *keys,
        F.timestamp_micros("_t").alias("window_start"),
        F.col("_x.d").alias("avg_download_speed"),
        F.col("_x.u").alias("avg_upload_speed"),
        F.col("_x.c").alias("count_of_test"),
    )
