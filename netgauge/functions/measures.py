"""Measure conversions, score caps and gauge bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def megabytes(n_bytes: Column | str) -> Column:
    """Bytes -> megabytes (10^6 bytes).  NULL stays NULL."""
    return _col(n_bytes) / F.lit(1_000_000.0)


def capped_ratio(x: Column | str, cap: float) -> Column:
    """``min(x, cap) / cap``: only values above the cap are lowered.

    There is no lower clamp, and a NULL stays NULL.  (``least`` would turn a
    NULL into the cap, so it is not used.)
    """
    v = _col(x)
    return F.when(v > F.lit(cap), F.lit(float(cap))).otherwise(v) / F.lit(float(cap))


def fill_zero(x: Column | str) -> Column:
    """A missing score becomes 0."""
    return F.coalesce(_col(x), F.lit(0.0))


def target_delta(x: Column | str, target: float = 150.0) -> Column:
    """Distance of a level from its target (the start of the top gauge band)."""
    return _col(x) - F.lit(float(target))


def quality_band(x: Column | str, edges: Sequence[float] = (50.0, 150.0),
                 labels: Sequence[str] = ("low", "mid", "high")) -> Column:
    """Band of a level: below the first edge ``low``, below the second ``mid``,
    otherwise ``high``; NULL for NULL.  Each band owns its lower edge."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    v = _col(x)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
