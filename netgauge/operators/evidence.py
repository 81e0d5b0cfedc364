"""Measurements fit as evidence: each test once, unusable ones set apart, providers under one name."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.operators.curate import curate
from netgauge.schema import RAW_COLUMNS


def _composed(names: pa.Array) -> pa.Array:
    """Names in Unicode NFC without white space around them."""
    return pa.array([unicodedata.normalize("NFC", n).strip() if n is not None else None for n in names.to_pylist()], pa.string())


def tidy_name(name: str) -> Column:
    """A column's names in Unicode NFC without white space around them."""
    return F.arrow_udf(_composed, "string")(name)


def reason_against(start, end) -> Column:
    """Why a curated row with its raw columns in ``raw`` is no evidence; NULL if it is."""
    raw = lambda c: F.col("raw").getField(c)
    empty = F.lit(True)
    for c in RAW_COLUMNS:
        empty &= raw(c).isNull()
    moment = lambda t: F.lit(t).cast("timestamp")
    return (
        F.when(empty, "unreadable")
        .when(~raw("type").eqNullSafe("result"), "not a result")
        .when(F.col("timestamp").isNull(), "no time")
        .when((F.col("timestamp") < moment(start)) | (F.col("timestamp") > moment(end)), "clock error")
        .when(F.col("download_Mbytes").isNull() & F.col("upload_Mbytes").isNull(), "no speed")
    )


def judged_measurements(raw: DataFrame, start, end) -> DataFrame:
    """Each distinct raw row once, with its curated values, its raw columns and why it is no evidence.

    Rows equal in all nine columns are replays of one test; NULLs are equal.
    """
    distinct = raw.select(*RAW_COLUMNS).distinct()
    curated = curate(distinct, {"mac_addr": "interface.macAddr", "raw": F.struct(*RAW_COLUMNS)})
    columns = ["id", "mac_addr", "timestamp", "download_Mbytes", "upload_Mbytes", "isp", "raw"]
    return curated.select(*columns, reason_against(start, end).alias("reason"))


def provider_names(clean: DataFrame) -> DataFrame:
    """One name for each spelling of a provider: (isp, provider).

    Spellings that differ only in case, in how accents are composed, or in white space
    around them are one provider.  It is named by the most frequent of the tidied
    texts, of several the first in code point order.  Only distinct spellings are
    tidied, however many rows there are.
    """
    spelt = clean.where(F.col("isp").isNotNull()).groupBy("isp").agg(F.count("*").alias("rows"))
    spelt = spelt.withColumn("tidy", tidy_name("isp")).where(F.col("tidy") != "").withColumn("one", F.lower("tidy"))
    named = spelt.groupBy("one", "tidy").agg(F.sum("rows").alias("rows")).groupBy("one").agg(
        F.min(F.struct((-F.col("rows")).alias("rows"), "tidy")).alias("most"))
    return spelt.join(named, "one").select("isp", F.col("most.tidy").alias("provider"))


def with_providers(clean: DataFrame) -> DataFrame:
    """Clean rows with their provider's one name; NULL where none is reported."""
    return clean.join(provider_names(clean), "isp", "left")
