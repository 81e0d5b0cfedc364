"""Data-quality audits of landed documents and raw measurements.

Landed files are classified by their shape before ingestion, so files whose
records would be lost (JSON Lines read as one document) or nulled (cut-off
text, text in a numeric field) can be flagged.  All checks are JVM-side
expressions over the file text: the text is parsed as Spark's semi-structured
VARIANT, and the type of each declared leaf is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netgauge.functions import event_time
from netgauge.schema import RAW_COLUMNS, RAW_LEAVES, RAW_STRUCTS
from netgauge.sources.json_docs import ACCEPTED, BLANK, LINE_END

def _single_value(text: Column) -> Column:
    """The text's JSON value as a VARIANT when the text is exactly one JSON value.

    Wrapping the text in brackets makes any trailing content a syntax error,
    so ``{..}\\n{..}`` is not taken for its first object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(one) == 1, one[0])


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _first_char(text: Column) -> Column:
    """First character after JSON white space: ``{`` opens an object, ``[`` an array."""
    return F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)


def _line_object(line: Column) -> Column:
    """The line's JSON object as a VARIANT, or NULL when the line is not exactly one object."""
    return F.when(_first_char(line) == "{", _single_value(line))


def classify_documents(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``status`` and ``_records`` (the document's JSON records as VARIANTs).

    status is ``empty`` (empty or white space only), ``object`` (one JSON
    object), ``array`` (one JSON array), ``lines`` (not one JSON value, but
    each non-blank line is a JSON object) or ``malformed``.  Each document is
    parsed once; its lines are parsed only when the whole text is not one
    JSON value.
    """
    body = F.col(body_col)
    parsed = files.withColumn("_blank", body.rlike(BLANK)).withColumn("_value", _single_value(body))
    lines = F.filter(F.split(body, LINE_END), lambda l: ~l.rlike(BLANK))
    with_lines = parsed.withColumn(
        "_lines", F.when(F.col("_value").isNull() & ~F.col("_blank"), F.transform(lines, _line_object))
    )
    value, first = F.col("_value"), _first_char(body)
    all_objects = (F.size("_lines") > 0) & F.forall("_lines", lambda v: v.isNotNull())
    status = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(value.isNotNull() & (first == "{"), F.lit("object"))
        .when(value.isNotNull() & (first == "["), F.lit("array"))
        .when(value.isNull() & all_objects, F.lit("lines"))
        .otherwise(F.lit("malformed"))
    )
    empty = F.array().cast(T.ArrayType(T.VariantType()))
    classified = with_lines.withColumn("status", status)
    records = (
        F.when(F.col("status") == "object", F.array(value))
        .when(F.col("status") == "array", F.try_variant_get(value, "$", "array<variant>"))
        .when(F.col("status") == "lines", F.col("_lines"))
        .otherwise(empty)
    )
    return classified.withColumn("_records", records).drop("_blank", "_value", "_lines")


def _mistyped_leaves(record: Column) -> Column:
    """Number of declared leaves of one record holding a value of the wrong JSON type."""
    total = F.lit(0)
    for path, dtype in RAW_LEAVES:
        leaf = F.variant_get(record, "$." + path, "variant")
        ok = ACCEPTED[type(dtype)](_kind(leaf))
        bad = leaf.isNotNull() & ~F.is_variant_null(leaf) & ~ok
        total = total + bad.cast("int")
    return total


def _rows_read() -> Column:
    """Rows that the document reader yields: every element of an array, else one for any text that isn't blank."""
    return F.when(F.col("status") == "empty", 0).when(F.col("status") == "array", F.col("records")).otherwise(1).cast("long")


def landing_file_audit(files: DataFrame, path_col: str = "path", body_col: str = "body",
                       modified_col: str = "modified") -> DataFrame:
    """One row per landed file: shape, records held versus rows ingested,
    mistyped leaves and the earliest file with a byte-identical body.

    ``rows_read`` is the number of rows the document reader yields for the
    file, so ``lost_records`` counts records that ingestion would drop.
    Equal bodies are found by a SHA-256 of the text: only digests, paths and
    times are exchanged, and each body is parsed once.
    """
    classified = classify_documents(files, body_col)
    audited = classified.select(
        F.col(path_col).alias("path"),
        F.sha2(F.col(body_col).cast("binary"), 256).alias("_digest"),
        "status",
        F.size("_records").cast("long").alias("records"),
        F.aggregate(F.transform("_records", _mistyped_leaves), F.lit(0),
                    lambda acc, x: acc + x).cast("long").alias("mistyped_fields"),
    ).withColumn("rows_read", _rows_read()).withColumn("lost_records", F.greatest(F.col("records") - F.col("rows_read"), F.lit(0)).cast("long"))
    earliest = files.groupBy(F.sha2(F.col(body_col).cast("binary"), 256).alias("_digest")).agg(
        F.min(F.struct(F.col(modified_col), F.col(path_col))).getField(path_col).alias("_first")
    )
    joined = audited.join(earliest, "_digest", "left")
    return joined.select(
        "path",
        "status",
        "records",
        "rows_read",
        "lost_records",
        "mistyped_fields",
        F.when(F.col("_first") != F.col("path"), F.col("_first")).alias("duplicate_of"),
    )


def _prefixer(prefix: str):
    def add_prefix(name: Column) -> Column:
        return F.concat(F.lit(prefix), name)
    return add_prefix


def undeclared_fields(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Fields that landed records carry outside the declared schema.

    A record is a document's single object, each element of a JSON array, or
    each line of a JSON Lines document.  Paths are listed at the record's top
    level and one level into each declared struct; ``files`` counts files with
    the path in at least one record and ``records`` the records holding it.
    Each record's undeclared paths are gathered into one array in a single
    pass over the files.
    """
    declared = [*RAW_COLUMNS, *[p for p, _ in RAW_LEAVES]]
    no_keys = F.array().cast("array<string>")
    recs = classify_documents(files, body_col).select(
        F.col(path_col).alias("_file"), F.posexplode("_records").alias("_rno", "_rec")
    )
    record = F.col("_rec")

    def keys(path: str) -> Column:
        return F.coalesce(F.map_keys(F.try_variant_get(record, path, "map<string,variant>")), no_keys)

    paths = [keys("$")]
    for struct_name in RAW_STRUCTS:
        paths.append(F.transform(keys(f"$.{struct_name}"), _prefixer(struct_name + ".")))
    undeclared = F.array_distinct(F.filter(F.concat(*paths), lambda p: ~p.isin(*declared)))
    found = recs.select("_file", F.explode(undeclared).alias("field_path"))
    per_file = found.groupBy("field_path", "_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("field_path").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("_n").cast("long").alias("records"),
    )


def unparsed_timestamps(raw: DataFrame) -> DataFrame:
    """Time texts (NULL included) that do not convert to an event time, with row counts."""
    return (
        raw.select(F.col("timestamp").alias("timestamp_text"))
        .where(event_time(F.col("timestamp_text")).isNull())
        .groupBy("timestamp_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repeated_result_ids(raw: DataFrame) -> DataFrame:
    """Result ids held by two or more rows: how many rows, and how many distinct rows.

    ``distinct_rows = 1`` marks a pure replay; more marks an id reused by
    different tests.  Rows compare on all nine columns with NULLs equal.
    Rows are exchanged as an id and the digest of their content, counted before.
    """
    content = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)).cast("binary"), 256)
    rows = raw.select(F.col("result.id").alias("result_id"), content.alias("content")).where("result_id is not null")
    return (
        rows.groupBy("result_id", "content").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("result_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("rows >= 2")
    )


__all__ = [
    "classify_documents",
    "landing_file_audit",
    "repeated_result_ids",
    "undeclared_fields",
    "unparsed_timestamps",
]

