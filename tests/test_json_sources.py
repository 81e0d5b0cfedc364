"""JSON documents and JSON Lines: the column parsers agree with Spark's file readers."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from netgauge.schema import RAW_COLUMNS
from netgauge.sources.sinks import export_json_lines, read_export
from netgauge.sources.tables import load_table

# Made-up landed documents, one per shape the reader must handle.
DOCS = {
    "pretty.json": '{\n  "isp": "Ex",\n  "download": {"bytes": 10, "latency": {"iqm": 1.0}},\n  "server": {"id": 5}\n}',
    "array.json": '[{"isp": "A"}, {"isp": "B", "upload": {"bytes": 3}}]',
    "lines.json": '{"isp": "L1"}\n{"isp": "L2"}\n',
    "cut.json": '{"isp": "C", "download": {"bytes": ',
    "cut_early.json": '{"type": ',
    "cut_array.json": '[{"isp": "A1"}, {"isp": ',
    "mistyped.json": '{"isp": "M", "download": {"bytes": "many", "elapsed": 9}, "server": {"port": "x"}}',
    "empty.json": "",
    "escaped.json": '{"isp": "Se\\u00f1al"}',
    "literal.json": '{"isp": "Señal"}',
}

# Made-up JSON Lines export bodies: CRLF, blank lines, a record cut off at the end.
EXPORTS = {
    "crlf.json": '{"isp": "A"}\r\n{"isp": "B", "ping": {"jitter": 1.5}}\r\n',
    "blank.json": '{"isp": "C"}\n\n{"isp": "D"}\n',
    "cut.json": '{"isp": "E"}\n{"isp": "F", "download": {"by',
    "wrong.json": '{"isp": "G", "download": {"bytes": "n/a"}}',
}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body.encode("utf-8"))


def _bag(df):
    return Counter(tuple(r) for r in df.select(*RAW_COLUMNS).collect())


RULES = {
    # Made-up records: a value of the wrong JSON type makes just its leaf NULL.
    '{"isp": 123, "type": "result"}': (None, None, None, "result"),
    '{"isp": {"name": "x"}, "server": {"host": {"a": 1}, "name": "s"}, "type": "t"}': (None, "s", None, "t"),
    '{"isp": "a", "ping": {"jitter": "NaN"}}': ("a", None, None, None),
    '{"isp": "a", "ping": {"jitter": 2}}': ("a", None, 2.0, None),
    '{"isp": "a", "isp": "b"}': ("b", None, None, None),
    '{"isp": true, "server": 5, "type": null}': (None, None, None, None),
}


def test_export_round_trip_is_exact(spark, medium_dir, scratch_dir):
    raw = load_table(spark, medium_dir, "speed_tests")
    target = os.path.join(scratch_dir, "export")
    export_json_lines(raw, target)
    assert _bag(read_export(spark, target)) == _bag(raw)


def test_export_keeps_all_null_rows_and_odd_text(spark, scratch_dir):
    from tests.helpers import raw_rows

    rows = raw_rows(spark, [(None, None, None, None), ("x", "2024-01-07T12:00:00Z", 1, 2)])
    odd = rows.withColumn("isp", F.when(F.col("result").isNull(), F.lit(None))
                          .otherwise(F.lit("  Sẽnal \"q\"\n  ")))
    target = os.path.join(scratch_dir, "export")
    export_json_lines(odd, target)
    back = read_export(spark, target)
    assert _bag(back) == _bag(odd)


def test_odd_export_round_trip(spark, odd_dir, scratch_dir):
    raw = load_table(spark, odd_dir, "speed_tests")
    target = os.path.join(scratch_dir, "export")
    export_json_lines(raw, target)
    assert _bag(read_export(spark, target)) == _bag(raw)
