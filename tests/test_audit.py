"""Landed-file audits against a plain-Python reading of the same documents."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from netgauge.operators import audit
from netgauge.sources.tables import load_table
from tests.brute_json import classify, mistyped, undeclared_paths

# Made-up landed documents covering each shape.
CASES = [
    ("a/one.json", '{"isp": "X", "download": {"bytes": 5, "latency": {"iqm": 1}}, "packetLoss": 0}'),
    ("a/array.json", '[{"isp": "X"}, {"isp": "Y", "server": {"id": 7, "port": "80"}}]'),
    ("a/lines.json", '{"isp": "X"}\n{"isp": "Y"}\r\n\n{"isp": "Z", "ping": {"jitter": "n/a"}}'),
    ("a/cut.json", '{"isp": "X", "download": {"bytes": '),
    ("a/empty.json", ""),
    ("a/blank.json", "  \n "),
    ("a/trailing.json", '{"isp": "X"} {"isp": "Y"}'),
    ("a/null.json", '{"isp": null, "download": {"latency": null}}'),
    ("a/copy.json", '{"isp": "X", "download": {"bytes": 5, "latency": {"iqm": 1}}, "packetLoss": 0}'),
]


def _files(spark, cases):
    rows = [(p, f"2026-06-0{1 + i % 9} 00:00:00", b) for i, (p, b) in enumerate(cases)]
    return spark.createDataFrame(rows, "path string, modified string, body string").withColumn(
        "modified", F.col("modified").cast("timestamp")
    )


def _expected_audit(rows):
    first_by_body = {}
    for path, modified, body in sorted(rows, key=lambda r: (r[1], r[0])):
        first_by_body.setdefault(body, path)
    out = {}
    for path, _modified, body in rows:
        status, records = classify(body)
        out[path] = (status, len(records), mistyped(records),
                     None if first_by_body[body] == path else first_by_body[body])
    return out


def test_undeclared_fields_match_plain_python(spark, medium_dir):
    files = load_table(spark, medium_dir, "landing_files")
    want_files, want_records = defaultdict(set), Counter()
    for r in files.collect():
        _status, records = classify(r.body)
        for rec in records:
            for p in undeclared_paths([rec]):
                want_files[p].add(r.path)
                want_records[p] += 1
    got = {r.field_path: (r.files, r.records) for r in audit.undeclared_fields(files).collect()}
    assert got == {p: (len(want_files[p]), want_records[p]) for p in want_files}
    assert "download.latency" in got and "download.latency.iqm" not in got


def test_undeclared_fields_hand_cases(spark):
    got = {r.field_path: (r.files, r.records) for r in audit.undeclared_fields(_files(spark, CASES)).collect()}
    assert got["download.latency"] == (3, 3)
    assert got["packetLoss"] == (2, 2)
    assert got["server.id"] == (1, 1)


def test_undeclared_fields_on_odd_landing_table(spark, odd_dir):
    files = load_table(spark, odd_dir, "landing_files")
    want_records = Counter()
    for r in files.collect():
        for rec in classify(r.body)[1]:
            for p in undeclared_paths([rec]):
                want_records[p] += 1
    got = {r.field_path: r.records for r in audit.undeclared_fields(files).collect()}
    assert got == dict(want_records)


def test_landing_delay_percentiles_within_rank_error(spark, medium_dir):
    from netgauge.plans.quality import landing_delay_percentiles_by_node, landing_delays

    delays = defaultdict(list)
    for r in landing_delays(spark, medium_dir).where("delay_s IS NOT NULL").collect():
        delays[r.node].append(r.delay_s)
    got = {r.node: r for r in landing_delay_percentiles_by_node(spark, medium_dir).collect()}
    assert set(got) == set(delays)
    for node, values in delays.items():
        for q, v in ((0.5, got[node].p50_delay_s), (0.99, got[node].p99_delay_s)):
            n = len(values)
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
