"""Streams equal batch over several micro-batches, survive restarts, keep late rows."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest

from netgauge.operators import curate, weekday_summary
from netgauge.schema import CURATED_SCHEMA
from netgauge.sources.sinks import append_once, append_table, ensure_table, export_json_lines, replace_table
from netgauge.sources.tables import load_table, scan_fresh
from tests.helpers import raw_rows

AS_OF = "2026-06-29 00:00:00"


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _one_event_batches(spark, scratch_dir, times):
    cur_t = f"{scratch_dir}/cur"
    ensure_table(spark, cur_t, CURATED_SCHEMA)
    for i, text in enumerate(times):
        curate(raw_rows(spark, [(f"e{i}", text, 1_000_000, 1_000_000)])).write.mode("append").parquet(cur_t)
        yield cur_t


def test_a_planned_read_survives_the_replacement_of_its_table(spark, scratch_dir):
    for table in (f"{scratch_dir}/summary", "replaced_" + os.path.basename(scratch_dir).replace("-", "_")):
        replace_table(spark.range(3), table)
        planned = scan_fresh(spark, table)
        replace_table(spark.range(5), table)
        assert planned.count() == 3
        assert scan_fresh(spark, table).count() == 5


def test_an_append_stopped_part_way_is_finished_by_the_next_try(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    rows = spark.range(100).repartition(4)
    log = append_once(rows, table, "load")
    # As a stop would leave it: one file is not moved yet, and an earlier try has no end.
    whole = next(p for p in os.listdir(log))
    moved = next(f for f in os.listdir(table) if f.startswith("part-"))
    os.rename(f"{table}/{moved}", f"{log}/{whole}/{moved}")
    os.makedirs(f"{log}/broken")
    assert spark.read.parquet(table).count() < 100
    append_once(rows, table, "load")
    append_once(rows, table, "load")
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == list(range(100))


def test_a_table_with_a_hiding_log_is_refused(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/table/_spark_metadata")
    with pytest.raises(ValueError, match="hides the files"):
        append_table(spark.range(3), f"{scratch_dir}/table")


def test_a_table_stored_as_a_folder_is_streamed(spark, small_dir, scratch_dir):
    from netgauge.plans.streams import curate_measurements

    load_table(spark, small_dir, "speed_tests").repartition(3).write.parquet(f"{scratch_dir}/speed_tests.parquet")
    assert _bag(curate_measurements(spark, scratch_dir)) == _bag(curate_measurements(spark, small_dir))


# Made-up landed result documents for the catalog-table pipeline.
LANDED = {
    "n1/a.json": '{"isp": "Ex", "timestamp": "2024-01-07T12:00:00Z", "result": {"id": "a"},\n'
                 ' "download": {"bytes": 100000000}, "upload": {"bytes": 10000000}}',
    "n1/b.json": '[{"isp": "Ex", "timestamp": "2024-01-07T12:00:04Z", "result": {"id": "b"},'
                 ' "download": {"bytes": 300000000}, "upload": {"bytes": 20000000}},'
                 ' {"isp": "Ex", "timestamp": "not a time", "result": {"id": "c"}}]',
    "n2/c.json": '{"isp": "Ex", "timestamp": ',
    "n2/d.json": "",
}
