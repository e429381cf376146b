"""Written tables: reruns read the same, reprocessed days replace only themselves, nothing is deleted."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from siteflow.plans import traffic
from siteflow.sources.tables import replace_days, write_snapshot


def _files(root: str) -> set[str]:
    out = set()
    for d, _dirs, names in os.walk(root):
        out.update(os.path.join(d, n) for n in names)
    return out


def test_rerun_reads_the_same_and_deletes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "log")
    first = sorted(traffic.request_log_ingest(spark, sf0001, out=out).collect())
    before = _files(out)
    second = sorted(traffic.request_log_ingest(spark, sf0001, out=out).collect())
    assert first == second
    assert before <= _files(out)


def _held(table) -> list[tuple]:
    return sorted(((r.id, r.day) for r in table.collect()), key=str)


def test_reprocessing_a_day_replaces_only_that_day(spark, tmp_path):
    root = str(tmp_path / "t")
    first, second = date(2026, 9, 1), date(2026, 9, 2)
    schema = "id long, day date"
    everything = [(1, first), (2, second), (4, None)]
    assert _held(replace_days(spark.createDataFrame(everything, schema), root)) == everything
    fix = spark.createDataFrame([(3, second)], schema)
    assert _held(replace_days(fix, root, [second])) == [(1, first), (3, second), (4, None)]
    nothing = spark.createDataFrame([], schema)
    assert _held(replace_days(nothing, root, ["2026-09-01"])) == [(3, second), (4, None)]
    assert _held(replace_days(fix, root)) == [(3, second)]
    assert _held(replace_days(nothing, root)) == []


def test_days_are_read_from_their_newest_runs_only(spark, tmp_path):
    """Runs that no day is read from any more are skipped by the scan."""
    root = str(tmp_path / "p")
    day = date(2026, 9, 1)
    for i in range(2):
        table = replace_days(spark.createDataFrame([(i, day)], "id long, day date"), root)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    assert _held(table) == [(1, day)]


def test_snapshot_holds_the_last_run_only(spark, tmp_path):
    root = str(tmp_path / "u")
    write_snapshot(spark.range(3), root)
    assert sorted(r.id for r in write_snapshot(spark.range(5).filter(F.col("id") > 2), root).collect()) == [3, 4]
    assert write_snapshot(spark.range(0), root).collect() == []
    assert spark.read.parquet(root).select("run").distinct().count() == 2
