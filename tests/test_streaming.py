"""Streaming jobs fed in several arrival-ordered files, stopped and restarted."""

from __future__ import annotations

import os

import duckdb
import pytest

from siteflow.plans import accounts
from siteflow.streaming import jobs as streams
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def _land(src_dir: str, table: str, order: str, dest: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in arrival order; returns their paths (not yet visible)."""
    con = duckdb.connect()
    src = os.path.join(src_dir, f"{table}.parquet")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
    staged = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dest, f".staged-{table}-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS _k FROM '{src}') "
            f"WHERE _k > {lo} AND _k <= {hi} ORDER BY _k) TO '{path}' (FORMAT parquet)"
        )
        staged.append(path)
    return staged


def _publish(staged: str, dest: str, table: str, i: int) -> None:
    # Drop the helper column by rewriting, then make the file visible to the stream.
    con = duckdb.connect()
    final = os.path.join(dest, f"{table}-{i:03d}.parquet")
    con.execute(f"COPY (SELECT * EXCLUDE (_k) FROM '{staged}') TO '{final}' (FORMAT parquet)")


def test_account_merge_stream_with_restart(spark, sf001, tmp_path):
    landing = tmp_path / "feed"
    landing.mkdir()
    staged = _land(sf001, "user_changes", "change_id", str(tmp_path), 3)
    out = str(tmp_path / "job")
    _publish(staged[0], str(landing), "user_changes", 0)
    streams.user_changes_stream_merge(spark, str(landing), snapshot_dir=sf001, out=out)
    for i in (1, 2):
        _publish(staged[i], str(landing), "user_changes", i)
    got = streams.user_changes_stream_merge(spark, str(landing), snapshot_dir=sf001, out=out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), accounts.USER_SNAPSHOT_MERGE_SQL), "merge")


def _drop_file(spark, rows, scratch, target):
    """Write ``rows`` of the change feed as one Parquet file at ``target``."""
    import glob
    import shutil

    from siteflow.sources.tables import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS["user_changes"]).coalesce(1).write.parquet(str(scratch))
    shutil.copy(glob.glob(str(scratch / "part-*.parquet"))[0], str(target))


def test_late_older_change_does_not_overwrite(spark, tmp_path):
    from datetime import datetime

    from siteflow.sources.tables import SCHEMAS

    snap_dir = tmp_path / "snap"
    feed = tmp_path / "feed"
    feed.mkdir()
    # Made-up accounts and changes, built only for this test.
    spark.createDataFrame(
        [(1, "u1", "a@x.test", "pw", "A", "B", False, False, True, datetime(2025, 1, 1), None)], SCHEMAS["user_accounts"]
    ).write.parquet(str(snap_dir / "user_accounts.parquet"))
    newer = (2, 1, "update", datetime(2026, 10, 2), "u1-new", "n@x.test", "A", "B", False, False, True, None)
    older = (1, 1, " UPDATE ", datetime(2026, 10, 1), "u1-old", "o@x.test", "A", "B", False, False, True, None)
    gone = (3, 2, "delete", datetime(2026, 10, 3), None, None, None, None, None, None, None, None)
    revive = (4, 2, "insert", datetime(2026, 10, 1), "u2", "u2@x.test", "C", "D", False, False, True, None)
    bad = (5, 1, "upsert", datetime(2026, 10, 5), "u1-bad", None, None, None, None, None, None, None)
    _drop_file(spark, [newer, gone], tmp_path / "b1", feed / "changes-1.parquet")
    out = str(tmp_path / "job")
    streams.user_changes_stream_merge(spark, str(feed), snapshot_dir=str(snap_dir), out=out, file_glob=None)
    _drop_file(spark, [older, revive, bad], tmp_path / "b2", feed / "changes-2.parquet")
    got = streams.user_changes_stream_merge(spark, str(feed) , snapshot_dir=str(snap_dir), out=out, file_glob=None)
    rows = {r.user_id: r for r in got.collect()}
    assert set(rows) == {1}
    assert rows[1].username == "u1-new" and rows[1].password == "pw"
