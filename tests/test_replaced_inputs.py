"""Jobs over tables that are folders, change between runs or hold malformed values."""

from __future__ import annotations

import base64
import os

import pytest
from pyspark.sql import functions as F
from siteflow.operators.routes import route_of
from siteflow.plans import logins, traffic
from siteflow.sources.tables import SCHEMAS


def test_emptied_day_and_side_disappear(spark, tmp_path):
    def put(name, rows):
        schema = SCHEMAS[name]
        full = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    from datetime import datetime

    at = [datetime(2026, 9, day, 12) for day in (1, 2)]
    put("http_requests", [{"request_id": i, "ts": t, "logged_at": t, "url": "/", "client_ip": "a"} for i, t in enumerate(at)])
    log = str(tmp_path / "log")
    assert traffic.request_log_ingest(spark, str(tmp_path), out=log).count() == 2
    put("http_requests", [{"request_id": 0, "ts": at[0], "logged_at": at[0], "url": "/", "client_ip": "a"}])
    assert [r.request_id for r in traffic.request_log_ingest(spark, str(tmp_path), out=log, days=["2026-09-02"]).collect()] == [0]
    put("http_requests", [])
    assert traffic.request_log_ingest(spark, str(tmp_path), out=log).count() == 0

    post = {"posted_at": at[0], "received_at": at[0], "client_ip": "a", "password": "long enough"}
    intake = str(tmp_path / "intake")
    put("login_posts", [post | {"post_id": 1, "email": "a@b.example"}, post | {"post_id": 2, "email": None}])
    assert logins.login_intake_batch(spark, str(tmp_path), out=intake).count() == 2
    put("login_posts", [post | {"post_id": 2, "email": "a@b.example"}])
    assert [(r.post_id, r.accepted) for r in logins.login_intake_batch(spark, str(tmp_path), out=intake).collect()] == [(2, True)]


def test_unknown_route_kind_matches_nothing(spark):
    rules = [("odd", "regex", "/"), ("home", "exact", "/")]
    assert spark.range(1).select(route_of(F.lit("/"), rules)).first()[0] == "home"
