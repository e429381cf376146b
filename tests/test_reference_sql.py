"""Every query that has reference SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from siteflow.plans import accounts, logins
from siteflow.plans.common import SQL_ROUTED
from siteflow.streaming import jobs as streams
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "fn,sql",
    [
        pytest.param(streams.route_attribution_stream, f"WITH {SQL_ROUTED} SELECT request_id, path, route FROM routed", id="route_attribution_stream"),
        pytest.param(streams.session_activity_stream, streams.SESSION_ACTIVITY_STREAM_SQL, id="session_activity_stream"),
        pytest.param(streams.login_intake_stream, logins.LOGIN_INTAKE_BATCH_SQL, id="login_intake_stream"),
        pytest.param(streams.failed_login_alerts_stream, streams.FAILED_LOGIN_ALERTS_STREAM_SQL, id="failed_login_alerts_stream"),
        pytest.param(streams.user_changes_stream_merge, accounts.USER_SNAPSHOT_MERGE_SQL, id="user_changes_stream_merge"),
    ],
)
def test_stream_over_whole_table_matches_sql(spark, sf001, con, fn, sql, tmp_path):
    got = fn(spark, sf001, out=str(tmp_path / "job"))
    assert_same_rows(spark_rows(got), duck_rows(con, sql), fn.__name__)
