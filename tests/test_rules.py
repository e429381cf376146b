"""Session decoding, account rules and password policy on hand-built rows."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from siteflow.functions.sessions import session_state, session_user_id
from siteflow.plans.accounts import USERNAME_PATTERN


def _b64url(obj, pad=False) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj).encode("utf-8")
    text = base64.urlsafe_b64encode(raw).decode("ascii")
    return text if pad else text.rstrip("=")


def test_session_decoding(spark):
    # Made-up session payloads; stamps and signatures are placeholders.
    rows = [
        ("user_str", _b64url({"_auth_user_id": "383", "x": 1}) + ":stamp:sig", "user", 383),
        ("user_num", _b64url({"_auth_user_id": 42}) + ":s:g", "user", 42),
        ("padded", _b64url({"_auth_user_id": "7"}, pad=True) + ":s:g", "user", 7),
        ("anon", _b64url({}) + ":s:g", "anonymous", None),
        ("list", _b64url([1, 2]) + ":s:g", "corrupt", None),
        ("no_colon", _b64url({"_auth_user_id": "5"}), "corrupt", None),
        ("bad_b64", "!!!!:s:g", "corrupt", None),
        ("not_json", _b64url(b"not json") + ":s:g", "corrupt", None),
        ("bad_utf8", _b64url(b'{"_auth_user_id": "\xff"}') + ":s:g", "corrupt", None),
        ("non_int", _b64url({"_auth_user_id": "abc"}) + ":s:g", "user", None),
        ("urlsafe", _b64url({"_auth_user_id": "9", "k": "??>>"}) + ":s:g", "user", 9),
    ]
    df = spark.createDataFrame([(k, d) for k, d, _, _ in rows], "k string, d string")
    got = {r.k: (r.state, r.uid) for r in df.select("k", session_state("d").alias("state"), session_user_id("d").alias("uid")).collect()}
    for k, _d, state, uid in rows:
        assert got[k] == (state, uid), k


def test_username_rule(spark):
    cases = [("anna.b+1@x_y-z", True), ("Ðorđe", True), ("名前", True), ("a b", False), ("", False), ("a" * 150, True), ("a" * 151, False), ("x!", False)]
    df = spark.createDataFrame(cases, "u string, ok boolean")
    rule = F.coalesce(F.col("u").rlike(USERNAME_PATTERN) & F.length("u").between(1, 150), F.lit(False))
    for r in df.select("u", "ok", rule.alias("got")).collect():
        assert r.got == r.ok, r.u


def test_password_policy_rules(spark, tmp_path):
    from siteflow.plans.logins import password_policy_check
    from siteflow.sources.tables import SCHEMAS

    # Made-up login posts and a tiny common-password list for this test only.
    posts = [
        (1, None, None, None, "1.1.1.1", None, "a@b", "short", None, None),
        (2, None, None, None, "1.1.1.1", None, "a@b", "12345678", None, None),
        (3, None, None, None, "1.1.1.1", None, "a@b", "  Password1 ", None, None),
        (4, None, None, None, "1.1.1.1", None, "a@b", "٣٣٣٣٣٣٣٣٣", None, None),
        (5, None, None, None, "1.1.1.1", None, "a@b", "\r\n", None, None),
        (6, None, None, None, "1.1.1.1", None, "a@b", None, None, None),
        (7, None, None, None, "1.1.1.1", None, "a@b", "a perfectly fine passphrase", None, None),
        (7, None, None, None, "1.1.1.1", None, "a@b", "a perfectly fine passphrase", None, None),
    ]
    base = tmp_path / "tables"
    spark.createDataFrame(posts, SCHEMAS["login_posts"]).write.parquet(str(base / "login_posts.parquet"))
    spark.createDataFrame([("password1",), ("short",)], SCHEMAS["common_passwords"]).write.parquet(
        str(base / "common_passwords.parquet")
    )
    got = {r.post_id: list(r.violations) for r in password_policy_check(spark, str(base)).collect()}
    assert got == {
        1: ["too_short", "too_common"],
        2: ["entirely_numeric"],
        3: ["too_common"],
        4: ["entirely_numeric"],
        7: [],
    }
