"""Reports on small tables made up for each test, with expected rows written by hand or by plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from siteflow.operators.similarity import closest_attribute
from siteflow.plans import audits, logins, sessions
from siteflow.sources.tables import SCHEMAS

START = datetime(2026, 9, 1, 23, 50, tzinfo=timezone.utc)


def write(spark, folder, **tables) -> str:
    """Each table's rows, given as dicts, as Parquet; columns not given are null."""
    for name, rows in tables.items():
        full = [tuple(row.get(field) for field in SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def after(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_closest_attribute_against_character_counts(spark):
    """Account and passwords are made up."""
    account = {"username": "maria.lopez", "first_name": "Maria", "last_name": None, "email": "m@example.test"}
    passwords = ["mariaLopez1", "zq9#v!", "LOPEZ", "m", "ééa🎉", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxm", "%%"]

    def share(a: str, b: str) -> float:
        return 2 * (Counter(a) & Counter(b)).total() / max(1, len(a) + len(b))

    table = spark.createDataFrame([(p, *account.values()) for p in passwords], "p string, username string, first_name string, last_name string, email string")
    for row in table.select("p", closest_attribute(F.col("p")).alias("s")).collect():
        parts = [(name, part) for name, value in account.items() if value for part in [*value.lower().replace("@", ".").split("."), value.lower()]]
        best = max(share(row.p.lower(), part) for _, part in parts)
        first = next(name for name, part in parts if share(row.p.lower(), part) == best)
        assert row.s.similarity == pytest.approx(best)
        assert row.s.attribute == (first if best else None)


def test_password_similarity_of_posts(spark, tmp_path):
    """Accounts, addresses and passwords are made up."""
    accounts = [{"user_id": 1, "username": "tina", "email": " Tina@a.test"}, {"user_id": 2, "username": "other", "email": "tina@a.test"}]
    posts = [
        {"post_id": 1, "email": "TINA@a.test\n", "password": "tina1"}, {"post_id": 1, "email": "TINA@a.test\n", "password": "tina1"},
        {"post_id": 2, "email": "nobody@a.test", "password": "tina1"}, {"post_id": 3, "email": "tina@a.test", "password": None},
    ]
    found = logins.password_similarity_check(spark, write(spark, tmp_path, user_accounts=accounts, login_posts=posts))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert sorted((r.post_id, r.user_id, r.attribute, r.too_similar) for r in found.collect()) == [(1, 1, "username", True), (1, 2, "email", True)]


def test_visit_sources(spark, tmp_path):
    """Clients, campaigns and sites are made up."""
    visits = [
        (1, "a", 0, "/?x=1&utm_source=News&utm_source=b#c", "https://site.test/x"), (2, "a", 1800, "/?utm_source=late", None),
        (3, "a", 3601, "/?utm_source=", "https://Site.test?x"), (4, "b", 0, None, "no address"), (5, "b", 0, "/?utm_source=second", None),
        (6, "c", 0, "/#x?utm_source=odd", None), (7, "c", 9000, "/", "android-app://"),
    ]
    requests = [{"request_id": i, "client_ip": ip, "ts": after(s), "url": url, "referer": referer} for i, ip, s, url, referer in visits]
    posts = [
        {"post_id": i, "client_ip": ip, "posted_at": after(s), "email": "a@b.test", "password": password}
        for i, (ip, s, password) in enumerate([("a", 1800, "made up"), ("a", 1801, "made up"), ("a", 3601, None), ("b", 0, "made up"), ("b", 0, "made up"), ("d", 0, "made up")])
    ]
    found = sessions.visit_source_conversion(spark, write(spark, tmp_path, http_requests=[*requests, requests[0]], login_posts=posts))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("campaign", "news", 1, 1, 1.0), ("referrer", "site.test", 1, 0, 0.0), ("direct", None, 2, 1, 0.5), ("campaign", "odd", 1, 0, 0.0)], key=str)


def test_throttle_against_plain_replay(spark, tmp_path):
    """Posts of made-up clients, many at equal times and across midnight."""
    import random

    pick = random.Random(4)
    posts, events, rows = [], [], []
    for i in range(600):
        client, at, good = pick.choice("aaab") if i else None, after(60 * pick.randrange(150)), pick.random() < 0.3
        if i % 2:
            posts.append({"post_id": i, "client_ip": client, "posted_at": at, "email": "a@b.test" if good else "a", "password": "made up"})
        else:
            status = 302 if good else pick.choice([200, 403])
            events.append({"event_id": i, "kind": "login", "client_ip": client, "seen_at": at, "status": status})
        rows.append((client, at, 1 - i % 2, i, good))
    days, clients, checked = defaultdict(Counter), defaultdict(set), defaultdict(list)
    for client, at, _, _, good in sorted(rows, key=lambda r: r[1:4]):
        refused = client is not None and sum(at - x <= timedelta(minutes=15) for x in checked[client]) >= 5
        days[at.date()].update({"posts": 1, "refused": refused, "refused_valid": refused and good})
        if refused:
            clients[at.date()].add(client)
        elif not good:
            checked[client].append(at)
    base = write(spark, tmp_path, login_posts=[*posts, posts[5]], signin_log=[*events, events[5], {"event_id": -1, "kind": "page", "seen_at": START}])
    found = {r.day: tuple(r)[1:] for r in audits.login_throttle_replay(spark, base).collect()}
    assert found == {day: (n["posts"], n["refused"], n["refused_valid"], len(clients[day])) for day, n in days.items()}
    assert found[date(2026, 9, 2)][1] > 0
