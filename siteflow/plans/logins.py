"""Login form posts: validation, intake, policy checks and login reports.

Field rules come from the login form (see :mod:`siteflow.operators.records`):
a required email in the HTML email syntax, a required password and an
optional "remember me" checkbox.  Reports that say "distinct" count each
post_id once; copies of a post are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.functions.records import clean_email, clean_password, is_blank, normalise_email
from siteflow.operators.graph import connected_components
from siteflow.operators.records import LOGIN_FORM, errors_column, split_valid, validate_records
from siteflow.operators.similarity import closest_attribute
from siteflow.plans.common import SQL_DAY, SQL_PATH, SQL_ROUTE, routed_requests, unique_posts, utc_day, utc_hour
from siteflow.session import job_folder
from siteflow.sources.tables import read_table, write_snapshot

#: ASCII white space, trimmed from stored values such as account emails.
WHITESPACE = " \t\n\x0b\x0c\r"


def trim_ws(c) -> F.Column:
    """``c`` trimmed of ASCII white space at both ends."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def password_given() -> F.Column:
    """Stands in for the password where only its presence counts, so that no password is shuffled."""
    return F.when(~is_blank(clean_password("password")), F.lit("given")).alias("password")


def login_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login post row, repeats included, read with the declared schema."""
    return read_table(spark, base_dir, "login_posts")


def checked_posts(df: DataFrame) -> DataFrame:
    """Posts with cleaned email, remember flag and ``errors``; no password column."""
    return validate_records(df, LOGIN_FORM)


def validate_login_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login post (repeats kept) with cleaned email, remember flag and its errors."""
    return checked_posts(login_posts(spark, base_dir)).select("post_id", "email", "remember", "errors")


# --- reference SQL fragments (DuckDB) ----------------------------------------
SQL_CLEAN_EMAIL = "trim(replace(replace(email, chr(13), ''), chr(10), ''), ' ' || chr(9) || chr(12))"
SQL_EMAIL_RE = (
    r"'^[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z'"
)
SQL_ERRORS = (
    "list_filter([CASE WHEN e IS NULL OR e = '' THEN 'email:missing' "
    f"WHEN NOT regexp_matches(e, {SQL_EMAIL_RE}) THEN 'email:format' END, "
    "CASE WHEN p IS NULL OR p = '' THEN 'password:missing' END], lambda x: x IS NOT NULL)"
)


def _sql_checked(source: str) -> str:
    return (
        f"checked AS (SELECT *, {SQL_ERRORS} AS errors FROM (SELECT *, {SQL_CLEAN_EMAIL} AS e, "
        f"replace(replace(password, chr(13), ''), chr(10), '') AS p FROM {source}))"
    )


SQL_CHECKED_ALL = _sql_checked("login_posts")
SQL_CHECKED = "posts AS (SELECT DISTINCT ON (post_id) * FROM login_posts), " + _sql_checked("posts")

VALIDATE_LOGIN_POSTS_SQL = (
    f"WITH {SQL_CHECKED_ALL} SELECT post_id, e AS email, remember IS NOT NULL AS remember, errors FROM checked"
)


def accepted_login_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts passing every field rule (repeats kept), without any password."""
    accepted, _ = split_valid(checked_posts(login_posts(spark, base_dir)))
    return accepted.select("post_id", "posted_at", "email", "remember")


ACCEPTED_LOGIN_POSTS_SQL = (
    f"WITH {SQL_CHECKED_ALL} SELECT post_id, posted_at, e AS email, remember IS NOT NULL AS remember "
    "FROM checked WHERE len(errors) = 0"
)


def rejected_login_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: posts failing a field rule, with their reasons joined by ','."""
    _, rejected = split_valid(checked_posts(login_posts(spark, base_dir)))
    return rejected.select("post_id", "email", F.array_join("errors", ",").alias("errors_text"))


REJECTED_LOGIN_POSTS_SQL = (
    f"WITH {SQL_CHECKED_ALL} SELECT post_id, e AS email, array_to_string(errors, ',') AS errors_text "
    "FROM checked WHERE len(errors) > 0"
)


def intake_rows(posts: DataFrame) -> DataFrame:
    """Intake view of posts: cleaned fields, ``accepted`` and ``errors_text`` ('' when accepted)."""
    checked = checked_posts(posts)
    return checked.select(
        "post_id",
        "posted_at",
        "email",
        "remember",
        (F.size("errors") == 0).alias("accepted"),
        F.array_join("errors", ",").alias("errors_text"),
    )


def login_intake_batch(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Whole intake job: dedupe posts, validate, write accepted and quarantined rows.

    The validated rows are written once, partitioned by ``accepted``: the
    ``accepted=true`` folder of a run is the accepted-posts table and
    ``accepted=false`` the quarantine with reasons, so the raw input is read
    a single time.  Each run writes the table anew; a rerun on the same input
    gives the same rows.  No password or token is written.
    """
    out = out or job_folder(spark, "login_intake", base_dir)
    rows = intake_rows(unique_posts(spark, base_dir, ["posted_at", "email", password_given(), "remember"]))
    return write_snapshot(rows.hint("rebalance", "accepted"), out, ["accepted"]).select(rows.columns)


LOGIN_INTAKE_BATCH_SQL = (
    f"WITH {SQL_CHECKED} SELECT post_id, posted_at, e AS email, remember IS NOT NULL AS remember, "
    "len(errors) = 0 AS accepted, array_to_string(errors, ',') AS errors_text FROM checked"
)


def rejection_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts per combination of reasons ('' for accepted posts)."""
    errors = F.array_join(errors_column(LOGIN_FORM), ",")
    return unique_posts(spark, base_dir, ["email", password_given(), "remember"]).groupBy(errors.alias("errors_text")).agg(F.count("*").alias("posts"))


REJECTION_REASON_COUNTS_SQL = (
    f"WITH {SQL_CHECKED} SELECT array_to_string(errors, ',') AS errors_text, count(*) AS posts FROM checked GROUP BY ALL"
)


def has_token(c="csrf_token") -> F.Column:
    """True when an anti-forgery token is present (non-empty after trimming)."""
    return F.coalesce(trim_ws(c) != "", F.lit(False))


def csrf_missing_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct posts, those without a token, and their share."""
    df = unique_posts(spark, base_dir, ["posted_at", "csrf_token"])
    return (
        df.groupBy(utc_day("posted_at").alias("day"))
        .agg(F.count("*").alias("posts"), F.count(F.when(~has_token(), 1)).alias("missing_token"))
        .withColumn("share", (F.col("missing_token") / F.col("posts")).cast("double"))
    )


SQL_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
SQL_POST_DAY = SQL_DAY.replace("ts", "posted_at")

CSRF_MISSING_POSTS_SQL = f"""
WITH posts AS (SELECT DISTINCT ON (post_id) * FROM login_posts),
t AS (SELECT *, coalesce(trim(csrf_token, {SQL_WS}) <> '', false) AS tok FROM posts)
SELECT {SQL_POST_DAY} AS day, count(*) AS posts, count(*) FILTER (WHERE NOT tok) AS missing_token,
       count(*) FILTER (WHERE NOT tok) / count(*) AS share FROM t GROUP BY ALL
"""

#: Password policy: minimum length in characters.
MIN_PASSWORD_LENGTH = 8


def password_policy_check(spark: SparkSession, base_dir: str, min_length: int = MIN_PASSWORD_LENGTH) -> DataFrame:
    """Length, numeric and common-password rules for every submitted password.

    One row per distinct post with a password; ``violations`` lists
    ``too_short``, ``entirely_numeric`` and ``too_common`` in that order.
    The common-password list is joined on the normalised password; its size
    is known to the planner, which broadcasts it only when it is small.
    """
    common = read_table(spark, base_dir, "common_passwords").select(F.col("password").alias("_common")).distinct()
    posts = unique_posts(spark, base_dir, ["password"]).select("post_id", clean_password("password").alias("p"))
    posts = posts.filter(F.col("p").isNotNull() & (F.col("p") != ""))
    posts = posts.withColumn("_norm", F.lower(F.regexp_replace("p", r"(?U)^\s+|\s+\z", "")))
    joined = posts.join(common, posts["_norm"] == common["_common"], "left")
    violations = F.array_compact(
        F.array(
            F.when(F.length("p") < min_length, F.lit("too_short")),
            F.when(F.col("p").rlike(r"^\p{Nd}+\z"), F.lit("entirely_numeric")),
            F.when(F.col("_common").isNotNull(), F.lit("too_common")),
        )
    )
    return joined.select("post_id", violations.alias("violations"))


PASSWORD_POLICY_CHECK_SQL = rf"""
WITH posts AS (SELECT DISTINCT ON (post_id) post_id, replace(replace(password, chr(13), ''), chr(10), '') AS p FROM login_posts),
c AS (SELECT DISTINCT password FROM common_passwords),
q AS (SELECT post_id, p, lower(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS n FROM posts WHERE p IS NOT NULL AND p <> '')
SELECT post_id, list_filter([CASE WHEN length(p) < 8 THEN 'too_short' END,
  CASE WHEN regexp_full_match(p, '\p{{Nd}}+') THEN 'entirely_numeric' END,
  CASE WHEN c.password IS NOT NULL THEN 'too_common' END], lambda x: x IS NOT NULL) AS violations
FROM q LEFT JOIN c ON q.n = c.password
"""


def login_posts_masked(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write a shareable copy of the posts: hashed email, domain, /24 network.

    Passwords, tokens and session keys are never selected, so they cannot
    reach the written table.
    """
    out = out or job_folder(spark, "login_posts_masked", base_dir)
    e = clean_email("email")
    lowered = F.lower(e)
    ipv4 = F.col("client_ip").rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z")
    masked = unique_posts(spark, base_dir, ["posted_at", "email", "client_ip"]).select(
        "post_id",
        "posted_at",
        F.when(lowered.isNotNull() & (lowered != ""), F.sha2(lowered, 256)).alias("email_hash"),
        F.when(F.instr(e, "@") > 0, F.lower(F.substring_index(e, "@", -1))).alias("email_domain"),
        F.when(ipv4, F.concat(F.substring_index("client_ip", ".", 3), F.lit(".0"))).alias("client_net"),
    )
    return write_snapshot(masked, out)


LOGIN_POSTS_MASKED_SQL = rf"""
WITH posts AS (SELECT DISTINCT ON (post_id) *, {SQL_CLEAN_EMAIL} AS e FROM login_posts)
SELECT post_id, posted_at,
  CASE WHEN e IS NOT NULL AND e <> '' THEN sha256(lower(e)) END AS email_hash,
  CASE WHEN strpos(e, '@') > 0 THEN lower(split_part(e, '@', -1)) END AS email_domain,
  CASE WHEN regexp_full_match(client_ip, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}')
       THEN split_part(client_ip, '.', 1) || '.' || split_part(client_ip, '.', 2) || '.' || split_part(client_ip, '.', 3) || '.0' END AS client_net
FROM posts
"""


def accepted_unique_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted posts, one per post_id, with cleaned email."""
    accepted, _ = split_valid(checked_posts(unique_posts(spark, base_dir, ["email", password_given(), "remember"])))
    return accepted


def email_domain_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted posts and distinct addresses per (lower-cased) email domain."""
    df = accepted_unique_posts(spark, base_dir).select(F.lower("email").alias("addr"))
    return df.groupBy(F.substring_index("addr", "@", -1).alias("domain")).agg(
        F.count("*").alias("posts"), F.count_distinct("addr").alias("addresses")
    )


EMAIL_DOMAIN_BREAKDOWN_SQL = f"""
WITH {SQL_CHECKED}, a AS (SELECT lower(e) AS addr FROM checked WHERE len(errors) = 0)
SELECT split_part(addr, '@', -1) AS domain, count(*) AS posts, count(DISTINCT addr) AS addresses FROM a GROUP BY ALL
"""


def account_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised account email: how many accounts hold it, and the account if unique."""
    acc = read_table(spark, base_dir, "user_accounts")
    return acc.groupBy(F.lower(trim_ws("email")).alias("email_norm")).agg(
        F.count("*").alias("holders"),
        F.min("user_id").alias("_uid"),
        F.min_by("is_active", "user_id").alias("_active"),
    )


def login_account_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link each accepted post to the account its email names (none / unique / ambiguous).

    Accounts are first reduced to one row per normalised email, so the join
    is one-to-at-most-one and a heavily targeted address is a skewed key on
    the post side only, which adaptive execution splits.
    """
    posts = accepted_unique_posts(spark, base_dir).select("post_id", F.lower("email").alias("_e"))
    emails = account_emails(spark, base_dir)
    j = posts.join(emails, posts["_e"] == emails["email_norm"], "left")
    unique = F.col("holders") == 1
    match = F.when(F.col("holders").isNull(), "none").when(unique, "unique").otherwise("ambiguous")
    return j.select(
        "post_id",
        F.when(unique, F.col("_uid")).alias("user_id"),
        match.alias("match"),
        F.when(unique, F.col("_active")).alias("active"),
    )


LOGIN_ACCOUNT_MATCH_SQL = f"""
WITH {SQL_CHECKED}, a AS (SELECT post_id, lower(e) AS k FROM checked WHERE len(errors) = 0),
u AS (SELECT lower(trim(email, {SQL_WS})) AS k, count(*) AS n, min(user_id) AS uid, arg_min(is_active, user_id) AS act
      FROM user_accounts GROUP BY 1)
SELECT post_id, CASE WHEN n = 1 THEN uid END AS user_id,
  CASE WHEN n IS NULL THEN 'none' WHEN n = 1 THEN 'unique' ELSE 'ambiguous' END AS match,
  CASE WHEN n = 1 THEN act END AS active
FROM a LEFT JOIN u USING (k)
"""


def login_attempts_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per targeted address: attempts, invalid posts, distinct clients, first and last post."""
    df = unique_posts(spark, base_dir, ["email", password_given(), "remember", "client_ip", "posted_at"]).select(
        normalise_email("email").alias("email_norm"),
        (F.size(errors_column(LOGIN_FORM)) > 0).alias("invalid"),
        "client_ip",
        "posted_at",
    )
    df = df.filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    return df.groupBy("email_norm").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid"),
        F.count_distinct("client_ip").alias("clients"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
    )


LOGIN_ATTEMPTS_PER_ACCOUNT_SQL = f"""
WITH {SQL_CHECKED}, a AS (SELECT lower(e) AS email_norm, len(errors) > 0 AS invalid, client_ip, posted_at FROM checked)
SELECT email_norm, count(*) AS attempts, count(*) FILTER (WHERE invalid) AS invalid, count(DISTINCT client_ip) AS clients,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM a WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY ALL
"""


def credential_stuffing_clients(spark: SparkSession, base_dir: str, min_emails: int = 10) -> DataFrame:
    """(client, UTC hour) pairs trying at least ``min_emails`` distinct addresses."""
    df = unique_posts(spark, base_dir, ["client_ip", "posted_at", "email"]).select(
        "client_ip", utc_hour("posted_at").alias("hour"), normalise_email("email").alias("e")
    )
    e = F.when(F.col("e") != "", F.col("e"))
    return (
        df.groupBy("client_ip", "hour")
        .agg(F.count_distinct(e).alias("emails"), F.count("*").alias("posts"))
        .filter(F.col("emails") >= min_emails)
    )


CREDENTIAL_STUFFING_CLIENTS_SQL = f"""
WITH posts AS (SELECT DISTINCT ON (post_id) *, lower({SQL_CLEAN_EMAIL}) AS e FROM login_posts)
SELECT client_ip, date_trunc('hour', timezone('UTC', posted_at)) AS hour,
       count(DISTINCT CASE WHEN e <> '' THEN e END) AS emails, count(*) AS posts
FROM posts GROUP BY ALL HAVING count(DISTINCT CASE WHEN e <> '' THEN e END) >= 10
"""


def daily_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per UTC day combining request-log health and login-post figures."""
    req = routed_requests(spark, base_dir, cols=["ts", "client_ip", "status"])
    r = req.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.count(F.when(F.col("route") == "home", 1)).alias("home_hits"),
        F.count(F.when(F.col("route") == "login", 1)).alias("login_hits"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
    )
    posts = unique_posts(spark, base_dir, ["posted_at", "email", password_given(), "remember"]).select(
        utc_day("posted_at").alias("day"),
        (F.size(errors_column(LOGIN_FORM)) == 0).alias("ok"),
        F.col("remember").isNotNull().alias("rem"),
    )
    p = posts.groupBy("day").agg(
        F.count("*").alias("login_posts"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted_posts"),
        F.count(F.when(F.col("ok") & F.col("rem"), 1)).alias("_remembered"),
    )
    j = r.join(p, "day", "full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "day",
        *[F.coalesce(c, zero).alias(c) for c in ["requests", "clients", "home_hits", "login_hits", "not_found"]],
        F.coalesce("login_posts", zero).alias("login_posts"),
        F.coalesce("accepted_posts", zero).alias("accepted_posts"),
        F.when(F.col("accepted_posts") > 0, F.col("_remembered") / F.col("accepted_posts")).cast("double").alias(
            "remember_share"
        ),
    )


DAILY_KPI_REPORT_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
routed AS (SELECT *, {SQL_ROUTE} AS route FROM (SELECT *, {SQL_PATH} AS path FROM req)),
r AS (SELECT {SQL_DAY} AS day, count(*) AS requests, count(DISTINCT client_ip) AS clients,
        count(*) FILTER (WHERE route = 'home') AS home_hits, count(*) FILTER (WHERE route = 'login') AS login_hits,
        count(*) FILTER (WHERE status = 404) AS not_found FROM routed GROUP BY ALL),
{SQL_CHECKED},
p AS (SELECT {SQL_POST_DAY} AS day, count(*) AS login_posts, count(*) FILTER (WHERE len(errors) = 0) AS accepted_posts,
        count(*) FILTER (WHERE len(errors) = 0 AND remember IS NOT NULL) AS rem FROM checked GROUP BY ALL)
SELECT coalesce(r.day, p.day) AS day, coalesce(requests, 0) AS requests, coalesce(clients, 0) AS clients,
  coalesce(home_hits, 0) AS home_hits, coalesce(login_hits, 0) AS login_hits, coalesce(not_found, 0) AS not_found,
  coalesce(login_posts, 0) AS login_posts, coalesce(accepted_posts, 0) AS accepted_posts,
  CASE WHEN accepted_posts > 0 THEN rem / accepted_posts END AS remember_share
FROM r FULL JOIN p ON r.day = p.day
"""


def login_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: login page views, posts, valid posts and valid posts with a token."""
    req = routed_requests(spark, base_dir, cols=["ts", "method"])
    views = (
        req.filter((F.upper("method") == "GET") & (F.col("route") == "login"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count("*").alias("views"))
    )
    posts = unique_posts(spark, base_dir, ["posted_at", "email", password_given(), "remember", "csrf_token"]).select(
        utc_day("posted_at").alias("day"), (F.size(errors_column(LOGIN_FORM)) == 0).alias("ok"), has_token().alias("tok")
    )
    p = posts.groupBy("day").agg(
        F.count("*").alias("posts"),
        F.count(F.when(F.col("ok"), 1)).alias("valid"),
        F.count(F.when(F.col("ok") & F.col("tok"), 1)).alias("with_token"),
    )
    zero = F.lit(0).cast("bigint")
    return views.join(p, "day", "full").select(
        "day", *[F.coalesce(c, zero).alias(c) for c in ["views", "posts", "valid", "with_token"]]
    )


LOGIN_FUNNEL_DAILY_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
routed AS (SELECT *, {SQL_ROUTE} AS route FROM (SELECT *, {SQL_PATH} AS path FROM req)),
v AS (SELECT {SQL_DAY} AS day, count(*) AS views FROM routed WHERE upper(method) = 'GET' AND route = 'login' GROUP BY ALL),
{SQL_CHECKED},
p AS (SELECT {SQL_POST_DAY} AS day, count(*) AS posts, count(*) FILTER (WHERE len(errors) = 0) AS valid,
        count(*) FILTER (WHERE len(errors) = 0 AND coalesce(trim(csrf_token, {SQL_WS}) <> '', false)) AS with_token
      FROM checked GROUP BY ALL)
SELECT coalesce(v.day, p.day) AS day, coalesce(views, 0) AS views, coalesce(posts, 0) AS posts,
       coalesce(valid, 0) AS valid, coalesce(with_token, 0) AS with_token
FROM v FULL JOIN p ON v.day = p.day
"""


def password_similarity_check(spark: SparkSession, base_dir: str, max_similarity: float = 0.7) -> DataFrame:
    """Flag submitted passwords too similar to the targeted account's attributes.

    Each distinct post with a password is matched to the accounts holding
    its normalised email (a one-to-few join on the account side) and its
    password compared with the account's username, first name, last name
    and email, and with the words in them.  ``similarity`` is the share of
    characters in common and ``too_similar`` tells whether it reaches
    ``max_similarity``.  The password itself is never output.
    """
    posts = unique_posts(spark, base_dir, ["email", "password"]).select(
        "post_id", normalise_email("email").alias("_e"), clean_password("password").alias("_p")
    )
    posts = posts.filter(F.col("_p").isNotNull() & (F.col("_p") != "") & (F.col("_e") != ""))
    acc = read_table(spark, base_dir, "user_accounts").select(
        "user_id", "username", "first_name", "last_name", "email", F.lower(trim_ws("email")).alias("_k")
    )
    j = posts.join(acc, posts["_e"] == acc["_k"], "inner")
    return j.select("post_id", "user_id", closest_attribute(F.col("_p")).alias("s")).select(
        "post_id",
        "user_id",
        F.col("s.attribute").alias("attribute"),
        F.col("s.similarity").alias("similarity"),
        (F.col("s.similarity") >= max_similarity).alias("too_similar"),
    )


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of client addresses, sessions and login emails linked by login posts.

    Nodes are ``ip:<client_ip>``, ``session:<session_key>`` and
    ``email:<normalised email>``.  All nodes of one post are connected; a
    star from the post's address node to its other nodes gives the same
    components with at most two edges per post instead of all pairs.
    """
    posts = unique_posts(spark, base_dir, ["client_ip", "session_key", "email"]).select(
        F.concat(F.lit("ip:"), F.col("client_ip")).alias("ip"),
        F.when(F.col("session_key").isNotNull(), F.concat(F.lit("session:"), F.col("session_key"))).alias("sess"),
        F.when(normalise_email("email") != "", F.concat(F.lit("email:"), normalise_email("email"))).alias("mail"),
    )
    edges = posts.select(
        F.explode(F.array(F.struct(F.col("ip").alias("src"), F.col("ip").alias("dst")),
                          F.struct(F.col("ip").alias("src"), F.col("sess").alias("dst")),
                          F.struct(F.col("ip").alias("src"), F.col("mail").alias("dst")))).alias("e")
    ).select("e.src", "e.dst").filter(F.col("dst").isNotNull()).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count("*").alias("size"))
    return comp.join(sizes, comp["component"] == sizes["_c"]).select("node", F.col("component").alias("cluster"), "size")



def login_post_link_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every login post against the request line it claims to come from.

    ``link`` is the first that applies: ``no_request`` (request_id is NULL),
    ``missing`` (no such request in the log), ``not_login_post`` (the
    request is not a POST to the login route), ``client_mismatch`` (the
    request came from another address), else ``ok``.  Both sides are
    reduced to one row per id before the join.
    """
    posts = unique_posts(spark, base_dir, ["request_id", "client_ip"]).select("post_id", "request_id", F.col("client_ip").alias("post_ip"))
    req = routed_requests(spark, base_dir, cols=["method", "client_ip"]).select(
        F.col("request_id").alias("_rid"), "method", "route", F.col("client_ip").alias("req_ip")
    )
    j = posts.join(req, posts["request_id"] == req["_rid"], "left")
    link = (
        F.when(F.col("request_id").isNull(), F.lit("no_request"))
        .when(F.col("_rid").isNull(), F.lit("missing"))
        .when(
            ~F.coalesce((F.upper("method") == "POST") & (F.col("route") == "login"), F.lit(False)),
            F.lit("not_login_post"),
        )
        .when(F.col("post_ip") != F.col("req_ip"), F.lit("client_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("post_id", "request_id", link.alias("link"))


LOGIN_POST_LINK_CHECK_SQL = f"""
WITH posts AS (SELECT DISTINCT ON (post_id) * FROM login_posts),
req AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
routed AS (SELECT *, {SQL_ROUTE} AS route FROM (SELECT *, {SQL_PATH} AS path FROM req))
SELECT p.post_id, p.request_id,
  CASE WHEN p.request_id IS NULL THEN 'no_request'
       WHEN r.request_id IS NULL THEN 'missing'
       WHEN NOT coalesce(upper(r.method) = 'POST' AND r.route = 'login', false) THEN 'not_login_post'
       WHEN p.client_ip <> r.client_ip THEN 'client_mismatch'
       ELSE 'ok' END AS link
FROM posts p LEFT JOIN routed r ON p.request_id = r.request_id
"""
