"""Reports on visits as a whole: how many are open at once, and the ways they take through the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.functions.timeutil import utc_bucket, utc_hour
from siteflow.operators.sequences import with_neighbors, with_session_numbers
from siteflow.plans.common import SQL_ROUTED, request_log, routed_requests
from siteflow.plans.sessions import ORDER_BUCKET_SECONDS, VISIT_GAP_SECONDS
from siteflow.session import checkpoint_root

HOUR = 3_600_000_000
#: Width in seconds of the slices of time that are counted through in one task each.
SLICE_SECONDS = 60


def peak_open_visits_hourly(spark: SparkSession, base_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The largest number of visits open at one instant of each UTC hour, and when it was first reached.

    A visit adds one at its first request and takes it off just after its last.
    These changes are added up per instant, then through each minute on its own;
    what was open when a minute began comes from a sum over the minutes, a table
    that grows with the time covered and not with the traffic.
    """
    requests = request_log(spark, base_dir).select("request_id", "client_ip", "ts").distinct()
    numbered = with_session_numbers(requests, ["client_ip"], "ts", "request_id", gap_seconds, utc_bucket("ts", ORDER_BUCKET_SECONDS), "visit_no")
    visits = numbered.groupBy("client_ip", "visit_no").agg(F.unix_micros(F.min("ts")).alias("start"), F.unix_micros(F.max("ts")).alias("end"))
    changes = visits.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change")))).alias("x"))
    changes = changes.groupBy("x.at").agg(F.sum("x.change").alias("change"))
    checkpoint_root(spark)
    changes = changes.checkpoint()

    # The start of every hour is an instant of its own, also in hours without requests.
    span = visits.agg(F.min("start").alias("first"), F.max("end").alias("last")).filter("first is not null")
    hours = span.select(F.explode(F.sequence(F.expr(f"first - pmod(first, {HOUR})"), F.expr(f"last - pmod(last, {HOUR})"), F.lit(HOUR))).alias("at"))
    width = SLICE_SECONDS * 1_000_000
    instants = changes.unionByName(hours.withColumn("change", F.lit(0).cast("long"))).groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("slice", F.expr(f"(at - pmod(at, {width})) div {width}"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = instants.groupBy("slice").agg(F.sum("change").alias("change")).select("slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opened = instants.withColumn("inside", F.sum("change").over(so_far)).join(before, "slice").withColumn("open", F.col("before") + F.col("inside"))
    best = opened.groupBy(F.expr(f"at - pmod(at, {HOUR})").alias("hour")).agg(F.max(F.struct("open", (-F.col("at")).alias("sooner"))).alias("best"))
    # The last visit's end may fall just into an hour after it.
    return best.join(hours.select(F.col("at").alias("hour")), "hour", "left_semi").select(
        F.timestamp_micros("hour").alias("hour"), F.col("best.open").alias("peak"),
        F.when(F.col("best.open") > 0, F.timestamp_micros(-F.col("best.sooner"))).alias("peak_at"))


SQL_VISITS = """logged AS (SELECT DISTINCT request_id, client_ip, ts FROM http_requests),
gaps AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
         FROM logged WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS visit_no FROM gaps),
visits AS (SELECT client_ip, visit_no, min(ts) AS s, max(ts) AS e FROM numbered GROUP BY ALL)"""

PEAK_OPEN_VISITS_HOURLY_SQL = f"""
WITH {SQL_VISITS},
hours AS (SELECT unnest(generate_series(date_trunc('hour', timezone('UTC', min(s))), date_trunc('hour', timezone('UTC', max(e))), INTERVAL 1 HOUR)) AS h FROM visits),
instants AS (SELECT h AS t FROM hours UNION SELECT timezone('UTC', s) FROM visits),
ends AS (SELECT t, (SELECT count(*) FROM visits WHERE timezone('UTC', s) <= t) - (SELECT count(*) FROM visits WHERE timezone('UTC', e) < t) AS n FROM instants),
best AS (SELECT date_trunc('hour', t) AS h, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS first FROM ends GROUP BY ALL)
SELECT timezone('UTC', h) AS hour, peak, CASE WHEN peak > 0 THEN timezone('UTC', first) END AS peak_at FROM best
"""


def frequent_visit_paths(spark: SparkSession, base_dir: str, share: float = 0.01, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Page sequences of any length that at least ``share`` of the visits follow without a page between.

    Grown one page at a time: a sequence can only be frequent if its parts are,
    so each round joins the places of frequent sequences with those that start
    one page later, and what is left shrinks from round to round.  Places are
    linked by request id, so that a visit of any length is spread over all tasks.
    """
    pages = routed_requests(spark, base_dir, cols=["client_ip", "ts", "path", (F.upper("method") == "GET").alias("read")])
    bucket = utc_bucket("ts", ORDER_BUCKET_SECONDS)
    numbered = with_session_numbers(pages.drop("route"), ["client_ip"], "ts", "request_id", gap_seconds, bucket, "visit_no")
    read = numbered.filter("read and path is not null").drop("read")
    visit, order = ["client_ip", "visit_no"], ["ts", "request_id"]
    moved = with_neighbors(read, visit, order, bucket, ["path"], next=False).filter("_prev is null or _prev.path <> path").drop("_prev")
    steps = with_neighbors(moved, visit, order, bucket, ["path"], prev=False).filter("_next is not null")
    checkpoint_root(spark)
    found = steps.select(
        F.struct(*visit).alias("visit"), F.col("request_id").alias("place"), F.col("_next.request_id").alias("next"), F.array("path", "_next.path").alias("pages")).checkpoint()
    total = found.select("visit").distinct().count()

    reported = None
    while True:
        counts = found.select("pages", "visit").distinct().groupBy("pages").agg(F.count("*").alias("visits")).filter(
            (F.col("visits") >= share * total) & (F.col("visits") >= 2)).checkpoint()
        reported = counts if reported is None else reported.unionByName(counts)
        if counts.isEmpty():
            return reported.withColumn("share", F.col("visits") / total)
        places = found.join(counts, "pages", "left_semi").checkpoint()
        after = places.select(F.col("place").alias("next"), F.col("next").alias("after"), F.col("pages").alias("more"))
        found = places.join(after, "next").select("visit", "place", "next", F.concat(F.slice("pages", 1, 1), "more").alias("pages"))


FREQUENT_VISIT_PATHS_SQL = f"""
WITH RECURSIVE {SQL_ROUTED}, {SQL_VISITS},
pages AS (SELECT client_ip, visit_no, ts, request_id, path FROM numbered JOIN (SELECT request_id, path, method FROM routed) USING (request_id)
          WHERE upper(method) = 'GET' AND path IS NOT NULL),
moved AS (SELECT * FROM pages QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY client_ip, visit_no ORDER BY ts, request_id)),
placed AS (SELECT client_ip, visit_no, path, row_number() OVER (PARTITION BY client_ip, visit_no ORDER BY ts, request_id) AS i FROM moved),
total AS (SELECT count(DISTINCT (client_ip, visit_no)) AS n FROM placed WHERE i = 2),
seq AS (
  SELECT client_ip, visit_no, i, [path] AS pages FROM placed
  UNION ALL
  SELECT s.client_ip, s.visit_no, s.i, list_append(s.pages, p.path)
  FROM seq s JOIN placed p ON p.client_ip = s.client_ip AND p.visit_no = s.visit_no AND p.i = s.i + len(s.pages)
  WHERE len(s.pages) < 12
)
SELECT pages, count(DISTINCT (client_ip, visit_no)) AS visits, count(DISTINCT (client_ip, visit_no)) / any_value(n) AS share
FROM seq, total WHERE len(pages) > 1 GROUP BY pages
HAVING count(DISTINCT (client_ip, visit_no)) >= greatest(2, 0.01 * any_value(n))
"""
