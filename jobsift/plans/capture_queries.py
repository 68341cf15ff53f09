"""Capture-quality jobs: validation, retries, lateness, paging and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import utc_date
from jobsift.functions.text import not_blank
from jobsift.operators.listings import explode_listings
from jobsift.plans.inputs import Inputs
from jobsift.session import run_folder
from jobsift.sources import captures as C


def search_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The search-page URLs each crawl requests, pages 1 to max_pages."""
    i = Inputs(spark, root)
    return C.search_frontier(i.crawls, i.site)


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each requested search page with its stored answer, or none."""
    i = Inputs(spark, root)
    return C.snapshot_scan(C.search_frontier(i.crawls, i.site), i.latest)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Captures failing validation, with the first failed check."""
    return C.quarantine(Inputs(spark, root).snapshots)


def snapshot_load_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load captures under the fixed schema, quarantine invalid rows and keep one capture
    per (crawl_id, url). Writes the quarantine table and the captures table, the latter
    partitioned by capture date, under ``out`` (a new run folder by default)."""
    i = Inputs(spark, root)
    out = out or run_folder(spark, "snapshot_load_validate")
    C.quarantine(i.snapshots).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = C.validated_latest(i.snapshots, i.site).withColumn("capture_date", utc_date(F.col("fetched_at")))
    valid.hint("rebalance", "capture_date").write.mode("overwrite").partitionBy("capture_date").parquet(f"{out}/captures")
    stored = spark.read.schema(valid.schema).parquet(f"{out}/captures")
    return stored.select("crawl_id", "url", "kind", "fetched_at", "status", "message", "html")


def retry_recovery(spark: SparkSession, root: str, salts: int = 32) -> DataFrame:
    """Per crawl and URL with a failed capture: failures and the first later success.

    Successful captures are matched to their URL's first failure by a salted join: they
    are spread over ``salts`` buckets by capture time and the one-row-per-URL failure side
    is repeated for each bucket, so a URL captured a huge number of times is split across
    tasks; minima are taken per bucket, then per URL.
    """
    s = Inputs(spark, root).snapshots
    failed = s.where(F.col("status") == "error").groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("failures"), F.min("fetched_at").alias("first_failure_at")
    )
    ok = s.where((F.col("status") == "ok") & not_blank(F.col("solution.response"))).select(
        "crawl_id", "url", F.col("fetched_at").alias("ok_at"),
        F.pmod(F.xxhash64("fetched_at"), F.lit(salts)).alias("salt"),
    )
    fanned = failed.select("crawl_id", "url", "first_failure_at",
                           F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    per_salt = ok.join(fanned, ["crawl_id", "url", "salt"]).where(F.col("ok_at") > F.col("first_failure_at")).groupBy(
        "crawl_id", "url", "salt").agg(F.min("ok_at").alias("ok_at"))
    later = per_salt.groupBy("crawl_id", "url").agg(F.min("ok_at").alias("recovered_at"))
    out = failed.join(later, ["crawl_id", "url"], "left")
    return out.select(
        "crawl_id", "url", "failures", "first_failure_at",
        F.col("recovered_at").isNotNull().alias("recovered"), "recovered_at",
    )


def capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long after its crawl began each detail page's deciding capture was made."""
    i = Inputs(spark, root)
    d = i.latest_fetches.where(F.col("kind") == "detail").join(i.crawls.select("crawl_id", "run_ts"), "crawl_id")
    lag = (F.unix_micros("fetched_at") - F.unix_micros("run_ts")) / F.lit(1_000_000.0)
    return d.select(
        "crawl_id", "url", C.job_id_from_url(F.col("url"), i.site).alias("job_id"), "status",
        lag.alias("lag_seconds"), (lag > 86400).alias("late"),
    )


def crawl_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: search and detail URLs captured, how many ended in failure, captures."""
    i = Inputs(spark, root)
    failed = F.coalesce(F.col("status") != "ok", F.lit(True))
    det = F.col("kind") == "detail"
    per_crawl = i.latest_fetches.groupBy("crawl_id").agg(
        F.count_if(~det).alias("search_urls"),
        F.count_if(~det & failed).alias("search_failed"),
        F.count_if(det).alias("detail_urls"),
        F.count_if(det & failed).alias("detail_failed"),
        F.sum("captures").alias("captures"),
    )
    out = i.crawls.select("crawl_id").join(per_crawl, "crawl_id", "left")
    return out.select("crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                    ["search_urls", "search_failed", "detail_urls", "detail_failed", "captures"]])


def crawl_fetch_sessions(spark: SparkSession, root: str, gap: str = "10 minutes") -> DataFrame:
    """Each crawl's captures grouped into sessions split by gaps over ``gap``.

    Uses Spark's session windows, which merge sessions partially before the shuffle.
    """
    s = Inputs(spark, root).snapshots
    g = s.groupBy("crawl_id", F.session_window("fetched_at", gap).alias("w")).agg(
        F.min("fetched_at").alias("session_start"),
        F.max("fetched_at").alias("session_end"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(C.is_detail_url(F.col("url"))).alias("detail_fetches"),
    )
    return g.select("crawl_id", "session_start", "session_end", "fetches", "detail_fetches")


def late_capture_report(spark: SparkSession, root: str) -> DataFrame:
    """Captures recorded after their crawl's first finish notice."""
    i = Inputs(spark, root)
    notice = i.table("manifest").groupBy("crawl_id").agg(F.min("finished_at").alias("notice_at"))
    s = i.snapshots.select("crawl_id", "url", "fetched_at", "status")
    return s.join(notice, "crawl_id").where(F.col("fetched_at") > F.col("notice_at"))


def manifest_finished_crawls(spark: SparkSession, root: str) -> DataFrame:
    """The finish-notice log reduced to one row per crawl."""
    m = Inputs(spark, root).table("manifest")
    order = F.struct(F.col("finished_at"), F.coalesce(F.col("status") == "complete", F.lit(False)))
    g = m.groupBy("crawl_id").agg(
        F.min("finished_at").alias("first_finished_at"),
        F.max("finished_at").alias("last_finished_at"),
        F.count(F.lit(1)).alias("notices"),
        F.max_by(F.struct("status", "pages"), order).alias("last"),
    )
    return g.select("crawl_id", "first_finished_at", "last_finished_at", "notices", "last.status", "last.pages")


# --- paging -------------------------------------------------------------------------

def crawl_stop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the page where paging stopped and why."""
    i = Inputs(spark, root)
    pages = _frontier_reasons(i)
    stop = pages.where(F.col("reason").isNotNull()).groupBy("crawl_id").agg(
        F.min_by(F.struct("page", "reason"), F.col("page")).alias("s")
    )
    out = i.crawls.select("crawl_id", "max_pages").join(stop, "crawl_id", "left")
    kept = F.coalesce(F.col("s.page") - 1, F.greatest(F.coalesce(F.col("max_pages"), F.lit(0)), F.lit(0)))
    return out.select(
        "crawl_id", F.col("s.page").cast("int").alias("stop_page"), F.col("s.reason").alias("reason"),
        kept.cast("int").alias("pages_kept"),
    )


def _frontier_reasons(i: Inputs) -> DataFrame:
    pages = i.search_pages.withColumn("captured", F.lit(True)).drop("page")
    scan = C.search_frontier(i.crawls, i.site).join(pages, ["crawl_id", "url"], "left")
    reason = F.when(F.col("captured"), F.col("reason")).otherwise("fetch_failed")
    return scan.select("crawl_id", "page", reason.alias("reason"), "n_jobs", "listings", "places", "url")


def kept_pages(i: Inputs) -> DataFrame:
    """Requested pages before each crawl's first bad page (the crawl's pages are few,
    bounded by its max_pages, so a per-crawl window is small)."""
    pages = _frontier_reasons(i)
    w = Window.partitionBy("crawl_id")
    stop = F.min(F.when(F.col("reason").isNotNull(), F.col("page"))).over(w)
    return pages.withColumn("stop_page", stop).where(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))


def pagination_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl's search pages before its first bad page, with their job counts."""
    return kept_pages(Inputs(spark, root)).select("crawl_id", "page", F.col("n_jobs").cast("int").alias("n_jobs"))


def cut_listings(i: Inputs) -> DataFrame:
    """Listings on kept pages only, as the crawler would have collected them."""
    return explode_listings(kept_pages(i))


# --- SQL stating each result (DuckDB, tables as views under their names) -------------

LATEST_CAPTURE_CTE = """latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY crawl_id, url ORDER BY fetched_at DESC, (status = 'ok') DESC NULLS LAST) AS rn
    FROM snapshots s) WHERE rn = 1)"""

SEARCH_FRONTIER_SQL = """
SELECT c.crawl_id, CAST(p.page AS INTEGER) AS page,
       'https://jobs.example.com/' || c.query || '?page=' || CAST(p.page AS VARCHAR)
         || '&daterange=' || COALESCE(CAST(c.daterange AS VARCHAR), '') AS url
FROM crawls c, unnest(generate_series(1, c.max_pages)) AS p(page)
WHERE c.max_pages >= 1
"""

QUARANTINED_CAPTURES_SQL = """
SELECT crawl_id, url, fetched_at, reason FROM (
  SELECT crawl_id, url, fetched_at,
         CASE WHEN status IS NULL THEN 'no_status'
              WHEN status NOT IN ('ok', 'error') THEN 'unknown_status'
              WHEN status = 'ok' AND (solution IS NULL OR solution.response IS NULL OR solution.response = '')
                THEN 'ok_without_html' END AS reason
  FROM snapshots)
WHERE reason IS NOT NULL
"""

RETRY_RECOVERY_SQL = """
WITH f AS (
  SELECT crawl_id, url, count(*) AS failures, min(fetched_at) AS first_failure_at
  FROM snapshots WHERE status = 'error' GROUP BY crawl_id, url),
r AS (
  SELECT f.crawl_id, f.url, min(s.fetched_at) AS recovered_at
  FROM f JOIN snapshots s ON s.crawl_id = f.crawl_id AND s.url = f.url
  WHERE s.status = 'ok' AND s.solution.response IS NOT NULL AND s.solution.response <> ''
    AND s.fetched_at > f.first_failure_at
  GROUP BY f.crawl_id, f.url)
SELECT f.crawl_id, f.url, f.failures, f.first_failure_at,
       r.recovered_at IS NOT NULL AS recovered, r.recovered_at
FROM f LEFT JOIN r ON r.crawl_id = f.crawl_id AND r.url = f.url
"""

CAPTURE_LAG_SQL = f"""
WITH {LATEST_CAPTURE_CTE}
SELECT l.crawl_id, l.url, regexp_extract(l.url, '.*/id/job/(.*)', 1) AS job_id, l.status,
       CAST(epoch_us(l.fetched_at) - epoch_us(c.run_ts) AS DOUBLE) / 1000000.0 AS lag_seconds,
       CAST(epoch_us(l.fetched_at) - epoch_us(c.run_ts) AS DOUBLE) / 1000000.0 > 86400 AS late
FROM latest l JOIN crawls c ON c.crawl_id = l.crawl_id
WHERE contains(l.url, '/id/job/')
"""

CRAWL_FETCH_STATS_SQL = f"""
WITH {LATEST_CAPTURE_CTE},
per AS (
  SELECT crawl_id,
         count(*) FILTER (WHERE NOT contains(url, '/id/job/')) AS search_urls,
         count(*) FILTER (WHERE NOT contains(url, '/id/job/') AND status IS DISTINCT FROM 'ok') AS search_failed,
         count(*) FILTER (WHERE contains(url, '/id/job/')) AS detail_urls,
         count(*) FILTER (WHERE contains(url, '/id/job/') AND status IS DISTINCT FROM 'ok') AS detail_failed
  FROM latest GROUP BY crawl_id),
caps AS (SELECT crawl_id, count(*) AS captures FROM snapshots GROUP BY crawl_id)
SELECT c.crawl_id,
       CAST(COALESCE(per.search_urls, 0) AS BIGINT) AS search_urls,
       CAST(COALESCE(per.search_failed, 0) AS BIGINT) AS search_failed,
       CAST(COALESCE(per.detail_urls, 0) AS BIGINT) AS detail_urls,
       CAST(COALESCE(per.detail_failed, 0) AS BIGINT) AS detail_failed,
       CAST(COALESCE(caps.captures, 0) AS BIGINT) AS captures
FROM crawls c LEFT JOIN per ON per.crawl_id = c.crawl_id LEFT JOIN caps ON caps.crawl_id = c.crawl_id
"""

FETCH_SESSIONS_SQL = """
WITH o AS (
  SELECT crawl_id, url, fetched_at,
         lag(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS prev
  FROM snapshots),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR fetched_at - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY crawl_id ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT crawl_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(*) AS fetches, count(*) FILTER (WHERE contains(url, '/id/job/')) AS detail_fetches
FROM m GROUP BY crawl_id, sid
"""

LATE_CAPTURES_SQL = """
WITH n AS (SELECT crawl_id, min(finished_at) AS notice_at FROM manifest GROUP BY crawl_id)
SELECT s.crawl_id, s.url, s.fetched_at, s.status, n.notice_at
FROM snapshots s JOIN n ON n.crawl_id = s.crawl_id
WHERE s.fetched_at > n.notice_at
"""

FINISHED_CRAWLS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY crawl_id ORDER BY finished_at DESC, (status = 'complete') DESC) AS rn
  FROM manifest),
a AS (
  SELECT crawl_id, min(finished_at) AS f, max(finished_at) AS l, count(*) AS n
  FROM manifest GROUP BY crawl_id)
SELECT a.crawl_id, a.f AS first_finished_at, a.l AS last_finished_at, a.n AS notices, r.status, r.pages
FROM a JOIN r ON r.crawl_id = a.crawl_id AND r.rn = 1
"""

SNAPSHOT_SCAN_SQL = f"""
WITH {LATEST_CAPTURE_CTE},
frontier AS (
  SELECT c.crawl_id, CAST(p.page AS INTEGER) AS page,
         'https://jobs.example.com/' || c.query || '?page=' || CAST(p.page AS VARCHAR)
           || '&daterange=' || COALESCE(CAST(c.daterange AS VARCHAR), '') AS url
  FROM crawls c, unnest(generate_series(1, c.max_pages)) AS p(page)
  WHERE c.max_pages >= 1)
SELECT f.crawl_id, f.page, f.url, l.crawl_id IS NOT NULL AS captured, l.status, l.message,
       CASE WHEN l.status = 'ok' THEN l.solution.response END AS html
FROM frontier f LEFT JOIN latest l ON l.crawl_id = f.crawl_id AND l.url = f.url
"""

VALID_LATEST_CAPTURES_SQL = """
WITH valid AS (
  SELECT * FROM snapshots
  WHERE status IN ('ok', 'error')
    AND NOT (status = 'ok' AND (solution IS NULL OR solution.response IS NULL OR solution.response = ''))),
ranked AS (
  SELECT v.*, row_number() OVER (
    PARTITION BY crawl_id, url ORDER BY fetched_at DESC, (status = 'ok') DESC) AS rn
  FROM valid v)
SELECT crawl_id, url, CASE WHEN contains(url, '/id/job/') THEN 'detail' ELSE 'search' END AS kind,
       fetched_at, status, message, CASE WHEN status = 'ok' THEN solution.response END AS html
FROM ranked WHERE rn = 1
"""
