"""Streaming jobs over the capture table and the finish-notice log.

Each job reads its table as a file stream, keeps its state in a checkpoint under the
run folder, and publishes its current result table through ``foreachBatch``. Running
a job again on the same folder resumes from the checkpoint: nothing is counted twice
and nothing is lost. The functions here run the stream to the end of the available
input (``availableNow``) and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions.text import not_blank
from jobsift.session import run_folder
from jobsift.sources.captures import is_detail_url, job_id_from_url, page_kind
from jobsift.sources.tables import stream_table


def _publish(path: str):
    """foreachBatch sink replacing the result table with the batch's complete output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(query_df: DataFrame, out: str, mode: str, writer) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def fetch_health(snapshots: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Captures and failures per 15-minute window of fetched_at and page kind."""
    s = snapshots.select(
        "fetched_at",
        page_kind(F.col("url"), site).alias("kind"),
        F.coalesce(F.col("status") != "ok", F.lit(True)).alias("failed"),
    )
    return s.groupBy(F.window("fetched_at", "15 minutes").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("failed").alias("failures")
    )


def stream_fetch_errors_windowed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streaming fetch-health table: captures and failures per 15-minute window and kind.

    Late rows still count: the aggregation keeps every window (windows times two kinds,
    a small state) and publishes the complete table each batch.
    """
    out = out or run_folder(spark, "stream_fetch_errors_windowed")
    _run(fetch_health(stream_table(spark, root, "snapshots")), out, "complete", _publish(f"{out}/result"))
    r = spark.read.parquet(f"{out}/result")
    return r.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "fetches", "failures",
        (F.col("failures") / F.col("fetches")).cast("double").alias("failure_rate"),
    )


def first_captures(snapshots: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Earliest successful detail capture per job id."""
    ok = snapshots.where(
        (F.col("status") == "ok") & not_blank(F.col("solution.response")) & is_detail_url(F.col("url"), site)
    )
    return ok.groupBy(job_id_from_url(F.col("url"), site).alias("job_id")).agg(
        F.min("fetched_at").alias("first_capture")
    )


def hourly_new(firsts: DataFrame) -> DataFrame:
    g = firsts.groupBy(F.window("first_capture", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("new_ads"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "new_ads")


def stream_new_ads_hourly(spark: SparkSession, root: str, out: str | None = None,
                          files_per_batch: int = 64) -> DataFrame:
    """Streaming count, per hour of capture, of job ids captured successfully for the first time.

    Event time is fetched_at. The stream keeps each job's earliest success in its state
    store (one row per job id), so a late, earlier capture moves the job to its true
    hour; each batch re-publishes the hourly table from that state.
    """
    out = out or run_folder(spark, "stream_new_ads_hourly")
    firsts = first_captures(stream_table(spark, root, "snapshots", files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        hourly_new(batch).write.mode("overwrite").parquet(f"{out}/result")

    _run(firsts, out, "complete", publish)
    return spark.read.parquet(f"{out}/result")


def stream_crawl_completion(spark: SparkSession, root: str, out: str | None = None,
                            watermark: str = "30 days", files_per_batch: int = 64) -> DataFrame:
    """Streaming join of finish notices to their crawls, one row per crawl.

    Repeated notices are dropped by a deduplication whose state the watermark on
    finished_at bounds; the crawls table joins as a static side. Each crawl keeps its
    earliest notice ('complete' winning at equal times) and its duration from run_ts.
    Notices so old that the watermark may have dropped them are read from the log once
    the stream has caught up, so the order in which files arrive does not matter.
    """
    from jobsift.sources.tables import read_table

    out = out or run_folder(spark, "stream_crawl_completion")
    notices = (
        stream_table(spark, root, "manifest", files_per_batch)
        .withWatermark("finished_at", watermark)
        .dropDuplicatesWithinWatermark(["crawl_id", "finished_at", "status", "pages"])
    )
    crawls = read_table(spark, root, "crawls").select("crawl_id", "run_ts")
    _run(_first_notices(notices.join(crawls, "crawl_id")), out, "complete", _publish(f"{out}/result"))
    streamed = spark.read.parquet(f"{out}/result").select("crawl_id", "n.*")
    log = read_table(spark, root, "manifest").select("crawl_id", "finished_at", "status", "pages")
    newest = log.agg(F.max("finished_at")).first()[0]
    old = log.where(F.col("finished_at") <= F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {watermark}"))
    r = _first_notices(streamed.unionByName(old.join(crawls, "crawl_id")))
    secs = (F.unix_micros("n.finished_at") - F.unix_micros("n.run_ts")) / F.lit(1_000_000.0)
    return r.select("crawl_id", "n.run_ts", "n.finished_at", "n.status", "n.pages", secs.alias("duration_seconds"))


def _first_notices(notices: DataFrame) -> DataFrame:
    """Each crawl's earliest notice as a struct ``n``, 'complete' winning at equal times."""
    order = F.struct(F.col("finished_at"), F.coalesce(F.col("status") != "complete", F.lit(True)))
    return notices.groupBy("crawl_id").agg(F.min_by(F.struct("run_ts", "finished_at", "status", "pages"), order).alias("n"))


# --- SQL stating each final result (DuckDB, tables as views under their names) --------

FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, fetched_at) + INTERVAL 15 MINUTE AS window_end,
       CASE WHEN contains(url, '/id/job/') THEN 'detail' ELSE 'search' END AS kind,
       count(*) AS fetches,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'ok') AS failures,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'ok') AS DOUBLE) / count(*) AS failure_rate
FROM snapshots GROUP BY 1, 2, 3
"""

HOURLY_NEW_ADS_SQL = """
WITH firsts AS (
  SELECT regexp_extract(url, '.*/id/job/(.*)', 1) AS job_id, min(fetched_at) AS first_capture
  FROM snapshots
  WHERE status = 'ok' AND solution.response IS NOT NULL AND solution.response <> ''
    AND contains(url, '/id/job/')
  GROUP BY 1)
SELECT date_trunc('hour', first_capture) AS window_start,
       date_trunc('hour', first_capture) + INTERVAL 1 HOUR AS window_end,
       count(*) AS new_ads
FROM firsts GROUP BY 1, 2
"""

CRAWL_COMPLETION_SQL = """
WITH ranked AS (
  SELECT m.*, row_number() OVER (
    PARTITION BY crawl_id ORDER BY finished_at, (status = 'complete') DESC NULLS LAST) AS rn
  FROM manifest m)
SELECT c.crawl_id, c.run_ts, r.finished_at, r.status, r.pages,
       CAST(epoch_us(r.finished_at) - epoch_us(c.run_ts) AS DOUBLE) / 1000000.0 AS duration_seconds
FROM ranked r JOIN crawls c ON c.crawl_id = r.crawl_id
WHERE r.rn = 1
"""
