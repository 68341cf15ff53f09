"""What runs missed: times that no search asked for, and jobs captured too late."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import query_slug
from jobsift.operators.details import detail_records, found_details
from jobsift.operators.listings import search_records
from jobsift.operators.ranges import gaps
from jobsift.plans.inputs import Inputs
from jobsift.plans.runs import merged_jobs
from jobsift.session import run_folder, stored
from jobsift.sources.captures import latest_and_known

# A range of this many days reaches back before the calendar: no lower limit.
UNLIMITED_DAYS = 700_000


def search_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Times between a search's runs for which none of them asked for ads, such as after missed runs.

    A run asks for the ads of its last ``daterange`` days, up to its start; without a
    daterange, for all earlier ones.
    """
    crawls = Inputs(spark, root).crawls.where((F.col("max_pages") >= 1) & F.coalesce(F.col("daterange") > 0, F.lit(True)))
    start = F.when(F.col("daterange") < UNLIMITED_DAYS, F.col("run_ts") - F.make_dt_interval(days=F.least("daterange", F.lit(UNLIMITED_DAYS))))
    found = gaps(crawls.select(query_slug(F.col("query")).alias("query_slug"), start.alias("start"), F.col("run_ts").alias("end")), "query_slug")
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return found.withColumn("gap_seconds", seconds)


def late_jobs_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that a run started at its crawl's first finish notice missed, as their pages were captured later.

    Each page is read once. Its latest capture up to the notice and its latest of all are
    picked together, and jobs are merged from both views. Only crawls with a later capture are read.
    """
    i = Inputs(spark, root)
    folder = run_folder(spark, "late_jobs_backfill")
    notices = i.table("manifest").groupBy("crawl_id").agg(F.min("finished_at").alias("notice_at"))
    late = i.snapshots.groupBy("crawl_id").agg(F.max("fetched_at").alias("last")).join(notices, "crawl_id").where("last > notice_at")
    late = stored(late.select("crawl_id", "notice_at"), folder, "crawls")
    i = i.of_crawls(late.select("crawl_id"))
    pages = {
        "search": search_records(i.captures("search"), i.site),
        "detail": detail_records(i.captures("detail"), i.site),
    }
    pages = {kind: stored(latest_and_known(read.join(late, "crawl_id"), "notice_at"), folder, kind) for kind, read in pages.items()}

    def jobs(view: str) -> DataFrame:
        then = copy(i)
        seen = {kind: read.where(F.col(view).isNotNull()).select("crawl_id", "url", f"{view}.*") for kind, read in pages.items()}
        then.search_pages, then.details = seen["search"], found_details(seen["detail"], i.site)
        return merged_jobs(then)

    missed = jobs("latest").join(jobs("known").select("crawl_id", "job_id"), ["crawl_id", "job_id"], "left_anti")
    return missed.join(late, "crawl_id").select("crawl_id", "page", "pos", "job_id", "title", "company", "url", "notice_at")


# --- SQL stating a result (DuckDB) ------------------------------------------------------

SEARCH_COVERAGE_GAPS_SQL = """
WITH ranges AS (
  SELECT split_part(query, '?', 1) AS query_slug, run_ts AS upto,
         COALESCE(run_ts - to_days(daterange), TIMESTAMPTZ '0001-01-01') AS since
  FROM crawls WHERE max_pages >= 1 AND COALESCE(daterange, 1) > 0),
reached AS (
  SELECT query_slug, since,
         max(upto) OVER (PARTITION BY query_slug ORDER BY since, upto ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ranges)
SELECT query_slug, before AS gap_start, since AS gap_end, (epoch_us(since) - epoch_us(before)) / 1000000.0 AS gap_seconds
FROM reached WHERE since > before
"""
