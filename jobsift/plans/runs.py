"""The daily job and its stages, as the board's users run it, for many crawls at once.

search  : crawls -> requested pages -> captures -> state -> listings, stopping each
          crawl at its first bad page, then dropping listings without an id
detail  : listings -> detail pages -> merged jobs -> core requirements
publish : enriched jobs -> JSON snapshot per run -> tracker rows appended after the
          stored tracker

A run is identified by its stamp, the crawl's start in the sheet owner's local time.
Enriched jobs are written once and both sinks read that copy, so they always agree
(and a model, if one is used, is asked once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.dates import run_stamp
from jobsift.operators import jobs as J
from jobsift.operators import listings as L
from jobsift.operators import tracker as T
from jobsift.plans.capture_queries import cut_listings, kept_pages
from jobsift.plans.inputs import Inputs
from jobsift.session import run_folder

KEY = ["crawl_id", "page", "pos"]


def _collected(i: Inputs) -> DataFrame:
    return L.project_listings(cut_listings(i), i.site)


def _identified(i: Inputs) -> DataFrame:
    return L.drop_unidentified(_collected(i))


def merged_jobs(i: Inputs) -> DataFrame:
    """Listings with an id that a crawl collected, merged with their detail pages."""
    return J.merge_details(_identified(i), i.details)


def enriched_jobs(i: Inputs, replies: DataFrame | None = None) -> DataFrame:
    """Merged jobs with core requirements: the model's replies when given, else the
    lexicon rules evaluated row by row (cheap, so no distinct-and-join round trip)."""
    jobs = merged_jobs(i)
    if replies is not None:
        return J.attach_requirements(jobs, replies)
    return J.attach_lexicon_requirements(jobs, i.vocab)


def search_listings_run(spark: SparkSession, root: str) -> DataFrame:
    """Search-only job: each crawl's listings with an id, stopping at its first bad page."""
    return _identified(Inputs(spark, root))


def merge_details(spark: SparkSession, root: str) -> DataFrame:
    """Listings with an id joined to their crawl's detail page, fields merged into jobs."""
    return merged_jobs(Inputs(spark, root))


def detail_enrichment_run(spark: SparkSession, root: str) -> DataFrame:
    """Per-job stage: merged jobs with their core requirements attached."""
    return enriched_jobs(Inputs(spark, root))


def model_requirements(spark: SparkSession, root: str, model_factory: Callable) -> DataFrame:
    """Replies of a caller-supplied model for each distinct ad body of the merged jobs."""
    return J.model_replies(merged_jobs(Inputs(spark, root)), model_factory)


def _stored_merge(spark: SparkSession, i: Inputs, out: str) -> DataFrame:
    """Merged jobs written once under ``out`` and read back, so asking a model and
    attaching its replies both start from the same rows without recomputing them."""
    merged_jobs(i).write.mode("overwrite").parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def attach_model_requirements(spark: SparkSession, root: str, model_factory: Callable,
                              out: str | None = None) -> DataFrame:
    """Merged jobs with a caller-supplied model's replies attached, no job lost."""
    i = Inputs(spark, root)
    jobs = _stored_merge(spark, i, out or run_folder(spark, "attach_requirements"))
    return J.attach_requirements(jobs, J.model_replies(jobs, model_factory))


def attach_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Merged jobs with requirement replies (from the lexicon rules) attached."""
    return enriched_jobs(Inputs(spark, root))


def tracker_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched jobs projected into the sixteen tracker columns, keyed by listing."""
    i = Inputs(spark, root)
    return T.tracker_rows(enriched_jobs(i), T.column_map(i.site))


def _with_run(i: Inputs, jobs: DataFrame) -> DataFrame:
    runs = i.crawls.select("crawl_id", "run_ts", run_stamp(F.col("run_ts"), i.site.local_offset).alias("run_id"))
    return jobs.join(runs, "crawl_id")


def _store_jobs(spark: SparkSession, i: Inputs, out: str,
                replies: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Enriched jobs with run_ts and run_id, written once under ``out`` and read back.

    ``replies`` maps merged jobs to model replies; without it the lexicon rules apply.
    """
    if replies is None:
        enriched = enriched_jobs(i)
    else:
        merged = _stored_merge(spark, i, out)
        enriched = J.attach_requirements(merged, replies(merged))
    enriched = _with_run(i, enriched)
    enriched.write.mode("overwrite").parquet(f"{out}/jobs")
    return spark.read.parquet(f"{out}/jobs")


def write_json_snapshot(jobs: DataFrame, path: str, with_requirements: bool = True) -> None:
    """UTF-8 JSON lines per run stamp, nulls written out, non-ASCII text unescaped.

    Rows are rebalanced on the run stamp first, so a run's rows land in few files (AQE
    still splits a very large run), written in crawl, page and position order.
    """
    cols = J.JOB_COLUMNS + ["core_requirements"] * with_requirements
    (
        jobs.hint("rebalance", "run_id")
        .sortWithinPartitions("run_id", "crawl_id", "page", "pos")
        .select(*cols, "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .partitionBy("run_id")
        .json(path)
    )


def json_snapshot_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save each run's enriched jobs as JSON, one folder per run stamp; returns them as read back."""
    i = Inputs(spark, root)
    out = out or run_folder(spark, "json_snapshot_export")
    jobs = _store_jobs(spark, i, out)
    write_json_snapshot(jobs, f"{out}/json")
    schema = "job_id string, title string, company string, location string, classification string, " \
             "work_type string, salary string, full_description string, url string, posted string, " \
             "core_requirements string, run_id string"
    return spark.read.schema(schema).json(f"{out}/json")


def full_jobs_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge listings with their detail pages and save the jobs as JSON, without requirements,
    for users who only need what the board shows. Returns the jobs."""
    i = Inputs(spark, root)
    out = out or run_folder(spark, "full_jobs_snapshot")
    jobs = _with_run(i, merged_jobs(i))
    jobs.write.mode("overwrite").parquet(f"{out}/jobs")
    jobs = spark.read.schema(jobs.schema).parquet(f"{out}/jobs")
    write_json_snapshot(jobs, f"{out}/json", with_requirements=False)
    return jobs.select(*KEY, *J.JOB_COLUMNS)


def _append(spark: SparkSession, i: Inputs, jobs: DataFrame, out: str) -> DataFrame:
    rows = T.tracker_rows(jobs, T.column_map(i.site), keys=("crawl_id", "page", "pos", "run_ts", "run_id"))
    return T.append_tracker(spark, i.table("tracker"), rows, f"{out}/tracker")


def tracker_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append each run's tracker rows after the stored tracker, in page and position order."""
    i = Inputs(spark, root)
    out = out or run_folder(spark, "tracker_append")
    jobs = _store_jobs(spark, i, out)
    return _append(spark, i, jobs, out)


def daily_job_run(spark: SparkSession, root: str, out: str | None = None,
                  replies: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The whole daily job: search, detail, requirements, JSON snapshot, tracker append.

    ``replies``, if given, maps merged jobs to model replies (see ``jobs.model_replies``);
    the lexicon rules are used otherwise. Returns the appended tracker rows.
    """
    i = Inputs(spark, root)
    out = out or run_folder(spark, "daily_job_run")
    jobs = _store_jobs(spark, i, out, replies)
    write_json_snapshot(jobs, f"{out}/json")
    return _append(spark, i, jobs, out)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl, the counts the job reports: pages kept, listings collected (with or
    without id), jobs completed and tracker rows appended (one per completed job).

    One pass: collected listings are left-joined to the detail records they would merge
    with, and everything is counted from that; kept pages always hold jobs, so they are
    the distinct pages among the collected listings.
    """
    i = Inputs(spark, root)
    found = i.details.select("crawl_id", F.col("url").alias("link"), F.lit(True).alias("has_detail"))
    seen = _collected(i).join(found, ["crawl_id", "link"], "left")
    has_id = F.col("job_id").isNotNull() & (F.col("job_id") != "")
    per = seen.groupBy("crawl_id").agg(
        F.count_distinct("page").alias("pages_kept"),
        F.count(F.lit(1)).alias("listings_collected"),
        F.count_if(has_id).alias("listings_with_id"),
        F.count_if(has_id & F.coalesce(F.col("has_detail"), F.lit(False))).alias("jobs_completed"),
    )
    out = i.crawls.select("crawl_id").join(per, "crawl_id", "left")
    counts = ["pages_kept", "listings_collected", "listings_with_id", "jobs_completed"]
    out = out.select("crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("rows_appended", F.col("jobs_completed"))


# --- stored tracker -----------------------------------------------------------------

def tracker_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored tracker made spreadsheet-safe, written as one CSV file with a header row."""
    i = Inputs(spark, root)
    out = out or run_folder(spark, "tracker_csv_export")
    safe = T.csv_safe(i.table("tracker"))
    T.write_csv(safe, f"{out}/csv")
    return safe


def tracker_duplicate_urls(spark: SparkSession, root: str) -> DataFrame:
    """Ads entered in the tracker more than once, by URL."""
    return T.duplicate_urls(Inputs(spark, root).table("tracker"))


def tracker_next_row(spark: SparkSession, root: str) -> DataFrame:
    """Where the next append starts and which row numbers are missing."""
    return T.next_row(Inputs(spark, root).table("tracker"))


def detail_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Listings with an id that the daily run drops because their detail page has no
    successful capture in their crawl, for re-fetching."""
    i = Inputs(spark, root)
    dropped = J.failed_details(_identified(i), i.details)
    return dropped.select(*KEY, "job_id", "title", "link")


# --- SQL stating each result (DuckDB) --------------------------------------------------

CSV_SAFE_TRACKER_SQL = "SELECT row_no, apply, " + ", ".join(
    f"CASE WHEN left({c}, 1) IN ('=', '+', '-', '@') THEN '''' || {c} ELSE {c} END AS {c}" for c in T.TEXT_COLUMNS
) + " FROM tracker"

DUPLICATE_TRACKER_URLS_SQL = r"""
WITH t AS (SELECT regexp_replace(url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS u, row_no, run_id, apply FROM tracker)
SELECT u AS url, count(*) AS entries, min(row_no) AS first_row, max(row_no) AS last_row,
       count(DISTINCT run_id) AS runs, bool_or(COALESCE(apply, false)) AS applied
FROM t WHERE u <> '' GROUP BY u HAVING count(*) >= 2
"""

TRACKER_NEXT_ROW_SQL = """
SELECT CAST(COALESCE(max(row_no), 0) + 1 AS BIGINT) AS next_row, count(*) AS rows,
       CAST(COALESCE(max(row_no), 0) - count(DISTINCT row_no) FILTER (WHERE row_no >= 1) AS BIGINT) AS gaps,
       arg_max(run_id, row_no) AS last_run_id
FROM tracker
"""


def untracked_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Merged jobs whose ad URL is not yet in the stored tracker (URLs compared trimmed),
    so a user can see what a run would add that the sheet does not already hold."""
    from jobsift.functions.text import unicode_trim

    i = Inputs(spark, root)
    tracked = i.table("tracker").select(unicode_trim(F.col("url")).alias("url")).where(F.col("url") != "")
    jobs = merged_jobs(i).withColumn("_u", unicode_trim(F.col("url")))
    fresh = jobs.join(tracked.withColumnRenamed("url", "_u"), "_u", "left_anti")
    return fresh.select(*KEY, "job_id", "title", "company", "url")
