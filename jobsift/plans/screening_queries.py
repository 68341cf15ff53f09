"""Jobs that match advertised jobs with what the tracker's user can do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.text import unicode_trim
from jobsift.operators.details import no_markers
from jobsift.operators.gaps import name_key, with_requirement_gaps
from jobsift.operators.jobs import attach_lexicon_requirements
from jobsift.plans.inputs import Inputs
from jobsift.plans.runs import merged_jobs
from jobsift.plans.tracker_queries import last_verdicts
from jobsift.session import run_folder, stored


def _open_jobs(i: Inputs) -> DataFrame:
    """The latest sighting of each advertised job that is not closed and not applied to, with its requirement gaps."""
    folder = run_folder(i.spark, "open_jobs")
    i.details = stored(i.details, folder, "details")  # read for the jobs and for whether they are open
    jobs = merged_jobs(i).join(i.crawls.select("crawl_id", "run_ts"), "crawl_id")
    values = F.struct("title", "company", "url", "full_description")
    latest = jobs.groupBy("job_id").agg(F.max_by(values, F.struct("run_ts", "crawl_id", "page", "pos")).alias("job")).select("job_id", "job.*")
    applied = i.table("tracker").where("apply").select(unicode_trim(F.col("url")).alias("url")).distinct()
    seen = i.details.select("url", "fetched_at", (~no_markers(i.details)).alias("open"))
    gone = last_verdicts(seen).where("not open").select("url").unionByName(applied)
    wanted = stored(attach_lexicon_requirements(latest.join(gone, "url", "left_anti"), i.vocab), folder, "wanted")
    return with_requirement_gaps(wanted, "core_requirements", i.table("user_skills"), i.table("lexicon"))


def job_screening_run(spark: SparkSession, root: str) -> DataFrame:
    """Rank the jobs still open and not applied to by how much of their core requirements the user's skills cover.

    ``coverage`` is the share of requirements met, null without any. Equal shares have the same
    rank, null the last one.
    """
    coverage = (F.col("required") - F.col("missing")) / F.when(F.col("required") > 0, F.col("required"))
    jobs = stored(_open_jobs(Inputs(spark, root)).withColumn("coverage", coverage), run_folder(spark, "job_screening_run"), "jobs")
    # Shares are few, so ranks come from their counts; no window holds the jobs.
    better = Window.orderBy(F.desc_nulls_last("coverage")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = jobs.groupBy("coverage").agg(F.count("*").alias("n")).select(
        F.col("coverage").alias("_share"), (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("rank"))
    return jobs.join(ranks, F.col("coverage").eqNullSafe(F.col("_share"))).select(
        "job_id", "title", "company", "url", "required", "missing", "requirements_gap", "coverage", "rank")


def skills_to_learn(spark: SparkSession, root: str) -> DataFrame:
    """Skills that open jobs ask for and the user lacks: for how many jobs, and how many each alone would open."""
    lacking = _open_jobs(Inputs(spark, root)).select(F.explode("unmet").alias("skill"), (F.col("missing") == 1).alias("only"))
    return lacking.groupBy(name_key(F.col("skill")).alias("_key")).agg(
        F.min("skill").alias("skill"), F.count("*").alias("jobs"), F.count_if("only").alias("unlocked")).drop("_key")
