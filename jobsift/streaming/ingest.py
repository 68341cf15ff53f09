"""Incremental tracker ingest: process crawls as their finish notices arrive.

The finish-notice log is read as a stream. Each micro-batch takes the crawls it names
that no earlier batch processed, runs the daily job's search and detail stages for
those crawls only, and appends their tracker rows after the last stored row. Batch
output lands in its own ``batch_id`` partition, overwritten on replay, and the stream's
checkpoint records which notices were consumed, so a restart after a stop neither
loses nor repeats rows. Each batch also leaves a one-row summary (its last row number),
so the next batch finds where to continue without scanning earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import tracker as T
from jobsift.plans.inputs import Inputs
from jobsift.plans.runs import _with_run, enriched_jobs
from jobsift.session import folder_exists, run_folder
from jobsift.sources.tables import read_table, stream_table

TRACKER_COLUMNS = ["row_no", "run_id", *T.STORED_COLUMNS, "crawl_id", "page", "pos"]


def _earlier(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """What earlier batches wrote to ``path``; no rows if none did."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < before)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_batch(spark: SparkSession, root: str, out: str, notices: DataFrame, batch_id: int) -> None:
    """Append the tracker rows of the crawls first named in this batch of notices.

    Every crawl counts as processed afterwards, also one without jobs.
    """
    done = _earlier(spark, f"{out}/processed", "crawl_id bigint, batch_id int", batch_id)
    fresh = notices.select("crawl_id").distinct().join(done.select("crawl_id"), "crawl_id", "left_anti")
    fresh.write.mode("overwrite").parquet(f"{out}/pending/crawls")
    crawl_ids = spark.read.schema("crawl_id bigint").parquet(f"{out}/pending/crawls")
    i = Inputs(spark, root).of_crawls(crawl_ids)
    rows = T.tracker_rows(_with_run(i, enriched_jobs(i)), T.column_map(i.site), keys=("crawl_id", "page", "pos", "run_ts", "run_id"))
    rows.write.mode("overwrite").parquet(f"{out}/pending/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/pending/rows")
    earlier = _earlier(spark, f"{out}/batches", "last_row bigint, batch_id int", batch_id)
    base = max(T.last_row(i.table("tracker")), earlier.agg(F.max("last_row")).first()[0] or 0)
    _write_batch(T.number_rows(rows, base).select(*TRACKER_COLUMNS), f"{out}/tracker", batch_id)
    _write_batch(rows.agg((F.count("*") + base).alias("last_row"), F.count("*").alias("rows")), f"{out}/batches", batch_id)
    _write_batch(crawl_ids, f"{out}/processed", batch_id)


def incremental_tracker_ingest(spark: SparkSession, root: str, out: str | None = None,
                               files_per_batch: int = 64) -> DataFrame:
    """Run the ingest stream over the available notices; returns all rows it appended."""
    out = out or run_folder(spark, "incremental_tracker_ingest")
    notices = stream_table(spark, root, "manifest", files_per_batch).select("crawl_id", "finished_at")

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, root, out, batch, batch_id)

    q = (
        notices.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    kinds = {f.name: f.dataType.simpleString() for f in read_table(spark, root, "tracker").schema}
    kinds |= {"crawl_id": "bigint", "page": "int", "pos": "int"}
    schema = ", ".join(f"{c} {kinds[c]}" for c in TRACKER_COLUMNS) + ", batch_id int"
    if not folder_exists(spark, f"{out}/tracker"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/tracker")
