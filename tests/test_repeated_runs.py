"""Jobs that go on from earlier runs, and inputs with nothing to do."""

from __future__ import annotations

import csv
import json

import pytest
from jobsift.operators.graph import components, linked
from jobsift.plans import capture_queries, runs
from jobsift.sources.tables import read_table
from jobsift.streaming.ingest import ingest_batch


def test_ingest_batches_without_jobs_and_repeated_notices(spark, root, tmp_path):
    out = str(tmp_path)
    crawls = [r["crawl_id"] for r in read_table(spark, root, "crawls").orderBy("crawl_id").select("crawl_id").collect()]
    notices = lambda ids: spark.createDataFrame([(c,) for c in ids], "crawl_id long")
    ingest_batch(spark, root, out, notices([-1]), 0)
    ingest_batch(spark, root, out, notices([-1, *crawls[:4]]), 1)
    done = {(r["crawl_id"], r["batch_id"]) for r in spark.read.parquet(f"{out}/processed").collect()}
    assert done == {(-1, 0), *((c, 1) for c in crawls[:4])}
    before = spark.read.parquet(f"{out}/tracker").count()
    ingest_batch(spark, root, out, notices(crawls[:4]), 2)
    assert before > 0 and spark.read.parquet(f"{out}/tracker").count() == before


def test_captures_load_when_none_is_valid(spark, tmp_path):
    schema = "crawl_id long, url string, fetched_at timestamp, status string, message string, solution struct<response:string>"
    spark.createDataFrame([(1, "u", None, None, None, None)], schema).write.parquet(f"{tmp_path}/snapshots.parquet")
    assert capture_queries.snapshot_load_validate(spark, str(tmp_path)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000 + i, 2000) for i in range(50)]
    labels = {r["node"]: r["label"] for r in linked(spark.createDataFrame(chain + hub + [(5000, 5000)], "a long, b long")).collect()}
    assert labels == {i: 0 for i in range(301)} | {i: 1000 for i in [*range(1000, 1050), 2000]} | {5000: 5000}
    shared = spark.createDataFrame([("b", 1), ("a", 1), ("b", 2), ("c", 2), ("d", 3)], "item string, key long")
    assert {tuple(r) for r in components(shared).collect()} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}
