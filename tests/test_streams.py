"""Streaming jobs: final results equal batch versions, and restarts add nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import brute as B
from compare import expect
from jobsift.streaming import ingest
from jobsift.streaming import jobs as S


def _floor(t, minutes):
    t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    m = (t.hour * 60 + t.minute) // minutes * minutes
    return t.replace(hour=m // 60, minute=m % 60, second=0, microsecond=0)


def test_stream_fetch_errors_windowed(spark, root, tmp_path):
    g = defaultdict(lambda: [0, 0])
    for r in B.load(root, "snapshots"):
        kind = "detail" if B.DETAIL in r["url"] else "search"
        k = (_floor(r["fetched_at"], 15), kind)
        g[k][0] += 1
        g[k][1] += r["status"] != "ok"
    want = [(w, w + dt.timedelta(minutes=15), kind, n, f, f / n) for (w, kind), (n, f) in g.items()]
    expect(S.stream_fetch_errors_windowed(spark, root, str(tmp_path)), want)


def test_stream_new_ads_hourly_survives_restart(spark, root, tmp_path):
    first = {}
    for r in B.load(root, "snapshots"):
        if r["status"] == "ok" and B.html_of(r) not in (None, "") and B.DETAIL in r["url"]:
            j = r["url"].split(B.DETAIL)[-1]
            first[j] = min(first.get(j, r["fetched_at"]), r["fetched_at"])
    hours = Counter(_floor(t, 60) for t in first.values())
    want = [(h, h + dt.timedelta(hours=1), n) for h, n in hours.items()]
    expect(S.stream_new_ads_hourly(spark, root, str(tmp_path)), want)
    expect(S.stream_new_ads_hourly(spark, root, str(tmp_path)), want)


def test_stream_crawl_completion(spark, root, tmp_path):
    crawls = {c["crawl_id"]: c for c in B.load(root, "crawls")}
    g = defaultdict(list)
    for m in B.load(root, "manifest"):
        if m["crawl_id"] in crawls:
            g[m["crawl_id"]].append(m)
    want = []
    for cid, v in g.items():
        n = min(v, key=lambda m: (m["finished_at"], m["status"] != "complete"))
        run = crawls[cid]["run_ts"]
        want.append((cid, run, n["finished_at"], n["status"], n["pages"], (n["finished_at"] - run) / dt.timedelta(seconds=1)))
    expect(S.stream_crawl_completion(spark, root, str(tmp_path)), want)


def test_ingest_resumes_when_new_notices_arrive(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    src = f"{os.environ['TEST_DATA_DIR']}/odd"
    root = tmp_path / "tables"
    for name in ["crawls", "snapshots", "headings", "lexicon", "tracker"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    manifest = spark.read.parquet(f"{src}/manifest.parquet")
    ids = sorted({r[0] for r in manifest.select("crawl_id").collect()})
    early, late = ids[: len(ids) // 2], ids[len(ids) // 2:]
    folder = str(root / "manifest.parquet")
    manifest.where(F.col("crawl_id").isin(early)).write.parquet(folder)
    out = str(tmp_path / "ingest")
    first = ingest.incremental_tracker_ingest(spark, str(root), out)
    n_first = first.count()
    assert {r[0] for r in first.select("crawl_id").distinct().collect()} <= set(early)
    # Later notices land in the same folder, as a crawler would add them.
    manifest.where(F.col("crawl_id").isin(late)).write.mode("append").parquet(folder)
    second = ingest.incremental_tracker_ingest(spark, str(root), out)
    new = second.where(F.col("batch_id") > first.agg(F.max("batch_id")).first()[0])
    assert second.count() == n_first + new.count()
    assert {r[0] for r in new.select("crawl_id").distinct().collect()} <= set(late)
    nums = sorted(r[0] for r in second.select("row_no").collect())
    assert len(nums) == len(set(nums)) and nums == list(range(nums[0], nums[0] + len(nums)))


def test_streams_over_several_batches_equal_one_batch(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    src = f"{os.environ['TEST_DATA_DIR']}/odd"
    root = tmp_path / "tables"
    spark.read.parquet(f"{src}/crawls.parquet").write.parquet(str(root / "crawls.parquet"))
    manifest = spark.read.parquet(f"{src}/manifest.parquet")
    snaps = spark.read.parquet(f"{src}/snapshots.parquet")
    times = sorted(r[0] for r in manifest.select(F.unix_micros("finished_at")).collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    bounds = [None, *cuts, None]
    t = F.unix_micros("finished_at")
    for lo, hi in zip(bounds, bounds[1:]):
        part = manifest
        if lo is not None:
            part = part.where(t > lo)
        if hi is not None:
            part = part.where(t <= hi)
        part.coalesce(1).write.mode("append").parquet(str(root / "manifest.parquet"))
    snaps.repartition(3).write.parquet(str(root / "snapshots.parquet"))
    one = S.stream_crawl_completion(spark, src, str(tmp_path / "c1"))
    many = S.stream_crawl_completion(spark, str(root), str(tmp_path / "c2"), files_per_batch=1)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
    h1 = S.stream_new_ads_hourly(spark, src, str(tmp_path / "h1"))
    h2 = S.stream_new_ads_hourly(spark, str(root), str(tmp_path / "h2"), files_per_batch=1)
    assert sorted(map(repr, h1.collect())) == sorted(map(repr, h2.collect()))


def test_crawl_completion_does_not_depend_on_file_order(spark, tmp_path):
    import os
    import shutil

    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    shutil.copy(f"{root}/crawls.parquet", tmp_path / "crawls.parquet")
    log = spark.read.parquet(f"{root}/manifest.parquet").toPandas().sort_values("finished_at", ascending=False)
    (tmp_path / "manifest.parquet").mkdir()
    size = -(-len(log) // 4)
    for n in range(4):
        path = tmp_path / "manifest.parquet" / f"part-{n}.parquet"
        log.iloc[n * size:(n + 1) * size].to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))
    newest_first = S.stream_crawl_completion(spark, str(tmp_path), files_per_batch=1)
    at_once = S.stream_crawl_completion(spark, root)
    assert sorted(map(tuple, newest_first.collect())) == sorted(map(tuple, at_once.collect()))
    assert at_once.count() == 16
