"""Tracker jobs and the daily job's properties."""

from __future__ import annotations

from collections import defaultdict

import brute as B
from compare import expect
from jobsift.plans import runs as R


def test_tracker_duplicate_urls(spark, root):
    g = defaultdict(list)
    for t in B.load(root, "tracker"):
        u = t["url"].strip()
        if u:
            g[u].append(t)
    want = [(u, len(v), min(t["row_no"] for t in v), max(t["row_no"] for t in v), len({t["run_id"] for t in v}),
             any(t["apply"] for t in v)) for u, v in g.items() if len(v) >= 2]
    expect(R.tracker_duplicate_urls(spark, root), want)


def test_tracker_next_row(spark, root):
    rows = B.load(root, "tracker")
    mx = max(t["row_no"] for t in rows)
    last = max(rows, key=lambda t: t["row_no"])["run_id"]
    present = {t["row_no"] for t in rows}
    expect(R.tracker_next_row(spark, root), [(mx + 1, len(rows), sum(1 for i in range(1, mx + 1) if i not in present), last)])


def test_daily_run_numbers_rows_without_gaps_and_replays_the_same(spark, root, tmp_path):
    first = R.daily_job_run(spark, root, str(tmp_path / "a"))
    stored_max = max(t["row_no"] for t in B.load(root, "tracker"))
    nums = sorted(r[0] for r in first.select("row_no").collect())
    assert nums == list(range(stored_max + 1, stored_max + 1 + len(nums)))
    ordered = first.orderBy("row_no").select("run_id", "crawl_id", "page", "pos").collect()
    assert ordered == sorted(ordered, key=lambda r: (r["run_id"], r["crawl_id"], r["page"], r["pos"]))
    again = R.daily_job_run(spark, root, str(tmp_path / "b"))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    snap = spark.read.json(str(tmp_path / "a" / "json"))
    assert snap.count() == first.count()


def test_detail_fetch_failures_complete_the_merge(spark, root):
    listed = R.search_listings_run(spark, root).count()
    merged_keys = R.merge_details(spark, root).select("crawl_id", "page", "pos").distinct().count()
    dropped = R.detail_fetch_failures(spark, root).count()
    assert merged_keys + dropped == listed


def test_a_run_without_crawls_writes_nothing_and_succeeds(spark, tmp_path):
    import os

    src = f"{os.environ['TEST_DATA_DIR']}/odd"
    root = tmp_path / "tables"
    for name in ["snapshots", "manifest", "headings", "lexicon", "tracker", "crawls"]:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "crawls":
            df = df.limit(0)
        df.write.parquet(str(root / f"{name}.parquet"))
    out = R.daily_job_run(spark, str(root), str(tmp_path / "run"))
    assert out.count() == 0
    assert R.run_metrics(spark, str(root)).count() == 0


def test_untracked_jobs(spark, root):
    tracked = {t["url"].strip() for t in B.load(root, "tracker") if t["url"].strip()}
    jobs = R.merge_details(spark, root).collect()
    want = [(j["crawl_id"], j["page"], j["pos"], j["job_id"], j["title"], j["company"], j["url"])
            for j in jobs if (j["url"] or "").strip() not in tracked]
    expect(R.untracked_jobs(spark, root), want)


def test_run_metrics_agree_with_the_stages(spark, root):
    from collections import Counter

    from jobsift.plans import capture_queries as C

    m = {r["crawl_id"]: r for r in R.run_metrics(spark, root).collect()}
    kept = Counter(r["crawl_id"] for r in C.pagination_cutoff(spark, root).collect())
    done = Counter(r["crawl_id"] for r in R.merge_details(spark, root).collect())
    with_id = Counter(r["crawl_id"] for r in R.search_listings_run(spark, root).collect())
    for cid, r in m.items():
        assert r["pages_kept"] == kept.get(cid, 0)
        assert r["jobs_completed"] == done.get(cid, 0) == r["rows_appended"]
        assert r["listings_with_id"] == with_id.get(cid, 0) <= r["listings_collected"]
