"""Jobs compared with SQL stating their results, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import expect
from jobsift.plans import capture_queries as C
from jobsift.plans import runs as R
from jobsift.plans import vocab_queries as V
from jobsift.streaming import jobs as S

CASES = [
    (C.search_frontier, C.SEARCH_FRONTIER_SQL),
    (C.snapshot_scan, C.SNAPSHOT_SCAN_SQL),
    (C.snapshot_load_validate, C.VALID_LATEST_CAPTURES_SQL),
    (C.snapshot_quarantine, C.QUARANTINED_CAPTURES_SQL),
    (C.retry_recovery, C.RETRY_RECOVERY_SQL),
    (C.capture_lag, C.CAPTURE_LAG_SQL),
    (C.crawl_fetch_stats, C.CRAWL_FETCH_STATS_SQL),
    (C.crawl_fetch_sessions, C.FETCH_SESSIONS_SQL),
    (C.late_capture_report, C.LATE_CAPTURES_SQL),
    (C.manifest_finished_crawls, C.FINISHED_CRAWLS_SQL),
    (V.headings_normalized, V.NORMALIZED_HEADINGS_SQL),
    (V.lexicon_normalized, V.NORMALIZED_LEXICON_SQL),
    (R.tracker_csv_export, R.CSV_SAFE_TRACKER_SQL),
    (R.tracker_duplicate_urls, R.DUPLICATE_TRACKER_URLS_SQL),
    (R.tracker_next_row, R.TRACKER_NEXT_ROW_SQL),
    (S.stream_fetch_errors_windowed, S.FETCH_HEALTH_SQL),
    (S.stream_new_ads_hourly, S.HOURLY_NEW_ADS_SQL),
    (S.stream_crawl_completion, S.CRAWL_COMPLETION_SQL),
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["crawls", "snapshots", "manifest", "headings", "lexicon", "tracker"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_result_sql(spark, root, job, sql):
    df = job(spark, root)
    rows = duck(root).execute(sql).fetchall()
    expect(df, rows)
