"""Merged jobs, tracker rows and the JSON snapshot, value by value, on a crawl made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from jobsift.plans import runs

PAGE = "https://jobs.example.com/data-jobs?page=1&daterange=1"
AD = "https://jobs.example.com/id/job/"
AT = dt.datetime(2026, 3, 1, 16, 30)

LISTINGS = [
    {"id": "7", "title": "Listed title", "abstract": "Listed teaser", "advertiser": {"name": "Listed Ltd"}, "location": {"__ref": "Location:1"},
     "salary": {"min": 5000000.0, "max": 7500000.50, "currency": "IDR"}, "listedAt": {"dateTimeUtc": "2026-03-01T01:00:00Z"}},
    {"id": 8, "title": "Only listed", "abstract": "Café – uses Python", "advertiser": None, "location": None, "salary": None,
     "listedAt": {"dateTimeUtc": "yesterday"}},
    {"id": "9", "title": "No detail page"},
    {"id": "", "title": "No id"},
]
DETAIL_7 = """<h1 data-automation="job-detail-title">Shown title</h1><span data-automation="advertiser-name">Shown Ltd</span>
<span data-automation="job-detail-location">Shown city</span><span data-automation="job-detail-work-type">Full time</span>
<span data-automation="job-detail-classifications">IT</span>
<div data-automation="jobAdDetails"><p>Qualifications</p><li>SQL and k8s</li><p>Benefits</p><li>Python lunch</li></div>"""
DETAIL_8 = """<h1 data-automation="job-detail-title"></h1><span data-automation="job-detail-work-type"></span>"""

# crawl_id, page, pos, then: id, title, company, location, classification, work type, salary, description, url, posted
JOBS = [
    (1, 1, 0, "7", "Shown title", "Shown Ltd", "Shown city", "IT", "Full time", "5000000-7500000.5 IDR",
     "Qualifications\nSQL and k8s\nBenefits\nPython lunch", AD + "7", "2026-03-01T01:00:00Z"),
    (1, 1, 1, "8", "Only listed", None, None, None, "", None, "Café – uses Python", AD + "8", "yesterday"),
]
REQUIREMENTS = ["SQL, Kubernetes", "Python"]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    state = {"Location:1": {"displayName": {"text": "Listed city"}}, "ROOT_QUERY": {'jobSearchV7({"page":1})': {"results": {"jobs": LISTINGS}}}}
    html = f"<script>window.JOB_APOLLO_DATA = {json.dumps(state)};\n</script>"
    captures = [(1, url, AT, "ok", "", (page,)) for url, page in ((PAGE, html), (AD + "7", DETAIL_7), (AD + "8", DETAIL_8))]
    tables = {
        "crawls": ([(1, "data-jobs", 1, 1, AT)], "crawl_id long, query string, daterange int, max_pages int, run_ts timestamp"),
        "snapshots": (captures, "crawl_id long, url string, fetched_at timestamp, status string, message string, solution struct<response:string>"),
        "headings": ([("Qualifications", "requirements"), ("Benefits", "other")], "heading string, kind string"),
        "lexicon": ([("SQL", "SQL", "tool"), ("k8s", "Kubernetes", "tool"), ("Python", "Python", "tool")], "term string, canonical string, category string"),
        "tracker": ([(41, "20260101_000000")], "row_no long, run_id string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_merged_jobs(spark, made_up):
    assert sorted(tuple(r) for r in runs.merge_details(spark, made_up).collect()) == JOBS


def test_tracker_rows(spark, made_up):
    rows = sorted(tuple(r) for r in runs.tracker_rows(spark, made_up).collect())
    blank = [""] * 3
    assert rows == [
        (1, 1, 0, False, "01/03/2026", "Shown Ltd", "Shown title", "Shown city", "Job Board", "", "", "5000000-7500000.5 IDR", "", "SQL, Kubernetes", *blank, AD + "7", ""),
        (1, 1, 1, False, "yesterday", None, "Only listed", None, "Job Board", "", "", None, "", "Python", *blank, AD + "8", ""),
    ]
