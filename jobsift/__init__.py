"""jobsift: Spark jobs that turn captured job-board pages into tables of job postings.

The package reads stored crawl requests and page captures, extracts listings from the
page state embedded in search pages, reads fields from detail-page HTML, merges both
into jobs, pulls out each ad's core requirements and writes JSON snapshots and an
application-tracking table, in batch or incrementally with Structured Streaming.
"""

from jobsift.config import Site

__all__ = ["Site"]
