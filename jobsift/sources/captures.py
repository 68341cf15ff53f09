"""Captured fetches: one request's stored answer instead of a live fetch.

A crawler stores every fetch it makes in ``snapshots``: the crawl that asked, the URL,
when it was fetched, the proxy's status and message and the HTML. A URL can be fetched
more than once in a crawl (retries, duplicates), so every job first picks one capture
per (crawl_id, url): the latest, an 'ok' capture winning at equal times.

The pick is a grouped ``max_by``: it combines map-side before the shuffle, so a URL
captured thousands of times (a featured ad) never lands whole in one task. Jobs that need
what a page says, not its HTML, read every capture where it is scanned and pick among the
records found (``latest_records``), so that HTML is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions.text import not_blank


def is_detail_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    return F.instr(url, site.detail_path) > 0


def page_kind(url: Column, site: Site = DEFAULT_SITE) -> Column:
    return F.when(is_detail_url(url, site), F.lit("detail")).otherwise(F.lit("search"))


def job_id_from_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """The text after the last detail path segment."""
    return F.substring_index(url, site.detail_path, -1)


def _capture_order(status: Column, fetched_at: Column) -> Column:
    return F.struct(fetched_at.alias("at"), F.coalesce(status == "ok", F.lit(False)).alias("ok"))


def latest_captures(snapshots: DataFrame, site: Site = DEFAULT_SITE, with_html: bool = True) -> DataFrame:
    """One capture per (crawl_id, url): the latest, 'ok' winning ties; any status.

    Columns: crawl_id, url, kind, fetched_at, status, message, html (the stored response,
    whatever the status), captures (rows seen for the pair). Without ``with_html`` html is
    null, and neither read nor shuffled.
    """
    picked = snapshots.groupBy("crawl_id", "url").agg(
        F.max_by(
            F.struct(
                F.col("fetched_at"),
                F.col("status"),
                F.col("message"),
                (F.col("solution.response") if with_html else F.lit(None).cast("string")).alias("html"),
            ),
            _capture_order(F.col("status"), F.col("fetched_at")),
        ).alias("c"),
        F.count(F.lit(1)).alias("captures"),
    )
    return picked.select(
        "crawl_id",
        "url",
        page_kind(F.col("url"), site).alias("kind"),
        "c.fetched_at",
        "c.status",
        "c.message",
        "c.html",
        "captures",
    )


def page_captures(snapshots: DataFrame, kind: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every capture of the search or detail pages, with its HTML if it succeeded.

    Columns: crawl_id, url, fetched_at, ok (the status), html (null unless ok).
    """
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    return snapshots.where(page_kind(F.col("url"), site) == kind).select(
        "crawl_id", "url", "fetched_at", ok.alias("ok"), F.when(ok, F.col("solution.response")).alias("html"))


def latest_records(records: DataFrame) -> DataFrame:
    """Of the records of each (crawl_id, url), that of the latest capture, an ok one winning ties."""
    values = F.struct(*[c for c in records.columns if c not in ("crawl_id", "url")])
    return records.groupBy("crawl_id", "url").agg(F.max_by(values, F.struct("fetched_at", "ok")).alias("c")).select("crawl_id", "url", "c.*")


def latest_and_known(records: DataFrame, until: str) -> DataFrame:
    """Both views of each (crawl_id, url) in one pass: ``latest``, the record ``latest_records``
    picks, and ``known``, the one it would have picked at time ``until`` (null if there was none)."""
    values = F.struct(*[c for c in records.columns if c not in ("crawl_id", "url", until)])
    order = F.struct("fetched_at", "ok")
    return records.groupBy("crawl_id", "url").agg(
        F.max_by(values, order).alias("latest"), F.max_by(values, F.when(F.col("fetched_at") <= F.col(until), order)).alias("known"))


# --- validation ---------------------------------------------------------------------

def invalid_reason(status: Column, response: Column) -> Column:
    """First failed check of a capture, NULL when it passes."""
    return (
        F.when(status.isNull(), F.lit("no_status"))
        .when(~status.isin("ok", "error"), F.lit("unknown_status"))
        .when((status == "ok") & ~not_blank(response), F.lit("ok_without_html"))
    )


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Captures failing validation, one row per input row, with the first failed check."""
    reason = invalid_reason(F.col("status"), F.col("solution.response"))
    return snapshots.select("crawl_id", "url", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validated_latest(snapshots: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Valid captures only, then one per (crawl_id, url) as ``latest_captures`` picks it."""
    valid = snapshots.where(invalid_reason(F.col("status"), F.col("solution.response")).isNull())
    latest = latest_captures(valid, site)
    return latest.select(
        "crawl_id",
        "url",
        "kind",
        "fetched_at",
        "status",
        "message",
        F.when(F.col("status") == "ok", F.col("html")).alias("html"),
    )


# --- requests -----------------------------------------------------------------------

def search_url(query: Column, page: Column, daterange: Column, site: Site = DEFAULT_SITE) -> Column:
    """``{base}/{query}?page={n}&daterange={d}``, the query as stored and '' for no range."""
    return F.concat(
        F.lit(site.base_url + "/"),
        query,
        F.lit("?page="),
        page.cast("string"),
        F.lit("&daterange="),
        F.coalesce(daterange.cast("string"), F.lit("")),
    )


def search_frontier(crawls: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each crawl's requested search pages, 1 to max_pages (none for NULL, 0 or less)."""
    pages = crawls.where(F.col("max_pages") >= 1).select(
        "crawl_id", "query", "daterange", F.explode(F.sequence(F.lit(1), F.col("max_pages"))).alias("page")
    )
    return pages.select(
        "crawl_id",
        F.col("page").cast("int").alias("page"),
        search_url(F.col("query"), F.col("page"), F.col("daterange"), site).alias("url"),
    )


def snapshot_scan(frontier: DataFrame, latest: DataFrame) -> DataFrame:
    """Give each requested page its stored answer; requests never captured stay, as failures."""
    search = latest.where(F.contains("url", F.lit("&daterange="))).select(
        "crawl_id", "url", F.lit(True).alias("captured"), "status", "message", "html"
    )
    joined = frontier.join(search, ["crawl_id", "url"], "left")
    return joined.select(
        "crawl_id",
        "page",
        "url",
        F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
        "status",
        "message",
        F.when(F.col("status") == "ok", F.col("html")).alias("html"),
    )
