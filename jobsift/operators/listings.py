"""Listings: one row per job object on a captured search page.

Each capture's state is reduced to its listings' fields and a small map of place names where
it is scanned, so neither HTML nor state is shuffled. The row key is (crawl_id, page, pos): page from the URL, pos from 0 in page order.
The same id on two pages or positions gives two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions.text import nonzero_number, not_blank, plain_decimal, query_slug
from jobsift.operators.state import JSON_OPTIONS, bad_page_reason, page_states

# Top-level listing fields, each kept as raw JSON text so that an odd value in one field
# (a number for an id, a reference for an advertiser) never voids the whole listing.
RAW_LISTING = (
    "id string, title string, abstract string, advertiser string, location string, "
    "salary string, listedAt string, workTypes string"
)
SALARY = "displayValue string, min string, max string, currency string"


def search_records(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """What each capture of a search page says, without its HTML or state.

    Adds to crawl_id, url, fetched_at and ok: page, reason (why paging would stop there, null
    for a good page), search_key, n_jobs, listings (the raw fields of its jobs) and places.
    """
    states = page_states(captures, site)
    fields = F.transform("jobs", lambda job: F.from_json(job, RAW_LISTING, JSON_OPTIONS))
    return states.select(
        "crawl_id", "url", "fetched_at", "ok", "page", bad_page_reason(F.col("html").isNotNull()).alias("reason"),
        "search_key", "n_jobs", fields.alias("listings"), "places")


def explode_listings(pages: DataFrame) -> DataFrame:
    """One row per listing of each page (``search_records``), in page order, no cutoff."""
    parsed = pages.select("crawl_id", "url", "page", "places", F.posexplode("listings").alias("pos", "f"))
    ref = F.from_json(F.col("f.location"), "struct<__ref: string>", JSON_OPTIONS)["__ref"]
    return parsed.select(
        "crawl_id",
        "url",
        "page",
        "pos",
        F.col("f.id").alias("job_id"),
        F.col("f.title").alias("title"),
        F.from_json(F.col("f.advertiser"), "struct<name: string>", JSON_OPTIONS)["name"].alias("company"),
        ref.alias("location_ref"),
        F.when(ref.isNotNull(), F.try_element_at(F.col("places"), ref)).alias("location"),
        F.from_json(F.col("f.salary"), SALARY, JSON_OPTIONS).alias("salary_fields"),
        F.col("f.abstract").alias("description"),
        F.from_json(F.col("f.listedAt"), "struct<dateTimeUtc: string>", JSON_OPTIONS).dateTimeUtc.alias("posted"),
        F.from_json(F.col("f.workTypes"), "array<string>", JSON_OPTIONS).alias("work_types"),
    )


def normalize_salary(s: Column) -> Column:
    """The board's salary text: a non-blank display value; else 'min-max currency' when
    both bounds are non-zero numbers (currency left out when blank); else NULL."""
    bounds = F.concat(plain_decimal(s.min), F.lit("-"), plain_decimal(s.max))
    with_currency = F.when(not_blank(s.currency), F.concat(bounds, F.lit(" "), s.currency)).otherwise(bounds)
    return (
        F.when(not_blank(s.displayValue), s.displayValue)
        .when(nonzero_number(s.min) & nonzero_number(s.max), with_currency)
    )


def _bound(raw: Column) -> Column:
    d = raw.try_cast("decimal(18,2)")
    return F.when(d != 0, d)


def project_listings(listings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """The listing record: id, title, company, location, salary, teaser, posted, link."""
    return listings.select(
        "crawl_id",
        "page",
        "pos",
        "job_id",
        "title",
        "company",
        "location",
        normalize_salary(F.col("salary_fields")).alias("salary"),
        "description",
        "posted",
        F.when(not_blank(F.col("job_id")), F.concat(F.lit(site.detail_prefix), F.col("job_id"))).alias("link"),
    )


def salary_bounds(listings: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Typed salary bounds for listings whose salary is an object, with the columns ``also``."""
    s = F.col("salary_fields")
    return listings.where(s.isNotNull()).select(
        "crawl_id",
        "page",
        "pos",
        "job_id",
        _bound(s.min).alias("min_amount"),
        _bound(s.max).alias("max_amount"),
        F.when(not_blank(s.currency), s.currency).alias("currency"),
        s.displayValue.alias("display"),
        *(also or []),
    )


def drop_unidentified(listings: DataFrame) -> DataFrame:
    """Listings that carry an id (neither NULL nor ''); white space and '0' are ids."""
    return listings.where(not_blank(F.col("job_id")))


def sightings(listings: DataFrame, crawls: DataFrame) -> DataFrame:
    """Listings with an id, tied to their crawl's run time and search slug."""
    ids = drop_unidentified(listings)
    runs = crawls.select("crawl_id", "run_ts", "query", query_slug(F.col("query")).alias("query_slug"))
    return ids.join(runs, "crawl_id")
