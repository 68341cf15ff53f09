"""Shared inputs of the query plans, built lazily from one table folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions.text import query_slug
from jobsift.operators.details import detail_records, found_details
from jobsift.operators.listings import explode_listings, search_records, sightings
from jobsift.operators.requirements import Vocabulary
from jobsift.sources.captures import latest_captures, latest_records, page_captures
from jobsift.sources.tables import only_known, read_table, spread_if_small, table_path


class Inputs:
    """Tables and the frames most jobs start from, for one table folder."""

    def __init__(self, spark: SparkSession, root: str, site: Site = DEFAULT_SITE):
        self.spark = spark
        self.root = root
        self.site = site

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def crawls(self) -> DataFrame:
        return self.table("crawls")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    @cached_property
    def latest(self) -> DataFrame:
        return latest_captures(self.snapshots, self.site)

    @cached_property
    def latest_fetches(self) -> DataFrame:
        """Like ``latest``, without the HTML."""
        return latest_captures(self.snapshots, self.site, with_html=False)

    def captures(self, kind: str) -> DataFrame:
        """Every capture of the 'search' or 'detail' pages, with HTML, to be read where it is scanned."""
        pages = page_captures(self.snapshots, kind, self.site)
        return spread_if_small(pages, table_path(self.root, "snapshots"), "crawl_id", "url")

    @cached_property
    def search_pages(self) -> DataFrame:
        """What the latest capture of every search URL says."""
        return latest_records(search_records(self.captures("search"), self.site))

    @cached_property
    def listings(self) -> DataFrame:
        """All listings on the latest capture of every search URL, no cutoff."""
        return explode_listings(self.search_pages)

    @cached_property
    def sightings(self) -> DataFrame:
        return sightings(self.listings, self.crawls)

    @cached_property
    def details(self) -> DataFrame:
        """The detail record of every successfully captured detail page."""
        return found_details(latest_records(detail_records(self.captures("detail"), self.site)), self.site)

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary.load(self.table("headings"), self.table("lexicon"))

    def of_crawls(self, crawl_ids: DataFrame) -> Inputs:
        """The same tables with only the given crawls (crawl_id) and their captures."""
        part = Inputs(self.spark, self.root, self.site)
        part.crawls = self.crawls.join(crawl_ids, "crawl_id", "left_semi")
        first, last = crawl_ids.agg(F.min("crawl_id"), F.max("crawl_id")).first()
        # The range lets Parquet skip the row groups of other crawls.
        within = F.col("crawl_id").between(F.lit(first), F.lit(last))
        part.snapshots = only_known(self.snapshots.where(within), crawl_ids, "crawl_id")
        return part

    def crawl_slugs(self) -> DataFrame:
        return self.crawls.select("crawl_id", "run_ts", query_slug(F.col("query")).alias("query_slug"))
