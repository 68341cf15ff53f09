"""Detail pages: the fields a job's own page shows.

Each capture is read once by ``detail_fields``: an Arrow UDF that returns
all six fields in one struct, so a page's HTML is walked a single time whatever the job
needs from it. Pages stay in Arrow's memory but for the one being read. A failed capture or a page without markers gives NULLs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.config import DEFAULT_SITE, Site
from jobsift.functions import html_text
from jobsift.sources.captures import job_id_from_url

# Ship the small HTML reader with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(html_text)

FIELD_NAMES = ["title", "company", "location", "work_type", "classifications", "full_description"]
#: Of so many pages, what was found is held as Python objects at once.
PAGES_AT_ONCE = 200
DETAIL_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n in FIELD_NAMES])


def detail_fields(site: Site = DEFAULT_SITE):
    """An Arrow UDF from HTML to the struct of detail fields."""
    wanted = [(site.detail_markers[n], None) for n in FIELD_NAMES[:5]] + [(site.body_marker, site.body_tag)]
    separators = [" "] * 5 + ["\n"]
    read = html_text.marked_texts

    def extract(html: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, max(1, len(html)), PAGES_AT_ONCE):
            rows = [read(h.as_py(), wanted, separators) for h in html.slice(at, PAGES_AT_ONCE)]
            columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(len(FIELD_NAMES))]
            parts.append(pa.StructArray.from_arrays(columns, names=FIELD_NAMES))
        return pa.concat_arrays(parts)

    return F.arrow_udf(extract, DETAIL_STRUCT).asNondeterministic()


def detail_records(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """What each capture of a detail page says: the detail fields in place of its HTML.

    ``found`` tells whether there was any HTML.
    """
    keep = [c for c in captures.columns if c != "html"]
    read = captures.select(*keep, F.col("html").isNotNull().alias("found"), detail_fields(site)(F.col("html")).alias("d"))
    return read.select(*keep, "found", *[F.col("d." + n).alias(n) for n in FIELD_NAMES])


def found_details(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """The records of successfully captured pages, with their job id."""
    return records.where("found").select("crawl_id", "url", job_id_from_url(F.col("url"), site).alias("job_id"), "fetched_at", *FIELD_NAMES)


def no_markers(details: DataFrame) -> Column:
    """True for a page showing none of the job markers (an expired ad, for one)."""
    return F.coalesce(*[F.col(n) for n in FIELD_NAMES]).isNull()
