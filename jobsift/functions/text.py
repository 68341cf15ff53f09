"""Text rules shared by the jobs, written as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def unicode_trim(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def plain_decimal(raw: Column) -> Column:
    """Render a JSON number's text as a plain decimal: no exponent, no trailing zeros.

    '15000000.0' gives '15000000', '1.0E7' gives '10000000', '5000000.50' gives '5000000.5'.
    Text that is not a number gives NULL.
    """
    s = raw.try_cast("decimal(38,10)").cast("string")
    s = F.regexp_replace(s, "0+$", "")
    return F.regexp_replace(s, r"\.$", "")


def nonzero_number(raw: Column) -> Column:
    """True when the JSON value's text is a number other than zero."""
    d = raw.try_cast("decimal(38,10)")
    return d.isNotNull() & (d != 0)


def query_slug(query: Column) -> Column:
    """The search slug: the stored query up to, not including, its first '?'."""
    return F.substring_index(query, "?", 1)


def page_param(url: Column) -> Column:
    """Integer value of the url's page parameter."""
    return F.regexp_extract(url, r"[?&]page=([0-9]+)", 1).try_cast("int")


def pinned(c: Column) -> Column:
    """The same value, marked non-deterministic, so Catalyst computes it exactly once.

    Catalyst pushes filters below projections by copying the projected expression into
    the filter, and inlines a projected expression into lambdas that evaluate it once
    per array element. For a parse or an array built per row that multiplies the work.
    A non-deterministic projection is neither crossed nor inlined. (The condition is
    always true; Spark folds conditions on rand() by its known range, but not this.)
    """
    return F.when(F.monotonically_increasing_id() >= F.lit(-1), c)
