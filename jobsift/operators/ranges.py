"""Time ranges: merging those that touch, and finding the gaps between them.

A range holds the times after ``start``, up to and including ``end``; a null start means
no lower limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE = (Window.unboundedPreceding, -1)


def merged(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ranges of the same ``keys`` that touch or overlap: keys, start, end."""
    longest = ranges.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("start"))
    apart = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(*BEFORE)), F.lit(True))
    numbered = longest.withColumn("_apart", apart.cast("int")).withColumn("_group", F.sum("_apart").over(by_start))
    # The smallest struct is the one with a null start, if there is one.
    spans = numbered.groupBy(*keys, "_group").agg(F.min(F.struct("start")).alias("first"), F.max("end").alias("end"))
    return spans.select(*keys, "first.start", "end")


def gaps(ranges: DataFrame, key: str) -> DataFrame:
    """The longest spans between ranges of the same ``key`` that none of them holds: key, gap_start, gap_end.

    Ranges are merged within each month of their start first, so that a key with very many
    of them is spread over tasks, and only what is left of them meets in one window.
    """
    parts = merged(ranges.withColumn("_month", F.date_trunc("month", "start")), [key, "_month"])
    by_start = Window.partitionBy(key).orderBy(F.asc_nulls_first("start")).rowsBetween(*BEFORE)
    reached = parts.withColumn("gap_start", F.max("end").over(by_start))
    return reached.where(F.col("start") > F.col("gap_start")).select(key, "gap_start", F.col("start").alias("gap_end"))
