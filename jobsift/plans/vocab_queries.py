"""Cleaned vocabularies: headings and the requirement lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import requirements as R
from jobsift.plans.inputs import Inputs


def headings_normalized(spark: SparkSession, root: str) -> DataFrame:
    """One entry per normalized heading, flagging conflicting kinds."""
    return R.headings_normalized(Inputs(spark, root).table("headings"))


def lexicon_normalized(spark: SparkSession, root: str) -> DataFrame:
    """One entry per lower-cased term of the categories the extraction emits."""
    return R.lexicon_normalized(Inputs(spark, root).table("lexicon"))


# SQL stating each result (DuckDB).
NORMALIZED_HEADINGS_SQL = r"""
WITH h AS (
  SELECT regexp_replace(lower(regexp_replace(heading, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '[\s\pZ]*:$', '') AS norm,
         heading, kind
  FROM headings)
SELECT norm, CASE WHEN count(DISTINCT kind) > 1 THEN 'conflict' ELSE min(kind) END AS kind,
       count(DISTINCT heading) AS variants
FROM h GROUP BY norm
"""

NORMALIZED_LEXICON_SQL = r"""
SELECT lower(regexp_replace(term, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS norm,
       min(canonical) AS canonical, min(category) AS category, count(*) AS entries
FROM lexicon WHERE category IN ('tool', 'skill', 'domain')
GROUP BY 1
"""
