"""What a job asks for and its applicant cannot do yet.

Requirements, skills and lexicon terms are names, compared trimmed and ignoring case. A
name that the lexicon lists means the term's canonical, so that 'k8s' meets 'Kubernetes';
any other name means itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import unicode_trim


def name_key(name: Column) -> Column:
    return F.lower(unicode_trim(name))


def canonical_names(lexicon: DataFrame) -> DataFrame:
    """Each term of any category once (name) with what it means (canonical, the smallest of several)."""
    return lexicon.groupBy(name_key(F.col("term")).alias("name")).agg(F.min("canonical").alias("canonical"))


def with_meaning(names: DataFrame, name: str, lexicon: DataFrame) -> DataFrame:
    """Add ``meaning`` (text) and ``meaning_key`` (to compare by) of the names in column ``name``."""
    terms = canonical_names(lexicon).withColumnRenamed("name", "_term")
    found = names.join(terms, name_key(F.col(name)) == F.col("_term"), "left")
    meaning = unicode_trim(F.coalesce("canonical", name))
    return found.withColumn("meaning", meaning).withColumn("meaning_key", name_key(meaning)).drop("_term", "canonical")


def requirement_gaps(texts: DataFrame, skills: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each different ``text``, names separated by commas: which of them no row of ``skills`` meets.

    Returns text, ``required`` and ``missing`` (counts of different meanings), ``requirements_gap``
    (the unmet names as first written, joined by ', ') and ``unmet`` (their meanings). A null text
    requires nothing.
    """
    known = with_meaning(skills, "skill", lexicon).select("meaning_key").distinct().withColumn("met", F.lit(True))
    texts = texts.select("text").distinct()
    names = texts.select("text", F.posexplode(F.split("text", ",")).alias("pos", "name")).withColumn("name", unicode_trim(F.col("name")))
    meant = with_meaning(names.where("name <> ''"), "name", lexicon).join(known, "meaning_key", "left")
    # Names of one meaning count once, as first written.
    each = meant.groupBy("text", "meaning_key").agg(F.min(F.struct("pos", "name", "meaning", "met")).alias("first"))
    unmet = F.sort_array(F.collect_list(F.when(F.col("first.met").isNull(), F.col("first"))))
    listed = each.groupBy("text").agg(F.count("*").alias("required"), unmet.alias("unmet"))
    return texts.join(listed, "text", "left").select(
        "text", F.coalesce("required", F.lit(0)).cast("long").alias("required"),
        F.coalesce(F.size("unmet"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.array_join("unmet.name", ", "), F.lit("")).alias("requirements_gap"),
        F.coalesce("unmet.meaning", F.array().cast("array<string>")).alias("unmet"))


def with_requirement_gaps(rows: DataFrame, requirements: str, skills: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add required, missing, requirements_gap and unmet (see ``requirement_gaps``) for the list in column
    ``requirements`` to every row. Each different text is looked up once."""
    found = requirement_gaps(rows.select(F.col(requirements).alias("text")), skills, lexicon)
    return rows.join(found.withColumnRenamed("text", "_text"), F.col(requirements).eqNullSafe(F.col("_text"))).drop("_text")
