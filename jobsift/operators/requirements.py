"""Core requirements of an ad: the tools, hard skills and domains it asks for.

The rules follow the extraction prompt the board's users relied on, made deterministic:

1. Look at the ad body's requirement sections only. Failing those, use its
   responsibility sections; an ad with no known heading is used whole.
2. Match lexicon terms of category tool, skill or domain (never soft skills or
   education) as whole terms, ignoring case; where matches overlap the earliest start
   wins, then the longest.
3. Emit each matched term's canonical once, by first occurrence, joined by ', '.

Headings are whole lines, compared trimmed, lower-cased and without a trailing ':'.
Headings and terms are found by joins, whatever the size of their tables. Only what was found
for a body comes back to it, where sections and terms are picked by column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import pinned, unicode_trim
from jobsift.functions.vocab import any_term, heading_norm, with_contained_terms
from jobsift.session import run_folder, stored

EMITTED_CATEGORIES = ["tool", "skill", "domain"]


def headings_normalized(headings: DataFrame) -> DataFrame:
    """One entry per normalized heading; kind 'conflict' when its rows disagree."""
    return (
        headings.select(heading_norm(F.col("heading")).alias("norm"), "heading", "kind")
        .groupBy("norm")
        .agg(
            F.when(F.count_distinct("kind") > 1, F.lit("conflict")).otherwise(F.min("kind")).alias("kind"),
            F.count_distinct("heading").alias("variants"),
        )
    )


def lexicon_normalized(lexicon: DataFrame) -> DataFrame:
    """One entry per trimmed, lower-cased term of an emitted category."""
    return (
        lexicon.where(F.col("category").isin(*EMITTED_CATEGORIES))
        .select(F.lower(unicode_trim(F.col("term"))).alias("norm"), "canonical", "category")
        .groupBy("norm")
        .agg(F.min("canonical").alias("canonical"), F.min("category").alias("category"), F.count(F.lit(1)).alias("entries"))
    )


@dataclass
class Vocabulary:
    """Cleaned headings (norm, kind) and lexicon terms (norm, canonical)."""

    headings: DataFrame
    terms: DataFrame

    @classmethod
    def load(cls, headings: DataFrame, lexicon: DataFrame, categories: list[str] | None = None) -> "Vocabulary":
        """Only lexicon rows of ``categories`` count, if given, whatever else a term is listed as."""
        if categories:
            lexicon = lexicon.where(F.col("category").isin(*categories))
        terms = lexicon_normalized(lexicon).where(F.col("norm") != "").select("norm", "canonical")
        return cls(headings_normalized(headings).select("norm", "kind"), terms)


# --- sections -----------------------------------------------------------------------

_TAGGED = "array<struct<line_no:int,line:string,heading:string,kind:string>>"


def body_lines(body: Column) -> Column:
    """The body's lines; an empty body has none."""
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))


def _with_heading_kinds(df: DataFrame, body: str, headings: DataFrame) -> DataFrame:
    """Add ``_kinds``: the headings among the body's lines, with their kinds (null without any).

    Bodies meet their headings by hash. Should two bodies share one, each only gets
    entries that none of its lines equal.
    """
    norms = F.array_distinct(F.transform(body_lines(F.col(body)), heading_norm))
    lines = df.where(F.col(body).isNotNull()).select(F.xxhash64(body).alias("_body"), F.explode(norms).alias("norm"))
    found = lines.join(headings, "norm").groupBy("_body").agg(F.map_from_entries(F.collect_set(F.struct("norm", "kind"))).alias("_kinds"))
    return df.withColumn("_body", F.xxhash64(body)).join(found, "_body", "left").drop("_body")


def with_selected_lines(df: DataFrame, body: str, headings: DataFrame, out: str = "selected",
                        whole_body_fallback: bool = False) -> DataFrame:
    """Add ``out``: the body's selected lines as struct(line_no, line, heading, kind).

    Requirement lines if any, else responsibility lines, else (when the body has no
    heading line) every line. With ``whole_body_fallback`` a body with neither section
    kind is used whole. Heading lines themselves are never selected. ``df`` is read twice.
    """
    step = _with_heading_kinds(df, body, headings).withColumn("_lines", pinned(body_lines(F.col(body))))
    step = step.withColumn("_own", pinned(F.transform("_lines", lambda x: F.try_element_at("_kinds", heading_norm(x)))))
    n = F.size("_lines")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    step = step.withColumn("_idx", pinned(idx))
    step = step.withColumn("_heads", pinned(F.filter("_idx", lambda i: F.element_at(F.col("_own"), i + 1).isNotNull())))

    def tag(i):
        own = F.element_at(F.col("_own"), i + 1)
        above = F.array_max(F.filter(F.col("_heads"), lambda j: j < i))
        kind = F.when(own.isNull() & above.isNotNull(), F.element_at(F.col("_own"), above + 1))
        return F.struct(i.alias("line_no"), F.element_at(F.col("_lines"), i + 1).alias("line"), own.alias("heading"), kind.alias("kind"))

    step = step.withColumn("_tagged", pinned(F.transform("_idx", tag)))
    step = step.withColumn("_req", pinned(F.filter("_tagged", lambda t: t.heading.isNull() & (t.kind == "requirements"))))
    step = step.withColumn("_resp", pinned(F.filter("_tagged", lambda t: t.heading.isNull() & (t.kind == "responsibilities"))))
    if whole_body_fallback:
        rest = F.col("_tagged")
    else:
        rest = F.when(F.size("_heads") == 0, F.col("_tagged")).otherwise(F.array().cast(_TAGGED))
    chosen = F.when(F.size("_req") > 0, F.col("_req")).when(F.size("_resp") > 0, F.col("_resp")).otherwise(rest)
    chosen = F.when(F.col(body).isNotNull(), chosen)
    return step.withColumn(out, chosen).drop("_kinds", "_lines", "_own", "_idx", "_heads", "_tagged", "_req", "_resp")


def requirement_sections(bodies: DataFrame, vocab: Vocabulary, keys) -> DataFrame:
    """One row per selected line of each body (key columns, line_no, line, kind)."""
    bodies = stored(bodies, run_folder(bodies.sparkSession, "requirement_sections"), "bodies")
    sel = with_selected_lines(bodies, "full_description", vocab.headings, "_sel")
    rows = sel.select(*keys, F.explode_outer("_sel").alias("t")).where(F.col("t").isNotNull())
    return rows.select(*keys, "t.line_no", "t.line", "t.kind")


# --- terms --------------------------------------------------------------------------

def with_terms(df: DataFrame, text: str, terms: DataFrame, out: str) -> DataFrame:
    """Add ``out``: canonicals of the terms in column ``text``, once each by first occurrence, joined by ', '.

    NULL text gives NULL; text without a match gives ''. ``df`` is read twice.
    """
    step = with_contained_terms(df, text, terms, "_terms")
    step = step.withColumn("_names", pinned(F.map_from_arrays("_terms.norm", "_terms.canonical")))
    pattern = F.when(F.size("_terms") > 0, any_term(F.col("_terms.norm")))
    step = step.withColumn("_found", pinned(F.regexp_extract_all(F.lower(text), pattern, 1)))
    names = F.array_distinct(F.transform("_found", lambda m: F.element_at("_names", m)))
    value = F.when(F.col(text).isNotNull(), F.coalesce(F.array_join(names, ", "), F.lit("")))
    return step.withColumn(out, value).drop("_terms", "_names", "_found")


def with_core_requirements(df: DataFrame, body: str, vocab: Vocabulary, out: str = "core_requirements") -> DataFrame:
    """Add ``out``: the core requirements of the ad body in column ``body``.

    The text read is the selected lines joined by one space (the whole body when it has
    neither requirement nor responsibility sections). NULL body gives NULL. Each different
    body is looked up once: ads are captured again by every crawl that lists them. The rows are
    stored before that, and the different texts before terms are looked up in them.
    """
    folder = run_folder(df.sparkSession, "core_requirements")
    rows = stored(df, folder, "rows").withColumn("_digest", F.sha2(body, 256))
    bodies = rows.where(F.col(body).isNotNull()).select("_digest", F.col(body).alias("text")).distinct()
    sel = with_selected_lines(bodies, "text", vocab.headings, "_sel", whole_body_fallback=True)
    texts = stored(sel.select("_digest", F.array_join("_sel.line", " ").alias("text")), folder, "texts")
    return rows.join(with_terms(texts, "text", vocab.terms, out).select("_digest", out), "_digest", "left").drop("_digest")
