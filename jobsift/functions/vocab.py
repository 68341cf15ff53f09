"""Finding the entries of a vocabulary in texts, by joins.

The words of a text are joined to the terms that hold them. Nothing of a vocabulary is
collected, so it may hold any number of entries; Spark broadcasts a small one by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import pinned, unicode_trim

# Not a letter or digit: the boundary a term needs on both sides.
LEFT_EDGE = r"(?<![\p{L}\p{N}])"
RIGHT_EDGE = r"(?![\p{L}\p{N}])"


def heading_norm(c: Column) -> Column:
    """Heading text trimmed, lower-cased, with one trailing ':' and the space before it removed."""
    return F.regexp_replace(F.lower(unicode_trim(c)), r"(?U)\s*:$", "")


def words(text: Column) -> Column:
    """The different runs of letters and digits, and other characters, of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|\S"), F.lit(0)))


def with_contained_terms(texts: DataFrame, text: str, terms: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the ``terms`` (norm, canonical) that ``text`` contains, longest first; null without any.

    A text is looked up by its different words and a term by its longest word, so a text only
    meets terms that share a word with it. Texts meet what was found for them by hash;
    whether a term is in a text is then tested on the text itself. ``texts`` is read twice.
    """
    longest = F.array_max(F.transform(words(F.col("norm")), lambda w: F.struct(F.length(w).alias("size"), w.alias("word")))).word
    each = texts.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("_text"), F.explode(words(F.lower(text))).alias("_word"))
    entry = F.struct((-F.length("norm")).alias("longest_first"), "norm", "canonical")
    found = each.join(terms.withColumn("_word", longest), "_word").groupBy("_text").agg(F.sort_array(F.collect_set(entry)).alias("_candidates"))
    step = texts.withColumn("_text", F.xxhash64(text)).join(found, "_text", "left").withColumn("_lower", pinned(F.lower(text)))
    inside = pinned(F.filter("_candidates", lambda t: F.contains(F.col("_lower"), t.norm)))
    return step.withColumn(out, inside).drop("_text", "_candidates", "_lower")


def term_mentions(texts: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """The rows of ``texts`` without ``text``, once for each term (norm, canonical) that occurs in it.

    ``norm`` is lower-cased. A term occurs where no letter or digit stands directly before or
    after it; places may overlap. ``texts`` is read twice.
    """
    found = with_contained_terms(texts, text, terms, "_terms").withColumn("_lower", pinned(F.lower(text)))
    whole = F.filter("_terms", lambda t: F.rlike(F.col("_lower"), any_term(F.array(t.norm))))
    return found.withColumn("_terms", whole).select(*[c for c in texts.columns if c != text], F.inline("_terms")).drop("longest_first")


def any_term(norms: Column) -> Column:
    """A pattern whose group 1 is the first of ``norms`` (array of text) that stands at a
    place as a whole term."""
    quoted = F.transform(norms, lambda t: F.regexp_replace(t, r"([^\p{L}\p{N}])", r"\\$1"))
    return F.concat(F.lit(LEFT_EDGE + "("), F.array_join(quoted, "|"), F.lit(")" + RIGHT_EDGE))
