"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs reject good texts of unusual sources and pass bad ones of others. Here every
text is measured; quantile sketches of the measures are kept per language and source, and
a text is rejected if a measure lies far above the lower quartile of its own group. The
fewer texts a group has, the more its quantiles lean on those of its language. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import pinned
from jobsift.llm.tables import free_name, stored
from jobsift.session import run_folder

WHITE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"

#: How far above its group's lower quartile each measure of a text may lie in any case.
ALLOWED = {"symbols": 0.15, "marks": 0.4, "capitals": 0.3, "repeats": 0.25, "same_lines": 0.5, "word_length": 4.0}
#: Positions take the low bits of a sort key, the hash of a window the others.
POSITION_BITS = 24


def text_counts(docs: DataFrame, out: str = "counts") -> DataFrame:
    """Add the struct ``out`` with the counts of each text (text); a null text has none of anything.

    n_words (runs of anything but ASCII white space), word_chars (characters in them),
    n_symbols, n_marks (! and ?), n_capitals, n_lines (lines with a word), n_dup_lines
    (lines equal to an earlier one) and n_repeat_words (words inside a run of three words
    that occurs twice or more in the text).
    """
    text, words, keys = free_name(docs, "plain"), free_name(docs, "words"), free_name(docs, "keys")
    plain = docs.withColumn(text, pinned(F.coalesce("text", F.lit(""))))
    split = plain.withColumn(words, pinned(F.array_remove(F.split(text, WHITE), "")))
    mask = (1 << POSITION_BITS) - 1
    w, k = F.col(words), F.col(keys)

    def key(i: Column) -> Column:
        hashed = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(i.cast("long"))

    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.expr("cast(array() as array<int>)"))
    sorted_keys = split.withColumn(keys, pinned(F.sort_array(F.transform(starts, key))))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(mask)).cast("int")

    def same(a: Column, b: Column) -> Column:
        words_equal = [F.get(w, place(a) + i) == F.get(w, place(b) + i) for i in range(3)]
        return F.coalesce((F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS))
                          & words_equal[0] & words_equal[1] & words_equal[2], F.lit(False))

    repeated = F.filter(k, lambda x, i: same(x, F.get(k, i - 1)) | same(x, F.get(k, i + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, place)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "!?", ""))).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    return sorted_keys.withColumn(out, pinned(counts)).drop(text, words, keys)


def base_failed(counts: str = "counts") -> Column:
    """Too short, or more than half repeated."""
    n_words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def measures(counts: str = "counts") -> dict[str, Column]:
    """Each measure as a number; null for a text without words."""
    fields = {f: F.col(f"{counts}.{f}") for f in ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")}
    words = F.nullif(fields["n_words"], F.lit(0))
    return {
        "symbols": fields["n_symbols"] / words,
        "marks": fields["n_marks"] / words,
        "capitals": fields["n_capitals"] / F.nullif(fields["word_chars"], F.lit(0)),
        "repeats": fields["n_repeat_words"] / words,
        "same_lines": fields["n_dup_lines"] / F.nullif(fields["n_lines"], F.lit(0)),
        "word_length": fields["word_chars"] / words,
    }


def thresholds(counted: DataFrame, counts: str = "counts", language_docs: float = 5.0, width: float = 9.0) -> DataFrame:
    """The highest accepted value of each measure for every (lang, source) in ``counted``.

    Quantile sketches are built per language and source over the texts that pass the base
    rules, and merged per language. A group's quantiles are averaged with those of its
    language, which weigh as much as ``language_docs`` texts of the group. The limit is
    the lower quartile plus ``width`` times the spread around it, but never less than the
    lower quartile plus the measure's allowance. The spread is the smaller of the distances
    to the lowest tenth and to the median, so junk cannot lift the limit of its own source
    unless it makes up three quarters of it.
    """
    values = measures(counts)
    passing = counted.where(~base_failed(counts)).select("lang", "source", *[v.alias(m) for m, v in values.items()])
    own = passing.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in values]
    )
    own = stored(own, run_folder(counted.sparkSession, "quality"), "sketches")
    merged = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in values]).withColumnRenamed("lang", "all_lang")
    both = own.join(merged, F.col("lang").eqNullSafe(F.col("all_lang")))
    own_share = F.col("docs") / (F.col("docs") + language_docs)

    def limit(m: str) -> Column:
        lowest, low, middle = (
            own_share * F.kll_sketch_get_quantile_double(m, F.lit(q)) + (1 - own_share) * F.kll_sketch_get_quantile_double(f"all_{m}", F.lit(q))
            for q in (0.1, 0.25, 0.5)
        )
        return (low + F.greatest(width * F.least(low - lowest, middle - low), F.lit(ALLOWED[m]))).alias(f"most_{m}")

    return both.select("lang", "source", *[limit(m) for m in values])


def with_verdict(counted: DataFrame, counts: str = "counts", out: str = "kept") -> DataFrame:
    """Add ``out`` to texts with their counts: false if a base rule or a threshold of its group fails.

    ``counted`` (lang, source, counts) should be a stored table, since it is read twice.
    Null languages and sources form groups of their own.
    """
    limits = stored(thresholds(counted, counts), run_folder(counted.sparkSession, "quality"), "thresholds")
    limits = limits.select(F.struct("*").alias(name := free_name(counted, "limits")))
    same_group = F.col("lang").eqNullSafe(F.col(f"{name}.lang")) & F.col("source").eqNullSafe(F.col(f"{name}.source"))
    accepted = ~base_failed(counts)
    for m, value in measures(counts).items():
        accepted = accepted & (value <= F.col(f"{name}.most_{m}"))
    return counted.join(limits, same_group, "left").withColumn(out, F.coalesce(accepted, F.lit(False))).drop(name)
