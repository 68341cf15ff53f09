"""Finding and removing personal data, together with the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing
only those can leave words from which the removed value is still plain, such as the name
that always stands beside one address. How much a word reveals is measured over the
whole corpus: if nearly every occurrence of a word stands beside the same value, the word
carries nearly all the information that the value does, and it is removed as well.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import pinned
from jobsift.llm.tables import free_name, stored
from jobsift.session import run_folder

#: Kinds in the order in which spans that start together are listed. Each pattern may
#: start only where a run of its first characters does, or where the last match ended,
#: which finds the same matches without trying every position of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*PATTERNS, TERM]
WORD = r"\p{L}{3,}"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS = "array<struct<start:int,rank:int,end:int,value:string,near:string>>"
#: Characters on each side of a value in which words count as standing beside it.
NEAR = 60


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, found: Column, kind: str) -> Column:
    """The matches ``found`` in ``text`` as spans in characters: the texts between them say where they start."""
    empty = F.expr(f"cast(array() as {SPANS})")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), empty.alias("spans"))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["gap"])
        ends = begins + F.length(pair["match"])
        near = F.concat(F.right(pair["gap"], F.lit(NEAR)), F.lit(" \n "), F.left(pair["after"], F.lit(NEAR)))
        span = F.struct(begins.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), ends.alias("end"),
                        F.lower(pair["match"]).alias("value"), near.alias("near"))
        return F.struct(ends.alias("at"), (state["i"] + 1).alias("i"),
                        F.when(_valid(kind, pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pairs = F.transform(F.array(gaps), lambda g: F.transform(found, lambda m, i: F.struct(
        F.get(g, i).alias("gap"), m.alias("match"), F.get(g, i + 1).alias("after"))))[0]
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda state: state["spans"])).otherwise(empty)


def with_spans(docs: DataFrame, out: str = "spans") -> DataFrame:
    """Add ``out``: the personal data in each text (text) by pattern, ordered by start and kind.

    Matches of one kind are leftmost and do not overlap; a match that fails its check (parts
    of an IP address up to 255, 12 to 19 card digits with a right check digit, 9 to 15 phone
    digits) is dropped. Null and empty texts have none.
    """
    found = free_name(docs, "found")
    text = F.coalesce("text", F.lit(""))
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.expr("cast(array() as array<string>)")
    matches = docs.withColumn(found, pinned(F.struct(*[
        F.when(F.contains(text, F.lit(needs[kind])), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none).alias(kind)
        for kind, p in PATTERNS.items()
    ])))
    spans = F.concat(*[_located(text, F.lit(p), F.col(f"{found}.{kind}"), kind) for kind, p in PATTERNS.items()])
    return matches.withColumn(out, pinned(F.sort_array(spans))).drop(found)


def revealing_terms(docs: DataFrame, bits_left: float = 1.0, least_evidence: float = 1.5) -> DataFrame:
    """Words (term) that give away some personal value found in ``docs`` (text).

    A word reveals a value if, once the word is known, at most ``bits_left`` bits of the
    value's information remain: -log2 of the share of the word's occurrences in the corpus
    that stand beside the value. That share, times the evidence for it, must reach
    ``least_evidence``, so that a word seen once is no proof. Each different surrounding is
    one piece of evidence; copies of the same ones add only the logarithm of their number.
    """
    near = F.regexp_replace(F.lower("span.near"), PATTERNS["email"], " ")
    beside = with_spans(docs.select("text")).select(F.explode("spans").alias("span")).select(
        F.concat_ws(":", "span.rank", F.regexp_replace("span.value", r"[\s()-]", "")).alias("value"),
        F.xxhash64("span.near").alias("context"),
        F.explode(F.regexp_extract_all(near, F.lit(rf"(?<![\p{{L}}\p{{N}}@]){WORD}(?![\p{{L}}\p{{N}}@])"), F.lit(0))).alias("term"),
    )
    together = (
        beside.groupBy("value", "term", "context").agg(F.count("*").alias("times"))
        .groupBy("value", "term").agg(F.sum("times").alias("times"), F.count("*").alias("contexts"))
        .withColumn("evidence", F.col("contexts") + F.log10(F.col("times") / F.col("contexts")))
    )
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    occurrences = words.groupBy("term").agg(F.count("*").alias("occurrences"))
    share = F.least(F.lit(1.0), F.col("times") / F.col("occurrences"))
    return together.where(F.col("evidence") >= least_evidence).join(occurrences, "term").where(
        (-F.log2(share) <= bits_left) & (share * F.col("evidence") >= least_evidence)).select("term").distinct()


def with_all_spans(docs: DataFrame, terms: DataFrame, out: str = "spans") -> DataFrame:
    """Like ``with_spans``, with the words in ``terms`` (term) added where no other span covers them.

    Texts are matched to their words by a hash of the text, so repeated rows and null ids
    need no care; a text's own words decide in the end.
    """
    key, found = free_name(docs, "text_key"), free_name(docs, "terms")
    words = docs.select(
        F.xxhash64("text").alias(key), F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term")
    )
    hits = words.join(terms, "term").groupBy(key).agg(F.collect_set("term").alias(found))
    hits = stored(hits, run_folder(docs.sparkSession, "personal_data"), "texts_with_terms")
    joined = with_spans(docs, out).withColumn(key, F.xxhash64("text")).join(hits, key, "left")
    text = F.coalesce("text", F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort(found), "|"), F.lit(r")(?!\p{L})"))
    added = F.when(F.col(found).isNotNull(), _located(text, pattern, F.regexp_extract_all(text, pattern, F.lit(0)), TERM))
    covered = lambda t: F.exists(F.col(out), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    step = joined.withColumn(found, pinned(added))
    every = F.when(F.size(found) > 0, F.sort_array(F.concat(out, F.filter(found, lambda t: ~covered(t))))).otherwise(F.col(out))
    return step.withColumn(out, pinned(every)).drop(key, found)


def listed(spans: Column | str, kinds: list[str] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    chosen = F.filter(spans, lambda s: s["rank"].isin([KINDS.index(k) for k in kinds]))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def count_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def redacted(text: Column | str, spans: str = "spans") -> Column:
    """Each text with its spans replaced by their kind in brackets, overlapping spans by the first one's.

    A null text stays null.
    """
    text = F.col(text) if isinstance(text, str) else text
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["out"], kept, F.get(names, s["rank"]))).otherwise(state["out"]).alias("out"),
        )

    done = F.aggregate(spans, start, replace, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
