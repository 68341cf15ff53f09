"""Language identification: whole words first, character n-grams for words never seen.

The model holds, per language, the log frequency of each word and of each character
n-gram inside words. A text's score for a language is the sum over its words. A word in
the model counts with its own log frequency; any other word is cut into n-grams of four
characters, and if the model knows none of them, of three, two and one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import Remembered, shared

UNDETERMINED = "und"
LONGEST_GRAM = 4
LETTERS = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies by language; rows of ``table`` are found by term in ``words`` and ``grams``."""

    def __init__(self, languages: list[str], words: dict[str, int], grams: dict[str, int], table: np.ndarray):
        self.languages, self.words, self.grams, self.table = languages, words, grams, table
        self._unseen = Remembered(self._by_grams, 200_000)

    def __getstate__(self):
        return self.languages, self.words, self.grams, self.table

    def __setstate__(self, state):
        self.__init__(*state)

    def _by_grams(self, word: str) -> np.ndarray:
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            known = [row for i in range(len(padded) - n + 1) if (row := self.grams.get(padded[i:i + n])) is not None]
            if known:
                return self.table[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = [self.words.get(w, w) for w in words]
        total = self.table[[r for r in rows if r.__class__ is int]].sum(axis=0, dtype=float)
        for word in rows:
            if word.__class__ is str:
                total = total + self._unseen[word]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(docs: DataFrame, docs_per_language: int = 2000, least_count: int = 3) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without text or lang are left out.

    About ``docs_per_language`` documents of each language are used, chosen by a hash of
    the text, which bounds the model whatever the corpus size. Terms seen fewer than
    ``least_count`` times are dropped. Counting runs in Spark; only the counts that make
    up the model come to the driver.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    shares = {r["lang"]: docs_per_language / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
        .groupBy("lang", "term").count()
        .where(F.col("count") >= least_count)
    ).toPandas()
    return from_counts(words)


def from_counts(words: pd.DataFrame) -> LanguageModel:
    """The model of word counts given as (lang, term, count)."""
    languages = sorted(words["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    word_counts: dict[str, np.ndarray] = {}
    gram_counts: dict[str, np.ndarray] = {}
    for lang, term, count in words.itertuples(index=False):
        word_counts.setdefault(term, np.zeros(len(languages)))[column[lang]] += count
        padded = f" {term} "
        for n in range(1, LONGEST_GRAM + 1):
            for i in range(len(padded) - n + 1):
                gram_counts.setdefault(padded[i:i + n], np.zeros(len(languages)))[column[lang]] += count
    grams_by_length = [[g for g in gram_counts if len(g) == n] for n in range(1, LONGEST_GRAM + 1)]
    parts, order = [], []
    for terms, counts in [(list(word_counts), word_counts)] + [(g, gram_counts) for g in grams_by_length]:
        if terms:
            c = np.array([counts[t] for t in terms]) + 0.5
            parts.append(np.log(c / c.sum(axis=0)))
            order.append(terms)
    rows = iter(range(sum(map(len, order))))
    index = [{t: next(rows) for t in terms} for terms in order]
    grams = {t: i for part in index[1:] for t, i in part.items()}
    return LanguageModel(languages, index[0] if index else {}, grams,
                         np.vstack(parts) if parts else np.zeros((0, len(languages))))


def language(text: Column | str, model: LanguageModel, spark) -> Column:
    """A struct (lang_pred, score) for each text; null, empty and letterless texts give ``und`` and 0."""
    loaded = shared(spark, model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        predict = loaded().predict
        return pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)
