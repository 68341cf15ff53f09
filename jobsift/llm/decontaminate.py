"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are normalised to their words: letters A to Z in lower case, digits and everything
outside ASCII, joined by single spaces. Every run of 13 words of a benchmark item is a
pattern (an item of fewer words is one pattern), so one scan of a document finds all of
them, however many there are. Offsets map back to the words of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import shared, stored
from jobsift.session import run_folder

WINDOW = 13
WORD_BYTES = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")
#: Every byte outside words becomes a space; A to Z become lower case.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if WORD_BYTES.match(bytes([b])) else 32 for b in range(256))
HITS = "struct<n_words:long,n_hit:long,item_ids:array<string>,spans:array<struct<start:int,end:int>>,runs:array<struct<start:int,end:int>>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(NORMAL).split() if text else []


def spaced(words: list[bytes]) -> str:
    """The words between single spaces, each byte as one character, as the automaton reads them."""
    return f" {b' '.join(words).decode('latin-1')} "


def automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton:
    """The patterns of benchmark items given as (item_id, text), each with its number of words and its items."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found.setdefault(spaced(words[i:i + size]), (size, set()))[1].add(item_id)
    out = ahocorasick.Automaton()
    for pattern, value in found.items():
        out.add_word(pattern, value)
    out.make_automaton()
    return out


def scan(text: str | None, patterns: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """Runs of words inside any pattern, as (first, end), and the items found."""
    normal = spaced(words_of(text))
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    at = words = 0
    for end, (size, ids) in patterns.iter(normal) if len(patterns) else ():
        words += normal.count(" ", at, end)  # words that have ended where this match ends
        at = end
        items |= ids
        runs.append((words - size, words))
    return joined(runs), items


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as runs that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as character offsets in the original text."""
    raw = text.encode()
    places = [m.span() for m in WORD_BYTES.finditer(raw)] if runs else []
    return [(len(raw[:places[a][0]].decode()), len(raw[:places[b - 1][1]].decode())) for a, b in runs]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "hits", window: int = WINDOW,
                   most_bytes: int = 16 << 20) -> DataFrame:
    """Add ``out`` to ``docs`` (text): n_words, n_hit, item_ids, spans.

    n_hit counts the words inside benchmark passages, item_ids are the items found, in
    order, and spans the passages as character offsets in the text. Null and wordless
    texts have no words and no hits; benchmark rows without an id or without words have no
    patterns; a column already named ``out`` is replaced. Benchmarks of more than
    ``most_bytes`` are searched for in blocks of about that size, one scan for each, so
    that no automaton outgrows an executor.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_bytes
    folder = run_folder(spark, "benchmark_hits") if blocks > 1 else None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        docs = docs.withColumn(out, _hits(F.col("text"), F.col(out) if block else F.lit(None).cast(HITS),
                                          shared(spark, [tuple(r) for r in own], lambda own: automaton(own, window))))
        if block < blocks - 1:
            docs = stored(docs, folder, f"block_{block}")
    return docs


def _hits(text: Column, earlier: Column, patterns: Callable[[], ahocorasick.Automaton]) -> Column:
    """The hits of one block of items, together with those of earlier blocks."""

    @F.pandas_udf(HITS)
    def found(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, old_runs, old_items in zip(texts, before["runs"], before["item_ids"]):
            runs, ids = scan(text, patterns())
            if old_runs is not None:
                runs, ids = joined(runs + [(r["start"], r["end"]) for r in old_runs]), ids | set(old_items)
            pairs = [{"start": a, "end": b} for a, b in runs]
            spans = [{"start": a, "end": b} for a, b in original_spans(text, runs)] if runs else []
            rows.append((len(words_of(text)), sum(b - a for a, b in runs), sorted(ids), spans, pairs))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "spans", "runs"])

    return found(text, earlier)


def contaminated(hits: str = "hits") -> Column:
    """True if at least a twentieth of a text's words lie in benchmark passages."""
    n_hit, n_words = F.col(f"{hits}.n_hit"), F.col(f"{hits}.n_words")
    return (n_hit > 0) & (20 * n_hit >= n_words)
