"""Collocations: phrases whose words stand together far more often than each alone suggests.

Counting every phrase of a corpus exactly would shuffle mostly phrases that occur once.
So texts are read twice. The first pass keeps small summaries of the most frequent
phrases (Misra and Gries, 1982), one for each partition of the phrases by hash. A summary
with room for more entries than the partition's phrases divided by the wanted frequency
never loses one that reaches it. The second pass counts exactly, and only phrases that the
summaries kept.

Summaries hold hashes. They reach the second pass as a bitmap of fixed size, so a few
rare phrases are counted as well; their exact counts then rule them out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.tables import shared, stored
from jobsift.session import run_folder

# Bytes that end a piece of text: no phrase goes across .,;:!? or a line break.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = re.compile(f"[{ENDS.decode()}]")
BREAK = b"\xff"  # stands for an end between words; never part of UTF-8
PIECES = bytes.maketrans(ENDS, b"\n" * len(ENDS))

CHUNK = 4_000_000  # characters looked at together
BITMAP_BITS = 27
BUCKET_BYTES = 1 << 24  # text for each partition of the phrases


def cut(text: str) -> Iterator[str]:
    """The text in parts of about ``CHUNK`` characters, cut where no phrase goes across."""
    start = 0
    while len(text) - start > CHUNK and (end := END.search(text, start + CHUNK)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Language and text, together about ``CHUNK`` characters at a time."""
    waiting: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for part in cut(text):
                waiting.setdefault(lang, []).append(part)
                size += len(part)
                if size >= CHUNK:
                    yield from ((lang, "\n".join(texts)) for lang, texts in waiting.items())
                    waiting, size = {}, 0
    yield from ((lang, "\n".join(texts)) for lang, texts in waiting.items())


def word_numbers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's words as numbers from 1, in order, 0 for each end of a piece; and the words by number."""
    parts = text.encode().lower().translate(PIECES).replace(b"\n", b" " + BREAK + b" ").split()
    numbers, words = pd.factorize(np.array([BREAK, *parts], dtype=object))
    return numbers.astype(np.int64), words


def phrases(numbers: np.ndarray, n_words: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the different phrases, a row of word numbers each, and their counts."""
    width = max(n_words - 1, 1).bit_length()
    keys = inside = None
    for n in range(1, longest + 1):
        if n == 1:
            keys, inside = numbers, numbers > 0
        else:
            if width * n > 62:  # number the shorter phrases anew, so that a key fits 64 bits
                known, keys = np.unique(keys, return_inverse=True)
            size = max(len(keys) - 1, 0)
            keys, inside = (keys[:size] << width) | numbers[n - 1:][:size], inside[:size] & (numbers[n - 1:][:size] > 0)
        _, first, counts = np.unique(keys[inside], return_index=True, return_counts=True)
        at = np.flatnonzero(inside)[first]
        yield numbers[at[:, None] + np.arange(n)], counts


def hashes(lang: str, rows: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each phrase."""
    mixed = np.full(len(rows), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
    for column in rows.T:
        mixed = (mixed ^ word_hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def merged(summaries: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """All entries that occur at least ``least`` times in the summarised texts, by summaries of
    different entries and their counts.

    Of rarer ones, only those close to ``least`` are left. Once more entries than there is room
    for have come together, all counts are lowered until the rarest are gone.
    """
    room = sum(int(counts.sum()) for _, counts in summaries) // least + 1
    kept, total, lowered = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    waiting = []
    for i, summary in enumerate(summaries, 1):
        waiting.append(summary)
        if i < len(summaries) and sum(len(entries) for entries, _ in waiting) < room:
            continue
        entries, counts = (np.concatenate(both) for both in zip((kept, total), *waiting))
        waiting = []
        kept, places = np.unique(entries, return_inverse=True)
        total = np.bincount(places, counts, len(kept)).astype(np.int64)
        if len(kept) > room:
            less = int(np.partition(total, -room - 1)[-room - 1])
            kept, total, lowered = kept[total > less], total[total > less] - less, lowered + less
    return kept[total + lowered >= least]


def frequent_bitmap(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """Bits, by the first ``BITMAP_BITS`` of a phrase's hash, set for all phrases that occur ``least`` times.

    The first bits of the hash choose the partition, the 32 after them stand for the phrase there.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(math.ceil(math.log2(size / BUCKET_BYTES + 1)), 1), BITMAP_BITS - 3)

    def summarise(batches):
        for lang, text in chunks(batches):
            numbers, words = word_numbers(text)
            word_hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
            found = [(hashes(lang, rows, word_hashes), counts) for rows, counts in phrases(numbers, len(words), longest)]
            entries, counts = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(entries)
            entries, counts = entries[order], counts[order].astype(np.uint32)
            buckets, starts = np.unique(entries >> np.uint64(64 - bits), return_index=True)
            entries = (entries >> np.uint64(32 - bits)).astype(np.uint32)
            if len(buckets):
                yield pa.RecordBatch.from_pydict({
                    "bucket": buckets.astype(np.int64),
                    "entries": [part.tobytes() for part in np.split(entries, starts[1:])],
                    "counts": [part.tobytes() for part in np.split(counts, starts[1:])],
                })

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        summaries = [(np.frombuffer(e, np.uint32), np.frombuffer(c, np.uint32)) for e, c in zip(group["entries"], group["counts"])]
        own = np.zeros(1 << (BITMAP_BITS - bits), bool)
        own[merged(summaries, least) >> np.uint32(32 + bits - BITMAP_BITS)] = True
        return pd.DataFrame({"bucket": group["bucket"][:1], "bits": [np.packbits(own).tobytes()]})

    summaries = texts.mapInArrow(summarise, "bucket long, entries binary, counts binary")
    slices = summaries.groupBy("bucket").applyInPandas(keep, "bucket long, bits binary")
    bitmap = np.zeros((1 << bits, 1 << (BITMAP_BITS - bits - 3)), np.uint8)
    for row in slices.collect():  # as many bits as the bitmap has, whatever the corpus
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """Exact counts (lang, phrase, count) of all phrases of up to ``longest`` words that occur at
    least ``least`` times in a language. The phrase '' counts all its words.

    Words are lower-cased (A to Z) and joined by one space. A null text counts as empty, a
    null language as 'und'.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bitmap = shared(docs.sparkSession, frequent_bitmap(texts, least, longest))

    def count(batches):
        bits = bitmap()
        for lang, text in chunks(batches):
            numbers, words = word_numbers(text)
            word_hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
            names, counts = [b""], [np.array([np.count_nonzero(numbers)])]
            for rows, n in phrases(numbers, len(words), longest):
                at = hashes(lang, rows, word_hashes) >> np.uint64(64 - BITMAP_BITS)
                likely = (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
                names.extend(map(b" ".join, words[rows[likely]].tolist()))
                counts.append(n[likely])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names)), pa.array(names, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts), pa.int64())],
                ["lang", "phrase", "count"],
            )

    found = texts.mapInArrow(count, "lang string, phrase string, count long")
    total = found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return total.where((F.col("count") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, covered_percent: int = 50) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language.

    A phrase that occurs a times, cut in two parts that occur l and r times, scores a * a / (l * r)
    in whole millionths; its weakest cut counts, the first of equal ones. A phrase inside a
    longer one that occurs at least ``covered_percent`` percent as often is left out. Returns
    lang, rank, phrase, a, l, r, n (all words of the language) and score, ranked by score, then
    a, then phrase. Languages without such a phrase give no rows.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    counts = stored(phrase_counts(docs, least, longest), folder, "counts")
    words = F.split("phrase", " ")
    long = counts.where(F.contains("phrase", F.lit(" "))).withColumn("words", words).withColumnRenamed("count", "a")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    covers = long.where(F.size("words") > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
    covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = long.join(covers, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", 1, F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19, 0)") for c in ("a", "l", "r"))  # products may pass 64 bits
    score = F.call_function("div", a * a * 1_000_000, l * r)
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    scored = weakest.select("lang", "phrase", "a", "c.l", "c.r", "c.score")

    # Ranked within parts first, so that a language with most of the phrases is not one task's work.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    all_words = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(all_words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
