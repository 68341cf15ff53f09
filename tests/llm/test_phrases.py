"""Collocations against counting every phrase in plain Python; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsift.llm import phrases, queries


def plain_counts(docs, longest=3):
    """Counts of every phrase by language, by walking over all words."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(docs, top=2000, least=10, longest=3):
    rows = []
    for lang, f in plain_counts(docs, longest).items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in long.items():
            inner = {p[i:i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}
            covered |= {q for q in inner if 100 * a >= 50 * long[q]}
        found = []
        for p, a in long.items():
            if p not in covered:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return rows


def made_up(n, seed=3):
    rnd = random.Random(seed)
    vocabulary = ["New", "york", "City", "ÉTÉ", "été", "a", "b", "c d", "日本", *(f"w{i}" for i in range(60))]
    docs = [(rnd.choice(["en", "en", "de", None]), "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"])
                                                            for _ in range(rnd.randint(0, 80)))) for _ in range(n)]
    return docs + [("en", None), ("en", ""), (None, None), ("en", ".,;"), ("en", "new york city " * 500), ("fr", "seul"), ("de", "x" * 9000)]


@pytest.mark.parametrize("chunk,longest", [(4_000_000, 3), (500, 3), (900, 5)])
def test_collocations_equal_plain_counting(spark, monkeypatch, chunk, longest):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    docs = made_up(900)
    table = spark.createDataFrame([(t, l, "x", 1) for l, t in docs], "text string, lang string, phrase string, count int").repartition(5)
    found = phrases.collocations(table, top=40, longest=longest)
    assert {tuple(r) for r in found.collect()} == set(plain_collocations(docs, 40, longest=longest))


def test_no_frequent_entry_is_lost_when_summaries_overflow():
    rnd = np.random.default_rng(5)
    parts, truth = [], Counter()
    for _ in range(300):
        entries, counts = np.unique(np.concatenate([rnd.integers(0, 1 << 30, 400), rnd.zipf(1.3, 100) % 5000]).astype(np.uint32), return_counts=True)
        parts.append((entries, counts.astype(np.uint32)))
        truth.update(dict(zip(entries.tolist(), counts.tolist())))
    kept = set(phrases.merged(parts, 10).tolist())
    assert {e for e, n in truth.items() if n >= 10} <= kept
    assert len(kept) < len(truth) / 50


def test_tables_without_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], empty.schema)).count() == 0


def test_report(spark, tmp_path):
    docs = made_up(300, 8)
    spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(docs)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_phrases(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == set(plain_collocations(docs))
