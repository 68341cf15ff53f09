"""Mixing sources to target weights; documents are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from jobsift.llm import mixing, queries


def plain_targets(sizes):
    """Reshare what is above three times a source's size until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    stopped, open_ = {}, dict(weight)
    while open_:
        rest = sum(sizes.values()) - sum(stopped.values())
        shares = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        above = [s for s in open_ if shares[s] > 3 * sizes[s]]
        if not above:
            return stopped | shares
        for s in above:
            stopped[s] = 3 * sizes[s]
            del open_[s]
    return stopped


def made_up(seed, n=1500):
    rnd = random.Random(seed)
    sources = ["b", "a", "é", "Z", "", None, "tiny", "hot"]
    rows = [(i, rnd.choices(sources, [5, 5, 3, 9, 2, 4, 0.1, 30])[0], "w\t " * rnd.choice([0, 1, 7, 40, 40, 300])) for i in range(n)]
    return rows + [(n, "huge", "long text " * 9000), (n + 1, "empty", " "), (n + 2, "empty", None), (n + 3, None, None)]


def mixed_rows(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", mixing.word_count(F.col("text")))
    return mixing.with_draws(docs.withColumn("block", F.lit("other column")), **options)


def test_sources_meet_their_targets_exactly(spark):
    rows = made_up(1)
    found = mixed_rows(spark, rows, block_size=500, shards=13).collect()
    sizes, taken, shards = Counter(), Counter(), defaultdict(Counter)
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    for r in found:
        assert r["size"] == len((r["text"] or "").split()) and r["block"] == "other column"
        sizes[r["source"]] += r["size"]
        draws = [d["words"] for d in r["mix"]["draws"]]
        taken[r["source"]] += sum(draws)
        assert len(draws) <= 3 and all(0 < w <= r["size"] for w in draws)
        for d in r["mix"]["draws"]:
            shards[d["shard"]][r["source"]] += d["words"]
    targets = plain_targets(sizes)
    for r in found:
        assert r["mix"]["source_size"] == sizes[r["source"]] and abs(r["mix"]["target"] - targets[r["source"]]) < 1e-6
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    cut = Counter(r["source"] for r in found for d in r["mix"]["draws"] if d["words"] < r["size"])
    assert max(cut.values(), default=0) <= 1
    assert sorted(shards) == list(range(13))
    again = mixed_rows(spark, random.Random(2).sample(rows, len(rows)), block_size=500, shards=13).collect()
    assert {r["doc_id"]: r["mix"] for r in again} == {r["doc_id"]: r["mix"] for r in found}


def test_mixture_in_shards(spark, tmp_path):
    rows = made_up(3, 300)
    docs = mixed_rows(spark, rows, block_size=300, shards=4)
    words = {r["doc_id"]: [d["words"] for d in r["mix"]["draws"]] for r in docs.collect()}
    mixing.write_shards(mixing.mixed(docs), f"{tmp_path}/mix")
    texts = {i: t or "" for i, _, t in rows}
    found = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/mix").collect():
        assert texts[r["doc_id"]].startswith(r["text"])
        found[r["doc_id"]].append(len(r["text"].split()))
    assert {i: sorted(w) for i, w in words.items() if w} == {i: sorted(w) for i, w in found.items()}


def test_quotas_are_dealt_exactly_and_by_chance(spark):
    quotas = [40, 0, 3, 1000, 7]
    table = spark.createDataFrame(list(enumerate(quotas)), "number int, quota long")
    drawn = []
    for seed in range(12):
        dealt = mixing.shard_quotas(table, 5, seed).collect()
        each = defaultdict(list)
        for r in dealt:
            each[r["number"]].append((r["first"], r["blocks"], r["shard"]))
        for number, parts in each.items():
            parts.sort(key=lambda p: p[2])
            assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(5)] and sum(p[1] for p in parts) == quotas[number]
        assert all(b in (210, 211) for b in Counter({s: sum(r["blocks"] for r in dealt if r["shard"] == s) for s in range(5)}).values())
        drawn += [blocks for _, blocks, _ in each[0]]
    assert 1 < np.std(drawn) < 4  # about 2.5 for 40 blocks dealt over 5 shards


def test_hypergeometric_quantiles(spark):
    cases = [(50, 20, 10), (1_000_000, 300_000, 500_000), (10, 10, 4), (7, 0, 3), (0, 0, 0), (9, 4, 9), (10**9, 5, 10**8)]
    table = spark.createDataFrame([(*c, (i + 0.5) / 400) for c in cases for i in range(400)], "total long, marked long, drawn long, chance double")
    found = defaultdict(list)
    for r in table.withColumn("n", mixing.hypergeometric(*map(F.col, table.columns))).collect():
        found[r["total"], r["marked"], r["drawn"]].append(r["n"])
    rng = np.random.default_rng(1)
    for total, marked, drawn in cases:
        want = rng.hypergeometric(marked, total - marked, drawn, 40_000)
        assert abs(np.mean(found[total, marked, drawn]) - want.mean()) <= 0.03 * want.std() + 0.01
        assert abs(np.std(found[total, marked, drawn]) - want.std()) <= 0.05 * want.std() + 0.01


def test_tables_without_words(spark):
    assert mixed_rows(spark, []).count() == 0
    rows = mixed_rows(spark, [(1, "a", None), (None, None, ""), (1, "a", " ")]).collect()
    assert [(r["mix"]["source_size"], r["mix"]["target"], r["mix"]["draws"]) for r in rows] == [(0, 0.0, [])] * 3


def test_report(spark, tmp_path):
    rows = made_up(5, 400)
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_mix(spark, str(tmp_path)).collect()}
    sizes, taken = Counter(), Counter()
    for i, source, text in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert found[i]["size"] == words and found[i]["taken"] <= 3 * words
        sizes[source] += words
        taken[source] += found[i]["taken"]
    targets = plain_targets(sizes)
    for i, source, _ in rows:
        assert found[i]["source_size"] == sizes[source] and abs(found[i]["target"] - targets[source]) < 1e-6
        assert abs(taken[source] - targets[source]) <= 0.5
