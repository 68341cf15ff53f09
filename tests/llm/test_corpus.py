"""Corpus operations on small rows made up for the tests, against plain-Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from jobsift.llm import bpe, decontaminate, html_text, language_id, licences, near_duplicates, personal_data, quality, toxicity, warc

ODD_TEXTS = [None, "", " \n\t", "One", "é😀 　x", "a b c " * 400, "a b c\n\na b c\n", "x" * 5000]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_languages_are_told_apart_on_unseen_texts(spark):
    words = {"en": ["the", "house", "which", "thing"], "de": ["das", "schön", "nicht", "haus"]}
    rnd = random.Random(1)
    rows = [(" ".join(rnd.choices(words[lang], k=12)), lang) for lang in words for _ in range(40)]
    model = language_id.fit(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    found = texts(spark, ["the things", "schöner nichts", None, "", "123"]).select(language_id.language("text", model, spark).alias("l"))
    assert [r["l"]["lang_pred"] for r in found.collect()] == ["en", "de", "und", "und", "und"]
    empty = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("text") == ("und", 0.0)


def test_toxic_words_are_learnt(spark):
    rnd = random.Random(2)
    calm = [" ".join(rnd.choices("abcdefghijklmnop", k=20)) for _ in range(400)]
    docs = texts(spark, [t + " badword" * (i % 5 == 0) for i, t in enumerate(calm)])  # invented insult
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    assert model.score("q r badword s") > 0.5 > 0.3 > model.score("a b c d") and len(model.at) < 1000
    assert model.score(None) == model.score("")
    assert toxicity.fit(docs.limit(0), labels).score("badword") < 0.01


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(3, "http://a/\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (4, "v", ""), (5, "w", "ü" * 3_000_000), (6, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = {r["page_id"]: r for r in warc.read_archives(warc.archive_pages(pages, str(tmp_path))).collect()}
    assert {i: r["refers_to"] for i, r in read.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (read[page_id]["payload_bytes"], read[page_id]["payload_digest"]) == (len(payload), warc.digest(payload))
        assert read[page_id]["payload"] == (None if page_id in (3, 4) else payload)
    at = spark.read.parquet(f"{tmp_path}/index").where("page_id = 6").first()
    with open(at["archive"], "rb") as f:
        f.seek(at["offset"])
        member = b"".join(warc.inflated(f))
    assert b"urn:page:6" in member[:200]
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_archives_keep_every_payload_of_a_repeated_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "A"), (7, "u", "A"), (7, "u", "B")], "page_id long, url string, html string").coalesce(1)
    read = warc.read_archives(warc.archive_pages(pages, str(tmp_path))).collect()
    assert sorted((r["page_id"], r["refers_to"] or 0, r["payload"]) for r in read if r["payload"]) == [(1, 0, b"A"), (7, 0, b"B")]
    assert [(r["page_id"], r["refers_to"]) for r in read if r["record_type"] == "revisit"] == [(7, 1)]


@pytest.mark.parametrize("most_bytes", [1 << 20, 40])
def test_benchmark_passages(spark, most_bytes):
    long_item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([(1, long_item), (2, "Short, item"), (None, "no id"), (3, None), (4, "?!")], "item_id long, text string")
    docs = texts(spark, [None, "", "a SHORT -- item b", "x " * 30 + long_item.upper().replace(" ", "; "), "w0 w1 w2 short", "Ünï short\nitem"])
    got = {r["doc_id"]: r["hits"] for r in decontaminate.benchmark_hits(docs, bench, most_bytes=most_bytes).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) for i in range(6)] == [
        (0, 0, []), (0, 0, []), (4, 2, ["2"]), (50, 20, ["1"]), (4, 0, []), (3, 2, ["2"])]
    assert [tuple(s) for s in got[5]["spans"]] == [(4, 14)]


def test_text_counts(spark):
    rows = texts(spark, ODD_TEXTS + ["# a b c d a b c # * x\nline\nline\n \n \n"])
    for row in quality.text_counts(rows).collect():
        text, got = row["text"] or "", row["counts"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (got["n_symbols"], got["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_thresholds_follow_the_group(spark):
    normal, marked = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}#" for i in range(60))
    rows = [(i, normal, "en", "plain") for i in range(300)] + [(300, marked, "en", "plain")]
    rows += [(1000 + i, marked, "en", "code") for i in range(300)] + [(2000, None, None, None)]
    counted = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rejected = {r["doc_id"] for r in quality.with_verdict(counted).where("not kept").collect()}
    assert rejected == {300, 2000}


def test_small_sources_keep_their_own_style(spark):
    normal, marked = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}#" for i in range(60))
    rows = [(i, normal, "en", "plain") for i in range(3000)] + [(3000, marked, "en", "plain"), (3001, marked, "en", "single")]
    rows += [(1000 * n + i, marked, "en", f"code{n}") for n in (40, 199, 200) for i in range(n)]
    counted = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in quality.with_verdict(counted).where("not kept").collect()} == {3000, 3001}


@pytest.mark.parametrize("percent", [30, 60])
def test_junk_does_not_lift_the_limit_of_its_source(spark, percent):
    # Made-up junk: three symbols after every word.
    normal, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}###" for i in range(60))
    rows = [(i, junk if i % 100 < percent else normal, "en", "spam") for i in range(300)]
    counted = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in quality.with_verdict(counted).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 100 >= percent}


def test_personal_data_and_revealing_words(spark):
    # Invented people and numbers.
    rows = ["mail a@b.c_d@e.f or 1.2.3.4.5.6.7.8 or 256.1.1.1", "call +1 (555) 123-4567, pay 4111 1111 1111 1111", None, ""]
    rows += [f"{w} asked Zanthor at zan@x.org about {w}" for w in ("Apples", "Pears", "Plums", "Figs")] + ["Zanthor was here", "at about asked " * 9]
    docs = texts(spark, rows)
    terms = personal_data.revealing_terms(docs)
    assert [r["term"] for r in terms.collect()] == ["zanthor"]
    found = personal_data.with_all_spans(docs, terms)
    out = {r["doc_id"]: (r["s"], r["t"]) for r in found.select(
        "doc_id", personal_data.listed("spans").alias("s"), personal_data.redacted("text").alias("t")).collect()}
    assert out[0] == ("email:5:10,email:10:16,ip:20:27,ip:28:35", "mail [EMAIL][EMAIL] or [IP].[IP] or 256.1.1.1")
    assert out[1] == ("phone:5:22,card:28:47", "call [PHONE], pay [CARD]")
    assert out[2] == ("", None) and out[3] == ("", "")
    assert out[8] == ("term:0:7", "[TERM] was here")


def test_names_in_mail_headers_and_copied_passages_are_revealing(spark):
    # Invented people.
    rows = [f'{w} from "Maria Lopez" <m@x.com>' for w in ("Apples", "Pears")] + ["Write to (Quorbin):q@x.org"] * 50 + ["Once Somebody s@x.org"]
    rows += ["write from once " * 60]
    assert {r["term"] for r in personal_data.revealing_terms(texts(spark, rows)).collect()} == {"maria", "lopez", "quorbin"}


def test_main_text():
    body = "<h1>Title</h1><p>First &amp; <b>best</b>\n line<p>Tiny.</p>"
    wanted = "Title\nFirst & best line\nTiny."
    page = f"<title>no</title><nav>Home</nav><header>Site</header><article>{body}<div class='comments'>me too</div></article><footer>c</footer>"
    assert html_text.main_text(page) == wanted
    long = "words " * 30
    plain = f"<div><a href=x>Home</a></div><div><p>{long}</p><p>Short.</p><p>{long}</p></div><ul><li><a>One</a></li></ul>"
    assert html_text.main_text(plain) == f"{long.strip()}\nShort.\n{long.strip()}"
    assert [html_text.main_text(x) for x in (None, "", "<script>x</script>")] == ["", "", ""]


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "with-comments", "widget"])
def test_main_text_inside_a_layout_wrapper(name):
    long = ("words " * 30).strip()
    for body in (f"<article><p>Short text.</p><p>{long}</p></article>", f"<p>{long}</p><p>{long}</p>"):
        page = f"<div class='{name}'>{body}<div class='site-footer'>Imprint</div><div id='comments'>me too</div></div><div class='menu'>Home</div>"
        assert html_text.main_text(page) == re.sub("</p><p>", "\n", re.sub("</?article>|^<p>|</p>$", "", body)).replace("<p>", "").replace("</p>", "")
    related = f"<p>{long}</p><p>{long}</p><div class='related'><article>Another page</article></div>"
    assert html_text.main_text(related) == f"{long}\n{long}"


def test_main_text_keeps_short_lines_at_its_ends():
    long = "words " * 30
    lines = ["A title", "By Somebody", long.strip(), long.strip(), "Short end.", "Last words."]
    page = "<p>Site name</p><nav>Home</nav>" + "".join(f"<p>{x}</p>" for x in lines) + "<p><a>Next page</a></p><p>Imprint</p>"
    assert html_text.main_text(page) == "\n".join(lines)
    short = ["a" * 20, "b" * 30, "c" * 25]
    assert html_text.main_text("".join(f"<p>{x}</p>" for x in short)) == "\n".join(short)


def test_tokens_equal_the_reference_encoder(spark):
    pieces = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    expected = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    rnd = random.Random(3)
    values = ODD_TEXTS + ["\0 it's  we'll\r\n <|endoftext|> "] + ["".join(rnd.choices(" \n\0'tsé漢1.a", k=50)) for _ in range(200)]
    rows = texts(spark, values).select("text", bpe.encode("text", pieces, spark).alias("ids"))
    for r in rows.select("*", bpe.decode("ids", pieces, spark).alias("back"), bpe.ids_digest("ids").alias("digest")).collect():
        assert r["ids"] == expected.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
        assert r["digest"] == hashlib.sha256(np.array(r["ids"], "<u4").tobytes()).hexdigest()


def test_licence_notices(spark):
    rnd = random.Random(4)
    words = [" ".join(rnd.choices(["alpha", "beta", "gamma", "delta", "this", "is", "of"], k=15)) for _ in range(300)]
    docs = texts(spark, words + ["x y\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", None, ""])
    found = {(r["doc_id"], r["paragraph"], r["licence"]) for r in licences.notices(docs, licences.fit(docs)).collect()}
    assert found == {(300, 1, "MIT"), (301, 0, "Apache")}


def test_wrapped_licence_notices(spark):
    rnd = random.Random(4)
    words = [" ".join(rnd.choices(["alpha", "beta", "gamma", "delta", "this", "is", "of"], k=15)) for _ in range(300)]
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation."
    mit = " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated\n * documentation files"
    docs = texts(spark, words + [f"x y\n\n{gpl}\n\nalpha beta", mit, "Released under the MIT License.\nalpha beta\ngamma"])
    found = sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in licences.notices(docs, licences.fit(docs)).collect())
    assert found == [(300, 2, "GPL"), (301, 0, "MIT"), (302, 0, "MIT")]


def test_licence_model_learns_from_every_paragraph(spark):
    # Made-up lines: 4,000 plain ones of low hashes, and rarer ones of high hashes that read like a notice.
    place = F.xxhash64("text")
    plain = spark.range(12_000).select(F.format_string("alpha%d beta gamma", "id").alias("text")).where(place < 0).limit(4000)
    alike = spark.range(1200).select(F.format_string("Released under the old bridge, river %d", "id").alias("text")).where(place >= 0)
    docs = plain.unionByName(alike).withColumn("doc_id", F.monotonically_increasing_id())
    new = texts(spark, ["Released under the old bridge, river 5000", "Released under the MIT License."])
    assert [(r["doc_id"], r["licence"]) for r in licences.notices(new, licences.fit(docs)).collect()] == [(1, "MIT")]


def all_pairs(values, shingle, percent):
    """The shingle set of each text, and the smallest text that links lead to."""
    sets = [set(near_duplicates.shingles(v, shingle).tolist()) for v in values]
    label = list(range(len(values)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if v == high else v for v in label]
    return sets, label


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, shingle, percent):
    rnd = random.Random(5)
    values = list(ODD_TEXTS) + ["", "one"]
    for _ in range(12):
        base = [f"v{rnd.randrange(500)}" for _ in range(rnd.choice([6, 40, 120]))]
        for _ in range(rnd.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"e{rnd.randrange(9)}"
            values.append(" ".join(copy))
    sets, label = all_pairs(values, shingle, percent)
    rows = near_duplicates.near_duplicates(texts(spark, values), shingle, percent).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in rows} == {i: (c, len(sets[i])) for i, c in enumerate(label)}


def test_texts_that_only_share_phrases_are_described_once(spark, tmp_path, monkeypatch):
    # Made-up texts of set phrases, some of them with a few words changed, and copies of one text.
    rnd = random.Random(8)
    phrases = [" ".join(f"p{rnd.randrange(90)}" for _ in range(7)) for _ in range(120)]
    values = [" ".join(rnd.sample(phrases, 10)) for _ in range(400)]
    for i, v in enumerate([*values[:40], *[values[50]] * 80]):
        words = v.split()
        for at in rnd.sample(range(70), i % 8 if i < 40 else rnd.randrange(5)):
            words[at] = f"x{rnd.randrange(2000)}"
        values.append(" ".join(words))
    monkeypatch.setattr(near_duplicates, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    rows = near_duplicates.near_duplicates(texts(spark, values), 3, 70).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(all_pairs(values, 3, 70)[1]))
    stored = sum(pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet"))
    assert stored < 100 * len(values), stored


def test_pipeline_stages_keep_columns_and_clean_rows(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(15)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(1, good, "en", "s"), (1, good, "en", "s"), (2, good + " end", "en", "s"), (None, good[::-1], None, None), (None, None, None, None),
            (5, " ".join(f"b{i}" for i in range(60)), "en", "s"), (6, good.replace("w", "z") + " me@x.org", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "length(text) as n_chars", "1 as counts", "2 as kept", "3 as hits", "4 as spans", "5 as document_key")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0 and (name == "tokens" or empty.columns == docs.columns)
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in out) == ["1", "6", "None"] and all(r["decodes_back"] for r in out)


def test_encoder_gives_the_same_ids_after_forgetting():
    pieces = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    forgetful, lasting = bpe.Encoder(pieces, most_bytes=3), bpe.Encoder(pieces)
    for text in [*ODD_TEXTS, "one two", "two three two", *ODD_TEXTS]:
        assert forgetful.encode(text) == lasting.encode(text)


def borderline_copies(spark, n):
    """Copies of one text with up to 9 of 60 words changed, each a group of its own: rows, sets, links and pairs to compare."""
    rnd = random.Random(6)
    rows, sets = [], []
    for i in range(n):
        words = [f"w{k}" for k in range(60)]
        for at in rnd.sample(range(60), rnd.randrange(10)):
            words[at] = f"x{rnd.randrange(2000)}"
        found = near_duplicates.shingles(" ".join(words), 3)
        sets.append(set(found.tolist()))
        rows.append((i, i, 0, i, len(found), near_duplicates.signature(found).view(np.int64).tolist(), " ".join(words)))
    members = spark.createDataFrame(
        rows, "member long, rep long, area long, label long, n_shingles long, coordinates array<long>, text string")
    found = near_duplicates.by_difference(members.drop("text"), near_duplicates.differences(members, 3), 85)
    return sets, *[{tuple(sorted(r)) for r in pairs.collect()} for pairs in found]


def test_borderline_copies_need_few_comparisons_and_lose_no_link(spark):
    sets, links, pairs = borderline_copies(spark, 300)
    centre = set.intersection(*map(set, links)).pop()
    linked = {i for link in links for i in link}
    similar = {(a, b) for b in range(300) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert links <= similar and len(links) > 20 and all(centre in link for link in links)
    assert {(a, b) for a, b in similar if not {a, b} <= linked} <= pairs
    twice = borderline_copies(spark, 600)[2]
    assert len(pairs) < 300 and len(twice) < 600, (len(pairs), len(twice))
