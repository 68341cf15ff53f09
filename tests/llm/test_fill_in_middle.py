"""Fill-in-the-middle examples against a plain version on characters; texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from jobsift.llm import fill_in_middle, queries

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo\nthree", "é😀\n　x\nß\n" * 7, "ends\r\nwith\r\n", "a < b <S\n>\n<", "has <P> in it\nand more",
    "x" * 100_000, "日本\n" * 20_000, "a\n" * 50,
]


def by_characters(doc_id, text, unit):
    """The same example, cut in the string itself."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if order % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["line", "char"])
def test_examples_match_cuts_in_the_string(spark, unit):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("other column"))
    made = fill_in_middle.with_examples(docs, unit=unit)
    back = fill_in_middle.restored(F.col("example.form"), F.col("example.output"))
    found = made.withColumn("back", back).collect()
    assert made.columns == ["doc_id", "text", "digest", "example"] and len(found) == len(rows)
    for r in found:
        assert tuple(r["example"]) == by_characters(r["doc_id"], r["text"], unit)
        assert r["back"] == (r["text"] or "")
    assert {r["example"]["form"] for r in found} == {"plain", "psm", "spm"}


def test_shares_of_texts_that_are_cut(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = fill_in_middle.with_examples(docs, percent=40, suffix_first=25).groupBy("example.form").count().collect()
    share = {r["form"]: r["count"] / 4000 for r in forms}
    assert abs(share["plain"] - 0.6) < 0.04 and abs(share["spm"] - 0.1) < 0.03
    assert fill_in_middle.with_examples(docs.limit(0)).count() == 0


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (5, "a\nb"), (5, None)], "doc_id long, text string")
    found = fill_in_middle.with_examples(docs).collect()
    assert len(found) == 4 and found[0]["example"] == found[1]["example"]


def test_report_digests(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = set()
    for i, t in enumerate(TEXTS):
        *told, output = by_characters(i, t, "line")
        want.add((i, *told, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert {tuple(r) for r in queries.fill_in_middle_examples(spark, str(tmp_path)).collect()} == want
