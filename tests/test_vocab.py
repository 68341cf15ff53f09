"""Term matching and heading rules on small made-up texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.functions.vocab import term_mentions
from jobsift.operators.requirements import Vocabulary, with_terms

TERMS = {
    "python": "Python", "r": "R", "react": "React", "c++": "C++", "c#": "C#", ".net": ".NET",
    "power bi": "Power BI", "sql": "SQL", "mysql": "MySQL", "looker": "Looker", "looker studio": "Looker Studio",
    "js": "JavaScript", "node.js": "Node.js", "ci/cd": "CI/CD",
}


@pytest.fixture(scope="module")
def vocab(spark):
    kinds = {"qualifications": "requirements", "responsibilities": "responsibilities", "benefits": "other"}
    return Vocabulary(
        spark.createDataFrame(list(kinds.items()), "norm string, kind string"),
        spark.createDataFrame(list(TERMS.items()), "norm string, canonical string"),
    )


def core(spark, vocab, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    return [r["out"] for r in with_terms(df, "t", vocab.terms, "out").orderBy("n").collect()]


def test_whole_terms_longest_first(spark, vocab):
    # Made-up ad snippets for the test.
    got = core(spark, vocab, [
        "We use React and R daily", "C++ or C#, .NET and Power BI", "MySQL not SQL", "Looker Studio dashboards",
        "Node.js services", "sqlite only", None, "",
    ])
    assert got == ["React, R", "C++, C#, .NET, Power BI", "MySQL, SQL", "Looker Studio", "Node.js", "", None, ""]


def test_case_never_matters(spark, vocab):
    assert core(spark, vocab, ["PYTHON and python and PyThOn"]) == ["Python"]


def test_mentions_include_overlaps(spark, vocab):
    df = spark.createDataFrame([(1, "Looker Studio and Node.js"), (2, "ci/cd"), (3, None), (4, "lookers")], "n int, t string")
    got = {(r["n"], r["canonical"]) for r in term_mentions(df, "t", vocab.terms).collect()}
    assert got == {(1, "JavaScript"), (1, "Looker"), (1, "Looker Studio"), (1, "Node.js"), (2, "CI/CD")}
