"""Accumulated runs, ad status and requirement gaps of the tracker."""

from __future__ import annotations

from collections import defaultdict

import brute as B
from pyspark.sql import functions as F
from jobsift.operators.gaps import with_requirement_gaps
from jobsift.plans import runs


def plain_gap(text, skills, lexicon):
    meanings = defaultdict(set)
    for t in lexicon:
        meanings[t["term"].strip().lower()].add(t["canonical"])
    mean = lambda name: min(meanings.get(name.strip().lower(), {name})).strip().lower()
    met = {mean(s["skill"]) for s in skills}
    wanted = {}
    for name in (text or "").split(","):
        if name.strip():
            wanted.setdefault(mean(name), name.strip())
    unmet = [name for key, name in wanted.items() if key not in met]
    return len(wanted), len(unmet), ", ".join(unmet)


def test_requirement_gaps_of_made_up_lists(spark):
    lexicon = [("k8s", "Kubernetes", "tool"), ("K8S ", "kubernetes", "soft"), ("Looker", "Looker", "tool"), ("go", "Golang", "skill")]
    skills = [(" K8s",), ("looker",), ("LOOKER",), ("",), ("  ",), ("Weaving",)]
    texts = ["Kubernetes, Looker Studio", " ,,", "", None, "SQL, sql , weaving,GO,Golang , go", "Looker, kubernetes"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "id int, wants string")
    found = with_requirement_gaps(rows, "wants", spark.createDataFrame(skills, "skill string"), spark.createDataFrame(lexicon, "term string, canonical string, category string"))
    got = {r["id"]: (r["required"], r["missing"], r["requirements_gap"], r["unmet"]) for r in found.collect()}
    want = [(2, 1, "Looker Studio", ["Looker Studio"]), (0, 0, "", []), (0, 0, "", []), (0, 0, "", []), (3, 2, "SQL, GO", ["SQL", "Golang"]), (2, 0, "", [])]
    assert got == {i: w for i, w in enumerate(want * 2)}
