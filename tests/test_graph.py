"""Grouping jobs: components match a union-find over the same links."""

from __future__ import annotations

import brute as B
from jobsift.operators.graph import components


def test_items_that_share_keys_are_grouped(spark):
    edges = spark.createDataFrame([("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3")], "item string, key string")
    got = {r["item"]: (r["label"], r["size"]) for r in components(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}
