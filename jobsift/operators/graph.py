"""Connected components, and MinHash signatures of word shingles.

Components are found by alternating star contractions: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows, until each component is
a star around its smallest node. The number of rounds grows with the logarithm of the
longest chain. A hub with millions of links costs a grouped minimum, which Spark combines
map-side; no pair of a hub's neighbours is ever formed. Each round is written as a table
to the run folder under the shared checkpoint folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import run_folder, stored


def linked(pairs: DataFrame, out: str | None = None) -> DataFrame:
    """Label every node of ``pairs`` (a, b) with the smallest node of its component: node, label.

    Null ends are left out; a pair of equal ends makes a component of one node. Rounds are
    written under ``out``, a new run folder by default.
    """
    out = out or run_folder(pairs.sparkSession, "components")
    pairs = stored(pairs.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), out, "pairs")
    links, n = pairs.where("a <> b"), 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        parents = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(parents, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(down.select("e.a", "e.b").where("a <> b").distinct(), out, f"round_{n:04d}")
        n += 1
        nodes = links.groupBy("a").agg(F.count("*").alias("parents")).where("parents > 1").select("a")
        if nodes.unionByName(links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")).isEmpty():
            break
    roots = pairs.select(F.col("b").alias("node")).unionByName(pairs.select(F.col("a").alias("node"))).distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return roots.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def components(edges: DataFrame, item: str = "item", key: str = "key", out: str | None = None) -> DataFrame:
    """Group the items of ``edges`` (item, key) that share keys, directly or through others.

    Returns (item, label, size): the smallest item of the component and its number of items.
    """
    e = edges.select(F.col(item).alias("item"), F.col(key).alias("key"))
    first = e.groupBy("key").agg(F.min("item").alias("b"))
    labels = linked(e.join(first, "key").select(F.col("item").alias("a"), "b"), out).withColumnRenamed("node", "item")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("item", "label", "size")
