"""Mixing the sources of a corpus to target weights, dealt over output shards.

Every source's documents fall into blocks of about equal size. A source gives as many
blocks as its target asks for: all of them once for each full pass, then, in a permuted
order, as many as the rest needs. Only the last document of the last block is cut, so each
source's words meet its target exactly.

Which shard gets how many blocks of each source is settled by a tree over the shards: the
quotas of all shards together are split in two halves, those again, and so on. Each split
is a draw without replacement (multivariate hypergeometric), so the shards are what dealing
out all shuffled blocks would give, while quotas stay exact. Then each shard takes the next
blocks of each source's permuted order, none twice, and shuffles its documents.

All draws come from hashes: with the same documents and seed, a mix comes out the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import pinned
from jobsift.llm.tables import small, stored
from jobsift.session import run_folder

SPACE = r"\x20\x09-\x0D"
CELLS_BITS = 10  # a source's permuted blocks are numbered in 1,024 parts side by side


def word_count(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Number the sources (source, size) and add what each should give: ``target``.

    Weights repeat over the sources in order of their names, null last. No target is above
    ``most`` times its source's size; the others share the excess by weight. The windows
    hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    numbered = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    weighted = numbered.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)).cast("double"))
    by_limit = Window.orderBy(F.col("size") * most / F.col("weight"), "number")
    full = F.coalesce(F.sum(F.col("size") * most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # What one unit of weight gives if all sources before this one, and no others, stop at their limit.
    # The highest of these is right: the others leave words over.
    level = (F.sum("size").over(Window.partitionBy()) - full) / sharing
    levelled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levelled.withColumn("target", F.least(F.col("size") * F.lit(float(most)), F.col("level") * F.col("weight"))).drop("weight", "level")


# --- quotas ---------------------------------------------------------------------------

def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are ``marked`` ones, at the quantile ``chance``.

    Walks over the likely outcomes, each weighted in proportion to the one before. Those left
    out, beyond nine standard deviations, have a chance under 1e-15.
    """
    share = marked / F.greatest(total, F.lit(1))
    spread = 9 * F.sqrt(drawn * share * (1 - share)) + 12
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(drawn * share - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(drawn * share + spread)).cast("long")

    def walk(outcomes: Column, stop: Column) -> Column:
        def step(s: Column, k: Column) -> Column:
            ratio = (marked - k).cast("double") * (drawn - k) / ((k + 1).cast("double") * (total - marked - drawn + k + 1))
            passed = F.when(s.sum + s.weight <= stop, s.passed + 1).otherwise(s.passed)
            return F.struct((s.weight * ratio).alias("weight"), (s.sum + s.weight).alias("sum"), passed.alias("passed"))

        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("passed"))
        return F.aggregate(outcomes, start, step)

    return let(F.sequence(low, high), lambda outcomes: let(chance * walk(outcomes, F.lit(0.0)).sum, lambda stop: F.least(
        F.get(outcomes, F.lit(0)) + walk(outcomes, stop).passed, F.element_at(outcomes, -1))))


def split_quotas(quotas: Column, drawn: Column, *key: Column) -> Column:
    """How many of each kind are among ``drawn`` items, if there are ``quotas[i]`` of kind i."""
    def step(s: Column, quota: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(*key, F.size(s.taken)), 11) / 2.0**53
        return let(hypergeometric(s.total, quota, s.drawn, chance), lambda n: F.struct(
            F.array_append(s.taken, n).alias("taken"), (s.drawn - n).alias("drawn"), (s.total - quota).alias("total")))

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(F.array().cast("array<bigint>").alias("taken"), drawn.alias("drawn"), total.alias("total"))
    return F.aggregate(quotas, start, step, lambda s: s.taken)


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the sources' blocks (number, quota) over the shards: shard, number, first, blocks.

    A shard gets the ``blocks`` blocks from ``first`` on of the source's order. Shards are of
    equal size, give or take a block.
    """
    in_order = F.sort_array(F.collect_list(F.struct("number", "quota"))).quota
    nodes = quotas.agg(in_order.alias("quotas")).select(
        F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "quotas", F.transform("quotas", lambda q: q * 0).alias("first"))
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        drawn = F.floor(total * half / F.col("shards")).cast("long")
        nodes = nodes.withColumn("half", half).withColumn("taken", pinned(
            split_quotas(F.col("quotas"), drawn, F.lit(seed), F.col("shard"), F.col("shards"))))
        left = F.struct("shard", F.col("half").alias("shards"), F.col("taken").alias("quotas"), "first")
        right = F.struct(
            (F.col("shard") + F.col("half")).alias("shard"), (F.col("shards") - F.col("half")).alias("shards"),
            F.zip_with("quotas", "taken", lambda q, t: q - t).alias("quotas"), F.zip_with("first", "taken", lambda f, t: f + t).alias("first"))
        nodes = nodes.select(F.inline(F.array(left, right))).where("shards > 0")
    dealt = nodes.select("shard", F.posexplode(F.arrays_zip("first", "quotas")).alias("number", "part"))
    return dealt.select("shard", "number", "part.first", F.col("part.quotas").alias("blocks"))


# --- blocks ---------------------------------------------------------------------------

def _permuted(blocks: DataFrame, seed: int) -> DataFrame:
    """Add ``place`` and ``before`` (words) of each block in its source's permuted order.

    The order is that of a hash. Its first bits cut it in parts, which are numbered side by side.
    """
    keyed = blocks.withColumn("hash", F.xxhash64(F.lit(seed), "number", "block")).withColumn("cell", F.shiftrightunsigned("hash", 64 - CELLS_BITS))
    cells = keyed.groupBy("number", "cell").agg(F.count("*").alias("n"), F.sum("words").alias("w"))
    earlier = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("number", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w"))
    within = Window.partitionBy("number", "cell").orderBy("hash", "block")
    before = F.coalesce(F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = keyed.join(cells, ["number", "cell"])
    return placed.select("number", "block", "words", (F.col("n") + F.row_number().over(within) - 1).alias("place"), (F.col("w") + before).alias("before"))


def with_draws(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", out: str = "mix", weights: tuple[float, ...] = (5, 2, 1),
               most: int = 3, block_size: int = 10_000, shards: int = 64, seed: int = 7) -> DataFrame:
    """Add ``out``: what a mix of all sources takes of each document, a struct of

    - ``source_size`` and ``target``: words that its source has and should give;
    - ``draws``: each time the mix takes the document: shard, pass (from 0), and how many
      of its words, all but in one document of each source at most.

    ``size`` counts a document's words; null counts as 0. All targets add up to all sizes,
    see ``source_targets``. ``key`` tells documents apart: rows that share one go to the same
    block. ``docs`` is read several times, so store it first if its columns are costly.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("words"))

    sizes = rows.groupBy("source").agg(F.sum("words").alias("size"), F.count("*").alias("rows"))
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("size") > 0, F.floor(wanted / F.col("size"))).otherwise(0).cast("long")
    sources = source_targets(sizes, weights, most).withColumn("passes", passes).withColumn("rest", wanted - F.col("passes") * F.col("size"))
    # Empty documents also count, so that a block never holds too many of them.
    sources = sources.withColumn("n_blocks", F.ceil((F.col("size") + F.col("rows")) / block_size)).withColumnRenamed("source", "name")
    sources = stored(sources, folder, "sources")
    rows = rows.join(small(sources), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "key")).withColumn("block", F.pmod("order", "n_blocks"))

    blocks = _permuted(rows.groupBy("number", "block").agg(F.sum("words").alias("words")), seed)
    blocks = blocks.join(small(sources.select("number", "passes", "rest")), "number")
    blocks = stored(blocks.withColumn("again", F.col("before") < F.col("rest")), folder, "blocks")
    counts = blocks.groupBy("number", "passes").agg(F.count("*").alias("all_blocks"), F.count_if("again").alias("more"))
    quotas = stored(counts.withColumn("quota", F.col("passes") * F.col("all_blocks") + F.col("more")), folder, "quotas")

    last = F.col("passes") - F.when(F.col("again"), 0).otherwise(1)
    taken = blocks.where(last >= 0).join(small(quotas.select("number", "all_blocks")), "number").select(
        "number", "block", "all_blocks", "place", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("pass"))
    taken = taken.select("number", "block", "pass", (F.col("pass") * F.col("all_blocks") + F.col("place")).alias("place"))
    dealt = shard_quotas(quotas.select("number", "quota"), shards, seed).where("blocks > 0")
    dealt = dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "number").select(
        "shard", "number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("place"))
    drawn = taken.join(dealt, ["number", "place"]).groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("drawn"))
    drawn = drawn.join(blocks.select("number", "block", (F.col("rest") - F.col("before")).alias("left")), ["number", "block"])

    earlier = Window.partitionBy("number", "block").orderBy("order", "key", "words").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(drawn, ["number", "block"], "left").withColumn("left", F.col("left") - F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    cut = F.greatest(F.lit(0), F.least("words", "left"))
    draws = F.transform(F.coalesce("drawn", F.array().cast("array<struct<pass:bigint,shard:int>>")), lambda d: F.struct(
        d.shard.alias("shard"), d["pass"].cast("int").alias("pass"), F.when(d["pass"] < F.col("passes"), F.col("words")).otherwise(cut).alias("words")))
    mix = F.struct(F.col("size").alias("source_size"), "target", F.filter(draws, lambda d: d.words > 0).alias("draws"))
    return found.select("row.*", mix.alias(out))


def mixed(docs: DataFrame, text: str = "text", mix: str = "mix", seed: int = 7) -> DataFrame:
    """The mix itself: a row for each draw, with ``shard``, ``pass`` and ``place``, by which a shard is
    shuffled. The text of a document that is only taken in part ends after its last taken word.

    Other columns of these names are replaced.
    """
    each = docs.withColumn("_draw", F.explode(F.col(mix).draws))
    words = F.regexp_extract_all(text, F.lit(f"(?s)[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    part = F.when(F.col("_draw.words") < F.size(words), F.array_join(F.slice(words, F.lit(1), F.col("_draw.words").cast("int")), "")).otherwise(F.col(text))
    each = each.withColumn(text, part).withColumn("shard", F.col("_draw.shard")).withColumn("pass", F.col("_draw.pass"))
    return each.withColumn("place", F.xxhash64(F.lit(seed), "pass", text)).drop("_draw", mix)


def write_shards(mixture: DataFrame, path: str) -> None:
    """Write the rows of ``mixed`` as Parquet, a folder for each shard, in shuffled order."""
    mixture.repartition("shard").sortWithinPartitions("shard", "place").write.partitionBy("shard").parquet(path)
