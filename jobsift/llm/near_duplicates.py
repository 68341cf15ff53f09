"""Near-duplicate documents through an inverted index of MinHash coordinates.

Each document's set of word shingles gets a signature of 32 coordinates; two sets agree
in a coordinate with a probability equal to their similarity. Documents are posted under
every (coordinate, value) pair. Similar documents must collide in at least ``least`` of
them, so each document's ``least`` - 1 most frequent postings can be skipped: whatever
collides often enough still meets in one of the others. That keeps passages which many
documents share, and with them long posting lists, out of the join.

Equal sets are first reduced to one representative. A posting's members are then compared
with one hub each, by their full sets, and linked into groups.

Around large groups, what is left over is compared with a member of the largest group of
each posting. Members of such a posting that are still in different groups after that are
described by how they differ from the shingles that are usual in its largest group. Two sets are similar exactly if
few enough of their differences are not common to both. So sets close to the usual one are
similar without being compared, and any other similar pair has differences in common,
some of them among the rarest of each. Only sets that meet there, and whose signatures
match often enough, are compared: no link is lost, and a large group of borderline copies
never forms all its pairs.

Sets outside large groups, usually most, get a longer signature, cut into bands. Similar
sets have a whole band in common, while sets that only share common phrases seldom do. A
sketch of one bit for each of many coordinates then tells which of those that meet are
worth comparing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsift.llm.tables import Remembered, small, stored
from jobsift.operators.graph import linked
from jobsift.session import run_folder

COORDINATES = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
ODD = np.random.default_rng(7).integers(1 << 62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SEEDS = np.random.default_rng(8).integers(1 << 63, size=COORDINATES, dtype=np.uint64)
#: From so many sets on, a group counts as large.
LARGE = 50
SKETCH_BITS = 256
WORD_HASHES = Remembered(xxhash.xxh3_64_intdigest, 100_000)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A to Z in lower case.

    A text of fewer words has one shingle, all its words; a null or wordless text has none.
    """
    words = text.encode().lower().split() if text else []
    h = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    if not size:
        return h
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(31))) * MIX + h[i:len(h) - size + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(found: np.ndarray, seeds: np.ndarray = SEEDS, odd: np.ndarray = ODD) -> np.ndarray:
    """The smallest value of the set under each re-hashing, 32 of them by default."""
    lowest, step = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64), (1 << 17) // len(seeds)
    for at in range(0, len(found), step):
        part = found[at:at + step]
        lowest = np.minimum(lowest, ((part[None, :] ^ seeds[:, None]) * odd[:, None]).min(axis=1))
    return lowest


def least_matches(p: float, of: int = COORDINATES, missed: float = 1e-6) -> int:
    """How many ``of`` trials that succeed with probability ``p`` do so at least, with all but a ``missed`` probability."""
    below = 0.0
    for n in range(of + 1):
        below += comb(of, n) * p**n * (1 - p) ** (of - n)
        if below > missed:
            return max(1, n)
    return of


SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("coordinates", pa.list_(pa.int64()))])


def signed(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, key and signature of each document's (doc_id, text) shingle set; empty sets have no key."""

    def sign(batches):
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(text, shingle)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                             signature(found).view(np.int64) if len(found) else None))
            sizes, keys, coordinates = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip((sizes, keys, coordinates), list(SIGNED)[1:]))], schema=SIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, coordinates array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets reach the similarity."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = Remembered(lambda text: shingles(text, shingle), 1000)
        out = []
        for x, y in zip(a, b):
            x, y = sets[x.as_py()], sets[y.as_py()]
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(similar("text_a", "text_b")).select("a", "b")


def postings(classes: DataFrame, least: int) -> DataFrame:
    """Each representative's postings (posting, rep), without its ``least`` - 1 most frequent ones."""
    every = classes.select("rep", F.posexplode("coordinates").alias("at", "value")).select("rep", F.xxhash64("at", "value").alias("posting"))
    shared = every.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    order = Window.partitionBy("rep").orderBy(F.desc("members"), F.desc("posting"))
    ranked = every.join(shared, "posting").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") >= least).select("posting", "rep")


def exploded(found: Iterable[tuple[int, np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row for each number of each set, after the set's key, in batches of bounded size."""
    keys, sets, held = [], [], 0
    for key, values in found:
        keys.append(np.full(len(values), key, np.int64))
        sets.append(values.view(np.int64))
        held += len(values)
        if held >= 1 << 18:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sets))], names=names)
            keys, sets, held = [], [], 0
    if keys:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sets))], names=names)


def differences(members: DataFrame, shingle: int) -> DataFrame:
    """How the set of each of ``members`` (member, area, label, text) differs from what is usual in its area: member, part.

    An area is named by a group. Usual are the shingles that more than half of that group's
    sets hold, so there are at most twice as many as in one of average size.
    """

    def cut(batches):
        yield from exploded(((area, shingles(text, shingle)) for batch in batches for area, text in zip(*(c.to_pylist() for c in batch.columns))),
                            ["area", "shingle"])

    def compare(batches):
        yield from exploded(
            ((member, np.setxor1d(shingles(text, shingle), np.array(usual or [], np.int64).view(np.uint64), assume_unique=True))
             for batch in batches for member, text, usual in zip(*(c.to_pylist() for c in batch.columns))), ["member", "part"])

    holders = members.select("area", "text").mapInArrow(cut, "area long, shingle long").groupBy("area", "shingle").agg(F.count("*").alias("holders"))
    sizes = members.groupBy("area").agg(F.count("*").alias("size"))
    usual = holders.join(sizes, "area").where("2 * holders > size").groupBy("area").agg(F.collect_list("shingle").alias("usual"))
    return members.join(usual, "area", "left").select("member", "text", "usual").mapInArrow(compare, "member long, part long")


def matches(a: str, b: str) -> Column:
    """In how many coordinates two signatures agree."""
    return sum((F.get(a, F.lit(i)) == F.get(b, F.lit(i))).cast("int") for i in range(COORDINATES))


def by_difference(members: DataFrame, parts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links, and pairs still to be compared, between ``members`` of one area in different groups, each as (a, b).

    ``members`` has member (a number for each rep and area), rep, area, label (its group),
    n_shingles and coordinates, ``parts`` their ``differences``. Sets A and B are similar exactly if at most (1 - t) / (1 + t) of the sum
    of their sizes are differences of only one of them. A set's ``excess`` says how far its own
    differences are above that share of its size, times 100 + ``percent``. Two sets whose excess
    adds up to no more than 0 are similar; others must have at least half of it in common.
    """
    scale = 100 + percent
    counts = parts.groupBy("member").agg(F.count("*").alias("n_parts"))
    measured = members.join(counts, "member", "left").withColumn("n_parts", F.coalesce("n_parts", F.lit(0))).withColumn(
        "excess", scale * F.col("n_parts") - (100 - percent) * F.col("n_shingles"))
    centres = measured.groupBy("area").agg(F.min(F.struct("excess", "rep")).alias("centre"))
    placed = measured.join(centres, "area").withColumn("far", F.col("excess") + F.col("centre.excess") > 0)
    links = placed.where(~F.col("far") & (F.col("rep") != F.col("centre.rep"))).select(F.col("rep").alias("a"), F.col("centre.rep").alias("b"))

    # Of each set, as many of its rarest differences as any similar pair must meet in.
    needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("centre.excess")) / (2 * scale)))
    located = parts.join(placed.select("member", "rep", "area", "label", "far", "excess", "n_parts", needed.alias("needed")), "member")
    holders = located.groupBy("area", "part").agg(F.count("*").alias("holders"), F.min("label").alias("first"), F.max("label").alias("last"))
    ranked = located.join(holders, ["area", "part"]).select(
        "*", (F.col("n_parts") - F.row_number().over(Window.partitionBy("member").orderBy("holders", "part"))).alias("after"))
    met = ranked.where("first <> last and after + 1 >= needed").join(members.select("member", "coordinates"), "member")
    left, right = (met.select("area", "part", *[F.col(c).alias(f"{c}_{x}") for c in ("rep", "label", "far", "excess", "after", "coordinates")]) for x in "ab")
    pairs = left.where("far_a").join(right, ["area", "part"]).where(
        (F.col("label_a") != F.col("label_b")) & (~F.col("far_b") | (F.col("rep_a") > F.col("rep_b")))
        & (2 * scale * (1 + F.least("after_a", "after_b")) >= F.col("excess_a") + F.col("excess_b"))
        & (matches("coordinates_a", "coordinates_b") >= least_matches(percent / 100)))
    return links, pairs.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct()


def large_groups(groups: DataFrame) -> DataFrame:
    """The labels of groups with at least ``LARGE`` sets."""
    return groups.groupBy("label").agg(F.count("*").alias("sets")).where(F.col("sets") >= LARGE).select("label")


def still_apart(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of postings that hold a large group and others: posting, rep, label, and the posting's largest group."""
    member = posted.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("posting", "rep", F.coalesce("label", "rep").alias("label"))
    large = large_groups(groups).withColumn("large", F.lit(True))
    around = member.join(member.join(small(large), "label", "left_semi").select("posting").distinct(), "posting", "left_semi")
    parts = around.groupBy("posting", "label").agg(F.count("*").alias("size")).join(small(large), "label", "left")
    mixed = parts.groupBy("posting").agg(F.max_by("label", F.when(F.col("large"), F.col("size"))).alias("largest"), F.count("*").alias("groups"))
    return around.join(mixed.where("groups > 1").select("posting", "largest"), "posting")


def band_shape(percent: int, missed: float = 1e-6) -> tuple[int, int]:
    """How many bands, of how many coordinates, a signature needs so that sets of that similarity have one in common.

    Similar sets agree in each band with a probability of about a quarter.
    """
    t = min(percent, 99) / 100
    width = max(1, round(log(0.25) / log(t)))
    return ceil(log(missed) / log1p(-t**width)), width


def banded(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The bands and the sketch of the shingle set of each of ``texts`` (rep, label, text): rep, label, bands, sketch."""
    bands, width = band_shape(percent)
    n = max(SKETCH_BITS, bands * width)
    seeds = np.random.default_rng(9).integers(1 << 63, size=n, dtype=np.uint64)
    odd = np.random.default_rng(10).integers(1 << 62, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            lowest = np.array([signature(shingles(text.as_py(), shingle), seeds, odd) for text in batch.column(2)], np.uint64).reshape(-1, n)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(lowest), bands))
            for i in range(width):
                keys = (keys ^ (keys >> np.uint64(31))) * MIX + lowest[:, i:bands * width:width]
            bits = np.packbits((lowest[:, :SKETCH_BITS] >> np.uint64(32)).astype(np.uint8) & 1, axis=1).view(np.int64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (keys, bits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["rep", "label", "bands", "sketch"])

    return texts.select("rep", "label", "text").mapInArrow(sign, "rep long, label long, bands array<long>, sketch array<long>")


def by_bands(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different groups that have a band in common and similar sketches (see ``banded``)."""
    words = range(SKETCH_BITS // 64)
    rows = signed.select("rep", "label", *[F.col("sketch")[i].alias(f"s{i}") for i in words], F.explode("bands").alias("band"))
    left, right = (rows.select("band", *[F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "band"]) for x in "ab")
    different = sum(F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in words)
    most = SKETCH_BITS - least_matches((1 + percent / 100) / 2, SKETCH_BITS)  # bits of unequal coordinates agree half the time
    met = left.join(right, "band").where((F.col("rep_a") > F.col("rep_b")) & (F.col("label_a") != F.col("label_b")) & (different <= most))
    return met.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are copies or near copies of each other.

    Two documents are linked if the similarity (size of the intersection over size of the
    union) of their sets of ``shingle``-word runs is at least ``percent`` hundredths.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (true for that document). Documents without words are linked with nothing. doc_id
    must be a unique whole number.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    all_signed = stored(signed(docs, shingle), folder, "signed")
    classes = stored(
        all_signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("coordinates").alias("coordinates"),
                                                                F.first("n_shingles").alias("n_shingles")),
        folder, "classes")
    posted = stored(postings(classes, least_matches(percent / 100)), folder, "postings")
    own = classes.join(posted, "rep", "left_semi").select(F.col("rep").alias("doc_id"), "n_shingles")
    texts = stored(docs.select("doc_id", "text").join(small(own), "doc_id"), folder, "texts")

    # One comparison for each representative: with the hub that it meets most often.
    hubs = posted.groupBy("posting").agg(F.min("rep").alias("b"))
    met = posted.join(hubs, "posting").where("rep <> b").groupBy("rep", "b").agg(F.count("*").alias("times"))
    best = met.groupBy("rep").agg(F.max_by("b", F.struct("times", -F.col("b"))).alias("b")).withColumnRenamed("rep", "a")
    links = stored(confirmed(best, texts, shingle, percent), folder, "hub_links")
    groups = stored(linked(links, f"{folder}/hub_groups"), folder, "groups")

    # Around large groups, who is in no group with the others of a posting: with one member of the largest.
    left_over = stored(still_apart(posted, groups), folder, "apart_from_hubs")
    leaders = left_over.where("label = largest").groupBy("posting").agg(F.min("rep").alias("b"))
    again = left_over.where("label <> largest").join(leaders, "posting").select(F.col("rep").alias("a"), "b").distinct()
    links = stored(links.unionByName(confirmed(again, texts, shingle, percent)), folder, "leader_links")
    groups = stored(linked(links, f"{folder}/leader_groups"), folder, "larger_groups")

    # Who is still apart there: by how it differs from what is usual around it.
    open_members = stored(still_apart(posted, groups), folder, "open_members")
    chosen = open_members.select("rep", "label", F.col("largest").alias("area")).distinct().withColumn("member", F.xxhash64("area", "rep"))
    with_sets = chosen.join(classes.select("rep", "coordinates"), "rep").join(texts.withColumnRenamed("doc_id", "rep"), "rep")
    members = stored(with_sets, folder, "members")
    parts = stored(differences(members, shingle), folder, "differences")
    certain, likely = by_difference(members.drop("text"), parts, percent)

    # Sets outside large groups: by the bands of a longer signature.
    labelled = texts.withColumnRenamed("doc_id", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("label", "rep"))
    bands = stored(banded(labelled.join(small(large_groups(groups)), "label", "left_anti"), shingle, percent), folder, "bands")
    compared = confirmed(likely.unionByName(by_bands(bands, percent)), texts, shingle, percent)
    more = stored(certain.unionByName(compared), folder, "other_links")
    final = linked(links.unionByName(more), f"{folder}/final_groups")

    in_class = all_signed.join(classes.select("set_key", "rep"), "set_key", "left")
    found = in_class.join(final.withColumnRenamed("node", "rep"), "rep", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("label", "rep", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
