"""Licence notices in documents, found paragraph by paragraph, hard-wrapped ones too.

A sparse logistic regression over the words and word pairs of usual notices tells licence
notices from other text and names their family. It learns from every paragraph of the
corpus: half of them with one of the notices below put before their words, the others as
the class without a licence. Paragraphs alike in those words are one weighted row, so what
is learnt from stays small. How sure the model must be is calibrated on all paragraphs kept out of training, and a family only
stands if the paragraph also contains most of one of its notices; other paragraphs that
read like a licence are reported as unknown. Everything is a DataFrame operation.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import pinned
from jobsift.llm.tables import free_name, stored
from jobsift.session import run_folder

NONE, UNKNOWN = "none", "unknown"

#: Usual notices of each licence family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the GNU LGPL version 3."],
    "BSD": ["Released under the BSD 3-Clause License.", "Licensed under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public domain": ["Released into the public domain.", "To the extent possible under law, the author has waived all copyright (CC0 1.0)."],
    "all rights reserved": ["All rights reserved.", "Copyright, all rights reserved. No reproduction without permission."],
}
FAMILIES = [NONE, *NOTICES]
#: The share of a notice's word pairs that a paragraph must contain to confirm its family.
CONFIRMED = 0.75


def _words(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def _pairs(notice: str) -> list[str]:
    return [f"{a} {b}" for a, b in pairwise(_words(notice))]


#: Every word and word pair of the notices; the model knows no others.
TERMS = sorted({t for notices in NOTICES.values() for n in notices for t in _words(n) + _pairs(n)})


def _terms(text: Column) -> Column:
    """The words and adjacent pairs of a text that occur in notices, each once and in order."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    every = F.transform(F.array(words), lambda w: F.concat(w, F.transform(
        F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda x, i: F.concat_ws(" ", F.get(w, i), x))))[0]
    return F.sort_array(F.array_intersect(every, F.lit(TERMS)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines with a word of each text (text), and its wrapped lines joined: the other columns, paragraph, last, line.

    ``paragraph`` and ``last`` are the numbers (from 0) of the first and last line. Lines
    are joined up to a blank line or one that ends a sentence: each notice is a sentence or
    has one that tells its family.
    """
    lines, ends = free_name(docs, "lines"), free_name(docs, "ends")
    every = F.col(lines)
    split = docs.withColumn(lines, pinned(F.split("text", "\n")))
    word = r"[\p{L}\p{N}]"

    def closes(line: Column, i: Column) -> Column:
        return line.rlike(r"[.!?][\s\p{Pe}\p{Pf}\"'*/]*$") | ~line.rlike(word) | ~F.coalesce(F.get(every, i + 1), F.lit("")).rlike(word)

    closing = F.filter(F.transform(every, lambda line, i: F.when(closes(line, i), i)), lambda i: i.isNotNull())
    found = split.withColumn(ends, pinned(closing))

    def piece(first: Column, last: Column, line: Column) -> Column:
        return F.struct(first.cast("int").alias("paragraph"), last.cast("int").alias("last"), line.alias("line"))

    single = F.transform(every, lambda line, i: piece(i, i, line))
    runs = F.transform(ends, lambda last, i: F.struct((F.coalesce(F.get(ends, i - 1), F.lit(-1)) + 1).alias("first"), last.alias("last")))
    joined = F.transform(F.filter(runs, lambda run: run["last"] > run["first"]), lambda run: piece(
        run["first"], run["last"], F.array_join(F.slice(every, run["first"] + 1, run["last"] - run["first"] + 1), " ")))
    kept = [c for c in docs.columns if c != "text"]
    return found.select(*kept, F.inline(F.concat(single, joined))).where(F.col("line").rlike(word))


def _vectors(rows: DataFrame) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(TERMS, inputCol="terms", outputCol="features", binary=True).transform(rows)


def _matches(terms: Column, family: Column | None = None) -> Column:
    """Whether the terms hold most of the pairs of a notice (of ``family``, if given)."""
    found = F.lit(False)
    for name, notices in NOTICES.items():
        for pairs in map(_pairs, notices):
            enough = F.size(F.array_intersect(terms, F.lit(pairs))) >= CONFIRMED * len(pairs)
            found = found | (enough if family is None else (family == name) & enough)
    return found


class LicenceModel:
    """The fitted regression and the least probability, calibrated, at which it is believed."""

    def __init__(self, regression: LogisticRegressionModel, least: float):
        self.regression, self.least = regression, least


def fit(docs: DataFrame, false_alarms: float = 0.001) -> LicenceModel:
    """Train on every different paragraph of ``docs``.

    Half of them, by a hash of their text, get a notice put before some or all of their words and
    stand for its family; the others stand for text without a licence. Of the latter, a quarter is
    kept for calibration: the model is believed from the probability that only ``false_alarms`` of them reach.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(
        [(i, float(FAMILIES.index(f)), n) for i, (f, n) in enumerate((f, n) for f, ns in NOTICES.items() for n in ns)],
        "notice_no int, family double, notice string")
    different = paragraphs(docs.select("text")).withColumn("place", F.xxhash64("line"))
    different = different.withColumn("notice_no", F.when(F.pmod("place", F.lit(2)) == 0, F.pmod(F.shiftright("place", 3), F.lit(notices.count())).cast("int")))
    n_words = F.pmod(F.shiftright("place", 20), F.lit(8)).cast("int")
    some_words = F.when(n_words < 6, F.array_join(F.slice(F.split("line", " "), F.lit(1), n_words), " ")).otherwise(F.col("line"))
    rows = different.join(F.broadcast(notices), "notice_no", "left").select(
        "place", F.coalesce("family", F.lit(0.0)).alias("label"),
        pinned(_terms(F.when(F.col("notice").isNotNull(), F.concat_ws(" ", "notice", some_words)).otherwise(F.col("line")))).alias("terms"),
    ).distinct().unionByName(notices.select(F.lit(1).cast("long").alias("place"), F.col("family").alias("label"), _terms(F.col("notice")).alias("terms")))
    kept_out = (F.col("label") == 0) & (F.pmod(F.shiftright("place", 5), F.lit(4)) == 0)
    alike = rows.groupBy("label", "terms", kept_out.alias("kept_out")).agg(F.count("*").cast("double").alias("weight"))
    alike = stored(alike.where((F.col("label") > 0) | ~_matches(F.col("terms"))), run_folder(spark, "licences"), "training")
    regression = LogisticRegression(
        family="multinomial", regParam=0.0005, elasticNetParam=0.5, maxIter=40, standardization=False, weightCol="weight")
    model = regression.fit(_vectors(alike.where("not kept_out")))
    # In steps of 0.0001, so that few different values are left to count.
    p = F.floor((1 - vector_to_array("probability")[0]) * 10_000) / 10_000
    calm = model.transform(_vectors(alike.where("kept_out"))).groupBy(p.alias("p")).agg(F.sum("weight").cast("long").alias("n"))
    highest = calm.agg(F.percentile("p", 1 - false_alarms, F.col("n"))).first()[0]
    return LicenceModel(model, max(0.5, highest or 0.0))


def notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence notices in ``docs`` (doc_id, text): doc_id, paragraph, licence, probability, notice.

    ``paragraph`` is the number of the line where the notice, or the paragraph with it, begins.
    ``licence`` is a family, or ``unknown`` where no notice of the predicted family
    confirms it. Null, empty and wordless texts have no paragraphs; rows that repeat are
    reported as often as they occur.
    """
    names = F.array(*[F.lit(f) for f in FAMILIES])
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    termed = paragraphs(rows).withColumn("terms", pinned(_terms(F.col("line")))).where(F.size("terms") > 0)
    scored = model.regression.transform(_vectors(termed)).withColumn("p", pinned(vector_to_array("probability")))
    likely = scored.where(1 - F.col("p")[0] >= model.least).withColumn(
        "family", F.get(names, F.array_position(F.col("p"), F.array_max(F.slice("p", 2, len(FAMILIES)))).cast("int") - 1))
    found = stored(likely.select(
        "row", "doc_id", "paragraph", "last", F.when(_matches(F.col("terms"), F.col("family")), F.col("family")).otherwise(UNKNOWN).alias("licence"),
        (1 - F.col("p")[0]).alias("probability"), F.col("line").alias("notice"),
    ), run_folder(docs.sparkSession, "licences"), "likely")

    # Joined lines are reported for what no single one of them says, and then stand for their unknown ones.
    line, joined = found.where("paragraph = last").alias("line"), found.where("paragraph < last").alias("joined")
    inside = F.expr("line.row = joined.row and line.paragraph between joined.paragraph and joined.last")
    joined = joined.join(line, inside & F.expr(f"(joined.licence = line.licence or joined.licence = '{UNKNOWN}')"), "left_anti").alias("joined")
    line = line.join(joined, inside & F.expr(f"line.licence = '{UNKNOWN}'"), "left_anti")
    return line.unionByName(joined).drop("row", "last")
