"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on everything that the stage before it
kept. Its result is written as Parquet to the shared checkpoint folder and read again as
the next stage's input, so a lost executor never costs more than one stage. All stages but
the last return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import bpe, decontaminate, near_duplicates, personal_data, quality
from jobsift.llm.tables import free_name, read, small, stored
from jobsift.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds of their language and source.

    Null and empty texts are rejected as too short.
    """
    counts = free_name(docs, "counts")
    counted = stored(quality.text_counts(docs, counts), run_folder(spark, "quality_rules"), "counted")
    verdict = free_name(counted, "kept")
    return quality.with_verdict(counted, counts, verdict).where(F.col(verdict)).select(docs.columns)


def near_duplicates_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    Rows without an id, or whose id occurs more than once, are told apart by their text:
    equal ones count as copies of each other, the others as documents of their own.
    Documents without words are no copies of each other, unless such rows repeat.
    """
    key = free_name(docs, "document_key")
    folder = run_folder(spark, "near_duplicates_once")
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(key)), folder, "repeated_ids")
    repeated = docs.join(small(unclear), F.col("doc_id").eqNullSafe(F.col(key)), "left")
    by_text = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    keyed = repeated.withColumn(key, F.when(F.col(key).isNotNull() | F.col("doc_id").isNull(), by_text).otherwise(F.col("doc_id")))
    found = near_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    copies = stored(found.where(~F.col("kept")).select(F.col("doc_id").alias(key)), folder, "copies")
    kept = keyed.join(small(copies), key, "left_anti")
    unique = kept.where(F.col(key) >= 0).unionByName(kept.where(F.col(key) < 0).dropDuplicates([key]))
    return unique.select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    hits = free_name(docs, "hits")
    found = decontaminate.benchmark_hits(docs, read(spark, sf_dir, "benchmark"), hits)
    return found.where(~decontaminate.contaminated(hits)).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by their kind in brackets.

    A null text stays null. The column n_chars, if there is one, follows the new text.
    """
    terms = stored(personal_data.revealing_terms(docs), run_folder(spark, "without_personal_data"), "terms")
    spans = free_name(docs, "spans")
    clean = personal_data.with_all_spans(docs, terms, spans).withColumn("text", personal_data.redacted("text", spans))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every text: doc_id, lang, source, n_tokens, ids, and whether the ids decode to the text.

    ``rank_file`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    pieces = bpe.load_ranks(rank_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.round_trip("text", pieces, spark).alias("tokens"))
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids", same.alias("decodes_back"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates_once),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` in ``sf_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage_{number}")
    return docs
