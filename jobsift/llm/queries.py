"""Reports over whole corpus tables, one function of (spark, root) per operation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import bpe, decontaminate, fill_in_middle, html_text, language_id, licences, mixing, near_duplicates, personal_data, phrases, quality, toxicity, warc
from jobsift.llm.tables import held_out, read, stored
from jobsift.session import run_folder


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = read(spark, root, "documents")
    model = language_id.fit(docs.where(~held_out("doc_id")))
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), language_id.language("text", model, spark).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out quarter."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(~held_out("doc_id"))
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to normalised WARC archives, as read back from them."""
    archives = warc.archive_pages(read(spark, root, "pages"), run_folder(spark, "page_archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"),
    )


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to.

    ``rank_file`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    pieces = bpe.load_ranks(rank_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = read(spark, root, "documents").select("doc_id", bpe.round_trip("text", pieces, spark).alias("tokens"))
    return docs.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = read(spark, root, "pages")
    return pages.select("page_id", "url", html_text.article_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counted = quality.text_counts(read(spark, root, "documents")).select("doc_id", "lang", "source", "counts")
    judged = quality.with_verdict(stored(counted, run_folder(spark, "document_quality"), "counts"))
    return judged.select(
        "doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.base_failed().alias("base_failed"), "kept",
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    terms = stored(personal_data.revealing_terms(docs), run_folder(spark, "personal_data"), "terms")
    found = personal_data.with_all_spans(docs, terms)
    kinds = list(personal_data.PATTERNS)
    return found.select(
        "doc_id", *[personal_data.count_of("spans", k).alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.listed("spans", kinds), 256).alias("base_sha256"), personal_data.listed("spans").alias("spans"),
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in every document, with its family."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return licences.notices(docs, licences.fit(docs))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies and near copies among all documents, by runs of three words and a similarity of 0.85."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    made = fill_in_middle.with_examples(read(spark, root, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("example.form"), F.col("example.output"))
    return made.select(
        "doc_id", F.col("example.units").alias("n"), "example.form", "example.prefix_chars", "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(read(spark, root, "documents"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.with_draws(stored(docs, run_folder(spark, "document_mix"), "sizes"))
    taken = F.aggregate("mix.draws", F.lit(0).cast("long"), lambda total, draw: total + draw.words)
    return mix.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"))
