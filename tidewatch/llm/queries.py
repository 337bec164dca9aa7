"""Standard runs of the training-data operators, each a function of (spark, data_dir).

Every run covers its whole table and returns one row for each document, page,
vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (divergence, embedding_dedup, filter_audit, html_text, packing, quality_model, quality_rules,
                           run_index, sentencepieces, sharding, simhash, suffix_tree_lm, url_templates)
from tidewatch.llm.words import short_batches
from tidewatch.operators.joins import materialize
from tidewatch.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of near-equal bytes, equal texts together."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return shards.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by fixed rule or learned path template."""
    return url_templates.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the CRC-32 of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    parts = sentencepieces.encode(read_table(spark, data_dir, "documents"), model)
    return parts.select(F.col("id").alias("doc_id"), "part", "ids",
                        F.crc32(sentencepieces.decode(model).cast("binary")).alias("decoded_crc32"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of 2048-token sequences that hold every document once."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "padding")


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page, laid out in lines."""
    return short_batches(read_table(spark, data_dir, "pages")).select("page_id", html_text.visible_text("html").alias("text"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six of seven folds."""
    scores = suffix_tree_lm.score_documents(read_table(spark, data_dir, "documents"), fold(7) != 2)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two of three folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = quality_model.train(docs, labels.where(fold(3) != 1))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), quality_model.score(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def count_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts of every document, stored."""
    docs = read_table(spark, data_dir, "documents")
    return materialize(docs.select("doc_id", "lang", quality_rules.text_counts().alias("counts")), "counts")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    counted = count_texts(spark, data_dir)
    cutoffs = quality_rules.fit_cutoffs(counted, read_table(spark, data_dir, "labels"))
    return quality_rules.add_cutoff(counted, cutoffs).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", quality_rules.base_failed(F.col("counts")).alias("base_failed"),
        quality_rules.passes(F.col("counts"), F.col("cutoff")).alias("kept"),
        quality_rules.severity(F.col("counts")).alias("severity"), "cutoff")


def report_rule_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's cutoff of the quality rules, with the labelled good texts that it rejects."""
    counted, labels = count_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    return quality_rules.cutoff_report(counted, labels, quality_rules.fit_cutoffs(counted, labels)).withColumnRenamed(
        "stratum", "lang")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    found = embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    kept = run_index.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in word use, and the words that set each one apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes, by language, at every step of every order."""
    return filter_audit.audit_orders(filter_audit.count_failures(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
