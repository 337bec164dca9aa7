"""Corpus preparation: from raw documents to packed token sequences.

Each stage takes (spark, docs, data_dir), where docs has the columns of the
documents table, and returns what it keeps; the last one returns the pieces of
token sequences. Stages are joined by Parquet tables in the shared checkpoint
folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import packing, quality_model, quality_rules, simhash
from tidewatch.llm.queries import tokenizer_file
from tidewatch.operators.joins import materialize
from tidewatch.sources.tables import read_table


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on all labelled documents."""
    row = F.struct(*docs.columns).alias("row")
    # Counting is the costly part: done once, and stored beside the rows so that no join brings them together.
    counted = materialize(docs.select(row, quality_rules.text_counts().alias("counts")), "counts")
    cutoffs = quality_rules.fit_cutoffs(counted.select("row.doc_id", "row.lang", "counts"),
                                        read_table(spark, data_dir, "labels"))
    judged = quality_rules.add_cutoff(counted, cutoffs, "row.lang")
    return judged.where(quality_rules.passes(F.col("counts"), F.col("cutoff"))).select("row.*")


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more.

    It learns from the whole documents table: hardly any bad example is left
    among the documents that passed the rules.
    """
    weights = quality_model.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(quality_model.score(docs, weights) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", classify),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
