"""Prepare a document table for training: each stage reads what the one before it kept.

``STAGES`` lists (name, function); a function takes (spark, docs, tables_dir) and returns a DataFrame,
which ``run`` writes to the shared checkpoint folder and reads again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm import decontamination, language, near_duplicates, packing, repeats
from sheetflow.llm.common import store, table
from sheetflow.llm.jobs import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the evidence settles, and those in a language that no declaration taught.

    Texts without letters go, and those that known languages explain about equally well.
    """
    evidence = language.document_evidence(docs)
    found = language.identify_languages(evidence, language.train_text_model(evidence), keep_text=True)
    unlearnt = (F.col("language") == language.UNKNOWN) & F.regexp_like("text", F.lit(r"\p{L}"))
    return found.where(F.col("accepted") | unlearnt).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.find_near_duplicates(docs).where("is_first").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; those made of nothing else go.

    A character that a cut runs through is dropped.
    """
    left = repeats.remove_repeats(docs, whole_characters=True)
    left = left.withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 OR trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontamination.remove_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences of 2,048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1).drop("ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
