"""Runnable corpus jobs: each reads stored tables and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm import (decontamination, language, near_duplicates, outliers, packing, quality, repeats, sharding,
                           token_files, toxicity, whitening)
from sheetflow.llm.common import table
from sheetflow.llm.tokens import read_tokenizer
from sheetflow.session import scratch_path


def tokenizer_file(name: str) -> str:
    """A tokenizer's definition from the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by its distance from its language and source."""
    return outliers.judge_documents(table(spark, tables_dir, "documents"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document and every crawled page from all evidence on it.

    Documents carry a doc_id, pages a page_id.
    """
    none = F.lit(None).cast("long")
    docs = language.document_evidence(table(spark, tables_dir, "documents")).withColumn("page_id", none)
    pages = language.page_evidence(table(spark, tables_dir, "pages")).withColumn("doc_id", none)
    evidence = ["doc_id", "page_id", "text", "declared", "suffix", "host", "domain"]
    rows = docs.select(evidence).unionByName(pages.select(evidence))
    found = language.identify_languages(rows, language.train_text_model(language.document_evidence(docs)))
    return found.select("doc_id", "page_id", "declared", "language", "confidence", "accepted")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and how many documents it is linked to."""
    found = near_duplicates.find_near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("near_class").alias("class_id"), "n_links", "is_first")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """Which of ``folds`` evaluation folds a document belongs to, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model that never sees the labels of fold 2 of 4."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = quality.train_quality_model(docs, labels.where(_fold(4) != 2))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that never sees the labels of fold 0 of 5."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    return decontamination.contamination_report(table(spark, tables_dir, "documents"),
                                                table(spark, tables_dir, "benchmark"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each document as read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 ids."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=1).drop("ids")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes, equal texts together."""
    docs = table(spark, tables_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    dealt = sharding.assign_shards(docs.select("doc_id", "text", checksum.alias("text_crc32")), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings along their first 16 components, one row per vector and component."""
    vectors = table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    return whitening.whiten(vectors.select("vec_id", "embedding"), model) \
        .select("vec_id", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
