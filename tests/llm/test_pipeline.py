"""The corpus pipeline over a table with nulls and repeated rows."""

import random

import corpus_pipeline


def test_stages_narrow_the_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.selectExpr("*").limit(3).selectExpr(
        "doc_id", "CAST(NULL AS STRING) text", "CAST(NULL AS STRING) lang", "source", "n_chars"))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        found = corpus_pipeline.store(stage(spark, docs, sf0001), f"test-{name}")
        if name == "packing":
            assert {r[0] for r in found.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}
            break
        assert found.columns == docs.columns and 0 < found.count() <= left
        docs, left = found, found.count()


def test_documents_without_declared_languages_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "doc_id", "text", "CAST(NULL AS STRING) lang", "source", "n_chars")
    empty = docs.limit(1).selectExpr("-1L doc_id", "'12 34' text", "lang", "source", "5L n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(empty), sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect())


def test_cuts_drop_only_the_characters_they_run_through(spark):
    # Replacement characters and passage are made up for the test; é, © and è share a byte at each end of it.
    passage = "".join(random.Random(6).choices("abcdefgh ", k=300)).replace(" ", "x")
    texts = ["Alone �.", f"one � é{passage}é end", f"two ©{passage}è stop"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: "Alone �.", 1: "one �  end", 2: "two  stop"}
