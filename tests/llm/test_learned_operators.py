"""Operators that learn from data: accuracy on rows kept apart, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from sheetflow.llm import jobs, language, quality, toxicity


def accuracy(rows, labels, label):
    joined = rows.where("held_out").join(labels.where(f"{label} IS NOT NULL"), "doc_id")
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return spark.read.parquet(f"{sf001}/labels.parquet")


def test_quality_on_held_out_rows(spark, sf001, labels):
    rows = jobs.quality_job(spark, sf001).cache()
    assert accuracy(rows, labels, "quality") > 0.93
    assert rows.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_toxicity_on_held_out_rows(spark, sf001, labels):
    rows = jobs.toxicity_job(spark, sf001).cache()
    assert accuracy(rows, labels, "toxic") > 0.93
    assert rows.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 9.0), (2, None, 9.0), (None, "", 9.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, none))
    assert [r.score for r in scored.collect()] == pytest.approx([0.5] * 3)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, none))
    assert [r.score for r in scored.collect()] == pytest.approx([0.5] * 3)


def test_second_person_and_disguise_features():
    # Made-up insults.
    found = dict(zip(toxicity.FEATURES, toxicity.dense_features("You are a b4dword, badword!", frozenset({"badword"})), strict=True))
    assert found["word_density"] > 0 and found["disguised_hits"] > 0 and found["person_proximity"] > 0
    assert toxicity.dense_features(None, frozenset()) == [0.0] * len(toxicity.FEATURES)


def test_language_evidence(spark):
    draw = random.Random(2)
    sounds = {"en": ["th", "ing", "ea", "wh", "ou"], "de": ["sch", "ung", "ei", "pf", "tz"]}

    def text(code, n=60):
        return " ".join("".join(draw.choices(sounds[code], k=3)) for _ in range(n))

    rows = [(f"http://{c}{i % 3}.example.{'com' if c == 'en' else 'de'}/{i}", f"<html lang='{c}'><p>{text(c)}</p></html>")
            for i in range(40) for c in sounds]
    rows += [("https://de0.example.de/short", "<html><p>tz</p></html>"), ("http://en1.example.com/w", f"<HTML lang=en-US>{text('de')}"),
             (None, "<p>漢字漢字漢字漢字漢字漢字漢字漢字漢字漢字漢字漢字</p>"), ("nonsense", None), ("http://en1.example.com/e", "<html lang='en'></html>")]
    pages = language.page_evidence(spark.createDataFrame(rows, "url string, html string"))
    found = {r.url: r for r in language.identify_languages(pages, language.train_text_model(pages)).collect()}
    assert all(found[u].language == ("en" if "/en" in u else "de") and found[u].accepted for u, _ in rows[:80])
    assert found["https://de0.example.de/short"].language == "de"  # by its host and suffix
    assert found["http://en1.example.com/w"].language == "de"  # a wrong declaration
    assert not found[None].accepted and not found["nonsense"].accepted and not found["http://en1.example.com/e"].accepted


def test_rare_languages_are_learnt(spark):
    draw = random.Random(4)
    sounds = {"en": ["th", "ing", "ea", "wh", "ou"], "de": ["sch", "ung", "ei", "pf", "tz"], "fi": ["yy", "kk", "ää", "uo", "lla"]}
    many = {"en": 200, "de": 30, "fi": 2}
    rows = [(code, " ".join("".join(draw.choices(sounds[code], k=3)) for _ in range(60)), code, "web")
            for code, n in many.items() for _ in range(n)]
    rows.append(("fi", " ".join("".join(draw.choices(sounds["fi"], k=3)) for _ in range(60)), None, "web"))
    docs = language.document_evidence(spark.createDataFrame(rows, "want string, text string, lang string, source string"))
    docs = docs.withColumns({"of_host": F.lit("x"), "best": F.lit("x"), "text_en": F.lit("x"), "passed": F.lit("x")})
    found = language.identify_languages(docs, language.train_text_model(docs)).collect()
    assert len(found) == len(rows) and all(r.language == r.want and r.accepted and r.of_host == r.text_en == "x" for r in found)
