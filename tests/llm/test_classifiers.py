"""Toxicity, quality and language models on small made-up corpora, and on odd rows."""

import random

from pyspark.sql import functions as F

from courtside.llm import languages, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, "12 !? 3"), (None, "red blue"), (9003, "12 !? 3")]


def test_pairs_of_terms_count_for_more_than_the_terms(spark):
    """A text is marked only where two harmless words meet, which no sum of weights can tell."""
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice("klmnop") * 3 for _ in range(5)] + ["red"] * a + ["blue"] * b
        rows.append((i, " ".join(rng.sample(words, len(words))), int(a == b)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 2000], "id long, label int")
    model = toxicity.fit_toxicity(docs.withColumnRenamed("doc_id", "id"), labels)
    got = [(r.doc_id, r.score) for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for _, s in got)
    label = {i: y for i, _, y in rows}
    assert sum((s > 0.5) == label[i] for i, s in got if i in range(2000, 3000)) > 950


def test_grades_are_ordered(spark):
    rows = [(i, " ".join(["bad"] * (i % 3 == 0) + ["good"] * (i % 3 == 2) + [f"w{i % 7}"])) for i in range(900)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    ratings = spark.range(600).select("id", (F.col("id") % 3).cast("int").alias("label"))
    model = quality.fit_quality(docs.withColumnRenamed("doc_id", "id"), ratings, grades=3)
    assert model.thresholds[0] < model.thresholds[1]
    got = {r.doc_id: r for r in quality.grade_quality(docs, model).collect()}
    assert all(round(got[i].expected_grade) == i % 3 for i in range(600, 900))
    assert got[900 - 3].tail_probability < 0.5 < got[899].tail_probability


def test_mixed_languages_and_empty_models(spark):
    parts = {"en": "the thing that they were with and this ", "de": "der schein und nicht ein durch ich "}
    rows = [(i, parts["en" if i % 2 else "de"] * 5, "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, parts["en"] * 9 + parts["de"] * 5, None), *[(*r, None) for r in ODD]], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.withColumnRenamed("doc_id", "id"))
    got = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang in rows)
    assert got[60].lang_pred == "en" and 0.5 < got[60].score < 0.8 and set(got[60].shares) == {"en", "de"}
    assert {got[i].lang_pred for i in (9001, 9002, 9003)} == {"und"}
    nothing = languages.fit_languages(docs.limit(0).withColumnRenamed("doc_id", "id"))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}
