"""The whole pipeline over documents enough to learn toxicity from, and each stage on rows with nulls and repeats."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_passages, drop_near_duplicates, drop_toxic, drop_without_language, run


def test_pipeline_keeps_a_mix_of_clean_documents(spark, test_data_root):
    docs = spark.read.parquet(f"{test_data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{test_data_root}/sf0.1/labels.parquet")
    kept = run(spark, f"{test_data_root}/sf0.1")
    assert kept.columns == [*docs.columns, "copies"]
    ids = {r.doc_id for r in kept.collect()}
    assert 20 < len(ids) < docs.count()
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(ids & toxic) <= 0.2 * len(toxic)


def test_stages_take_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in STAGES:
        kept = stage(spark, docs, odd)
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark, test_data_root):
    folder = f"{test_data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    for stage in (drop_toxic, drop_benchmark_passages):
        gone = docs.count() - stage(spark, docs, folder).count()
        both = docs.union(nameless)
        assert gone > 0 and both.count() - stage(spark, both, folder).count() == 2 * gone, stage


def test_one_row_stays_of_each_group_of_copies(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, "another text"), (4, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (3, c), (3, "another text")], key=str)


def test_letters_in_no_language_go_and_clean_texts_stay(spark, test_data_root):
    """Random letters, made up for this test, beside documents of which a third have lost their label."""
    rng = random.Random(8)
    docs = spark.read.parquet(f"{test_data_root}/sf0.01/documents.parquet")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    junk = [(10**6 + i, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n))) for i, n in enumerate([30, 80, 2000] * 20)]
    mixed = docs.unionByName(spark.createDataFrame(junk, "doc_id long, text string"), allowMissingColumns=True)
    kept = {r.doc_id for r in drop_without_language(spark, mixed, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, "1 2 3 !", None), (3, None, None), (None, "слово", None), (None, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in drop_without_language(spark, docs, "").collect()} == {"some words", "слово"}
