"""Prepare a document corpus for training a language model.

Five stages follow one another, each on what the one before kept: toxic documents go, then
those in no language, then all but one of each group of near duplicates,
then those that contain benchmark passages; the last stage mixes the sources that remain to
their target weights.

What a stage decides holds for the rows with that ``doc_id`` and text, so rows whose id is
null or repeated are judged by their own texts.  Every stage makes an empty table of an
empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import read_corpus, stored
from courtside.llm.decontamination import contamination_of
from courtside.llm.languages import UNDETERMINED, fit_languages, identify_languages
from courtside.llm.mixing import mixed_documents
from courtside.llm.simhash import near_duplicates
from courtside.llm.terms import held_out
from courtside.llm.toxicity import THRESHOLD, toxicity_of

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


# Names a row by id and text while a stage decides about it.
KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows with rejected keys.

    The keys are stored first: Spark then knows their size, and broadcasts them or shuffles.
    """
    return _keyed(docs).join(stored(rejected.select(KEY), "rejected"), KEY, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts go whose toxicity score, learned from the ``labels`` table, reaches the threshold."""
    scores = toxicity_of(_keyed(docs), read_corpus(spark, data_dir, "labels"), KEY)
    return _without(docs, scores.where(F.col("score") >= THRESHOLD))


def drop_without_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts go that are null, have no letter or fit none of the languages that ``lang`` names.

    A text fits none when its n-grams are less than half as far from random letters as those
    of the usual labelled text that the language model has not learned from.  Without labels
    to learn from or to measure by, only null and letterless texts go.
    """
    known = F.col("lang").isNotNull() & held_out("doc_id", 4, 2)
    learn = docs.where(~held_out("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), "text", "lang")
    row = F.struct(KEY, known.alias("known")).alias("row")
    found = stored(identify_languages(_keyed(docs).select(row, "text"), fit_languages(learn), "row")
                   .select("row.*", "lang_pred", "fit"), "languages")
    usual = found.where(F.col("known") & (F.col("lang_pred") != UNDETERMINED)).agg(F.percentile_approx("fit", 0.5)).head()[0]
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    return with_letters if usual is None else _without(with_letters, found.where(F.col("fit") < usual / 2))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row stays of each group: the one with the smallest id, or any if all ids are null."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    found = near_duplicates(_keyed(docs).select(row.alias("row"), "text"), "row")
    found = stored(found.select(F.col(f"row.{KEY}").alias(KEY), (F.col(f"row.{KEY}") == F.col(f"component_id.{KEY}")).alias("first")),
                   "near-duplicates")
    # Rows equal in id and text share a key; only they have to be brought together.
    repeated = stored(found.where("first").groupBy(KEY).count().where("count > 1").select(KEY), "repeated-rows")
    kept = _without(docs, found.where("not first").select(KEY).union(repeated))
    if repeated.isEmpty():
        return kept
    return kept.union(_keyed(docs).join(repeated, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts go of which a twentieth or more is found in the ``benchmark`` table."""
    found = contamination_of(_keyed(docs), read_corpus(spark, data_dir, "benchmark"), KEY)
    return _without(docs, found.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix; ``copies`` says how often training repeats each."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and read again."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
