"""Quality grades from ordinal cumulative-link regression over hashed terms.

One set of term weights gives every text a position on a line; ordered thresholds cut
the line into grades.  P(grade > k) is the logistic of the position minus threshold k,
which yields an expected grade for ranking and a tail probability for selection.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, read_corpus, text_bytes
from courtside.llm.terms import (HASH_BITS, LabelledTerms, TermRule, fit_once, hashed_terms,
                                 held_out, id_text, labelled_sample, labelled_terms, unique_pairs)

# Junk shows in symbols stuck to words, table bars and repeated words, so punctuation counts.
RULE = TermRule(letters_only=False, prefixes=(3, 4, 5, 6), suffixes=(1, 2, 3), repeats=True)
# Learning reads at most this many rated texts, picked by a hash of their ids.
SAMPLE_ROWS = 12_000


@dataclass
class CumulativeLink:
    """``thresholds`` ascend; grade k lies between thresholds k - 1 and k."""

    terms: np.ndarray
    weight: np.ndarray
    thresholds: np.ndarray

    def position(self, row: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(row, self.weight[slot], n)

    def tails(self, position: np.ndarray) -> np.ndarray:
        """P(grade > k) for every text and threshold k."""
        return _sigmoid(position[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(data: LabelledTerms, grades: int, epochs: int = 25, batch: int = 256,
                rate: float = 0.1, decay: float = 2e-4, seed: int = 7) -> CumulativeLink:
    """Maximise the likelihood of the observed grades by AdaGrad.

    The gaps between thresholds are learned as logarithms, which keeps them ordered.
    """
    rng = np.random.default_rng(seed)
    n, size = len(data.labels), len(data.buckets)
    weight, seen_w = np.zeros(size), np.full(size, 1e-6)
    above = np.array([(data.labels > k).mean() if n else 0.5 for k in range(grades - 1)])
    start = -np.log(np.clip(above, 1e-3, 1 - 1e-3) / np.clip(1 - above, 1e-3, 1 - 1e-3))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    seen_t = np.full(grades - 1, 1e-6)

    def cuts() -> np.ndarray:
        return np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))

    for _ in range(epochs if n else 0):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            picked = order[at:at + batch]
            row, slot = data.rows(picked)
            grade = data.labels[picked]
            position = np.bincount(row, weight[slot], len(picked))
            edges = np.concatenate([[-np.inf], cuts(), [np.inf]])
            low, high = (_sigmoid(np.clip(edges[grade + k] - position, -30, 30)) for k in (0, 1))
            low[grade == 0], high[grade == grades - 1] = 0, 1
            chance = np.maximum(high - low, 1e-9) * len(picked)
            d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
            used, place = np.unique(slot, return_inverse=True)
            step = np.bincount(place, (d_high - d_low)[row], len(used)) + decay * weight[used]
            seen_w[used] += step ** 2
            weight[used] -= rate * step / np.sqrt(seen_w[used])
            d_cut = (np.bincount(grade, d_low, grades + 1) - np.bincount(grade + 1, d_high, grades + 1))[1:grades]
            step = np.cumsum(d_cut[::-1])[::-1] * np.concatenate([[1], np.exp(shape[1:])])
            seen_t += step ** 2
            shape -= rate * step / np.sqrt(seen_t)
    return CumulativeLink(data.buckets, weight, cuts())


def fit_quality(texts: DataFrame, ratings: DataFrame, grades: int, rule: TermRule = RULE,
                max_terms: int = 4096, sample_rows: int = SAMPLE_ROWS) -> CumulativeLink:
    """Learn from ``texts`` (id, text) and ``ratings`` (id, label), labels 0 to grades - 1.

    Null ids and ratings are left out; of repeated ratings of one id the greatest counts.
    """
    fit = lambda batches: pickle.dumps(fit_ordinal(labelled_terms(batches, max_terms), grades))
    return pickle.loads(fit_once(labelled_sample(texts, ratings, sample_rows), rule, fit))


def grade_quality(docs: DataFrame, model: CumulativeLink, at_least: int = 1, id_col: str = "doc_id",
                  text_col: str = "text", rule: TermRule = RULE) -> DataFrame:
    """One row (id, expected_grade, tail_probability) per row of ``docs``, over whole texts.

    The tail probability is that of a grade of ``at_least`` or better.  Null and empty
    texts have no terms and get the thresholds' base rates; repeated rows get equal
    grades; an empty table gives an empty one.
    """
    def grade(batches):
        slots = np.full(1 << HASH_BITS, -1, np.int32)
        slots[model.terms] = np.arange(len(model.terms))
        for piece in bounded_slices(batches, "text"):
            text, bucket = hashed_terms(*text_bytes(piece, "text"), rule)
            slot = slots[bucket]
            text, slot = unique_pairs(text[slot >= 0], slot[slot >= 0], 1 << HASH_BITS)
            tails = model.tails(model.position(text, slot, piece.num_rows))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(tails.sum(1)), pa.array(tails[:, at_least - 1].copy())],
                ["id", "expected_grade", "tail_probability"])

    rows = id_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(grade, f"id {kind}, expected_grade double, tail_probability double")
            .withColumnRenamed("id", id_col))


def run_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: 0 junk, 1 usable but toxic, 2 good.

    ``selected`` marks documents that are likelier usable than junk.  A third of the rated
    documents is held out from learning.
    """
    docs, labels = (read_corpus(spark, data_dir, t) for t in ("documents", "labels"))
    ratings = labels.where(~held_out("doc_id", 3, 1)).select(
        F.col("doc_id").alias("id"),
        F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("label"))
    model = fit_quality(id_text(docs, "doc_id", "text"), ratings, grades=3)
    return grade_quality(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "expected_grade", "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("selected"))
