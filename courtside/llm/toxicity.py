"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the score adds the dot product of the
vectors of each pair of terms in a text.  An insult beside the name of a group can so
count for more than the two terms alone, which a linear model cannot express.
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

RULE = TermRule(prefixes=(3, 4, 5, 6))
# Learning reads at most this many labelled texts, picked by a hash of their ids.
SAMPLE_ROWS = 12_000
THRESHOLD = 0.7


@dataclass
class FactorizationMachine:
    """``terms`` are the hash buckets the model knows; row i of the others belongs to terms[i]."""

    terms: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margin(self, row: np.ndarray, slot: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of n texts given as (row, slot) pairs, and their summed vectors."""
        vectors = self.factors[slot]
        summed = np.stack([np.bincount(row, v, n) for v in vectors.T], 1)
        own = np.bincount(row, (vectors ** 2).sum(1), n)
        linear = np.bincount(row, self.weight[slot], n)
        return self.bias + linear + 0.5 * ((summed ** 2).sum(1) - own), summed


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(data: LabelledTerms, rank: int = 4, steps: int = 1200, batch: int = 256,
                rate: float = 0.1, decay: float = 2e-4, seed: int = 7) -> FactorizationMachine:
    """Minimise log loss by AdaGrad; without any labelled text every score is 0.5.

    The number of steps is fixed, so a small sample is learned as thoroughly as a large one.
    """
    rng = np.random.default_rng(seed)
    size, n = len(data.buckets), len(data.labels)
    model = FactorizationMachine(data.buckets, 0.0, np.zeros(size), rng.normal(0, 0.05, (size, rank)))
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, rank), 1e-6), 1e-6
    for _ in range(-(-steps * batch // max(n, batch)) if n else 0):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            picked = order[at:at + batch]
            row, slot = data.rows(picked)
            margin, summed = model.margin(row, slot, len(picked))
            error = (_sigmoid(margin) - (data.labels[picked] > 0)) / len(picked)
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
            used, place = np.unique(slot, return_inverse=True)
            step = np.bincount(place, error[row], len(used)) + decay * model.weight[used]
            seen_w[used] += step ** 2
            model.weight[used] -= rate * step / np.sqrt(seen_w[used])
            pull = error[row, None] * (summed[row] - model.factors[slot])
            step = np.stack([np.bincount(place, p, len(used)) for p in pull.T], 1)
            step += decay * model.factors[used]
            seen_v[used] += step ** 2
            model.factors[used] -= rate * step / np.sqrt(seen_v[used])
    return model


def fit_toxicity(texts: DataFrame, labels: DataFrame, rule: TermRule = RULE, max_terms: int = 1024,
                 sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Learn from ``texts`` (id, text) and ``labels`` (id, label 0 or 1).

    Null ids and labels are left out; of repeated labels of one id the greatest counts.
    """
    fit = lambda batches: pickle.dumps(fit_machine(labelled_terms(batches, max_terms, min_texts=3)))
    return pickle.loads(fit_once(labelled_sample(texts, labels, sample_rows), rule, fit))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text", rule: TermRule = RULE) -> DataFrame:
    """One row (id, score) per row of ``docs``, scored on its whole text.

    Null and empty texts have no terms and get the model's base rate; repeated rows get
    equal scores; an empty table gives an empty one.
    """
    def score(batches):
        slots = np.full(1 << HASH_BITS, -1, np.int32)
        slots[model.terms] = np.arange(len(model.terms))
        for piece in bounded_slices(batches, "text"):
            text, bucket = hashed_terms(*text_bytes(piece, "text"), rule)
            slot = slots[bucket]
            text, slot = unique_pairs(text[slot >= 0], slot[slot >= 0], 1 << HASH_BITS)
            margin, _ = model.margin(text, slot, piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(_sigmoid(margin))],
                                             ["id", "score"])

    rows = id_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def toxicity_of(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Learn from the labelled documents outside the held-out third, then score all.

    Labels go by ``doc_id``; ``id_col`` names the rows of the result.
    """
    learn = labels.where(~held_out("doc_id", 3, 1)).select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = fit_toxicity(id_text(docs, "doc_id", "text"), learn)
    return score_toxicity(docs, model, id_col)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the flag that filters use at ``THRESHOLD``."""
    scores = toxicity_of(read_corpus(spark, data_dir, "documents"),
                         read_corpus(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
