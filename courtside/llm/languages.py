"""Languages of a text and their shares, inferred as a mixture.

A text is cut into short segments.  Each language gives a segment a likelihood from its
n-gram frequencies; expectation-maximisation finds the shares of the languages that
explain all segments best.  Languages are dropped one by one while the likelihood, less
a penalty for each language kept, does not fall.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, read_corpus, stored, text_bytes
from courtside.llm.terms import held_out

TABLE_BITS = 16
SEGMENT = 24
# Learning reads at most this many texts of each language, picked by a hash of their ids.
SAMPLE_PER_LANGUAGE = 1_500
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Byte to lower-cased letter byte; everything in ASCII that is no letter becomes a space."""
    table = np.full(256, 32, np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The hash bucket of the three bytes that end at each byte."""
    symbol = _letters()[data]
    mixed = symbol * np.uint32(0x9E3779B1)
    mixed[1:] += symbol[:-1] * np.uint32(0x85EBCA77)
    mixed[2:] += symbol[:-2] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TABLE_BITS)


@dataclass
class LanguageModel:
    """``log_chance[b, i]`` is the log probability of n-gram bucket b in ``names[i]``."""

    names: list[str]
    log_chance: np.ndarray

    def range_of_fit(self) -> tuple[float, np.ndarray]:
        """Mean log probability of an n-gram in evenly random text, and in text of each language."""
        return float(self.log_chance.mean()), (np.exp(self.log_chance) * self.log_chance).sum(0)


def infer_shares(log_like: np.ndarray, text: np.ndarray, n: int, steps: int = 8,
                 penalty: float = 3.0) -> np.ndarray:
    """Language shares of n texts from segment log-likelihoods; ``text`` ascends.

    A text without segments gets shares of 0.
    """
    languages = log_like.shape[1] if log_like.ndim == 2 else 0
    shares = np.zeros((n, languages))
    if not len(text) or not languages:
        return shares
    present, first, of = np.unique(text, return_index=True, return_inverse=True)
    peak = log_like.max(1)
    like = np.exp(log_like - peak[:, None]) + 1e-12
    count = np.diff(np.append(first, len(text)))

    def fit(kept: np.ndarray, first: np.ndarray, of: np.ndarray, like: np.ndarray,
            count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = kept / kept.sum(1, keepdims=True)
        for _ in range(steps):
            joint = share[of] * like
            joint /= joint.sum(1, keepdims=True)
            share = np.add.reduceat(joint, first, axis=0) / count[:, None]
        total = np.add.reduceat(np.log((share[of] * like).sum(1)), first)
        return share, total - penalty * kept.sum(1)

    kept = np.ones((len(present), languages), bool)
    best, value = fit(kept, first, of, like, count)
    active = np.arange(len(present))
    while languages > 1 and len(active):
        trial = kept[active].copy()
        trial[np.arange(len(active)), np.where(trial, best[active], np.inf).argmin(1)] = False
        number = np.full(len(present), -1)
        number[active] = np.arange(len(active))
        rows = number[of] >= 0
        size = count[active]
        share, reached = fit(trial, np.cumsum(size) - size, number[of[rows]], like[rows], size)
        better = reached >= value[active]
        active = active[better]
        best[active], value[active], kept[active] = share[better], reached[better], trial[better]
        active = active[kept[active].sum(1) > 1]
    shares[present] = best
    return shares


def fit_languages(texts: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram frequencies from ``texts`` (id, text, lang); null texts or languages are left out.

    The frequencies, one table of fixed size per language, are counted in parallel.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    named = texts.where("lang is not null and id is not null").select("id", "lang")
    # A share of the hashes slightly above what is needed leaves no task more than that to sort.
    wanted = per_language + 10 * per_language ** 0.5
    # Stored, the counts have a known size: they are broadcast, and no language's rows have to meet.
    sizes = stored(named.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "language-sizes")
    share = F.xxhash64("id").cast("double") / 2.0 ** 64 + 0.5
    picked = (named.join(sizes, "lang").where(share * F.col("rows") <= wanted).select("id", "lang")
              .withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= per_language).select("id").distinct())
    sample = texts.where("lang is not null and text is not null").join(F.broadcast(picked), "id")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for piece in bounded_slices(batches, "text"):
            data, offsets = text_bytes(piece, "text")
            bucket = gram_buckets(data)
            for lang, a, b in zip(piece.column("lang").to_pylist(), offsets, offsets[1:]):
                total = totals.setdefault(lang, np.zeros(1 << TABLE_BITS, np.int64))
                total += np.bincount(bucket[a:b], minlength=1 << TABLE_BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": total[used]})

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))

    def build(batches):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pandas()
            bucket, n = (batch.column(c).to_numpy() for c in ("bucket", "n"))
            for lang, rows in langs.groupby(langs).indices.items():
                tables.setdefault(lang, np.zeros(1 << TABLE_BITS))[bucket[rows]] = n[rows]
        names = sorted(tables)
        table = np.stack([tables[x] for x in names], 1) + 0.1 if names else np.zeros((1 << TABLE_BITS, 0))
        model = LanguageModel(names, np.log(table / table.sum(0)).astype(np.float32))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    found = counts.repartition(1).mapInArrow(build, "model binary").head()
    return pickle.loads(bytes(found[0])) if found else LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row (id, lang_pred, score, shares, fit) per row of ``docs``, over whole texts.

    ``lang_pred`` has the largest share, ``score`` is that share, and ``shares`` maps the
    languages found to their shares.  ``fit`` tells how likely the text's n-grams are in its
    best languages: about 1 for usual text, about 0 for random letters.  A text that is null or has no letter is ``und`` with
    score 0, as is every text when the model knows no language.  Ties go to the language
    that sorts first.  Repeated rows get equal results; an empty table gives an empty one.
    """
    def identify(batches):
        for piece in bounded_slices(batches, "text"):
            data, offsets = text_bytes(piece, "text")
            spoken = piece.column("spoken").to_numpy(zero_copy_only=False).astype(bool)
            sizes = np.diff(offsets)
            segments = -(-sizes // SEGMENT)
            text = np.repeat(np.arange(len(sizes)), segments)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
            first = offsets[text] + nth * SEGMENT
            grams = model.log_chance[gram_buckets(data)]
            like = np.add.reduceat(grams, first, axis=0).astype(np.float64) if len(first) else grams
            shares = infer_shares(like, text, len(sizes))
            fit = np.zeros(len(sizes))
            if model.names and len(first):
                random, usual = model.range_of_fit()
                gained = like - random * np.minimum(SEGMENT, offsets[text + 1] - first)[:, None]
                fit = np.bincount(text, gained.max(1), len(sizes)) / np.maximum(sizes, 1) / (usual.max() - random)
            known = spoken & (shares.sum(1) > 0) if model.names else np.zeros(len(sizes), bool)
            top = shares.argmax(1) if model.names else np.zeros(len(sizes), int)
            yield pa.RecordBatch.from_arrays([
                piece.column("id"),
                pa.array([model.names[i] if ok else UNDETERMINED for i, ok in zip(top, known)], pa.string()),
                pa.array([min(1.0, float(s[i])) if ok else 0.0 for s, i, ok in zip(shares, top, known)], pa.float64()),
                pa.array([{m: float(x) for m, x in zip(model.names, s) if x > 0} if ok else {}
                          for s, ok in zip(shares, known)], pa.map_(pa.string(), pa.float64())),
                pa.array(np.where(known, fit, 0.0)),
            ], ["id", "lang_pred", "score", "shares", "fit"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("spoken"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double, shares map<string,double>, fit double")
            .withColumnRenamed("id", id_col))


def languages_of(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents that name their language, then identify all."""
    learn = docs.where(~held_out("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), "text", "lang")
    return identify_languages(docs, fit_languages(learn))


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, with its share and those of the others found."""
    return languages_of(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "shares")
