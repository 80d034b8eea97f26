"""Hashed terms of texts, and the choice of terms that tell labelled texts apart.

A term is a word, or the first few bytes of a longer word, so that inflected forms
share a term.  Terms are hashed for a whole slice of texts at once: with prefix sums
of ``byte * P**position``, the hash of any span is one subtraction and one product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, text_bytes

HASH_BITS = 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WRAP = (1 << 64) - 1


@dataclass(frozen=True)
class TermRule:
    """What counts as a term.

    ``letters_only`` takes ASCII punctuation for separators; otherwise only white space
    separates words.  ``prefixes`` and ``suffixes`` are byte lengths.  ``repeats`` adds
    one term for a word that directly follows itself.
    """

    letters_only: bool = True
    prefixes: tuple[int, ...] = ()
    suffixes: tuple[int, ...] = ()
    repeats: bool = False

    def symbols(self) -> np.ndarray:
        """Byte to lower-cased symbol, 0 for a separator."""
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        if self.letters_only:
            word = [c for c in range(128) if chr(c).isalnum()]
            table[[c for c in range(128) if c not in word]] = 0
        else:
            table[[0, 9, 10, 11, 12, 13, 32]] = 0
        return table


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse modulo 2**64."""
    def series(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def hashed_terms(data: np.ndarray, offsets: np.ndarray,
                 rule: TermRule) -> tuple[np.ndarray, np.ndarray]:
    """The text index and the bucket of every term, in no order and with repeats."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = rule.symbols()[data]
    word = symbol != 0
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    before = np.concatenate([[False], word[:-1]])
    after = np.concatenate([word[1:], [False]])
    start = np.flatnonzero(word & (~before | head[:-1]))
    stop = np.flatnonzero(word & (~after | head[1:])) + 1
    power, inverse = powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(symbol * power[:len(data)], out=total[1:])
    text = np.searchsorted(offsets, start, side="right") - 1
    length = stop - start

    def hashes(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
        mixed = ((total[b] - total[a]) * inverse[a] + np.uint64(kind)) * _MIX
        return ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(64 - HASH_BITS)

    whole = hashes(start, stop, 0)
    texts, buckets = [text], [whole]
    for k in rule.prefixes:
        longer = length > k
        texts.append(text[longer])
        buckets.append(hashes(start[longer], start[longer] + k, k))
    for k in rule.suffixes:
        longer = length > k
        texts.append(text[longer])
        buckets.append(hashes(stop[longer] - k, stop[longer], 64 + k))
    if rule.repeats and len(whole) > 1:
        again = (whole[1:] == whole[:-1]) & (text[1:] == text[:-1])
        texts.append(text[1:][again])
        buckets.append(np.zeros(int(again.sum()), np.uint64))
    return np.concatenate(texts), np.concatenate(buckets).astype(np.int64)


def unique_pairs(text: np.ndarray, value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text * size + value)
    return pairs // size, pairs % size


@dataclass
class LabelledTerms:
    """Labelled texts as rows of sorted term slots; ``first`` has each text's first slot."""

    buckets: np.ndarray
    first: np.ndarray
    slots: np.ndarray
    labels: np.ndarray

    def rows(self, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers within ``picked`` and slots of the picked texts."""
        sizes = self.first[picked + 1] - self.first[picked]
        row = np.repeat(np.arange(len(picked)), sizes)
        skip = np.repeat(self.first[picked] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return row, self.slots[np.arange(len(row)) + skip]


def labelled_terms(batches, max_terms: int, min_texts: int = 5) -> LabelledTerms:
    """Keep the terms whose share of texts differs most between labels, measured in
    standard errors; rows hold ``label`` and ``terms``."""
    labels, sizes, parts = [], [], []
    for batch in batches:
        terms = batch.column("terms")
        labels.append(batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64))
        sizes.append(terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        parts.append(terms.flatten().to_numpy(zero_copy_only=False).astype(np.int32))
    if not labels:
        empty = np.zeros(0, np.int64)
        return LabelledTerms(empty, np.zeros(1, np.int64), empty, empty)
    label, size, term = np.concatenate(labels), np.concatenate(sizes), np.concatenate(parts)
    of = np.repeat(np.arange(len(label)), size)
    count = np.bincount(term, minlength=1 << HASH_BITS)
    share = count / len(label)
    strength = np.zeros(1 << HASH_BITS)
    for value in np.unique(label):
        n = int((label == value).sum())
        with_label = np.bincount(term[label[of] == value], minlength=1 << HASH_BITS)
        error = np.sqrt(share * (1 - share) / n) + 1e-9
        strength = np.maximum(strength, np.abs(with_label / n - share) / error)
    strength[count < min_texts] = 0
    kept = np.sort(np.argsort(-strength, kind="stable")[:max_terms])
    kept = kept[strength[kept] > 0]
    slot = np.full(1 << HASH_BITS, -1)
    slot[kept] = np.arange(len(kept))
    known = slot[term] >= 0
    first = np.concatenate([[0], np.cumsum(np.bincount(of[known], minlength=len(label)))])
    return LabelledTerms(kept, first.astype(np.int64), slot[term[known]], label)


def term_rows(rule: TermRule):
    """A mapInArrow function from (label, text) to (label, terms): each text's distinct terms."""

    def extract(batches):
        for piece in bounded_slices(batches, "text"):
            text, bucket = unique_pairs(*hashed_terms(*text_bytes(piece, "text"), rule), 1 << HASH_BITS)
            ends = np.searchsorted(text, np.arange(piece.num_rows + 1))
            terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([piece.column("label").cast(pa.int32()), terms],
                                             ["label", "terms"])

    return extract


def labelled_sample(texts: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts, picked by a hash of the id.

    ``texts`` has id and text, ``labels`` id and label.  Only the picked ids, whose number
    is bounded, are broadcast; the texts are not shuffled.
    """
    picked = (labels.where("id is not null and label is not null")
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    return texts.join(F.broadcast(picked), "id").select("label", "text")


def fit_once(sample: DataFrame, rule: TermRule, fit) -> bytes:
    """Extract terms in parallel, fit in one task on the bounded sample, return the model."""

    def run(batches):
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit(batches)], pa.binary())})

    terms = sample.mapInArrow(term_rows(rule), "label int, terms array<int>")
    found = (terms.repartition(1).sortWithinPartitions(F.hash("terms"), "label")
             .mapInArrow(run, "model binary").head())
    # Spark starts no task for an empty sample.
    return bytes(found[0]) if found else fit([])


def id_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def held_out(id_col: str | Column, modulus: int, remainder: int) -> Column:
    """Whether a row is kept from learning: its id's CRC-32 has the given remainder."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder,
                      F.lit(False))
