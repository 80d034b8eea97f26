"""Benchmark passages inside training documents, found by winnowing.

Texts become sequences of word numbers.  Of every ``WINDOW - GRAM + 1`` consecutive word
k-grams the one with the smallest hash is a fingerprint, so two texts that share
``WINDOW`` consecutive words always share a fingerprint there.  Every fingerprint that a
document has in common with the benchmark is extended to the windows around it, and only
full windows of equal words count.  A window that occurs often is kept and found once.  Items shorter than a window are matched whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, byte_texts, read_corpus
from courtside.llm.terms import unique_pairs

WINDOW = 13
GRAM = 5
# The benchmark is searched for in blocks of about this many bytes; each is broadcast alone.
BLOCK_BYTES = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# ASCII letters, lower-cased, digits and all other characters form words.
_WORD_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) \
    + bytes(range(128, 256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _gram_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` numbers from each position on."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + ids[k:k + n].astype(np.uint64)
    total = (total ^ (total >> np.uint64(31))) * _MIX
    return total ^ (total >> np.uint64(29))


def _position(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands among the sorted ones, or -1."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``width`` consecutive ones."""
    if len(hashes) < width:
        return np.arange(len(hashes))
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).min(1)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, width).max(1) == hashes)


@dataclass
class DistinctWindows:
    """The distinct windows of one size, however often and in how many items each occurs.

    ``grams`` are the fingerprints' hashes and ``hashes`` those of the windows, both sorted.
    ``place`` has an occurrence of each window, and ``items[first[i]:first[i + 1]]`` the items
    that have window i.
    """

    grams: np.ndarray
    hashes: np.ndarray
    place: np.ndarray
    items: np.ndarray
    first: np.ndarray


@dataclass
class PassageIndex:
    """Fingerprints of one block of benchmark items.

    ``ids`` holds the word numbers of all items with a -1 after each; document words that
    no item has are 0, so neither ever matches.
    """

    names: list[str]
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    windows_of: dict[int, DistinctWindows] = field(default_factory=dict)

    @classmethod
    def build(cls, items: Iterable[tuple[str, bytes]]) -> PassageIndex:
        items = [(name, words(text)) for name, text in items]
        index = cls([name for name, found in items if found])
        texts = [found for _, found in items if found]
        number = index.vocabulary
        ids = [[number.setdefault(w, len(number) + 1) for w in text] + [-1] for text in texts]
        index.ids = np.fromiter(chain.from_iterable(ids), np.int64)
        sizes = np.array([len(x) for x in ids], np.int64)
        item = np.repeat(np.arange(len(ids)), sizes)
        start = np.cumsum(sizes) - sizes
        for size in np.unique(np.minimum(sizes - 1, WINDOW)).tolist():
            if size < WINDOW:
                at = start[sizes - 1 == size]
                grams = _gram_hashes(index.ids, size)[at]
            else:
                grams = _gram_hashes(index.ids, GRAM)
                grams = grams[winnow(grams, WINDOW - GRAM + 1)]
                at = np.arange(max(0, len(index.ids) - WINDOW + 1))
                at = at[(sizes[item[at]] > WINDOW) & (item[at] == item[at + WINDOW - 1]) & (index.ids[at + WINDOW - 1] >= 0)]
            index.windows_of[size] = index._distinct(size, at, item[at], np.unique(grams))
        return index

    def _distinct(self, size: int, at: np.ndarray, item: np.ndarray, grams: np.ndarray) -> DistinctWindows:
        hashes, place, of = np.unique(_gram_hashes(self.ids, size)[at], return_index=True, return_inverse=True)
        place = at[place]
        if any((self.ids[at + k] != self.ids[place[of] + k]).any() for k in range(size)):
            raise ValueError("two benchmark windows share a hash; search the benchmark in smaller blocks")
        pairs = np.unique(of * len(self.names) + item)
        first = np.searchsorted(pairs, np.arange(len(hashes) + 1) * len(self.names))
        return DistinctWindows(grams, hashes, place, pairs % max(len(self.names), 1), first)

    def windows(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window size the starts of all benchmark windows in ``ids``, and their numbers."""
        for size, known in self.windows_of.items():
            gram = GRAM if size == WINDOW else size
            hashes = _gram_hashes(ids, gram)
            at = winnow(hashes, WINDOW - GRAM + 1) if size == WINDOW else np.arange(len(hashes))
            at = at[(ids[at] > 0) & (ids[at + gram - 1] > 0)]
            at = at[_position(known.grams, hashes[at]) >= 0]
            starts = np.unique((at[:, None] - np.arange(size - gram + 1)).ravel())
            starts = starts[(starts >= 0) & (starts + size <= len(ids))]
            number = _position(known.hashes, _gram_hashes(ids, size)[starts]) if len(starts) else starts
            starts, number = starts[number >= 0], number[number >= 0]
            for k in range(size):
                same = ids[starts + k] == self.ids[known.place[number] + k]
                starts, number = starts[same], number[same]
            yield size, starts, number

    def items_in(self, size: int, text: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of text and item for windows found in texts."""
        known = self.windows_of[size]
        text, number = unique_pairs(text, number, max(len(known.hashes), 1))
        count = known.first[number + 1] - known.first[number]
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return unique_pairs(np.repeat(text, count), known.items[np.repeat(known.first[number], count) + nth], max(len(self.names), 1))


def _search(index: PassageIndex, text_name: str = "text"):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def search(batches):
        for piece in bounded_slices(batches, text_name):
            found = [words(t) for t in byte_texts(piece, text_name)]
            sizes = np.array([len(x) for x in found], np.int64)
            first = np.cumsum(sizes + 1) - sizes - 1
            ids = np.zeros(int((sizes + 1).sum()), np.int64)
            known = np.fromiter(map(index.vocabulary.get, chain.from_iterable(found), repeat(0)),
                                np.int64, int(sizes.sum()))
            ids[np.arange(len(known)) + np.repeat(np.arange(len(sizes)), sizes)] = known
            edge = np.zeros(len(ids) + 1, np.int64)
            names: list[list] = [[] for _ in found]
            for size, at, number in index.windows(ids):
                edge += np.bincount(at, minlength=len(edge)) - np.bincount(at + size, minlength=len(edge))
                for text, i in zip(*(x.tolist() for x in index.items_in(size, np.searchsorted(first, at, side="right") - 1, number))):
                    names[text].append(index.names[i])
            inside = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            starts = np.flatnonzero(inside[1:] & ~inside[:-1])
            stops = np.flatnonzero(inside[:-1] & ~inside[1:])
            spans: list[list] = [[] for _ in found]
            for text, a, b in zip(np.searchsorted(first, starts, side="right") - 1, starts, stops):
                spans[text].append({"start": int(a - first[text]), "stop": int(b - first[text])})
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("digest"), pa.array(sizes), pa.array(spans, spans_type),
                 pa.array([sorted(set(x)) for x in names], pa.list_(pa.string()))],
                ["id", "digest", "n_words", "spans", "items"])

    return search


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["stop"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (id, n_words, spans, items) per row of ``docs``.

    ``spans`` are the word ranges covered by benchmark windows, ``items`` the sorted ids,
    as strings, of the items they are from.  Null texts have no words; items without words
    match nothing; a null item id reads as an empty string; items that share an id are
    listed once.  The documents are scanned once per benchmark block.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"),
                             F.encode(item_text_col, "utf-8").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).head()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("digest") if blocks > 1 else F.lit(0).cast("long").alias("digest"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, digest long, n_words long, spans array<struct<start:bigint,stop:bigint>>, "
              "items array<string>")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        index = PassageIndex.build((r["name"], bytes(r["text"])) for r in part.toLocalIterator())
        searched = rows.mapInArrow(_search(index), schema)
        found = searched if found is None else found.unionByName(searched)
    if blocks > 1:
        result = F.struct("n_words", _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = (found.groupBy("id", "digest", "n_words")
                 .agg(result.alias("r"), (F.count(F.lit(1)) / blocks).cast("int").alias("copies"))
                 .select("id", F.explode(F.expr("array_repeat(r, copies)")).alias("r")).select("id", "r.*"))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def contamination_of(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Words hit per document; it is contaminated when they are a twentieth of its words or more."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (find_passages(docs, benchmark, id_col).withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = contamination_of(*(read_corpus(spark, data_dir, t) for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
