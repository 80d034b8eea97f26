"""Ranked search of a corpus for the words of many queries, term at a time.

Each task holds a part of the documents and answers all queries for it.  A query's terms are
read from the rarest to the most common, adding up scores in accumulators.  As soon as the
terms still to come could not lift a new document to the k-th best partial score, no further
accumulators are made; those that exist go on to their exact scores.  The best documents of
all tasks then meet in one ranking per query.

All scores are whole numbers, so results do not depend on how documents are spread.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from heapq import nsmallest
from itertools import chain, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, byte_texts, read_corpus, stored
from courtside.llm.decontamination import words

TOP = 10
# Queries are answered in blocks of about this many bytes; every block reads the documents once.
BLOCK_BYTES = 16 << 20
# Documents and postings that a task searches at once.
SLICE_DOCS = 1 << 15
SLICE_POSTINGS = 1 << 21


@dataclass
class Query:
    """The distinct terms of a query, by number, and how often each occurs in it."""

    terms: np.ndarray
    repeats: np.ndarray


def numbered_queries(texts: Iterable[bytes]) -> tuple[dict[bytes, int], list[Query]]:
    """Number the words of all queries."""
    number: dict[bytes, int] = {}
    found = []
    for text in texts:
        counts = Counter(words(text))
        terms = [number.setdefault(w, len(number)) for w in counts]
        found.append(Query(np.array(terms, np.int64), np.array(list(counts.values()), np.int64)))
    return number, found


def term_weight(documents: int, with_term: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * with_term + 1)))


def _postings(number: dict[bytes, int]):
    """A mapInArrow function from (id, text) to (id, n, terms, times): only terms of queries."""
    def run(batches):
        for piece in bounded_slices(batches, "text"):
            found = [words(t) for t in byte_texts(piece, "text")]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            term = np.fromiter(map(number.get, chain.from_iterable(found), repeat(-1)), np.int64, int(sizes.sum()))
            doc = np.repeat(np.arange(len(found)), sizes)[term >= 0]
            pair, times = np.unique(doc * len(number) + term[term >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(pair, np.arange(len(found) + 1) * len(number)), pa.int32())
            terms = pa.array((pair % max(len(number), 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes), pa.ListArray.from_arrays(ends, terms),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["id", "n", "terms", "times"])

    return run


class SearchedSlice:
    """Scored postings of some documents, sorted by term."""

    def __init__(self, size: int, doc: np.ndarray, term: np.ndarray, times: np.ndarray, length: np.ndarray,
                 weight: np.ndarray) -> None:
        order = np.argsort(term, kind="stable")
        self.size, self.doc = size, doc[order]
        self.gain = (weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc])))[order]
        self.first = np.searchsorted(term[order], np.arange(len(weight) + 1))
        some = np.flatnonzero(np.diff(self.first))
        self.most = np.zeros(len(weight), np.int64)
        if len(some):
            self.most[some] = np.maximum.reduceat(self.gain, self.first[some])

    def search(self, query: Query, top: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents, with scores, that can be among the best ``top``, all ties included.

        ``query`` has its rarest terms first; scores below ``least`` are of no interest.
        """
        score = np.zeros(self.size, np.int64)
        made = np.zeros(0, np.int64)
        bound = self.most[query.terms] * query.repeats
        left = np.cumsum(bound[::-1])[::-1]
        growing = True
        for term, times, rest in zip(query.terms.tolist(), query.repeats.tolist(), left.tolist()):
            here = slice(self.first[term], self.first[term + 1])
            doc, gain = self.doc[here], self.gain[here] * times
            if growing:
                if len(made) >= top:
                    partial = score[made]
                    least = max(least, int(np.partition(partial, len(made) - top)[len(made) - top]))
                growing = rest >= least
            old = score[doc] > 0
            if growing:
                made = np.concatenate([made, doc[~old & (gain > 0)]])
            else:
                doc, gain = doc[old], gain[old]
            score[doc] += gain
        total = score[made]
        if len(made) > top:
            least = max(least, int(np.partition(total, len(made) - top)[len(made) - top]))
        kept = total >= max(least, 1)
        return made[kept], total[kept]


def _search(queries: list[Query], weight: np.ndarray, documents: int, terms: int, top: int):
    """A mapInArrow function from postings to each query's best documents of the task."""
    def rank(row: tuple) -> tuple:
        return -row[0], row[1] is not None, row[1]

    def run(batches):
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None

        def read(rows: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(rows).combine_chunks()
            ids, lists = table.column("id"), table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            n = table.column("n").to_numpy()
            part = SearchedSlice(table.num_rows, doc, lists.flatten().to_numpy().astype(np.int64),
                                 table.column("times").combine_chunks().flatten().to_numpy(),
                                 25 + (75 * n * documents) // max(terms, 1), weight)
            for number, query in enumerate(queries):
                old = best[number]
                found, score = part.search(query, top, old[-1][0] if len(old) == top else 0)
                if len(found):
                    best[number] = nsmallest(top, chain(old, zip(score.tolist(), ids.take(pa.array(found)).to_pylist())), key=rank)

        rows: list[pa.RecordBatch] = []
        docs = postings = 0
        for batch in batches:
            kind = batch.schema.field("id").type
            for at in range(0, batch.num_rows, 1024):
                rows.append(batch.slice(at, 1024))
                docs += rows[-1].num_rows
                postings += len(rows[-1].column("terms").flatten())
                if docs >= SLICE_DOCS or postings >= SLICE_POSTINGS:
                    read(rows)
                    rows, docs, postings = [], 0, 0
        if rows:
            read(rows)
        found = [(number, name, score) for number, rows in enumerate(best) for score, name in rows]
        if found:
            columns = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), kind, pa.int64()))],
                                             ["query", "id", "score"])

    return run


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (query id, rank, document id, score) for each of a query's ``top`` best documents.

    Scores above 0 count; documents that tie are ranked by id, a null id first.  Null texts
    have no terms, and a query without terms finds nothing.  Rows of ``docs`` are documents
    of their own even where an id repeats; rows of ``queries`` that are equal in id and text
    are one query, those that only share an id are ranked apart.  An empty table gives an
    empty one.  No other column of either table matters.
    """
    asked = queries.select(F.col(query_col).alias("name"), F.encode(query_text_col, "utf-8").alias("text")) \
        .where("text is not null").distinct()
    blocks = max(1, -(-(asked.agg(F.sum(F.length("text"))).head()[0] or 0) // block_bytes))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, query_kind = (df.schema[0].dataType.simpleString() for df in (rows, asked))
    found = None
    for block in range(blocks):
        part = [(r["name"], bytes(r["text"])) for r in
                asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toLocalIterator()]
        ranked = _ranked_block(rows, kind, [text for _, text in part], top)
        names = rows.sparkSession.createDataFrame(list(enumerate(name for name, _ in part)), f"query long, name {query_kind}")
        ranked = ranked.join(F.broadcast(names), "query").select(
            F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _ranked_block(rows: DataFrame, kind: str, texts: list[bytes], top: int) -> DataFrame:
    number, queries = numbered_queries(texts)
    postings = stored(rows.mapInArrow(_postings(number), f"id {kind}, n long, terms array<int>, times array<long>"), "postings")
    documents, terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).head()
    with_term = np.zeros(len(number), np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        with_term[r["term"]] = r["count"]
    weight = np.array([term_weight(documents, n) for n in with_term.tolist()], np.int64)
    for query in queries:
        order = np.lexsort((query.terms, with_term[query.terms]))
        query.terms, query.repeats = query.terms[order], query.repeats[order]
    best = postings.mapInArrow(_search(queries, weight, documents, terms, top), f"query long, id {kind}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= top)


def run_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item's words best."""
    found = best_documents(*(read_corpus(spark, data_dir, t) for t in ("documents", "benchmark")))
    return found.select("item_id", "rank", "doc_id", "score")
