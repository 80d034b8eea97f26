"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

Word counts cover every training document.  The most frequent words are symbols of the
model; all others belong to classes by their ending, and share their class's probability
by count.  As much of a class as its single words hold goes to words never seen.  Counts
of rare words are too many to broadcast, so texts send each rare word's two possible
scores, seen and unseen, to a join with the counts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import recurrent
from courtside.llm.chunks import bounded_slices, byte_texts, read_corpus, stored
from courtside.llm.recurrent import GROUP, Weights
from courtside.llm.terms import held_out

HEADS = 2048
ENDINGS = 32
# Words whose counts every task gets; the counts of all others are joined.
LOCAL_WORDS = 100_000
SPAN = 64
# Training reads longer texts as several of this many tokens, so that no task waits for one text.
PIECE = 1024
# Weights are averaged in blocks of this many values.
BLOCK = 4096
# The first weights come from this many spans in one task; all texts then refine them in parallel.
FIRST_SPANS = 8192
# Stands for the end of a text, which no word can be.
END = b""
_COUNTER_WORDS = 400_000


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words (ASCII A-Z only) between ASCII white space, then the end."""
    return [*text.lower().split(), END]


def ending_class(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """Counts of the training tokens; rank 0 is the most frequent word."""

    rank: dict[bytes, int]
    count: np.ndarray
    symbol: np.ndarray
    ending_total: np.ndarray
    unseen: np.ndarray
    total: int
    distinct: int

    @property
    def base_unit(self) -> float:
        return float(np.log10(self.total + self.distinct + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """Every training token (word, ending, n), counted per task before the shuffle."""
    def count(batches):
        def rows(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array([ending_class(w) for w in found], pa.int32()),
                 pa.array(found.values(), pa.int64())], ["word", "ending", "n"])

        found: Counter = Counter()
        for piece in bounded_slices(batches, "text"):
            for text in byte_texts(piece, "text"):
                found.update(tokens(text))
            if len(found) > _COUNTER_WORDS:
                yield rows(found)
                found = Counter()
        if found:
            yield rows(found)

    return (docs.select("text").mapInArrow(count, "word binary, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect the most frequent words and the totals of the endings, both of bounded number."""
    # Sizes of count ranges tell from which count on to sort, so one task never gets all words.
    level = F.floor(8 * F.log2("n")).cast("int")
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    reached = np.cumsum([r["count"] for r in sizes])
    lowest = sizes[min(int(np.searchsorted(reached, LOCAL_WORDS)), len(sizes) - 1)].level if sizes else 0
    often = counts.where((level > lowest) | ((level == lowest) & (F.pmod(F.xxhash64("word"), F.lit(_thinned(sizes, lowest))) == 0)))
    top = often.orderBy(F.desc("n"), "word").limit(LOCAL_WORDS).select("word", "n").toArrow()
    words, count = top.column("word").to_pylist(), top.column("n").to_numpy().astype(np.float64)
    symbol = np.array([i if i < HEADS else HEADS + ending_class(w) for i, w in enumerate(words)], np.int64)
    ending_total, single = np.zeros(ENDINGS), np.zeros(ENDINGS)
    total = distinct = 0
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("words"),
                                          F.sum((F.col("n") == 1).cast("long")).alias("single")).collect():
        ending_total[r.ending], single[r.ending] = r.n, r.single
        total, distinct = total + r.n, distinct + r.words
    for word, n in zip(words[:HEADS], count[:HEADS]):
        ending_total[ending_class(word)] -= n
        single[ending_class(word)] -= n == 1
    # Half a word more keeps the shares inside 0 and 1 where a class is empty or all single.
    unseen = (single + 0.5) / (ending_total + 1)
    return Vocabulary({w: i for i, w in enumerate(words)}, count, symbol, ending_total, unseen, total, distinct)


def _thinned(sizes: list, level: int) -> int:
    """One in how many words of the lowest range is wanted: ranges of single words are vast."""
    return max(1, next((r["count"] for r in sizes if r.level == level), 0) // LOCAL_WORDS)


def _symbols(vocabulary: Vocabulary, codes: np.ndarray) -> np.ndarray:
    """The model's symbols for the codes of ``numbered_texts``."""
    symbol = HEADS - 1 - codes.astype(np.int64)
    local = codes >= 0
    symbol[local] = vocabulary.symbol[codes[local]]
    return symbol


def numbered_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, key, codes, rare) per row of ``docs``, read by training and scoring alike.

    ``codes`` has four bytes for each token: a local word's rank, or -1 less the ending class
    of any other word, whose hashes are in ``rare``.  ``key`` is a hash of the text.
    """
    def number(batches):
        for piece in bounded_slices(batches, "text"):
            keys, codes, rares = [], [], []
            for text in byte_texts(piece, "text"):
                found = tokens(text)
                code = np.fromiter(map(vocabulary.rank.get, found, repeat(-1)), np.int32, len(found))
                rare = np.flatnonzero(code < 0)
                words = [found[i] for i in rare.tolist()]
                code[rare] = [-1 - ending_class(w) for w in words]
                keys.append(xxhash.xxh64_intdigest(text) >> 1)
                codes.append(code.tobytes())
                rares.append(np.array([xxhash.xxh64_intdigest(w, seed=42) for w in words], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(keys, pa.int64()), pa.array(codes, pa.binary()),
                                              pa.array(rares, pa.binary())], ["id", "key", "codes", "rare"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(number, f"id {rows.schema['id'].dataType.simpleString()}, key long, codes binary, rare binary")


def _packed(weights: Weights) -> np.ndarray:
    return np.concatenate([v.ravel() for v in weights.values()])


def _unpacked(values: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([v.size for v in like.values()])
    return {k: part.reshape(like[k].shape) for k, part in zip(like, np.split(values, ends[:-1]))}


def train(numbered: DataFrame, vocabulary: Vocabulary) -> Weights:
    """First weights from a bounded sample, then one pass over all texts to their ends, averaged over tasks."""
    heads = np.zeros(HEADS)
    heads[:min(HEADS, len(vocabulary.count))] = vocabulary.count[:HEADS]
    weights = recurrent.initial_weights(HEADS, np.concatenate([heads, vocabulary.ending_total]))

    def fit(start: Weights, rates: list[float], lanes: int = 128):
        """Each task gives its weights in blocks, as sums over the tokens it saw."""
        def run(batches):
            whole = (_symbols(vocabulary, np.frombuffer(text.as_py(), np.int32)) for batch in batches for text in batch.column("codes"))
            texts = (text[at:at + PIECE] for text in whole for at in range(0, len(text), PIECE))
            texts = list(texts) if len(rates) > 1 else texts
            found, seen = start, 0
            for rate in rates:
                found, seen = recurrent.learn(found, texts, rate, lanes)
            if seen:
                total = _packed(found).astype(np.float64) * seen
                blocks = [total[at:at + BLOCK].tobytes() for at in range(0, len(total), BLOCK)]
                yield pa.RecordBatch.from_pydict({"block": list(range(len(blocks))), "total": blocks, "tokens": [seen] * len(blocks)})
        return run

    def add_up(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for block, total, n in zip(*(batch.column(c).to_pylist() for c in ("block", "total", "tokens"))):
                held = sums.setdefault(block, [0, 0])
                held[0], held[1] = held[0] + np.frombuffer(total), held[1] + n
        if sums:
            yield pa.RecordBatch.from_pydict({"block": list(sums), "total": [t.tobytes() for t, _ in sums.values()],
                                              "tokens": [n for _, n in sums.values()]})

    def mean(trained: DataFrame) -> Weights | None:
        rows = trained.repartition("block").mapInArrow(add_up, schema).collect()
        values = [np.frombuffer(r.total) / r.tokens for r in sorted(rows, key=lambda r: r.block)]
        return _unpacked(np.concatenate(values).astype(np.float32), weights) if values else None

    schema = "block long, total binary, tokens long"
    # Half of the spans begin where a text does, which the model has to know as well; the
    # text's hash places the others.
    place = "if(key % 2 = 0, 0, (key div 2) % greatest(1, octet_length(codes) div 4 - {span} + 1))"
    span = F.expr(f"substring(codes, cast(4 * {place} + 1 as int), 4 * {{span}})".format(span=SPAN))
    sample = (numbered.select("key", span.alias("codes")).orderBy("key", "codes").limit(FIRST_SPANS)
              .repartition(1).sortWithinPartitions("key", "codes"))
    first = mean(sample.mapInArrow(fit(weights, [0.01, 0.005, 0.002]), schema))
    if first is None:
        return weights
    return mean(numbered.select("codes").mapInArrow(fit(first, [0.001], lanes=256), schema))


def _text_scores(vocabulary: Vocabulary, weights: Weights, id_type: pa.DataType):
    """Per text one row for all its local words, and one for each distinct word whose count isn't local."""
    log10 = float(np.log(10))
    unseen = np.concatenate([np.zeros(HEADS // GROUP), vocabulary.unseen]).astype(np.float32)
    share = np.zeros(HEADS + ENDINGS)
    share[HEADS:] = np.log10(1 - vocabulary.unseen) - np.log10(np.maximum(vocabulary.ending_total, 1))
    count = np.append(vocabulary.count, 0)
    of_rank = np.where(np.arange(len(count)) < HEADS, 0, np.log10(np.maximum(count, 1)))

    def run(batches):
        def texts():
            for batch in batches:
                for name, text_key, codes, rare in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "codes", "rare"))):
                    code = np.frombuffer(codes, np.int32)
                    symbol = _symbols(vocabulary, code)
                    yield (name, text_key, np.maximum(code, -1), np.frombuffer(rare, np.int64), symbol), symbol

        ids, keys, numbers = [], [], []

        def batch() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*numbers)]
            out = pa.RecordBatch.from_arrays(
                [pa.array(chain.from_iterable(repeat(i, n) for i, n in ids), id_type), pa.array(np.concatenate(keys)),
                 *map(pa.array, columns)], ["id", "key", "local", "n", "base", "seen", "unseen"])
            ids.clear(), keys.clear(), numbers.clear()
            return out

        size = 0
        for (name, text_key, rank, key, symbol), log_chance, log_unseen in recurrent.score_texts(weights, texts(), unseen):
            seen = log_chance / log10 + share[symbol] + of_rank[rank]
            local = rank >= 0
            rare = np.flatnonzero(~local)
            word, of = np.unique(key, return_inverse=True)
            times = np.bincount(of, minlength=len(word))
            add = lambda x: np.bincount(of, x[rare], len(word))
            ids.append((name, len(word) + 1))
            # The row of the local words has the text's own key, which spreads these rows over the join.
            keys.append(np.append(word, text_key))
            numbers.append((np.append(np.zeros(len(word), bool), True), np.append(times, local.sum()).astype(np.int64),
                            np.append(np.zeros(len(word)), np.log10(count[rank[local]] + 1).sum()),
                            np.append(add(seen), seen[local].sum(dtype=np.float64)),
                            np.append(add(log_unseen / log10), 0.0)))
            size += len(word) + 1
            if size > 50_000:
                yield batch()
                size = 0
        if ids:
            yield batch()

    return run


def score_numbered(numbered: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights,
                   id_col: str = "doc_id") -> DataFrame:
    """``score_documents`` for texts that are numbered already."""
    kind = numbered.schema["id"].dataType.simpleString()
    parts = numbered.mapInArrow(_text_scores(vocabulary, weights, numbered.limit(0).toArrow().schema.field("id").type),
                                f"id {kind}, key long, local boolean, n long, base double, seen double, unseen double")
    # One row per hash, so that words whose hashes collide don't count a text's token twice.
    known = counts.groupBy(F.xxhash64("word").alias("key")).agg(F.sum("n").alias("c"))
    c = F.coalesce("c", F.lit(0))
    found = parts.join(known, "key", "left").select(
        "id", "n", F.when(F.col("local") | (c > 0), F.col("n")).otherwise(0).alias("known"),
        F.when(F.col("local"), F.col("base")).otherwise(F.col("n") * F.log10(c + 1)).alias("base"),
        F.when(F.col("local"), F.col("seen")).when(c > 0, F.col("seen") + F.col("n") * F.log10(F.greatest(c, F.lit(1))))
        .otherwise(F.col("unseen")).alias("score"))
    return found.groupBy("id").agg(
        F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n") * F.lit(vocabulary.base_unit)).alias("base_score"),
        F.sum("score").alias("score")).withColumnRenamed("id", id_col)


def score_documents(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_tokens, n_known, train_tokens, base_score, score) per id of ``docs``.

    ``score`` is the model's log10 probability of the whole text with its end, and
    ``base_score`` that of add-one word frequencies.  Null and empty texts have the end
    alone.  Rows that share an id, null ids too, are parts of one document, whose counts
    and scores add up.  An empty table gives an empty one.
    """
    return score_numbered(numbered_texts(docs, vocabulary, id_col, text_col), counts, vocabulary, weights, id_col)


def likelihoods_of(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents, then score all."""
    counts = stored(count_words(docs.where(~held_out("doc_id", 7, 2)).select("text")), "word-counts")
    vocabulary = build_vocabulary(counts)
    numbered = stored(numbered_texts(docs, vocabulary), "numbered-texts")
    weights = train(numbered.where(~held_out("id", 7, 2)), vocabulary)
    return score_numbered(numbered, counts, vocabulary, weights)


def run_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to the language model and to plain word frequencies."""
    return likelihoods_of(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
