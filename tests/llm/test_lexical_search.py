"""Ranked search against scoring every document for every query."""

import math
import random
import re

import numpy as np

from courtside.llm import lexical_search
from courtside.llm.lexical_search import Query, SearchedSlice, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def brute(docs, text, top):
    """(id, score) of the best documents, by the formula alone."""
    found = [(name, terms_of(body)) for name, body in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    scores = []
    for name, doc in found:
        score = 0
        for term in terms_of(text):
            tf, df = doc.count(term), sum(term in other for _, other in found)
            if tf:
                m = 100 - 75 + (75 * len(doc) * n_docs) // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 8 * m))
        if score > 0:
            scores.append((-score, name is not None, name))
    return [(name, -score) for score, _, name in sorted(scores)[:top]]


def made_up_corpus():
    """Random words, common ones far more often; copies, odd texts and repeated ids among them."""
    rng = random.Random(3)
    common = ["the", "Été", "a1", "of"]
    word = lambda: rng.choice(common) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.7)) % 300}"
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(260)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(7, docs[9][1]), (None, docs[7][1])]
    docs += [(400, None), (401, ""), (402, "?! \x00"), (403, "the " * 20_000)]
    queries = [(i, text(rng.choice([1, 4, 25]))) for i in range(12)]
    queries += [(20, docs[7][1]), (21, None), (22, "..."), (23, "absent"), (24, "the the THE w1"), (24, "the the THE w1"), (None, "w2 of")]
    return docs, queries


def test_ranks_match_brute_force(spark, monkeypatch):
    docs, queries = made_up_corpus()
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    want = {(name, i + 1, *row) for name, text in queries for i, row in enumerate(brute(docs, text, 10))}
    for slice_docs, batch_rows, block_bytes in ((1 << 15, 10_000, 1 << 20), (1, 20, 150)):
        monkeypatch.setattr(lexical_search, "SLICE_DOCS", slice_docs)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        rows = best_documents(table, asked, block_bytes=block_bytes).collect()
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_no_new_accumulators_once_they_cannot_win():
    """A common term adds to the documents found so far, and opens none of its own."""
    term = np.array([0, 0, *[1] * 50])
    doc = np.array([3, 4, *range(50)])
    part = SearchedSlice(50, doc, term, np.ones(52, np.int64), np.full(50, 100), np.array([5000, 10]))
    found, score = part.search(Query(np.array([0, 1]), np.array([1, 1])), top=2)
    assert sorted(found.tolist()) == [3, 4]
    assert set(score.tolist()) == {5010 * (10**9 // 1800)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert best_documents(docs.limit(0), asked).count() == 0
    assert best_documents(docs, asked.limit(0)).count() == 0
    assert best_documents(docs, asked).count() == 1
