"""Mixes against targets worked out by plain water-filling, and repeats within bounds."""

import random

import pytest
from pyspark.sql import functions as F

from courtside.llm.mixing import mix_sources


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] >= most * sizes[s]]
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = "big" if i % 3 == 0 else rng.choice(["a", "B", "é", "\U0001f3c0", "z", None, ""])
        rows.append((i, source, "w " * rng.choice([0, 3, 9, 30, 200 if i % 50 == 0 else 5]), 1.0))
    rows += [(3000, "tiny", "one two", 1.0), (3001, "silent", None, 1.0), (None, "z", "x", 1.0), (5, "z", "y y", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target double")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes)
    taken = {}
    of = {i: s for i, s, _, _ in rows if i not in (None, 5)}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        if r.doc_id in of:
            source = of[r.doc_id]
            assert r.source_size == sizes[source]
            assert r.target == pytest.approx(want[source])
            taken[source] = taken.get(source, 0) + r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 10 + 0.01 * target, source
    again = {(r.doc_id, r.size, r.copies) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.size, r.copies) for r in got}


def test_null_and_repeated_ids_fill_the_budget(spark):
    """Most of each source has no id, one id, or the same id and text."""
    rows = [(None if i % 4 else i, "a", f"w{i} x y") for i in range(2000)]
    rows += [(-1 if i % 4 else i, "b", f"w{i} x y") for i in range(2000)]
    rows += [(i, "c", f"w{i} x y") if i % 4 else (None, "c", "same again here") for i in range(2000)]
    rows += [(i, "d", f"w{i} x y") if i % 4 else (7, "d", "same again here") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs, weights=(1.3, 0.7, 1.4, 0.6)).withColumn("source", F.round("target")).groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(got) == 4
    for r in got:
        assert abs(r.taken - r.target) <= 6, r


def test_larger_budgets_take_the_same_documents_and_more(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source", "'x y' as text")
    chosen = []
    for weight in (0.2, 0.6, 0.9):
        mix = mix_sources(docs, weights=(weight, 2 - weight)).where("source_size > 0 and copies > 0")
        chosen.append({r.doc_id for r in mix.collect() if r.doc_id % 2 == 0})
    assert chosen[0] < chosen[1] < chosen[2]


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs).count() == 0
    silent = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert {(r.size, r.target, r.taken) for r in mix_sources(silent).collect()} == {(0, 0.0, 0)}
