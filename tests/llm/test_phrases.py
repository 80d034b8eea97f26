"""Phrase fingerprints: shared passages share names at any offset, equal texts are equal."""

import random

import numpy as np

from courtside.llm.phrases import EMPTY_SLOT, SLOTS, coin_toss, fingerprint_texts, likeness, next_level


def test_labels_are_few_and_neighbours_differ():
    names = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    head = np.zeros(5000, bool)
    head[0] = True
    label = coin_toss(names, head)
    assert label.max() < 6 and (label[1:] != label[:-1]).all()


def test_passages_have_equal_phrases_at_any_offset():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 9, 4000).astype(np.uint64)
    found = []
    for before in (0, 1, 17, 500):
        names = np.concatenate([rng.integers(0, 9, before).astype(np.uint64), passage])
        text = np.zeros(len(names), np.int64)
        for _ in range(3):
            names, text = next_level(names, text)
        found.append(set(names.tolist()))
    shared = set.intersection(*found)
    assert len(shared) > 0.95 * len(found[0])


def test_likeness_follows_shared_text(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"{rng.randrange(10**6)}" for _ in range(n))
    a, b = text(900), text(900)
    rows = [("same", a, a), ("half", a, a[:len(a) // 2] + b[:len(b) // 2]), ("moved", a, "x" + a), ("other", a, b),
            ("none", None, ""), ("one", "x", "x"), ("short", "x", None), ("run", "a" * 50_000, "a" * 50_000),
            ("runs", "a" * 50_000, "a" * 49_999), ("tie", "é", "é")]
    docs = spark.createDataFrame(rows, "name string, l string, r string")
    got = {r.name: r for r in fingerprint_texts(docs, {"l": "fl", "r": "fr"}).withColumn("like", likeness("fl", "fr")).collect()}
    like = {k: r.like for k, r in got.items()}
    assert all(len(r.fl) == 2 * SLOTS for r in got.values())
    assert like["same"] == like["one"] == like["none"] == like["run"] == like["tie"] == 1
    assert got["none"].fl == EMPTY_SLOT * SLOTS
    assert like["other"] < 0.1 < 0.2 < like["half"] < 0.5 < 0.9 < like["moved"]
    assert like["short"] == 0 and like["runs"] < 0.1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_texts(docs, {"text": "fingerprint"}).count() == 0
