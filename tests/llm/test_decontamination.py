"""Benchmark passages against a brute-force search over all windows."""

import random
import re

from courtside.llm.decontamination import WINDOW, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items):
    doc, hit, names = lower_words(text), set(), set()
    for name, item in items:
        item = lower_words(item)
        size = min(WINDOW, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add("" if name is None else str(name))
    return len(doc), len(hit), sorted(names)


def made_up_corpus():
    """Random words with planted passages; every text here is invented for the test."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "be", "Été", "straße", "x1", "kilo", "Ox", "por", "su", "9"])
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 7, 12, 13, 14, 40]) + 6 * (i % 2))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "?!"), (None, text(20)), (3, text(20)), (15, items[4][1])]
    docs = []
    for i in range(120):
        parts = [text(rng.randrange(30))]
        for _ in range(i % 3):
            passage = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(4)
            parts += [" ".join(passage[cut:]).upper() if i % 5 == 0 else ",\n".join(passage), text(rng.randrange(9))]
        docs.append((i, " ".join(parts), "kept out"))
    docs += [(120, None, None), (121, "", None), (122, "... \x00", None), (5, docs[5][1], None), (None, docs[8][1], None)]
    return docs, items


def test_spans_match_brute_force_in_one_and_many_blocks(spark):
    docs, items = made_up_corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(i), *map(str, brute(t, items))) for i, t, _ in docs)
    for block_bytes in (1 << 20, 400):
        rows = find_passages(table, bench, block_bytes=block_bytes).collect()
        got = sorted((str(r.doc_id), str(r.n_words), str(sum(s.stop - s.start for s in r.spans)),
                      str(list(r["items"]))) for r in rows)
        assert got == want
    assert sum(int(w[2]) > 0 for w in want) > 20


def test_one_word_repeated_on_both_sides(spark):
    """Made-up texts of one word, whose windows are all equal: work must not grow with their pairs."""
    docs = spark.createDataFrame([(1, "tick " * 200_000), (2, "tock " * 12 + "tick " * 13)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, "tick " * 20_000) for i in range(5)], "item_id long, text string")
    rows = {r.doc_id: r for r in find_passages(docs, bench).collect()}
    assert [(s.start, s.stop) for s in rows[1].spans] == [(0, 200_000)] and rows[1]["items"] == list("01234")
    assert [(s.start, s.stop) for s in rows[2].spans] == [(12, 25)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert find_passages(docs, bench).count() == 0
    some = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    row, = find_passages(some, bench.limit(0)).collect()
    assert (row.n_words, row.spans, row["items"]) == (3, [], [])
