"""SimHash groups against all-pairs comparison, and crowded anchors against the same."""

import random

import numpy as np
import xxhash

from courtside.llm import simhash
from courtside.llm.components import connected_components


def plain_fingerprint(text):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    found = [w.decode() for w in found]
    grams = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints, max_bits=2):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[find(i)] = min(x, least.get(find(i), x))
    return [least.get(find(i)) for i in range(len(ids))]


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Ab", "ç", "dé", "e"]) for _ in range(rng.randrange(9))) for _ in range(150)]
    base = [str(rng.random()) for _ in range(900)]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(900)] = "new"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[0], texts[0].upper()]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, "twice", 2), (None, "alone here", 2), (None, texts[3], 2)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits int")).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    want = brute_components([i for i, _, _ in rows], prints)
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=key) == sorted(
        ((i, f"{p:016x}", c) for (i, _, _), p, c in zip(rows, prints, want)), key=key)
    assert len(set(want)) < len(want) - 40


def test_crowded_anchors_lose_no_link(spark):
    """Many values around one point; with low limits every anchor counts as crowded."""
    rng = random.Random(4)
    point = rng.getrandbits(64)
    values = sorted({point ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(400)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    want = brute_components(signed, values)
    table = spark.createDataFrame([(v,) for v in signed], "bits long")
    for crowded in (3, simhash.CROWDED):
        links = connected_components(simhash.near_links(table, crowded=crowded)).collect()
        root = {r.node: r.root for r in links}
        assert [root.get(v, v) for v in signed] == want


def test_spanning_links_in_small_and_large_groups():
    bits = np.sort(np.array([0, 1, 3, 7, 1 << 40, (1 << 63) + (7 << 20), (1 << 63) + (5 << 20)], np.uint64))
    for crowded in (4, 100):
        a, b = simhash.spanning_links(np.zeros(len(bits), np.int64), bits, 2, crowded)
        assert dict(zip(bits[a].tolist(), bits[b].tolist())) == {
            1: 0, 3: 0, 7: 0, 1 << 40: 0, (1 << 63) + (7 << 20): (1 << 63) + (5 << 20)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)] + [(200, 200)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
