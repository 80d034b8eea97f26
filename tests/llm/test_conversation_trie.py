"""The conversation trie against sets of prefixes, in one range and in many."""

import hashlib
import random
import re

from courtside.llm import conversation_trie as trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(said, turnless=()):
    """Every node's row, from the members of every prefix."""
    talks = {name: [] for name in turnless}
    for name, turn, role, text in said:
        talks.setdefault(name, []).append((turn is not None, turn, role or "", text or ""))
    talks = {name: tuple((role, text) for _, _, role, text in sorted(turns, key=lambda t: t[:2])) for name, turns in talks.items()}
    nodes = {}
    for name, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(name)
    rows = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = sorted(m for m in members if len(talks[m]) == len(path))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                     sum(len(p) == len(path) + 1 for p in under), sum(p not in parents for p in under),
                     sum((len(nodes[p]) - 1) * len(WORD.findall(p[-1][1])) for p in under if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_talks():
    """Invented turns from few texts, so that openings are shared; one long and many equal talks."""
    rng = random.Random(9)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi there", "a b  c", "", None, "ö\xa0x"]))
    said = [(c, t if t else None, *say()) for c in range(150) for t in range(rng.randrange(6))]
    said += [(200 + c, t, "user", "the same words") for c in range(60) for t in range(3)]
    said += [(400, t, "user", f"{t % 7} on") for t in range(3000)]
    return said


def test_nodes_match_brute_force_in_one_and_many_ranges(spark, monkeypatch):
    said = [r for r in made_up_talks() if r[0] != 400]
    table = spark.createDataFrame([(*r, 1) for r in said], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    others = spark.createDataFrame([(i,) for i in (3, 500, 501)], "conv_id long")
    want = brute(said, (500, 501))
    for turns in (1 << 18, 5):
        monkeypatch.setattr(trie, "RANGE_TURNS", turns)
        assert sorted(map(tuple, trie.conversation_trie(table, others).collect()), key=str) == want


def test_long_and_unnamed_conversations(spark):
    said = [r for r in made_up_talks() if r[0] == 400] + [(None, 1, "user", "0 on"), (None, 1, "user", "0 on")]
    rows = trie.conversation_trie(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 3002 and max(r.depth for r in rows) == 3000
    root, = (r for r in rows if r.depth == 0)
    assert (root.conv_id, root.parent_conv_id, root.n_convs, root.n_leaves, root.saved_tokens) == (400, None, 2, 2, 2)
    assert [r.conv_id for r in rows if r.n_convs == 1 and r.depth == 2 and r.n_leaves == 1 and r.n_children == 0] == [None]


def test_middle_first_insertion_balances_siblings():
    tree = trie.TernaryTree()
    for i in trie.median_order(1000):
        tree.insert([i])
    depth, waiting = 0, [(tree.equal[0], 1)]
    while waiting:
        at, level = waiting.pop()
        depth = max(depth, level)
        waiting += [(x, level + 1) for x in (tree.low[at], tree.high[at]) if x]
    assert depth == 10 and sorted(trie.median_order(1000)) == list(range(1000))


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
