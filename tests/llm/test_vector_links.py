"""Vector links against comparing all pairs."""

import random

import numpy as np

from courtside.llm import vector_links
from courtside.llm.vector_links import joined_intervals, linked_vectors

INF, NAN = float("inf"), float("nan")


def brute(rows, least):
    """{row number: (links, component)} by the definition alone."""
    def direction(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v) / np.linalg.norm(v)

    unit = [direction(v) for _, v, _ in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if rows[i][2] is None or rows[i][2] != rows[j][2] or unit[i] is None or unit[j] is None or len(unit[i]) != len(unit[j]):
                continue
            if unit[i] @ unit[j] >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                root[top(i)] = top(j)
    found = {}
    for i, (name, _, _) in enumerate(rows):
        group = [r[0] for k, r in enumerate(rows) if top(k) == top(i) and r[0] is not None]
        found.setdefault(name, []).append((links[i], min(group, default=None)))
    return found


def made_up_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for label in range(3):
        for centre in rng.normal(size=(12, 6)):
            rows += [(len(rows) + k, (centre + rng.normal(0, 0.25, 6)).tolist(), label) for k in range(9)]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(40)] + [(1100, [2 * x for x in rows[5][1]], 0)]
    rows += [(1200, None, 0), (1201, [], 0), (1202, [0.0] * 6, 0), (1203, [1.0, None, 1.0], 0), (1204, [INF] * 6, 0),
             (1205, [NAN] * 6, 0), (1206, rows[5][1], None), (1207, rows[5][1][:3], 0), (1208, rows[5][1][:3], 0),
             (None, rows[5][1], 0), (None, [1e200, 0.0, 0.0, 0.0, 0.0, -1e200], 2), (3, rows[70][1], 0)]
    random.Random(1).shuffle(rows)
    return rows


def test_links_match_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, node string").repartition(3)
    monkeypatch.setattr(vector_links, "INTERVAL", 16)
    got = {}
    for r in linked_vectors(table, least_cosine=0.93).collect():
        assert r.kept == (r.vec_id == r.component_id)
        got.setdefault(r.vec_id, []).append((r.n_links, r.component_id))
    order = lambda found: {k: sorted(v, key=str) for k, v in found.items()}
    assert order(got) == order(brute(rows, 0.93))


def test_distant_pieces_are_skipped_without_losing_a_link():
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(300, 4))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit = unit[np.argsort(unit[:, 0])]
    want = {(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.95)) if i < j}
    got = [(i, j) for a, b in joined_intervals(unit, unit, unit[:, :2], unit[:, :2], 0.95, True, 8) for i, j in zip(a, b)]
    assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
