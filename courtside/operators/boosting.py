"""Boosted trees for a few classes over small training sets.

Spark's own boosted trees know two classes and start several jobs a round.  Training sets
of one forecast are small (seasons times contenders), so each is fitted whole in one task,
and Spark runs the tasks of many forecasts side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Missing values go below every real one.
MISSING = -1.0e9
LEAF_PENALTY = 1.0


@dataclass
class BoostedTrees:
    """Trees by round and class; a tree is a list of (feature, cut, left, right, value) nodes."""

    start: np.ndarray
    rounds: list[list[list[tuple]]] = field(default_factory=list)
    gains: np.ndarray | None = None

    def chances(self, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
        """Class probabilities after the first ``rounds`` rounds; an unseen class gets 0."""
        margin = np.tile(self.start, (len(x), 1))
        for trees in self.rounds[:rounds]:
            for k, tree in enumerate(trees):
                if tree:
                    margin[:, k] += _walk(tree, x)
        return _softmax(margin)


def _softmax(margin: np.ndarray) -> np.ndarray:
    chance = np.exp(margin - margin.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _walk(tree: list[tuple], x: np.ndarray) -> np.ndarray:
    out, todo = np.empty(len(x)), [(0, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        column, cut, left, right, value = tree[node]
        if column < 0:
            out[rows] = value
        else:
            low = x[rows, column] <= cut
            todo += [(left, rows[low]), (right, rows[~low])]
    return out


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, rows: np.ndarray, depth: int,
          rate: float, gains: np.ndarray) -> list[tuple]:
    """One tree from first and second derivatives; adds each split's loss reduction to ``gains``."""
    tree: list[tuple] = [()]
    todo = [(0, rows, depth)]
    while todo:
        node, rows, left_depth = todo.pop()
        g, h = slope[rows].sum(), bend[rows].sum()
        best = 0.0
        if left_depth and len(rows) > 1:
            order = np.argsort(x[rows], axis=0, kind="stable")
            values = np.take_along_axis(x[rows], order, 0)
            g_low, h_low = slope[rows][order].cumsum(0)[:-1], bend[rows][order].cumsum(0)[:-1]
            gain = (g_low ** 2 / (h_low + LEAF_PENALTY) + (g - g_low) ** 2 / (h - h_low + LEAF_PENALTY)
                    - g ** 2 / (h + LEAF_PENALTY))
            gain[values[1:] == values[:-1]] = 0
            at, column = np.unravel_index(gain.argmax(), gain.shape)
            best = gain[at, column]
        if best > 1e-9:
            gains[column] += best / 2
            cut = (values[at, column] + values[at + 1, column]) / 2
            low = x[rows, column] <= cut
            tree[node] = (int(column), float(cut), len(tree), len(tree) + 1, 0.0)
            todo += [(len(tree), rows[low], left_depth - 1), (len(tree) + 1, rows[~low], left_depth - 1)]
            tree += [(), ()]
        else:
            tree[node] = (-1, 0.0, 0, 0, float(-rate * g / (h + LEAF_PENALTY)))
    return tree


def fit_trees(x: np.ndarray, y: np.ndarray, classes: int, rounds: int, depth: int, rate: float,
              subsample: float, seed: int) -> BoostedTrees:
    """Minimise the log loss of the classes; the same rows in the same order repeat the model.

    The first trees do not depend on how many rounds follow.
    """
    rng = np.random.default_rng(seed)
    count = np.bincount(y, minlength=classes)
    with np.errstate(divide="ignore"):
        model = BoostedTrees(np.log(count / len(y)), gains=np.zeros((classes, x.shape[1])))
    margin, target = np.tile(model.start, (len(y), 1)), np.eye(classes)[y]
    for _ in range(rounds):
        rows = np.sort(rng.permutation(len(y))[:max(1, round(subsample * len(y)))])
        chance = _softmax(margin)
        trees = []
        for k in range(classes):
            tree = []
            if 0 < count[k] < len(y):
                tree = _grow(x, chance[:, k] - target[:, k], chance[:, k] * (1 - chance[:, k]), rows, depth, rate, model.gains[k])
                margin[:, k] += _walk(tree, x)
            trees.append(tree)
        model.rounds.append(trees)
    return model
