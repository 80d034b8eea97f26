"""Boosted trees: separable classes are learned, fits repeat, and fewer rounds are a prefix."""

import numpy as np

from courtside.operators.boosting import MISSING, fit_trees

SETTINGS = {"classes": 4, "depth": 3, "rate": 0.3, "subsample": 0.8, "seed": 3}


def test_separable_classes():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 5))
    x[::7, 4] = MISSING
    y = np.where(x[:, 2] > 0.5, 3, np.where(x[:, 0] > 0, 1, 0))
    model = fit_trees(x, y, rounds=40, **SETTINGS)
    chances = model.chances(x)
    assert (chances.argmax(1) == y).mean() > 0.97
    assert (chances[:, 2] == 0).all() and np.allclose(chances.sum(1), 1)
    assert model.gains[3].argmax() == 2 and (model.gains[2] == 0).all()
    again = fit_trees(x, y, rounds=10, **SETTINGS)
    assert (again.chances(x) == model.chances(x, 10)).all()


def test_one_class_and_constant_features():
    model = fit_trees(np.zeros((3, 2)), np.array([1, 1, 1]), rounds=2, **SETTINGS)
    assert model.chances(np.ones((1, 2))).tolist() == [[0, 1, 0, 0]]
