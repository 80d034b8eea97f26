"""A gated recurrent language model in numpy with a class-factored softmax.

Symbols 0 to ``heads - 1`` are frequent words, in classes of ``GROUP`` by rank; each later
symbol is a whole class of rarer words.  The model first gives the class of the next word a
probability and then, for frequent words, the word within its class, so a step costs the
size of two small softmaxes and not that of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

GROUP = 64
STATE = 16
WINDOW = 32
Weights = dict[str, np.ndarray]
# Softmax rows worked on at once: they stay in the processor's cache, and their products are
# too small for BLAS to start threads beside those of other tasks.
_ROWS = 240


def initial_weights(heads: int, counts: np.ndarray, seed: int = 11) -> Weights:
    """Random weights whose biases already give every symbol its share of ``counts``."""
    rng = np.random.default_rng(seed)
    groups, symbols = heads // GROUP, len(counts)
    share = np.maximum(counts, 0.5) / np.maximum(counts, 0.5).sum()
    by_class = np.concatenate([share[:heads].reshape(groups, GROUP).sum(1), share[heads:]])
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {"input": normal(0.3, symbols, 3 * STATE), "state": normal(0.25, STATE, 3 * STATE),
            "class": normal(0.05, STATE, len(by_class)), "class_bias": np.log(by_class).astype(np.float32),
            "word": normal(0.05, groups, STATE, GROUP),
            "word_bias": np.log(share[:heads].reshape(groups, GROUP)).astype(np.float32)}


def step_through(weights: Weights, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States before every step of ``symbols`` (steps, lanes) and after the last, and what
    the way back needs."""
    given = weights["input"][symbols]
    states, kept = np.empty((len(symbols) + 1, *state.shape), np.float32), []
    states[0] = state
    for t in range(len(symbols)):
        back = states[t] @ weights["state"]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[t, :, :2 * STATE] + back[:, :2 * STATE]))
        new = np.tanh(given[t, :, 2 * STATE:] + gates[:, STATE:] * back[:, 2 * STATE:])
        states[t + 1] = new + gates[:, :STATE] * (states[t] - new)
        kept.append((gates, new, back[:, 2 * STATE:]))
    return states, kept


def _softmax(state: np.ndarray, weight: np.ndarray, bias: np.ndarray, place: np.ndarray,
             unseen: np.ndarray | None = None, slope: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability at ``place`` in each row; with ``unseen``, also that of all places weighted by it.

    With ``slope`` (by weight, by bias), adds the loss's derivatives to it and returns those of
    the states instead.  Sums divide the narrow states, not the wide rows of exponentials.
    """
    kind = np.result_type(state, weight)
    log_chance = np.empty(len(place), kind)
    second = None if unseen is None and slope is None else np.empty(state.shape if slope else len(place), kind)
    # Sums ride along in matrix products: BLAS would start threads for products with a single vector.
    summed = np.ones((len(bias), 2), kind)
    if unseen is not None:
        summed[:, 1] = unseen
    # States lie within -1 and 1, which bounds the scores; most weights need no clipping.
    far = (np.abs(weight).sum(0) + np.abs(bias)).max() > 40
    for first in range(0, len(place), _ROWS):
        at = slice(first, first + _ROWS)
        score = state[at] @ weight
        score += bias
        if far:
            np.clip(score, -40, 40, out=score)
        picked = np.arange(len(score)), place[at]
        log_chance[at] = score[picked]
        np.exp(score, out=score)
        total, rest = (score @ summed).T
        log_chance[at] -= np.log(total)
        if unseen is not None:
            second[at] = np.log(rest / total + 1e-30)
        if slope is not None:
            score[picked] -= total
            part = 1 / total[:, None]
            pull = np.concatenate([state[at] * part, part], 1).T @ score
            slope[0][...] += pull[:-1]
            slope[1][...] += pull[-1]
            second[at] = (score @ weight.T) * part
    return log_chance, second


def log_chances(weights: Weights, state: np.ndarray, symbol: np.ndarray, unseen: np.ndarray | None = None,
                slope: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state.

    With ``unseen``, the share of each class that unseen words have, also the log
    probability of such a word.  With ``slope``, adds the loss's derivatives to it and
    returns those of the states instead.
    """
    groups = weights["word"].shape[0]
    group = np.where(symbol < groups * GROUP, symbol // GROUP, symbol - groups * (GROUP - 1))
    log_chance, second = _softmax(state, weights["class"], weights["class_bias"], group, unseen,
                                  slope and (slope["class"], slope["class_bias"]))
    order = np.argsort(group.astype(np.int16), kind="stable")
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    for g in range(groups):
        at = order[ends[g]:ends[g + 1]]
        if not len(at):
            continue
        log_inner, pull = _softmax(state[at], weights["word"][g], weights["word_bias"][g], symbol[at] % GROUP,
                                   slope=slope and (slope["word"][g], slope["word_bias"][g]))
        log_chance[at] += log_inner
        if slope is not None:
            second[at] += pull
    return log_chance, second


def slopes(weights: Weights, symbols: np.ndarray, state: np.ndarray) -> tuple[Weights, float, np.ndarray]:
    """Derivatives of the summed loss within one window, the loss, and the last state.

    Negative symbols are padding: they follow the end of a text and count for nothing.
    """
    real = symbols >= 0
    filled = np.maximum(symbols, 0)
    states, kept = step_through(weights, filled, state)
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    log_chance, pull = log_chances(weights, states[:-1][real], filled[real], slope=slope)
    outer = np.zeros_like(states[:-1])
    outer[real] = pull
    carry = np.zeros_like(state)
    into = np.zeros((*symbols.shape, 3 * STATE), np.float32)
    for t in range(len(symbols) - 1, -1, -1):
        gates, new, back = kept[t]
        update, reset = gates[:, :STATE], gates[:, STATE:]
        d_new = carry * (1 - update) * (1 - new ** 2)
        d_gates = np.concatenate([carry * (states[t] - new), d_new * back], 1) * gates * (1 - gates)
        into[t] = np.concatenate([d_gates, d_new], 1)
        d_back = np.concatenate([d_gates, d_new * reset], 1)
        slope["state"] += states[t].T @ d_back
        carry = carry * update + d_back @ weights["state"].T + outer[t]
    # Sums by symbol over sorted rows take a fraction of the time that np.add.at does.
    order = np.argsort(filled, axis=None, kind="stable")
    used, first = np.unique(filled.ravel()[order], return_index=True)
    slope["input"][used] = np.add.reduceat(into.reshape(-1, 3 * STATE)[order], first, axis=0)
    return slope, -float(log_chance.sum()), states[-1]


def learn(weights: Weights, texts: Iterable[np.ndarray], rate: float, lanes: int = 128) -> tuple[Weights, int]:
    """Adam over all symbols of ``texts`` by truncated backpropagation; returns weights and tokens seen.

    Texts are read side by side, window by window.  A text's state is carried on up to its
    end, derivatives end at the window.  When few texts are left, several windows make one
    step, so that a long text at the end doesn't pull the weights its way.
    """
    weights = {k: v.copy() for k, v in weights.items()}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    power = {k: np.zeros_like(v) for k, v in weights.items()}
    texts, running, state = iter(texts), [], np.zeros((0, STATE), np.float32)
    slope, seen, n, tokens = None, 0, 0, 0
    while True:
        new = list(islice(texts, lanes - len(running)))
        running += new
        if running:
            state = np.concatenate([state, np.zeros((len(new), STATE), np.float32)])
            window = np.full((WINDOW, len(running)), -1, np.int64)
            for lane, rest in enumerate(running):
                window[:len(rest), lane] = rest[:WINDOW]
            more, _, state = slopes(weights, window, state)
            slope = more if slope is None else {k: s + more[k] for k, s in slope.items()}
            seen += int((window >= 0).sum())
            longer = [lane for lane, rest in enumerate(running) if len(rest) > WINDOW]
            running, state = [running[lane][WINDOW:] for lane in longer], state[longer]
        if seen and (not running or 2 * seen >= lanes * WINDOW):
            n, tokens = n + 1, tokens + seen
            size = rate * np.sqrt(1 - 0.99 ** n) / (1 - 0.9 ** n)
            for k, s in slope.items():
                s /= seen
                mean[k] += 0.1 * (s - mean[k])
                power[k] += 0.01 * (s * s - power[k])
                weights[k] -= size * mean[k] / (np.sqrt(power[k]) + 1e-7)
            slope, seen = None, 0
        elif not running:
            return weights, tokens


def score_texts(weights: Weights, texts: Iterable[tuple[object, np.ndarray]], unseen: np.ndarray,
                lanes: int = 320, window: int = 64) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """For every (name, symbols) the log probabilities of its symbols, and of an unseen word there.

    ``unseen`` has the share of each class that goes to unseen words.  Texts are read side
    by side in lanes.  A text keeps its lane, and its state from window to window, up to
    its end; then the next one starts there from the empty state.
    """
    texts = iter(texts)
    state = np.zeros((lanes, STATE), np.float32)
    running: list = [None] * lanes
    while True:
        for lane, now in enumerate(running):
            if now is None and (following := next(texts, None)) is not None:
                name, symbols = following
                running[lane] = [name, symbols, 0, np.empty((2, len(symbols)), np.float32)]
                state[lane] = 0
        used = [lane for lane, now in enumerate(running) if now is not None]
        if not used:
            return
        symbols = np.full((len(used), window), -1, np.int64)
        for row, lane in enumerate(used):
            _, whole, at, _ = running[lane]
            piece = whole[at:at + window]
            symbols[row, :len(piece)] = piece
        symbols = symbols.T
        real = symbols >= 0
        states, _ = step_through(weights, np.maximum(symbols, 0), state[used])
        state[used] = states[-1]
        before, symbol = states[:-1][real], symbols[real]
        both = np.zeros((2, *symbols.shape), np.float32)
        both[0, real], both[1, real] = log_chances(weights, before, symbol, unseen)
        for row, lane in enumerate(used):
            name, whole, at, out = running[lane]
            size = min(window, len(whole) - at)
            out[:, at:at + size] = both[:, :size, row]
            running[lane][2] = at + size
            if at + size == len(whole):
                yield name, out[0], out[1]
                running[lane] = None
