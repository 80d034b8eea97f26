"""Derivatives against differences, probabilities that sum to 1, and scores of held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from courtside.llm import recurrent
from courtside.llm.lm_scoring import (HEADS, build_vocabulary, count_words, ending_class, numbered_texts, score_documents,
                                      tokens, train)


def small_model(seed=0):
    counts = np.random.default_rng(seed).integers(1, 100, 2 * recurrent.GROUP + 5)
    return {k: v.astype(np.float64) for k, v in recurrent.initial_weights(2 * recurrent.GROUP, counts).items()}


def test_derivatives():
    weights = small_model()
    symbols = np.random.default_rng(1).integers(0, 133, (6, 3))
    symbols[4:, 1] = -1
    state = np.zeros((3, recurrent.STATE))
    slope, _, _ = recurrent.slopes(weights, symbols, state)
    for name, values in weights.items():
        flat, at = values.reshape(-1), np.abs(slope[name]).argmax()
        kept, losses = flat[at], []
        for step in (0.01, -0.01):
            flat[at] = kept + step
            losses.append(recurrent.slopes(weights, symbols, state)[1])
        flat[at] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[name].reshape(-1)[at], rel=1e-3), name


def test_chances_sum_to_one_and_lanes_do_not_matter():
    weights, rng = small_model(), np.random.default_rng(2)
    state = np.repeat(rng.normal(0, 0.5, (1, recurrent.STATE)), 133, 0)
    chance, _ = recurrent.log_chances(weights, state, np.arange(133))
    assert np.exp(chance).sum() == pytest.approx(1)
    texts = [(i, rng.integers(0, 133, n)) for i, n in enumerate([1, 300, 64, 65, 7, 128])]
    unseen = np.full(7, 0.1)
    scores = [{n: a.sum() for n, a, _ in recurrent.score_texts(weights, texts, unseen, lanes, window)}
              for lanes, window in ((1, 500), (4, 64), (9, 3))]
    for other in scores[1:]:
        assert other == pytest.approx(scores[0], rel=1e-4)


def plain_score(weights, vocabulary, seen, found):
    """The log10 probability of a text, word by word from the definition."""
    w = {k: v.astype(np.float64) for k, v in weights.items()}
    size, state, total = recurrent.STATE, np.zeros(recurrent.STATE), 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    chances = lambda score: np.exp(score) / np.exp(score).sum()
    for word in found:
        rank = vocabulary.rank.get(word, -1)
        groups = HEADS // recurrent.GROUP
        of_class = chances(state @ w["class"] + w["class_bias"])
        if 0 <= rank < HEADS:
            group, slot = divmod(rank, recurrent.GROUP)
            symbol, chance = rank, of_class[group] * chances(state @ w["word"][group] + w["word_bias"][group])[slot]
        else:
            ending = ending_class(word)
            symbol, unseen = HEADS + ending, vocabulary.unseen
            # A word never seen may be any class's, each with its share of unseen words.
            chance = (of_class[groups + ending] * (1 - unseen[ending]) * seen[word] / vocabulary.ending_total[ending] if seen[word]
                      else of_class[groups:] @ unseen)
        total += math.log10(chance)
        given, back = w["input"][symbol], state @ w["state"]
        update, reset = sigmoid(given[:size] + back[:size]), sigmoid(given[size:2 * size] + back[size:2 * size])
        new = np.tanh(given[2 * size:] + reset * back[2 * size:])
        state = new + update * (state - new)
    return total


def test_scores_of_a_small_corpus(spark):
    """Texts of two made-up languages: context tells which one goes on."""
    rng = random.Random(6)
    words = [[f"{a}{i}" for i in range(150)] for a in "xy"]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(60)), "n") for i in range(900)]
    odd = [(900, None, "n"), (901, "", "n"), (902, "NEW word X1 new", "n"), (903, "x1 " * 5000, "n"), (904, "x1 x2", "n"), (904, "x3", "n"), (None, "y1", "n")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, n string")
    learn = docs.where("doc_id < 800")
    counts = count_words(learn).cache()
    vocabulary = build_vocabulary(counts)
    weights = train(numbered_texts(learn, vocabulary), vocabulary)
    got = {r.doc_id: r for r in score_documents(docs, counts, vocabulary, weights).collect()}
    seen = Counter(t for _, text, _ in rows[:800] for t in tokens(text.encode()))
    total, distinct = sum(seen.values()), len(seen)
    texts = {}
    for name, text, _ in rows + odd:
        texts.setdefault(name, []).extend(tokens((text or "").encode()))
    assert got.keys() == texts.keys()
    for name, found in texts.items():
        base = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in found)
        assert (got[name].n_tokens, got[name].n_known) == (len(found), sum(t in seen for t in found))
        assert got[name].base_score == pytest.approx(base)
    held = [got[i] for i in range(800, 900)]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    for name in (805, 902, 903):
        assert got[name].score == pytest.approx(plain_score(weights, vocabulary, seen, texts[name]), rel=1e-4)
    assert ending_class(b"abc") == ending_class(b"xbc")


def test_every_token_of_a_text_is_learned_from():
    """Symbols that only follow each other late in long texts become likely there."""
    rng = np.random.default_rng(4)
    start = {k: v.astype(np.float32) for k, v in small_model().items()}
    texts = [np.concatenate([rng.integers(0, 60, 300), np.tile([100, 101], 50 + i)]) for i in range(300)]
    found, seen = recurrent.learn(start, texts, 0.01)
    assert seen == sum(map(len, texts))
    late = lambda weights: sum(a[300:].sum() for _, a, _ in recurrent.score_texts(weights, enumerate(texts), np.full(7, 0.1)))
    assert late(found) > 0.5 * late(start)


def test_long_texts_reach_the_weights_whole(spark):
    """The end of made-up long texts has words that their first half never has."""
    rng = random.Random(3)
    rows = [(i, " ".join([rng.choice("abcdefgh") for _ in range(400)] + ["late", "word"] * 200)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = build_vocabulary(count_words(docs))
    spans = numbered_texts(docs, vocabulary)
    assert sum(len(r.codes) // 4 for r in spans.collect()) == vocabulary.total == 60 * 801


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    counts = count_words(docs)
    vocabulary = build_vocabulary(counts)
    weights = train(numbered_texts(docs, vocabulary), vocabulary)
    assert score_documents(docs, counts, vocabulary, weights).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = score_documents(some, counts, vocabulary, weights).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score < 0
