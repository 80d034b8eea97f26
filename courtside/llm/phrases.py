"""Document fingerprints from locally consistent parsing.

A text is cut into phrases, phrases into longer phrases, and so on.  Where to cut is
decided by deterministic coin tossing: each symbol is replaced by where it first differs
from its left neighbour, until few labels remain, and a phrase starts at every label that
is larger than both neighbours.  A cut depends only on a few symbols around it, so equal
passages have the same phrases inside, wherever they stand.  The names of all phrases are
sampled to a fingerprint of fixed length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, text_bytes
from courtside.llm.terms import powers

SLOTS = 64
# Phrases of the first levels are too short to tell texts apart.
FIRST_LEVEL = 2
EMPTY_SLOT = "--"
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


# Place of the lowest set bit of a byte; 0 for no difference, as inside a run of one symbol.
_LOWEST = np.array([(x & -x).bit_length() - 1 if x else 0 for x in range(256)], np.uint8)


def _left(symbols: np.ndarray, head: np.ndarray) -> np.ndarray:
    """The symbol before each; the first one of a text differs from it in its lowest bit."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[head] = symbols[head] ^ symbols.dtype.type(1)
    return before


def coin_toss(symbols: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Labels 0 to 5 in which unequal neighbours differ.

    Each round turns a symbol into twice the place of the lowest bit in which it differs
    from the symbol before, plus that bit: 64 bits become 7, then 4, 3 and 6 labels.
    ``head`` has the positions at which texts begin.
    """
    label = symbols
    if symbols.dtype != np.uint8:
        differ = symbols ^ _left(symbols, head)
        place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) & np.uint8(63)
        label = 2 * place + ((symbols >> place.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    for _ in range(3):
        place = _LOWEST[label ^ _left(label, head)]
        label = 2 * place + ((label >> place) & np.uint8(1))
    return label


def _cuts(symbols: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Where phrases start: at texts, and at labels larger than both neighbours."""
    label = coin_toss(symbols, head)
    cut = np.zeros(len(symbols), bool)
    cut[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    cut[head] = True
    return np.flatnonzero(cut)


def next_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut names into phrases and name these by their content; ``text`` has the text of each."""
    start = _cuts(names, np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])))
    place = np.arange(1, len(names) + 1) - np.repeat(start, np.diff(np.append(start, len(names))))
    return np.add.reduceat(_mixed(names + place.astype(np.uint64) * _STEP), start), text[start]


def first_level(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for bytes, named by differences of prefix sums."""
    start = _cuts(data, np.unique(offsets[:-1][np.diff(offsets) > 0]))
    power, inverse = powers(1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=total[1:])
    names = _mixed((total[np.append(start[1:], len(data))] - total[start]) * inverse[start])
    return names, np.searchsorted(offsets, start, side="right") - 1


def sketches(data: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """For every text and slot the smallest phrase name that falls there, cut to 8 bits; -1 for none."""
    n = len(offsets) - 1
    none = np.iinfo(np.uint64).max
    least = np.full(n * slots, none, np.uint64)
    names, text = first_level(data, offsets) if len(data) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    level = 1
    while len(names):
        # A text down to one phrase gives that phrase and is done.
        alone = np.bincount(text, minlength=n)[text] == 1
        kept = np.ones(len(names), bool) if level >= FIRST_LEVEL else alone
        value = _mixed(names[kept])
        np.minimum.at(least, text[kept] * slots + (value % np.uint64(slots)).astype(np.int64), value // np.uint64(slots))
        names, text = names[~alone], text[~alone]
        if len(names):
            names, text = next_level(names, text)
        level += 1
    return np.where(least == none, -1, (least & np.uint64(0xFF)).astype(np.int64)).reshape(n, slots)


def fingerprint_texts(docs: DataFrame, text_cols: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints; ``text_cols`` maps text columns to new names.

    A fingerprint is ``SLOTS`` groups of two characters.  Equal texts have equal
    fingerprints; null and empty texts have no phrase and a fingerprint of dashes.  Other
    columns stay.
    """
    kept = [c for c in docs.columns if c not in text_cols]

    def compute(batches):
        for batch in batches:
            for piece in bounded_slices([batch], next(iter(text_cols))):
                columns = [piece.column(c) for c in kept]
                for name in text_cols:
                    prints = []
                    for part in bounded_slices([piece], name):
                        for row in sketches(*text_bytes(part, name)).tolist():
                            prints.append("".join(EMPTY_SLOT if x < 0 else f"{x:02x}" for x in row))
                    columns.append(pa.array(prints, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *text_cols.values()])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.select(*kept, *text_cols).mapInArrow(
        compute, ", ".join([*kinds, *(f"`{c}` string" for c in text_cols.values())]))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of phrases that two texts have in common, from 0 to 1, by fingerprint."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    slots = F.filter(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                                 lambda i: F.struct(a.substr(2 * i + 1, F.lit(2)).alias("a"),
                                                    b.substr(2 * i + 1, F.lit(2)).alias("b"))),
                     lambda s: (s["a"] != EMPTY_SLOT) | (s["b"] != EMPTY_SLOT))
    equal = F.size(F.filter(slots, lambda s: s["a"] == s["b"]))
    return F.when(a == b, 1.0).otherwise(equal / F.greatest(F.size(slots), F.lit(1)))
