"""Near-duplicate texts by SimHash, searched through anchor points.

A fingerprint has a bit set where more than half of the text's word shingles do.  Two
fingerprints within a few bits of each other agree in one half up to half as many bits.
The codewords of a Hamming code are the anchors of each half: every value lies within one
bit of an anchor.  A fingerprint is sent to all anchors within that radius plus the bits
allowed, so any two that link meet at an anchor, and are compared only there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import bounded_slices, byte_texts, read_corpus, stored
from courtside.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# The Hamming code spans 31 bits of each half; the remaining bit is only compared.
_CODE_BITS = 31
_CODE_MASK = np.uint64((1 << _CODE_BITS) - 1)
_CHECKS = [np.uint64(sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)) for k in range(5)]
# An anchor with more fingerprints than this is split up.
CROWDED = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for one without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    size = min(shingle_words, len(found))
    starts = np.concatenate([[0], stops[:-1] + 1])[:len(found) - size + 1]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), stops[size - 1:].tolist())],
                      np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, bits) per row of ``docs``; ``bits`` is the fingerprint as a signed long."""
    def compute(batches):
        for piece in bounded_slices(batches, "text"):
            bits = np.array([fingerprint(t, shingle_words) for t in byte_texts(piece, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _syndrome(value: np.ndarray) -> np.ndarray:
    """Which bit, from 1, leads to the nearest codeword; 0 for a codeword."""
    return sum((np.bitwise_count(value & mask) & 1).astype(np.int64) << k for k, mask in enumerate(_CHECKS))


def _flips(radius: int) -> list[np.ndarray]:
    """By syndrome, the flips of up to ``radius`` bits that lead to a codeword."""
    flips = np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                      for bits in combinations(range(_CODE_BITS), n)], np.uint64)
    found = _syndrome(flips)
    return [flips[found == s] for s in range(1 << len(_CHECKS))]


def anchors_of(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor near each of the fingerprints, and the index of the fingerprint."""
    flips = _flips(1 + max_bits // 2)
    anchors, owners = [], []
    for half in range(2):
        value = (bits >> np.uint64(32 * half)) & _CODE_MASK
        syndrome = _syndrome(value)
        for s, patterns in enumerate(flips):
            rows = np.flatnonzero(syndrome == s)
            anchors.append(((value[rows, None] ^ patterns) | np.uint64(half << 32)).ravel())
            owners.append(np.repeat(rows, len(patterns)))
    return np.concatenate(anchors), np.concatenate(owners)


def spanning_links(group: np.ndarray, bits: np.ndarray, max_bits: int,
                   crowded: int = CROWDED) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other in their group.

    Rows are sorted by group and bits.  Small groups are compared pair by pair; in large
    ones each fingerprint looks up its possible neighbours, so time stays in proportion.
    Returns at most one link per row, to the smallest row it is connected with.
    """
    root = np.arange(len(group))

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(root, a, b)
            while (up := root[root]).tobytes() != root.tobytes():
                root[:] = up

    stop = np.searchsorted(group, group, side="right")
    size = stop - np.searchsorted(group, group)
    row = np.flatnonzero((size > 1) & (size <= crowded))
    step = 1
    while len(row := row[row + step < stop[row]]):
        near = np.bitwise_count(bits[row] ^ bits[row + step]) <= max_bits
        connect(row[near], row[near] + step)
        step += 1
    for first in np.unique(np.searchsorted(group, group[size > crowded])):
        members = bits[first:stop[first]]
        for n in range(1, max_bits + 1):
            for flip in combinations(range(64), n):
                other = members ^ np.uint64(sum(1 << b for b in flip))
                at = np.minimum(np.searchsorted(members, other), len(members) - 1)
                hit = np.flatnonzero(members[at] == other)
                connect(first + hit, first + at[hit])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def _compare(max_bits: int, limit: int, postpone: bool):
    """A mapInArrow function over rows sorted by (key, bits).

    Gives links (a, b); with ``postpone``, the rows of crowded keys pass as (a, null, key).
    """
    def batch_of(a, b, key) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b, key], ["a", "b", "key"])

    def compare(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        first = np.concatenate([[True], (key[1:] != key[:-1]) | (bits[1:] != bits[:-1])])
        key, bits = key[first], bits[first]
        a, b = spanning_links(key, bits, max_bits, limit)
        return batch_of(bits[a], pa.array(bits[b].view(np.int64)), pa.nulls(len(a), pa.int64()))

    def run(batches):
        key, bits, passed = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        parts: list[tuple] = []
        rows = 0
        for batch in chain_end(batches):
            if batch is not None:
                parts.append((batch.column("key").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)))
                rows += batch.num_rows
                if rows < 8 * limit:
                    continue
            key, bits = (np.concatenate([old, *new]) for old, new in zip((key, bits), zip(*parts))) if parts else (key, bits)
            parts, rows = [], 0
            if not len(key):
                continue
            whole = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
            if passed is not None:
                end = int(np.searchsorted(key, passed, side="right"))
                yield batch_of(bits[:end], pa.nulls(end, pa.int64()), pa.array(key[:end]))
                key, bits, whole = key[end:], bits[end:], max(0, whole - end)
                passed = passed if not len(key) else None
            if whole:
                yield compare(key[:whole], bits[:whole])
            key, bits = key[whole:], bits[whole:]
            if postpone and len(key) > limit:
                yield batch_of(bits, pa.nulls(len(bits), pa.int64()), pa.array(key))
                key, bits, passed = key[:0], bits[:0], key[-1]

    return run


def chain_end(batches):
    """The batches, then None."""
    yield from batches
    yield None


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints in column ``bits`` within ``max_bits``.

    An anchor that draws very many fingerprints is split: among the bits outside its half,
    cut into ``max_bits + 1`` blocks, any two that link have one block in common.
    """
    def spread(batches):
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for at in range(0, len(bits), 1 << 13):
                part = bits[at:at + (1 << 13)]
                anchor, owner = anchors_of(part.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(part[owner])],
                                                 ["key", "bits"])

    def compared(rows: DataFrame, postpone: bool) -> DataFrame:
        return (rows.repartition("key").sortWithinPartitions("key", F.expr("bits < 0"), "bits")
                .mapInArrow(_compare(max_bits, crowded, postpone), "a long, b long, key long"))

    first = stored(compared(distinct.select("bits").mapInArrow(spread, "key long, bits long"), True), "near-links")
    width = -(-33 // (max_bits + 1))
    other = F.expr("if(key >= 4294967296, shiftleft(a & 4294967295, 1), shiftrightunsigned(a, 31) & 8589934591)")
    blocks = F.array(*[F.xxhash64("key", F.lit(k), F.shiftrightunsigned(other, k * width) % (1 << width))
                       for k in range(max_bits + 1)])
    split = first.where("b is null").select(F.explode(blocks).alias("key"), F.col("a").alias("bits"))
    links = first.where("b is not null").select("a", "b")
    if first.where("b is null").isEmpty():
        return links
    return links.union(compared(split, False).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the text's own included.  Equal
    fingerprints are compared once, whatever their number.  Texts without words, null ones
    among them, have fingerprint 0 and link like others.  Rows that repeat an id stay
    apart; null ids never name a component.  An empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "fingerprint-groups")
    roots = connected_components(near_links(groups, max_bits)).withColumnRenamed("node", "bits")
    linked = groups.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.select("bits", "root").join(named, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def run_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
