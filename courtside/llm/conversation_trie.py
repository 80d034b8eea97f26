"""Prefix trie of conversations: how many share each opening, and what sharing it saves.

Conversations with the same turns are counted as one sequence.  The distinct sequences are
sorted and cut into ranges.  Each range numbers its turns by a dictionary and puts its
sequences into a ternary search tree, the middle ones first, so that the tree is balanced.
A backward pass over its nodes adds up members, leaves and savings.  Only the prefixes of a
range's first and last sequence can go on in the ranges beside it; these boundary nodes are
merged across ranges at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import stored
from courtside.llm.mixing import word_count

# A tree takes sequences until they have this many turns together.
RANGE_TURNS = 1 << 18
_NO_ID = (1 << 63) - 1
_NODE = ("least long, depth long, parent_least long, n long, children long, leaves long, saved long, ends string, "
         "words long, key binary, parent_key binary")
_NODE_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str,
                   text_col: str) -> DataFrame:
    """One row (id, turns, key1, key2) per conversation; a turn is two hashes of its role and text, and its words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        word_count(text).alias("words")).alias("said"))
    if conversations is not None:
        said = said.union(conversations.select(F.col(id_col).cast("long"), F.lit(None).cast(said.schema["said"].dataType)))
    in_order = F.sort_array(F.collect_list("said"))
    rows = said.groupBy("id").agg(F.transform(in_order, lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))
    return rows.select("id", "turns", F.xxhash64("turns").alias("key1"), F.xxhash64(F.lit(1), "turns").alias("key2"))


def _joined_ids(batches):
    """Runs of sorted ids with equal keys as comma-joined texts, at most one batch long."""
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in ("key1", "key2")])
        first = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1]) if batch.num_rows else np.zeros(0, np.int64)
        ids = batch.column("id").to_pylist()
        runs = [ids[a:b] for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[0, first]), pa.array(key[1, first]), pa.array([r[0] for r in runs], pa.int64()),
             pa.array([next((i for i in r[:2] if i is not None), None) for r in runs], pa.int64()),
             pa.array([len(r) for r in runs], pa.int64()),
             pa.array([",".join("" if i is None else str(i) for i in r) for r in runs], pa.string())],
            ["key1", "key2", "start", "least", "n", "ids"])


def _digest_ids(batches):
    """SHA-256 of each key's ids, whose parts arrive in order."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("key1", "key2", "least", "n", "ids"))))
    done: list[tuple] = []

    def ready() -> pa.RecordBatch:
        columns = list(zip(*done))
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["least", "n", "ends"])

    for _, parts in groupby(rows, key=lambda r: r[:2]):
        digest, least, n = hashlib.sha256(), None, 0
        for _, _, part_least, size, ids in parts:
            digest.update(("," * bool(n) + ids).encode())
            least, n = part_least if least is None else least, n + size
        done.append((least, n, digest.hexdigest()))
        if len(done) >= 10_000:
            yield ready()
    if done:
        yield ready()


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row (turns, least, n, ends) per distinct sequence, with the digest of its conversations' ids.

    A digest needs its ids in order, so a sequence's ids end up in one task; they come
    there already joined to long texts, which takes little time or memory.
    """
    keys = ["key1", "key2"]
    parts = (sequences.select(*keys, "id").repartitionByRange(*keys, "id").sortWithinPartitions(*keys, "id")
             .mapInArrow(_joined_ids, "key1 long, key2 long, start long, least long, n long, ids string"))
    ends = (parts.repartition(*keys).sortWithinPartitions(*keys, "start")
            .mapInArrow(_digest_ids, "least long, n long, ends string"))
    return sequences.join(ends, F.col("id").eqNullSafe(F.col("least"))).select("turns", "least", "n", "ends")


def median_order(size: int) -> Iterator[int]:
    """The numbers below ``size``, each range's middle before its halves."""
    waiting = [(0, size)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(middle + 1, high), (low, middle)]


class TernaryTree:
    """Trie nodes whose children form a binary search tree.

    Node 0 is the root, so a link of 0 leads nowhere.  A node always follows its parent.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.depth = [-1], [0], [0]
        self.low, self.equal, self.high = [0], [0], [0]

    def insert(self, codes: list[int]) -> int:
        """Add a sequence and return its last node."""
        at = 0
        for code in codes:
            side, link = self.equal, at
            here = side[link]
            while here and self.code[here] != code:
                side, link = (self.low if code < self.code[here] else self.high), here
                here = side[link]
            if not here:
                here = side[link] = len(self.code)
                self.code.append(code)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for links in (self.low, self.equal, self.high):
                    links.append(0)
            at = here
        return at


def _range_nodes(turns: pa.ListArray, least: list, n: list[int], ends: list[str]) -> pa.RecordBatch:
    """All trie nodes of sorted distinct sequences.

    Boundary nodes have a key.  Their sums are those of the nodes below them that this
    range holds whole.
    """
    sizes = turns.value_lengths().to_numpy(zero_copy_only=False)
    flat = turns.flatten()
    pairs = np.empty(len(flat), [("a", np.int64), ("b", np.int64)])
    pairs["a"], pairs["b"] = flat.field("a").to_numpy(), flat.field("b").to_numpy()
    turn, first_at, codes = np.unique(pairs, return_index=True, return_inverse=True)
    words_of = flat.field("words").to_numpy()[first_at].tolist()
    stops = np.cumsum(sizes)
    codes, starts, stops = codes.tolist(), (stops - sizes).tolist(), stops.tolist()

    tree = TernaryTree()
    last = [0] * len(n)
    for i in median_order(len(n)):
        last[i] = tree.insert(codes[starts[i]:stops[i]])
    count = len(tree.code)
    members, lowest, digest = [0] * count, [_NO_ID] * count, [None] * count
    for i, at in enumerate(last):
        members[at], lowest[at], digest[at] = n[i], _NO_ID if least[i] is None else least[i], ends[i]

    keys: list[bytes | None] = [None] * count
    for end in (last[0], last[-1]):
        path = []
        while end:
            path.append(end)
            end = tree.parent[end]
        prefix = xxhash.xxh3_128()
        keys[0] = prefix.digest()
        for at in reversed(path):
            prefix.update(turn[tree.code[at]].tobytes())
            keys[at] = prefix.digest()

    words = [0, *(words_of[c] for c in tree.code[1:])]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for at in range(count - 1, -1, -1):
        up = tree.parent[at]
        if keys[at] is None:
            leaves[at] = leaves[at] or 1
            saved[at] += (members[at] - 1) * words[at]
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
        if at:
            members[up] += members[at]
            lowest[up] = min(lowest[up], lowest[at])
    # Boundary nodes count their members above as well, but each range reports all it has.
    known = [None if keys[up] is not None else lowest[up] for up in tree.parent]
    ids = lambda values: pa.array([None if v == _NO_ID else v for v in values], pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids(lowest), pa.array(tree.depth, pa.int64()), ids(known), *(pa.array(x, pa.int64()) for x in (members, children, leaves, saved)),
         pa.array(digest, pa.string()), pa.array(words, pa.int64()), pa.array(keys, pa.binary()),
         pa.array([None if not at else keys[up] for at, up in enumerate(tree.parent)], pa.binary())], _NODE_COLUMNS)


def _nodes(batches):
    """A mapInArrow function over sorted sequences; a new tree begins every ``RANGE_TURNS`` turns."""
    parts: list[pa.RecordBatch] = []
    size = 0

    def built() -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        parts.clear()
        return _range_nodes(table.column("turns").chunk(0), *(table.column(c).to_pylist() for c in ("least", "n", "ends")))

    for batch in batches:
        at = 0
        ends = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False)) if batch.num_rows else []
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + RANGE_TURNS - size, side="right")))
            parts.append(batch.slice(at, stop - at))
            size += int(ends[stop - 1]) - before
            at = stop
            if size >= RANGE_TURNS or at < batch.num_rows:
                yield built()
                size = 0
    if parts:
        yield built()


def _merged_boundary(batches):
    """Finish the boundary nodes, deepest first: each adds its sums to the one above it."""
    rows = [r for b in batches for r in b.to_pylist()]
    rows.sort(key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        up = by_key.get(r["parent_key"])
        r["leaves"] = r["leaves"] or 1
        r["saved"] += (r["n"] - 1) * r["words"]
        if up is not None:
            up["children"] += 1
            up["leaves"] += r["leaves"]
            up["saved"] += r["saved"]
            r["parent_least"] = up["least"]
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at:at + 10_000], pa.schema(
            [(c, pa.binary() if "key" in c else pa.string() if c == "ends" else pa.int64()) for c in _NODE_COLUMNS]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Columns: ``id_col``, the smallest id of the node's members, which are all conversations
    that begin with it; ``depth``; ``parent_<id_col>``; ``n_convs``, the members;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` of the subtree, where each node saves its
    last turn's words once per further member; ``ends_sha256``, of the ids, ascending and
    comma-joined, of the members that end there.

    ``conversations`` may name conversations without turns.  Turns are ordered by number,
    null first, then by a hash of role and text; repeated rows are repeated turns.  Null roles
    and texts are empty.  Turns whose id is null form one conversation, written as an empty id
    and never a smallest member beside others.  Without conversations there is no node.
    A conversation is handled whole, in about 30 bytes a turn.
    """
    sequences = stored(turn_sequences(turns, conversations, id_col, turn_col, role_col, text_col), "turn-sequences")
    nodes = stored(distinct_sequences(sequences).repartitionByRange("turns").sortWithinPartitions("turns")
                   .mapInArrow(_nodes, _NODE), "trie-nodes")
    same = {c: F.max(c) for c in ("depth", "ends", "words", "parent_key", "parent_least")}
    sums = {c: F.sum(c) for c in ("n", "children", "leaves", "saved")} | {"least": F.min("least")}
    boundary = nodes.where("key is not null").groupBy("key").agg(*[f.alias(c) for c, f in (same | sums).items()])
    boundary = stored(boundary.select(_NODE_COLUMNS).repartition(1).mapInArrow(_merged_boundary, _NODE), "trie-boundary")
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_least").join(
        boundary.select(F.col("key").alias("parent_key"), F.col("least").alias("parent_least")), "parent_key")
    found = inner.where("parent_key is null").unionByName(below).unionByName(boundary)
    return found.select(
        F.col("least").alias(id_col), "depth", F.col("parent_least").alias(f"parent_{id_col}"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
