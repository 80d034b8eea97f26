"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, so a least cosine is a greatest distance, epsilon.  They are
sorted by the cells, epsilon wide, of a grid on their leading principal directions, and the
sorted sequence is cut into intervals.  Two intervals whose boxes in those directions lie
further apart than epsilon can't hold a link and never meet.  The others are joined
recursively in tasks of bounded size, down to pieces that are compared vector by vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.chunks import read_corpus, stored
from courtside.llm.components import connected_components

LEAST_COSINE = 0.93
DIRECTIONS = 8
# Principal directions look at this many leading components of a vector; comparisons use all.
LEADING = 256
INTERVAL = 8192
PIECE = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite, and not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _of_one_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of each vector size in a batch."""
    sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, unit_vectors(batch.column("vector").take(pa.array(rows)))


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """The directions in which all vectors together spread most, as columns."""
    def products(batches):
        total = np.zeros((LEADING + 1, LEADING + 1))
        for batch in batches:
            for _, unit in _of_one_size(batch):
                part = np.ones((len(unit), min(unit.shape[1], LEADING) + 1))
                part[:, 1:] = unit[:, :LEADING]
                total[:part.shape[1], :part.shape[1]] += part.T @ part
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "value"])

    total = np.zeros((LEADING + 1) ** 2)
    sums = vectors.select("vector").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value"))
    for place, value in sums.toLocalIterator():
        total[place] = value
    total = total.reshape(LEADING + 1, -1)
    mean = total[0, 1:] / max(total[0, 0], 1)
    spread, directions = np.linalg.eigh(total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean))
    return directions[:, np.argsort(-spread)[:DIRECTIONS]]


def _apart(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> float:
    return float((np.maximum(0, np.maximum(low - other_high, other_low - high)) ** 2).sum())


def joined_intervals(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, least_cosine: float,
                     same: bool, piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of all links between two intervals of unit vectors.

    ``near_a`` and ``near_b`` are the vectors along the principal directions.  With ``same``,
    both intervals are one, and each link is given once, with i < j.
    """
    reach = (2 - 2 * least_cosine) * (1 + 1e-9) + 1e-12
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if a0 == a1 or b0 == b1 or (same and a0 >= b1):
            continue
        part_a, part_b = near_a[a0:a1], near_b[b0:b1]
        if _apart(part_a.min(0), part_a.max(0), part_b.min(0), part_b.max(0)) > reach:
            continue
        if max(a1 - a0, b1 - b0) > piece:
            middle_a, middle_b = (a0 + a1) // 2, (b0 + b1) // 2
            waiting += [(x0, x1, y0, y1) for x0, x1 in ((a0, middle_a), (middle_a, a1))
                        for y0, y1 in ((b0, middle_b), (middle_b, b1))]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= least_cosine)
        i, j = i + a0, j + b0
        yield (i[i < j], j[i < j]) if same else (i, j)


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all nodes that the links join the smallest root among them."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _compare(directions: np.ndarray, least_cosine: float):
    """A mapInArrow function over rows sorted by pair and side: each linked node with its links
    to the other side, and the smallest node they lead to within the pair."""
    def pairs(batches) -> Iterator[pa.Table]:
        parts: list[pa.RecordBatch] = []
        cuts = ((batch, np.flatnonzero(np.diff(batch.column("pair").to_numpy())) + 1) for batch in batches if batch.num_rows)
        for batch, ends in cuts:
            if parts and parts[-1].column("pair")[-1] != batch.column("pair")[0]:
                yield pa.Table.from_batches(parts)
                parts = []
            for start, stop in zip([0, *ends.tolist()], [*ends.tolist(), batch.num_rows]):
                parts.append(batch.slice(start, stop - start))
                if stop < batch.num_rows:
                    yield pa.Table.from_batches(parts)
                    parts = []
        if parts:
            yield pa.Table.from_batches(parts)

    def run(batches):
        for table in pairs(batches):
            table = table.combine_chunks()
            unit = unit_vectors(table.column("vector").chunk(0))
            near = unit[:, :LEADING] @ directions[:unit.shape[1]]
            copies = table.column("n").to_numpy()
            half = int(np.searchsorted(table.column("side").to_numpy(), 1))
            same = half == len(unit)
            other = 0 if same else half
            links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
            for i, j in joined_intervals(unit[:half], unit[other:], near[:half], near[other:], least_cosine, same):
                j = j + other
                links += np.bincount(i, copies[j], len(unit)).astype(np.int64) + np.bincount(j, copies[i], len(unit)).astype(np.int64)
                _connect(root, i, j)
            found = np.flatnonzero(links)
            node = table.column("node").chunk(0)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(found)), pa.array(links[found]), node.take(pa.array(root[found]))],
                                             ["node", "links", "root"])

    return run


def _in_grid_order(vectors: DataFrame, directions: np.ndarray, epsilon: float) -> DataFrame:
    """The vectors with their place along the directions and their interval of the grid order."""
    def locate(batches):
        for batch in batches:
            near = np.zeros((batch.num_rows, DIRECTIONS))
            for rows, unit in _of_one_size(batch):
                near[rows] = unit[:, :LEADING] @ directions[:unit.shape[1]]
            ends = pa.array(np.arange(0, near.size + 1, DIRECTIONS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(np.floor(near / epsilon).astype(np.int32).ravel()))],
                [*batch.schema.names, "near", "cells"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    placed = vectors.mapInArrow(locate, f"{columns}, near array<double>, cells array<int>")
    order = ["label", F.size("vector"), "cells", "node"]
    placed = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "grid-order")
    return placed.withColumn("range", F.shiftright("place", 33)).withColumn("interval", F.floor(F.col("place") / INTERVAL))


def _close_intervals(placed: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of intervals that may hold links, found among pairs of close ranges."""
    group = ["label", "size"]

    def boxes(*level: str) -> DataFrame:
        low, high = (F.array(*[f(F.col("near")[k]) for k in range(DIRECTIONS)]) for f in (F.min, F.max))
        return placed.withColumn("size", F.size("vector")).groupBy(*group, *level).agg(low.alias("low"), high.alias("high"))

    def close(a: str, b: str) -> Column:
        gap = F.zip_with(F.arrays_zip(f"{a}.low", f"{a}.high"), F.arrays_zip(f"{b}.low", f"{b}.high"),
                         lambda x, y: F.greatest(F.lit(0.0), x["low"] - y["high"], y["low"] - x["high"]))
        return F.aggregate(gap, F.lit(0.0), lambda s, g: s + g * g) <= reach

    def met(level: str, boxes_: DataFrame) -> tuple[DataFrame, DataFrame]:
        return boxes_.alias("a"), boxes_.alias("b")

    a, b = met("range", boxes("range"))
    same_group = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in group]
    ranges = stored(a.join(b, [*same_group, F.col("a.range") <= F.col("b.range"), close("a", "b")])
                    .select("a.label", "a.size", F.col("a.range").alias("first"), F.col("b.range").alias("second")), "close-ranges")
    a, b = met("interval", stored(boxes("range", "interval"), "intervals"))
    in_first = [F.col(f"r.{c}") == F.col(f"a.{c}") for c in group] + [F.col("r.first") == F.col("a.range")]
    return (ranges.alias("r").join(a, in_first)
            .join(b, [*same_group, F.col("r.second") == F.col("b.range"), F.col("a.interval") <= F.col("b.interval"), close("a", "b")])
            .select("a.label", "a.size", F.col("a.interval").alias("first"), F.col("b.interval").alias("second")))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``vectors``.

    Vectors link when their labels are equal and their cosine is ``least_cosine`` or more.
    ``component_id`` is the smallest id that links lead to, the row's own included, and
    ``kept`` marks the row that has it.  Vectors link with nothing when their label is null,
    or when they are null, empty, zero or have a null or non-finite component; nor do vectors
    of different sizes.  Equal vectors are compared once, whatever their number.  Rows that
    repeat an id stay apart; null ids never name a component that has others.  An empty
    table gives an empty one.
    """
    vector = F.col(vector_col)
    links = F.col(label_col).isNotNull() & usable(vector)
    hashes = [F.lpad(F.hex(F.xxhash64(F.lit(k), label_col, vector)), 16, "0") for k in range(2)]
    rows = vectors.select(F.col(id_col).alias("id"), F.when(links, F.concat(*hashes)).alias("node"),
                          F.col(label_col).alias("label"), vector.alias("vector"))
    named = stored(rows.select("id", "node"), "vector-nodes")
    groups = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"),
        F.min("id").alias("least")), "distinct-vectors")

    reach = 2 - 2 * least_cosine
    directions = principal_directions(groups)
    placed = _in_grid_order(groups.select("node", "label", "vector", "n"), directions, sqrt(reach))
    pairs = stored(_close_intervals(placed, reach * (1 + 1e-9) + 1e-12)
                   .withColumn("pair", F.monotonically_increasing_id()), "interval-pairs")
    sides = pairs.select("pair", "label", "size", F.col("first").alias("interval"), F.lit(0).alias("side")).union(
        pairs.where("first <> second").select("pair", "label", "size", "second", F.lit(1)))
    members = placed.withColumn("size", F.size("vector")).join(sides, ["label", "size", "interval"])
    found = stored(members.select("pair", "side", "place", "node", "n", "vector")
                   .repartition("pair").sortWithinPartitions("pair", "side", "place").drop("place")
                   .mapInArrow(_compare(directions, least_cosine), "node string, links long, root string"), "vector-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = (groups.select("node", "n", "least").join(roots, "node", "left")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    alone = named.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (named.join(groups, "node").select("id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col))


def run_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of every embedding within its label, and the one of each group to keep."""
    return linked_vectors(read_corpus(spark, data_dir, "embeddings"))
