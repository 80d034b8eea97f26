"""Ordering within periods: top n, full rankings, podium places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import scratch_dir


def score_order(score_col: str = "composite_score",
                tie_cols: Sequence[str] = ("player_id",)) -> list[Column]:
    """Score descending with missing scores last, then the tie-break columns ascending."""
    return [F.col(score_col).desc_nulls_last(), *[F.col(c).asc() for c in tie_cols]]


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered from 1.

    ``row_number`` keeps at most n rows even when values tie.  Spark applies the
    limit inside each input partition before the shuffle, so only n rows per
    group and partition are exchanged, however large the group.
    """
    if n < 1:
        raise ValueError(f"n must be a positive integer, got {n}")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def rank_within_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      rank_col: str = "rank") -> DataFrame:
    """Number every row of its group 1, 2, ... in ``order`` with distinct ranks."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_across_tasks(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      rank_col: str = "rank") -> DataFrame:
    """The ranks of ``rank_within_group``, with a large group spread over many tasks.

    Rows are sorted in ranges of group and ``order``.  A row's rank is its place in its
    range plus the group's rows in the ranges before.  The sorted rows are stored first, so
    that their places hold.
    """
    spark, groups = df.sparkSession, list(group_cols)
    keys = [*[F.col(c) for c in groups], *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    path = scratch_dir(spark, "ranked")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(*[F.col(c).alias(f"_{c}") for c in groups], F.col("_range").alias("_of"),
                           (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]
    return (placed.join(ranges, [F.col("_range") == F.col("_of"), *same]).withColumn(rank_col, F.col("_place") + F.col("_shift"))
            .select(*df.columns, rank_col))
