"""Resolve display names to ids through a name directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import fold_name


def exact_name_index(directory: DataFrame) -> DataFrame:
    """(league_id, full_name) -> the id with the greatest directory position.

    Namesakes collapse to one id, as a lookup by name does.
    """
    return (directory.groupBy("league_id", "full_name")
                     .agg(F.max_by("id", "position").alias("resolved_id")))


def folded_name_index(directory: DataFrame) -> DataFrame:
    """(league_id, folded name) -> the id with the greatest position; accents and case ignored."""
    return (directory.withColumn("folded", fold_name(F.col("full_name")))
                     .groupBy("league_id", "folded")
                     .agg(F.max_by("id", "position").alias("folded_id")))


def resolve_exact(rows: DataFrame, directory: DataFrame, name_col: str = "player_name",
                  how: str = "inner") -> DataFrame:
    """Attach ``resolved_id`` to rows whose name equals a same-league directory name exactly."""
    index = exact_name_index(directory).withColumnRenamed("full_name", name_col)
    return rows.join(index, ["league_id", name_col], how)


def resolve_folded(rows: DataFrame, directory: DataFrame, name_col: str = "player_name",
                   how: str = "inner") -> DataFrame:
    """Attach ``folded_id`` by comparing folded names within the league."""
    keyed = rows.withColumn("folded", fold_name(F.col(name_col)))
    return keyed.join(folded_name_index(directory), ["league_id", "folded"], how).drop("folded")


def namesake_groups(directory: DataFrame) -> DataFrame:
    """Names held by two or more ids in one league, with the id a name lookup returns."""
    groups = directory.groupBy("league_id", "full_name").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.max_by("id", "position").alias("winner_id"))
    return groups.where(F.col("n_ids") >= 2)
