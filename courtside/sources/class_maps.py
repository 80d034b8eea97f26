"""Class encoding maps: JSON objects from award class to model code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_map_entries(maps: DataFrame) -> DataFrame:
    """One row per (map, class): map_id, map_name, class, code.

    A key that is not an integer, or a value that is not one, stops the job.
    """
    parsed = maps.select("map_id", "map_name",
                         F.from_json("body", "map<string,int>", {"mode": "FAILFAST"}).alias("m"))
    entries = parsed.select("map_id", "map_name", F.explode("m").alias("k", "code"))
    key = F.trim(F.col("k"))
    checked = F.when(key.rlike(r"^[+-]?[0-9]+$"), key.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("class map key is not an integer: "), F.col("k"))).cast("int"))
    return entries.select("map_id", "map_name", checked.alias("class"),
                          F.col("code").cast("int").alias("code"))


def entries_of(maps: DataFrame, map_id: int) -> DataFrame:
    return class_map_entries(maps).where(F.col("map_id") == map_id).select("class", "code")
