"""Keep the latest version of every record of a re-sending feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows equal in key and version are copies of each other, so which copy is
    kept does not matter.  Rows are dealt out by the first key column before any
    sort: a task that reads the feed holds none of it in memory, and the records of
    one game travel together, which compresses well.  So the first key column must
    have many values.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (df.repartition(keys[0])
              .withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def distinct_versions(df: DataFrame, keys: Sequence[str], version_col: str = "ingested_at") -> DataFrame:
    """One row per (key, version): exact repeats of the feed counted once."""
    return df.dropDuplicates([*keys, version_col])
