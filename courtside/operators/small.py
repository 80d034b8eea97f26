"""Joins against small per-group tables, broadcast only when their measured size allows it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``big`` to an aggregate table that is usually small.

    The table is computed and cached first, so Spark plans the join by its real size in bytes:
    up to ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, beyond it both sides shuffle.
    """
    small = small.cache()
    small.count()
    return big.join(small, list(on), how)
