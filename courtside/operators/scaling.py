"""Median filling, z-scores and min-max norms within groups.

Each statistic is a grouped aggregate (partial aggregation on the map side, so a
hot group costs one row per partition in the exchange), joined back to the rows
through a size-checked broadcast; no window holds a whole group in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.small import join_small


def _present(df: DataFrame, metrics: Sequence[str]) -> list[str]:
    return [m for m in metrics if m in df.columns]


# The exact median is looked for between these approximate percentiles.  Their rank error is
# at most n / MEDIAN_ACCURACY, a tenth of their distance from the middle.
MEDIAN_BRACKET = (0.499, 0.501)
MEDIAN_ACCURACY = 10_000


def group_medians(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Exact median of each metric's non-null values per group (mean of the two middle values).

    Bounded sketches first narrow each median to a short range of values.  Values below the
    range are only counted, those above it dropped, and equal ones merged before the shuffle,
    so a group of any size sorts a small part of its distinct values, and that sort can spill.
    """
    groups = list(group_cols)
    ranges = df.groupBy(*groups).agg(*[
        F.struct(F.count(m).alias("n"),
                 F.percentile_approx(F.col(m).cast("double"), list(MEDIAN_BRACKET),
                                     MEDIAN_ACCURACY).alias("near")).alias(f"_range_{m}")
        for m in metrics])

    def entry(m: str) -> Column:
        value, near = F.col(m).cast("double"), F.col(f"_range_{m}.near")
        return F.struct(
            F.lit(m).alias("_metric"), F.col(f"_range_{m}.n").alias("_n"),
            F.when(value < near[0], F.lit(float("-inf"))).when(value <= near[1], value).alias("_value"))

    last = F.sum("_count").over(Window.partitionBy(*groups, "_metric").orderBy("_value"))
    counted = (join_small(df.select(*groups, *metrics), ranges, groups, "inner")
               .select(*groups, F.inline(F.array(*[entry(m) for m in metrics])))
               .where(F.col("_value").isNotNull())
               .groupBy(*groups, "_metric", "_n", "_value").agg(F.count(F.lit(1)).alias("_count"))
               .withColumn("_last", last))
    # Ranks of the two middle values, which are one and the same for an odd count.
    lower, upper = F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")
    middle = counted.where((F.col("_last") >= lower) & (F.col("_last") - F.col("_count") < upper))
    return middle.groupBy(*groups).agg(
        *[F.avg(F.when(F.col("_metric") == m, F.col("_value"))).alias(f"_median_{m}") for m in metrics])


def impute_median(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Replace nulls of each metric by the group's exact median; other values stay.

    A metric with no value in a group stays null there.
    """
    metrics = _present(df, metrics)
    if not metrics:
        return df
    cols = df.columns
    joined = join_small(df, group_medians(df, group_cols, metrics), group_cols)
    out = joined.select(
        *[F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in metrics else F.col(c)
          for c in cols])
    return out


def group_moments(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation of each metric per group.

    The deviation of equal values is exactly 0, which rounding alone does not give.
    """
    aggs: list[Column] = []
    for m in metrics:
        aggs.append(F.avg(F.col(m)).alias(f"_mean_{m}"))
        aggs.append(F.when(F.min(m) == F.max(m), F.lit(0.0)).otherwise(F.stddev_pop(F.col(m))).alias(f"_sd_{m}"))
    return df.groupBy(*group_cols).agg(*aggs)


def z_score(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd; 0 when sd is 0; null when the metric has no value in the group."""
    return (F.when(sd.isNull(), F.lit(None).cast("double"))
             .when(sd == 0, F.lit(0.0))
             .otherwise((x - mean) / sd))


def standardize(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Z-score every metric within its group with the population deviation."""
    metrics = _present(df, metrics)
    if not metrics:
        return df
    cols = df.columns
    joined = join_small(df, group_moments(df, group_cols, metrics), group_cols)
    return joined.select(
        *[z_score(F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")).alias(c) if c in metrics
          else F.col(c) for c in cols])


def approx_group_medians(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str],
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group and metric, long format.

    ``percentile_approx`` keeps a bounded sketch per group, so it suits inputs
    too large for the exact median; its rank error is at most n / accuracy.
    Output: group columns, ``metric``, ``n_values`` (exact), ``median``.
    """
    aggs: list[Column] = []
    for m in metrics:
        aggs.append(F.count(F.col(m)).alias(f"_n_{m}"))
        aggs.append(F.percentile_approx(F.col(m).cast("double"), 0.5, accuracy).alias(f"_med_{m}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_n_{m}").alias("n_values"),
                 F.col(f"_med_{m}").alias("median"))
        for m in metrics])
    return (wide.select(*group_cols, F.inline(entries))
                .select(*group_cols, "metric", F.col("n_values").cast("bigint"),
                        F.col("median").cast("double")))


def period_ranges(df: DataFrame, period_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    aggs: list[Column] = []
    for m in metrics:
        aggs.append(F.min(F.col(m)).alias(f"_min_{m}"))
        aggs.append(F.max(F.col(m)).alias(f"_max_{m}"))
    return df.groupBy(*period_cols).agg(*aggs)


def minmax_norm(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); 0 for every row of a constant period, even a null x."""
    return (F.when(hi == lo, F.lit(0.0))
             .otherwise((x.cast("double") - lo) / (hi - lo)))


def minmax_by_period(df: DataFrame, period_cols: Sequence[str], metrics: Sequence[str],
                     suffix: str = "_norm") -> DataFrame:
    """Add ``<metric>_norm`` in [0, 1] within each period.

    When a period's max equals its min every row gets 0; otherwise a null value
    stays null, and a period with no value at all stays null.
    """
    metrics = _present(df, metrics)
    ranges = period_ranges(df, period_cols, metrics)
    joined = join_small(df, ranges, period_cols)
    norms = {f"{m}{suffix}": minmax_norm(F.col(m), F.col(f"_min_{m}"), F.col(f"_max_{m}"))
             for m in metrics}
    out = joined.withColumns(norms)
    return out.drop(*[c for c in out.columns if c.startswith("_min_") or c.startswith("_max_")])


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of the non-null columns of a row, null when all are null."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols),
                  F.lit(0))
    return F.when(present > 0, total / present)
