"""Writers: partitioned Parquet tables and headed CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    The ``rebalance`` hint clusters rows by partition so each task writes few
    files, and lets adaptive execution split a partition value that holds a
    large share of the rows across several tasks and merge small ones.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .format(fmt)
       .save(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder: nulls empty, fields quoted when needed."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder written by ``write_csv`` with a declared schema.

    An unquoted empty field is null and a quoted one (``""``) the empty string:
    the parser gives unquoted empty fields the ``nullValue`` text, so that text
    is set to a character no export holds, and a real empty string stays empty.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "\u0000")
            .option("escape", '"')
            .option("multiLine", True)
            .option("enforceSchema", False)
            .csv(path))
