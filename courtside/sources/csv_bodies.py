"""Parse CSV text held in a column: one delivered file per row.

Provider season files arrive as rows of a table, each with its whole CSV text
(RFC 4180, comma separated, double-quote quoting, header first).  Headers
drift between files, so nothing here assumes a common schema: every record
comes out as an array of cells next to its own file's header array, and
columns are found by header name afterwards, on the JVM side.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Provider cells can hold long reports; the parser's own limit is 131,072 characters.
csv.field_size_limit(2**31 - 1)

RECORD_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("league_id", LongType()),
    StructField("kind", StringType()),
    StructField("line_no", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("cells", ArrayType(StringType())),
])

SUMMARY_TYPE = StructType([
    StructField("header", ArrayType(StringType())),
    StructField("n_records", LongType()),
])


def parse_records(text: str | None) -> list[list[str]]:
    """All non-blank records of a CSV text, header included."""
    if not text:
        return []
    return [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    strings = pa.list_(pa.string())
    for batch in batches:
        for at in range(batch.num_rows):
            file = {name: batch.column(name)[at].as_py() for name in ("file_path", "league_id", "kind")}
            records = parse_records(batch.column("body")[at].as_py())
            n = len(records) - 1
            if n < 1:
                continue
            yield pa.RecordBatch.from_pydict({
                "file_path": pa.array([file["file_path"]] * n, pa.string()),
                "league_id": pa.array([file["league_id"]] * n, pa.int64()),
                "kind": pa.array([file["kind"]] * n, pa.string()),
                "line_no": pa.array(range(1, n + 1), pa.int64()),
                "header": pa.array([records[0]] * n, strings),
                "cells": pa.array(records[1:], strings)})


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record of every file: path, league, kind, line_no (from 1), header, cells.

    Empty and header-only files give no rows.  The parse runs in Python workers
    over Arrow batches, one file at a time, so memory is bounded by one file.
    """
    return (files.select("file_path", "league_id", "kind", "body")
                 .mapInArrow(_record_batches, RECORD_SCHEMA)
                 .withColumn("line_no", F.col("line_no").cast("int")))


@pandas_udf(SUMMARY_TYPE)
def csv_summary(bodies: pd.Series) -> pd.DataFrame:
    """Header fields and number of records after the header of each CSV text."""
    headers, counts = [], []
    for body in bodies:
        records = parse_records(body)
        headers.append(records[0] if records else None)
        counts.append(max(len(records) - 1, 0))
    return pd.DataFrame({"header": headers, "n_records": counts})


def cell(name: str, header: str = "header", cells: str = "cells") -> Column:
    """The cell under header ``name`` (exact match), null when the file lacks it."""
    pos = F.array_position(F.col(header), F.lit(name))
    return F.try_element_at(F.col(cells), F.nullif(pos, F.lit(0)).cast("int"))


def as_double(c: Column) -> Column:
    """A cell as a double; empty, non-numeric and NaN cells give null.

    The cast trims white space itself and ``nanvl`` reads its input once, which
    keeps the generated code of a 20-column projection small enough to stay
    compiled instead of falling back to interpreted evaluation.
    """
    return F.nanvl(c.try_cast("double"), F.lit(None).cast("double"))


def as_bigint(c: Column) -> Column:
    t = F.nullif(F.trim(c), F.lit(""))
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").try_cast("bigint"))
