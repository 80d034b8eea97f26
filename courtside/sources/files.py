"""Provider files on disk: write a text column as one file per row, read such a folder back.

Spark's writers name their own part files, but the raw store keeps every
provider file under its delivered relative path (``raw/<league>/<kind>/<season>.csv``),
so the season stays only in the file name.  Each task writes its rows' files
through Arrow's file-system layer, which reaches local disks, HDFS and object
stores alike; rewriting a row rewrites only its own file, so a retried task or a
reload of one league-season leaves every other file as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

WRITTEN_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("bytes_written", LongType()),
])

FOLDER_SCHEMA = ("file_path string, league_id bigint, kind string, line_no int, header array<string>, "
                 "cells array<string>")


def _arrow_uri(uri: str) -> str:
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    if "://" not in uri:
        return "file://" + uri
    return uri


def _writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(_arrow_uri(root))
        made: set[str] = set()
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            bodies = batch.column("body").to_pylist()
            sizes = []
            for rel, body in zip(paths, bodies):
                data = (body or "").encode("utf-8")
                target = f"{base.rstrip('/')}/{rel.lstrip('/')}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())],
                names=["file_path", "bytes_written"])
    return write


def write_bodies(files: DataFrame, root: str) -> DataFrame:
    """Write every row's ``body`` (UTF-8) to ``root/<file_path>``; returns what was written.

    The result is lazy: the files are written when it is evaluated.
    """
    return files.select("file_path", "body").mapInArrow(_writer(root), WRITTEN_SCHEMA)


def folder_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of the CSV files ``raw/<league>/<kind>/<season>.csv`` under ``root``.

    Columns: file_path (from ``raw`` on), league_id, kind, line_no, header, cells; line 0 is
    the header itself.  Other files are left out, and so are empty ones.  Headers may differ
    between files: all are read in one scan as rows of texts, as wide as the widest record,
    and each file's first row is its header.  An empty cell is an empty text.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    width = spark.read.options(**options).text(root).agg(F.max(F.regexp_count("value", F.lit(",")))).head()[0]
    if width is None:
        return spark.createDataFrame([], f"{FOLDER_SCHEMA}")
    columns = [f"_c{i}" for i in range(width + 1)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in columns)).options(**options)
            .options(multiLine=True, escape='"').csv(root)
            .select(F.regexp_extract("_metadata.file_path", r"/(raw/[^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
                    F.array(*[F.coalesce(c, F.lit("")) for c in columns]).alias("cells"),
                    F.monotonically_increasing_id().alias("_place"))
            .where("file_path <> ''").repartitionByRange("file_path"))
    # A file is read by one task from top to bottom, so its places rise.
    in_file = Window.partitionBy("file_path").orderBy("_place")
    part = F.split("file_path", "/")
    return rows.select("file_path", part[1].try_cast("bigint").alias("league_id"), part[2].alias("kind"),
                       (F.row_number().over(in_file) - 1).alias("line_no"), F.first("cells").over(in_file).alias("header"), "cells")
