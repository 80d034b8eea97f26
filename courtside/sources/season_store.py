"""Feed rows stored by league and season, which late rows and corrections merge into.

A store keeps the latest version of every key, and beside it an index that tells in which
seasons a game has rows.  A batch rewrites the seasons its rows fall in and, found through the
index, those that an earlier version of the same games fell in; all other seasons keep their
files.  The greatest version per key wins, so merging the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.versions import latest_version
from courtside.sources.sinks import write_partitioned

SEASON = ("league_id", "season")
SEASON_TYPES = "league_id bigint, season string"
Season = tuple[int, str]


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def in_seasons(seasons: Sequence[Season]) -> Column:
    """Whether a row is of one of the seasons; Spark then reads only their partitions."""
    return F.concat_ws("/", *SEASON).isin([f"{league}/{season}" for league, season in seasons])


def replace_seasons(spark: SparkSession, rows: DataFrame, seasons: Sequence[Season], path: str) -> None:
    """Write ``rows`` over ``seasons`` of the table at ``path``.

    Every season also gets a row that is null but for its league and season, so one left
    without rows still loses its old ones; readers leave out rows with a null key.
    """
    marks = spark.createDataFrame(list(seasons), SEASON_TYPES)
    write_partitioned(rows.unionByName(marks, allowMissingColumns=True), path, SEASON)


def read_seasons(spark: SparkSession, path: str, schema: str, key_col: str,
                 seasons: Sequence[Season] | None = None) -> DataFrame:
    """The rows that ``replace_seasons`` wrote, of some seasons or all; none before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).where(F.col(key_col).isNotNull())
    rows = rows if seasons is None else rows.where(in_seasons(seasons))
    return rows.select(*[c.split()[0] for c in schema.split(",")])


class SeasonStore:
    """Latest version per key of a feed with columns game_id, league_id and season, at ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                 version_col: str = "ingested_at"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.version_col = list(keys), version_col

    def rows(self, seasons: Sequence[Season] | None = None) -> DataFrame:
        return read_seasons(self.spark, self.path, self.schema, self.keys[0], seasons)

    def _indexed(self, batch: DataFrame) -> list[Season]:
        """Seasons of the batch's rows and of what the store holds of their games.

        What the index lacks is added to it before the store changes, so it never misses a row.
        """
        path, columns = f"{self.path}_games", ["game_id", *SEASON]
        pairs = batch.select(*columns).distinct().persist()
        try:
            found = pairs.select(*SEASON)
            if path_exists(self.spark, path):
                ends = pairs.agg(F.min("game_id").alias("low"), F.max("game_id").alias("high")).head()
                held = (self.spark.read.schema(f"game_id bigint, {SEASON_TYPES}").parquet(path)
                        .where(F.col("game_id").between(ends.low, ends.high)))
                found = found.union(held.join(pairs.select("game_id").distinct(), "game_id").select(*SEASON))
                fresh = pairs.join(held, columns, "left_anti")
            else:
                fresh = pairs
            seasons = sorted(tuple(r) for r in found.distinct().collect())
            if seasons:
                # Sorted files let a later batch skip those without its games.
                fresh.repartitionByRange("game_id").sortWithinPartitions("game_id").write.mode("append").parquet(path)
            return seasons
        finally:
            pairs.unpersist()

    def _stored(self, seasons: Sequence[Season]) -> list[Season]:
        """Those of the seasons that the store has a folder for."""
        if not path_exists(self.spark, self.path):
            return []
        held = self.spark.read.schema(self.schema).parquet(self.path).select(*SEASON).where(in_seasons(seasons))
        return sorted(tuple(r) for r in held.distinct().collect())

    def merge(self, batch: DataFrame, batch_id: int) -> list[Season]:
        """Merge a batch's rows; return the seasons that were rewritten.

        Seasons new to the store are written straight into it: a stop loses nothing that the
        replayed batch does not bring again.  Replacing a stored season deletes its files first,
        and a stop can come before the new ones are in place.  So those seasons are written to a
        staging folder of this batch and copied from there once all else is written; when the
        batch is replayed after that, only the copy is done again, without reading the store.
        """
        staging = f"{self.path}_staging/batch={batch_id}"
        left_over = path_exists(self.spark, f"{staging}/_READY") and not path_exists(self.spark, f"{staging}/_APPLIED")
        fs, folder = file_system(self.spark, staging)
        rows = batch.select(*[c.split()[0] for c in self.schema.split(",")])
        touched = self._indexed(rows)
        if not left_over:
            stored = self._stored(touched) if touched else []
            fresh = sorted({*touched} - {*stored})
            if not stored:
                if fresh:
                    replace_seasons(self.spark, latest_version(rows, self.keys, self.version_col), fresh, self.path)
                return touched
            merged = latest_version(self.rows(stored).unionByName(rows), self.keys, self.version_col)
            if fresh:
                merged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                marks = self.spark.createDataFrame(stored, SEASON_TYPES)
                # A static overwrite also clears what an earlier run left in the folder.
                (merged.where(in_seasons(stored)).unionByName(marks, allowMissingColumns=True).hint("rebalance", *SEASON)
                 .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*SEASON).parquet(staging))
                if fresh:
                    # After staging, since a write to the store drops what is kept of its rows.
                    replace_seasons(self.spark, merged.where(~in_seasons(stored)), fresh, self.path)
            finally:
                merged.unpersist()
            fs.createNewFile(folder.suffix("/_READY"))
        write_partitioned(self.spark.read.schema(self.schema).parquet(staging), self.path, SEASON)
        if left_over:
            # An earlier run made this folder: it stays, marked as used.
            fs.createNewFile(folder.suffix("/_APPLIED"))
        else:
            # The marker goes first, so a half-deleted folder never counts as complete.
            fs.delete(folder.suffix("/_READY"), False)
            fs.delete(folder, True)
        return touched
