"""Incremental versions of the feed and ballot jobs, on Structured Streaming.

Each job reads its table as a file stream and merges every micro-batch in
``foreachBatch`` into stores by season (see ``courtside.sources.season_store``).  Progress lives in
the query's checkpoint folder and the state in the stores, and every merge
keeps the greatest version per key, so a batch replayed after a failure, a stop
or a restart changes nothing, and the stores after the last batch equal the
batch jobs over the whole table whatever the batch boundaries were.

``run_*`` functions process everything available (``availableNow``) and return
the sink as a DataFrame; ``start_*`` functions return the running query for a
continuous deployment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.seasons import is_regular_season
from courtside.plans import ballots as ballot_jobs
from courtside.plans import feed
from courtside.session import scratch_dir
from courtside.sources.season_store import SeasonStore, path_exists, read_seasons, replace_seasons
from courtside.sources.sinks import write_partitioned
from courtside.sources.tables import AWARD_PAGES, BOX_SCORES, TEAM_GAMES, read_table, table_path
TEAM_SEASON_SCHEMA = (
    "league_id bigint, season string, team_id bigint, games bigint, w bigint, l bigint, "
    "w_pct double")
STANDING_COLUMNS = ("league_id", "season", "team_id", "games", "w", "l", "w_pct", "standing")
BALLOT_SCHEMA = ("league_id bigint, season string, page_id bigint, player_id bigint, "
                 "vote_points bigint, vote_first bigint")
WINNER_SCHEMA = "league_id bigint, season string, page_id bigint, fetched_at timestamp"


def stream_table(spark: SparkSession, path: str, schema: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet table folder (or file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_watched_path(spark, path))


def _watched_path(spark: SparkSession, path: str) -> str:
    """A folder stays as it is; a single file becomes a one-name glob in its folder.

    The file stream source watches folders, and a glob lets it watch one file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return path


def _start(source: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (source.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


@dataclass
class StreamPaths:
    """Where one streaming job keeps its stores and its checkpoint."""
    root: str

    def store(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


# --------------------------------------------------------------------------- player feed

def start_ingest_box_scores(spark: SparkSession, source: DataFrame, paths: StreamPaths,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the clean player table (latest version per key) current from a stream."""
    store = feed.game_store(spark, paths.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(feed.clean_box_scores(batch), batch_id)

    return _start(source, handle, paths.checkpoint, available_now, "ingest_box_scores")


def start_entity_period_stats(spark: SparkSession, source: DataFrame, paths: StreamPaths,
                              available_now: bool = True) -> StreamingQuery:
    """Keep per (league, season, player) regular-season stats current from a stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.merge_entity_stats(spark, batch, paths.root, batch_id)

    return _start(source, handle, paths.checkpoint, available_now, "entity_period_stats")


def entity_stats_sink(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return feed.read_entity_store(spark, paths.root)


# --------------------------------------------------------------------------- team feed

def start_team_standings(spark: SparkSession, source: DataFrame, paths: StreamPaths,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per (league, season, team) regular-season records current from a stream."""
    store = SeasonStore(spark, paths.store("team_games"), TEAM_GAMES, feed.TEAM_KEY)
    records_path = paths.store("team_seasons")

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.merge(feed.normalize_team_games(batch).select(*feed.TEAM_COLUMNS),
                              batch_id)
        if touched:
            rows = store.rows(touched).where(is_regular_season("season_type"))
            replace_seasons(spark, team_records(rows), touched, records_path)

    return _start(source, handle, paths.checkpoint, available_now, "team_standings")


def team_records(rows: DataFrame) -> DataFrame:
    """Games, wins, losses and win rate per (league, season, team) of clean team rows."""
    out = rows.groupBy(*feed.GROUP_KEY).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("wl") == "W").alias("w"),
        F.count_if(F.col("wl") == "L").alias("l"))
    return out.withColumn("w_pct", F.try_divide(F.col("w").cast("double"),
                                                (F.col("w") + F.col("l")).cast("double")))


def standings(records: DataFrame) -> DataFrame:
    """Rank teams within (league, season): win rate (missing last), wins, then team id."""
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("w_pct").desc_nulls_last(), F.col("w").desc(), F.col("team_id").asc())
    return records.withColumn("standing", F.row_number().over(w)).select(*STANDING_COLUMNS)


def standings_sink(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return standings(read_seasons(spark, paths.store("team_seasons"), TEAM_SEASON_SCHEMA, "team_id"))


# --------------------------------------------------------------------------- award pages

def start_ballots_from_pages(spark: SparkSession, source: DataFrame, directory: DataFrame,
                             paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep the ballot table current as award pages are fetched.

    A batch's latest successful fetch of a league-season replaces the stored
    one when it is newer (fetched_at, then page id); its ballot rows replace
    that league-season's partition.  The winners table says which page counts,
    so a newer page without usable rows still hides the older page's rows.
    """
    winners_path = paths.store("winners")
    ballots_path = paths.store("ballots")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where((F.col("http_status") == 200) & F.col("html").isNotNull())
        w = Window.partitionBy("league_id", "season").orderBy(F.col("fetched_at").desc(),
                                                              F.col("page_id").desc())
        latest = (ok.select("page_id", "league_id", "season", "fetched_at")
                    .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))
        if path_exists(spark, winners_path):
            stored = spark.read.schema(WINNER_SCHEMA).parquet(winners_path) \
                .select("league_id", "season", F.col("page_id").alias("_pid"),
                        F.col("fetched_at").alias("_at"))
            latest = latest.join(stored, ["league_id", "season"], "left").where(
                F.col("_pid").isNull()
                | (F.struct("fetched_at", "page_id") > F.struct("_at", "_pid"))) \
                .drop("_pid", "_at")
        latest = latest.persist()
        try:
            if latest.isEmpty():
                return
            pages = batch.join(latest.select("page_id"), ["page_id"], "left_semi")
            rows = ballot_jobs.ballots_from_pages(pages, directory) \
                .join(latest.select("league_id", "season", "page_id"),
                      ["league_id", "season"], "inner")
            write_partitioned(rows.select(*[c.split()[0] for c in BALLOT_SCHEMA.split(",")]),
                              ballots_path, ["league_id", "season"])
            write_partitioned(latest.select("league_id", "season", "page_id", "fetched_at"),
                              winners_path, ["league_id", "season"])
        finally:
            latest.unpersist()

    return _start(source, handle, paths.checkpoint, available_now, "ballots_from_pages")


def ballots_sink(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Ballot rows of the counted page of every league-season."""
    winners_path, ballots_path = paths.store("winners"), paths.store("ballots")
    if not (path_exists(spark, winners_path) and path_exists(spark, ballots_path)):
        return spark.createDataFrame([], "league_id bigint, season string, player_id bigint, "
                                         "vote_points bigint, vote_first bigint")
    winners = spark.read.schema(WINNER_SCHEMA).parquet(winners_path)
    rows = spark.read.schema(BALLOT_SCHEMA).parquet(ballots_path)
    return (rows.join(winners.select("league_id", "season", "page_id"),
                      ["league_id", "season", "page_id"], "left_semi")
                .select("league_id", "season", "player_id", "vote_points", "vote_first"))


# --------------------------------------------------------------------------- jobs

def _paths(spark: SparkSession, name: str) -> StreamPaths:
    return StreamPaths(scratch_dir(spark, name))


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_ingest_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_ingest_box_scores")
    source = stream_table(spark, table_path(data_dir, "box_scores"), BOX_SCORES)
    _await(start_ingest_box_scores(spark, source, paths))
    return feed.game_store(spark, paths.root).rows()


def run_stream_entity_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_entity_period_stats")
    source = stream_table(spark, table_path(data_dir, "box_scores"), BOX_SCORES)
    _await(start_entity_period_stats(spark, source, paths))
    return entity_stats_sink(spark, paths)


def run_stream_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_team_standings")
    source = stream_table(spark, table_path(data_dir, "team_games"), TEAM_GAMES)
    _await(start_team_standings(spark, source, paths))
    return standings_sink(spark, paths)


def run_stream_ballots_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _paths(spark, "stream_ballots_from_pages")
    source = stream_table(spark, table_path(data_dir, "award_pages"), AWARD_PAGES)
    directory = read_table(spark, data_dir, "player_directory")
    _await(start_ballots_from_pages(spark, source, directory, paths))
    return ballots_sink(spark, paths)
