"""Jobs over the provider's per-season stat files.

The files arrive as rows of ``stat_files`` (path, league, kind, CSV text).  The
season exists only in the file name, and the headers drift: columns move,
appear and vanish between seasons.  Columns are therefore always matched by
header name, file by file, never by position.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.seasons import file_stem
from courtside.operators.scaling import impute_median, standardize
from courtside.session import scratch_dir
from courtside.sources.csv_bodies import as_bigint, as_double, cell, csv_records, csv_summary
from courtside.sources.files import folder_records, write_bodies
from courtside.sources.tables import read_table

log = logging.getLogger(__name__)

# Provider headers of the player metrics kept by the cleaning job, in output order.
PLAYER_METRIC_HEADERS = ("PTS", "REB", "AST", "STL", "BLK", "FG_PCT", "FG3_PCT", "FT_PCT",
                         "MIN", "GP", "PER", "TS_PCT", "USG_PCT", "WS", "WS_PER_48", "BPM", "VORP")
PLAYER_METRICS = tuple(h.lower() for h in PLAYER_METRIC_HEADERS)

# Provider headers of the team metrics, in output order.
TEAM_METRIC_HEADERS = ("W", "W_PCT", "NET_RATING", "OFF_RATING", "DEF_RATING")
TEAM_METRICS = tuple(h.lower() for h in TEAM_METRIC_HEADERS)

ENTITY_FILE_KEYS = ("file_path", "line_no", "league_id", "season", "player_id", "player_name",
                    "team_id")
GROUP_FILE_KEYS = ("file_path", "line_no", "league_id", "season", "team_id")


class NoDataRecords(RuntimeError):
    """No file of the requested kind holds a data record."""


def stat_file_inventory(files: DataFrame) -> DataFrame:
    """One row per delivered file: season, header, column and record counts, status."""
    s = files.withColumn("_summary", csv_summary(F.col("body")))
    header = F.col("_summary.header")
    n_rows = F.col("_summary.n_records")
    status = (F.when(F.octet_length("body") == 0, F.lit("empty"))
               .when(header.isNotNull() & (n_rows == 0), F.lit("header_only"))
               .otherwise(F.lit("ok")))
    return s.select(
        "file_path", "league_id", "kind", file_stem("file_path").alias("season"),
        F.array_join(header, ",").alias("header"),
        F.coalesce(F.size(header), F.lit(0)).cast("int").alias("n_columns"),
        n_rows.cast("bigint").alias("n_rows"),
        status.alias("status"))


def file_records(files: DataFrame) -> DataFrame:
    """Data records of non-empty files with league, kind and the season of the file name."""
    return csv_records(files).withColumn("season", file_stem("file_path"))


def stat_file_cells(files: DataFrame) -> DataFrame:
    """One row per data cell of every file, named by its own file's header."""
    records = file_records(files)
    exploded = records.select("file_path", "league_id", "kind", "season", "line_no", "header",
                              F.posexplode("cells").alias("_pos", "_value"))
    return (exploded.where(F.col("_pos") < F.size("header"))
                    .select("file_path", "league_id", "kind", "season", "line_no",
                            F.element_at("header", F.col("_pos").cast("int") + 1)
                            .alias("column_name"),
                            F.nullif(F.col("_value"), F.lit("")).alias("value")))


def check_files(files: DataFrame, kind: str, wanted_headers) -> None:
    """Log unusable files and absent metrics of one kind; stop when no file has a record.

    All counts come from one aggregation over per-file summaries, so the check
    costs one pass over the files however many there are.
    """
    s = files.select("file_path", F.octet_length("body").alias("_bytes"),
                     csv_summary(F.col("body")).alias("_s"))
    header_only = F.col("_s.header").isNotNull() & (F.col("_s.n_records") == 0)
    row = s.agg(
        F.count_if(F.col("_bytes") == 0).alias("zero"),
        F.count_if(header_only).alias("header_only"),
        F.coalesce(F.sum("_s.n_records"), F.lit(0)).alias("records"),
        *[F.coalesce(F.max(F.array_contains("_s.header", h)), F.lit(False)).alias(f"has_{i}")
          for i, h in enumerate(wanted_headers)]).first()
    if row.zero:
        log.info("skipping %d zero-byte %s file(s)", row.zero, kind)
    if row.header_only:
        sample = [r.file_path for r in s.where(header_only).select("file_path")
                  .orderBy("file_path").limit(10).collect()]
        log.warning("%d %s file(s) hold only a header, e.g. %s", row.header_only, kind, sample)
    _check_content(row, kind, wanted_headers)


def _check_content(row, kind: str, wanted_headers) -> None:
    absent = [h for i, h in enumerate(wanted_headers) if not row[f"has_{i}"]]
    if absent:
        log.warning("%s metric(s) absent from every %s file: %s", len(absent), kind, absent)
    if not row.records:
        raise NoDataRecords(f"no {kind} file holds a data record")


def _files_of_kind(files: DataFrame, kind: str, wanted_headers, check: bool) -> DataFrame:
    chosen = files.where(F.col("kind") == kind)
    if check:
        check_files(chosen, kind, wanted_headers)
    return chosen.where(F.octet_length("body") > 0)


def stack_player_files(files: DataFrame, check: bool = True) -> DataFrame:
    """All player files as one table, columns aligned by header name.

    The season comes from the file name and replaces any SEASON column; metrics
    absent from a file or unreadable in a cell are null; repeated records stay.
    """
    return player_rows(file_records(_files_of_kind(files, "players", PLAYER_METRIC_HEADERS, check)))


def player_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "file_path", "line_no", "league_id", "season",
        as_bigint(cell("PLAYER_ID")).alias("player_id"),
        cell("PLAYER_NAME").alias("player_name"),
        as_bigint(cell("TEAM_ID")).alias("team_id"),
        *[as_double(cell(h)).alias(h.lower()) for h in PLAYER_METRIC_HEADERS])


def stack_team_files(files: DataFrame, check: bool = True) -> DataFrame:
    """All team files as one table of wins, win rate and ratings; nothing is filled."""
    return team_rows(file_records(_files_of_kind(files, "teams", TEAM_METRIC_HEADERS, check)))


def team_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "file_path", "line_no", "league_id", "season",
        as_bigint(cell("TEAM_ID")).alias("team_id"),
        *[as_double(cell(h)).alias(h.lower()) for h in TEAM_METRIC_HEADERS])


def clean_entity_rows(stacked: DataFrame) -> DataFrame:
    """Median-fill, then z-score every player metric within its league over all its rows."""
    filled = impute_median(stacked, ["league_id"], PLAYER_METRICS)
    return standardize(filled, ["league_id"], PLAYER_METRICS)


def clean_entity_stats(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean entity table to ``out_dir`` and return it read back.

    The stacked rows are written once under ``out_dir``'s ``_stacked`` sibling
    first, so the medians, the moments and the final rows all read Parquet
    instead of parsing the CSV texts again.
    """
    return _clean_stacked(spark, stack_player_files(files), out_dir)


def _clean_stacked(spark: SparkSession, stacked: DataFrame, out_dir: str) -> DataFrame:
    stacked_dir = f"{out_dir.rstrip('/')}_stacked"
    stacked.write.mode("overwrite").parquet(stacked_dir)
    clean = clean_entity_rows(spark.read.parquet(stacked_dir))
    clean.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def clean_group_stats(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean group table to ``out_dir`` and return it read back."""
    stack_team_files(files).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def clean_stats_from_folder(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Clean the season files below ``root``: teams to ``out_dir/teams``, players to ``out_dir/players``.

    League, kind and season come from each file's path.  Spark's own CSV reader parses the
    files, once for both tables.  Returns the player table.
    """
    path = f"{out_dir}/records"
    folder_records(spark, root).withColumn("season", file_stem("file_path")).write.mode("overwrite").parquet(path)
    records = spark.read.parquet(path)
    for kind, wanted in (("teams", TEAM_METRIC_HEADERS), ("players", PLAYER_METRIC_HEADERS)):
        own = records.where(F.col("kind") == kind)
        row = own.agg(
            F.count_if(F.col("line_no") > 0).alias("records"), F.count_if(F.col("line_no") == 0).alias("files"),
            F.count_if(F.col("line_no") == 1).alias("filled"),
            *[F.coalesce(F.max(F.array_contains("header", h)), F.lit(False)).alias(f"has_{i}") for i, h in enumerate(wanted)]).first()
        if row.files > row.filled:
            log.warning("%d %s file(s) hold only a header", row.files - row.filled, kind)
        _check_content(row, kind, wanted)
    data = records.where(F.col("line_no") > 0)
    team_rows(data.where("kind = 'teams'")).write.mode("overwrite").parquet(f"{out_dir}/teams")
    return _clean_stacked(spark, player_rows(data.where("kind = 'players'")), f"{out_dir}/players")


def materialize_stat_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write each delivered file byte for byte under ``root`` and read the folder back.

    Returned rows: relative path, league and kind from the path, file size and
    whether the content equals the delivered body.
    """
    # The list of written files is stored: were it computed again, the files would be too.
    log_path = scratch_dir(spark, "written_files")
    written = write_bodies(files, root)
    written.write.parquet(log_path)
    written = spark.read.schema(written.schema).parquet(log_path)
    stored = (spark.read.format("binaryFile")
              .option("recursiveFileLookup", "true")
              .load(root)
              .select("path", "length", "content"))
    prefix_len = len(_qualified(spark, root)) + 1
    stored = stored.withColumn("file_path", F.expr(f"substring(path, {prefix_len + 1})"))
    expected = files.select("file_path", F.encode(F.coalesce("body", F.lit("")), "UTF-8")
                            .alias("_bytes"))
    back = stored.join(expected, ["file_path"], "left")
    empties = (written.where(F.col("bytes_written") == 0)
               .join(stored.select("file_path"), ["file_path"], "left_anti")
               .select("file_path", F.lit(0).cast("bigint").alias("length"),
                       F.lit(True).alias("same_body")))
    nonempty = back.select("file_path", F.col("length").cast("bigint"),
                           F.coalesce(F.col("content") == F.col("_bytes"), F.lit(False))
                           .alias("same_body"))
    out = nonempty.unionByName(empties)
    seg = F.split("file_path", "/")
    return out.select("file_path",
                      F.element_at(seg, 2).try_cast("bigint").alias("league_id"),
                      F.element_at(seg, 3).alias("kind"),
                      F.col("length").alias("size_bytes"), "same_body")


def _qualified(spark: SparkSession, root: str) -> str:
    """The fully qualified form of ``root`` as Spark's file listing reports it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def stat_file_feed_drift(stacked: DataFrame, feed_stats: DataFrame) -> DataFrame:
    """Provider points and games per stacked row beside the game feed's, with the gap."""
    feed = feed_stats.select("league_id", "season", "player_id",
                             F.col("pts").alias("feed_pts"), F.col("gp").alias("feed_gp"))
    joined = stacked.join(feed, ["league_id", "season", "player_id"], "inner")
    return joined.select("file_path", "line_no", "league_id", "season", "player_id",
                         F.col("pts").alias("provider_pts"), "feed_pts",
                         (F.col("pts") - F.col("feed_pts")).alias("pts_diff"),
                         F.col("gp").alias("provider_gp"), "feed_gp")


# --------------------------------------------------------------------------- jobs

def _files(spark, data_dir):
    return read_table(spark, data_dir, "stat_files")


def run_stat_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_file_inventory(_files(spark, data_dir))


def run_stat_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_file_cells(_files(spark, data_dir))


def run_stack_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_player_files(_files(spark, data_dir))


def run_clean_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_entity_stats(spark, _files(spark, data_dir),
                              scratch_dir(spark, "clean_entity_stats"))


def run_clean_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_group_stats(spark, _files(spark, data_dir),
                             scratch_dir(spark, "clean_group_stats"))


def run_materialize_stat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_stat_files(spark, _files(spark, data_dir),
                                  scratch_dir(spark, "materialize_stat_files"))


def run_stat_file_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.plans.feed import entity_period_stats

    return stat_file_feed_drift(stack_player_files(_files(spark, data_dir)),
                                entity_period_stats(read_table(spark, data_dir, "box_scores")))
