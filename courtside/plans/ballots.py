"""Jobs that turn fetched award-voting pages into ballots, podiums and reports.

A page holds several tables; the voting table is the first visible one whose
header mentions ``Pts Won``, or else the first table inside the first HTML
comment that carries the voting table's marker.  Its two header rows are
flattened, the player, points and first-place vote columns are found by
substring, cells are read leniently, and names are resolved through the
player directory of the same league.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.seasons import (LAST_SEASON, season_end_year, season_from_start_year,
                                         season_start_year)
from courtside.functions.text import lenient_int
from courtside.operators.names import namesake_groups, resolve_exact, resolve_folded
from courtside.operators.ranking import top_n_per_group
from courtside.operators.small import join_small
from courtside.sources.html_tables import extract_page_tables
from courtside.session import scratch_dir
from courtside.sources.sinks import write_partitioned
from courtside.sources.tables import read_table

log = logging.getLogger(__name__)

# Header substrings (case-sensitive) that locate the voting table and its columns.
POINTS_HEADER = "Pts Won"
PLAYER_HEADER = "Player"
FIRST_HEADER = "First"

PERIOD = ("league_id", "season")


# --------------------------------------------------------------------------- tables

def flatten_headers(rows: Column) -> Column:
    """Per column position, the non-empty texts of header rows 1 and 2 joined by a space."""
    r1 = F.coalesce(F.try_element_at(rows, F.lit(1)), F.array().cast("array<string>"))
    r2 = F.coalesce(F.try_element_at(rows, F.lit(2)), F.array().cast("array<string>"))
    width = F.greatest(F.size(r1), F.size(r2))

    def at(i):
        parts = F.array(F.try_element_at(r1, i), F.try_element_at(r2, i))
        return F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), " ")

    return F.when(width > 0, F.transform(F.sequence(F.lit(1), width), at)) \
            .otherwise(F.array().cast("array<string>"))


def page_table_list(pages: DataFrame) -> DataFrame:
    """One row per table of every page with html, with page metadata and flattened headers."""
    tables = extract_page_tables(pages).select(
        "page_id", "league_id", "season", "marker_comment", F.inline("tables"))
    return tables.withColumn("headers", flatten_headers(F.col("rows")))


def page_tables(pages: DataFrame) -> DataFrame:
    """Every table in every page: position, id, flattened two-row header and data-row count."""
    t = page_table_list(pages)
    return t.select("page_id", "comment_no", "table_no", "table_id", "headers",
                    F.greatest(F.size("rows") - 2, F.lit(0)).cast("bigint").alias("n_rows"))


def page_table_rows(pages: DataFrame) -> DataFrame:
    """Every data row (after the two header rows) of every table as an array of cell texts."""
    t = page_table_list(pages)
    rows = t.select("page_id", "comment_no", "table_no", F.posexplode("rows").alias("_pos", "cells"))
    return (rows.where(F.col("_pos") >= 2)
                .select("page_id", "comment_no", "table_no",
                        (F.col("_pos") - 1).cast("int").alias("row_no"), "cells"))


def _header_position(headers: Column, text: str) -> Column:
    pos = F.array_position(F.transform(headers, lambda h: F.contains(h, F.lit(text))), True)
    return F.nullif(pos, F.lit(0)).cast("int")


def table_choices(pages: DataFrame) -> DataFrame:
    """One row per page with html: its voting table and column positions, null without one.

    The choice is made among the tables on the page's own row, so each page is parsed once and
    none is shuffled.
    """
    def has_points(table: Column) -> Column:
        return F.exists(flatten_headers(table["rows"]), lambda h: F.contains(h, F.lit(POINTS_HEADER)))

    def first(wanted) -> Column:
        return F.try_element_at(F.filter("tables", wanted), F.lit(1))

    found = extract_page_tables(pages).select(
        "page_id", "league_id", "season", "error",
        first(lambda t: (t["comment_no"] == 0) & has_points(t)).alias("_visible"),
        first(lambda t: (t["comment_no"] == F.col("marker_comment")) & (t["table_no"] == 1))
        .alias("_commented"))
    chosen = found.withColumn("_table", F.coalesce("_visible", "_commented")).withColumn(
        "headers", F.when(F.col("_table").isNotNull(), flatten_headers(F.col("_table.rows"))))
    return chosen.select(
        "page_id", "league_id", "season", "error",
        F.when(F.col("_visible").isNotNull(), F.lit("visible"))
         .when(F.col("_commented").isNotNull(), F.lit("comment")).alias("source"),
        "_table.comment_no", "_table.table_no", "_table.rows", "headers",
        _header_position(F.col("headers"), PLAYER_HEADER).alias("player_col"),
        _header_position(F.col("headers"), POINTS_HEADER).alias("pts_col"),
        _header_position(F.col("headers"), FIRST_HEADER).alias("first_col"))


def selection_of(choices: DataFrame) -> DataFrame:
    """Which table of each page holds the votes, and whether its needed columns were found."""
    return choices.select("page_id", "league_id", "season", "source", "comment_no", "table_no",
                          "player_col", "pts_col", "first_col",
                          (F.col("source").isNotNull() & F.col("player_col").isNotNull()
                           & F.col("pts_col").isNotNull()).alias("valid"))


def select_ballot_table(pages: DataFrame) -> DataFrame:
    """One row per page with html: which table holds the votes and where its columns are."""
    return selection_of(table_choices(pages))


def ballot_rows_of(chosen: DataFrame) -> DataFrame:
    """Data rows of valid voting tables: name, points and first-place votes read leniently."""
    valid = chosen.where(F.col("player_col").isNotNull() & F.col("pts_col").isNotNull())
    rows = valid.select("page_id", "league_id", "season", "player_col", "pts_col", "first_col",
                        F.posexplode("rows").alias("_pos", "cells")).where(F.col("_pos") >= 2)
    first = F.when(F.col("first_col").isNotNull(),
                   lenient_int(F.try_element_at("cells", F.col("first_col")))) \
             .otherwise(F.lit(0).cast("bigint"))
    return rows.select(
        "page_id", "league_id", "season", (F.col("_pos") - 1).cast("int").alias("row_no"),
        F.try_element_at("cells", F.col("player_col")).alias("player_name"),
        lenient_int(F.try_element_at("cells", F.col("pts_col"))).alias("vote_points"),
        first.alias("vote_first"))


def raw_ballot_rows(pages: DataFrame) -> DataFrame:
    """Every data row of every valid voting table of every fetch."""
    return ballot_rows_of(table_choices(pages))


# --------------------------------------------------------------------------- counted fetches

def counted_page_ids(pages: DataFrame) -> DataFrame:
    """Per (league, season) the fetch that counts: the latest successful one (ties: greater id).

    Chosen from the fetch metadata alone, so no page text moves through the shuffle.
    """
    ok = (pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
               .select("page_id", "league_id", "season", "fetched_at"))
    w = Window.partitionBy(*PERIOD).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (ok.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .select("league_id", "season", "page_id"))


def counted_fetches(pages: DataFrame) -> DataFrame:
    """The page rows of the counted fetches; the pages themselves stay where they are."""
    return join_small(pages, counted_page_ids(pages).select("page_id"), ["page_id"], "left_semi")


def counted_ballot_rows(pages: DataFrame) -> DataFrame:
    """Parsed voting rows of the counted fetch of every league-season."""
    return raw_ballot_rows(counted_fetches(pages))


def ballots_from_pages(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Ballots per league and season: resolved player id, vote points, first-place votes."""
    rows = counted_ballot_rows(pages)
    resolved = resolve_exact(rows, directory)
    return resolved.select("league_id", "season", F.col("resolved_id").alias("player_id"),
                           "vote_points", "vote_first")


def ballots_accent_insensitive(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Ballots with names matched ignoring accents and case."""
    rows = counted_ballot_rows(pages)
    resolved = resolve_folded(rows, directory)
    return resolved.select("league_id", "season", F.col("folded_id").alias("player_id"),
                           "vote_points", "vote_first")


def unmatched_ballot_names(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Counted ballot names without an exact directory match, with the folded match's id."""
    rows = counted_ballot_rows(pages)
    missing = resolve_exact(rows, directory, how="left").where(F.col("resolved_id").isNull())
    with_fold = resolve_folded(missing, directory, how="left")
    return with_fold.select("league_id", "season", "row_no", "player_name", "vote_points",
                            "vote_first", "folded_id")


def vote_share(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Each voted row's share of its season's points and of the winner's; 0 points give null.

    Names without a directory match stay, and count in both divisors.
    """
    rows = resolve_exact(counted_ballot_rows(pages), directory, how="left")
    # A season has one page of rows, so a window reads the pages once where a join would twice.
    season = Window.partitionBy(*PERIOD)
    return rows.select(
        "league_id", "season", "row_no", "player_name", F.col("resolved_id").alias("player_id"), "vote_points",
        F.try_divide("vote_points", F.sum("vote_points").over(season)).alias("share_of_total"),
        F.try_divide("vote_points", F.max("vote_points").over(season)).alias("share_of_winner"))


def resolve_namesakes(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Every counted voting row with the players of that name who were active in its season.

    ``candidates`` are all players of the name when none was active; ``player_id`` is set
    when there is only one.
    """
    names = directory.select("league_id", F.col("full_name").alias("player_name"), "id", "from_season", "to_season")
    active = (F.col("from_season") <= F.col("season")) & (F.col("to_season").isNull() | (F.col("season") <= F.col("to_season")))
    row = ["league_id", "season", "row_no", "player_name", "vote_points", "vote_first"]
    found = counted_ballot_rows(pages).join(names, ["league_id", "player_name"], "left").groupBy(*row).agg(
        F.sort_array(F.collect_set(F.when(active, F.col("id")))).alias("_active"), F.sort_array(F.collect_set("id")).alias("_all"))
    candidates = F.when(F.size("_active") > 0, F.col("_active")).otherwise(F.col("_all"))
    return found.withColumn("candidates", candidates).select(
        *row, "candidates", F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("player_id"))


def report_ambiguous_names(resolved: DataFrame) -> DataFrame:
    """Log the names that several candidates share; returns their rows."""
    unclear = resolved.where(F.size("candidates") > 1)
    n = unclear.count()
    if n:
        sample = [(r.league_id, r.season, r.player_name) for r in unclear.orderBy("league_id", "season", "row_no").limit(10).collect()]
        log.warning("%d voted name(s) stay ambiguous, e.g. %s", n, sample)
    return unclear


def report_page_problems(pages: DataFrame) -> DataFrame:
    """Log and return league-seasons without usable votes: (league_id, season, page_id, problem).

    The problem is ``no_content`` where every fetch failed, ``no_table`` or ``missing_columns``
    where the counted page lacks them, or the error that stopped its parsing.
    """
    choices = table_choices(counted_fetches(pages))
    needed = F.col("player_col").isNotNull() & F.col("pts_col").isNotNull()
    problem = F.coalesce("error", F.when(F.col("source").isNull(), "no_table").when(~needed, "missing_columns"))
    unread = pages.groupBy(*PERIOD).agg(F.count_if((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("_read")) \
        .where("_read = 0").select(*PERIOD, F.lit(None).cast("bigint").alias("page_id"), F.lit("no_content").alias("problem"))
    bad = choices.select(*PERIOD, "page_id", problem.alias("problem")).where("problem is not null").union(unread).cache()
    for r in bad.groupBy("problem").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PERIOD)).alias("first")).limit(20).collect():
        log.warning("%d league-season(s) without usable votes (%s), e.g. %s", r.n, r.problem, tuple(r["first"]))
    return bad


# --------------------------------------------------------------------------- podium

def podium_labels(ballots: DataFrame) -> DataFrame:
    """Top three ballot rows per league-season by points (ties: lower id): classes 3, 2, 1."""
    top = top_n_per_group(ballots, PERIOD, [F.col("vote_points").desc(), F.col("player_id").asc()], 3)
    return top.select("league_id", "season", (4 - F.col("rank")).cast("int").alias("award_class"),
                      "player_id", "vote_points", "vote_first")


def podium_history(podium: DataFrame) -> DataFrame:
    """Per league and player: award wins, podium finishes, first and last podium season."""
    return podium.groupBy("league_id", "player_id").agg(
        F.count_if(F.col("award_class") == 3).alias("wins"),
        F.count(F.lit(1)).alias("podiums"),
        F.min("season").alias("first_podium"),
        F.max("season").alias("last_podium"))


def distinct_periods(ballots: DataFrame) -> DataFrame:
    """Seasons with ballots per league, marking the latest as the default forecast target."""
    per = ballots.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("n_ballots"))
    latest = per.groupBy("league_id").agg(F.max("season").alias("_latest"))
    return (per.join(latest, ["league_id"], "inner")
               .select("league_id", "season", "n_ballots",
                       (F.col("season") == F.col("_latest")).alias("is_latest")))


def latest_ballot_season(ballots: DataFrame) -> DataFrame:
    """(league_id, season): the greatest season label with ballots per league."""
    return ballots.groupBy("league_id").agg(F.max("season").alias("season"))


def ballot_completeness(pages: DataFrame, directory: DataFrame) -> DataFrame:
    """Per counted fetch with a voting table: rows and first-place votes before and after lookup."""
    counted = counted_fetches(pages)
    chosen = table_choices(counted).persist()
    flagged = resolve_exact(ballot_rows_of(chosen), directory, how="left")
    matched = F.col("resolved_id").isNotNull()
    per = flagged.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows_on_page"),
        F.count_if(matched).alias("rows_matched"),
        F.coalesce(F.sum("vote_first"), F.lit(0)).alias("first_on_page"),
        F.coalesce(F.sum(F.when(matched, F.col("vote_first"))), F.lit(0)).alias("first_matched"))
    ballots = flagged.where(matched).select(
        "league_id", "season", F.col("resolved_id").alias("player_id"), "vote_points", "vote_first")
    winners = podium_labels(ballots).where(F.col("award_class") == 3).select(
        "league_id", "season", F.col("player_id").alias("winner_id"),
        F.col("vote_first").alias("_winner_first"))
    # A valid table without data rows still counts, with zero rows.
    valid_pages = (chosen.where(F.col("player_col").isNotNull() & F.col("pts_col").isNotNull())
                         .select("league_id", "season"))
    out = valid_pages.join(per, list(PERIOD), "left").join(winners, list(PERIOD), "left")
    return out.select(
        "league_id", "season",
        F.coalesce("rows_on_page", F.lit(0)).cast("bigint").alias("rows_on_page"),
        F.coalesce("rows_matched", F.lit(0)).cast("bigint").alias("rows_matched"),
        F.coalesce("first_on_page", F.lit(0)).cast("bigint").alias("first_on_page"),
        F.coalesce("first_matched", F.lit(0)).cast("bigint").alias("first_matched"),
        "winner_id",
        F.when((F.coalesce("first_on_page", F.lit(0)) != 0) & F.col("winner_id").isNotNull(),
               F.col("_winner_first") / F.col("first_on_page")).alias("winner_first_share"))


# --------------------------------------------------------------------------- expected seasons

def expected_periods(leagues: DataFrame, last_season: str = LAST_SEASON) -> DataFrame:
    """Every season each league should have, first through last (open leagues: ``last_season``)."""
    first = season_start_year("first_season")
    last = season_start_year(F.coalesce(F.col("last_season"), F.lit(last_season)))
    years = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    rows = leagues.select("league_id", "has_award", F.explode(years).alias("_start"))
    season = season_from_start_year(F.col("_start"))
    return rows.select("league_id", season.alias("season"),
                       season_end_year(season).cast("int").alias("season_end_year"), "has_award")


def page_ingest_status(pages: DataFrame, directory: DataFrame, leagues: DataFrame) -> DataFrame:
    """For every expected award season: fetches, counted page, parse status, rows found and matched."""
    expected = expected_periods(leagues.where("has_award")).select("league_id", "season")
    fetches = pages.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("fetches"))
    counted = counted_page_ids(pages)
    counted_pages = counted_fetches(pages)
    chosen = table_choices(counted_pages).persist()
    sel = selection_of(chosen).select("page_id", "source", "valid")
    rows = resolve_exact(ballot_rows_of(chosen), directory, how="left")
    per_page = rows.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_parsed"),
        F.count_if(F.col("resolved_id").isNotNull()).alias("_matched"))
    out = (expected.join(fetches, list(PERIOD), "left")
                   .join(counted, list(PERIOD), "left")
                   .join(sel, ["page_id"], "left")
                   .join(per_page, ["page_id"], "left"))
    status = (F.when(F.coalesce("fetches", F.lit(0)) == 0, F.lit("no_page"))
               .when(F.col("page_id").isNull(), F.lit("no_content"))
               .when(F.col("source").isNull(), F.lit("no_table"))
               .when(~F.col("valid"), F.lit("missing_columns"))
               .otherwise(F.lit("ok")))
    ok = status == "ok"
    return out.select(
        "league_id", "season", status.alias("status"),
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"), "page_id",
        F.when(ok, F.coalesce("_parsed", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_parsed"),
        F.when(ok, F.coalesce("_matched", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_matched"))


# --------------------------------------------------------------------------- jobs

def _pages(spark, data_dir):
    return read_table(spark, data_dir, "award_pages")


def _directory(spark, data_dir):
    return read_table(spark, data_dir, "player_directory")


def load_ballots(spark: SparkSession, data_dir: str, report: bool = False) -> DataFrame:
    """Ballots of the award pages under ``data_dir``; ``report`` logs unusable pages first."""
    pages = _pages(spark, data_dir)
    if report:
        report_page_problems(pages)
    return ballots_from_pages(pages, _directory(spark, data_dir))


def run_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_tables(_pages(spark, data_dir))


def run_page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_table_rows(_pages(spark, data_dir))


def run_select_ballot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_ballot_table(_pages(spark, data_dir))


def run_raw_ballot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_ballot_rows(_pages(spark, data_dir))


def run_ballots_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ballot table, one partition per league and season, and return it as stored."""
    ballots = load_ballots(spark, data_dir, report=True)
    path = scratch_dir(spark, "ballot_table")
    write_partitioned(ballots, path, list(PERIOD))
    return spark.read.schema(ballots.schema).parquet(path).select(*ballots.columns)


def run_page_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ingest_status(_pages(spark, data_dir), _directory(spark, data_dir),
                              read_table(spark, data_dir, "leagues"))


def run_unmatched_ballot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_ballot_names(_pages(spark, data_dir), _directory(spark, data_dir))


def run_resolve_names_accent_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ballots_accent_insensitive(_pages(spark, data_dir), _directory(spark, data_dir))


def run_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_share(_pages(spark, data_dir), _directory(spark, data_dir))


def run_resolve_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each voted name to the namesake active in its season, and log the unclear ones."""
    resolved = resolve_namesakes(_pages(spark, data_dir), _directory(spark, data_dir))
    path = scratch_dir(spark, "namesakes")
    resolved.write.parquet(path)
    resolved = spark.read.schema(resolved.schema).parquet(path)
    report_ambiguous_names(resolved)
    return resolved


def run_namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_groups(_directory(spark, data_dir))


def run_distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_periods(load_ballots(spark, data_dir))


def run_podium_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return podium_labels(load_ballots(spark, data_dir)).drop("vote_first")


def run_podium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return podium_history(podium_labels(load_ballots(spark, data_dir)))


def run_ballot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ballot_completeness(_pages(spark, data_dir), _directory(spark, data_dir))


def run_expected_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_periods(read_table(spark, data_dir, "leagues"))
