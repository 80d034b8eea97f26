"""Jobs over the game feeds: clean loads, season tables and feed-quality reports.

The feeds re-send rows: exact repeats, and corrections with a later
``ingested_at``.  Every job here first keeps the latest version of each record
(``latest_version``), fills a missing season from the game date and writes the
phase names one way, then works on that.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.seasons import (canonical_season_type, filled_season,
                                         is_regular_season, season_of_date, utc_date)
from courtside.functions.text import clean_name
from courtside.operators.ranking import score_order, top_n_per_group
from courtside.operators.scaling import (impute_median,
                                         minmax_by_period, row_mean, standardize)
from courtside.operators.versions import distinct_versions, latest_version
from courtside.session import scratch_dir
from courtside.sources.season_store import SeasonStore, read_seasons, replace_seasons
from courtside.sources.tables import BOX_SCORES, TEAM_GAMES, read_table

log = logging.getLogger(__name__)

BOX_KEY = ("game_id", "player_id")
TEAM_KEY = ("game_id", "team_id")
ENTITY_KEY = ("league_id", "season", "player_id")
GROUP_KEY = ("league_id", "season", "team_id")

# Per-game metrics of the player season table, in output order.
ENTITY_METRICS = ("min", "pts", "reb", "ast", "stl", "blk", "fg_pct", "fg3_pct", "ft_pct")
ENTITY_SCHEMA = ("league_id bigint, season string, player_id bigint, team_id bigint, player_name string, gp bigint, "
                 + ", ".join(f"{m} double" for m in ENTITY_METRICS))

BOX_COLUMNS = ("game_id", "player_id", "team_id", "league_id", "season", "season_type",
               "game_date", "player_name", "min", "pts", "reb", "ast", "stl", "blk", "tov",
               "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "plus_minus", "wl", "status_note",
               "ingested_at")
TEAM_COLUMNS = ("game_id", "team_id", "league_id", "season", "season_type", "game_date",
                "opponent_team_id", "is_home", "pts", "opp_pts", "possessions", "wl",
                "ingested_at")
GROUP_COLUMNS = ("league_id", "season", "team_id", "games", "w", "l", "w_pct", "off_rating",
                 "def_rating", "net_rating")

# Sketches of this size keep a median's rank within about 0.4% of the rows.
SKETCH_SIZE = 800
SKETCH_SCHEMA = "league_id bigint, season string, metric string, n_values bigint, sketch binary"

DAY_MICROS = 86_400 * 1_000_000
LATE_DAYS = 30


# --------------------------------------------------------------------------- cleaning

def normalize_box_scores(box: DataFrame) -> DataFrame:
    """Row-wise cleaning of player feed rows; keeps the given season as ``_given_season``."""
    return box.withColumns({
        "_given_season": F.col("season"),
        "season": filled_season("season", "game_date"),
        "season_type": canonical_season_type("season_type"),
        "player_name": clean_name("player_name"),
    })


def normalize_team_games(games: DataFrame) -> DataFrame:
    return games.withColumns({
        "_given_season": F.col("season"),
        "season": filled_season("season", "game_date"),
        "season_type": canonical_season_type("season_type"),
    })


def latest_box_scores(box: DataFrame) -> DataFrame:
    """Latest version per (game_id, player_id), season filled, names and phases cleaned."""
    return normalize_box_scores(latest_version(box, BOX_KEY))


def latest_team_games(games: DataFrame) -> DataFrame:
    return normalize_team_games(latest_version(games, TEAM_KEY))


def box_score_problems(df: DataFrame) -> F.Column:
    """Reasons a chosen player version is invalid, joined by ``;``, or null."""
    season_bad = (F.col("_given_season").isNotNull()
                  & (F.col("_given_season") != season_of_date("game_date")))
    known = (F.col("pts").isNotNull() & F.col("fgm").isNotNull() & F.col("fg3m").isNotNull()
             & F.col("ftm").isNotNull())
    points_bad = known & (F.col("pts") != 2 * F.col("fgm") + F.col("fg3m") + F.col("ftm"))
    reasons = F.array_compact(F.array(
        F.when(season_bad, F.lit("season_mismatch")),
        F.when(points_bad, F.lit("points_mismatch"))))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ";"))


def team_game_problems(df: DataFrame) -> F.Column:
    season_bad = (F.col("_given_season").isNotNull()
                  & (F.col("_given_season") != season_of_date("game_date")))
    tied = F.col("pts") == F.col("opp_pts")
    wl_bad = (F.col("wl").isNotNull() & ~tied
              & (F.col("wl") != F.when(F.col("pts") > F.col("opp_pts"), "W").otherwise("L")))
    reasons = F.array_compact(F.array(
        F.when(tied, F.lit("tied_score")),
        F.when(wl_bad, F.lit("result_mismatch")),
        F.when(season_bad, F.lit("season_mismatch"))))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ";"))


def split_valid(df: DataFrame, problems: F.Column, columns) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``reason``) of the chosen versions."""
    flagged = df.withColumn("_reason", problems)
    clean = flagged.where(F.col("_reason").isNull()).select(*columns)
    quarantine = (flagged.where(F.col("_reason").isNotNull())
                  .select(*columns, F.col("_given_season").alias("given_season"),
                          F.col("_reason").alias("reason")))
    return clean, quarantine


def _write_split(chosen: DataFrame, problems: F.Column, columns, out_dir: str) -> None:
    """Write quarantined and clean rows of one choice of versions.

    The chosen versions are kept (memory, then disk) between the two writes so
    the feed is shuffled once; a lost block is recomputed from the feed.
    """
    chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A loaded season replaces what an earlier load left in both tables, even without rows now.
        loaded = [tuple(r) for r in chosen.select("league_id", "season").distinct().collect()]
        for rows, name in zip(split_valid(chosen, problems, columns), ("clean", "quarantine")):
            replace_seasons(chosen.sparkSession, rows, loaded, f"{out_dir}/{name}")
    finally:
        chosen.unpersist()


def read_clean(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The clean rows of all loads into ``out_dir``."""
    return read_seasons(spark, f"{out_dir}/clean", schema, "game_id")


def read_quarantine(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The quarantined versions of all loads into ``out_dir``."""
    return read_seasons(spark, f"{out_dir}/quarantine", f"{schema}, given_season string, reason string", "game_id")


def ingest_box_scores(spark: SparkSession, box: DataFrame, out_dir: str) -> DataFrame:
    """Load the player feed into ``out_dir/clean`` (partitioned by league and season).

    One row per (game_id, player_id): its latest version.  A chosen version whose
    given season contradicts its date, or whose points contradict its made shots,
    goes to ``out_dir/quarantine`` with a reason and leaves no clean row.  Writing
    uses dynamic partition overwrite, so reloading one season replaces only it.
    """
    chosen = latest_box_scores(box)
    _write_split(chosen, box_score_problems(chosen), BOX_COLUMNS, out_dir)
    return read_clean(spark, out_dir, BOX_SCORES)


def ingest_team_games(spark: SparkSession, games: DataFrame, out_dir: str) -> DataFrame:
    """Load the team feed into ``out_dir/clean``; invalid results go to ``out_dir/quarantine``."""
    chosen = latest_team_games(games)
    _write_split(chosen, team_game_problems(chosen), TEAM_COLUMNS, out_dir)
    return read_clean(spark, out_dir, TEAM_GAMES)


# --------------------------------------------------------------------------- season tables

def played_regular_season(box: DataFrame) -> DataFrame:
    """Latest versions of regular-season rows where the player took the court."""
    rows = latest_box_scores(box)
    return rows.where(is_regular_season("season_type") & F.col("min").isNotNull())


def _game_order() -> F.Column:
    """One number that orders games by date, then by id; a missing one comes first."""
    date, game = [F.coalesce(c, F.lit(-2**62)).cast("decimal(38,0)") for c in (F.unix_micros("game_date"), F.col("game_id"))]
    return date * F.lit(Decimal(2**64)) + game


def aggregate_entity_periods(played: DataFrame) -> DataFrame:
    """Season stats from played rows: games, per-game means, shooting ratios, latest team.

    Games are first summed by team and spelling of the name.  That step keeps nothing but numbers
    for a group, so Spark does it in a hash table; with names among them it would sort all games.
    """
    means = ("min", "pts", "reb", "ast", "stl", "blk")
    shots = {"fg_pct": ("fgm", "fga"), "fg3_pct": ("fg3m", "fg3a"), "ft_pct": ("ftm", "fta")}
    known = {c: F.col(made).isNotNull() & F.col(tried).isNotNull() for c, (made, tried) in shots.items()}
    sums = played.groupBy(*ENTITY_KEY, "team_id", "player_name").agg(
        F.count(F.lit(1)).alias("gp"),
        F.max(_game_order()).alias("_last"),
        *[F.sum(F.col(m).cast("double")).alias(f"_sum_{m}") for m in means],
        *[F.count(m).alias(f"_n_{m}") for m in means],
        *[F.sum(F.when(known[c], F.col(x))).alias(f"_{x}") for c, pair in shots.items() for x in pair])
    out = sums.groupBy(*ENTITY_KEY).agg(
        F.sum("gp").alias("gp"),
        *[F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")).alias(m) for m in means],
        *[F.try_divide(F.sum(f"_{made}").cast("double"), F.sum(f"_{tried}").cast("double")).alias(c)
          for c, (made, tried) in shots.items()],
        F.max_by(F.struct("team_id", "player_name"), "_last").alias("_latest"))
    return out.select(*ENTITY_KEY, F.col("_latest.team_id").alias("team_id"),
                      F.col("_latest.player_name").alias("player_name"),
                      "gp", *ENTITY_METRICS)


def entity_period_stats(box: DataFrame) -> DataFrame:
    """Per player, league and season: regular-season games played and per-game averages."""
    return aggregate_entity_periods(played_regular_season(box))


def award_race_by_month(box: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading contenders at the end of every month of a season, from its games so far.

    The score is that of the feature table with both ballot norms at 0, as nobody has voted yet.
    Games are summed by player and month first; a player's running totals then stand for each
    month of the season until the player's next game.
    """
    season, metrics = ["league_id", "season"], ("pts", "reb", "ast")
    monthly = (played_regular_season(box).withColumn("month", F.date_format(utc_date("game_date"), "yyyy-MM"))
               .groupBy(*ENTITY_KEY, "month").agg(
                   F.count(F.lit(1)).alias("gp"),
                   F.max(F.struct("game_date", "game_id", "player_name")).alias("_latest"),
                   *[F.sum(F.col(m).cast("double")).alias(f"_sum_{m}") for m in metrics],
                   *[F.count(m).alias(f"_n_{m}") for m in metrics]))
    by_month = Window.partitionBy(*ENTITY_KEY).orderBy("month")
    totals = monthly.select(
        *ENTITY_KEY, "month", F.lead("month").over(by_month).alias("_next"),
        F.sum("gp").over(by_month).alias("gp"),
        F.max("_latest").over(by_month)["player_name"].alias("player_name"),
        *[F.try_divide(F.sum(f"_sum_{m}").over(by_month), F.sum(f"_n_{m}").over(by_month)).alias(m)
          for m in metrics])
    months = monthly.groupBy(*season).agg(F.collect_set("month").alias("_months"))
    standing = F.filter("_months", lambda m: (m >= F.col("month"))
                        & (F.col("_next").isNull() | (m < F.col("_next"))))
    states = totals.join(months, season).withColumn("month", F.explode(standing))
    normed = minmax_by_period(states, [*season, "month"], metrics).withColumns(
        {"_vote_points": F.lit(0.0), "_vote_first": F.lit(0.0)})
    scored = normed.withColumn("composite_score", row_mean(
        [*[f"{m}_norm" for m in metrics], "_vote_points", "_vote_first"]))
    return top_n_per_group(scored, [*season, "month"], score_order(), n).select(
        *season, "month", "rank", "player_id", "player_name", "gp", *metrics, "composite_score")


def aggregate_group_periods(rows: DataFrame) -> DataFrame:
    has_poss = F.col("possessions").isNotNull()
    poss = F.sum(F.when(has_poss, F.col("possessions")))
    out = rows.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("wl") == "W").alias("w"),
        F.count_if(F.col("wl") == "L").alias("l"),
        F.try_divide(F.sum(F.when(has_poss, F.col("pts"))).cast("double") * 100, poss)
        .alias("off_rating"),
        F.try_divide(F.sum(F.when(has_poss, F.col("opp_pts"))).cast("double") * 100, poss)
        .alias("def_rating"))
    return out.select(
        *GROUP_KEY, "games", "w", "l",
        F.try_divide(F.col("w").cast("double"), (F.col("w") + F.col("l")).cast("double"))
        .alias("w_pct"),
        "off_rating", "def_rating",
        (F.col("off_rating") - F.col("def_rating")).alias("net_rating"))


def group_period_stats(games: DataFrame) -> DataFrame:
    """Per team, league and season: regular-season games, wins, win rate and ratings."""
    rows = latest_team_games(games).where(is_regular_season("season_type"))
    return aggregate_group_periods(rows)


def impute_entity_medians(stats: DataFrame) -> DataFrame:
    """Fill missing per-game metrics with the league's exact median over all its seasons."""
    return impute_median(stats, ["league_id"], ENTITY_METRICS)


def standardize_entity_stats(stats: DataFrame) -> DataFrame:
    """Median-fill, then z-score every metric within its league over all its seasons."""
    return standardize(impute_entity_medians(stats), ["league_id"], ENTITY_METRICS)


def store_season_sketches(stats: DataFrame, path: str, seasons: list | None = None) -> None:
    """Store a sketch of each metric's values for every league-season of ``stats``, replacing only those.

    ``seasons`` may name more that are to be replaced, as they have lost their rows.
    """
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ENTITY_METRICS])
    sketches = (stats.select("league_id", "season", F.inline(entries)).groupBy("league_id", "season", "metric").agg(
        F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))
    found = [tuple(r) for r in stats.select("league_id", "season").distinct().collect()]
    if found or seasons:
        replace_seasons(stats.sparkSession, sketches, sorted({*found, *(seasons or [])}), path)


def approx_league_medians(spark: SparkSession, path: str) -> DataFrame:
    """Approximate per-league medians of the per-game metrics, from the stored season sketches.

    A median's rank is off by less than 1% of the league's rows.
    """
    held = F.col("n_values") > 0
    leagues = read_seasons(spark, path, SKETCH_SCHEMA, "metric").groupBy("league_id", "metric").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double(F.when(held, F.col("sketch"))).alias("_sketch"))
    return leagues.select("league_id", "metric", "n_values",
                          F.when(held, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))).alias("median"))


def entity_minmax(stats: DataFrame) -> DataFrame:
    """Points, rebounds and assists scaled to [0, 1] within each league and season."""
    normed = minmax_by_period(stats, ["league_id", "season"], ["pts", "reb", "ast"])
    return normed.select(*ENTITY_KEY, "pts_norm", "reb_norm", "ast_norm")


# --------------------------------------------------------------------------- stored season table

def game_store(spark: SparkSession, root: str) -> SeasonStore:
    """Clean player rows below ``root``, the latest version of each (game_id, player_id)."""
    return SeasonStore(spark, f"{root.rstrip('/')}/box_scores", BOX_SCORES, BOX_KEY)


def clean_box_scores(box: DataFrame) -> DataFrame:
    return normalize_box_scores(box).select(*BOX_COLUMNS)


def merge_entity_stats(spark: SparkSession, new_rows: DataFrame, root: str, batch_id: int = 0) -> list:
    """Merge feed rows into the games and the player season stats stored below ``root``.

    Only seasons that a new row falls in, or that an earlier version of its game fell in, are
    read, recomputed and rewritten: a correction replaces its old contribution, and a game
    that changes season updates both.  ``batch_id`` numbers the merges into a store; repeating
    one changes nothing.  Returns the seasons rewritten.
    """
    games = game_store(spark, root)
    touched = games.merge(clean_box_scores(new_rows), batch_id)
    if touched:
        played = games.rows(touched).where(is_regular_season("season_type") & F.col("min").isNotNull())
        replace_seasons(spark, aggregate_entity_periods(played), touched, _entity_path(root))
    return touched


def _entity_path(root: str) -> str:
    return f"{root.rstrip('/')}/entity_period_stats"


def read_entity_store(spark: SparkSession, root: str) -> DataFrame:
    """The player season stats stored below ``root``."""
    return read_seasons(spark, _entity_path(root), ENTITY_SCHEMA, "player_id")


# --------------------------------------------------------------------------- reports

def season_label_check(box: DataFrame) -> DataFrame:
    """Per league and date-derived season: raw rows, rows without season, rows with another one."""
    ds = season_of_date("game_date")
    return (box.withColumn("date_season", ds)
               .groupBy("league_id", "date_season")
               .agg(F.count(F.lit(1)).alias("raw_rows"),
                    F.count_if(F.col("season").isNull()).alias("null_season"),
                    F.count_if(F.col("season").isNotNull()
                               & (F.col("season") != F.col("date_season"))).alias("mismatched")))


def feed_correction_audit(box: DataFrame) -> DataFrame:
    """Per league and date season: raw rows, distinct versions, repeats, keys, corrected keys.

    Nearly every row is a group of its own, so rows are dealt out by key before they are counted,
    in a fixed number of parts: small ones packed together would fill a task's memory with groups.
    """
    parts = int(box.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_key = (box.select("league_id", season_of_date("game_date").alias("date_season"), *BOX_KEY, "ingested_at")
                  .repartition(parts, *BOX_KEY)
                  .groupBy("league_id", "date_season", *BOX_KEY)
                  .agg(F.count(F.lit(1)).alias("raw_rows"),
                       F.count_distinct("ingested_at").alias("versions")))
    out = per_key.groupBy("league_id", "date_season").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("versions").alias("versions"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("versions") >= 2).alias("corrected_keys"))
    return out.select("league_id", "date_season", "raw_rows", "versions",
                      (F.col("raw_rows") - F.col("versions")).alias("exact_repeats"),
                      "n_keys", "corrected_keys")


def late_row_report(box: DataFrame) -> DataFrame:
    """Per league and date season: distinct versions, those 30+ days late, longest delay in days."""
    versions = distinct_versions(box.select("league_id", "game_date", *BOX_KEY, "ingested_at"),
                                 BOX_KEY)
    delay = F.unix_micros("ingested_at") - F.unix_micros("game_date")
    out = (versions.withColumns({"date_season": season_of_date("game_date"), "_delay": delay})
                   .groupBy("league_id", "date_season")
                   .agg(F.count(F.lit(1)).alias("versions"),
                        F.count_if(F.col("_delay") >= LATE_DAYS * DAY_MICROS).alias("late_versions"),
                        F.max("_delay").alias("_max_delay")))
    return out.select("league_id", "date_season", "versions", "late_versions",
                      F.floor(F.col("_max_delay") / F.lit(DAY_MICROS)).cast("bigint")
                      .alias("max_delay_days"),
                      (F.col("late_versions") / F.col("versions")).alias("late_share"))


def midseason_moves(box: DataFrame) -> DataFrame:
    """Players with two or more teams in one regular season, teams in order of first game."""
    played = played_regular_season(box)
    per_team = played.groupBy(*ENTITY_KEY, "team_id").agg(
        F.min("game_date").alias("_first"),
        F.max(F.struct("game_date", "game_id")).alias("_last"))
    per_player = per_team.groupBy(*ENTITY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_teams"),
        F.sort_array(F.collect_list(F.struct("_first", "team_id"))).alias("_teams"),
        F.max_by("team_id", "_last").alias("last_team_id"))
    return (per_player.where(F.col("n_teams") >= 2)
                      .select(*ENTITY_KEY, "n_teams",
                              F.transform("_teams", lambda t: t["team_id"]).alias("teams"),
                              "last_team_id"))


def player_career_stats(box: DataFrame) -> DataFrame:
    """Career regular-season totals per player and league."""
    played = played_regular_season(box)
    out = played.groupBy("league_id", "player_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.count(F.lit(1)).alias("gp"),
        F.coalesce(F.sum("pts"), F.lit(0)).alias("pts"),
        F.coalesce(F.sum("reb"), F.lit(0)).alias("reb"),
        F.coalesce(F.sum("ast"), F.lit(0)).alias("ast"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))
    return out.withColumn("pts_per_game", F.col("pts") / F.col("gp"))


def season_leaders(stats: DataFrame, metrics=("pts", "reb", "ast"), n: int = 10) -> DataFrame:
    """Top ``n`` players per league, season and metric by per-game average, ties by id."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                        for m in metrics])
    long = (stats.select("league_id", "season", "player_id", F.inline(entries))
                 .where(F.col("value").isNotNull()))
    top = top_n_per_group(long, ["league_id", "season", "metric"],
                          [F.col("value").desc(), F.col("player_id").asc()], n)
    return top.select("league_id", "season", "metric", F.col("rank").cast("int"), "player_id",
                      "value")


def box_score_team_reconciliation(box: DataFrame, games: DataFrame) -> DataFrame:
    """Team games whose team-feed points differ from the sum of their players' points."""
    players = (latest_version(box.select(*BOX_KEY, "team_id", "pts", "ingested_at"), BOX_KEY)
               .groupBy("game_id", "team_id")
               .agg(F.coalesce(F.sum("pts"), F.lit(0)).alias("player_pts"),
                    F.count(F.lit(1)).alias("player_rows")))
    teams = latest_version(games.select(*TEAM_KEY, "league_id", "pts", "ingested_at"), TEAM_KEY)
    joined = teams.join(players, list(TEAM_KEY), "left")
    return (joined.where(F.col("player_pts").isNull() | (F.col("player_pts") != F.col("pts")))
                  .select("game_id", "team_id", "league_id", F.col("pts").alias("team_pts"),
                          "player_pts", "player_rows",
                          (F.col("pts") - F.col("player_pts")).alias("diff")))


def directory_coverage(box: DataFrame, directory: DataFrame) -> DataFrame:
    """Per feed league: distinct players, how many the directory knows, directory-only ids."""
    feed = box.select("league_id", "player_id").distinct()
    dir_ids = directory.select(F.col("id").alias("player_id")).distinct() \
                       .withColumn("_known", F.lit(True))
    per_league = (feed.join(dir_ids, ["player_id"], "left")
                      .groupBy("league_id")
                      .agg(F.count(F.lit(1)).alias("feed_players"),
                           F.count_if(F.col("_known").isNotNull()).alias("in_directory")))
    feed_ids = box.select("player_id").distinct()
    dir_only = (directory.select("league_id", F.col("id").alias("player_id")).distinct()
                         .join(feed_ids, ["player_id"], "left_anti")
                         .groupBy("league_id").agg(F.count(F.lit(1)).alias("dir_only")))
    return (per_league.join(dir_only, ["league_id"], "left")
                      .select("league_id", "feed_players", "in_directory",
                              (F.col("in_directory") / F.col("feed_players")).alias("share"),
                              F.coalesce("dir_only", F.lit(0)).cast("bigint").alias("dir_only")))


# --------------------------------------------------------------------------- jobs

def _box(spark, data_dir):
    return read_table(spark, data_dir, "box_scores")


def _games(spark, data_dir):
    return read_table(spark, data_dir, "team_games")


def run_ingest_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_box_scores(spark, _box(spark, data_dir), scratch_dir(spark, "ingest_box_scores"))


def run_ingest_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_team_games(spark, _games(spark, data_dir), scratch_dir(spark, "ingest_team_games"))


def run_entity_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_period_stats(_box(spark, data_dir))


def run_group_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_period_stats(_games(spark, data_dir))


def stored_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player season table, written once for jobs that read it several times."""
    stats = entity_period_stats(_box(spark, data_dir))
    path = scratch_dir(spark, "entity_period_stats")
    stats.write.parquet(path)
    return spark.read.schema(stats.schema).parquet(path)


def run_award_race_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return award_race_by_month(_box(spark, data_dir))


def run_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_entity_medians(stored_entity_stats(spark, data_dir))


def run_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_entity_stats(stored_entity_stats(spark, data_dir))


def run_approx_league_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_dir(spark, "season_sketches")
    store_season_sketches(stored_entity_stats(spark, data_dir), path)
    return approx_league_medians(spark, path)


def run_minmax_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_minmax(stored_entity_stats(spark, data_dir))


def run_season_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_label_check(_box(spark, data_dir))


def run_feed_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_correction_audit(_box(spark, data_dir))


def run_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_row_report(_box(spark, data_dir))


def run_midseason_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return midseason_moves(_box(spark, data_dir))


def run_player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_career_stats(_box(spark, data_dir))


def run_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_leaders(entity_period_stats(_box(spark, data_dir)))


def run_box_score_team_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_score_team_reconciliation(_box(spark, data_dir), _games(spark, data_dir))


def run_directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory_coverage(_box(spark, data_dir),
                              read_table(spark, data_dir, "player_directory"))


def run_upsert_entity_period_stats(spark: SparkSession, data_dir: str,
                                   cutoff: str = "2012-07-01 00:00:00") -> DataFrame:
    """Store the stats of rows ingested up to ``cutoff`` (UTC), then merge the later rows."""
    box = _box(spark, data_dir)
    late = F.col("ingested_at") > F.to_timestamp(F.lit(f"{cutoff}Z"))
    root = scratch_dir(spark, "entity_store")
    for number, rows in enumerate((box.where(~late), box.where(late))):
        merge_entity_stats(spark, rows, root, number)
    return read_entity_store(spark, root)
