"""The contender feature table and the jobs that rank, label and export it.

A feature row is a cleaned player row with its team's season stats and its
ballot (0 without one), plus min-max norms of points, rebounds, assists, vote
points and first-place votes within its league-season, and the composite score:
the mean of the norms that exist.  Labels give every player row its award class
(3, 2, 1 from the podium, else 0).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.seasons import file_stem
from courtside.operators.ranking import rank_across_tasks, score_order, top_n_per_group
from courtside.operators.scaling import minmax_by_period, row_mean
from courtside.operators.small import join_small
from courtside.plans import ballots as ballot_jobs
from courtside.plans import feed, provider
from courtside.session import scratch_dir
from courtside.sources.sinks import read_csv, write_csv, write_partitioned
from courtside.sources.tables import read_table

log = logging.getLogger(__name__)

PERIOD = ("league_id", "season")
SCORE_METRICS = ("pts", "reb", "ast", "vote_points", "vote_first")
NORMS = tuple(f"{m}_norm" for m in SCORE_METRICS)
GROUP_FEATURES = ("w", "w_pct", "net_rating", "off_rating", "def_rating")

FEATURE_COLUMNS = (
    "file_path", "line_no", "league_id", "season", "player_id", "player_name", "team_id",
    *provider.PLAYER_METRICS, *GROUP_FEATURES, "vote_points", "vote_first", *NORMS,
    "composite_score")
FEATURE_SCHEMA = ", ".join(
    [f"{c} {t}" for c, t in [("file_path", "string"), ("line_no", "int"), ("league_id", "bigint"),
                             ("season", "string"), ("player_id", "bigint"),
                             ("player_name", "string"), ("team_id", "bigint")]]
    + [f"{m} double" for m in (*provider.PLAYER_METRICS, *GROUP_FEATURES)]
    + ["vote_points bigint", "vote_first bigint"]
    + [f"{n} double" for n in (*NORMS, "composite_score")])

GAME_FEATURE_COLUMNS = (
    "league_id", "season", "player_id", "player_name", "team_id", "pts", "reb", "ast", "w_pct",
    "net_rating", "vote_points", "vote_first", *NORMS, "composite_score")

# Tie-breaks after the score for rows of the provider feature table.
ROW_TIES = ("player_id", "file_path", "line_no")


class NoBallots(RuntimeError):
    """Labels were asked for but no ballot source has rows."""


def with_ballots(rows: DataFrame, ballots: DataFrame | None) -> DataFrame:
    """Left-join ballots on (league, season, player); no ballot gives 0 points and 0 firsts."""
    if ballots is None:
        log.warning("no ballot source: vote_points and vote_first are set to 0")
        return rows.withColumns({"vote_points": F.lit(0).cast("bigint"),
                                 "vote_first": F.lit(0).cast("bigint")})
    b = ballots.select("league_id", "season", "player_id", "vote_points", "vote_first")
    joined = join_small(rows, b, ["league_id", "season", "player_id"], "left")
    return joined.withColumns({"vote_points": F.coalesce("vote_points", F.lit(0)).cast("bigint"),
                               "vote_first": F.coalesce("vote_first", F.lit(0)).cast("bigint")})


def score(df: DataFrame) -> DataFrame:
    """Add the five per-period norms and the composite score."""
    normed = minmax_by_period(df, PERIOD, SCORE_METRICS)
    return normed.withColumn("composite_score", row_mean(NORMS))


def assemble_features(entities: DataFrame, groups: DataFrame,
                      ballots: DataFrame | None) -> DataFrame:
    """Clean player rows + team stats + ballots -> norms and composite score."""
    g = groups.select("league_id", "season", "team_id", *GROUP_FEATURES)
    with_groups = join_small(entities, g, ["league_id", "season", "team_id"], "left")
    return score(with_ballots(with_groups, ballots)).select(*FEATURE_COLUMNS)


def assemble_game_features(stats: DataFrame, groups: DataFrame,
                           ballots: DataFrame | None) -> DataFrame:
    """The feature table from game-feed season stats (already median-filled and z-scored)."""
    g = groups.select("league_id", "season", "team_id", "w_pct", "net_rating")
    with_groups = join_small(stats, g, ["league_id", "season", "team_id"], "left")
    return score(with_ballots(with_groups, ballots)).select(*GAME_FEATURE_COLUMNS)


def podium_of(ballots: DataFrame) -> DataFrame:
    return ballot_jobs.podium_labels(ballots).select("league_id", "season", "player_id",
                                                     "award_class")


def label_rows(rows: DataFrame, podium: DataFrame, key_cols) -> DataFrame:
    """Every row gets its podium class (a podium player of two places gives two rows), else 0."""
    joined = join_small(rows, podium, ["league_id", "season", "player_id"], "left")
    return joined.select(*key_cols,
                         F.coalesce("award_class", F.lit(0)).cast("int").alias("award_class"))


def require_ballots(ballots: DataFrame) -> None:
    if ballots.isEmpty():
        raise NoBallots("no ballots exist, so award classes cannot be derived")


def build_labels(entities: DataFrame, ballots: DataFrame) -> DataFrame:
    """Award class of every clean player row: 3, 2, 1 from the podium, else 0."""
    require_ballots(ballots)
    return label_rows(entities.select("file_path", "line_no", "league_id", "season", "player_id"),
                      podium_of(ballots),
                      ["file_path", "line_no", "league_id", "season", "player_id"])


def densify_labels(stats: DataFrame, ballots: DataFrame) -> DataFrame:
    """Award class of every game-feed player season: podium class or 0."""
    return label_rows(stats.select("league_id", "season", "player_id"), podium_of(ballots),
                      ["league_id", "season", "player_id"])


def top_n_per_period(features: DataFrame, n: int = 5) -> DataFrame:
    """The n best composite scores of every league-season (ties: player, file, line)."""
    top = top_n_per_group(features, PERIOD, score_order("composite_score", ROW_TIES), n)
    return top.select("league_id", "season", F.col("rank").cast("int"), "player_id",
                      "player_name", "composite_score")


def period_score_ranking(features: DataFrame) -> DataFrame:
    """Every feature row ranked within its league-season by composite score."""
    ranked = rank_across_tasks(features, PERIOD, score_order("composite_score", ROW_TIES))
    return ranked.select("league_id", "season", F.col("rank").cast("int"), "player_id",
                         "composite_score")


def check_contender_count(n: int) -> None:
    if not 3 <= n <= 10:
        raise ValueError(f"the number of contenders must be between 3 and 10, got {n}")


def latest_season_of(ballots: DataFrame, league_id: int) -> str:
    """The greatest season label with ballots in a league (one value to the driver)."""
    row = ballots.where(F.col("league_id") == league_id).agg(F.max("season").alias("s")).first()
    if row is None or row.s is None:
        raise ValueError(f"league {league_id} has no ballots")
    return row.s


def contenders(features: DataFrame, labels: DataFrame, league_id: int, season: str,
               n: int = 5) -> DataFrame:
    """Name and composite score of the top n labelled rows of one league-season."""
    check_contender_count(n)
    rows = features.where((F.col("league_id") == league_id) & (F.col("season") == season))
    labelled = rows.join(labels.select("file_path", "line_no").distinct(),
                         ["file_path", "line_no"], "left_semi")
    top = top_n_per_group(labelled, PERIOD, score_order("composite_score", ROW_TIES), n)
    return top.select(F.col("rank").cast("int"), "player_id", "player_name", "composite_score")


def contender_history(features: DataFrame, ballots: DataFrame, n: int = 5) -> DataFrame:
    """Top n contenders of every league-season with ballots, with the class each got."""
    top = top_n_per_period(features, n)
    periods = ballots.select(*PERIOD).distinct()
    kept = join_small(top, periods, list(PERIOD), "left_semi")
    best = podium_of(ballots).groupBy("league_id", "season", "player_id") \
                             .agg(F.max("award_class").alias("award_class"))
    out = join_small(kept, best, ["league_id", "season", "player_id"], "left")
    return out.select("league_id", "season", "rank", "player_id", "player_name",
                      "composite_score",
                      F.coalesce("award_class", F.lit(0)).cast("int").alias("award_class"))


def similar_seasons(features: DataFrame, entities: DataFrame, labels: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` earlier player seasons of the league most like each of the top ``n`` contenders.

    Likeness is the distance of the standardised metrics; one that is null throughout a league
    counts for nothing.  ``match_class`` is the award class the match got in its own season.
    Contenders are few (n a season), so each partition of player rows meets all of its league's
    and passes on only its own k nearest.
    """
    metrics, contender = provider.PLAYER_METRICS, ["league_id", "season", "rank"]
    top = top_n_per_group(features, PERIOD, score_order("composite_score", ROW_TIES), n)
    top = top.select(*contender, "player_id", *[F.col(m).alias(f"_{m}") for m in metrics])
    earlier = entities.select("league_id", F.col("season").alias("match_season"), F.col("player_id").alias("match_player_id"),
                              F.col("player_name").alias("match_player_name"), "file_path", "line_no", *metrics)
    squares = [F.coalesce((F.col(m) - F.col(f"_{m}")) ** 2, F.lit(0.0)) for m in metrics]
    pairs = join_small(earlier, top, ["league_id"], "inner").where("match_season < season").select(
        *contender, "player_id", "match_season", "match_player_id", "match_player_name", "file_path", "line_no",
        F.sqrt(sum(squares[1:], squares[0])).alias("distance"))
    nearest = top_n_per_group(pairs, contender, [F.col(c) for c in ("distance", "match_season", "match_player_id", "file_path", "line_no")],
                              k, "match_no")
    classes = labels.groupBy("file_path", "line_no").agg(F.max("award_class").alias("match_class"))
    return nearest.join(classes, ["file_path", "line_no"], "left").select(
        "league_id", "season", F.col("rank").cast("int"), "player_id", F.col("match_no").cast("int"), "match_season", "match_player_id",
        "match_player_name", "distance", F.coalesce("match_class", F.lit(0)).cast("int").alias("match_class"))


def score_baseline_accuracy(features: DataFrame, ballots: DataFrame) -> DataFrame:
    """Per league-season with a podium: does the composite score's leader win the award?"""
    leaders = top_n_per_period(features, 1).select(
        "league_id", "season", F.col("player_id").alias("leader_id"),
        F.col("composite_score").alias("leader_score"))
    winners = podium_of(ballots).where(F.col("award_class") == 3).select(
        "league_id", "season", F.col("player_id").alias("winner_id"))
    out = leaders.join(winners, list(PERIOD), "inner")
    return out.select("league_id", "season", "leader_id", "leader_score", "winner_id",
                      (F.col("leader_id") == F.col("winner_id")).alias("hit"))


# --------------------------------------------------------------------------- stored tables

def write_feature_table(spark: SparkSession, features: DataFrame, path: str,
                        columns=FEATURE_COLUMNS) -> DataFrame:
    """Store the feature table partitioned by league and season and return it read back."""
    write_partitioned(features, path, ["league_id", "season"])
    return spark.read.schema(features.schema).parquet(path).select(*columns)


def export_features_csv(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Write the feature table as a headed CSV folder (replacing an earlier one), read it back."""
    write_csv(features.select(*FEATURE_COLUMNS), path)
    return read_csv(spark, path, FEATURE_SCHEMA)


def refresh_season(spark: SparkSession, features: DataFrame, path: str, league_id: int,
                   season: str) -> DataFrame:
    """Recompute one league-season of the stored feature table and replace only that partition."""
    part = features.where((F.col("league_id") == league_id) & (F.col("season") == season))
    write_partitioned(part, path, ["league_id", "season"])
    stored = spark.read.schema(features.schema).parquet(path)
    return stored.where((F.col("league_id") == league_id) & (F.col("season") == season)) \
                 .select(*FEATURE_COLUMNS)


# --------------------------------------------------------------------------- inputs

class Inputs:
    """The cleaned inputs of the provider-file feature table, each built once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, with_ballot_source: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.with_ballot_source = with_ballot_source
        self._entities = self._groups = self._ballots = self._features = None

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stat_files")

    @property
    def entities(self) -> DataFrame:
        if self._entities is None:
            self._entities = provider.clean_entity_stats(
                self.spark, self.files, scratch_dir(self.spark, "clean_entity_stats"))
        return self._entities

    @property
    def groups(self) -> DataFrame:
        if self._groups is None:
            self._groups = provider.clean_group_stats(
                self.spark, self.files, scratch_dir(self.spark, "clean_group_stats"))
        return self._groups

    @property
    def ballots(self) -> DataFrame | None:
        if not self.with_ballot_source:
            return None
        if self._ballots is None:
            b = ballot_jobs.load_ballots(self.spark, self.data_dir)
            path = scratch_dir(self.spark, "ballots")
            b.write.mode("overwrite").parquet(path)
            self._ballots = self.spark.read.parquet(path)
        return self._ballots

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            built = assemble_features(self.entities, self.groups, self.ballots)
            self._features = write_feature_table(self.spark, built,
                                                 scratch_dir(self.spark, "features"))
        return self._features

    @property
    def labels(self) -> DataFrame:
        # Labels need no cleaned metrics, only the rows.
        rows = self._entities if self._entities is not None else provider.stack_player_files(self.files)
        return build_labels(rows, self.ballots)


class GameInputs:
    """The cleaned inputs of the game-feed feature table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stats = self._features = self._ballots = None

    @property
    def stats(self) -> DataFrame:
        if self._stats is None:
            self._stats = feed.stored_entity_stats(self.spark, self.data_dir)
        return self._stats

    @property
    def ballots(self) -> DataFrame:
        if self._ballots is None:
            path = scratch_dir(self.spark, "ballots")
            ballot_jobs.load_ballots(self.spark, self.data_dir).write.mode("overwrite").parquet(path)
            self._ballots = self.spark.read.parquet(path)
        return self._ballots

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            groups = feed.group_period_stats(read_table(self.spark, self.data_dir, "team_games"))
            built = assemble_game_features(feed.standardize_entity_stats(self.stats), groups,
                                           self.ballots)
            self._features = write_feature_table(self.spark, built,
                                                 scratch_dir(self.spark, "game_features"),
                                                 GAME_FEATURE_COLUMNS)
        return self._features

    @property
    def labels(self) -> DataFrame:
        return densify_labels(self.stats, self.ballots)


# --------------------------------------------------------------------------- jobs

def run_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).features


def run_build_features_without_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, with_ballot_source=False).features


def run_features_from_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return GameInputs(spark, data_dir).features


def run_export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_features_csv(spark, Inputs(spark, data_dir).features,
                               scratch_dir(spark, "features_csv"))


def run_top_n_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_n_per_period(Inputs(spark, data_dir).features, 5)


def run_period_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_score_ranking(Inputs(spark, data_dir).features)


def run_contenders(spark: SparkSession, data_dir: str, league_id: int = 1,
                   season: str | None = None, n: int = 5) -> DataFrame:
    check_contender_count(n)
    inputs = Inputs(spark, data_dir)
    season = season or latest_season_of(inputs.ballots, league_id)
    return contenders(inputs.features, inputs.labels, league_id, season, n)


def run_build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    path = scratch_dir(spark, "labels")
    inputs.labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_densify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return GameInputs(spark, data_dir).labels


def run_contender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return contender_history(inputs.features, inputs.ballots, 5)


def run_similar_seasons(spark: SparkSession, data_dir: str, n: int = 5, k: int = 5) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return similar_seasons(inputs.features, inputs.entities, inputs.labels, n, k)


def run_score_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return score_baseline_accuracy(inputs.features, inputs.ballots)


def run_features_refresh_for_season(spark: SparkSession, data_dir: str, league_id: int = 1,
                                    season: str | None = None) -> DataFrame:
    """Store the features, then rebuild one league-season (default: league 1's latest ballot season)."""
    inputs = Inputs(spark, data_dir)
    if inputs.entities.where(F.col("league_id") == league_id).isEmpty():
        raise ValueError(f"league {league_id} has no entity rows")
    season = season or latest_season_of(inputs.ballots, league_id)
    path = scratch_dir(spark, "feature_store")
    write_partitioned(inputs.features, path, ["league_id", "season"])
    own = (F.col("league_id") == league_id) & (F.col("season") == season)
    fresh = assemble_features(*(t.where(own) for t in (inputs.entities, inputs.groups, inputs.ballots)))
    out = refresh_season(spark, fresh, path, league_id, season)
    return out.select("league_id", "season", "player_id", "player_name", "vote_points",
                      "vote_first", *NORMS, "composite_score")
