"""Jobs that judge players and opponents by the results of their teams' regular-season games."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.seasons import is_regular_season
from courtside.plans.feed import GROUP_KEY, latest_box_scores, latest_team_games
from courtside.sources.tables import read_table

RATINGS = "league_id bigint, season string, team_id bigint, pool_id bigint, games bigint, avg_margin double, rating double"


def team_margins(games: DataFrame) -> DataFrame:
    """The latest version of every regular-season team game, with its margin of victory."""
    return (latest_team_games(games).where(is_regular_season("season_type"))
            .select(*GROUP_KEY, "opponent_team_id", "game_id", "game_date", (F.col("pts") - F.col("opp_pts")).alias("margin")))


def team_results_without_player(box: DataFrame, games: DataFrame) -> DataFrame:
    """A team's results with and without each player, over the player's time with the team.

    That time runs from the first to the last game of the season for which the team listed the
    player, whether the player took the court or not; a game without such a row is missed too.
    """
    rows = latest_box_scores(box).where(is_regular_season("season_type"))
    stays = rows.groupBy(*GROUP_KEY, "player_id").agg(
        F.min("game_date").alias("_from"), F.max("game_date").alias("_to"),
        F.collect_set(F.when(F.col("min").isNotNull(), F.col("game_id"))).alias("_played"))
    # The join leaves all games of a stay in one partition, so the grouping needs no other shuffle.
    met = (team_margins(games).join(stays, list(GROUP_KEY)).where(F.col("game_date").between(F.col("_from"), F.col("_to")))
           .withColumn("_on", F.array_contains("_played", F.col("game_id"))))
    with_player, without = F.col("_on"), ~F.col("_on")
    won = (F.col("margin") > 0).cast("double")
    return met.groupBy("league_id", "season", "player_id", "team_id").agg(
        F.count_if(with_player).alias("played"), F.count_if(without).alias("missed"),
        F.avg(F.when(with_player, won)).alias("win_share_played"), F.avg(F.when(without, won)).alias("win_share_missed"),
        F.avg(F.when(with_player, F.col("margin"))).alias("margin_played"),
        F.avg(F.when(without, F.col("margin"))).alias("margin_missed"),
    ).withColumn("margin_gain", F.col("margin_played") - F.col("margin_missed"))


# --------------------------------------------------------------------------- ratings

def _pools(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The first team of each team's pool: teams linked by games, directly or through others."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        # Hand the lower pool to both teams and to the teams that led their pools so far.
        for ends in (a, b, first[a], first[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _least_squares(a: np.ndarray, b: np.ndarray, weight: np.ndarray, margin: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Ratings r that minimise the squared error of r[a] - r[b], by conjugate gradients.

    ``margin`` sums the margins of the ``weight`` games of a pairing.  Only the pairings are
    held, never a matrix of all teams.  Every pool's ratings average 0.
    """
    n = len(pool)
    size = np.bincount(pool, minlength=n).clip(1)

    def spread(flow):
        return np.bincount(a, flow, n) - np.bincount(b, flow, n)

    def centred(r):
        return r - (np.bincount(pool, r, n) / size)[pool]

    rating, rest = np.zeros(n), centred(spread(margin))
    step, error = rest.copy(), rest @ rest
    goal = 1e-24 * max(error, 1.0)
    for _ in range(20 * n):
        if error <= goal:
            break
        pull = spread(weight * (step[a] - step[b]))
        length = error / (step @ pull)
        rating += length * step
        rest = centred(rest - length * pull)
        error, before = rest @ rest, error
        step = rest + error / before * step
    return centred(rating)


def rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one league-season from its pairings, each with its number of games and summed margin."""
    pairs = pairs.sort_values(["team_id", "opponent_team_id"])
    teams, ends = np.unique(pairs[["team_id", "opponent_team_id"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    games, margin = pairs.games.to_numpy(float), pairs.margin.to_numpy(float)
    pool = _pools(a, b, len(teams))
    own = np.bincount(a, games, len(teams))
    mean = np.bincount(a, margin, len(teams)) / np.where(own > 0, own, np.nan)
    return pd.DataFrame({"league_id": pairs.league_id.iloc[0], "season": pairs.season.iloc[0], "team_id": teams,
                         "pool_id": teams[pool], "games": own.astype(int), "avg_margin": mean,
                         "rating": _least_squares(a, b, games, margin, pool)})


def schedule_adjusted_ratings(games: DataFrame) -> DataFrame:
    """Every team's margin of victory, corrected for the strength of the opponents it met.

    The ratings of a league-season are the least-squares fit of its margins by differences of
    ratings.  Games are summed by pairing first; a season's pairings are then solved in one
    task, whatever the number of games behind them.
    """
    pairs = team_margins(games).groupBy(*GROUP_KEY, "opponent_team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))
    rated = pairs.groupBy("league_id", "season").applyInPandas(rate_season, RATINGS)
    return rated.withColumn("avg_margin", F.when(F.col("games") > 0, F.col("avg_margin")))


# --------------------------------------------------------------------------- jobs

def run_team_results_without_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_results_without_player(read_table(spark, data_dir, "box_scores"), read_table(spark, data_dir, "team_games"))


def run_schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_adjusted_ratings(read_table(spark, data_dir, "team_games"))
