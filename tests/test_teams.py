"""Results without a player, and team ratings corrected for the opponents met."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from courtside.plans import expected_sql, teams
from courtside.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_without_player_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(teams.run_team_results_without_player(spark, data_dir), expected_sql("team_results_without_player"), data_dir)


def pairs_of(*rows):
    """Made-up pairings: team, opponent, games, summed margin."""
    return pd.DataFrame([(1, "2000-01", *r) for r in rows], columns=["league_id", "season", "team_id", "opponent_team_id", "games", "margin"])


def test_pools_are_rated_apart():
    rated = teams.rate_season(pairs_of((5, 3, 1, 4), (3, 9, 2, 4), (7, 8, 1, -10))).set_index("team_id")
    assert rated.pool_id.to_dict() == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}
    assert rated.games.to_dict() == {3: 2, 5: 1, 7: 1, 8: 0, 9: 0}
    # 5 beats 3 by 4 and 3 beats 9 by 2 a game, so 5 is 4 above 3 and 6 above 9.
    assert rated.rating.to_dict() == pytest.approx({3: -2 / 3, 5: 10 / 3, 9: -8 / 3, 7: -5, 8: 5})
    assert rated.avg_margin[3] == 2 and np.isnan(rated.avg_margin[8])


def test_long_chain_of_teams_is_solved():
    n = 600
    order = np.random.default_rng(3).permutation(n)
    rated = teams.rate_season(pairs_of(*[(int(a), int(b), 1, 1) for a, b in zip(order, order[1:])])).set_index("team_id")
    assert set(rated.pool_id) == {0}
    assert np.abs(rated.rating[order].to_numpy() - ((n - 1) / 2 - np.arange(n))).max() < 0.001


def test_ratings_match_a_dense_solution(spark, odd):
    games = read_table(spark, odd, "team_games")
    got = teams.schedule_adjusted_ratings(games).toPandas().set_index(["league_id", "season", "team_id"])
    assert got.index.is_unique
    for (league, season), rows in teams.team_margins(games).toPandas().groupby(["league_id", "season"]):
        ids = sorted({*rows.team_id, *rows.opponent_team_id})
        x = np.zeros((len(rows), len(ids)))
        x[np.arange(len(rows)), [ids.index(t) for t in rows.team_id]] += 1
        x[np.arange(len(rows)), [ids.index(t) for t in rows.opponent_team_id]] -= 1
        # The smallest solution averages 0 in every pool.
        want = np.linalg.lstsq(x, rows.margin.to_numpy(float), rcond=None)[0]
        assert got.loc[(league, season)].rating[ids].to_numpy() == pytest.approx(want, abs=1e-3)


def test_team_without_own_rows_has_no_mean_margin(spark):
    at = dt.datetime(2001, 1, 1)
    games = spark.createDataFrame(
        [(1, 10, 7, None, " regular season", at, 11, True, 90, 80, 90.0, "W", at)] * 2,
        "game_id long, team_id long, league_id long, season string, season_type string, game_date timestamp, opponent_team_id long, "
        "is_home boolean, pts long, opp_pts long, possessions double, wl string, ingested_at timestamp")
    assert sorted(tuple(r) for r in teams.schedule_adjusted_ratings(games).collect()) == [
        (7, "2000-01", 10, 10, 1, 10.0, 5.0), (7, "2000-01", 11, 10, 0, None, -5.0)]
    assert teams.schedule_adjusted_ratings(games.limit(0)).count() == 0
