import datetime as dt

import pytest

from courtside.plans import feed
from courtside.sources.tables import BOX_SCORES

FEED_JOBS = ["entity_period_stats", "group_period_stats", "season_label_check",
             "feed_correction_audit", "late_row_report", "player_career_stats",
             "midseason_moves", "box_score_team_reconciliation", "directory_coverage",
             "ingest_box_scores", "ingest_team_games", "season_leaders"]


def test_award_race_keeps_players_who_sit_out_a_month(spark):
    # Made-up games: player 1 plays in October and December, player 2 in October and November.
    games = [(1, 1, 10, 30), (2, 2, 10, 10), (3, 2, 11, 40), (4, 1, 12, 10)]
    rows = [{"game_id": g, "player_id": p, "team_id": 7, "league_id": 1, "season": "2003-04",
             "season_type": "Regular Season", "game_date": dt.datetime(2003, month, 5),
             "player_name": f"Player {p}", "min": 20.0, "pts": pts, "reb": 5, "ast": None,
             "ingested_at": dt.datetime(2004, 1, 1)} for g, p, month, pts in games]
    got = feed.award_race_by_month(spark.createDataFrame(rows, BOX_SCORES), n=2)
    # Points decide; rebounds and assists are equal or missing.  The score is a mean over the
    # norms of points, rebounds and two absent ballots; a metric without range counts as 0.
    assert [(r.month, r["rank"], r.player_id, r.gp, r.pts, r.composite_score)
            for r in got.orderBy("month", "rank").collect()] == [
        ("2003-10", 1, 1, 1, 30.0, 0.25), ("2003-10", 2, 2, 1, 10.0, 0.0),
        ("2003-11", 1, 1, 1, 30.0, 0.25), ("2003-11", 2, 2, 2, 25.0, 0.0),
        ("2003-12", 1, 2, 2, 25.0, 0.25), ("2003-12", 2, 1, 2, 20.0, 0.0)]


def test_award_race_ends_with_the_season_averages(spark, odd):
    box = spark.read.parquet(f"{odd}/box_scores.parquet")
    race = feed.award_race_by_month(box, n=3).toPandas()
    stats = feed.entity_period_stats(box).toPandas().set_index(["league_id", "season", "player_id"])
    assert race.composite_score.between(0, 0.6).all()
    last = race[race.month == race.groupby(["league_id", "season"]).month.transform("max")]
    for r in last.itertuples():
        season = stats.loc[(r.league_id, r.season, r.player_id)]
        assert (r.gp, r.player_name) == (season.gp, season.player_name)
        assert r.pts == pytest.approx(season.pts, nan_ok=True)


def test_correction_audit_counts_after_dealing_out_the_rows(spark):
    """Nearly every row is a group, so counting before the exchange would fill the reading task's memory."""
    box = spark.range(24).selectExpr("1 AS league_id", "timestamp '2003-01-05 00:00:00Z' AS game_date", "id % 6 AS game_id", "7 AS player_id",
                                     "timestamp_seconds(id % 12) AS ingested_at")
    audit = feed.feed_correction_audit(box)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]
    assert [tuple(r) for r in audit.collect()] == [(1, "2002-03", 24, 12, 12, 6, 6)]


def test_season_stats_sort_no_games(spark):
    """Sorting its games would take a task more memory the more it reads; a hash table of season sums does not."""
    # Made-up games: the player changes team and spelling, and plays twice at the same time on the last day.
    games = [(9, 1, "Old Name", 1, 10), (2, 3, "New Name", 5, 20), (1, 2, "NEW NAME", 5, 30), (3, 1, "Old Name", 2, None)]
    rows = [{"game_id": g, "player_id": 7, "team_id": t, "league_id": 1, "season": "2003-04", "player_name": name,
             "game_date": dt.datetime(2003, 11, day), "min": 20.0, "pts": pts, "fgm": pts, "fga": 40}
            for g, t, name, day, pts in games]
    stats = feed.aggregate_entity_periods(spark.createDataFrame(rows, BOX_SCORES))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.split("Exchange")[-1] and "Sort" not in plan.split("Exchange")[-1]
    assert [(r.team_id, r.player_name, r.gp, r.pts, r.ast, r.fg_pct) for r in stats.collect()] == [
        (3, "New Name", 4, 20.0, None, 0.5)]
