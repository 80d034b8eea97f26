"""Earlier seasons like a contender's, and award odds month by month."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.plans import features, feed, model
from courtside.plans.provider import PLAYER_METRICS
from courtside.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return features.Inputs(spark, sf0001)


def test_matches_are_the_nearest_earlier_seasons(inputs):
    got = features.similar_seasons(inputs.features, inputs.entities, inputs.labels, 3, 4).toPandas()
    top = features.top_n_per_group(inputs.features, features.PERIOD, features.score_order("composite_score", features.ROW_TIES), 3).toPandas()
    rows = inputs.entities.toPandas()
    classes = inputs.labels.toPandas().groupby(["file_path", "line_no"]).award_class.max()
    found = {key: part.sort_values("match_no") for key, part in got.groupby(["league_id", "season", "rank"])}
    metrics = list(PLAYER_METRICS)
    for t in top.itertuples():
        past = rows[(rows.league_id == t.league_id) & (rows.season < t.season)]
        if past.empty:
            assert (t.league_id, t.season, t.rank) not in found
            continue
        own = np.array([getattr(t, m) for m in metrics], float)
        past = past.assign(d=np.sqrt(np.nansum((past[metrics].to_numpy(float) - own) ** 2, 1)))
        past = past.sort_values(["d", "season", "player_id", "file_path", "line_no"]).head(4)
        match = found.pop((t.league_id, t.season, t.rank))
        assert list(match.match_no) == list(range(1, len(past) + 1))
        assert match.distance.to_numpy() == pytest.approx(past.d.to_numpy())
        assert list(match.match_player_id) == list(past.player_id)
        assert list(match.match_class) == [classes[r.file_path, r.line_no] for r in past.itertuples()]
    assert not found


SETTINGS = {"rounds": 20}


def race_of(spark, *winners):
    """A made-up league in which the named player leads two months of each season, ahead of a rival."""
    rows = [(7, f"200{y}-0{y + 1}", f"200{y}-1{m}", r, p, f"P{p}", 9, 30.0 - 10 * r, 5.0, 5.0, 0.7 - 0.1 * r)
            for y, w in enumerate(winners) for m in (1, 2) for r, p in ((1, w), (2, 9))]
    return spark.createDataFrame(rows, "league_id long, season string, month string, rank int, player_id long, player_name string, "
                                       "gp long, pts double, reb double, ast double, composite_score double")


def ballots_of(spark, *votes):
    return spark.createDataFrame([(7, *v, 1) for v in votes], "league_id long, season string, player_id long, vote_points long, vote_first long")


def test_leaders_like_past_winners_get_the_best_odds(spark):
    race = race_of(spark, 1, 2, 3)
    past = [("2000-01", 1, 90), ("2001-02", 2, 80)]
    rows = model.award_odds_by_month(race, ballots_of(spark, *past), params=SETTINGS).orderBy("month", "rank").collect()
    assert [(r.season, r.month, r.rank, r.player_id, r.is_favourite) for r in rows] == [
        ("2002-03", m, *r) for m in ("2002-11", "2002-12") for r in ((1, 3, True), (2, 9, False))]
    assert rows[0].p_winner > 0.5 > rows[1].p_winner > 0
    # Votes of the season itself change nothing.
    voted = model.award_odds_by_month(race, ballots_of(spark, *past, ("2002-03", 9, 70)), params=SETTINGS)
    assert voted.orderBy("month", "rank").collect() == rows


def test_league_without_earlier_votes_has_no_odds(spark):
    assert model.award_odds_by_month(race_of(spark, 1, 2), ballots_of(spark, ("2001-02", 2, 5)), params=SETTINGS).count() == 0


def test_odds_cover_the_latest_race(spark, sf0001, inputs):
    race = feed.award_race_by_month(read_table(spark, sf0001, "box_scores"))
    odds = model.run_award_odds_by_month(spark, sf0001, params=SETTINGS).toPandas()
    latest = race.groupBy("league_id").agg(F.max("season").alias("season"))
    want = race.join(latest, ["league_id", "season"]).join(odds_leagues(inputs, latest), "league_id", "left_semi")
    key = ["league_id", "season", "month", "rank", "player_id", "composite_score"]
    assert sorted(map(tuple, odds[key].itertuples(index=False))) == sorted(map(tuple, want.select(key).collect()))
    assert odds.p_winner.between(0, 1).all() and (odds.groupby(["league_id", "month"]).is_favourite.sum() == 1).all()


def odds_leagues(inputs, latest):
    return inputs.ballots.join(latest.withColumnRenamed("season", "last"), "league_id").where("season < last").select("league_id").distinct()
