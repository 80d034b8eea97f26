"""Forecasts: probabilities are a distribution, folds see only earlier seasons."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import features as feat
from courtside.plans import model


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return feat.Inputs(spark, sf0001)


def test_training_rows_precede_the_target(spark, sf0001, inputs):
    maps = model._maps(spark, sf0001)
    season = feat.latest_season_of(inputs.ballots, 1)
    train = model.training_set(inputs.features, inputs.labels, maps, 1, season, 5, 1)
    assert train.where(F.col("season") >= season).count() == 0
    assert train.groupBy("season").count().where("count > 5").count() == 0


def test_forecast_is_a_distribution(spark, sf0001):
    report = model.run_forecast(spark, sf0001).collect()
    assert 1 <= len(report) <= 5
    for r in report:
        probs = [r.p_winner, r.p_runner_up, r.p_third, r.p_out]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert sum(probs) == pytest.approx(1.0)
    assert sum(r.is_pick for r in report) == 1
    pick = [r for r in report if r.is_pick][0]
    assert pick.p_winner == max(r.p_winner for r in report)


def test_unmapped_class_stops_even_a_count(spark, sf0001, inputs):
    maps = spark.createDataFrame([(9, "partial", '{"0": 0, "1": 1}')],
                                 "map_id bigint, map_name string, body string")
    with pytest.raises(Exception):
        model.encode_labels(inputs.labels, maps, 9).count()


def test_backtest_rows_and_hits(spark, sf0001, inputs):
    # Two boosting rounds keep the test quick; the fold logic is the same at any setting.
    out = model.run_walk_forward_backtest(spark, sf0001, params={"rounds": 2}).collect()
    targets = [tuple(r) for r in model.backtest_targets(inputs.features, inputs.ballots).collect()]
    assert sorted((r.league_id, r.season) for r in out) == sorted(targets)
    winners = {(r.league_id, r.season): r.winner_id
               for r in model.winners_of(inputs.ballots).collect()}
    for r in out:
        assert r.winner_id == winners.get((r.league_id, r.season))
        if r.pick_id is None:
            # A ballot season without feature rows has no contender to pick.
            assert r.p_winner is None and r.hit is False
        else:
            assert r.hit == (r.pick_id == r.winner_id)
            assert 0.0 <= r.p_winner <= 1.0


def test_parameter_search_scores_every_point(spark, sf0001, inputs):
    grid = {"rounds": (2, 3), "depth": (2,), "rate": (0.1,), "subsample": (0.8, 1.0)}
    out = model.parameter_search(inputs.features, inputs.labels, inputs.ballots,
                                 model._maps(spark, sf0001), grid).collect()
    assert sorted((r.rounds, r.subsample) for r in out) == [(2, 0.8), (2, 1.0), (3, 0.8), (3, 1.0)]
    assert sum(r.best for r in out) == 1
    folds = model.validation_targets(inputs.features, inputs.ballots).count()
    for r in out:
        assert r.folds == folds and 0.0 <= r.accuracy <= 1.0 and r.log_loss >= 0.0
    best = [r for r in out if r.best][0]
    assert best.accuracy == max(r.accuracy for r in out)


def test_calibration_and_importances_add_up(spark, sf0001, inputs):
    buckets = model.run_forecast_calibration(spark, sf0001, params={"rounds": 3}).collect()
    assert sorted(r.bucket for r in buckets) == list(range(10))
    for r in buckets:
        assert r.winners <= r.contenders and (r.mean_p is None) == (r.contenders == 0)
        assert r.mean_p is None or r.p_from <= r.mean_p <= r.p_to
    shares = {}
    for r in model.run_feature_importance(spark, sf0001, params={"rounds": 3}).collect():
        shares.setdefault((r.league_id, r.award_enc), []).append(r.importance)
    assert all(len(v) == 31 and (sum(v) == pytest.approx(1) or sum(v) == 0) for v in shares.values())
