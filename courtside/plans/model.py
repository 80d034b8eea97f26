"""Podium forecasting: encode labels, assemble training rows, fit, score and report.

The forecaster is a four-class boosted-tree model.  Training rows are each earlier
season's top n contenders of the league, so a fold never sees its target season or later.
The top contenders of all seasons are cut and labelled once; then every target season is
fitted and scored in a task of its own, whether a job has one target or all of them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.text import format_percent
from courtside.operators.boosting import MISSING, fit_trees
from courtside.operators.ranking import rank_within_group, score_order, top_n_per_group
from courtside.operators.small import join_small
from courtside.plans import features as feat
from courtside.plans import feed
from courtside.session import scratch_dir
from courtside.sources.class_maps import class_map_entries, entries_of
from courtside.sources.tables import read_table

log = logging.getLogger(__name__)

# Forecaster settings: rounds, tree depth, learning rate, row subsample.
DEFAULT_PARAMS = {"rounds": 100, "depth": 5, "rate": 0.01, "subsample": 0.6}

# Columns that identify a row rather than describe it; everything else numeric is a feature.
ID_COLUMNS = ("player_id", "player_name", "season", "league_id", "file_path", "line_no")
LABEL_COLUMNS = ("award_class", "award_enc", "rank", "place", "in_training")
CLASS_NAMES = {3: "p_winner", 2: "p_runner_up", 1: "p_third", 0: "p_out"}
CODES = (0, 1, 2, 3)


class NoHistory(ValueError):
    """The target season has no earlier season to learn from."""


# --------------------------------------------------------------------------- labels

def encode_labels(labels: DataFrame, maps: DataFrame, map_id: int = 1) -> DataFrame:
    """Add ``award_enc``, the code of ``award_class`` in the chosen map; unmapped classes fail."""
    entries = entries_of(maps, map_id).withColumnRenamed("class", "award_class") \
                                      .withColumnRenamed("code", "_code")
    _check_mapped(labels, entries, "award_class", f"award class without a code in map {map_id}")
    joined = join_small(labels, entries, ["award_class"], "left")
    return joined.withColumn("award_enc", F.col("_code").cast("int")).drop("_code")


def _check_mapped(rows: DataFrame, entries: DataFrame, column: str, problem: str) -> None:
    """Stop before any result exists; a check inside a column is lost when nobody reads it."""
    missing = rows.select(column).distinct().join(entries, [column], "left_anti").head()
    if missing is not None:
        raise ValueError(f"{problem}: {missing[0]}")


def inverse_map(maps: DataFrame, map_id: int) -> DataFrame:
    """code -> class of one map; a code held by two classes stops the job."""
    inv = entries_of(maps, map_id).groupBy("code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("class").alias("_class"))
    clash = inv.where(F.col("_n") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"code {clash[0].code} is held by several classes in map {map_id}")
    return inv.select("code", F.col("_class").alias("class"))


def decode_labels(encoded: DataFrame, maps: DataFrame, map_id: int = 2) -> DataFrame:
    """Turn ``award_enc`` back into ``award_class`` through the inverse of the map."""
    inv = inverse_map(maps, map_id).withColumnRenamed("code", "award_enc") \
                                   .withColumnRenamed("class", "_decoded")
    _check_mapped(encoded, inv, "award_enc", f"code without a class in map {map_id}")
    joined = join_small(encoded.drop("award_class"), inv, ["award_enc"], "left")
    return joined.withColumn("award_class", F.col("_decoded").cast("int")).drop("_decoded")


# --------------------------------------------------------------------------- training rows

def feature_names(df: DataFrame) -> list[str]:
    """Numeric columns that are neither identifiers nor labels, in table order."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    return [c for c, t in df.dtypes
            if c not in ID_COLUMNS and c not in LABEL_COLUMNS and t in numeric]


def labelled_contenders(features: DataFrame, labels: DataFrame, maps: DataFrame, n: int = 5,
                        map_id: int = 1, key_cols=("file_path", "line_no"), ties=feat.ROW_TIES) -> DataFrame:
    """Each league-season's top n feature rows with place, class and code, cut before the join.

    A player with several podium places has a row for each.  ``rank`` counts these rows, and
    ``in_training`` marks the first n of them; ``place`` is the contender's own.
    """
    period, order = ["league_id", "season"], score_order("composite_score", ties)
    top = top_n_per_group(features, period, order, n, "place")
    labelled = top.join(labels.select(*key_cols, "award_class"), list(key_cols), "inner")
    ranked = rank_within_group(labelled, period, [F.col("place"), F.desc("award_class")])
    return encode_labels(ranked.withColumn("in_training", F.col("rank") <= n), maps, map_id)


def training_set(features: DataFrame, labels: DataFrame, maps: DataFrame, league_id: int,
                 season: str, n: int = 5, map_id: int = 1) -> DataFrame:
    """The league's contenders of all seasons before ``season``."""
    past = features.where((F.col("league_id") == league_id) & (F.col("season") < season))
    if past.isEmpty():
        raise NoHistory(f"league {league_id} has no season before {season} to train on")
    rows = labelled_contenders(past, labels, maps, n, map_id)
    return rows.where("in_training").select("league_id", "season", F.col("rank").cast("int"), "player_id",
                       "award_class", "award_enc", "composite_score")


# --------------------------------------------------------------------------- model

SCORED = ("league_id bigint, season string, point int, rank int, player_id bigint, player_name string, "
          "award_enc int, p0 double, p1 double, p2 double, p3 double")
FITTED = ("league_id bigint, season string, award_enc int, train_rows bigint, n_trees int, total_nodes int, "
          "feature int, importance double")


def _fit(rows: pd.DataFrame, params: dict, rounds: int, seed: int):
    """The model of one target's earlier seasons, in an order that rows' arrival cannot change."""
    past = rows[(rows.season < rows.target) & rows.in_training].sort_values(["season", "rank"])
    if past.empty:
        return past, None
    x = np.nan_to_num(np.stack(past.x.to_numpy()).astype(float), nan=MISSING)
    return past, fit_trees(x, past.award_enc.to_numpy().astype(int), len(CODES), rounds, params["depth"],
                           params["rate"], params["subsample"], seed)


def _by_target(contenders: DataFrame, names: list[str], targets: DataFrame, settings: int) -> DataFrame:
    """Rows each target needs, spread over tasks; there is one group per target and setting."""
    x = F.array(*[F.col(c).cast("double") for c in names])
    rows = contenders.select("league_id", "season", "rank", "place", "in_training", "player_id", "player_name",
                             "award_enc", x.alias("x"))
    tasks = contenders.sparkSession.sparkContext.defaultParallelism * 4
    return (rows.join(targets.select("league_id", F.col("season").alias("target")), "league_id")
            .where("season <= target").withColumn("setting", F.explode(F.sequence(F.lit(0), F.lit(settings - 1))))
            .repartition(tasks, "league_id", "target", "setting"))


def forecast_targets(contenders: DataFrame, names: list[str], targets: DataFrame, seed: int = 7,
                     points: list[dict] | None = None) -> DataFrame:
    """Score the contenders of every target (league_id, season) by a model of earlier seasons.

    ``points`` are model settings, each giving its own rows with its number as ``point``.
    Settings that differ in rounds alone share one model, scored after fewer trees.  A
    target without earlier seasons gives no rows.
    """
    points = [{**DEFAULT_PARAMS, **p} for p in points or [{}]]
    shared: dict[tuple, list[int]] = {}
    for i, p in enumerate(points):
        shared.setdefault((p["depth"], p["rate"], p["subsample"]), []).append(i)
    groups = list(shared.values())
    columns = [c.split()[0] for c in SCORED.split(", ")]

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        numbers = groups[int(rows.setting.iloc[0])]
        past, model = _fit(rows, points[numbers[0]], max(points[i]["rounds"] for i in numbers), seed)
        now = rows[rows.season == rows.target].sort_values("rank").drop_duplicates("place")
        now = now.assign(rank=now.place)
        if model is None or now.empty:
            return pd.DataFrame(columns=columns)
        x = np.nan_to_num(np.stack(now.x.to_numpy()).astype(float), nan=MISSING)
        parts = []
        for i in numbers:
            chances = model.chances(x, points[i]["rounds"])
            parts.append(now.assign(point=i, **{f"p{c}": chances[:, c] for c in CODES})[columns])
        return pd.concat(parts)

    return _by_target(contenders, names, targets, len(groups)).groupBy("league_id", "target", "setting").applyInPandas(score, SCORED)


def fitted_models(contenders: DataFrame, names: list[str], targets: DataFrame, seed: int = 7,
                  params: dict | None = None) -> DataFrame:
    """Per target, code and feature number: training rows, trees, nodes and the feature's share
    of the loss reduction that the splits of the code's trees achieve."""
    params = {**DEFAULT_PARAMS, **(params or {})}
    columns = [c.split()[0] for c in FITTED.split(", ")]

    def describe(rows: pd.DataFrame) -> pd.DataFrame:
        past, model = _fit(rows, params, params["rounds"], seed)
        found = []
        for code in CODES if model else ():
            trees = [r[code] for r in model.rounds if r[code]]
            total = model.gains[code].sum()
            for i, gain in enumerate(model.gains[code]):
                found.append((rows.league_id.iloc[0], rows.target.iloc[0], code, int((past.award_enc == code).sum()), len(trees),
                              sum(map(len, trees)), i, gain / total if total > 0 else 0.0))
        return pd.DataFrame(found, columns=columns)

    return _by_target(contenders, names, targets, 1).groupBy("league_id", "target").applyInPandas(describe, FITTED)


# --------------------------------------------------------------------------- forecasts

@dataclass
class Forecast:
    league_id: int
    season: str
    scored: DataFrame  # contenders with rank, player_id, player_name, p0..p3


def stored_contenders(features: DataFrame, labels: DataFrame, maps: DataFrame, n: int, map_id: int, **keys) -> DataFrame:
    """The labelled contenders, written once for all fits of a job."""
    spark = features.sparkSession
    path = scratch_dir(spark, "contenders")
    rows = labelled_contenders(features, labels, maps, n, map_id, **keys)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def forecast_one(features: DataFrame, labels: DataFrame, maps: DataFrame, league_id: int,
                 season: str, n: int = 5, map_id: int = 1, seed: int = 7,
                 params: dict | None = None, **keys) -> Forecast:
    """Fit on the league's seasons before ``season`` and score that season's top n."""
    own = features.where((F.col("league_id") == league_id) & (F.col("season") <= season))
    if own.where(F.col("season") < season).isEmpty():
        raise NoHistory(f"league {league_id} has no season before {season} to train on")
    contenders = labelled_contenders(own, labels, maps, n, map_id, **keys)
    target = features.sparkSession.createDataFrame([(league_id, season)], "league_id bigint, season string")
    scored = forecast_targets(contenders, feature_names(features), target, seed, [params or {}])
    path = scratch_dir(features.sparkSession, "forecast")
    scored.write.parquet(path)
    return Forecast(league_id, season, features.sparkSession.read.schema(SCORED).parquet(path))


def probabilities(fc: Forecast) -> DataFrame:
    return fc.scored.select("rank", "player_id", "player_name", *[F.col(f"p{c}") for c in CODES])


def class_chances(maps: DataFrame, map_id: int = 1) -> list:
    """One column per decoded class (named by the class) holding the probability of its code."""
    inv = {r.code: r["class"] for r in inverse_map(maps, map_id).collect()}
    cols = []
    for cls in CODES:
        codes = [code for code, c in inv.items() if c == cls]
        value = F.col(f"p{codes[0]}") if codes else F.lit(0.0)
        cols.append(value.alias(str(cls)))
    return cols


def probability_table(fc: Forecast, maps: DataFrame, map_id: int = 1) -> DataFrame:
    return fc.scored.select("player_id", "player_name", *class_chances(maps, map_id))


def ranked_contenders(fc: Forecast, maps: DataFrame, map_id: int = 1) -> DataFrame:
    """The probability table by winning probability (class 3), descending.

    Ties go by player id, then by contender place: a player listed twice has two rows.
    """
    table = fc.scored.select(F.col("rank").alias("_place"), "player_id", "player_name", *class_chances(maps, map_id))
    ranked = rank_within_group(table.withColumn("_all", F.lit(1)), ["_all"], [F.desc("3"), "player_id", "_place"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def leaderboard(ranked: DataFrame) -> DataFrame:
    return ranked.select("rank", "player_id", "player_name", F.col("3").alias("p_winner"))


def top_pick(board: DataFrame, league_id: int, season: str) -> DataFrame:
    return board.where(F.col("rank") == 1).select(
        F.lit(league_id).cast("bigint").alias("league_id"), F.lit(season).alias("season"),
        "player_id", "player_name", "p_winner")


def forecast_report(fc: Forecast, maps: DataFrame, map_id: int = 1,
                    with_names: bool = True) -> DataFrame:
    """Pick, leaderboard and class breakdown of one forecast in one table."""
    cols = [F.col("rank"), "player_id"] + (["player_name"] if with_names else []) + \
           [F.col(str(c)).alias(CLASS_NAMES[c]) for c in (3, 2, 1, 0)] + \
           [(F.col("rank") == 1).alias("is_pick")]
    return ranked_contenders(fc, maps, map_id).select(*cols)


def display_report(report: DataFrame) -> DataFrame:
    """The forecast report as a contender board shows it: class columns as percentages."""
    names = {"p_winner": "winner", "p_runner_up": "runner_up", "p_third": "third", "p_out": "out"}
    return report.select("rank", "player_id", "player_name",
                         *[format_percent(c).alias(n) for c, n in names.items()], "is_pick")


def winners_of(ballots: DataFrame) -> DataFrame:
    podium = feat.podium_of(ballots)
    return podium.where(F.col("award_class") == 3).select(
        "league_id", "season", F.col("player_id").alias("winner_id"))


def pick_row(fc: Forecast, maps: DataFrame, map_id: int) -> DataFrame:
    board = leaderboard(ranked_contenders(fc, maps, map_id))
    return top_pick(board, fc.league_id, fc.season)


def winning_chance(maps: DataFrame, map_id: int):
    """The probability column of the code that stands for the winner; 0 if the map has none."""
    codes = [r.code for r in inverse_map(maps, map_id).where(F.col("class") == 3).collect()]
    return F.col(f"p{codes[0]}") if codes else F.lit(0.0)


def picks_of(scored: DataFrame, maps: DataFrame, map_id: int) -> DataFrame:
    """Each target's likeliest winner for every point, ties by player id."""
    best = Window.partitionBy("league_id", "season", "point").orderBy(F.desc("p_winner"), "player_id")
    return (scored.withColumn("p_winner", winning_chance(maps, map_id)).withColumn("_place", F.row_number().over(best))
            .where("_place = 1").select("league_id", "season", "point", "player_id", "player_name", "p_winner"))


# --------------------------------------------------------------------------- jobs

def _maps(spark, data_dir):
    return read_table(spark, data_dir, "class_maps")


def run_class_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_map_entries(_maps(spark, data_dir))


def run_encode_podium_labels(spark: SparkSession, data_dir: str, map_id: int = 1) -> DataFrame:
    labels = feat.Inputs(spark, data_dir).labels
    return encode_labels(labels, _maps(spark, data_dir), map_id).select(
        "file_path", "line_no", "league_id", "season", "player_id", "award_class", "award_enc")


def run_decode_labels(spark: SparkSession, data_dir: str, map_id: int = 2) -> DataFrame:
    maps = _maps(spark, data_dir)
    encoded = encode_labels(feat.Inputs(spark, data_dir).labels, maps, map_id)
    return decode_labels(encoded, maps, map_id).select(
        "file_path", "line_no", "league_id", "season", "player_id", "award_enc", "award_class")


def _target(inputs, league_id, season):
    return season or feat.latest_season_of(inputs.ballots, league_id)


def run_training_set(spark: SparkSession, data_dir: str, league_id: int = 1,
                     season: str | None = None, n: int = 5, map_id: int = 1) -> DataFrame:
    inputs = feat.Inputs(spark, data_dir)
    return training_set(inputs.features, inputs.labels, _maps(spark, data_dir), league_id,
                        _target(inputs, league_id, season), n, map_id)


def _forecast(spark, data_dir, league_id, season, n, map_id, seed, params):
    feat.check_contender_count(n)
    inputs = feat.Inputs(spark, data_dir)
    season = _target(inputs, league_id, season)
    return forecast_one(inputs.features, inputs.labels, _maps(spark, data_dir), league_id,
                        season, n, map_id, seed, params)


def run_train_classifier(spark: SparkSession, data_dir: str, league_id: int = 1,
                         season: str | None = None, n: int = 5, map_id: int = 1,
                         seed: int = 7,
        params: dict | None = None) -> DataFrame:
    """Fit the forecaster and report what it learned: rows and classes seen, trees per class."""
    inputs = feat.Inputs(spark, data_dir)
    season = _target(inputs, league_id, season)
    names = feature_names(inputs.features)
    contenders = labelled_contenders(inputs.features.where(F.col("league_id") == league_id), inputs.labels,
                                     _maps(spark, data_dir), n, map_id)
    target = spark.createDataFrame([(league_id, season)], "league_id bigint, season string")
    fitted = fitted_models(contenders, names, target, seed, params).where("feature = 0 and train_rows > 0")
    return fitted.drop("feature", "importance").withColumn("n_features", F.lit(len(names)))


def run_predict_probabilities(spark: SparkSession, data_dir: str, league_id: int = 1,
                              season: str | None = None, n: int = 5, map_id: int = 1,
                              seed: int = 7,
        params: dict | None = None) -> DataFrame:
    return probabilities(_forecast(spark, data_dir, league_id, season, n, map_id, seed, params))


def run_probability_table(spark: SparkSession, data_dir: str, league_id: int = 1,
                          season: str | None = None, n: int = 5, map_id: int = 1,
                          seed: int = 7,
        params: dict | None = None) -> DataFrame:
    fc = _forecast(spark, data_dir, league_id, season, n, map_id, seed, params)
    return probability_table(fc, _maps(spark, data_dir), map_id)


def run_probability_leaderboard(spark: SparkSession, data_dir: str, league_id: int = 1,
                                season: str | None = None, n: int = 5, map_id: int = 1,
                                seed: int = 7,
        params: dict | None = None) -> DataFrame:
    fc = _forecast(spark, data_dir, league_id, season, n, map_id, seed, params)
    return leaderboard(ranked_contenders(fc, _maps(spark, data_dir), map_id))


def run_top_pick(spark: SparkSession, data_dir: str, league_id: int = 1,
                 season: str | None = None, n: int = 5, map_id: int = 1,
                 seed: int = 7,
        params: dict | None = None) -> DataFrame:
    fc = _forecast(spark, data_dir, league_id, season, n, map_id, seed, params)
    return pick_row(fc, _maps(spark, data_dir), map_id)


def run_forecast(spark: SparkSession, data_dir: str, league_id: int = 1,
                 season: str | None = None, n: int = 5, map_id: int = 1,
                 seed: int = 7,
        params: dict | None = None) -> DataFrame:
    fc = _forecast(spark, data_dir, league_id, season, n, map_id, seed, params)
    return forecast_report(fc, _maps(spark, data_dir), map_id)


def run_forecast_display(spark: SparkSession, data_dir: str, league_id: int = 1,
                         season: str | None = None, n: int = 5, map_id: int = 1,
                         seed: int = 7,
        params: dict | None = None) -> DataFrame:
    """The forecast of one league-season with probabilities written as percentages."""
    return display_report(run_forecast(spark, data_dir, league_id, season, n, map_id, seed, params))


def run_forecast_from_games(spark: SparkSession, data_dir: str, league_id: int = 1,
                            season: str | None = None, n: int = 5, map_id: int = 1,
                            seed: int = 7,
        params: dict | None = None) -> DataFrame:
    feat.check_contender_count(n)
    inputs = feat.GameInputs(spark, data_dir)
    season = season or feat.latest_season_of(inputs.ballots, league_id)
    maps = _maps(spark, data_dir)
    fc = forecast_one(inputs.features, inputs.labels, maps, league_id, season, n, map_id, seed, params,
                      key_cols=("league_id", "season", "player_id"), ties=("player_id",))
    return forecast_report(fc, maps, map_id, with_names=False)


def run_forecast_all_leagues(spark: SparkSession, data_dir: str, n: int = 5, map_id: int = 1,
                             seed: int = 7,
        params: dict | None = None) -> DataFrame:
    inputs = feat.Inputs(spark, data_dir)
    maps = _maps(spark, data_dir)
    targets = inputs.ballots.groupBy("league_id").agg(
        F.count_distinct("season").alias("_n"), F.max("season").alias("season")).where("_n >= 2").drop("_n")
    contenders = stored_contenders(inputs.features, inputs.labels, maps, n, map_id)
    scored = forecast_targets(contenders, feature_names(inputs.features), targets, seed, [params or {}])
    return picks_beside_winners(targets, picks_of(scored, maps, map_id), inputs.ballots).select(
        "league_id", "season", F.col("player_id").alias("pick_id"),
        F.col("player_name").alias("pick_name"), "p_winner", "winner_id")


def picks_beside_winners(targets: DataFrame, picks: DataFrame, ballots: DataFrame) -> DataFrame:
    """One row per target: its pick (null when it has no contender or no history) and its winner."""
    return targets.join(picks, ["league_id", "season"], "left").join(winners_of(ballots), ["league_id", "season"], "left")


def backtest_targets(features: DataFrame, ballots: DataFrame) -> DataFrame:
    """Every ballot season whose league has feature rows in an earlier season."""
    first = features.groupBy("league_id").agg(F.min("season").alias("_first"))
    periods = ballots.select("league_id", "season").distinct()
    return periods.join(first, ["league_id"], "inner").where(F.col("season") > F.col("_first")).select("league_id", "season")


def _backtest(spark, data_dir, n, map_id, seed, params):
    """Inputs, targets and the scored contenders of every target, stored."""
    inputs = feat.Inputs(spark, data_dir)
    contenders = stored_contenders(inputs.features, inputs.labels, _maps(spark, data_dir), n, map_id)
    targets = backtest_targets(inputs.features, inputs.ballots)
    path = scratch_dir(spark, "backtest")
    forecast_targets(contenders, feature_names(inputs.features), targets, seed, [params or {}]).write.parquet(path)
    return inputs, targets, spark.read.schema(SCORED).parquet(path)


def run_walk_forward_backtest(spark: SparkSession, data_dir: str, n: int = 5, map_id: int = 1,
                              seed: int = 7, params: dict | None = None) -> DataFrame:
    inputs, targets, scored = _backtest(spark, data_dir, n, map_id, seed, params)
    out = picks_beside_winners(targets, picks_of(scored, _maps(spark, data_dir), map_id), inputs.ballots)
    hit = F.coalesce(F.col("player_id") == F.col("winner_id"), F.lit(False))
    return out.select("league_id", "season", F.col("player_id").alias("pick_id"), "p_winner",
                      "winner_id", hit.alias("hit"))


def run_forecast_calibration(spark: SparkSession, data_dir: str, n: int = 5, map_id: int = 1, seed: int = 7,
                             params: dict | None = None) -> DataFrame:
    """Over the backtest, how often contenders of each tenth of winning probability won."""
    inputs, _, scored = _backtest(spark, data_dir, n, map_id, seed, params)
    won = F.coalesce(F.col("player_id") == F.col("winner_id"), F.lit(False))
    rows = (scored.withColumn("p_winner", winning_chance(_maps(spark, data_dir), map_id))
            .join(winners_of(inputs.ballots), ["league_id", "season"], "left")
            .select(F.least(F.floor(F.col("p_winner") * 10), F.lit(9)).cast("int").alias("bucket"), "p_winner", won.alias("won")))
    sums = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("contenders"), F.count_if("won").alias("winners"), F.avg("p_winner").alias("mean_p"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return spark.range(10).select(F.col("id").cast("int").alias("bucket")).join(sums, "bucket", "left").select(
        "bucket", (F.col("bucket") / 10).alias("p_from"), ((F.col("bucket") + 1) / 10).alias("p_to"), zero("contenders"), zero("winners"),
        "mean_p", (F.col("winners") / F.col("contenders")).alias("win_share"))


def run_feature_importance(spark: SparkSession, data_dir: str, n: int = 5, map_id: int = 1, seed: int = 7,
                           params: dict | None = None) -> DataFrame:
    """What the forecast of every league's latest ballot season rests on, by class code and feature."""
    inputs = feat.Inputs(spark, data_dir)
    names = feature_names(inputs.features)
    contenders = stored_contenders(inputs.features, inputs.labels, _maps(spark, data_dir), n, map_id)
    latest = inputs.ballots.groupBy("league_id").agg(F.max("season").alias("season"))
    return fitted_models(contenders, names, latest, seed, params).select(
        "league_id", "season", "award_enc", F.element_at(F.array(*map(F.lit, names)), F.col("feature") + 1).alias("feature"), "importance")


# --------------------------------------------------------------------------- before the vote

def forecast_before_vote(features: DataFrame, labels: DataFrame, ballots: DataFrame, maps: DataFrame, n: int = 5,
                         map_id: int = 1, seed: int = 7, params: dict | None = None) -> DataFrame:
    """Forecast every league's latest season without its ballots.

    ``features`` has no votes in it.  The model learns from the contenders of the league's
    earlier seasons that were voted on, and from no vote column; leagues without such a
    season are left out.
    """
    feat.check_contender_count(n)
    latest = features.groupBy("league_id").agg(F.max("season").alias("latest"))
    voted = ballots.select("league_id", "season").distinct().join(latest, "league_id").where("season < latest")
    targets = voted.select("league_id", F.col("latest").alias("season")).distinct()
    used = voted.select("league_id", "season").union(targets)
    contenders = stored_contenders(join_small(features, used, ["league_id", "season"], "left_semi"), labels, maps, n, map_id)
    names = [c for c in feature_names(features) if not c.startswith("vote_")]
    scored = forecast_targets(contenders, names, targets, seed, [params or {}]).withColumn("p_winner", winning_chance(maps, map_id))
    scores = contenders.select("league_id", "season", F.col("place").cast("int").alias("rank"), "composite_score").distinct()
    best = F.row_number().over(Window.partitionBy("league_id").orderBy(F.desc("p_winner"), "rank")) == 1
    return scored.join(scores, ["league_id", "season", "rank"]).select(
        "league_id", "season", "rank", "player_id", "player_name", "composite_score", "p_winner", best.alias("is_pick"))


def run_forecast_before_vote(spark: SparkSession, data_dir: str, n: int = 5, map_id: int = 1, seed: int = 7,
                             params: dict | None = None) -> DataFrame:
    inputs = feat.Inputs(spark, data_dir)
    unvoted = feat.write_feature_table(spark, feat.assemble_features(inputs.entities, inputs.groups, None),
                                       scratch_dir(spark, "unvoted_features"))
    return forecast_before_vote(unvoted, inputs.labels, inputs.ballots, _maps(spark, data_dir), n, map_id, seed, params)


# --------------------------------------------------------------------------- odds within a season

ODDS_FEATURES = ["calendar_month", "gp", "pts", "reb", "ast", "composite_score"]


def award_odds_by_month(race: DataFrame, ballots: DataFrame, seed: int = 7, params: dict | None = None) -> DataFrame:
    """Each contender's winning probability at the end of every month of a league's latest season.

    ``race`` holds the leading contenders of every month (``feed.award_race_by_month``).  The
    model learns from the months of the league's earlier seasons that were voted on; leagues
    without one are left out, and ballots of the latest season are never looked at.
    """
    latest = race.groupBy("league_id").agg(F.max("season").alias("_latest"))
    voted = ballots.select("league_id", "season").distinct().withColumn("_voted", F.lit(True))
    classes = feat.podium_of(ballots).groupBy("league_id", "season", "player_id").agg(F.max("award_class").alias("_class"))
    known = (race.join(latest, "league_id").join(voted, ["league_id", "season"], "left")
             .where("season = _latest or _voted").join(classes, ["league_id", "season", "player_id"], "left"))
    # A season's months follow each other, so every row of the season has a place of its own.
    rows = rank_within_group(known, ["league_id", "season"], [F.col("month"), F.col("rank")], "place").select(
        "league_id", "season", "month", F.col("rank").alias("month_rank"), F.col("place").alias("rank"), "place", "player_id",
        "player_name", F.substring("month", 6, 2).cast("int").alias("calendar_month"), *ODDS_FEATURES[1:],
        F.when(F.col("season") < F.col("_latest"), F.coalesce("_class", F.lit(0))).otherwise(0).alias("award_enc"),
        F.lit(True).alias("in_training"), (F.col("season") == F.col("_latest")).alias("is_latest"))
    path = scratch_dir(race.sparkSession, "monthly_contenders")
    rows.write.parquet(path)
    rows = race.sparkSession.read.schema(rows.schema).parquet(path)
    targets = rows.where("is_latest").select("league_id", "season").distinct()
    scored = forecast_targets(rows, ODDS_FEATURES, targets, seed, [params or {}]).select(
        "league_id", "season", F.col("rank").alias("place"), F.col("p3").alias("p_winner"))
    best = F.row_number().over(Window.partitionBy("league_id", "season", "month").orderBy(F.desc("p_winner"), "month_rank")) == 1
    return rows.join(scored, ["league_id", "season", "place"]).withColumn("is_favourite", best).select(
        "league_id", "season", "month", F.col("month_rank").cast("int").alias("rank"), "player_id", "player_name", "composite_score",
        "p_winner", "is_favourite")


def run_award_odds_by_month(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 7, params: dict | None = None) -> DataFrame:
    race = feed.award_race_by_month(read_table(spark, data_dir, "box_scores"), n)
    path = scratch_dir(spark, "award_race")
    race.write.parquet(path)
    return award_odds_by_month(spark.read.schema(race.schema).parquet(path), feat.Inputs(spark, data_dir).ballots, seed, params)


# --------------------------------------------------------------------------- parameter search

# Settings tried by the parameter search, every combination: rounds, tree depth,
# learning rate and row subsample, two values each around the defaults.
SEARCH_GRID = {"rounds": (50, 100), "depth": (3, 5), "rate": (0.01, 0.1),
               "subsample": (0.6, 1.0)}


def grid_points(grid: dict) -> list[dict]:
    """Every combination of the grid's values, in a fixed order."""
    points = [{}]
    for key in ("rounds", "depth", "rate", "subsample"):
        points = [{**p, key: v} for p in points for v in grid[key]]
    return points


def validation_targets(features: DataFrame, ballots: DataFrame, folds: int = 1) -> DataFrame:
    """The last ``folds`` ballot seasons of every league that have an earlier feature season."""
    latest = Window.partitionBy("league_id").orderBy(F.desc("season"))
    return (backtest_targets(features, ballots).withColumn("_place", F.row_number().over(latest))
            .where(F.col("_place") <= folds).drop("_place"))


def parameter_search(features: DataFrame, labels: DataFrame, ballots: DataFrame,
                     maps: DataFrame, grid: dict | None = None, folds: int = 1, n: int = 5,
                     map_id: int = 1, seed: int = 7) -> DataFrame:
    """Score every grid point by season-split validation.

    Each league's last ``folds`` ballot seasons are held out in turn; the model
    is fitted on the league's earlier seasons only and judged on the held-out
    season's top n contenders.  A point's figures are the share of folds whose
    pick won the award and the mean log loss of the contenders' actual classes
    (probabilities clipped at 1e-15).  ``best`` marks the point with the highest
    accuracy, then the lowest log loss, then the grid order.
    """
    spark, points = labels.sparkSession, grid_points(grid or SEARCH_GRID)
    targets = validation_targets(features, ballots, folds)
    if targets.isEmpty():
        raise NoHistory("no ballot season has an earlier season to train on")
    path = scratch_dir(spark, "search")
    forecast_targets(stored_contenders(features, labels, maps, n, map_id), feature_names(features), targets, seed,
                     points).write.parquet(path)
    scored = spark.read.schema(SCORED).parquet(path)
    settings = spark.createDataFrame(
        [(i, p["rounds"], p["depth"], float(p["rate"]), float(p["subsample"])) for i, p in enumerate(points)],
        "point int, rounds int, depth int, rate double, subsample double")
    tried = targets.crossJoin(F.broadcast(settings.select("point")))
    hits = (tried.join(picks_of(scored, maps, map_id), ["league_id", "season", "point"], "left")
            .join(winners_of(ballots), ["league_id", "season"], "left").groupBy("point").agg(
                F.count(F.lit(1)).alias("folds"), F.count_if(F.col("player_id") == F.col("winner_id")).alias("hits")))
    p_true = F.element_at(F.array(*[F.col(f"p{c}") for c in CODES]), F.col("award_enc") + 1)
    losses = scored.groupBy("point").agg(F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("log_loss"))
    out = settings.join(hits, ["point"], "left").join(losses, ["point"], "left") \
        .withColumn("accuracy", F.col("hits") / F.col("folds"))
    best = F.row_number().over(Window.orderBy(F.col("accuracy").desc_nulls_last(),
                                              F.col("log_loss").asc_nulls_last(),
                                              F.col("point").asc())) == 1
    return out.withColumn("best", best).select(
        "rounds", "depth", "rate", "subsample", "folds", "hits", "accuracy", "log_loss", "best")


def run_parameter_search(spark: SparkSession, data_dir: str, folds: int = 1, n: int = 5,
                         map_id: int = 1, seed: int = 7) -> DataFrame:
    inputs = feat.Inputs(spark, data_dir)
    return parameter_search(inputs.features, inputs.labels, inputs.ballots, _maps(spark, data_dir),
                            None, folds, n, map_id, seed)


# --------------------------------------------------------------------------- tuned forecast

def choose_settings(features: DataFrame, labels: DataFrame, ballots: DataFrame, maps: DataFrame, league_id: int, season: str,
                    grid: list[dict], n: int = 5, map_id: int = 1, seed: int = 7) -> dict:
    """The grid entry with the lowest mean log loss over the league's voted seasons before ``season``.

    Every such season with an earlier one to learn from is held out in turn.  Ties go by grid
    order; without any such season the default settings win.
    """
    own = (F.col("league_id") == league_id) & (F.col("season") < season)
    past = features.where(own)
    held_out = backtest_targets(past, ballots.where(own))
    if held_out.isEmpty():
        return DEFAULT_PARAMS
    contenders = stored_contenders(past, labels, maps, n, map_id)
    scored = forecast_targets(contenders, feature_names(features), held_out, seed, grid)
    p_true = F.element_at(F.array(*[F.col(f"p{c}") for c in CODES]), F.col("award_enc") + 1)
    by_season = scored.groupBy("point", "season").agg(F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("loss"))
    best = by_season.groupBy("point").agg(F.avg("loss").alias("loss")).orderBy("loss", "point").head()
    return {**DEFAULT_PARAMS, **grid[best.point]} if best else DEFAULT_PARAMS


def run_tuned_forecast(spark: SparkSession, data_dir: str, league_id: int = 1, season: str | None = None, n: int = 5,
                       map_id: int = 1, seed: int = 7, grid: list[dict] | None = None) -> DataFrame:
    """Forecast one league-season with settings chosen on its earlier seasons."""
    feat.check_contender_count(n)
    inputs, maps = feat.Inputs(spark, data_dir), _maps(spark, data_dir)
    season = _target(inputs, league_id, season)
    chosen = choose_settings(inputs.features, inputs.labels, inputs.ballots, maps, league_id, season,
                             grid or grid_points(SEARCH_GRID), n, map_id, seed)
    fc = forecast_one(inputs.features, inputs.labels, maps, league_id, season, n, map_id, seed, chosen)
    return leaderboard(ranked_contenders(fc, maps, map_id)).select(
        "*", (F.col("rank") == 1).alias("is_pick"), F.lit(chosen["rounds"]).alias("rounds"), F.lit(chosen["depth"]).alias("max_depth"),
        F.lit(float(chosen["rate"])).alias("learning_rate"), F.lit(float(chosen["subsample"])).alias("subsample"))
