"""Grouped operators checked against brute-force pandas over small built rows.

The rows include nulls, a group whose metric is constant, a group with no value
for a metric, a key sent several times and exact copies of one version.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from courtside.operators.names import exact_name_index, namesake_groups, resolve_folded
from courtside.operators.ranking import score_order, top_n_per_group
from courtside.operators.scaling import (approx_group_medians, group_medians, impute_median,
                                         minmax_by_period, standardize)
from courtside.operators.versions import latest_version

ROWS = [
    # g, id, a, b
    (1, 1, 1.0, 5.0), (1, 2, None, 5.0), (1, 3, 3.0, 5.0), (1, 4, 10.0, None),
    (2, 5, None, None), (2, 6, None, 2.0),
    (3, 7, 4.0, 1.0), (3, 8, 4.0, 3.0), (3, 9, -2.0, None), (3, 10, 7.5, 8.0),
]
SCHEMA = "g int, id int, a double, b double"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _pdf():
    return pd.DataFrame(ROWS, columns=["g", "id", "a", "b"])


def _close(x, y):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and not (isinstance(y, float) and math.isnan(y)) and abs(x - y) < 1e-9


def test_impute_median_matches_pandas(frame):
    got = {r.id: r for r in impute_median(frame, ["g"], ["a", "b"]).collect()}
    pdf = _pdf()
    for m in ("a", "b"):
        med = pdf.groupby("g")[m].transform("median")
        want = pdf[m].fillna(med)
        for i, v in zip(pdf["id"], want):
            assert _close(None if pd.isna(v) else float(v), got[i][m]), (m, i)


def test_standardize_matches_pandas(frame):
    got = {r.id: r for r in standardize(frame, ["g"], ["a", "b"]).collect()}
    pdf = _pdf()
    for m in ("a", "b"):
        for g, part in pdf.groupby("g"):
            vals = part[m].dropna()
            mean, sd = vals.mean(), vals.std(ddof=0)
            for i, v in zip(part["id"], part[m]):
                # A constant metric gives 0 on every row of the group, a missing one too.
                if pd.isna(sd):
                    want = None
                elif sd == 0:
                    want = 0.0
                elif pd.isna(v):
                    want = None
                else:
                    want = (v - mean) / sd
                assert _close(want, got[i][m]), (m, i)


def test_minmax_by_period(frame):
    got = {r.id: r for r in minmax_by_period(frame, ["g"], ["a", "b"]).collect()}
    # Group 1 has a constant b: every row gets 0, the null one too.
    assert [got[i].b_norm for i in (1, 2, 3, 4)] == [0.0, 0.0, 0.0, 0.0]
    assert got[1].a_norm == 0.0 and got[4].a_norm == 1.0 and got[2].a_norm is None
    assert got[3].a_norm == pytest.approx(2.0 / 9.0)
    # Group 2 has no value of a at all.
    assert got[5].a_norm is None and got[6].a_norm is None


def test_approx_medians_within_rank_error(spark):
    n = 20_001
    df = spark.range(n).selectExpr("cast(id % 3 as int) as g", "cast((id * 7919) % 20001 as double) as v")
    got = approx_group_medians(df, ["g"], ["v"], accuracy=1000).collect()
    pdf = df.toPandas()
    for r in got:
        vals = sorted(pdf.loc[pdf.g == r.g, "v"])
        rank = sum(1 for x in vals if x <= r.median)
        assert r.n_values == len(vals)
        assert abs(rank - len(vals) / 2) <= len(vals) / 1000 + 1


def test_latest_version_keeps_greatest_and_one_copy(spark):
    t = dt.datetime
    rows = [(1, 1, t(2020, 1, 1), 10), (1, 1, t(2020, 2, 1), 20), (1, 1, t(2020, 2, 1), 20),
            (1, 2, t(2019, 1, 1), 5), (2, 1, t(2021, 1, 1), 7), (2, 1, t(2020, 1, 1), 8)]
    df = spark.createDataFrame(rows, "game_id int, player_id int, ingested_at timestamp, pts int")
    got = sorted(tuple(r) for r in latest_version(df, ["game_id", "player_id"]).collect())
    assert got == [(1, 1, t(2020, 2, 1), 20), (1, 2, t(2019, 1, 1), 5), (2, 1, t(2021, 1, 1), 7)]


def test_top_n_ties_and_missing_scores(spark):
    rows = [(1, 10, 5.0), (1, 11, 5.0), (1, 12, None), (1, 13, 9.0), (2, 20, 1.0)]
    df = spark.createDataFrame(rows, "g int, player_id int, composite_score double")
    got = top_n_per_group(df, ["g"], score_order("composite_score", ["player_id"]), 3).collect()
    order = sorted((r.g, r["rank"], r.player_id) for r in got)
    assert order == [(1, 1, 13), (1, 2, 10), (1, 3, 11), (2, 1, 20)]
    with pytest.raises(ValueError):
        top_n_per_group(df, ["g"], score_order(), 0)


def test_name_resolution(spark):
    # Made-up directory: two ids share a name; one name carries accents.
    directory = spark.createDataFrame(
        [(1, "Sam Lee", 7, 1), (2, "Sam Lee", 7, 3), (3, "José Núñez", 7, 2), (4, "Sam Lee", 8, 1)],
        "id bigint, full_name string, league_id bigint, position bigint")
    index = {(r.league_id, r.full_name): r.resolved_id for r in exact_name_index(directory).collect()}
    assert index[(7, "Sam Lee")] == 2 and index[(8, "Sam Lee")] == 4
    groups = namesake_groups(directory).collect()
    assert [(g.league_id, g.full_name, g.n_ids, list(g.ids), g.winner_id) for g in groups] == \
        [(7, "Sam Lee", 2, [1, 2], 2)]
    rows = spark.createDataFrame([(7, "jose nunez"), (7, "Nobody")],
                                 "league_id bigint, player_name string")
    got = [(r.player_name, r.folded_id) for r in resolve_folded(rows, directory).collect()]
    assert got == [("jose nunez", 3)]


def test_format_percent(spark):
    from courtside.functions.text import format_percent
    df = spark.createDataFrame([(0.1234,), (1.0,), (0.0005,), (None,)], "p double")
    got = [r.s for r in df.select(format_percent("p").alias("s")).collect()]
    assert got == ["12.3%", "100.0%", "0.1%", None]


def test_group_medians_match_pandas_on_large_tied_and_tiny_groups(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"g": rng.choice([1, 2, 3], 60_001, p=[0.9, 0.09, 0.01]),
                          "a": rng.normal(size=60_001), "b": rng.integers(0, 3, 60_001).astype(float)})
    tiny = pd.DataFrame({"g": [4, 4, 5, 6, 6, 6], "a": [1.0, 2.0, 7.0, np.nan, 5.0, 4.0],
                         "b": [np.nan, np.nan, 1.0, 2.0, 2.0, 9.0]})
    frame = pd.concat([frame, tiny])
    rows = [(int(g), None if np.isnan(a) else float(a), None if np.isnan(b) else float(b))
            for g, a, b in frame.itertuples(index=False)]
    df = spark.createDataFrame(rows, "g int, a double, b double").repartition(7)
    got = group_medians(df, ["g"], ["a", "b"]).toPandas().set_index("g").sort_index()
    want = frame.groupby("g").median()
    np.testing.assert_allclose(got["_median_a"].astype(float), want["a"], rtol=1e-12)
    np.testing.assert_allclose(got["_median_b"].astype(float), want["b"], rtol=1e-12)


def test_latest_version_sorts_nothing_before_the_exchange(spark):
    """A task that reads a large file would otherwise hold all its rows to sort them."""
    df = spark.range(20).selectExpr("id % 5 AS game_id", "id % 2 AS player_id", "id AS ingested_at")
    latest = latest_version(df, ["game_id", "player_id"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[-1]
    assert sorted(r.ingested_at for r in latest.collect()) == list(range(10, 20))
