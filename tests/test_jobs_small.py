"""Jobs over small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators.ranking import rank_across_tasks, rank_within_group
from courtside.plans import ballots, features, feed, model, rebuild
from courtside.sources.csv_bodies import parse_records
from courtside.sources.html_tables import page_tables

HEADER = "<tr><th></th><th></th><th>Voting</th></tr><tr><th>Player</th><th>First</th><th>Pts Won</th></tr>"


def page(*rows):
    return f"<table id='mvp'>{HEADER}" + "".join(f"<tr><td>{n}</td><td>{f}</td><td>{p}</td></tr>" for n, f, p in rows) + "</table>"


def season_file(season, *rows):
    body = "PLAYER_ID,PLAYER_NAME,TEAM_ID,PTS,REB,AST\n" + "".join(",".join(map(str, r)) + "\n" for r in rows)
    return (f"raw/7/players/{season}.csv", 7, "players", body)


@pytest.fixture(scope="module")
def league(spark):
    """One made-up league: Ann leads every year; in the last one Bo is listed twice, and Cy has no name."""
    seasons = ["2000-01", "2001-02", "2002-03"]
    files = [season_file(s, (1, "Ann", 70, 30, 10, 9), (2, "Bo", 71, 20, 5, 3), (3, "", 71, 10, 0, 1), (4, "Di", 70, 5, 1, 0),
                         *([(2, "Bo", 71, 20, 5, 3)] if s == seasons[-1] else [])) for s in seasons]
    files += [(f"raw/7/teams/{s}.csv", 7, "teams", "TEAM_ID,W,W_PCT\n70,50,0.6\n71,10,0.1\n") for s in seasons]
    pages = [(i, 7, s, page(("Ann", 9, "1,000"), ("Bo", 1, 500), ("Bo", "", 400))) for i, s in enumerate(seasons)]
    at = dt.datetime(2010, 1, 1)
    return {
        "files": spark.createDataFrame([(p, lg, k, at, len(b), b) for p, lg, k, b in files],
                                       "file_path string, league_id long, kind string, modified_at timestamp, size_bytes long, body string"),
        "pages": spark.createDataFrame([(i, lg, s, "u", at, 200, h) for i, lg, s, h in pages], PAGE),
        "directory": spark.createDataFrame([(i, n, 7, i, "1990-91", None) for i, n in ((1, "Ann"), (2, "Bo"), (4, "Di"))], DIRECTORY),
        "maps": spark.createDataFrame([(1, "identity", '{"0": 0, "1": 1, "2": 2, "3": 3}'), (2, "reversed", '{"0": 3, "1": 2, "2": 1, "3": 0}')],
                                      "map_id long, map_name string, body string")}


PAGE = "page_id long, league_id long, season string, url string, fetched_at timestamp, http_status int, html string"
DIRECTORY = "id long, full_name string, league_id long, position long, from_season string, to_season string"


@pytest.fixture(scope="module")
def built(spark, league, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("model"))
    rows = rebuild.rebuild_model_data(spark, league["files"], league["pages"], league["directory"], root).collect()
    return root, rows


def table(spark, root, name):
    return rebuild.read_model_table(spark, root, name)


def test_features_carry_team_stats_votes_and_score(built):
    first = {r.player_id: r for r in built[1] if r.season == "2000-01"}
    assert {k: (r.w, r.award_class) for k, r in first.items() if k != 2} == {1: (50.0, 3), 3: (10.0, 0), 4: (50.0, 0)}
    assert first[1].composite_score == pytest.approx(1)
    # Points, rebounds and assists of player 3 lie at 1/5, 0 and 1/9 of their ranges; no votes.
    assert first[3].composite_score == pytest.approx((0.2 + 0 + 1 / 9) / 5)
    # Two ballots and two podium places: every pair of them is a row.
    bo = sorted((r.vote_points, r.award_class) for r in built[1] if r.season == "2000-01" and r.player_id == 2)
    assert bo == [(400, 1), (400, 2), (500, 1), (500, 2)]


def test_failed_rebuild_leaves_the_published_tables(spark, league, built):
    root, rows = built
    no_votes = league["pages"].withColumn("html", F.lit(None).cast("string"))
    with pytest.raises(features.NoBallots):
        rebuild.rebuild_model_data(spark, league["files"], no_votes, league["directory"], root)
    assert len(rebuild.releases(spark, root)) == 2
    for name in rebuild.MODEL_TABLES:
        assert table(spark, root, name).count() > 0
    assert sorted(map(str, rebuild.labelled_features(spark, root).collect())) == sorted(map(str, rows))


def test_training_ranks_are_unique_when_a_player_has_two_places(spark, league, built):
    root, _ = built
    train = model.training_set(table(spark, root, "build_features"), table(spark, root, "build_labels"), league["maps"], 7, "2002-03", 3)
    assert sorted((r.season, r.rank, r.player_id, r.award_class) for r in train.collect()) == [
        (s, *row) for s in ("2000-01", "2001-02") for row in ((1, 1, 3), (2, 2, 2), (3, 2, 1))]


@pytest.mark.parametrize("map_id", [1, 2])
def test_forecast_has_one_row_per_contender(spark, league, built, map_id):
    root, _ = built
    fc = model.forecast_one(table(spark, root, "build_features"), table(spark, root, "build_labels"), league["maps"], 7, "2002-03", 5, map_id,
                            params={"rounds": 20, "rate": 0.2})
    rows = sorted(model.forecast_report(fc, league["maps"], map_id).collect())
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5] and [r.is_pick for r in rows] == [True, False, False, False, False]
    assert [r.player_id for r in rows] == [1, 2, 2, 2, 2] and rows[0].p_winner > rows[1].p_winner


def test_forecast_before_vote_ignores_the_seasons_ballots(spark, league, built):
    root, _ = built
    entities, groups, votes = (table(spark, root, t) for t in ("clean_entity_stats", "clean_group_stats", "ballots_from_pages"))
    unvoted = features.assemble_features(entities, groups, None)
    found = []
    for known in (votes, votes.where("season < '2002-03'")):
        rows = model.forecast_before_vote(unvoted, features.build_labels(entities, known), known, league["maps"], 5, params={"rounds": 20, "rate": 0.2})
        found.append(sorted(map(tuple, rows.collect())))
    assert found[0] == found[1]
    assert [(r[2], r[3], r[4], r[7]) for r in found[0]] == [
        (1, 1, "Ann", True), (2, 2, "Bo", False), (3, 2, "Bo", False), (4, 3, "", False), (5, 4, "Di", False)]


def test_settings_are_chosen_on_earlier_seasons(spark, league, built):
    root, _ = built
    given = [table(spark, root, t) for t in ("build_features", "build_labels", "ballots_from_pages")]
    grid = [{"rounds": 1, "rate": 0.01}, {"rounds": 30, "rate": 0.3}]
    assert model.choose_settings(*given, league["maps"], 7, "2002-03", grid)["rounds"] == 30
    assert model.choose_settings(*given, league["maps"], 7, "2001-02", grid) == model.DEFAULT_PARAMS


def test_ranks_across_tasks_equal_window_ranks(spark):
    rows = [("a" if i % 3 else None, float(i * 7919 % 101) if i % 10 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double, id long").repartition(5)
    order = [F.desc_nulls_last("x"), F.asc("id")]
    want = sorted(map(str, rank_within_group(df, ["g"], order).collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(str, rank_across_tasks(df, ["g"], order).collect())) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_broken_page_leaves_the_others(spark, league):
    at = dt.datetime(2010, 1, 1)
    wide = "<td colspan='10000000000'>x</td>"
    pages = league["pages"].union(spark.createDataFrame(
        [(10, 7, "2003-04", "u", at, 200, f"<table>{HEADER}<tr>{wide}</tr></table>"), (11, 7, "2004-05", "u", at, 200, f"<table><tr>{wide * 3000}</tr></table>"),
         (12, 7, "2005-06", "u", at, 404, None), (13, 7, "2006-07", "u", at, 200, "<p>none</p>")], PAGE))
    assert ballots.ballots_from_pages(pages, league["directory"]).count() == 9
    problems = {r.season: r.problem for r in ballots.report_page_problems(pages).collect()}
    assert problems.pop("2004-05").startswith("ValueError")
    assert problems == {"2005-06": "no_content", "2006-07": "no_table"}


def test_long_cells_are_read():
    assert parse_records("a,b\n" + "x" * 200_000 + ",1\n")[1][1] == "1"


def test_cells_reach_into_later_rows_on_request():
    html = "<table><tr><th rowspan=2 colspan=2>a</th><th>b</th></tr><tr><td>c</td></tr><tr><td>d</td><td rowspan=9>e</td></tr><tr><td>f</td></tr></table>"
    assert page_tables(html)[1][0]["rows"] == [["a", "a", "b"], ["c"], ["d", "e"], ["f"]]
    assert page_tables(html, rowspans=True)[1][0]["rows"] == [["a", "a", "b"], ["a", "a", "c"], ["d", "e"], ["f", "e"]]


def test_namesakes_by_season(spark, league):
    names = [(1, "Ann", 7, 1, "1990-91", "2000-01"), (5, "Ann", 7, 9, "2001-02", None), (2, "Bo", 7, 2, "1990-91", "1995-96"),
             (6, "Bo", 7, 3, "1990-91", "1995-96"), (7, "Bo", 8, 3, "1990-91", None)]
    rows = ballots.resolve_namesakes(league["pages"], spark.createDataFrame(names, DIRECTORY))
    found = {(r.season, r.row_no): (r.candidates, r.player_id) for r in rows.collect()}
    assert len(found) == 9
    assert (found["2000-01", 1], found["2001-02", 1], found["2002-03", 2]) == (([1], 1), ([5], 5), ([2, 6], None))
    assert ballots.report_ambiguous_names(rows).count() == 6


def test_medians_from_season_sketches(spark, tmp_path):
    """A new season is added, and one replaced, without the others' rows."""
    path = str(tmp_path / "sketches")

    def season(name, values):
        rows = spark.createDataFrame([(1, name, i, v) for i, v in enumerate(values)], "league_id long, season string, player_id long, pts double")
        feed.store_season_sketches(spark.createDataFrame([], feed.ENTITY_SCHEMA).unionByName(rows, allowMissingColumns=True), path)

    season("2000-01", [float(x) for x in range(10_000)])
    season("2001-02", [1e9] * 50)
    season("2001-02", [float(x) for x in range(10_000, 20_000)] + [None])
    found = {r.metric: r for r in feed.approx_league_medians(spark, path).collect()}
    assert len(found) == 9 and found["pts"].n_values == 20_000 and abs(found["pts"].median - 10_000) <= 201
    assert (found["reb"].n_values, found["reb"].median) == (0, None)


def test_season_without_valid_rows_is_emptied(spark, tmp_path, sf0001):
    box = feed.read_table(spark, sf0001, "box_scores")
    own = feed.latest_box_scores(box).where("league_id = 1 and season = '2000-01'").select(*feed.BOX_COLUMNS)
    out = str(tmp_path / "load")
    assert feed.ingest_box_scores(spark, own, out).count() > 0
    wrong = own.withColumns({"fgm": F.lit(1).cast("long"), "fg3m": F.lit(0).cast("long"), "ftm": F.lit(0).cast("long"), "pts": F.lit(9).cast("long")})
    assert feed.ingest_box_scores(spark, wrong, out).count() == 0


def test_seasons_do_not_depend_on_the_time_zone(spark):
    rows = spark.sql("select timestamp'2004-07-01 02:00:00Z' as t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(feed.season_of_date("t")).head()[0] == "2004-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
