"""What stored tables keep through reloads, stops and exports; all rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courtside.operators.scaling import standardize
from courtside.plans import ballots, feed
from courtside.sources import season_store
from courtside.sources.html_tables import page_tables
from courtside.sources.sinks import read_csv, write_csv
from courtside.sources.tables import BOX_SCORES, read_table


def test_reload_of_one_season_keeps_quarantined_rows_of_others(spark, sf0001, tmp_path):
    box = read_table(spark, sf0001, "box_scores")
    out = str(tmp_path / "load")
    clean = feed.ingest_box_scores(spark, box, out)
    assert dict(clean.dtypes)["league_id"] == "bigint"
    held = {(r.game_id, r.player_id, r.season) for r in feed.read_quarantine(spark, out, BOX_SCORES).collect()}
    season = sorted(s for _, _, s in held)[0]
    part = feed.latest_box_scores(box).where((F.col("season") == season) & (F.col("league_id") == 1)).select(*feed.BOX_COLUMNS)
    fixed = part.withColumn("pts", 2 * F.col("fgm") + F.col("fg3m") + F.col("ftm"))
    feed.ingest_box_scores(spark, fixed, out)
    left = {(r.game_id, r.player_id, r.season) for r in feed.read_quarantine(spark, out, BOX_SCORES).collect()}
    assert {k for k in held if k[2] != season} <= left <= held


def test_store_recovers_from_a_stop_during_its_overwrite(spark, tmp_path, monkeypatch):
    store = season_store.SeasonStore(spark, str(tmp_path / "store"), "k bigint, game_id bigint, league_id bigint, season string, "
                                     "v string, ingested_at timestamp", ["k"])
    batch = lambda v, n: spark.createDataFrame([(i, i, 1, f"200{i % 4}", v, datetime(2024, 1, n)) for i in range(20)], store.schema)
    store.merge(batch("old", 1), 0)
    write = season_store.write_partitioned

    def stopped(df, path, columns):
        """Lose every season, as a stop after the deletion and before the new files would."""
        folder = tmp_path / "store"
        folder.rename(tmp_path / "lost")
        raise KeyboardInterrupt

    monkeypatch.setattr(season_store, "write_partitioned", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.merge(batch("new", 2).where("k < 15"), 1)
    monkeypatch.setattr(season_store, "write_partitioned", write)
    for _ in range(2):
        store.merge(batch("new", 2).where("k < 15"), 1)
        assert {r.k: r.v for r in store.rows().collect()} == {i: "new" if i < 15 else "old" for i in range(20)}


def test_seasons_new_to_a_store_are_written_once(spark, tmp_path):
    store = season_store.SeasonStore(spark, str(tmp_path / "store"), "k bigint, game_id bigint, league_id bigint, season string, ingested_at timestamp", ["game_id", "k"])
    rows = [(k, k, 1, f"200{k % 3}", datetime(2024, 1, n)) for k in range(9) for n in (1, 2)]
    assert store.merge(spark.createDataFrame(rows, store.schema), 0) == [(1, "2000"), (1, "2001"), (1, "2002")]
    assert not (tmp_path / "store_staging").exists()
    assert sorted((r.k, r.ingested_at.day) for r in store.rows().collect()) == [(k, 2) for k in range(9)]


@pytest.mark.parametrize("stop_at", [0, 1])
def test_only_stored_seasons_pass_through_staging(spark, tmp_path, monkeypatch, stop_at):
    """A batch brings a new season and a late row of an old one, and stops at one of the store's two writes."""
    store = season_store.SeasonStore(spark, str(tmp_path / "store"), "k bigint, game_id bigint, league_id bigint, season string, ingested_at timestamp", ["game_id", "k"])
    batch = lambda *games: spark.createDataFrame([(1, g, 1, season, datetime(2024, 1, g)) for g, season in games], store.schema)
    store.merge(batch((1, "2000"), (2, "2001")), 0)
    write, written = season_store.write_partitioned, []

    def stopping(df, path, columns):
        written.append(sorted(r.season for r in df.select("season").distinct().collect()))
        if len(written) == stop_at + 1:
            raise KeyboardInterrupt
        write(df, path, columns)

    late = batch((3, "2001"), (4, "2002"))
    monkeypatch.setattr(season_store, "write_partitioned", stopping)
    with pytest.raises(KeyboardInterrupt):
        store.merge(late, 1)
    assert written == [["2002"], ["2001"]][:stop_at + 1]
    monkeypatch.setattr(season_store, "write_partitioned", write)
    assert store.merge(late, 1) == [(1, "2001"), (1, "2002")]
    assert sorted((r.game_id, r.season) for r in store.rows().collect()) == [(1, "2000"), (2, "2001"), (3, "2001"), (4, "2002")]


def test_equal_values_have_a_score_of_exactly_zero(spark):
    rows = [(g, 0.1 * (g + 1)) for g in range(40) for _ in range(7)]
    scores = standardize(spark.createDataFrame(rows, "g int, x double").repartition(6), ["g"], ["x"])
    assert scores.where("x <> 0").count() == 0


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [(" Ann ", 1), ("", 2), (None, 3), ('a "b", c', 4)]
    write_csv(spark.createDataFrame(rows, "name string, n int"), str(tmp_path / "csv"))
    assert sorted((r.n, r.name) for r in read_csv(spark, str(tmp_path / "csv"), "name string, n int").collect()) == [
        (n, name) for name, n in rows]


def test_stray_markup_is_no_comment_and_ends_no_page():
    table = "<table id='mvp'><tr><td>1</td></tr></table>"
    html = f"<!x><![foo[bar]]><?php ?></ x><!-- a --><!DOCTYPE html>{table}<!-- {table} -->"
    _, tables = page_tables(html)
    assert [(t["comment_no"], t["rows"]) for t in tables] == [(0, [["1"]]), (2, [["1"]])]


def test_vote_shares(spark, sf0001):
    rows = ballots.run_vote_share(spark, sf0001).collect()
    seasons = {}
    for r in rows:
        seasons.setdefault((r.league_id, r.season), []).append(r)
    assert seasons
    for own in seasons.values():
        shares = [r.share_of_total for r in own if r.share_of_total is not None]
        assert not shares or sum(shares) == pytest.approx(1)
        assert all(r.share_of_winner == 1 for r in own if r.vote_points and r.vote_points == max(x.vote_points or 0 for x in own))
