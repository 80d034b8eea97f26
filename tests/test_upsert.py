"""Merging late rows into the stored season table rewrites only the seasons they touch."""

import hashlib
import os
from datetime import datetime

from pyspark.sql import functions as F

from courtside.plans import feed, expected_sql
from courtside.sources.tables import BOX_SCORES, read_table
from tests.oracle import assert_same_rows


def _partition_digests(root):
    """{partition folder: sorted (file name, sha256) of its data files}."""
    out = {}
    for dirpath, _, files in os.walk(root):
        data = sorted(f for f in files if f.endswith(".parquet"))
        if data:
            rel = os.path.relpath(dirpath, root)
            out[rel] = [(f, hashlib.sha256(open(os.path.join(dirpath, f), "rb").read()).hexdigest())
                        for f in data]
    return out


def _upsert_case(spark, data_dir, path, cutoff):
    box = read_table(spark, data_dir, "box_scores")
    at = F.to_timestamp(F.lit(cutoff))
    before, after = box.where(F.col("ingested_at") <= at), box.where(F.col("ingested_at") > at)
    feed.merge_entity_stats(spark, before, path, 0)
    stored = _partition_digests(f"{path}/entity_period_stats")
    feed.merge_entity_stats(spark, after, path, 1)
    return before, after, stored, _partition_digests(f"{path}/entity_period_stats")


def test_upsert_equals_full_recompute_and_keeps_other_seasons(spark, tmp_path, sf0001):
    path = str(tmp_path / "store")
    before, after, stored, merged = _upsert_case(spark, sf0001, path, "2012-07-01 00:00:00")
    assert_same_rows(feed.read_entity_store(spark, path), expected_sql("entity_period_stats"),
                     sf0001)
    changed = {p for p in stored if merged.get(p) != stored[p]}
    kept = set(stored) - changed
    assert kept and changed
    # A season is rewritten only when a late row falls in it or re-sends one of its games.
    new = feed.normalize_box_scores(after)
    resent = feed.normalize_box_scores(
        before.join(after.select("game_id", "player_id").distinct(), ["game_id", "player_id"],
                    "left_semi"))
    touched = {f"league_id={r.league_id}/season={r.season}"
               for r in new.select("league_id", "season").union(
                   resent.select("league_id", "season")).distinct().collect()}
    assert changed <= touched


def test_upsert_on_odd_rows(spark, tmp_path, odd):
    path = str(tmp_path / "store")
    _upsert_case(spark, odd, path, "2012-07-01 00:00:00")
    assert_same_rows(feed.read_entity_store(spark, path), expected_sql("entity_period_stats"), odd)


def test_game_that_changes_season_updates_both(spark, tmp_path):
    """Made-up games: one moves to another season, which leaves its old one without players."""
    root = str(tmp_path / "store")

    def rows(*games):
        found = [(game, 1, 5, 1, season, "Regular Season", datetime(2003, 1, day), "Ann", 30.0, pts, datetime(2003, 2, day))
                 for game, season, day, pts in games]
        named = spark.createDataFrame(found, "game_id long, player_id long, team_id long, league_id long, season string, season_type string, "
                                             "game_date timestamp, player_name string, min double, pts long, ingested_at timestamp")
        return spark.createDataFrame([], BOX_SCORES).unionByName(named, allowMissingColumns=True)

    assert feed.merge_entity_stats(spark, rows((1, "2000-01", 1, 10), (2, "2001-02", 1, 20), (3, "2002-03", 1, 30)), root, 0) == [
        (1, "2000-01"), (1, "2001-02"), (1, "2002-03")]
    before = _partition_digests(root)
    assert feed.merge_entity_stats(spark, rows((4, "2002-03", 2, 50)), root, 1) == [(1, "2002-03")]
    after = _partition_digests(root)
    assert {p for p in before if "season=" in p and before[p] != after[p]} == {
        f"{table}/league_id=1/season=2002-03" for table in ("box_scores", "entity_period_stats")}
    assert feed.merge_entity_stats(spark, rows((1, "2001-02", 3, 40)), root, 2) == [(1, "2000-01"), (1, "2001-02")]
    assert sorted((r.season, r.gp, r.pts) for r in feed.read_entity_store(spark, root).collect()) == [
        ("2001-02", 2, 30.0), ("2002-03", 2, 40.0)]


def test_first_merge_of_season_stats_stages_nothing(spark, tmp_path):
    """Made-up games: a season that is new to the store is written once, in its latest version."""
    rows = spark.createDataFrame(
        [(game, 1, 5, 1, "2000-01", "Regular Season", datetime(2001, 1, game), "Ann", 30.0, pts, datetime(2001, 2, pts)) for game in (1, 2) for pts in (4, 8)],
        "game_id long, player_id long, team_id long, league_id long, season string, season_type string, "
        "game_date timestamp, player_name string, min double, pts long, ingested_at timestamp")
    root = tmp_path / "store"
    feed.merge_entity_stats(spark, spark.createDataFrame([], BOX_SCORES).unionByName(rows, allowMissingColumns=True), str(root))
    assert not (root / "box_scores_staging").exists()
    assert [(r.gp, r.pts) for r in feed.read_entity_store(spark, str(root)).collect()] == [(2, 8.0)]
