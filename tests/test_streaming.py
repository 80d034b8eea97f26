"""Streaming loads: the final stores equal the batch results whatever the batches were.

The feed is cut into several files (one micro-batch each) that arrive in two
runs of the same query, as after a stop and a restart.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.plans import ballots as ballot_jobs
from courtside.plans import expected_sql, feed
from courtside.sources.tables import AWARD_PAGES, BOX_SCORES, TEAM_GAMES, read_table
from courtside.streaming import feeds
from tests.oracle import assert_same_rows


def _split(spark, data_dir, table, order_col, parts, out):
    """Write the table as ``parts`` files ordered by ``order_col``; return the file folder per part."""
    df = read_table(spark, data_dir, table)
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    folders = []
    for p in range(1, parts + 1):
        folder = f"{out}/part{p}"
        bounded.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _arrive(spark, folder, source_dir):
    spark.read.parquet(folder).write.mode("append").parquet(source_dir)


def _run_in_two_stops(spark, data_dir, tmp_path, table, schema, order_col, start, **kw):
    parts = _split(spark, data_dir, table, order_col, 4, str(tmp_path / "parts"))
    source_dir = str(tmp_path / "source")
    paths = feeds.StreamPaths(str(tmp_path / "state"))
    for batch in (parts[:2], parts[2:]):
        for folder in batch:
            _arrive(spark, folder, source_dir)
        source = feeds.stream_table(spark, source_dir, schema, files_per_batch=1)
        query = start(spark, source, paths=paths, **kw)
        query.awaitTermination()
        assert query.exception() is None
    return paths


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_stream_entity_stats_equal_batch(spark, tmp_path, request, which):
    data_dir = request.getfixturevalue(which)
    paths = _run_in_two_stops(spark, data_dir, tmp_path, "box_scores", BOX_SCORES,
                              "ingested_at", feeds.start_entity_period_stats)
    assert_same_rows(feeds.entity_stats_sink(spark, paths), expected_sql("entity_period_stats"),
                     data_dir)


def test_stream_standings_equal_batch(spark, tmp_path, odd):
    paths = _run_in_two_stops(spark, odd, tmp_path, "team_games", TEAM_GAMES, "ingested_at",
                              feeds.start_team_standings)
    assert_same_rows(feeds.standings_sink(spark, paths),
                     expected_sql("team_standings", "courtside.streaming"), odd)


def test_stream_ballots_equal_batch(spark, tmp_path, sf0001):
    directory = read_table(spark, sf0001, "player_directory")

    def start(spark, source, paths):
        return feeds.start_ballots_from_pages(spark, source, directory, paths)

    paths = _run_in_two_stops(spark, sf0001, tmp_path, "award_pages", AWARD_PAGES, "fetched_at",
                              start)
    got = sorted(tuple(r) for r in feeds.ballots_sink(spark, paths).collect())
    pages = read_table(spark, sf0001, "award_pages")
    want = sorted(tuple(r) for r in ballot_jobs.ballots_from_pages(pages, directory).collect())
    assert got == want and got


def test_replayed_batch_changes_nothing(spark, tmp_path, odd):
    """Merging the same rows twice (a batch replayed after a failure) leaves the store as it was."""
    store = feed.game_store(spark, str(tmp_path / "s"))
    batch = feed.clean_box_scores(read_table(spark, odd, "box_scores"))
    store.merge(batch, 0)
    first = sorted(tuple(r) for r in store.rows().collect())
    store.merge(batch, 0)
    assert sorted(tuple(r) for r in store.rows().collect()) == first
