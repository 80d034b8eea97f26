"""Class maps, label encoding round trips, podiums and expected seasons."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.plans import ballots, model
from courtside.sources.class_maps import class_map_entries
from courtside.sources.tables import read_table


def test_class_map_entries_equal_the_json(spark, sf0001):
    got = sorted(tuple(r) for r in class_map_entries(read_table(spark, sf0001, "class_maps")).collect())
    want = sorted((r["map_id"], r["map_name"], int(k), int(v))
                  for r in pq.read_table(f"{sf0001}/class_maps.parquet").to_pylist()
                  for k, v in json.loads(r["body"]).items())
    assert got == want


def test_bad_map_key_stops(spark):
    # A made-up map with a key that is not a class number.
    maps = spark.createDataFrame([(5, "bad", '{"first": 0}')], "map_id bigint, map_name string, body string")
    with pytest.raises(Exception):
        class_map_entries(maps).collect()


def test_encode_then_decode_gives_classes_back(spark):
    maps = spark.createDataFrame([(2, "reversed", '{"0": 3, "1": 2, "2": 1, "3": 0}')],
                                 "map_id bigint, map_name string, body string")
    labels = spark.createDataFrame([(i, c) for i, c in enumerate([0, 1, 2, 3, 0, 3])],
                                   "row int, award_class int")
    enc = model.encode_labels(labels, maps, 2)
    assert sorted((r.award_class, r.award_enc) for r in enc.collect()) == \
        [(0, 3), (0, 3), (1, 2), (2, 1), (3, 0), (3, 0)]
    dec = model.decode_labels(enc, maps, 2)
    assert sorted((r.row, r.award_class) for r in dec.collect()) == \
        sorted(tuple(r) for r in labels.collect())


def test_podium_ties_and_short_ballots(spark):
    rows = [(7, "2019-20", 1, 500, 1), (7, "2019-20", 2, 500, 9), (7, "2019-20", 3, 100, 0),
            (7, "2019-20", 4, 50, 0), (7, "2020-21", 5, 10, 1)]
    b = spark.createDataFrame(rows, "league_id bigint, season string, player_id bigint, "
                                    "vote_points bigint, vote_first bigint")
    got = sorted((r.season, r.player_id, r.award_class) for r in ballots.podium_labels(b).collect())
    # Points alone decide; a tie goes to the smaller id; one ballot gives only class 3.
    assert got == [("2019-20", 1, 3), ("2019-20", 2, 2), ("2019-20", 3, 1), ("2020-21", 5, 3)]


def test_expected_periods(spark):
    leagues = spark.createDataFrame(
        [(1, "2021-22", None, True), (2, "1999-00", "2001-02", False), (3, "2030-31", None, True)],
        "league_id bigint, first_season string, last_season string, has_award boolean")
    got = sorted((r.league_id, r.season, r.season_end_year)
                 for r in ballots.expected_periods(leagues, "2023-24").collect())
    assert got == [(1, "2021-22", 2022), (1, "2022-23", 2023), (1, "2023-24", 2024),
                   (2, "1999-00", 2000), (2, "2000-01", 2001), (2, "2001-02", 2002)]
