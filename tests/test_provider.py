"""Provider stat files: drifting headers, quoting, empty and header-only files."""

import datetime as dt

import pandas as pd
import pytest

from courtside.plans import provider
from courtside.sources.files import write_bodies

# Made-up provider files.  The 2001-02 file moves and drops columns and quotes
# a name holding a comma; one file is header-only and one is empty.
FILES = [
    ("raw/7/players/2000-01.csv", 7, "players",
     "PLAYER_ID,PLAYER_NAME,TEAM_ID,SEASON,PTS,REB,AST\n1,Ann Example,70,x,20.5,5,3\n"
     "2,Bo Sample,71,x,,7,1\n2,Bo Sample,71,x,,7,1\n"),
    ("raw/7/players/2001-02.csv", 7, "players",
     'AST,PTS,PLAYER_NAME,PLAYER_ID,TEAM_ID\n4,30,"Sample, Bo",2,71\n2,n/a,Cy Test,3,72\n'),
    ("raw/7/players/2002-03.csv", 7, "players", "PLAYER_ID,PLAYER_NAME,TEAM_ID,PTS\n"),
    ("raw/7/players/2003-04.csv", 7, "players", ""),
    ("raw/7/teams/2000-01.csv", 7, "teams", "TEAM_ID,W,W_PCT\n70,50,0.61\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(p, lg, k, t, len(b.encode()), b) for p, lg, k, b in FILES],
        "file_path string, league_id bigint, kind string, modified_at timestamp, "
        "size_bytes bigint, body string")


def test_inventory_flags_empty_and_header_only(files):
    inv = {r.file_path: r for r in provider.stat_file_inventory(files).collect()}
    assert inv["raw/7/players/2002-03.csv"].status == "header_only"
    assert inv["raw/7/players/2003-04.csv"].status == "empty"
    assert inv["raw/7/players/2000-01.csv"].n_rows == 3
    assert inv["raw/7/players/2001-02.csv"].season == "2001-02"


def test_stack_aligns_by_header_name(files):
    rows = provider.stack_player_files(files).orderBy("file_path", "line_no").collect()
    got = [(r.season, r.line_no, r.player_id, r.player_name, r.pts, r.reb, r.ast) for r in rows]
    assert got == [
        ("2000-01", 1, 1, "Ann Example", 20.5, 5.0, 3.0),
        ("2000-01", 2, 2, "Bo Sample", None, 7.0, 1.0),
        ("2000-01", 3, 2, "Bo Sample", None, 7.0, 1.0),
        ("2001-02", 1, 2, "Sample, Bo", 30.0, None, 4.0),
        ("2001-02", 2, 3, "Cy Test", None, None, 2.0),
    ]


def test_clean_rows_fill_then_standardize(files):
    stacked = provider.stack_player_files(files)
    clean = provider.clean_entity_rows(stacked).orderBy("file_path", "line_no").toPandas()
    raw = stacked.orderBy("file_path", "line_no").toPandas()
    for m in ("pts", "reb", "ast"):
        filled = raw[m].fillna(raw[m].median())
        sd = filled.std(ddof=0)
        want = (filled - filled.mean()) / sd if sd > 0 else filled * 0
        assert list(clean[m].round(9)) == list(want.round(9)), m
    assert clean["vorp"].isna().all()


def test_no_records_stops(spark, files):
    only_headers = files.where("file_path = 'raw/7/players/2002-03.csv'")
    with pytest.raises(provider.NoDataRecords):
        provider.stack_player_files(only_headers)


def test_team_files(files):
    rows = provider.stack_team_files(files).collect()
    assert [(r.team_id, r.w, r.w_pct, r.net_rating) for r in rows] == [(70, 50.0, 0.61, None)]


def test_folder_of_season_files_gives_the_clean_table(spark, files, tmp_path):
    write_bodies(files, str(tmp_path / "in")).collect()
    got = provider.clean_stats_from_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    want = provider.clean_entity_stats(spark, files, str(tmp_path / "table"))
    assert got.schema == want.schema
    # Sums over rows in another order differ in their last digits.
    digits = lambda df: sorted(repr([round(x, 12) if isinstance(x, float) else x for x in r]) for r in df.collect())
    assert digits(got) == digits(want)
    assert [r.w for r in spark.read.parquet(str(tmp_path / "out/teams")).collect()] == [50.0]


def test_folder_without_team_records_is_refused(spark, files, tmp_path):
    write_bodies(files.where("kind = 'players'"), str(tmp_path / "in")).collect()
    with pytest.raises(provider.NoDataRecords):
        provider.clean_stats_from_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
