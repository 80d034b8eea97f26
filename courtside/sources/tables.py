"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps the season a string (it is never inferred
as a date) and lets a job fail early when a delivery changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOX_SCORES = (
    "game_id bigint, player_id bigint, team_id bigint, league_id bigint, season string, "
    "season_type string, game_date timestamp, player_name string, min double, pts bigint, "
    "reb bigint, ast bigint, stl bigint, blk bigint, tov bigint, fgm bigint, fga bigint, "
    "fg3m bigint, fg3a bigint, ftm bigint, fta bigint, plus_minus bigint, wl string, "
    "status_note string, ingested_at timestamp")

TEAM_GAMES = (
    "game_id bigint, team_id bigint, league_id bigint, season string, season_type string, "
    "game_date timestamp, opponent_team_id bigint, is_home boolean, pts bigint, opp_pts bigint, "
    "possessions double, wl string, ingested_at timestamp")

STAT_FILES = (
    "file_path string, league_id bigint, kind string, modified_at timestamp, "
    "size_bytes bigint, body string")

AWARD_PAGES = (
    "page_id bigint, league_id bigint, season string, url string, fetched_at timestamp, "
    "http_status int, html string")

PLAYER_DIRECTORY = (
    "id bigint, full_name string, league_id bigint, position bigint, from_season string, "
    "to_season string")

LEAGUES = (
    "league_id bigint, league_name string, country_code string, tier int, first_season string, "
    "last_season string, has_award boolean")

CLASS_MAPS = "map_id bigint, map_name string, body string"

SCHEMAS = {
    "box_scores": BOX_SCORES,
    "team_games": TEAM_GAMES,
    "stat_files": STAT_FILES,
    "award_pages": AWARD_PAGES,
    "player_directory": PLAYER_DIRECTORY,
    "leagues": LEAGUES,
    "class_maps": CLASS_MAPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
