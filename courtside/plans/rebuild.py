"""Build every model table in one run, and publish them together.

A run writes its tables into a release folder of its own.  Readers use the newest release
that is marked as published, and the mark is a single new file, so they see all tables of one
run or all of another.  A run that stops halfway leaves the published tables as they were.
Older releases stay until whoever keeps the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import ballots as ballot_jobs
from courtside.plans import features, provider
from courtside.session import scratch_dir
from courtside.sources.season_store import file_system, path_exists
from courtside.sources.tables import read_table

MODEL_TABLES = ("clean_entity_stats", "clean_group_stats", "ballots_from_pages", "podium_labels", "build_labels",
                "build_features")
PUBLISHED = "_PUBLISHED"


def releases(spark: SparkSession, root: str) -> list[str]:
    """Names of all releases below ``root``, oldest first."""
    fs, folder = file_system(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def read_model_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A model table of the newest published release."""
    for release in reversed(releases(spark, root)):
        if path_exists(spark, f"{root}/{release}/{PUBLISHED}"):
            return spark.read.parquet(f"{root}/{release}/{name}")
    raise FileNotFoundError(f"no release is published below {root}")


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """The published feature rows with their award class; a player with two podium places has two rows."""
    labels = read_model_table(spark, root, "build_labels").select("file_path", "line_no", "award_class")
    return read_model_table(spark, root, "build_features").join(labels, ["file_path", "line_no"]).select(
        *features.FEATURE_COLUMNS, "award_class")


def rebuild_model_data(spark: SparkSession, files: DataFrame, pages: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Build the model tables from season files and award pages; return the labelled feature table.

    Stops, with nothing published, when no player or no team file has a record or when no
    ballots exist.
    """
    names = releases(spark, root)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    release = f"{root}/{number:08d}-{uuid.uuid4().hex[:8]}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{release}/{name}")
        return spark.read.schema(df.schema).parquet(f"{release}/{name}")

    entities = provider.clean_entity_stats(spark, files, f"{release}/clean_entity_stats")
    groups = provider.clean_group_stats(spark, files, f"{release}/clean_group_stats")
    ballot_jobs.report_page_problems(pages)
    ballots = written(ballot_jobs.ballots_from_pages(pages, directory), "ballots_from_pages")
    written(ballot_jobs.podium_labels(ballots).drop("vote_first"), "podium_labels")
    written(features.build_labels(entities, ballots), "build_labels")
    written(features.assemble_features(entities, groups, ballots), "build_features")
    fs, mark = file_system(spark, f"{release}/{PUBLISHED}")
    fs.createNewFile(mark)
    return labelled_features(spark, root)


def run_rebuild_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, t) for t in ("stat_files", "award_pages", "player_directory"))
    return rebuild_model_data(spark, *tables, scratch_dir(spark, "model_data"))
