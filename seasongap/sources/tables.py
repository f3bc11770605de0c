"""Readers for the input tables, each a ``<name>.parquet`` file or folder in a data directory."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seasongap.folders import Folder
from seasongap.operators.catalog import ENGLISH, flatten_seasons, filter_language
from seasongap.operators.library import LIBRARY_TABLES, Library, project_library
from seasongap.schemas import get_field_paths, require_columns

CATALOG_COLUMNS = ("series_id", "lang", "season", "first_aired")

NESTED_CATALOG_SCHEMA = """
    series_id BIGINT, lang STRING,
    seasons ARRAY<STRUCT<season: INT, episodes: ARRAY<STRUCT<episode: INT, first_aired: STRING>>>>
"""
NESTED_CATALOG_FIELDS = (
    "series_id",
    "lang",
    "seasons.season",
    "seasons.episodes.episode",
    "seasons.episodes.first_aired",
)

# Streams need explicit schemas because there may be no files to infer them from yet.
STREAM_SCHEMAS = {
    "episodeview": "idepisode BIGINT, idseason BIGINT, c12 STRING, c13 STRING",
    "library_changes": """
        change_id BIGINT, idepisode BIGINT, change_kind STRING,
        idseason BIGINT, c12 STRING, c13 STRING,
        changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ
    """,
    "catalog_changes": """
        change_id BIGINT, entry_id BIGINT, change_kind STRING,
        series_id BIGINT, lang STRING, season INT, episode INT, first_aired DATE,
        changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ
    """,
}

_EPISODE_KEY_RENAMES = {"c12": "season_key", "c13": "episode_key"}


class Tables:
    """Reads each table from a data directory, or from the first in a list that contains it."""

    def __init__(self, spark: SparkSession, data_dir: str | list[str]):
        self.spark = spark
        folders = data_dir if isinstance(data_dir, list) else [data_dir]
        self.folders = [str(folder).rstrip("/") for folder in folders]

    def path(self, name: str) -> str:
        *preferred, fallback = self.folders
        filename = f"{name}.parquet"
        matches = (
            folder
            for folder in preferred
            if Folder(self.spark, folder).contains(filename)
        )
        return f"{next(matches, fallback)}/{filename}"

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    def library_table(self, name: str) -> DataFrame:
        """Read a library table and give its columns descriptive names."""
        return project_library(self.read(name), name)

    def library(self) -> Library:
        """Read all three library tables concurrently, as each schema inference runs a Spark job."""
        read_table = inheritable_thread_target(self.spark)(self.library_table)
        with ThreadPoolExecutor() as pool:
            return Library(*pool.map(read_table, LIBRARY_TABLES))

    def library_changes(self) -> DataFrame:
        return self.read("library_changes").withColumnsRenamed(_EPISODE_KEY_RENAMES)

    def catalog(self) -> DataFrame:
        """Read the English rows of the catalog as a flat table."""
        return scan_catalog(self.spark, self.path("catalog_episodes"))

    def stream(self, name: str, max_files_per_batch: int) -> DataFrame:
        """Read a table as a file stream and give its episode key columns descriptive names."""
        # The file source requires a directory or a glob; a glob also matches a single file.
        path_glob = re.sub(r"\.parquet$", "[.]parquet", self.path(name))
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[name])
        stream_df = reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            path_glob
        )
        return stream_df.withColumnsRenamed(_EPISODE_KEY_RENAMES)


def scan_catalog(spark: SparkSession, path: str, language: str = ENGLISH) -> DataFrame:
    """Read a catalog snapshot as a flat table, filtered to one language.

    The snapshot is Parquet, either flat or with one nested record per series. Paths ending in
    ``.json`` or ``.jsonl`` are read as JSON Lines, with one nested record per line.
    """
    if str(path).endswith((".json", ".jsonl")):
        raw_df = spark.read.json(
            str(path), schema=NESTED_CATALOG_SCHEMA, mode="FAILFAST"
        )
    else:
        raw_df = spark.read.parquet(str(path))
    if "seasons" not in raw_df.columns:
        require_columns("the catalog", raw_df.columns, CATALOG_COLUMNS)
        return filter_language(raw_df, language)
    require_columns(
        "the nested catalog", get_field_paths(raw_df.schema), NESTED_CATALOG_FIELDS
    )
    return flatten_seasons(filter_language(raw_df, language), "series_id")
