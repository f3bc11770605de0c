"""The media library's three tables, their joins, and per-season aggregations.

A ``*_key`` column is the raw string stored in the library. ``series_id``, ``season`` and
``episode`` are those keys parsed as integers, or null if they cannot be parsed.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize
from seasongap.functions import masks
from seasongap.functions.numbers import format_numbers, collect_sorted_numbers
from seasongap.functions.parsing import all_not_null, to_int, to_long
from seasongap.operators.joins import join_salted, join_skewed, keep_matching
from seasongap.operators.ordered import with_row_numbers
from seasongap.schemas import require_columns

LIBRARY_TABLES = ("episodeview", "seasons", "tvshow")

# Source column -> (alias, type). c12 is the series key in tvshow and the season key elsewhere.
COLUMNS = {
    "tvshow": {
        "idshow": ("idshow", "bigint"),
        "c00": ("title", "string"),
        "c01": ("plot", "string"),
        "c05": ("premiere_text", "string"),
        "c08": ("genre_text", "string"),
        "c12": ("series_key", "string"),
        "c14": ("studio", "string"),
    },
    "seasons": {
        "idseason": ("idseason", "bigint"),
        "idshow": ("idshow", "bigint"),
        "season": ("season_number", "int"),
    },
    "episodeview": {
        "idepisode": ("idepisode", "bigint"),
        "idseason": ("idseason", "bigint"),
        "c00": ("episode_name", "string"),
        "c05": ("aired_text", "string"),
        "c12": ("season_key", "string"),
        "c13": ("episode_key", "string"),
        "strpath": ("folder", "string"),
        "strfilename": ("file_name", "string"),
        "playcount": ("playcount", "int"),
        "dateadded": ("dateadded", "timestamp_ntz"),
    },
}

# Source columns required by the audit.
AUDIT_COLUMNS = {
    "tvshow": ("idshow", "c00", "c12"),
    "seasons": ("idseason", "idshow"),
    "episodeview": ("idseason", "c12", "c13"),
}

# The audit counts by title, looks up episodes by series key, and joins the catalog on integer keys.
TITLE_SEASON_KEYS = ["title", "season_key"]
STORED_SEASON_KEYS = ["series_key", "season_key"]
SEASON_KEYS = ["series_id", "season"]
EPISODE_KEYS = ["series_id", "season", "episode"]

SPECIALS_SEASON = 0

# Sentinel block index for non-integer episode keys. No 32-bit episode number maps to it.
UNPARSEABLE_BLOCK = -(1 << 31)
_STORED_BLOCK_KEYS = ["idseason", "season_key", "block"]


@dataclass(frozen=True)
class Library:
    """A library's tables with descriptive column names."""

    episodes: DataFrame
    seasons: DataFrame
    shows: DataFrame

    @classmethod
    def from_tables(cls, episodeview: DataFrame, seasons: DataFrame, tvshow: DataFrame):
        """Build a library from the media center's three raw tables."""
        return cls(
            project_library(episodeview, "episodeview"),
            project_library(seasons, "seasons"),
            project_library(tvshow, "tvshow"),
        )

    def holding(self, episodes: DataFrame) -> "Library":
        """Return a copy of this library with its episodes replaced."""
        return replace(self, episodes=episodes)

    def with_show(self, aggregated: DataFrame) -> DataFrame:
        """Add show id, title and series key to an aggregate much smaller than the episode table."""
        return join_shows(join_seasons(aggregated, self.seasons), self.shows)

    def directory(self) -> DataFrame:
        """Return each season that has a show, with the show's title and series key."""
        return join_shows(self.seasons, self.shows)

    def rows(self, entries: DataFrame | None = None) -> DataFrame:
        """Join the episodes, or ``entries`` derived from them, to their seasons and shows.

        Joins the small tables first so episodes are shuffled only once, and salts skewed seasons.
        """
        entries = self.episodes if entries is None else entries
        return join_salted(
            entries,
            self.directory(),
            ["idseason"],
            spread_by="idepisode",
            counted=self.episodes,
        )


def project_library(raw_df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Validate a library table, cast and rename its known columns, and keep ``extra_columns``."""
    require_columns(table, raw_df.columns, AUDIT_COLUMNS[table])
    available_columns = {name.lower() for name in raw_df.columns}
    return raw_df.selectExpr(
        *(
            f"TRY_CAST({column} AS {data_type}) AS {name}"
            for column, (name, data_type) in COLUMNS[table].items()
            if column in available_columns
        ),
        *extra_columns,
    )


def join_seasons(episodes: DataFrame, seasons: DataFrame) -> DataFrame:
    """Inner join each row to its season, dropping unmatched rows."""
    return join_skewed(episodes, seasons, "idseason")


def join_shows(df: DataFrame, shows: DataFrame) -> DataFrame:
    """Inner join to ``shows`` to add the title and series key, dropping unmatched rows."""
    return join_skewed(df, shows.select("idshow", "title", "series_key"), "idshow")


def cast_keys(df: DataFrame) -> DataFrame:
    """Add an integer column for each raw key in ``df``, keeping the original columns."""
    parsers = {
        "series_key": ("series_id", to_long),
        "season_key": ("season", to_int),
        "episode_key": ("episode", to_int),
    }
    available_columns = df.columns
    return df.withColumns(
        {
            name: parse(key)
            for key, (name, parse) in parsers.items()
            if key in available_columns
        }
    )


def exclude_specials(df: DataFrame) -> DataFrame:
    """Drop rows whose season parses to 0. Unparseable seasons are kept so they can be reported."""
    return df.filter(~F.col("season").eqNullSafe(SPECIALS_SEASON))


def filter_valid_series_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a positive series id. Libraries assign 0 or -1 to unidentified shows."""
    return df.filter(F.col("series_id") > 0)


def filter_season(library: Library, series_key: str, season_key: str) -> DataFrame:
    """Return one season's rows with their show. Keys match as strings: ``'01'`` is not ``'1'``."""
    shows = library.shows.filter(F.col("series_key") == series_key)
    episodes = library.episodes.filter(F.col("season_key") == season_key)
    return join_seasons(episodes, join_shows(library.seasons, shows))


def pick_series_key(series_key: Column | str) -> Column:
    """Aggregate the series keys of shows sharing a title to the lexicographically smallest one."""
    return F.min(series_key)


def order_episodes(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort lexicographically by title, season key and episode key, so ``'10'`` precedes ``'2'``."""
    return df.orderBy("title", "season_key", "episode_key", *tiebreakers)


def count_local(library: Library) -> DataFrame:
    """Count rows per title and season key, including duplicates, with a series key for lookups."""
    return sum_local(library.with_show(count_rows(library.episodes)))


def count_rows(episodes: DataFrame) -> DataFrame:
    """Count rows per stored season. Aggregating before joins reduces a skewed season to one row."""
    return episodes.groupBy("idseason", "season_key").agg(
        F.count("*").alias("local_count")
    )


def sum_local(counts: DataFrame) -> DataFrame:
    """Sum partial results of :func:`count_local`."""
    return counts.groupBy(*TITLE_SEASON_KEYS).agg(
        F.sum("local_count").alias("local_count"),
        pick_series_key("series_key").alias("series_key"),
    )


def held_seasons(library: Library) -> DataFrame:
    """Return the distinct series and season numbers with local episodes, including specials."""
    seasons = library.episodes.select("idseason", "season_key").distinct()
    return (
        cast_keys(library.with_show(seasons))
        .filter(all_not_null(*SEASON_KEYS))
        .select(*SEASON_KEYS)
        .distinct()
    )


def aggregate_blocks(library: Library, **conditions: Column) -> DataFrame:
    """Aggregate episodes by stored season and block of 64 episode numbers, and join the show.

    ``local_count`` is the block's row count and ``held`` is a bitmask of its episode numbers. Each
    of ``conditions`` adds a bitmask of the episode numbers with at least one matching row.
    """
    episode = F.col("episode")
    blocks = (
        _with_episode_block(library.episodes)
        .groupBy(*_STORED_BLOCK_KEYS)
        .agg(
            F.count("*").alias("local_count"),
            masks.aggregate_mask(episode).alias("held"),
            *(
                masks.aggregate_mask(F.when(cond, episode)).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )
    return library.with_show(blocks)


def get_block_entries(library: Library, blocks: DataFrame) -> DataFrame:
    """Return the source rows of ``blocks`` from :func:`aggregate_blocks`, adding ``episode``."""
    # A null season key must match null, but not the empty string.
    null_safe_keys = {
        "key_text": F.coalesce("season_key", F.lit("")),
        "has_key": all_not_null("season_key"),
    }
    return join_salted(
        _with_episode_block(library.episodes).withColumns(null_safe_keys),
        blocks.withColumns(null_safe_keys).drop("season_key"),
        ["idseason", "block", *null_safe_keys],
        spread_by="idepisode",
    )


def merge_blocks_by_series_key(blocks: DataFrame) -> DataFrame:
    """Merge the blocks of all titles that share a series key."""
    return blocks.groupBy(*STORED_SEASON_KEYS, "block").agg(
        F.sum("local_count").alias("held_rows"), F.bit_or("held").alias("held")
    )


def held_episodes(library: Library, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``idseason`` over the copies of each episode with parseable keys.

    Copies are aggregated before the joins. An episode can appear under several ``idseason`` values,
    so callers must combine these partial aggregates by series, season and episode.
    """
    partials = (
        cast_keys(library.episodes)
        .groupBy("idseason", "season", "episode")
        .agg(*aggregates)
    )
    return join_seasons(partials, cast_keys(library.directory())).filter(
        all_not_null(*EPISODE_KEYS)
    )


def count_copies(library: Library) -> DataFrame:
    """Like :func:`aggregate_blocks`, but with per-episode counts (``copies``) instead of a bitmask.

    The result is materialized so that counts and lists share a single scan of each table.
    """
    blocks = (
        _with_episode_block(library.episodes)
        .groupBy(*_STORED_BLOCK_KEYS, "episode")
        .count()
        .groupBy(*_STORED_BLOCK_KEYS)
        .agg(
            F.sum("count").alias("local_count"),
            F.collect_list(
                F.when(all_not_null("episode"), F.struct("episode", "count"))
            ).alias("copies"),
        )
    )
    columns = ["title", *STORED_SEASON_KEYS, "block", "local_count", "copies"]
    return materialize(library.with_show(blocks).select(*columns))


def collect_found(blocks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Collect episode numbers from :func:`count_copies` per series and season key in ``seasons``.

    ``found`` is sorted ascending and includes duplicates, which are shuffled as counts and expanded
    last, for the given seasons only. ``unreadable`` is true if any episode key is not an integer.
    """
    expanded_numbers = F.transform(
        collect_sorted_numbers("copies"),
        lambda entry: F.array_repeat(entry["episode"], entry["count"].cast("int")),
    )
    has_unparseable = F.bool_or(F.col("block") == UNPARSEABLE_BLOCK)
    grouped = keep_matching(blocks, seasons, STORED_SEASON_KEYS).groupBy(
        *STORED_SEASON_KEYS
    )
    return grouped.agg(
        F.flatten(expanded_numbers).alias("found"), has_unparseable.alias("unreadable")
    )


def list_held_numbers(library: Library) -> DataFrame:
    """List the distinct local episode numbers per series key and season key, across all titles."""
    blocks = merge_blocks_by_series_key(aggregate_blocks(library)).filter(
        all_not_null(*STORED_SEASON_KEYS)
    )
    unparseable_count = F.when(
        F.col("block") == UNPARSEABLE_BLOCK, F.col("held_rows")
    ).otherwise(0)
    seasons = blocks.groupBy(*STORED_SEASON_KEYS).agg(
        F.sum("held_rows").alias("held_rows"),
        F.sum(unparseable_count).alias("unreadable_rows"),
        collect_sorted_numbers(masks.to_numbers(F.col("block"), F.col("held"))).alias(
            "numbers"
        ),
    )
    return seasons.withColumn(
        "numbers_text", format_numbers(F.col("numbers"), brackets=False)
    )


def list_episodes(library: Library) -> DataFrame:
    """List every local episode row with its line number in :func:`order_episodes` order."""
    # A unique tiebreaker lets the sort split large runs of identical rows across tasks.
    episodes = library.episodes.withColumn(
        "scan_position", F.monotonically_increasing_id()
    )
    sorted_df = order_episodes(library.rows(episodes), "idepisode", "scan_position")
    return with_row_numbers(
        sorted_df.select("title", "season_key", "episode_key", "idepisode"), "line_no"
    )


def build_typed_entries(library: Library) -> DataFrame:
    """Return one row per entry with its raw and integer keys and its first parse error, if any."""
    entries = library.episodes.groupBy(
        "idepisode", "idseason", "season_key", "episode_key"
    ).agg(F.count("*").alias("row_count"))
    parse_error = (
        F.when(F.col("season").isNull(), "bad_season")
        .when(F.col("series_id").isNull(), "bad_series_id")
        .when(F.col("episode").isNull(), "bad_episode")
    )
    return cast_keys(library.rows(entries)).withColumn("fault", parse_error)


def _with_episode_block(episodes: DataFrame) -> DataFrame:
    block = F.coalesce(masks.block_index(F.col("episode")), F.lit(UNPARSEABLE_BLOCK))
    return episodes.withColumn("episode", to_int("episode_key")).withColumn(
        "block", block
    )
