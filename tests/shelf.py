"""Hand-written sample library with one season for each audit rule."""

from datetime import date
from typing import NamedTuple

AS_OF = date(2020, 6, 1)

# Catalog seasons use one air date code per episode: past, today, future or null.
AIR_DATES = {"P": date(2020, 1, 1), "T": AS_OF, "F": date(2020, 12, 1), "N": None}


class SeasonSpec(NamedTuple):
    title: str | None
    series_key: str | None
    season_key: str | None
    held: list
    listed: str = ""


SAMPLE_SEASONS = [
    SeasonSpec("Alpha", "101", "0", [1], "PPP"),  # Specials are skipped.
    SeasonSpec("Alpha", "101", "1", [1, 3, 4], "PPPPP"),
    SeasonSpec("Alpha", "101", "2", [1, 2], "PP"),
    SeasonSpec(
        "Alpha", "101", "3", [], "PP"
    ),  # Seasons with no local episodes are not audited.
    SeasonSpec("Bravo", "102", "1", [1], "PPTFN"),  # Only past dates count as aired.
    SeasonSpec(
        "Charlie", "103", "1", [1, 1, 3], "PPP"
    ),  # A duplicate masks a missing episode.
    SeasonSpec("Charlie", "103", "2", [1, 1], "PPPP"),
    SeasonSpec(
        "Delta", "104", "1", [0, 99], "PPP"
    ),  # Out-of-range episodes are still counted.
    SeasonSpec(
        "Echo", "105", "1", [1], "PNP"
    ),  # Episode 2 is expected although episode 3 aired.
    SeasonSpec("Foxtrot", "106", "1", [1], "PPPP"),  # Two series share a title.
    SeasonSpec("Foxtrot", "107", "1", [2], "PP"),
    SeasonSpec("Golf", "108", "1", [1], "PP"),  # Two titles share a series key.
    SeasonSpec("Golf HD", "108", "1", [2]),
    SeasonSpec("Hotel", "110", "1", [1], "PP"),  # Season keys are compared as strings.
    SeasonSpec("Hotel", "110", "01", [2]),
    SeasonSpec(
        "India", "111", "2", [11, 1, 3, 4, 5, 6, 7, 8, 9], "P" * 11
    ),  # Sorting is numeric.
    SeasonSpec("India", "111", "10", [1], "PP"),
    SeasonSpec("Juliet", "112", "1", [1], "FF"),
    SeasonSpec(
        "Kilo", "113", "1", [1, "x"], "PP"
    ),  # Complete seasons skip episode key validation.
    SeasonSpec("Lima", "", "0", [1]),  # Specials skip series key validation.
    SeasonSpec('Say "Hi", Zoë', "115", "1", [" 2 "], "PPP"),
]

SAMPLE_REPORT = """\
Title,Season (Local/Available),Missing
Alpha,1 (3/5),"[2, 5]"
Bravo,1 (1/2),[2]
Charlie,2 (2/4),"[2, 3, 4]"
Delta,1 (2/3),"[1, 2, 3]"
Echo,1 (1/2),[2]
Foxtrot,1 (2/4),"[2, 3, 4]"
Golf,1 (1/2),[]
Golf HD,1 (1/2),[]
Hotel,01 (1/2),[1]
Hotel,1 (1/2),[2]
India,2 (9/11),"[2, 10]"
India,10 (1/2),[2]
"Say ""Hi"", Zoë",1 (1/3),"[1, 3]"
""".replace("\n", "\r\n").encode()


def build_sample_tables(seasons: list[SeasonSpec]) -> dict[str, list[dict]]:
    """Build library and catalog rows for the given seasons, keyed by table name."""
    shows = list(dict.fromkeys(season[:2] for season in seasons))
    episodes = [
        {
            "idseason": season_id,
            "c12": season.season_key,
            "c13": None if key is None else str(key),
        }
        for season_id, season in enumerate(seasons)
        for key in season.held
    ]
    catalog_rows = [
        {
            "series_id": int(season.series_key),
            "lang": "en",
            "season": int(season.season_key),
            "episode": episode,
            "first_aired": AIR_DATES[date_code],
        }
        for season in seasons
        for episode, date_code in enumerate(season.listed, 1)
    ]
    return {
        "tvshow": [
            {"idshow": n, "c00": title, "c12": key}
            for n, (title, key) in enumerate(shows)
        ],
        "seasons": [
            {"idseason": n, "idshow": shows.index(s[:2])} for n, s in enumerate(seasons)
        ],
        "episodeview": [{"idepisode": n, **row} for n, row in enumerate(episodes)],
        "catalog_episodes": [
            {"entry_id": n, **row} for n, row in enumerate(catalog_rows)
        ],
    }
