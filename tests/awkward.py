"""Generate small random tables with many nulls, ties, duplicates and boundary values.

All titles, file names and corrupted payloads are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

SERIES_IDS = [9, 10, 11, 12, 13, 14, 15, 70001, 0, -1, 5_000_000_000, 2**63 - 1]
SEASON_NUMBERS = [1] * 6 + [2] * 3 + [0, 0, 10, -1, INT_MAX, INT_MIN]
EPISODE_NUMBERS = [*range(1, 9)] * 4 + [
    0,
    -1,
    -64,
    -65,
    62,
    63,
    64,
    65,
    65535,
    65536,
    INT_MAX,
    INT_MIN,
]
INVALID_INTEGERS = [
    None,
    "",
    " ",
    "x",
    "1.0",
    "3a",
    "+",
    "1_0",
    "١",
    "1\x01",
    "\xa01",
    "9" * 20,
]
TITLES = [
    None,
    "",
    " ",
    "Ash",
    "ash",
    "Ash ",
    "Äsh",
    "Äsh",
    "Ash (2009)",
    "#1",
    "ｚ",
    "😀",
]
TITLES += [
    'Say "Hi", Zoë',
    "Two\nLines",
    "Two\r\nLines",
    "Birch",
    "Cedar Lane",
    "Ceder Lnae",
]
OTHER_LANGUAGES = ["de", "fr", "EN"]
LANGUAGES = ["en"] * 8 + OTHER_LANGUAGES
NON_ENGLISH_SERIES_ID = 14
DATES = [
    date(2020, 6, 1) + timedelta(days) for days in (-366, -365, -31, -30, -8, -7, -1)
] * 3
DATES += [
    date(2020, 6, 1),
    date(2020, 6, 30),
    date(2020, 7, 1),
    date(2020, 8, 31),
    None,
    None,
]
DATES += [
    date(2020, 9, 1),
    date(1970, 1, 1),
    date(1500, 1, 1),
    date(2018, 7, 1),
    date(9999, 1, 1),
]
INVALID_DATES = [
    None,
    "",
    "TBA",
    "2013",
    "2019-02-30",
    "0000-00-00",
    "0000-01-01",
    " 2019-01-01",
]
INVALID_DATES += ["2019-01-01\n", "2019-1-1", "2019-01-01 10:00:00"]
FILE_NAMES = [
    None,
    "",
    "a.S01E02.mkv",
    "s1e3",
    "S01E02E03",
    "S01E01-E08x",
    "S02E05-E02",
    "1x02",
]
FILE_NAMES += [
    "1920x1080",
    "2X005 S01E04",
    "S01E00001 1x03",
    "S12345E01",
    "S01E60-E70E66",
]
FILE_NAMES += [
    "S01E02.S01E03E04",
    "S01E01E000077",
    "S0E1E3",
    "S01E02-03",
    "S01E0-E9999",
    "123x45",
]
TIME_GAPS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=336),
]

# Just before daylight saving time starts in the test session's time zone.
FEED_START = datetime(2020, 3, 8, 1, 0)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, enforcing only the tables' ID constraints."""
    generator = _RowGenerator(seed)
    return {
        "tvshow": [generator.show(number) for number in range(-2, 40)],
        "seasons": [generator.season(number) for number in range(-2, 70)],
        "episodeview": generator.repeating(
            [generator.episode(number) for number in range(-2, 420)]
        ),
        "library_changes": generator.repeating(
            [generator.library_change(n) for n in range(-2, 300)]
        ),
        "catalog_episodes": [generator.entry(number) for number in range(-2, 600)]
        + _make_long_season(),
        "catalog_series": [
            generator.series(number, lang)
            for number in SERIES_IDS[1:]
            for lang in ("en", "de")
        ][1:],
        "catalog_responses": generator.repeating(
            [generator.response(number) for number in range(-2, 90)]
        ),
        "catalog_changes": generator.repeating(
            [generator.catalog_change(n) for n in range(-2, 300)]
        ),
        "series_redirects": generator.repeating(
            [generator.redirect() for _ in range(16)]
        ),
    }


def _make_long_season() -> list[dict]:
    common_fields = {
        "series_id": 10,
        "lang": "en",
        "season": 1,
        "first_aired": date(2019, 1, 1),
    }
    return [
        {"entry_id": 1000 + number, "episode": number, **common_fields}
        for number in range(1, 140)
    ]


class _RowGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def repeating(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def spelled(self, numbers: list[int]) -> str | None:
        if self.random() < 0.08:
            return self.choice(INVALID_INTEGERS)
        fmt = self.choice(["{}"] * 20 + ["{:02}", "{:+}", " {} ", "\t{}\r\n"])
        return fmt.format(self.choice(numbers))

    def date_text(self) -> str | None:
        return (
            self.choice(INVALID_DATES)
            if self.random() < 0.2
            else str(self.choice(DATES))
        )

    def moment(self, start: datetime) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return start + sum(self.choices(TIME_GAPS, k=self.randrange(4)), jitter)

    def show(self, number: int) -> dict:
        return {
            "idshow": number,
            "c00": self.choice(TITLES),
            "c01": self.choice([None, "", "...", "A tree grows. It falls."]),
            "c05": self.date_text(),
            "c08": self.choice([None, "", "Drama", "Drama / Sport"]),
            "c12": self.spelled(SERIES_IDS + [77]),
            "c14": self.choice([None, "", "One", "Two"]),
        }

    def season(self, number: int) -> dict:
        show_id = self.randrange(-2, 43)
        season = self.choice(SEASON_NUMBERS)
        return {
            "idseason": number,
            "idshow": self.maybe(show_id),
            "season": self.maybe(season),
        }

    def filing(self) -> dict:
        season_id = self.maybe(self.randrange(-2, 74))
        return {
            "idseason": season_id,
            "c12": self.spelled(SEASON_NUMBERS),
            "c13": self.spelled(EPISODE_NUMBERS),
        }

    def episode(self, number: int) -> dict:
        month_start = datetime(
            self.choice([2017, 2018, 2019, 2020]), self.choice([1, 6, 7]), 1
        )
        return {
            "idepisode": number,
            **self.filing(),
            "c00": self.choice([None, "", "Pilot", "Finale"]),
            "c05": self.date_text(),
            "strpath": self.choice([None, "", "/a", "/A", "/b", f"/{number}"]),
            "strfilename": self.choice(FILE_NAMES),
            "playcount": self.choice([None, None, 0, 0, 0, -1, 2]),
            "dateadded": self.maybe(self.moment(month_start)),
        }

    def listing(self) -> dict:
        series_id = self.choice(SERIES_IDS)
        return {
            "series_id": series_id,
            "lang": self.choice(
                OTHER_LANGUAGES if series_id == NON_ENGLISH_SERIES_ID else LANGUAGES
            ),
            "season": self.maybe(self.choice(SEASON_NUMBERS)),
            "episode": self.maybe(self.choice(EPISODE_NUMBERS)),
            "first_aired": self.choice(DATES),
        }

    def entry(self, number: int) -> dict:
        return {
            "entry_id": number,
            **self.listing(),
            "episode_name": self.maybe(f"No. {number}"),
        }

    def change(self, number: int) -> dict:
        changed_at = self.moment(FEED_START)
        return {
            "change_id": number,
            "change_kind": self.choice(
                ["add"] * 4 + ["update", "remove", "remove", "Remove", ""]
            ),
            "changed_at": changed_at,
            "received_at": self.moment(changed_at),
        }

    def library_change(self, number: int) -> dict:
        return {
            **self.change(number),
            "idepisode": self.randrange(340, 480),
            **self.filing(),
        }

    def catalog_change(self, number: int) -> dict:
        return {
            **self.change(number),
            "entry_id": self.randrange(550, 630),
            **self.listing(),
        }

    def tree(self) -> list | None:
        def make_nullable_list(factory, length_bound: int) -> list | None:
            return self.maybe(
                [self.maybe(factory()) for _ in range(self.randrange(length_bound))]
            )

        def make_episode() -> dict:
            return {
                "episode": self.maybe(self.choice(EPISODE_NUMBERS)),
                "first_aired": self.date_text(),
            }

        def make_season() -> dict:
            return {
                "season": self.maybe(self.choice(SEASON_NUMBERS)),
                "episodes": make_nullable_list(make_episode, 12),
            }

        return make_nullable_list(make_season, 7)

    def series(self, number: int, lang: str) -> dict:
        return {
            "series_id": number,
            "lang": lang,
            "series_name": self.choice(TITLES),
            "network": self.choice([None, "", "One", "Two"]),
            "genres": self.choice(
                [None, [], [None], ["Drama", "Drama"], ["Sport", None, "Drama"]]
            ),
            "overview": self.choice([None, "", f"A tree grows. Story {number}."]),
            "seasons": self.tree(),
        }

    def response(self, number: int) -> dict:
        valid_json = json.dumps(
            {"name": "x", "seasons": self.tree()}, indent=self.choice([None, 1])
        )
        return {
            "fetch_id": number,
            "series_id": self.choice(SERIES_IDS[2:]),
            "lang": self.choice(LANGUAGES),
            "fetched_at": self.moment(datetime(2020, 8, self.choice([1, 1, 11]))),
            "http_status": self.choice([200, 200, 200, 404, 500, None]),
            "payload": self.choice(
                [valid_json] * 6
                + [None, "", valid_json[:-1], valid_json + "]", "<html>", "{}"]
            ),
        }

    def redirect(self) -> dict:
        return {
            "old_series_id": self.choice([9, 10, 11, 77, 78, 79, 80]),
            "new_series_id": self.maybe(self.choice([10, 11, 12, 13, 77, 78, 79, 81])),
            "merged_at": self.choice(
                [None, datetime(2015, 1, 1), datetime(2016, 1, 1)]
            ),
        }
