"""Test jobs on small hand-written inputs against manually calculated results."""

from datetime import date, datetime

import pytest

from seasongap.plans import (
    catalogs,
    repairs,
    reports,
    shows,
    steps,
    summaries,
    updates,
    wants,
)
from tests.support import write_tables


def entry(episode, season=1, **columns) -> dict:
    """Build a library entry that belongs to series 101 unless ``idseason`` is overridden."""
    keys = {"c12": season, "c13": episode}
    return {
        "idseason": 1,
        **{k: None if v is None else str(v) for k, v in keys.items()},
        **columns,
    }


def listed(*episodes, season=1, **columns) -> list[dict]:
    """Build catalog rows for series 101, e.g. S02E05 is 'Part 2.5' and aired on 2020-02-05."""
    return [
        {
            "series_id": 101,
            "lang": "en",
            "season": season,
            "episode": episode,
            "first_aired": date(2020, season, episode or 28),
            "episode_name": f"Part {season}.{episode}",
            **columns,
        }
        for episode in episodes
    ]


def make_episode_metadata(episode: int, **columns) -> dict:
    return {"c00": f"Part 1.{episode}", "c05": f"2020-01-{episode:02d}", **columns}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on library entries and catalog rows.

    Entries are assigned IDs starting at 0, and result rows are returned sorted.
    """

    def run_job(job, entries, catalog=(), **tables) -> list[tuple]:
        show_by_season = {1: 1, 2: 2, 3: 3, 4: 4, 8: None, 9: 99}
        data_dir = write_tables(
            tmp_path,
            tvshow=[
                {"idshow": n, "c00": f"Show {n}", "c12": f"10{n}"} for n in range(1, 5)
            ],
            seasons=[
                {"idseason": idseason, "idshow": idshow}
                for idseason, idshow in show_by_season.items()
            ],
            episodeview=[{"idepisode": n, **row} for n, row in enumerate(entries)],
            catalog_episodes=[{"entry_id": n, **row} for n, row in enumerate(catalog)],
            **tables,
        )
        return sorted(job(spark, data_dir).collect())

    return run_job


def test_detects_gap_hidden_by_duplicate(run):
    entries = [*map(entry, [1, 1, 3]), entry(1, season=2)]

    rows = run(reports.hidden_gaps, entries, listed(1, 2, 3) + listed(1, 2, season=2))

    assert rows == [("Show 1", "1", 3, 3, [2])]


def test_found_keeps_duplicates_and_missing_numbers_start_at_one(run):
    entries = list(map(entry, [3, "03", 9]))
    catalog = listed(1, 2, 3, 7)

    assert run(reports.incomplete_seasons, entries, catalog) == [
        ("Show 1", 101, "1", 3, 4, [3, 3, 9], [1, 2, 4])
    ]
    assert run(steps.missing_numbers, entries, catalog) == [
        ("Show 1", "1", n) for n in (1, 2, 4)
    ]


def test_missing_ranges_split_at_numbers_not_in_catalog(run):
    rows = run(
        wants.missing_runs, map(entry, [3, 6]), listed(1, 2, 3, 4, 5, 6, 7, 9, 10)
    )

    assert [row[2:] for row in rows] == [
        (1, 2, "leading"),
        (4, 5, "inner"),
        (7, 7, "trailing"),
        (9, 10, "trailing"),
    ]


def test_finds_numbering_gaps_without_catalog(run):
    entries = [*map(entry, [3, 4, "04", 9, -2, "x"]), entry(5, season=0)]

    assert run(wants.holes_without_catalog, entries) == [
        (1, 1, 1, 2, 2),
        (1, 1, 5, 8, 4),
    ]


def test_first_gap_after_last_watched_episode_blocks_viewing(run):
    entries = [
        entry(2, playcount=1),
        entry(3, playcount=0),
        entry(1, season=2),
        entry(3, season=2),
    ]

    rows = run(
        wants.gaps_blocking_viewing,
        entries,
        listed(1, 2, 3) + listed(1, 2, 3, 4, season=2),
    )

    assert rows == [(101, 2, 2, 2, 1)]


def test_finds_gaps_covered_by_multi_episode_files(run):
    names = {
        1: "a.s01e01e02.mkv",
        4: "S01E04-E06.mkv",
        5: "S01E05.mkv",
        8: "S01E08-E07.mkv",
    }
    entries = [entry(number, strfilename=name) for number, name in names.items()]

    rows = run(wants.gaps_in_multi_episode_files, entries, listed(*range(1, 9)))

    assert rows == [(101, 1, 2, 0), (101, 1, 6, 1)]


def test_reports_each_gap_explanation_type(run):
    entries = [
        entry(1, strfilename="S01E01E02.mkv", strpath="/one/"),
        entry(1, strfilename="1x03.mkv"),
        entry(1, **make_episode_metadata(4)),
        entry(105, c05="2020-01-05"),
        entry(6, idseason=None, strpath="/one/"),
        entry(
            1, c05="2020-01-07"
        ),  # S01E01 is in the catalog, so a date-only match is ignored.
    ]

    rows = run(wants.gap_explanations, entries, listed(*range(1, 8)))

    assert [row[2:] for row in rows] == [
        (2, "inside_file", 0),
        (3, "file_name", 1),
        (4, "name_and_date", 2),
        (5, "air_date", 3),
        (6, "orphan", 4),
        (7, "absent", None),
    ]


def test_orphans_get_most_common_season_in_their_folder(run):
    locations = [(None, "/a/"), (7, "/b/"), (8, ""), (9, "/c/")]
    locations += [(1, "/a/"), (2, "/a/"), (2, "/a/"), (3, "/b/"), (2, "/b/"), (1, "")]

    rows = run(
        repairs.orphan_episodes,
        [entry(1, idseason=s, strpath=path) for s, path in locations],
    )

    assert rows == [
        (0, "no_season_id", 2),
        (1, "unknown_season", 2),
        (2, "no_show_id", None),
        (3, "unknown_show", None),
    ]


def test_unexpected_episodes_report_first_matching_reason(run):
    entries = [
        *map(entry, [1, 2, 3, 4, "04"]),
        entry(1, season=5),
        entry(1, idseason=2),
    ]
    catalog = (
        listed(1)
        + listed(2, first_aired=None)
        + listed(3, first_aired=date(2020, 6, 1))
    )

    assert run(repairs.unexpected_episodes, entries, catalog) == [
        (101, 1, 2, "undated", 1),
        (101, 1, 3, "not_yet_aired", 1),
        (101, 1, 4, "unknown_episode", 2),
        (101, 5, 1, "unknown_season", 1),
    ]


def test_recovers_numbers_from_filenames(run):
    names = [
        "S01E02.mkv",
        "film.1920x1080.mkv",
        "3x04 s05e06.mkv",
        "3X04.mkv",
        "S01E12345.mkv",
    ]
    entries = [
        *(entry(2, strfilename=name) for name in names),
        entry("x", strfilename=names[0]),
    ]

    rows = run(repairs.filename_number_recovery, entries)

    assert rows == [(2, "1", "2", 5, 6), (3, "1", "2", 3, 4), (5, "1", "x", 1, 2)]


def test_number_recovery_requires_unique_air_date(run):
    dates = {
        101: "2020-01-01",
        None: "2020-01-01",
        2: "2020-01-01",
        102: "2020-01-02",
        9: "2020-1-1",
    }
    catalog = listed(1, 2) + listed(3, first_aired=date(2020, 1, 2))

    rows = run(
        repairs.air_date_number_recovery,
        [entry(n, c05=dates[n]) for n in dates],
        catalog,
    )

    assert rows == [(0, 101, date(2020, 1, 1), 1, 1), (1, 101, date(2020, 1, 1), 1, 1)]


def test_flags_catalog_seasons_not_numbered_consecutively_from_one(run):
    catalog = listed(1, 1, 3, 9, None) + listed(1, 2, season=2)

    rows = run(catalogs.catalog_numbering_faults, [], catalog)

    assert rows == [(101, 1, 5, 1, 1, [2, 4, 5], [9])]


def test_monthly_history_reflects_air_date_and_date_added(run):
    added_times = [
        datetime(2019, 12, 31),
        datetime(2020, 3, 1),
        datetime(2020, 4, 30, 23),
    ]
    entries = [
        entry(number, dateadded=added_at)
        for number, added_at in enumerate(added_times, 1)
    ]

    rows = run(summaries.monthly_completeness_history, entries, listed(1, 2, 3))

    assert (rows[0].audit_date, rows[-1].audit_date) == (
        date(2018, 7, 1),
        date(2020, 6, 1),
    )
    since_january = [(1, 0, 0), (1, 1, 2), (1, 1, 2), (1, 1, 1), (1, 0, 0), (1, 0, 0)]
    assert [row[1:] for row in rows] == [(0, 0, 0)] * 18 + since_january


def test_report_diff_detects_added_removed_and_changed_seasons(run):
    entries = [entry(1), entry(1, season=2), entry(1, season=3), entry(1, season=4)]
    catalog = listed(1, 2) + listed(1, 2, 3, season=2) + listed(1, 2, season=4)
    catalog += listed(1, season=3) + listed(2, season=3, first_aired=date(2020, 7, 1))
    changes = [
        entry(2, idepisode=50, change_kind="add"),
        entry(3, 2, idepisode=1, change_kind="update"),
    ]
    feed = [
        {"change_id": n, "changed_at": datetime(2020, 7, 1), **c}
        for n, c in enumerate(changes)
    ]

    assert run(updates.report_changes, entries, catalog, library_changes=feed) == [
        ("Show 1", "1", "left", [], [2]),
        ("Show 1", "2", "changed", [1], [3]),
        ("Show 1", "3", "entered", [2], []),
    ]


def test_link_check_validates_series_key_against_episode_metadata(run):
    by_show = {1: [1, 1, 2, 20], 2: [1, 2, 3, 20], 3: [4, 5, 6], 4: [1, 2]}
    entries = [
        entry(1, **make_episode_metadata(n, idseason=show))
        for show in by_show
        for n in by_show[show]
    ]

    rows = run(
        shows.series_link_check,
        entries,
        listed(*range(1, 7)) + listed(3, 4, 5, 6, series_id=7),
    )

    assert rows == [
        (1, 101, 3, "confirmed", 101, 2),
        (2, 102, 4, "other_series", 101, 3),
        (3, 103, 3, "undecided", None, None),
        (4, 104, 2, "undecided", None, None),
    ]


def test_link_check_deduplicates_name_and_date_pairs_per_show(spark, tmp_path):
    series_keys = [(1, "101"), (2, "101"), (2, "101"), (3, None), (4, None), (5, "101")]
    seasons = [
        (10, 1),
        (10, 1),
        (11, 1),
        (20, 2),
        (30, 3),
        (31, 3),
        (40, 4),
        (50, 5),
        (60, None),
    ]
    by_season = {
        10: [1, 1, 2],
        11: [2, 20],
        20: [1, 2],
        30: [1, 2],
        31: [2, 3],
        40: [1, 2, 20, 21],
    }
    entries = [
        make_episode_metadata(n, idseason=season)
        for season in by_season
        for n in by_season[season]
    ]
    entries += [make_episode_metadata(1, idseason=season) for season in (60, 70, None)]
    invalid_fields = [{"c00": None}, {"c00": ""}, {"c05": None}, {"c05": "2020"}]
    data_dir = write_tables(
        tmp_path,
        tvshow=[{"idshow": show, "c12": key} for show, key in series_keys],
        seasons=[{"idseason": season, "idshow": show} for season, show in seasons],
        episodeview=entries
        + [make_episode_metadata(1, idseason=50, **field) for field in invalid_fields],
        catalog_episodes=listed(1, 1, 2, 2, 3)
        + listed(1, episode_name="")
        + listed(2, lang="de"),
    )

    assert sorted(shows.series_link_check(spark, data_dir).collect()) == [
        (1, 101, 3, "confirmed", 101, 2),
        (2, 101, 2, "confirmed", 101, 2),
        (2, 101, 2, "confirmed", 101, 2),
        (3, None, 3, "other_series", 101, 3),
        (4, None, 4, "undecided", None, None),
        (5, 101, 0, "undecided", None, None),
    ]
