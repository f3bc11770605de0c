"""Test episode alignment on shows with a known ground-truth order."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from seasongap.functions.positions import decode_episode, decode_season
from seasongap.operators.alignment import align_episodes
from seasongap.plans import repairs
from seasongap.sources.tables import Tables
from seasongap.statements import with_shared_ctes
from tests.support import TABLE_COLUMNS, plain, read_rows, run_sql, write_tables

BOTH = ("c00", "c05")
NAME = ("c00",)
DATE = ("c05",)
NEITHER = ()

# (series, season) -> [(stored episode number, true episode number, populated match columns)]
ALIGNMENT_CASES = {
    (1, 1): [
        (1, 1, BOTH),
        (2, 2, NEITHER),
        (4, 4, BOTH),
        (104, 4, BOTH),
        (77, None, NEITHER),
    ],
    (2, 1): [(1, 3, BOTH), (2, 1, NAME), (3, 5, DATE), (4, 4, BOTH)],
    (3, 2): [(6, 1, BOTH), (7, 2, NEITHER), (9, 4, BOTH), (10, 5, NEITHER)],
    (4, 1): [(1, 1, NEITHER), ("x", 2, BOTH), (None, 3, BOTH)],
}


def air_date(season: int, episode: int) -> date:
    return date(2010 + season, 1, 1) + timedelta(weeks=episode)


def build_alignment_tables() -> dict[str, list[dict]]:
    catalog_keys = [
        (series, season, n) for series, season in ALIGNMENT_CASES for n in range(1, 6)
    ]
    episodes = []
    for (series, season), entries in ALIGNMENT_CASES.items():
        for stored_number, true_number, match_columns in entries:
            row = {
                "idseason": series,
                "c12": str(season),
                "c13": stored_number and str(stored_number),
            }
            if match_columns:
                metadata = {
                    "c00": f" PART {true_number}",
                    "c05": str(air_date(season, true_number)),
                }
                row |= {column: metadata[column] for column in match_columns}
            episodes.append({"idepisode": len(episodes), **row})
    return {
        "tvshow": [
            {"idshow": series, "c12": str(series)} for series, _ in ALIGNMENT_CASES
        ],
        "seasons": [
            {"idseason": series, "idshow": series} for series, _ in ALIGNMENT_CASES
        ],
        "episodeview": episodes + episodes[:7],
        "catalog_episodes": [
            {
                "entry_id": entry_id,
                "series_id": series,
                "lang": "en",
                "season": season,
                "episode": episode,
                "first_aired": air_date(season, episode),
                "episode_name": f"Part {episode}",
            }
            for entry_id, (series, season, episode) in enumerate(catalog_keys)
        ],
    }


def test_detects_and_audits_disc_and_running_orders(spark, tmp_path):
    result = repairs.episode_order_alignment(
        spark, write_tables(tmp_path, **build_alignment_tables())
    )

    assert sorted(result.collect()) == [
        (1, 1, "aired", 5, 0, [3, 5], [3, 5]),
        (2, 1, "disc", 5, 3, [5], [2]),
        (3, 2, "running", 5, 4, [1, 2, 3, 4, 5], [3]),
        (4, 1, "aired", 5, 2, [2, 3, 4, 5], [4, 5]),
    ]


def test_plan_corrects_misnumbered_episodes_using_best_match(spark, tmp_path):
    plan = repairs.episode_renumbering_plan(
        spark, write_tables(tmp_path, **build_alignment_tables())
    )

    updates_df = plan.sort("idepisode").select(
        "series_id", "filed_episode", "episode", "evidence"
    )
    assert updates_df.collect() == [
        (1, 104, 4, "name_and_date"),
        (2, 1, 3, "name_and_date"),
        (2, 2, 1, "name"),
        (2, 3, 5, "date"),
        (3, 6, 1, "name_and_date"),
        (3, 7, 2, "sequence"),
        (3, 9, 4, "name_and_date"),
        (3, 10, 5, "sequence"),
        (4, None, 2, "name_and_date"),
        (4, None, 3, "name_and_date"),
    ]


def test_episodes_without_name_or_air_date_are_aligned_correctly(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    library = tables.library()
    catalog = tables.catalog()
    is_held_out = F.col("idepisode") % 10 == 0
    masked_df = library.episodes.withColumns(
        {
            name: F.when(~is_held_out, F.col(name))
            for name in ("episode_name", "aired_text")
        }
    )
    ground_truth_sql = """
        SELECT idepisode, [l.season, l.episode], min([c.season, c.episode])
        FROM held l JOIN english c USING (series_id)
        WHERE idepisode % 10 = 0 AND lower(trim(c00)) = lower(trim(episode_name))
          AND c05 = first_aired::VARCHAR AND c.season + c.episode IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT (c.season, c.episode)) = 1"""

    remaining_df = align_episodes(library.holding(masked_df), catalog).others
    aligned_col = F.col("aligned")

    predictions_df = remaining_df.select(
        "idepisode", F.array(decode_season(aligned_col), decode_episode(aligned_col))
    )
    predicted_by_id = dict(plain(predictions_df.collect()))
    ground_truth = plain(run_sql(sample_dir, with_shared_ctes(ground_truth_sql)))
    matches = [
        predicted_by_id[idepisode] == expected
        for idepisode, _, expected in ground_truth
    ]
    assert len(matches) > 1000 and sum(matches) / len(matches) > 0.98
    assert sum(matches) > sum(
        stored == expected for _, stored, expected in ground_truth
    )


def test_plan_includes_every_duplicate_of_misnumbered_episode(spark, tmp_path):
    tables = build_alignment_tables()
    misnumbered = next(row for row in tables["episodeview"] if row["c13"] == "104")
    tables["episodeview"] += [
        misnumbered | {"idepisode": idepisode} for idepisode in (901, 902)
    ]

    plan = repairs.episode_renumbering_plan(spark, write_tables(tmp_path, **tables))

    assert sorted(row.idepisode for row in plan.filter("series_id = 1").collect()) == [
        3,
        901,
        902,
    ]


def test_match_on_stored_number_and_one_field_outranks_single_field_match(
    spark, tmp_path
):
    tables = build_alignment_tables()
    first, _, third, fourth = tables["catalog_episodes"][:4]
    first["episode_name"], fourth["first_aired"] = None, third["first_aired"]
    episode_metadata = [
        (1, "Part 2", first["first_aired"]),  # The name alone would match episode 2.
        (2, "Part 2", first["first_aired"]),  # The date alone would match episode 1.
        (3, "Part 4", third["first_aired"]),  # Both name and date match episode 4.
    ]
    tables["episodeview"] = [
        {
            "idepisode": n,
            "idseason": 1,
            "c12": "1",
            "c13": str(n),
            "c00": name,
            "c05": str(first_aired),
        }
        for n, name, first_aired in episode_metadata
    ]

    plan = repairs.episode_renumbering_plan(spark, write_tables(tmp_path, **tables))

    assert plan.select("idepisode", "episode").collect() == [(3, 4)]


def test_renumbering_is_idempotent(spark, data_dir, tmp_path):
    plan = repairs.episode_renumbering_plan(spark, data_dir).collect()
    updates = {
        row.idepisode: {"c12": str(row.season), "c13": str(row.episode)} for row in plan
    }
    tables = {name: read_rows(data_dir, name) for name in TABLE_COLUMNS}
    tables["episodeview"] = [
        row | updates.get(row["idepisode"], {}) for row in tables["episodeview"]
    ]

    second_plan = repairs.episode_renumbering_plan(
        spark, write_tables(tmp_path, **tables)
    )

    assert len(plan) == len(updates) > 0 and second_plan.isEmpty()


def test_correctly_numbered_episodes_are_aggregated(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    already_aligned_df, remaining_df = align_episodes(
        tables.library(), tables.catalog()
    )

    assert (
        already_aligned_df.count() + remaining_df.count()
        < 0.3 * tables.library().episodes.count()
    )
