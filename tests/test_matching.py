"""Tests comparing title matching and near-duplicate detection with brute-force all-pairs search."""

import re
import unicodedata
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pytest

from seasongap.operators.edit_join import (
    generate_candidate_pairs,
    join_by_edit_distance,
)
from seasongap.operators.near_duplicates import find_near_duplicate_shows
from seasongap.plans import shows
from seasongap.sources.tables import Tables
from seasongap.statements import load_statement, with_shared_ctes
from tests.shelf import SeasonSpec, build_sample_tables
from tests.support import bag, plain, read_rows, run_sql, write_tables


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def find_names_within_two_edits(title: str, names) -> dict[str, int]:
    candidates = (
        name for name in names if title and name and abs(len(name) - len(title)) <= 2
    )
    return {
        name: distance
        for name in candidates
        if (distance := edit_distance(title, name)) <= 2
    }


def query_unlinked_titles(data_dir: str) -> list[tuple]:
    sql = "SELECT idshow, title FROM shows ANTI JOIN catalog_series USING (series_id)"
    return plain(run_sql(data_dir, with_shared_ctes(sql)))


def index_series_by_name(data_dir: str, normalize) -> dict[str, set]:
    ids_by_name = {}
    for row in read_rows(data_dir, "catalog_series"):
        if name := normalize(row["series_name"]):
            ids_by_name.setdefault(name, set()).add(row["series_id"])
    return ids_by_name


def reduced(title: str | None) -> str:
    normalized = unicodedata.normalize(
        "NFKD", re.sub(r"\([0-9]{4}\) *\Z", "", title or "")
    )
    return "".join(
        char for char in normalized.lower() if char.isalpha() or char.isdecimal()
    )


def test_reject_remedies_selects_first_applicable_repair(spark, data_dir):
    def run_query(query: str) -> list[tuple]:
        return plain(run_sql(data_dir, with_shared_ctes(query)))

    ids_by_name = index_series_by_name(data_dir, reduced)
    redirects = dict(run_query("SELECT old_series_id, final_series_id FROM resolved"))
    fallbacks = {
        row[:2]: row[2:4]
        for row in run_query(load_statement("language_fallback_coverage"))
    }
    malformed_seasons = set(
        run_query("SELECT title, season_key FROM library WHERE episode IS NULL")
    )
    aired_counts_sql = """SELECT series_id, lang, season, count(*) FILTER (first_aired < '2020-06-01')
        FROM catalog_episodes GROUP BY ALL"""
    aired_counts = {row[:3]: row[3] for row in run_query(aired_counts_sql)}
    rejects_sql = """SELECT title, season_key, reason, local_count, series_id, season
        FROM verdicts WHERE reason IS NOT NULL"""
    expected = []
    for title, season_key, reason, local_count, series_id, season in run_query(
        rejects_sql
    ):
        matches = ids_by_name.get(reduced(title), ())
        repairs = {
            "redirect": (redirects.get(series_id), "en", season),
            "title_match": (min(matches) if len(matches) == 1 else None, "en", season),
            "other_language": (*fallbacks.get((title, season_key), ()), season),
        }
        applicable = (
            (remedy, *catalog_key[:2], aired_counts[catalog_key])
            for remedy, catalog_key in repairs.items()
            if reason in ("bad_series_id", "not_in_catalog")
            and catalog_key in aired_counts
            if local_count >= aired_counts[catalog_key]
            or (title, season_key) not in malformed_seasons
        )
        expected.append(
            (
                title,
                season_key,
                reason,
                local_count,
                *next(applicable, ("none", None, None, None)),
            )
        )

    assert bag(shows.reject_remedies(spark, data_dir).collect()) == bag(expected)


def test_exact_title_lookup_matches_brute_force(spark, data_dir):
    ids_by_name = index_series_by_name(data_dir, reduced)
    expected = []
    for idshow, title in query_unlinked_titles(data_dir):
        matches = ids_by_name.get(reduced(title), set())
        expected.append(
            (idshow, title, len(matches), min(matches) if len(matches) == 1 else None)
        )

    assert bag(shows.series_id_by_title(spark, data_dir).collect()) == bag(expected)


def test_fuzzy_title_lookup_matches_brute_force(spark, data_dir):
    def normalize(title):
        return (title or "").strip(" ").lower()

    ids_by_name = index_series_by_name(data_dir, normalize)
    expected = []
    for idshow, title in query_unlinked_titles(data_dir):
        if distances := find_names_within_two_edits(normalize(title), ids_by_name):
            min_distance = min(distances.values())
            closest_ids = set().union(
                *(
                    ids_by_name[name]
                    for name in distances
                    if distances[name] == min_distance
                )
            )
            expected.append((idshow, min(closest_ids), min_distance, len(closest_ids)))

    assert bag(shows.series_id_by_similar_title(spark, data_dir).collect()) == bag(
        expected
    )


def test_edit_distance_join_finds_all_matches_at_any_edit_position(spark):
    rng, alphabet = Random(0), "abé😀 "
    names = [
        "".join(rng.choices(alphabet, k=size)) for size in [*range(26), *range(8), 120]
    ]

    def mutate(text):
        index = rng.randint(0, len(text))
        return (
            text[:index]
            + rng.choice(["", "", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )

    titles = {mutate(mutate(name)) for name in names for _ in range(40)}
    titles |= {mutate(title) for title in sorted(titles)[::5]}

    pairs_df = join_by_edit_distance(
        spark.createDataFrame([(title,) for title in titles], "title STRING"),
        spark.createDataFrame([(name,) for name in names], "name STRING"),
    )

    expected = (
        (t, *match)
        for t in titles
        for match in find_names_within_two_edits(t, names).items()
    )
    assert bag(pairs_df.collect()) == bag(expected)


def test_candidate_generation_stays_selective_with_long_common_prefix(spark):
    rng = Random(0)

    def make_prefixed_table(column: str) -> pa.Table:
        serials = {
            "".join(rng.choices("0123456789", k=rng.randint(7, 8))) for _ in range(1500)
        }
        return pa.table(
            {column: [f"daily bulletin no. {serial}" for serial in sorted(serials)]}
        )

    tables = make_prefixed_table("title"), make_prefixed_table("name")
    titles_df, names_df = map(spark.createDataFrame, tables)
    all_pairs = duckdb.from_arrow(tables[0]).cross(duckdb.from_arrow(tables[1]))
    expected = (
        all_pairs.select("*, levenshtein(title, name) AS n").filter("n <= 2").fetchall()
    )

    assert expected and bag(
        join_by_edit_distance(titles_df, names_df).collect()
    ) == bag(expected)
    assert (
        generate_candidate_pairs(titles_df, names_df).distinct().count()
        < 0.01 * 1500**2
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicates_match_brute_force(spark, tmp_path, threshold):
    rng = Random(0)
    originals = [
        [(f"Story {size}", str(n)) for n in range(size)]
        for size in (1, 2, 4, 9, 14, 150)
    ]
    show_episodes = [
        [
            ("Pilot", "1"),
            *rng.sample(episodes, len(episodes) - rng.randint(0, len(episodes) // 4)),
        ]
        for episodes in originals
        for _ in range(7)
    ]
    show_episodes += [
        [("a:b", "c"), ("d", "e"), ("f", "g")],
        [("a", "b:c"), ("d", "e"), ("f", "g")],
    ]
    tables = build_sample_tables(
        [SeasonSpec(str(idshow), None, "1", []) for idshow in range(len(show_episodes))]
    )
    tables["episodeview"] = [
        {
            "idepisode": idshow * 1000 + index,
            "idseason": idshow,
            "c00": name,
            "c05": aired,
        }
        for idshow, episodes in enumerate(show_episodes)
        for index, (name, aired) in enumerate(
            [*episodes, episodes[0], (None, "1"), ("Extra", "")]
        )
    ]
    library = Tables(spark, write_tables(tmp_path, **tables)).library()

    result = find_near_duplicate_shows(library, threshold).collect()

    episode_sets = [
        (idshow, set(episodes))
        for idshow, episodes in enumerate(show_episodes)
        if len(episodes) >= 3
    ]
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(episode_sets, 2)
    ]
    assert bag(result) == bag(pair for pair in pairs if pair[2] >= threshold)
    assert {0.8, 1.0} <= {row.similarity for row in result}
