"""Tests for model output rows, holdout metrics and label leakage."""

from datetime import date
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from seasongap.dates import SNAPSHOT_DATE
from seasongap.models.air_dates import air_date_estimate
from seasongap.models.gap_forecast import gap_fill_forecast
from seasongap.models.gap_patterns import (
    SHARE_COLUMNS,
    cluster_gap_patterns,
    gap_pattern_clusters,
)
from seasongap.models.season_length import season_length_estimate
from seasongap.models.series_linker import show_series_linker
from seasongap.sources.store import read_published
from seasongap.statements import with_shared_ctes
from tests.support import TABLE_COLUMNS, bag, plain, read_rows, run_sql, write_tables

# Each query returns the expected leading columns of a model's output, then the ground-truth label.
GROUND_TRUTH_QUERIES = {
    show_series_linker: """
        SELECT idshow, series_id IN (SELECT series_id FROM catalog_series) IS TRUE AS linked,
               series_id
        FROM shows WHERE NOT linked OR idshow % 5 = 0""",
    season_length_estimate: """
        SELECT series_id, season, count(DISTINCT episode), aired_count IS NOT NULL, aired_count
        FROM held LEFT JOIN (FROM run_aired WHERE run = 'snapshot') USING (series_id, season)
        WHERE series_id > 0 AND season <> 0 AND (aired_count IS NULL OR series_id % 5 = 0)
        GROUP BY ALL""",
    air_date_estimate: """
        SELECT entry_id, first_aired IS NOT NULL, first_aired FROM english
        WHERE season <> 0 AND episode IS NOT NULL AND (first_aired IS NULL OR entry_id % 10 = 0)""",
    gap_fill_forecast: """
        SELECT DISTINCT series_id, season, episode, series_id % 5 = 0, change_id IS NOT NULL, NULL
        FROM collected
        LEFT JOIN (FROM named_changes WHERE change_kind <> 'remove')
          USING (series_id, season, episode)
        WHERE NOT owned""",
    gap_pattern_clusters: """
        SELECT series_id, season, count(*) FILTER (episode < low) / count(*),
               count(*) FILTER (NOT owned AND episode BETWEEN low AND high) / count(*),
               count(*) FILTER (episode > high) / count(*), NULL
        FROM aired
        JOIN (SELECT series_id, season, min(episode) AS low, max(episode) AS high
              FROM aired WHERE owned GROUP BY ALL) USING (series_id, season)
        GROUP BY series_id, season HAVING NOT bool_and(owned)""",
}

ROW_VALIDATORS = {
    show_series_linker: lambda row: (
        row.confidence is None
        if row.predicted_series_id is None
        else 0 <= row.confidence <= 1
    ),
    season_length_estimate: lambda row: 0 <= row.estimated_aired < float("inf"),
    air_date_estimate: lambda row: row.likely_aired
    == (row.estimated_date < SNAPSHOT_DATE),
    gap_fill_forecast: lambda row: 0 <= row.fill_probability <= 1,
    gap_pattern_clusters: lambda row: row.cluster_no in range(4),
}


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def run_with_ground_truth(model, spark, data_dir, **options) -> list[tuple]:
    """Run the model, assert that it outputs the expected rows, and return (row, label) pairs."""
    ground_truth = sorted(
        plain(run_sql(data_dir, with_shared_ctes(GROUND_TRUTH_QUERIES[model])))
    )
    rows = sorted(model(spark, data_dir, **options).collect())
    assert plain(row[: len(ground_truth[0]) - 1] for row in rows) == [
        row[:-1] for row in ground_truth
    ]
    return [(row, expected[-1]) for row, expected in zip(rows, ground_truth)]


def read_quality_metrics(spark, output_dir):
    return read_published(spark, next(output_dir.glob("*/quality"))).first()


@pytest.mark.parametrize("model", GROUND_TRUTH_QUERIES)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, model):
    rows = [row for row, _ in run_with_ground_truth(model, spark, awkward_dir)]

    assert rows and all(map(ROW_VALIDATORS[model], rows))


def test_linker_meets_holdout_accuracy_threshold(spark, large_dir, tmp_path):
    rows = run_with_ground_truth(
        show_series_linker, spark, large_dir, output_dir=str(tmp_path)
    )

    accuracy = mean(
        row.predicted_series_id == label for row, label in rows if row.is_holdout
    )
    assert accuracy >= 0.95
    assert read_quality_metrics(spark, tmp_path).accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("years", [(1975, 2011), range(1975, 2020, 4)])
def test_premiere_date_disambiguates_series_with_same_title(
    spark, sample_dir, tmp_path, years
):
    def make_series(year: int) -> dict:
        seasons = [
            {"season": 1, "episodes": [{"episode": 1, "first_aired": f"{year}-01-01"}]}
        ]
        return {
            "series_id": year,
            "lang": "en",
            "series_name": "Quixotry",
            "seasons": seasons,
        }

    show = {"idshow": -1, "c00": "Quixotry", "c05": "2010-12-31"}
    data_dir = write_tables(
        tmp_path,
        tvshow=[*read_rows(sample_dir, "tvshow"), show],
        catalog_series=[
            *read_rows(sample_dir, "catalog_series"),
            *map(make_series, years),
        ],
    )

    assert show_series_linker(spark, data_dir).where("idshow = -1").first()[2] == 2011


def test_season_length_uses_high_episode_numbers_unless_implausible(
    spark, sample_dir, tmp_path
):
    episodes = {-1: range(91, 101), -2: range(101, 111), -3: [*range(1, 11), 720]}
    extra_rows = {
        "tvshow": [{"idshow": n, "c12": str(-n)} for n in episodes],
        "seasons": [{"idseason": n, "idshow": n} for n in episodes],
        "episodeview": [
            {"idseason": n, "c12": "1", "c13": str(e)}
            for n in episodes
            for e in episodes[n]
        ],
    }
    tables = {
        name: read_rows(sample_dir, name) + extra_rows.get(name, [])
        for name in TABLE_COLUMNS
    }

    estimates_df = season_length_estimate(
        spark, write_tables(tmp_path, **tables)
    ).where("series_id <= 3")

    estimates = [row.estimated_aired for row in sorted(estimates_df.collect())]
    assert estimates == pytest.approx([100, 10, 11], abs=2)


def test_season_length_outperforms_episode_count_baseline(spark, large_dir, tmp_path):
    rows = run_with_ground_truth(
        season_length_estimate, spark, large_dir, output_dir=str(tmp_path)
    )

    mae = mean(
        abs(row.estimated_aired - label) for row, label in rows if row.is_holdout
    )
    baseline_mae = mean(
        abs(row.held_episodes - label) for row, label in rows if row.is_holdout
    )
    assert mae <= 0.8 * baseline_mae
    assert read_quality_metrics(spark, tmp_path).error == pytest.approx(mae)


def test_air_dates_are_mostly_within_three_days(spark, large_dir, tmp_path):
    rows = run_with_ground_truth(
        air_date_estimate, spark, large_dir, output_dir=str(tmp_path)
    )

    errors = [
        (row.estimated_date or date.min) - label
        for row, label in rows
        if row.is_holdout
    ]
    accuracy = mean(abs(error.days) <= 3 for error in errors)
    assert accuracy >= 0.9
    assert read_quality_metrics(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_gap_forecast_meets_roc_auc_threshold(spark, large_dir, tmp_path):
    rows = run_with_ground_truth(
        gap_fill_forecast, spark, large_dir, output_dir=str(tmp_path)
    )

    filled_scores, unfilled_scores = (
        [
            row.fill_probability
            for row, _ in rows
            if row.is_holdout and row.filled == outcome
        ]
        for outcome in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(filled_scores, unfilled_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.75
    assert read_quality_metrics(spark, tmp_path).roc_area == pytest.approx(
        roc_auc, abs=0.005
    )


def test_four_clusters_explain_most_of_the_variance(spark, large_dir):
    rows = run_with_ground_truth(gap_pattern_clusters, spark, large_dir)
    seasons = pd.DataFrame([row.asDict() for row, _ in rows])

    cluster_residuals = seasons[SHARE_COLUMNS] - seasons.groupby("cluster_no")[
        SHARE_COLUMNS
    ].transform("mean")
    overall_residuals = seasons[SHARE_COLUMNS] - seasons[SHARE_COLUMNS].mean()
    assert (cluster_residuals**2).sum().sum() <= 0.35 * (
        overall_residuals**2
    ).sum().sum()
    assert seasons.groupby(SHARE_COLUMNS)["cluster_no"].nunique().max() == 1


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    features_df = spark.createDataFrame([(0.0, 0.0, 0.5)] * 3, SHARE_COLUMNS)

    assert [row.cluster_no for row in cluster_gap_patterns(features_df).collect()] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("model", "table", "split", "tampering"),
    [
        (show_series_linker, "tvshow", ("idshow", 5), {"c12": "70001"}),
        (
            season_length_estimate,
            "catalog_episodes",
            ("series_id", 5),
            {"first_aired": None},
        ),
        (
            air_date_estimate,
            "catalog_episodes",
            ("entry_id", 10),
            {"first_aired": date.max},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, data_root, tmp_path, model, table, split, tampering
):
    original_dir = str(data_root / "sf0.001")
    tables = {name: read_rows(original_dir, name) for name in TABLE_COLUMNS}
    split_key, modulus = split
    tables[table] = [
        row if row[split_key] % modulus else row | tampering for row in tables[table]
    ]

    before, after = (
        bag(model(spark, input_dir).drop("is_holdout").collect())
        for input_dir in (original_dir, write_tables(tmp_path, **tables))
    )

    assert before and before == after
