"""Tests comparing sketch- and sample-based estimates with exact results."""

import math
from statistics import mean

from seasongap.folders import materialize
from seasongap.operators.estimates import sample_incomplete_share
from seasongap.plans import reports, summaries
from seasongap.statements import with_shared_ctes
from tests.support import plain, run_sql


def exact(data_dir: str, sql: str) -> list[tuple]:
    return plain(run_sql(data_dir, with_shared_ctes(sql)))


def test_library_size_is_within_five_percent_in_every_month(spark, data_dir):
    monthly_counts = exact(
        data_dir,
        """
        WITH dated AS (
          SELECT *, date_trunc('month', dateadded)::DATE AS month
          FROM held WHERE series_id > 0 AND dateadded IS NOT NULL
        )
        SELECT m.month, count(*), count(DISTINCT (series_id, season, episode)),
               count(DISTINCT series_id)
        FROM (SELECT DISTINCT month FROM dated) m JOIN dated ON dated.month <= m.month
        GROUP BY ALL ORDER BY ALL
        """,
    )

    result = sorted(summaries.approx_library_size(spark, data_dir).collect())

    assert [row[:2] for row in result] == [expected[:2] for expected in monthly_counts]
    for row, expected in zip(result, monthly_counts):
        for estimate, exact_count in zip(row[2:], expected[2:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    yearly_delays = exact(
        data_dir,
        """
        SELECT year(first_aired), list(arrived - first_aired)
        FROM (SELECT series_id, season, episode, min(dateadded)::DATE AS arrived
              FROM held WHERE dateadded IS NOT NULL GROUP BY ALL)
        JOIN aired USING (series_id, season, episode)
        GROUP BY ALL ORDER BY 1
        """,
    )

    result = sorted(summaries.approx_acquisition_delay(spark, data_dir).collect())

    assert [row[:2] for row in result] == [
        (year, len(delays)) for year, delays in yearly_delays
    ]
    for row, (_, delays) in zip(result, yearly_delays):
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            assert value in delays
            assert mean(delay < value for delay in delays) <= quantile + 0.005
            assert mean(delay <= value for delay in delays) >= quantile - 0.005


def test_sample_covers_ten_percent_of_series_and_approximates_exact_share(
    spark, data_dir
):
    sql = "SELECT count(DISTINCT series_id), avg((local_count < aired_count)::INT) FROM coverage"
    [(series_count, exact_share)] = exact(data_dir, sql)

    [row] = summaries.sampled_incomplete_share(spark, data_dir).collect()

    assert row[:2] == (series_count, math.ceil(series_count / 10))
    assert abs(row.incomplete_share - exact_share) <= 1.5 / math.sqrt(
        row.sampled_series
    )


def test_sampling_is_deterministic_across_partition_counts(
    spark, sample_dir, many_partitions
):
    coverage_df = materialize(reports.season_coverage(spark, sample_dir))

    results = [
        sample_incomplete_share(coverage_df.repartition(count)).first()
        for count in (1, 5)
    ]

    assert results[0] == results[1]
