"""Test sketch estimates and bootstrap intervals against exact results or much larger simulations."""

from functools import partial

import numpy as np
import pytest

from scorebox.models.intervals import strike_rate_intervals
from scorebox.queries import analysis, modelling, sql
from scorebox.sources.dataset import Dataset
from tests.builders import make_deliveries_df, delivery
from tests.compare import to_sorted_tuples, rows_of, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sorted_rows(query: str, folder) -> list[tuple]:
    return to_sorted_tuples(row.values() for row in run_sql(query, folder).to_pylist())


def test_approx_distinct_players_within_tolerance(spark, folder):
    exact_counts_sql = f"""
        SELECT season, count(*), count(DISTINCT batter_id), count(DISTINCT bowler_id),
               count(DISTINCT [batter_id, bowler_id]) FILTER (batter_id || bowler_id IS NOT NULL)
        FROM {sql.DELIVERIES_JOIN_MATCHES} GROUP BY ROLLUP (season)
    """
    approx = partial(pytest.approx, rel=0.03, abs=1)
    expected = [
        (season, deliveries, *map(approx, counts))
        for season, deliveries, *counts in fetch_sorted_rows(exact_counts_sql, folder)
    ]
    assert rows_of(analysis.approx_distinct_players(spark, folder)) == expected


def test_approx_par_scores_within_rank_tolerance(spark, folder):
    innings_totals_sql = f"""
        SELECT venue, innings, list(runs)
        FROM (SELECT venue, match_id, innings, sum(runs_total)::INT AS runs FROM {sql.DELIVERIES_JOIN_MATCHES} GROUP BY ALL)
        WHERE innings <= 2 GROUP BY ALL
    """
    estimates = rows_of(analysis.approx_par_scores(spark, folder))
    for (venue, innings, totals), estimate in zip(
        fetch_sorted_rows(innings_totals_sql, folder), estimates, strict=True
    ):
        assert estimate[:3] == (venue, innings, len(totals))
        for quantile, value in zip((0.1, 0.5, 0.9), estimate[3:], strict=True):
            assert value in totals
            assert (
                np.mean(np.array(totals) < value) - 0.01
                <= quantile
                <= np.mean(np.array(totals) <= value) + 0.01
            )


def test_strike_rate_intervals_match_reference_bootstrap(spark, folder):
    careers_sql = f"""
        SELECT batter_id, list(runs), list(balls)
        FROM (
            SELECT batter_id, match_id, sum(runs_batter)::INT AS runs, {sql.BALLS_FACED} AS balls
            FROM raw_deliveries GROUP BY ALL
        )
        WHERE batter_id IS NOT NULL AND balls > 0 GROUP BY ALL HAVING sum(balls) >= 300
    """
    intervals = rows_of(modelling.strike_rate_intervals(spark, folder))
    assert intervals == rows_of(
        strike_rate_intervals(Dataset(spark, folder).deliveries.repartition(5))
    )
    rng = np.random.default_rng(1)
    for (batter_id, runs, balls), (*stats, low, high) in zip(
        fetch_sorted_rows(careers_sql, folder), intervals, strict=True
    ):
        assert stats == [
            batter_id,
            len(runs),
            sum(balls),
            sum(runs),
            pytest.approx(100 * sum(runs) / sum(balls)),
        ]
        sample_indices = rng.integers(len(runs), size=(20_000, len(runs)))
        rates = 100 * (
            np.take(runs, sample_indices).sum(axis=1)
            / np.take(balls, sample_indices).sum(axis=1)
        )
        bounds = np.quantile(rates, [0.005, 0.06, 0.94, 0.995])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_large_sample_interval_matches_normal_approximation(spark):
    deliveries = [delivery(runs=2 * (i % 2), match_id=str(i)) for i in range(10_000)]
    (interval,) = rows_of(
        strike_rate_intervals(make_deliveries_df(spark, *deliveries)),
        "sr_low",
        "sr_high",
    )
    assert interval == pytest.approx((100 - 1.96, 100 + 1.96), abs=0.3)
