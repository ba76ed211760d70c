"""Queries for expected runs and other models, with the standard holdout: train through 2025, test on 2026."""

from pyspark.sql import DataFrame, SparkSession

from scorebox import schemas
from scorebox.models import (
    baselines,
    expected_runs,
    features,
    intervals,
    player_quality,
    rankings,
    ratings,
    remaining_runs,
    strengths,
    win_probability,
)
from scorebox.plans import export
from scorebox.queries.sql import DELIVERY_KEY, DELIVERIES_JOIN_MATCHES, states, total
from scorebox.sources.dataset import Dataset
from scorebox.sources.scratch import new_scratch_path


def ball_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return features describing the innings state before each legal ball."""
    data = Dataset(spark, folder)
    return features.ball_features(data.deliveries, data.matches)


BALL_FEATURES_SQL = f"""
WITH {states(DELIVERIES_JOIN_MATCHES)}
SELECT {DELIVERY_KEY}, wickets_down, balls_before, season, runs_batter, runs_total FROM states WHERE is_legal = 1
"""


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict runs for each holdout ball with two baselines: the global mean and the mean per innings and over."""
    data = Dataset(spark, folder)
    return baselines.baseline_predictions(data.deliveries, data.matches)


BASELINE_PREDICTIONS_SQL = f"""
SELECT {DELIVERY_KEY}, runs_total, avg(known) OVER () AS p_constant,
       coalesce(avg(known) OVER (PARTITION BY innings, over_no), p_constant) AS p_by_over
FROM (SELECT *, if(season <= 2025, runs_total, NULL) AS known FROM {DELIVERIES_JOIN_MATCHES})
WHERE is_legal = 1 QUALIFY season = 2026
"""


def backtest_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each baseline's RMSE per season when trained on all earlier seasons."""
    data = Dataset(spark, folder)
    return baselines.backtest_baselines(data.deliveries, data.matches)


BACKTEST_SQL = f"""
WITH balls AS (FROM {DELIVERIES_JOIN_MATCHES} WHERE is_legal = 1), training AS (
    SELECT tested.season, innings, over_no, runs_total
    FROM (SELECT DISTINCT season FROM balls) AS tested JOIN balls ON balls.season < tested.season
)
SELECT season, train_balls, count(*) AS test_balls, sqrt(favg((runs_total - constant) ** 2)) AS rmse_constant,
       sqrt(favg((runs_total - coalesce(by_over, constant)) ** 2)) AS rmse_by_over
FROM balls
JOIN (SELECT season, count(*) AS train_balls, avg(runs_total) AS constant FROM training GROUP BY ALL) USING (season)
LEFT JOIN (SELECT season, innings, over_no, avg(runs_total) AS by_over FROM training GROUP BY ALL)
    USING (season, innings, over_no)
GROUP BY ALL
"""


def evaluate_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return evaluation metrics for the boosted tree model and both baselines on the holdout season."""
    data = Dataset(spark, folder)
    return expected_runs.evaluate(data.deliveries, data.matches)


def expected_runs_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted tree model's prediction for each legal ball in the holdout season."""
    data = Dataset(spark, folder)
    return expected_runs.holdout_predictions(data.deliveries, data.matches)


def score_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-sample predictions of total runs and runs off the bat for each legal ball."""
    return expected_runs.score_balls(Dataset(spark, folder).deliveries).select(
        *schemas.DELIVERY_KEY,
        *features.PROGRESS_COLUMNS,
        "batter_id",
        "bowler_id",
        "runs_total",
        "runs_batter",
        "exp_total",
        "exp_bat",
    )


def export_player_rankings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank batters and bowlers against the model and export both rankings to `output` (default: a scratch path)."""
    return export.export_player_rankings(
        Dataset(spark, folder).deliveries, output or new_scratch_path(spark, "rankings")
    )


def top_vs_over_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten batters and top ten bowlers relative to the mean runs per innings and over."""
    return rankings.top_against_over_means(Dataset(spark, folder).deliveries)


TOP_VS_OVER_BASELINE_SQL = f"""
WITH sides AS (
    SELECT unnest(['batter', 'bowler']) AS role, unnest([batter_id, bowler_id]) AS player_id,
           unnest([batter, bowler]) AS name, unnest([runs_batter, runs_total]) AS label, innings, over_no
    FROM raw_deliveries WHERE is_legal = 1
), players AS (
    SELECT role, player_id, min(name) AS player, count(*) AS balls, {total("label")} AS runs, fsum(par) AS expected,
           round_even(round(if(role = 'batter', 10, -10) * (runs - expected), 7), 0) AS tenths
    FROM (SELECT *, avg(label) OVER (PARTITION BY role, innings, over_no) AS par FROM sides)
    WHERE player_id IS NOT NULL GROUP BY role, player_id HAVING balls >= 200
)
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY per_100_balls DESC, player_id))::INT AS place,
       * EXCLUDE (role, tenths)
FROM (SELECT *, tenths / 10 AS margin, round_even(100 * tenths / balls, 0) / 10 AS per_100_balls FROM players)
QUALIFY place <= 10
"""


def expected_runs_with_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict runs for the holdout season, adding batter and bowler quality features from earlier seasons."""
    data = Dataset(spark, folder)
    return player_quality.predict_with_quality(data.deliveries, data.matches)


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the chasing team's win probability before each legal ball of the holdout season's chases."""
    data = Dataset(spark, folder)
    return win_probability.chase_win_probability(data.deliveries, data.matches)


def expected_remaining_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the remaining runs in a first innings by balls bowled and wickets down."""
    return remaining_runs.expected_remaining_runs(Dataset(spark, folder).deliveries)


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit batter and bowler ratings jointly, so that each rating is adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(Dataset(spark, folder).deliveries)


def team_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Bradley-Terry team strengths from head-to-head results."""
    return strengths.team_strengths(Dataset(spark, folder).matches)


TEAM_STRENGTHS_SQL = """
WITH RECURSIVE games AS (
    SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner
    FROM raw_matches WHERE team1 <> team2 AND (winner = team1 OR winner = team2)
), steps AS (
    SELECT 0 AS step, team, count(*) AS matches, count(*) FILTER (winner = team) AS wins, 1::DOUBLE AS strength
    FROM games GROUP BY team
    UNION ALL
    SELECT own.step + 1, own.team, own.matches, own.wins,
           (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + theirs.strength)))
    FROM games JOIN steps AS own ON own.team = games.team JOIN steps AS theirs ON theirs.team = games.opponent
    WHERE own.step < 20 GROUP BY own.step, own.team, own.matches, own.wins, own.strength
)
SELECT team, matches, wins, strength FROM steps WHERE step = 20
"""


def strike_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each qualifying batter's strike rate."""
    return intervals.strike_rate_intervals(Dataset(spark, folder).deliveries)
