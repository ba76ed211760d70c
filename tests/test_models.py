"""Test model features against SQL, accuracy on holdout data, and solvers against direct solutions."""

import csv
from decimal import Decimal
from fractions import Fraction
from functools import cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when

from scorebox.models import expected_runs, player_quality, ratings, win_probability
from scorebox.models.features import STATE_COLUMNS, Holdout, legal_balls
from scorebox.models.fitted import Predictor
from scorebox.operators import skew
from scorebox.plans import export
from scorebox.queries import modelling, sql
from scorebox.schemas import DELIVERIES, DELIVERY_KEY
from scorebox.sources.dataset import Dataset
from tests.builders import (
    make_deliveries_df,
    delivery,
    legal_deliveries,
    match,
    make_matches_df,
    read_rows,
)
from tests.compare import assert_tables_equal, rows_of, run_sql

BALLS_SQL = f"WITH {sql.states('raw_deliveries')} FROM states WHERE is_legal = 1"
RUNS_PREDICTORS = [
    expected_runs.holdout_predictions,
    player_quality.predict_with_quality,
]
PREDICTORS = [*RUNS_PREDICTORS, win_probability.chase_win_probability]


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def baselines(sample_folder) -> pd.DataFrame:
    return run_sql(modelling.BASELINE_PREDICTIONS_SQL, sample_folder).to_pandas()


def rmse(labels, predictions) -> float:
    return float(
        np.sqrt(
            np.mean((np.asarray(labels, float) - np.asarray(predictions, float)) ** 2)
        )
    )


def test_holdout_split_requires_test_season_after_training_seasons():
    with pytest.raises(ValueError, match="2025"):
        Holdout(train_through=2025, test_season=2025)


def test_holdout_predictions_and_evaluation_metrics(spark, sample_folder, baselines):
    predictions = modelling.expected_runs_holdout(spark, sample_folder).toArrow()
    balls_sql = f"SELECT * EXCLUDE (season, runs_batter) FROM ({modelling.BALL_FEATURES_SQL}) WHERE season"
    assert_tables_equal(
        predictions.drop_columns("prediction"),
        run_sql(f"{balls_sql} = 2026", sample_folder),
    )

    labels = baselines["runs_total"]
    over_rmse = rmse(labels, baselines["p_by_over"])
    model_rmse = rmse(predictions["runs_total"], predictions["prediction"])
    assert model_rmse <= 1.003 * over_rmse
    assert modelling.evaluate_expected_runs(spark, sample_folder).first().asDict() == {
        "train_balls": run_sql(f"{balls_sql} <= 2025", sample_folder).num_rows,
        "test_balls": len(labels),
        "rmse_constant": round(rmse(labels, baselines["p_constant"]), 4),
        "rmse_by_over": round(over_rmse, 4),
        "r2_by_over": round(1 - over_rmse**2 / labels.var(ddof=0), 4),
        "rmse_model": round(model_rmse, 4),
        "r2_model": round(1 - model_rmse**2 / labels.var(ddof=0), 4),
    }


def test_boosting_does_not_stop_early_on_constant_labels(spark):
    predictor = expected_runs.fit_expected_runs(
        legal_balls(make_deliveries_df(spark, *legal_deliveries(60, runs=1)))
    )
    assert predictor.model.stages[-1].getNumTrees == 200


def test_predictions_track_batter_rates(spark):
    deliveries = [
        row
        for season in (2024, 2025, 2026)
        for runs in (2, 4, 6)
        for row in legal_deliveries(
            12, runs, match_id=f"{season} {runs}", batter_id=str(runs)
        )
    ]
    matches = [
        match(match_id, int(match_id[:4]))
        for match_id in {row["match_id"] for row in deliveries}
    ]
    tables = make_deliveries_df(spark, *deliveries), make_matches_df(spark, *matches)
    predictions = player_quality.predict_with_quality(*tables).collect()
    assert all(
        row.prediction == pytest.approx(row.batter_rate, abs=0.05)
        for row in predictions
    )


def test_training_on_weighted_states_matches_training_on_all_balls(
    spark, sample_folder, few_trees
):
    balls = legal_balls(Dataset(spark, sample_folder).deliveries).where("over_no < 2")
    state_predictor = expected_runs.fit_expected_runs(balls)
    params = {
        **expected_runs.GBT_PARAMS,
        "maxIter": state_predictor.model.stages[-1].getNumTrees,
    }
    gbt = GBTRegressor(
        labelCol="runs_total",
        minInstancesPerNode=expected_runs.MIN_BALLS_PER_LEAF,
        **params,
    )
    df = Predictor.fit(gbt, STATE_COLUMNS, balls).predict(
        state_predictor.predict(balls, "from_states"), "from_balls"
    )
    assert (
        df.agg(F.max(F.abs(col("from_states") - col("from_balls")))).first()[0] < 1e-9
    )


def test_scores_are_unbiased_and_beat_phase_mean_baseline(spark, sample_folder):
    scored = modelling.score_expected_runs(spark, sample_folder).toArrow()
    balls = run_sql(BALLS_SQL, sample_folder)
    assert_tables_equal(
        scored.drop_columns(["exp_total", "exp_bat"]),
        balls.select(scored.column_names[:-2]),
    )
    scored = scored.to_pandas()
    balls = balls.to_pandas()
    for column, label in expected_runs.PREDICTION_LABELS.items():
        assert scored[column].mean() == pytest.approx(scored[label].mean(), rel=1e-6)
        phase_means = balls.groupby("phase")[label].transform("mean")
        assert rmse(scored[label], scored[column]) <= rmse(balls[label], phase_means)
        assert scored.groupby(STATE_COLUMNS)[column].nunique().max() == 1


def test_player_rankings_and_csv_exports(
    request, spark, folder, sample_folder, tmp_path
):
    if folder != sample_folder:
        request.getfixturevalue("few_trees")
    (tmp_path / "bowler_runs_saved").mkdir()
    (tmp_path / "bowler_runs_saved" / "last week.csv").write_text(
        "bowler_id\nretired\n"
    )
    rankings = modelling.export_player_rankings(spark, folder, str(tmp_path))
    balls = run_sql(BALLS_SQL, folder).to_pandas()
    for role, label, sign in [
        ("batter", "runs_batter", 1),
        ("bowler", "runs_total", -1),
    ]:
        ranked = rankings.where(col("role") == role).orderBy("place").collect()
        balls["rough"] = balls.groupby(["over_no", "wickets_down"])[label].transform(
            "mean"
        )
        players = balls.groupby(f"{role}_id").agg(
            balls=(label, "size"), runs=(label, "sum"), rough=("rough", "sum")
        )
        assert sorted(row.player_id for row in ranked) == sorted(
            players.index[players["balls"] >= 200]
        )
        assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
        assert [row.per_100_balls for row in ranked] == sorted(
            (row.per_100_balls for row in ranked), reverse=True
        )
        for row in ranked:
            assert tuple(players.loc[row.player_id]) == (
                row.balls,
                row.runs,
                pytest.approx(row.expected, rel=0.09),
            )
            margin = round(Decimal(sign * (row.runs - row.expected)), 1)
            assert row.margin == float(margin)
            assert row.per_100_balls == float(
                round(100 * Fraction(margin) / row.balls, 1)
            )

        export_name, margin_column = export.EXPORTS[role]
        part_files = sorted(Path(tmp_path, export_name).glob("*.csv"))
        exported = [
            row
            for file in part_files
            for row in csv.DictReader(file.read_text("utf-8").splitlines())
        ]
        assert list(exported[0]) == [
            f"{role}_id",
            role,
            "balls",
            "runs",
            "expected",
            margin_column,
            "per_100_balls",
        ]
        assert [row[f"{role}_id"] for row in exported] == [
            row.player_id for row in ranked
        ]
        assert [row[role] for row in exported] == [row.player or "" for row in ranked]
        assert export.get_top_rankings(rankings).where(
            col("role") == role
        ).count() == min(10, len(ranked))
    assert list(tmp_path.glob("_replaced/bowler_runs_saved-*/last week.csv"))


def test_export_preserves_special_characters_in_names(spark, tmp_path, few_trees):
    name = ' d\'Öz, "Jr."\\ \n'
    deliveries = make_deliveries_df(spark, *legal_deliveries(3, batter=name))
    export.export_player_rankings(deliveries, str(tmp_path), min_balls=1)
    (part_file,) = Path(tmp_path, "batter_runs_above_expected").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert [row["batter"] for row in csv.DictReader(csv_file)] == [name]


def test_player_quality_uses_only_prior_seasons(spark, folder, sample_folder):
    predictions = modelling.expected_runs_with_quality(spark, folder).toArrow()
    lookback = "ORDER BY season RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_sql = f"""
        WITH {sql.states(sql.DELIVERIES_JOIN_MATCHES)}
        SELECT {sql.DELIVERY_KEY}, wickets_down, balls_before,
               avg(runs_batter) FILTER (batter_id IS NOT NULL) OVER (PARTITION BY batter_id {lookback}) AS batter_rate,
               avg(runs_total) FILTER (bowler_id IS NOT NULL) OVER (PARTITION BY bowler_id {lookback}) AS bowler_rate,
               runs_total
        FROM states WHERE is_legal = 1 QUALIFY season = 2026
    """
    assert_tables_equal(
        predictions.drop_columns("prediction"), run_sql(expected_sql, folder)
    )
    baselines = run_sql(modelling.BASELINE_PREDICTIONS_SQL, folder)
    # Runs in the edge-case dataset are sampled independently of the players, so player features add no signal there.
    max_rmse = rmse(baselines["runs_total"], baselines["p_by_over"]) * (
        1 if folder == sample_folder else 1.003
    )
    assert rmse(predictions["runs_total"], predictions["prediction"]) < max_rmse


CHASE_BALLS_SQL = f"""
    WITH {sql.states(sql.DELIVERIES_JOIN_MATCHES)}
    SELECT {sql.DELIVERY_KEY}, wickets_down, balls_before, (target - runs_before)::INT AS runs_needed,
           (batting_team = winner) IS TRUE AS won
    FROM states
    JOIN (SELECT match_id, sum(runs_total) + 1 AS target FROM states WHERE innings = 1 GROUP BY ALL) USING (match_id)
    WHERE innings = 2 AND is_legal = 1 AND winner IS NOT NULL AND season
"""


def test_win_probability(spark, folder, sample_folder):
    predictions = modelling.chase_win_probability(spark, folder).toArrow()
    assert_tables_equal(
        predictions.drop_columns("win_probability"),
        run_sql(f"{CHASE_BALLS_SQL} = 2026", folder),
    )
    predictions = predictions.to_pandas()
    assert predictions["win_probability"].between(0, 1).all()
    assert (
        predictions.groupby(win_probability.CHASE_STATE_COLUMNS)["win_probability"]
        .nunique()
        .max()
        == 1
    )
    if folder == sample_folder:
        train_win_rate = (
            run_sql(f"{CHASE_BALLS_SQL} <= 2025", folder).to_pandas()["won"].mean()
        )
        brier_score = rmse(predictions["won"], predictions["win_probability"]) ** 2
        assert brier_score <= 0.85 * rmse(predictions["won"], train_win_rate) ** 2


@pytest.mark.parametrize("predict", PREDICTORS)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_folder, predict, few_trees
):
    dataset = Dataset(spark, awkward_folder)
    deliveries, matches = dataset.deliveries, dataset.matches
    is_holdout = col("match_id").isin(
        *(row.match_id for row in matches.where("season > 2025").collect())
    )
    if predict is win_probability.chase_win_probability:
        matches = matches.withColumn(
            "winner", when(is_holdout, upper("winner")).otherwise(col("winner"))
        )
    else:
        altered_labels = {
            name: when(is_holdout, 6).otherwise(col(name))
            for name in ("runs_batter", "runs_total")
        }
        deliveries = deliveries.withColumns(altered_labels)
    original_df = predict(dataset.deliveries, dataset.matches)
    altered_df = predict(deliveries, matches)
    columns = [*DELIVERY_KEY, original_df.columns[-1]]
    assert_tables_equal(
        original_df.select(*columns).toArrow(), altered_df.select(*columns).toArrow()
    )


@pytest.mark.parametrize("predict", RUNS_PREDICTORS)
def test_predictions_are_null_without_training_data(spark, predict):
    predictions = predict(
        make_deliveries_df(spark, *legal_deliveries(2)),
        make_matches_df(spark, match(season=2026)),
    )
    assert rows_of(predictions, "prediction") == [(None,), (None,)]


def test_win_probability_defaults_to_half_without_training_data(spark):
    deliveries = make_deliveries_df(spark, delivery(runs=6), delivery(innings=2))
    predictions = win_probability.chase_win_probability(
        deliveries, make_matches_df(spark, match(season=2026))
    )
    assert rows_of(predictions, "runs_needed", "win_probability") == [(7, 0.5)]


@pytest.mark.parametrize("predict", PREDICTORS)
def test_trains_on_single_match_with_constant_labels(spark, predict, few_trees):
    rows = [
        delivery(runs=1, match_id=match_id, innings=innings)
        for match_id in ("m1", "m2")
        for innings in (1, 2)
    ]
    scored_df = predict(
        make_deliveries_df(spark, *rows),
        make_matches_df(spark, match("m1"), match("m2", 2026)),
    )
    predictions = [row[-1] for row in scored_df.collect()]
    assert predictions and all(
        prediction == pytest.approx(1, abs=0.01) for prediction in predictions
    )


def test_remaining_runs_match_recursive_solution(spark, folder):
    first_innings, transitions = {}, {}
    for row in sorted(
        read_rows(folder, DELIVERIES),
        key=lambda row: (row["over_no"], row["ball_in_over"]),
    ):
        if row["innings"] == 1:
            first_innings.setdefault(row["match_id"], []).append(row)
    for rows in first_innings.values():
        states, state_runs, wickets = [], [], 0
        for row in rows:
            if row["is_legal"]:
                states.append((len(states), wickets))
                state_runs.append(0)
            if state_runs:
                state_runs[-1] += row["runs_total"]
            wickets += row["is_wicket"]
        for state, runs, next_state in zip(states, state_runs, [*states[1:], None]):
            transitions.setdefault(state, []).append((runs, next_state))

    @cache
    def get_remaining_runs(state) -> float:
        return (
            np.mean(
                [
                    runs + get_remaining_runs(next_state)
                    for runs, next_state in transitions[state]
                ]
            )
            if state
            else 0
        )

    approx = partial(pytest.approx, rel=1e-11)
    expected = [
        (*state, len(transitions[state]), approx(get_remaining_runs(state)))
        for state in sorted(transitions)
    ]
    assert rows_of(modelling.expected_remaining_runs(spark, folder)) == expected


def ratings_by_direct_solution(folder) -> list[tuple]:
    balls = run_sql(
        "FROM raw_deliveries WHERE is_legal = 1 AND batter_id || bowler_id IS NOT NULL",
        folder,
    ).to_pandas()
    residuals = (
        balls["runs_batter"] - balls.groupby("phase")["runs_batter"].transform("mean")
    ).to_numpy()
    players = sorted(
        {
            (role, player)
            for role in ("batter", "bowler")
            for player in balls[f"{role}_id"]
        }
    )
    index = {player: i for i, player in enumerate(players)}
    role_indices = [
        np.array([index[role, player] for player in balls[f"{role}_id"]])
        for role in ("batter", "bowler")
    ]
    gram = np.zeros((len(players), len(players)))
    rhs = np.zeros(len(players))
    for row_indices in role_indices:
        np.add.at(rhs, row_indices, residuals)
        for col_indices in role_indices:
            np.add.at(gram, (row_indices, col_indices), 1)
    solution = 100 * (
        balls["runs_batter"].mean()
        + np.linalg.solve(gram + 200 * np.eye(len(players)), rhs)
    )
    approx = partial(pytest.approx, abs=1e-7)
    return [(*player, gram[i, i], approx(solution[i])) for player, i in index.items()]


def test_ratings_converge_to_direct_solution(spark, sample_folder):
    ratings_df = modelling.opponent_adjusted_ratings(spark, sample_folder)
    assert rows_of(ratings_df) == ratings_by_direct_solution(sample_folder)


def test_ratings_converge_to_direct_solution_when_hot_keys_are_salted(
    uncoalesced, awkward_folder, monkeypatch
):
    monkeypatch.setattr(ratings, "MAX_BROADCAST_PLAYERS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    ratings_df = ratings.opponent_adjusted_ratings(
        Dataset(uncoalesced, awkward_folder).deliveries
    )
    assert rows_of(ratings_df) == ratings_by_direct_solution(awkward_folder)
