"""Win probability of the chasing team before each ball."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from scorebox.functions.rules import (
    BALLS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    holds,
    is_decided,
)
from scorebox.models.features import PROGRESS_COLUMNS, Holdout, legal_balls
from scorebox.models.fitted import Predictor
from scorebox.schemas import DELIVERY_KEY
from scorebox.sources.scratch import materialize

CHASE_STATE_COLUMNS = [*PROGRESS_COLUMNS, "runs_needed"]


def chase_targets(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `target`, `season` and `winner` of each decided match that has a first innings."""
    targets = (
        deliveries.filter(col("innings") == 1)
        .groupBy("match_id")
        .agg((F.sum("runs_total") + 1).alias("target"))
    )
    return targets.join(
        matches.filter(is_decided()).select("match_id", "season", "winner"), "match_id"
    )


def chase_balls(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each legal ball of the chases in `targets`, with the state before it and whether the batting team `won`."""
    balls = legal_balls(
        deliveries.filter(col("innings") == 2), targets, runs_before="runs_total"
    )
    runs_needed = (col("target") - col("runs_before")).cast("int")
    won = holds(col("batting_team") == col("winner"))
    return balls.select(
        *DELIVERY_KEY,
        *PROGRESS_COLUMNS,
        runs_needed.alias("runs_needed"),
        won.alias("won")
    )


def chase_win_probability(
    deliveries: DataFrame, matches: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Predict the `win_probability` before each ball of the test season's chases.

    The model is a logistic regression fitted to one weighted row per chase state in the training seasons. With no
    training data, the probability defaults to 0.5.
    """
    targets = materialize(chase_targets(deliveries, matches))
    by_state = chase_balls(deliveries, targets.filter(holdout.is_train())).groupBy(
        *CHASE_STATE_COLUMNS
    )
    train_df = materialize(
        by_state.agg(
            count("*").alias("balls"), avg(col("won").cast("int")).alias("label")
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="balls", regParam=0.01, tol=1e-3
    )
    features = _pressure_features()
    model = Predictor.fit(regression, list(features), train_df.withColumns(features))
    test_df = chase_balls(deliveries, targets.filter(holdout.is_test()))
    return (
        model.predict(test_df.withColumns(features), "win_probability")
        .drop(*features)
        .fillna(0.5, "win_probability")
    )


def _pressure_features() -> dict[str, Column]:
    """Build features scaled by the square root of the balls left, as the spread of remaining runs grows at that rate."""
    sqrt_balls_left = sqrt(greatest(BALLS_PER_INNINGS - col("balls_before"), lit(1)))
    wickets_left = greatest(WICKETS_PER_INNINGS - col("wickets_down"), lit(1))
    return {
        "shortfall": col("runs_needed") / sqrt_balls_left,
        "time_left": sqrt_balls_left,
        "wickets_lost": sqrt_balls_left * col("wickets_down"),
        "risk_of_collapse": sqrt_balls_left / wickets_left,
    }
