"""Expected runs per legal ball, modelled with gradient-boosted trees on the innings state.

Balls in the same state have identical features, and squared error depends only on their count and mean, so the trees
are fitted to one weighted row per state. This gives the same splits and leaves as training on individual balls, but
scans the deliveries once instead of several times per tree, and the game allows only a few thousand states.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, zeroifnull

from scorebox.functions.measures import alias_columns
from scorebox.models.baselines import (
    mean_runs,
    mean_squared_error,
    moments,
    with_baselines,
)
from scorebox.models.features import (
    PROGRESS_COLUMNS,
    STATE_COLUMNS,
    Holdout,
    ball_features,
    legal_balls,
)
from scorebox.models.fitted import Predictor
from scorebox.schemas import DELIVERY_KEY
from scorebox.session import run_concurrently
from scorebox.sources.scratch import materialize

# Hyperparameters: tree depth, learning rate, number of trees, seed, and bins per feature.
GBT_PARAMS = dict(maxDepth=3, stepSize=0.05, maxIter=200, seed=0, maxBins=255)
MIN_BALLS_PER_LEAF = 20

PREDICTION_LABELS = {"exp_total": "runs_total", "exp_bat": "runs_batter"}


def compute_state_means(balls: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build the training set: one row per state, with the number of `balls` and the mean of each label."""
    means = {label: avg(label) for label in labels}
    return materialize(
        balls.groupBy(*STATE_COLUMNS)
        .agg(count("*").alias("balls"), *alias_columns(means))
        .orderBy(*STATE_COLUMNS)
    )


def fit_trees(states: DataFrame, label: str) -> Predictor:
    """Fit gradient-boosted trees with squared-error loss to the output of `compute_state_means`."""
    total_balls = states.agg(F.sum("balls")).first()[0] or 1
    min_leaf_fraction = min(MIN_BALLS_PER_LEAF / total_balls, 0.49)
    gbt = GBTRegressor(
        labelCol=label,
        weightCol="balls",
        minWeightFractionPerNode=min_leaf_fraction,
        **GBT_PARAMS,
    )
    return Predictor.fit(gbt, STATE_COLUMNS, states)


def fit_expected_runs(balls: DataFrame, label: str = "runs_total") -> Predictor:
    """Fit the model for one label on legal balls with their state columns."""
    return fit_trees(compute_state_means(balls, [label]), label)


def holdout_predictions(
    deliveries: DataFrame, matches: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return the model's `prediction` for every legal ball of the test season."""
    model = fit_expected_runs(
        ball_features(deliveries, matches.filter(holdout.is_train()))
    )
    test_df = ball_features(deliveries, matches.filter(holdout.is_test()))
    return model.predict(
        test_df.select(*DELIVERY_KEY, *PROGRESS_COLUMNS, "runs_total"), "prediction"
    )


def score_balls(deliveries: DataFrame) -> DataFrame:
    """Return every legal ball with `exp_total` and `exp_bat`. These are in-sample estimates, not forecasts."""
    balls = legal_balls(deliveries)
    states = compute_state_means(balls, list(PREDICTION_LABELS.values()))
    fit_tasks = {
        column: partial(fit_trees, states, label)
        for column, label in PREDICTION_LABELS.items()
    }
    for column, model in run_concurrently(deliveries.sparkSession, fit_tasks).items():
        states = model.predict(states, column)
    return balls.join(
        materialize(states.select(*STATE_COLUMNS, *PREDICTION_LABELS)), STATE_COLUMNS
    )


def evaluate(
    deliveries: DataFrame, matches: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return one row of test-season metrics for both baselines and the model, rounded to four decimal places."""
    balls = ball_features(
        deliveries, matches.filter(holdout.is_train() | holdout.is_test())
    )
    states = materialize(
        balls.groupBy(holdout.is_test().alias("is_test"), *STATE_COLUMNS).agg(
            *alias_columns(moments())
        )
    )
    train_df = states.filter(~col("is_test"))
    test_df = states.filter(col("is_test"))
    model = fit_trees(
        train_df.withColumn("runs_total", col("runs") / col("balls")), "runs_total"
    )

    def rmse(predictor: str) -> Column:
        return F.round(sqrt(mean_squared_error(f"p_{predictor}")), 4).alias(
            f"rmse_{predictor}"
        )

    def r_squared(predictor: str) -> Column:
        variance = F.sum("squares") / F.sum("balls") - mean_runs() ** 2
        return F.round(
            1 - try_divide(mean_squared_error(f"p_{predictor}"), variance), 4
        ).alias(f"r2_{predictor}")

    ball_count = zeroifnull(F.sum("balls"))
    metrics = model.predict(with_baselines(test_df, train_df), "p_model").agg(
        ball_count.alias("test_balls"),
        rmse("constant"),
        rmse("by_over"),
        r_squared("by_over"),
        rmse("model"),
        r_squared("model"),
    )
    return metrics.select(train_df.agg(ball_count).scalar().alias("train_balls"), "*")
