"""Expected-runs model with batter and bowler quality features computed from prior seasons only."""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from scorebox.functions.measures import alias_columns
from scorebox.functions.rules import is_legal_ball
from scorebox.models.baselines import OVER_KEY, moments, with_baselines
from scorebox.models.features import (
    PROGRESS_COLUMNS,
    STATE_COLUMNS,
    Holdout,
    legal_balls,
)
from scorebox.models.fitted import Predictor
from scorebox.operators.skew import find_hot_keys, salted_join
from scorebox.operators.totals import aggregate_by_season
from scorebox.schemas import DELIVERY_KEY
from scorebox.session import run_concurrently
from scorebox.sources.scratch import materialize

_LABEL_BY_ROLE = {"batter": "runs_batter", "bowler": "runs_total"}


def compute_prior_season_rates(
    deliveries: DataFrame, matches: DataFrame, role: str
) -> DataFrame:
    """Return legal `balls` per player and season for `role`, with the runs per ball across all prior seasons."""
    id_column = f"{role}_id"
    totals = aggregate_by_season(
        deliveries.filter(is_legal_ball()),
        matches,
        [id_column],
        moments(_LABEL_BY_ROLE[role]),
    )
    prior_seasons = (
        Window.partitionBy(id_column)
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.sum("runs").over(prior_seasons) / F.sum("balls").over(prior_seasons)
    return totals.select(id_column, "season", "balls", rate.alias(f"{role}_rate"))


def predict_with_quality(
    deliveries: DataFrame, matches: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return each legal ball of the test season with its `batter_rate`, `bowler_rate` and `prediction`.

    The model is a ridge regression with innings and over target-encoded by their mean in the training seasons. It
    uses the normal equation solver, which needs a single pass over the training data.
    """
    write_tasks = {
        f"{role}_id": partial(
            materialize, compute_prior_season_rates(deliveries, matches, role)
        )
        for role in _LABEL_BY_ROLE
    }
    rates_by_id_column = run_concurrently(deliveries.sparkSession, write_tasks)
    quality_features = _quality_features()

    def build_features(season_filter: Column) -> DataFrame:
        balls = legal_balls(
            deliveries, matches.filter(season_filter).select("match_id", "season")
        )
        for id_column, rates in rates_by_id_column.items():
            hot_keys = find_hot_keys(rates, id_column, weight="balls")
            balls = salted_join(
                balls,
                rates.drop("balls"),
                [id_column, "season"],
                hot_keys,
                DELIVERY_KEY,
                "left",
            )
        return balls.withColumns(quality_features)

    train_df = materialize(
        build_features(holdout.is_train()).select(
            *STATE_COLUMNS, *quality_features, "runs_total"
        )
    )
    over_stats = materialize(train_df.groupBy(*OVER_KEY).agg(*alias_columns(moments())))
    regression = LinearRegression(labelCol="runs_total", solver="normal", regParam=1e-3)
    feature_columns = ["p_by_over", *PROGRESS_COLUMNS, *quality_features]
    model = Predictor.fit(
        regression,
        feature_columns,
        with_baselines(train_df, over_stats),
        iterative=False,
    )
    predictions = model.predict(
        with_baselines(build_features(holdout.is_test()), over_stats), "prediction"
    )
    return predictions.select(
        *DELIVERY_KEY,
        *PROGRESS_COLUMNS,
        "batter_rate",
        "bowler_rate",
        "runs_total",
        "prediction",
    )


def _quality_features() -> dict[str, Column]:
    features = {}
    for role in _LABEL_BY_ROLE:
        # Impute missing rates with zero. The indicator lets the model learn a separate offset for new players.
        features[f"{role}_quality"] = zeroifnull(f"{role}_rate")
        features[f"{role}_is_new"] = col(f"{role}_rate").isNull()
    return features
