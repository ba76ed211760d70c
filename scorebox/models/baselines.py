"""Two baseline predictors for model comparison: the mean of all training balls, and the mean per innings and over.

Means and squared errors need only the count, sum and sum of squares of each group of balls, so everything here uses
those pre-aggregated moments instead of rescanning the deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, sqrt, try_divide

from scorebox.functions.measures import alias_columns
from scorebox.functions.rules import is_legal_ball
from scorebox.models.features import Holdout
from scorebox.operators.seasons import with_season
from scorebox.operators.totals import aggregate_by_season, merge_partial_totals
from scorebox.schemas import DELIVERY_KEY
from scorebox.sources.scratch import materialize

# The game has twenty overs and only a few innings, so a table with this key is always small enough to broadcast.
OVER_KEY = ["innings", "over_no"]


def moments(label: str = "runs_total") -> dict[str, Column]:
    """Return aggregate expressions for a label's count (`balls`), sum (`runs`) and sum of squares (`squares`)."""
    runs = col(label).cast("long")
    return dict(balls=count("*"), runs=F.sum(runs), squares=F.sum(runs * runs))


def mean_runs() -> Column:
    """Return an aggregate expression that computes the label mean from moments."""
    return try_divide(F.sum("runs"), F.sum("balls"))


def mean_squared_error(prediction_col: str) -> Column:
    """Return an aggregate expression that computes the MSE from moments, given one prediction per group of balls."""
    prediction = col(prediction_col)
    squared_errors = (
        col("squares")
        - 2 * prediction * col("runs")
        + prediction * prediction * col("balls")
    )
    return try_divide(F.abs(F.sum(squared_errors)), F.sum("balls"))


def over_moments(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the moments of legal balls per season, innings and over."""
    return aggregate_by_season(
        deliveries.filter(is_legal_ball()), matches, OVER_KEY, moments()
    )


def with_baselines(df: DataFrame, train_moments: DataFrame) -> DataFrame:
    """Add `p_constant` and `p_by_over` from the training moments. Unseen overs fall back to the global mean."""
    over_means = train_moments.groupBy(*OVER_KEY).agg(mean_runs().alias("p_by_over"))
    global_mean = train_moments.agg(mean_runs()).scalar()
    predictions = df.join(broadcast(over_means), OVER_KEY, "left").withColumn(
        "p_constant", global_mean
    )
    return predictions.select(
        *df.columns,
        "p_constant",
        coalesce("p_by_over", "p_constant").alias("p_by_over"),
    )


def baseline_predictions(
    deliveries: DataFrame, matches: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return both baseline predictions for every legal ball of the test season."""
    train_moments = materialize(
        over_moments(deliveries, matches.filter(holdout.is_train()))
    )
    test_df = with_season(
        deliveries.filter(is_legal_ball()), matches.filter(holdout.is_test())
    )
    return with_baselines(test_df.select(*DELIVERY_KEY, "runs_total"), train_moments)


def backtest_baselines(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the RMSE of both baselines for each season, training on all earlier seasons."""
    over_stats = materialize(over_moments(deliveries, matches))
    # Both windows have one row per season in each partition, regardless of the number of balls.
    prior_seasons_window = Window.orderBy("season").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_over_window = prior_seasons_window.partitionBy(*OVER_KEY)
    global_mean, over_mean = (
        F.sum("runs").over(window) / F.sum("balls").over(window)
        for window in (prior_seasons_window, per_over_window)
    )
    train_stats = dict(
        train_balls=F.sum("balls").over(prior_seasons_window), constant=global_mean
    )
    season_stats = merge_partial_totals(
        over_stats, ["season"], ["balls", "runs"]
    ).select("season", *alias_columns(train_stats))
    rmse_exprs = {
        f"rmse_{name}": sqrt(mean_squared_error(name))
        for name in ("constant", "by_over")
    }
    return (
        over_stats.join(broadcast(season_stats), "season")
        .withColumn("by_over", coalesce(over_mean, "constant"))
        .filter(col("train_balls") > 0)
        .groupBy("season", "train_balls")
        .agg(F.sum("balls").alias("test_balls"), *alias_columns(rmse_exprs))
    )
