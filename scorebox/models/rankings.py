"""Batters ranked by runs above expectation and bowlers by runs saved, per 100 legal balls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, rint, struct, when

from scorebox.functions.measures import alias_columns, sum_columns
from scorebox.functions.rounding import ratio_half_even, round_half_even, prorate
from scorebox.functions.rules import is_legal_ball
from scorebox.models.baselines import OVER_KEY
from scorebox.operators.ordering import add_row_number
from scorebox.operators.totals import (
    unpivot_by_role,
    aggregate_by_player,
    merge_partial_totals,
)
from scorebox.sources.scratch import materialize

MIN_RANKED_BALLS = 200
TOP_N = 10

_PLAYER_KEY = ["role", "player_id"]
_LABELS = ("runs_batter", "runs_total")


def rank_against_model(
    scored_balls: DataFrame, min_balls: int = MIN_RANKED_BALLS
) -> DataFrame:
    """Return the full ranking for each role, given balls scored with the model's `exp_bat` and `exp_total`."""
    balls_by_role = unpivot_by_role(
        scored_balls, runs=_LABELS, expected=("exp_bat", "exp_total")
    )
    aggregations = dict(
        balls=count("*"), runs=F.sum("runs"), expected=F.sum("expected")
    )
    players = _compute_margins(
        aggregate_by_player(balls_by_role, _PLAYER_KEY, aggregations, names=["player"]),
        min_balls,
    )
    return add_row_number(players, _ranking_order(), by=["role"])


def top_against_over_means(
    deliveries: DataFrame, min_balls: int = MIN_RANKED_BALLS, top_n: int = TOP_N
) -> DataFrame:
    """Return the `top_n` players per role, using the mean per innings and over as expected runs. Needs no model."""
    balls_by_role = unpivot_by_role(
        deliveries.filter(is_legal_ball()), *OVER_KEY, runs=_LABELS
    )
    aggregations = dict(balls=count("*"), runs=F.sum("runs"))
    workloads = materialize(
        balls_by_role.groupBy(*_PLAYER_KEY, "player", *OVER_KEY).agg(
            *alias_columns(aggregations)
        )
    )
    league = workloads.groupBy("role", *OVER_KEY).agg(
        struct(*sum_columns(aggregations)).alias("league")
    )
    expected = prorate(col("league.runs"), col("balls"), col("league.balls"))
    workloads = workloads.join(broadcast(league), ["role", *OVER_KEY]).withColumn(
        "expected", expected
    )
    players = _compute_margins(
        merge_partial_totals(
            workloads, _PLAYER_KEY, [*aggregations, "expected"], names=["player"]
        ),
        min_balls,
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its local top N.
    row_number = F.row_number().over(
        Window.partitionBy("role").orderBy(*_ranking_order())
    )
    return players.select(
        "role", row_number.alias("place"), *players.columns[1:]
    ).filter(col("place") <= top_n)


def _compute_margins(players: DataFrame, min_balls: int) -> DataFrame:
    """Add margins for players with a non-null id and at least `min_balls`. `per_100_balls` uses the rounded `margin`."""
    runs_above_expected = col("runs") - col("expected")
    margin = round_half_even(
        when(col("role") == "batter", runs_above_expected).otherwise(
            -runs_above_expected
        ),
        1,
    )
    margin_in_tenths = rint(col("margin") * 10)
    return (
        players.filter(col("player_id").isNotNull() & (col("balls") >= min_balls))
        .withColumns({"margin": margin, "expected": col("expected").cast("double")})
        .withColumn(
            "per_100_balls", ratio_half_even(margin_in_tenths * 10, col("balls"), 1)
        )
    )


def _ranking_order() -> list:
    return [desc("per_100_balls"), "player_id"]
