"""Bowling statistics and league comparisons. Players are keyed by id; null ids count as one player."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, try_divide, zeroifnull

from scorebox.functions.measures import bowling_totals, alias_columns, runs_per_over
from scorebox.functions.rounding import round_half_up, prorate
from scorebox.functions.rules import BALLS_PER_OVER
from scorebox.operators.totals import (
    aggregate_by_player,
    aggregate_by_season,
    merge_partial_totals,
)
from scorebox.schemas import INNINGS_KEY

MIN_BALLS_VS_EXPECTED = 200


def bowler_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return wickets, legal balls, runs conceded and economy per bowler and season."""
    return aggregate_by_season(
        deliveries, matches, ["bowler_id"], bowling_totals(), names=["bowler"]
    ).select(
        "bowler_id",
        "bowler",
        "season",
        "wickets",
        col("balls").alias("legal_balls"),
        col("runs").alias("runs_conceded"),
        runs_per_over("runs", "balls").alias("economy"),
    )


def bowler_phase_totals(deliveries: DataFrame) -> DataFrame:
    """Return legal balls, wickets and runs per bowler and innings phase."""
    workloads = _compute_workloads(deliveries).withColumnRenamed("wickets", "wkts")
    return workloads.select("bowler_id", "bowler", "phase", "balls", "wkts", "runs")


def league_totals(deliveries: DataFrame) -> DataFrame:
    """Return legal balls, wickets and runs per phase across all bowlers."""
    return deliveries.groupBy("phase").agg(*alias_columns(bowling_totals()))


def league_phase_rates(deliveries: DataFrame) -> DataFrame:
    """Return wickets and runs per legal ball in each phase, unrounded."""
    rates = dict(
        wk_rate=try_divide("wickets", "balls"),
        runs_per_ball=try_divide("runs", "balls"),
    )
    return league_totals(deliveries).select("phase", *alias_columns(rates))


def with_league_par(workloads: DataFrame, league: DataFrame) -> DataFrame:
    """Add `par_wickets` and `par_runs`: the league totals for the row's `phase`, prorated to its `balls`."""
    league = league.select("phase", struct("balls", "wickets", "runs").alias("league"))
    par_columns = {
        f"par_{measure}": zeroifnull(
            prorate(col("league")[measure], col("balls"), col("league.balls"))
        )
        for measure in ("wickets", "runs")
    }
    # Safe to broadcast: one row for each of the three phases, regardless of data size.
    return (
        workloads.join(broadcast(league), "phase")
        .withColumns(par_columns)
        .drop("league")
    )


def bowler_vs_expected(
    deliveries: DataFrame, min_balls: int = MIN_BALLS_VS_EXPECTED
) -> DataFrame:
    """Compare each bowler's wickets and runs with the league average for the phases they bowled in.

    League totals include bowlers below `min_balls`. They are summed from per-bowler totals, so deliveries are read once.
    """
    workloads = _compute_workloads(deliveries)
    with_par = with_league_par(
        workloads, merge_partial_totals(workloads, ["phase"], bowling_totals())
    )
    career_totals = merge_partial_totals(
        with_par,
        ["bowler_id"],
        [*bowling_totals(), "par_wickets", "par_runs"],
        names=["bowler"],
    )
    return career_totals.filter(col("balls") >= min_balls).select(
        "bowler_id",
        "bowler",
        "balls",
        "wickets",
        round_half_up(col("par_wickets"), 1).alias("expected_wickets"),
        round_half_up(col("wickets") - col("par_wickets"), 1).alias(
            "wickets_above_expected"
        ),
        runs_per_over("runs", "balls").alias("economy"),
        round_half_up(col("par_runs") - col("runs"), 1).alias("runs_saved"),
    )


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Build the bowling scorecard for each innings. A maiden is a full over by one bowler with no runs of any kind."""
    is_maiden = (col("balls") >= BALLS_PER_OVER) & (col("runs") == 0)
    scorecard_key = [*INNINGS_KEY, "bowler_id"]
    partial_totals = deliveries.filter(col("bowler_id").isNotNull()).groupBy(
        *scorecard_key, "over_no", "bowler"
    )
    # Repartition by innings and bowler so the per-over and per-scorecard aggregations share one shuffle.
    partial_totals = partial_totals.agg(*alias_columns(bowling_totals())).repartition(
        *scorecard_key
    )
    overs = merge_partial_totals(
        partial_totals, [*scorecard_key, "over_no"], bowling_totals(), names=["bowler"]
    )
    overs = overs.withColumn("maidens", is_maiden.cast("int"))
    scorecards = merge_partial_totals(
        overs, scorecard_key, ["balls", "maidens", "runs", "wickets"], names=["bowler"]
    )
    return scorecards.withColumn("economy", runs_per_over("runs", "balls"))


def _compute_workloads(deliveries: DataFrame) -> DataFrame:
    return aggregate_by_player(
        deliveries, ["bowler_id", "phase"], bowling_totals(), names=["bowler"]
    )
