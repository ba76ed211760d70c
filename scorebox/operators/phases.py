"""Scoring in the powerplay, the middle overs and the death overs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from scorebox.functions.measures import (
    alias_columns,
    runs_per_over,
    sum_columns,
    team_totals,
)
from scorebox.functions.rounding import ratio
from scorebox.functions.rules import PHASES
from scorebox.operators.seasons import ALL_SEASONS, SeasonRange
from scorebox.operators.totals import aggregate_by_season


def phase_stats(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return runs, legal balls, wickets and run rate per season and phase."""
    totals = aggregate_by_season(deliveries, matches, ["phase"], team_totals())
    return totals.withColumn("run_rate", runs_per_over("runs", "legal_balls"))


def phase_innings_stats(deliveries: DataFrame) -> DataFrame:
    """Return team totals, run rate, match count and balls per wicket by innings number and phase, across seasons."""
    per_match = deliveries.groupBy("match_id", "innings", "phase").agg(
        *alias_columns(team_totals())
    )
    totals = per_match.groupBy("innings", "phase").agg(
        count("*").alias("matches"), *sum_columns(team_totals())
    )
    return totals.select(
        "innings",
        "phase",
        "matches",
        "runs",
        "legal_balls",
        runs_per_over("runs", "legal_balls").alias("run_rate"),
        "wickets",
        ratio(col("legal_balls"), col("wickets"), 1).alias("balls_per_wicket"),
    )


def phase_by_innings(deliveries: DataFrame) -> DataFrame:
    """Return `phase_innings_stats` sorted by innings, then alphabetically by phase."""
    return phase_innings_stats(deliveries).orderBy("innings", "phase")


def phase_by_season(
    deliveries: DataFrame, matches: DataFrame, seasons: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Return `phase_stats` for a range of seasons, with run rate as the first metric."""
    stats = phase_stats(deliveries, seasons.select(matches))
    return stats.select("season", "phase", "run_rate", "runs", "legal_balls", "wickets")


def phase_run_rate_pivot(
    deliveries: DataFrame, matches: DataFrame, seasons: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Pivot run rates to one row per season and one column per phase, for a trend chart."""
    rates = {
        phase: F.max(when(col("phase") == phase, col("run_rate")))
        for phase in sorted(PHASES)
    }
    return (
        phase_by_season(deliveries, matches, seasons)
        .groupBy("season")
        .agg(*alias_columns(rates))
    )
