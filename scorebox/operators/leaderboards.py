"""Player leaderboards. Ties are broken by id and name to keep the results deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from scorebox.functions.measures import runs_per_over, strike_rate
from scorebox.operators.batting import batter_season
from scorebox.operators.bowling import (
    MIN_BALLS_VS_EXPECTED,
    bowler_season,
    bowler_vs_expected,
)
from scorebox.operators.ordering import top_n
from scorebox.operators.seasons import ALL_SEASONS, SeasonRange
from scorebox.operators.totals import (
    unpivot_by_role,
    aggregate_by_season,
    merge_partial_totals,
)

LEADERBOARD_SIZE = 25
MIN_PLAYER_BALLS = 300
PODIUM_SIZE = 3


def top_run_scorers(
    deliveries: DataFrame,
    matches: DataFrame,
    seasons: SeasonRange = ALL_SEASONS,
    min_balls: int = MIN_PLAYER_BALLS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top run scorers. Seasons played under different names are separate entries."""
    return build_run_scorer_leaderboard(
        batter_season(deliveries, seasons.select(matches)), min_balls, size
    )


def build_run_scorer_leaderboard(
    per_season: DataFrame,
    min_balls: int = MIN_PLAYER_BALLS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the `top_run_scorers` leaderboard from batting totals per batter and season."""
    per_season = per_season.withColumnRenamed("balls_faced", "balls")
    totals = merge_partial_totals(
        per_season, ["batter_id", "batter"], ["runs", "balls", "sixes", "fours"]
    )
    rate = strike_rate("runs", "balls", 1).alias("strike_rate")
    entries = totals.select(
        "batter_id", "batter", "runs", "balls", rate, "sixes", "fours"
    )
    return _build_leaderboard(
        entries.filter(col("balls") >= min_balls), "batter", "runs", size
    )


def top_wicket_takers(
    deliveries: DataFrame,
    matches: DataFrame,
    seasons: SeasonRange = ALL_SEASONS,
    min_balls: int = MIN_PLAYER_BALLS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top wicket takers. Seasons played under different names are separate entries."""
    per_season = bowler_season(deliveries, seasons.select(matches)).withColumnRenamed(
        "legal_balls", "balls"
    )
    totals = merge_partial_totals(
        per_season, ["bowler_id", "bowler"], ["wickets", "balls", "runs_conceded"]
    )
    entries = totals.withColumn(
        "economy", runs_per_over("runs_conceded", "balls")
    ).drop("runs_conceded")
    return _build_leaderboard(
        entries.filter(col("balls") >= min_balls), "bowler", "wickets", size
    )


def top_runs_saved(
    deliveries: DataFrame,
    min_balls: int = MIN_BALLS_VS_EXPECTED,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the bowlers who saved the most runs against the league average for their phases, across all seasons."""
    return _build_leaderboard(
        bowler_vs_expected(deliveries, min_balls), "bowler", "runs_saved", size
    )


def season_leaders(
    deliveries: DataFrame, matches: DataFrame, max_rank: int = PODIUM_SIZE
) -> DataFrame:
    """Return each season's top run scorers and wicket takers with their previous year's total. Ties share a rank."""
    contributions = unpivot_by_role(
        deliveries, "match_id", credit=("runs_batter", "is_bowler_wicket")
    ).dropna(subset="player_id")
    totals = aggregate_by_season(
        contributions,
        matches,
        ["role", "player_id"],
        {"total": F.sum("credit")},
        names=["player"],
    )
    previous_year_window = (
        Window.partitionBy("role", "player_id").orderBy("season").rangeBetween(-1, -1)
    )
    # Spark also applies the rank limit before the shuffle, so only each partition's top rows are shuffled.
    rank = F.rank().over(Window.partitionBy("season", "role").orderBy(desc("total")))
    return (
        totals.withColumn("previous_total", F.sum("total").over(previous_year_window))
        .withColumn("place", rank)
        .filter(col("place") <= max_rank)
        .select(
            "season", "role", "player_id", "player", "total", "place", "previous_total"
        )
    )


def _build_leaderboard(
    entries: DataFrame, role: str, measure: str, size: int
) -> DataFrame:
    return top_n(
        entries,
        [desc(measure), asc_nulls_last(f"{role}_id"), asc_nulls_last(role)],
        size,
    )
