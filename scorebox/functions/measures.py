"""Standard aggregates over deliveries and the rates derived from them.

All totals are additive, so they can be pre-aggregated per match and rolled up later. Rates are always computed from
totals, never by averaging other rates.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from scorebox.functions.rounding import ratio
from scorebox.functions.rules import BALLS_PER_OVER

Measures = Mapping[str, Column]


def alias_columns(columns: Measures) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def build_struct(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*alias_columns(fields))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def balls_faced() -> Column:
    """Count the deliveries a batter faced, including no-balls and excluding wides."""
    return count_if(col("is_wide") == 0)


def batting_totals() -> dict[str, Column]:
    """Return batting aggregates. Fours and sixes are based on runs scored, so an all-run four counts."""
    runs = col("runs_batter")
    return dict(
        runs=F.sum(runs),
        balls_faced=balls_faced(),
        sixes=count_if(runs == 6),
        fours=count_if(runs == 4),
    )


def bowling_totals() -> dict[str, Column]:
    """Return bowling aggregates: balls, wickets and runs conceded. All extras count as conceded, including byes."""
    return dict(
        balls=F.sum("is_legal"),
        wickets=F.sum("is_bowler_wicket"),
        runs=F.sum("runs_total"),
    )


def matchup_totals() -> dict[str, Column]:
    """Return batter-versus-bowler aggregates. A bowler's wicket is attributed to the batter on strike."""
    return dict(
        balls=balls_faced(),
        runs=F.sum("runs_batter"),
        dismissals=F.sum("is_bowler_wicket"),
    )


def team_totals() -> dict[str, Column]:
    """Return team aggregates: total runs, legal balls and wickets of any kind."""
    return dict(
        runs=F.sum("runs_total"),
        legal_balls=F.sum("is_legal"),
        wickets=F.sum("is_wicket"),
    )


def strike_rate(runs_col: str, balls_col: str, scale: int) -> Column:
    """Compute runs per 100 balls, or null if the ball count is zero."""
    return ratio(col(runs_col) * 100, col(balls_col), scale)


def runs_per_over(runs_col: str, balls_col: str) -> Column:
    """Compute a team's run rate or a bowler's economy to two decimal places, or null if the ball count is zero."""
    return ratio(col(runs_col) * BALLS_PER_OVER, col(balls_col), 2)


def percentage(numerator_col: str, denominator_col: str) -> Column:
    """Compute a percentage rounded to one decimal place."""
    return ratio(col(numerator_col) * 100, col(denominator_col), 1)
