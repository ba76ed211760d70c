"""Impact of the toss on match results. Only decided matches are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from scorebox.functions.measures import percentage
from scorebox.functions.rules import is_decided, side_batting_first
from scorebox.operators.ordering import number_seasons
from scorebox.operators.seasons import ALL_SEASONS, SeasonRange


def toss_stats(matches: DataFrame) -> DataFrame:
    """Return toss winner results per season and decision. Win metrics are null if a group has no known toss winner."""
    return _aggregate_toss_outcomes(matches, "season", "toss_decision")


def toss_impact(matches: DataFrame) -> DataFrame:
    """Return toss winner results per season. An unknown toss winner counts as not having won."""
    return _aggregate_toss_outcomes(matches, "season").fillna(
        0, ["toss_winner_won", "toss_win_pct"]
    )


def toss_trend(matches: DataFrame, seasons: SeasonRange = ALL_SEASONS) -> DataFrame:
    """Return the toss winner's win percentage per season."""
    return number_seasons(
        toss_impact(seasons.select(matches)).select("season", "toss_win_pct")
    )


def toss_by_decision(
    matches: DataFrame, seasons: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Return toss winner results per decision, aggregated over the selected seasons."""
    return _aggregate_toss_outcomes(seasons.select(matches), "toss_decision")


def bat_first_team(matches: DataFrame) -> DataFrame:
    """Return the team that batted first in each decided match, derived from the toss."""
    batting_first = side_batting_first().alias("bat_first_team")
    return matches.filter(is_decided()).select(
        "match_id", "venue", "season", "winner", batting_first
    )


def _aggregate_toss_outcomes(matches: DataFrame, *group_cols: str) -> DataFrame:
    toss_winner_won = (col("toss_winner") == col("winner")).cast("int")
    return (
        matches.filter(is_decided())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("matches"), F.sum(toss_winner_won).alias("toss_winner_won")
        )
        .withColumn("toss_win_pct", percentage("toss_winner_won", "matches"))
    )
