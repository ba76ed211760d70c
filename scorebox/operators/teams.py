"""Team results. Names are compared exactly and never normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, when

from scorebox.functions.measures import (
    alias_columns,
    build_struct,
    runs_per_over,
    team_totals,
)
from scorebox.functions.rules import holds, is_regular_innings
from scorebox.operators.totals import union_tables, merge_partial_totals


def explode_team_pairs(matches: DataFrame) -> DataFrame:
    """Explode each row into both (`team`, `opponent`) pairs. Rows with a null team or identical teams are dropped."""

    def build_pair(team_col: str, opponent_col: str) -> Column:
        return build_struct(team=col(team_col), opponent=col(opponent_col))

    valid_matches = matches.filter(col("team1") != col("team2"))
    return valid_matches.select(
        "*", inline(array(build_pair("team1", "team2"), build_pair("team2", "team1")))
    )


def team_season_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the standings per season: each team's results, and its run rates for and against in regular innings."""

    def won_by(team_col: str) -> Column:
        return holds(col("winner") == col(team_col)).cast("int")

    def total_if_batting(team_col: str, total_col: str) -> Column:
        return when(col("batting_team") == col(team_col), col(total_col))

    results = dict(played=lit(1), won=won_by("team"), lost=won_by("opponent"))
    scoring = dict(
        runs_for=total_if_batting("team", "runs"),
        balls_for=total_if_batting("team", "legal_balls"),
        runs_against=total_if_batting("opponent", "runs"),
        balls_against=total_if_batting("opponent", "legal_balls"),
    )
    batting = (
        deliveries.filter(is_regular_innings())
        .groupBy("match_id", "batting_team")
        .agg(*alias_columns(team_totals()))
    )
    partial_totals = [
        explode_team_pairs(matches).select("season", "team", *alias_columns(results)),
        explode_team_pairs(batting.join(matches, "match_id")).select(
            "season", "team", *alias_columns(scoring)
        ),
    ]
    return merge_partial_totals(
        union_tables(partial_totals), ["season", "team"], [*results, *scoring]
    ).select(
        "season",
        "team",
        "played",
        "won",
        "lost",
        (col("played") - col("won") - col("lost")).alias("undecided"),
        runs_per_over("runs_for", "balls_for").alias("run_rate_for"),
        runs_per_over("runs_against", "balls_against").alias("run_rate_against"),
    )
