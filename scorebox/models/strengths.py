"""Bradley-Terry team strengths, fitted to match results with Hunter's minorize-maximize (MM) algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from scorebox.functions.measures import sum_columns
from scorebox.operators.teams import explode_team_pairs
from scorebox.sources.scratch import Workspace, materialize

NUM_ITERATIONS = 20


def team_strengths(
    matches: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Estimate each team's `strength`, where its win probability is `strength / (strength + opponent strength)`.

    As a prior, every team gets one win and one loss against an opponent of strength 1, which keeps the estimates for
    unbeaten and winless teams finite. Iterations use one row per team and opponent, however often they played.
    """
    decided = matches.filter(col("winner").isin(col("team1"), col("team2")))
    aggregations = [
        count("*").alias("matches"),
        count_if(col("winner") == col("team")).alias("wins"),
    ]
    with Workspace(matches.sparkSession) as workspace:
        matchups = workspace.materialize(
            explode_team_pairs(decided).groupBy("team", "opponent").agg(*aggregations)
        )
        teams = matchups.groupBy("team").agg(
            *sum_columns(["matches", "wins"]), lit(1.0).alias("strength")
        )
        denominator = F.sum(col("matches") / (col("own") + col("theirs"))) + 2 / (
            F.max("own") + 1
        )
        update_aggregations = [
            *sum_columns(["matches", "wins"]),
            ((F.sum("wins") + 1) / denominator).alias("strength"),
        ]
        for _ in range(num_iterations):
            strengths = workspace.materialize(teams.select("team", "strength"))
            own_strengths, opponent_strengths = strengths.toDF(
                "team", "own"
            ), strengths.toDF("opponent", "theirs")
            joined = matchups.join(own_strengths, "team").join(
                opponent_strengths, "opponent"
            )
            teams = joined.groupBy("team").agg(*update_aggregations)
        return materialize(teams)
