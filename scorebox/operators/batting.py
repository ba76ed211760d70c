"""Batting statistics per season, career, match and innings. Players are keyed by id; null ids count as one player."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, try_divide

from scorebox.functions.measures import (
    batting_totals,
    matchup_totals,
    alias_columns,
    strike_rate,
    sum_columns,
)
from scorebox.operators.innings import transform_by_innings_length, playing_position
from scorebox.operators.ordering import (
    add_row_number,
    add_running_totals,
    add_rolling_totals,
)
from scorebox.operators.totals import aggregate_by_season
from scorebox.schemas import INNINGS_KEY

FORM_MATCHES = 5


def batter_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return runs, balls faced, strike rate and boundaries per batter and season."""
    totals = aggregate_by_season(
        deliveries, matches, ["batter_id"], batting_totals(), names=["batter"]
    )
    rate = strike_rate("runs", "balls_faced", 2).alias("strike_rate")
    return totals.select(
        "batter_id", "batter", "season", "runs", "balls_faced", rate, "sixes", "fours"
    )


def batter_overall(deliveries: DataFrame) -> DataFrame:
    """Return each batter's career strike rate and dismissals per ball faced, unrounded."""
    career_totals = deliveries.groupBy("batter_id").agg(
        *alias_columns(matchup_totals())
    )
    return career_totals.select(
        "batter_id",
        try_divide(col("runs") * 100, col("balls")).alias("overall_sr"),
        try_divide("dismissals", "balls").alias("dis_per_ball"),
    )


def batter_match_totals(deliveries: DataFrame) -> DataFrame:
    """Return `runs` and `balls_faced` per batter and match, excluding null batter ids."""
    identified = deliveries.filter(col("batter_id").isNotNull())
    totals = identified.groupBy("batter_id", "match_id").agg(
        *alias_columns(batting_totals())
    )
    return totals.select("batter_id", "match_id", "runs", "balls_faced")


def batter_form(
    deliveries: DataFrame, matches: DataFrame, form_matches: int = FORM_MATCHES
) -> DataFrame:
    """Return cumulative career runs and the rolling strike rate over the last `form_matches`, per batter and match."""
    match_totals = batter_match_totals(deliveries).join(
        matches.select("match_id", "match_date"), "match_id"
    )
    running_measures = {"match_no": lit(1), "career_runs": col("runs")}
    career_totals = add_running_totals(
        match_totals, ["batter_id"], ["match_date", "match_id"], running_measures
    )
    rolling_measures = {"form_runs": col("runs"), "form_balls": col("balls_faced")}
    return add_rolling_totals(
        career_totals, ["batter_id"], "match_no", form_matches, rolling_measures
    ).select(
        "batter_id",
        "match_id",
        "match_date",
        "match_no",
        "runs",
        "balls_faced",
        "career_runs",
        strike_rate("form_runs", "form_balls", 2).alias("form_strike_rate"),
    )


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Build the batting scorecard for each innings, numbering batters by the first delivery bowled to them."""
    measures = {**batting_totals(), "dismissals": F.sum("is_bowler_wicket")}
    batting_order = row_number().over(
        Window.partitionBy(*INNINGS_KEY).orderBy("came_in")
    )

    def aggregate_by_name(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*INNINGS_KEY, "batter_id", "batter")
        return grouped.agg(
            F.min(playing_position()).alias("came_in"), *alias_columns(measures)
        )

    def merge_by_id(partial_totals: DataFrame) -> DataFrame:
        min_columns = (F.min(name).alias(name) for name in ("batter", "came_in"))
        return partial_totals.groupBy(*INNINGS_KEY, "batter_id").agg(
            *min_columns, *sum_columns(measures)
        )

    scorecards = transform_by_innings_length(
        deliveries.filter(col("batter_id").isNotNull()),
        lambda df: merge_by_id(
            aggregate_by_name(df).repartition(*INNINGS_KEY)
        ).withColumn("place", batting_order),
        lambda df: add_row_number(
            merge_by_id(aggregate_by_name(df)), ["came_in"], by=INNINGS_KEY
        ),
    )
    return scorecards.select(
        *INNINGS_KEY,
        "batter_id",
        "batter",
        col("place").alias("batting_order"),
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        "dismissals",
        strike_rate("runs", "balls_faced", 2).alias("strike_rate"),
    )
