"""Venue statistics. Venue names are used as stored, and null venues form a single group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, percentile_approx

from scorebox.functions.measures import percentage
from scorebox.functions.rounding import ratio
from scorebox.functions.rules import is_regular_innings
from scorebox.operators.innings import innings_sum, innings_totals
from scorebox.operators.ordering import add_row_number
from scorebox.operators.toss import bat_first_team

MIN_VENUE_MATCHES = 10
PAR_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def venue_stats(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the number of matches with deliveries and the mean first and second innings totals per venue.

    Unplayed innings are excluded from the means rather than counted as zero.
    """

    def mean(runs_col: str) -> Column:
        return ratio(F.sum(runs_col), count(runs_col), 1)

    return (
        deliveries.groupBy("match_id")
        .agg(
            innings_sum(1, "runs_total").alias("first_runs"),
            innings_sum(2, "runs_total").alias("second_runs"),
        )
        .join(matches.select("match_id", "venue"), "match_id")
        .groupBy("venue")
        .agg(
            count("*").alias("matches"),
            mean("first_runs").alias("avg_1st_inns"),
            mean("second_runs").alias("avg_2nd_inns"),
        )
    )


def chase_stats(matches: DataFrame) -> DataFrame:
    """Return the percentages of each venue's decided matches won batting first and chasing.

    A match in which the team batting first is unknown counts for neither, so the percentages may sum to less than 100.
    """
    defended = col("winner") == col("bat_first_team")
    return (
        bat_first_team(matches)
        .groupBy("venue")
        .agg(
            count("*").alias("matches"),
            F.sum(defended.cast("int")).alias("defended"),
            F.sum((~defended).cast("int")).alias("chased"),
        )
        .select(
            "venue",
            "matches",
            percentage("defended", "matches").alias("bat_first_win_pct"),
            percentage("chased", "matches").alias("chase_win_pct"),
        )
    )


def venue_report(
    deliveries: DataFrame, matches: DataFrame, min_matches: int = MIN_VENUE_MATCHES
) -> DataFrame:
    """Rank venues by mean first innings total, descending.

    Only includes non-null venues with at least `min_matches` played matches and at least one decided match.
    """
    eligible_venues = venue_stats(deliveries, matches).filter(
        col("matches") >= min_matches
    )
    report = eligible_venues.join(chase_stats(matches).drop("matches"), "venue")
    return add_row_number(report, [desc_nulls_first("avg_1st_inns"), "venue"]).orderBy(
        "place"
    )


def par_scores(
    deliveries: DataFrame, matches: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return approximate p10, p50 (par) and p90 totals per venue and innings, with rank error up to `1 / accuracy`."""
    totals = innings_totals(deliveries.filter(is_regular_innings()))
    totals = totals.join(matches.select("match_id", "venue"), "match_id")
    aggregated = totals.groupBy("venue", "innings").agg(
        count("*").alias("totals"),
        percentile_approx("runs", list(PAR_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(PAR_QUANTILES)
    }
    return aggregated.withColumns(quantiles).drop("quantiles")
