"""Named views of the stored tables and marts, for analysts who write SQL."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from scorebox.operators import batting, bowling, matchups, phases, toss, venues
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.session import run_concurrently

# Maps each mart name to a builder that takes (deliveries, matches).
_MARTS = {
    "batter_season": batting.batter_season,
    "batter_overall": lambda deliveries, _: batting.batter_overall(deliveries),
    "bowler_season": bowling.bowler_season,
    "bowler_vs_expected": lambda deliveries, _: bowling.bowler_vs_expected(deliveries),
    "matchups": lambda deliveries, _: matchups.matchups(deliveries),
    "matchups_vs_baseline": lambda deliveries, _: matchups.matchups_vs_baseline(
        deliveries
    ),
    "phase_stats": phases.phase_stats,
    "phase_innings_stats": lambda deliveries, _: phases.phase_innings_stats(deliveries),
    "toss_impact": lambda _, matches: toss.toss_impact(matches),
    "toss_stats": lambda _, matches: toss.toss_stats(matches),
    "venue_stats": venues.venue_stats,
    "chase_stats": lambda _, matches: venues.chase_stats(matches),
}
PUBLISHED_NAMES = [MATCHES, DELIVERIES, *_MARTS]


def publish_marts(deliveries: DataFrame, matches: DataFrame) -> list[str]:
    """Create or replace temp views for both tables and the twelve marts, and return the view names.

    The views are evaluated lazily, and a query's filters are pushed down to the stored tables.
    """
    builders = {
        name: partial(build_mart, deliveries, matches)
        for name, build_mart in _MARTS.items()
    }
    views = {
        MATCHES: matches,
        DELIVERIES: deliveries,
        **run_concurrently(deliveries.sparkSession, builders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_query(spark: SparkSession, sql: str, params: Sequence[Any] = ()) -> DataFrame:
    """Run a SQL query with positional `?` parameters. Decimal columns in the result are cast to double.

    Parameters are bound after the statement is parsed, which prevents SQL injection.
    """
    result = spark.sql(sql, args=list(params))
    # Address columns by position, since SQL allows arbitrary and duplicate column names.
    renamed = result.toDF(*(f"c{position}" for position in range(len(result.columns))))
    decimal_cols = [
        field.name
        for field in renamed.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return renamed.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    ).toDF(*result.columns)
