"""Row counts and summary totals for the match and delivery tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scorebox.functions.measures import alias_columns, sum_columns, team_totals
from scorebox.schemas import MATCH_KEY


def load_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row with the row counts of both tables and the first and last season."""
    season_range = dict(first_season=F.min("season"), last_season=F.max("season"))
    delivery_count = deliveries.agg(count("*")).scalar().alias("deliveries")
    return matches.agg(
        count("*").alias("matches"), *alias_columns(season_range)
    ).select("matches", delivery_count, *season_range)


def match_inventory(
    deliveries: DataFrame, matches: DataFrame, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add `deliveries`, `runs`, `legal_balls` and `wickets` totals to each match, all 0 if it has no deliveries."""
    totals = {"deliveries": count("*"), **team_totals()}
    return matches.join(
        deliveries.groupBy(*key).agg(*alias_columns(totals)), list(key), "left"
    ).fillna(0, list(totals))


def season_inventory(
    deliveries: DataFrame, matches: DataFrame, key: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return the total `matches`, `deliveries` and `runs` per season."""
    per_match = match_inventory(deliveries, matches, key)
    return per_match.groupBy("season").agg(
        count("*").alias("matches"), *sum_columns(["deliveries", "runs"])
    )
