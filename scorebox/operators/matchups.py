"""Head-to-head statistics for batter-bowler pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, rint

from scorebox.functions.measures import matchup_totals, build_struct, strike_rate
from scorebox.functions.rounding import ratio
from scorebox.operators.ordering import top_n
from scorebox.operators.skew import with_group_total
from scorebox.operators.totals import aggregate_by_player

PAIR_KEY = ["batter_id", "bowler_id"]
MIN_MATCHUP_BALLS = 20
SEARCH_LIMIT = 200


def matchups(deliveries: DataFrame) -> DataFrame:
    """Return balls faced, runs, dismissals and strike rate per pair. Null ids are grouped as one player."""
    pairs = aggregate_by_player(
        deliveries, PAIR_KEY, matchup_totals(), names=["batter", "bowler"]
    )
    rate = strike_rate("runs", "balls", 1).alias("strike_rate")
    return pairs.select(
        "batter_id",
        "batter",
        "bowler_id",
        "bowler",
        "balls",
        "runs",
        "dismissals",
        rate,
    )


def matchups_vs_baseline(deliveries: DataFrame) -> DataFrame:
    """Compare each matchup with the batter's career rates, which include that matchup. Null batter ids are excluded.

    `sr_diff` is the matchup's rounded strike rate minus the unrounded career strike rate.
    """
    pairs = matchups(deliveries.filter(col("batter_id").isNotNull()))
    return _compare_with_career(
        with_group_total(
            pairs, "batter_id", _career_totals(), "career", spread_by=["bowler_id"]
        )
    )


def matchup_search(
    deliveries: DataFrame,
    pattern: str | None = None,
    min_balls: int = MIN_MATCHUP_BALLS,
    size: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the top matchups by balls faced, optionally filtered by a case-insensitive regex search on either name."""
    pairs = matchups(deliveries.filter(col("batter_id").isNotNull()))
    candidates = pairs.filter(col("balls") >= min_balls)
    if pattern:
        regex = f"(?iU){pattern}"
        candidates = candidates.filter(
            col("batter").rlike(regex) | col("bowler").rlike(regex)
        )
    sort_order = [desc("balls"), "batter_id", asc_nulls_last("bowler_id")]
    top_pairs = broadcast(candidates.orderBy(*sort_order).limit(size))
    careers = pairs.groupBy("batter_id").agg(_career_totals().alias("career"))
    return top_n(
        _compare_with_career(careers.join(top_pairs, "batter_id")), sort_order, size
    )


def _career_totals() -> Column:
    return build_struct(
        **{name: F.sum(name).cast("double") for name in matchup_totals()}
    )


def _compare_with_career(pairs: DataFrame) -> DataFrame:
    # Express each metric over a common denominator so that it is rounded from a single exact quotient.
    career_balls = col("career.balls")
    sr_diff_numerator = (
        rint(col("strike_rate") * 10) * career_balls - col("career.runs") * 1000
    )
    expected_numerator = col("balls") * col("career.dismissals")
    return pairs.select(
        *PAIR_KEY,
        "batter",
        "bowler",
        "balls",
        "runs",
        "dismissals",
        "strike_rate",
        strike_rate("career.runs", "career.balls", 1).alias("batter_overall_sr"),
        ratio(sr_diff_numerator, career_balls * 10, 1).alias("sr_diff"),
        ratio(expected_numerator, career_balls, 2).alias("expected_dismissals"),
        ratio(
            col("dismissals") * career_balls - expected_numerator, career_balls, 2
        ).alias("dismissals_vs_expected"),
    )
