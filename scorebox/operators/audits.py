"""Audit reports for diagnosing failed data quality checks."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from scorebox.functions.measures import alias_columns, build_struct
from scorebox.functions.rules import (
    BALLS_PER_OVER,
    is_legal_ball,
    is_regular_innings,
    derive_phase,
)
from scorebox.operators.aliases import collect_alias_values, with_stale_texts
from scorebox.operators.innings import innings_sum
from scorebox.operators.quality import (
    MIN_MATCHES_PER_SEASON,
    any_null,
    compute_innings_quality_metrics,
    exceeds_legal_ball_limit,
    differs_from_all,
)
from scorebox.schemas import DELIVERIES, INNINGS_KEY, MATCHES

EXPECTED_COLUMNS = {
    MATCHES: (
        "venue",
        "city",
        "team1",
        "team2",
        "toss_winner",
        "toss_decision",
        "winner",
    ),
    DELIVERIES: ("batting_team", "batter_id", "batter", "bowler_id", "bowler"),
}
_NEIGHBOUR_BITS = 3


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the `row_count` and the counts of duplicate rows (`surplus`) and keys (`repeated_keys`)."""
    rows_per_key = col("count")
    aggregations = dict(
        row_count=F.sum(rows_per_key),
        surplus=F.sum(rows_per_key - 1),
        repeated_keys=count_if(rows_per_key > 1),
    )
    return (
        _count_rows_per_key(df, key)
        .agg(*alias_columns(aggregations))
        .fillna(0)
        .withColumn("passed", col("surplus") == 0)
    )


def _count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact row `count` for each distinct key.

    If the last key column is an integer, adjacent values are bucketed into one group with a counter each. A task then
    holds and shuffles one entry per over instead of one per delivery.
    """
    *key_prefix, last_column = key
    if not isinstance(df.select(last_column).schema[0].dataType, IntegralType):
        return df.groupBy(*key).count()
    bucket_offset = coalesce(
        col(last_column).bitwiseAND(2**_NEIGHBOUR_BITS - 1), lit(0)
    )
    counters = array(
        *(count_if(bucket_offset == offset) for offset in range(2**_NEIGHBOUR_BITS))
    )
    buckets = df.groupBy(*key_prefix, shiftright(last_column, _NEIGHBOUR_BITS)).agg(
        counters.alias("counters")
    )
    return buckets.select(explode("counters").alias("count")).filter(col("count") > 0)


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the `rows` and distinct `matches` meeting each named violation condition. `passed` means there are none."""

    def summarize_check(name: str) -> Column:
        return build_struct(
            name=lit(name),
            rows=zeroifnull(F.sum(name)),
            matches=count_if(col(name) > 0),
        )

    return (
        df.filter(reduce(or_, conditions.values()))
        .groupBy("match_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .agg(array(*map(summarize_check, conditions)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("passed", col("rows") == 0)
    )


def count_missing_values(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count nulls in each stored column that should be populated. Empty strings do not count as null."""

    def count_nulls(table: str, df: DataFrame) -> DataFrame:
        counts = count_violations(
            df, {name: any_null(name) for name in EXPECTED_COLUMNS[table]}
        )
        output_columns = (
            "table_name",
            "column_name",
            "null_rows",
            "matches_affected",
            "passed",
        )
        return counts.select(lit(table), "*").toDF(*output_columns)

    return count_nulls(MATCHES, matches).union(count_nulls(DELIVERIES, deliveries))


def find_stale_venues(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find stored venues containing an old name. If `has_alias` is false, the spelling is new and a load won't fix it."""
    usage_stats = dict(
        matches=count("*"), first_season=F.min("season"), last_season=F.max("season")
    )
    venues = with_stale_texts(
        matches.groupBy("venue").agg(*alias_columns(usage_stats)), aliases
    )
    stale = venues.select(
        "venue", explode("stale_texts").alias("stale_text"), *usage_stats
    )
    return stale.withColumn(
        "has_alias",
        array_contains(collect_alias_values(aliases, "old_venue"), col("venue")),
    )


def find_invalid_winners(matches: DataFrame) -> DataFrame:
    """Find toss winners and match winners that are neither of the match's teams."""
    winners = matches.unpivot(
        ["match_id", "team1", "team2"],
        ["toss_winner", "winner"],
        "column_name",
        "found",
    )
    invalid_winners = winners.filter(differs_from_all("found", "team1", "team2"))
    return invalid_winners.select("match_id", "column_name", "found", "team1", "team2")


def find_unmatched_ids(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Find match ids that appear in only one of the two tables."""
    delivery_counts = deliveries.groupBy("match_id").agg(count("*").alias("deliveries"))
    joined = delivery_counts.join(
        matches.select("match_id", "season", lit(True).alias("is_listed")),
        "match_id",
        "full",
    )
    problem = when(any_null("is_listed"), "orphan_deliveries").when(
        any_null("deliveries"), "empty_match"
    )
    classified = joined.select(
        "match_id", problem.alias("problem"), "deliveries", "season"
    )
    return classified.dropna(subset="problem").fillna(0, "deliveries")


def failed_checks(
    deliveries: DataFrame, matches: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each `match_id` failing any of standard checks 2 to 9, with their numbers in `failed_checks`, e.g. '2,8'."""
    aggregations = dict(
        anonymous=F.sum("anonymous"), overlong=bool_or(exceeds_legal_ball_limit())
    )
    match_metrics = (
        compute_innings_quality_metrics(deliveries)
        .groupBy("match_id")
        .agg(*alias_columns(aggregations))
    )
    joined = (
        with_stale_texts(matches, aliases)
        .withColumn("is_listed", lit(True))
        .join(match_metrics, "match_id", "full")
    )
    violations = {
        2: col("is_listed") & any_null("venue"),
        3: size("stale_texts") > 0,
        4: differs_from_all("toss_winner", "team1", "team2"),
        5: differs_from_all("winner", "team1", "team2"),
        6: any_null("is_listed"),
        7: any_null("anonymous"),
        8: col("anonymous") > 0,
        9: col("overlong"),
    }
    check_numbers = concat_ws(
        ",", *(when(condition, str(number)) for number, condition in violations.items())
    )
    return joined.select("match_id", check_numbers.alias("failed_checks")).filter(
        col("failed_checks") != ""
    )


def overlong_innings(deliveries: DataFrame) -> DataFrame:
    """Find innings with too many legal balls, with the count of overs exceeding the limit and the first such over."""
    long_over = when(col("balls") > BALLS_PER_OVER, col("over_no"))
    aggregations = dict(
        legal_balls=F.sum("balls"),
        long_overs=count(long_over),
        first_long_over=F.min(long_over),
    )
    overs = deliveries.groupBy(*INNINGS_KEY, "over_no").agg(
        F.sum("is_legal").alias("balls")
    )
    return (
        overs.groupBy(*INNINGS_KEY)
        .agg(*alias_columns(aggregations))
        .filter(exceeds_legal_ball_limit())
    )


def season_coverage(
    matches: DataFrame, min_matches: int = MIN_MATCHES_PER_SEASON
) -> DataFrame:
    """Label each year from the first season to the last as 'missing', 'thin' or 'ok' by its match count."""
    counts = matches.groupBy("season").agg(count("*").alias("matches"))
    year_range = counts.agg(sequence(F.min("season"), F.max("season")).alias("years"))
    years = (
        year_range.select(explode("years").alias("season"))
        .join(counts, "season", "left")
        .fillna(0, "matches")
    )
    status = (
        when(col("matches") == 0, "missing")
        .when(col("matches") < min_matches, "thin")
        .otherwise("ok")
    )
    return years.withColumn("status", status)


def reconcile_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Check whether each recorded winner is the team that scored more in the regular innings."""

    def get_batting_team(innings_no: int) -> Column:
        return F.min(when(col("innings") == innings_no, col("batting_team")))

    first_runs = col("first_runs")
    second_runs = col("second_runs")
    aggregations = dict(
        first_runs=innings_sum(1, "runs"), second_runs=innings_sum(2, "runs")
    )
    scores = (
        deliveries.filter(is_regular_innings())
        .groupBy(*INNINGS_KEY, "batting_team")
        .agg(F.sum("runs_total").alias("runs"))
        .groupBy("match_id")
        .agg(
            *alias_columns(aggregations),
            get_batting_team(1).alias("setters"),
            get_batting_team(2).alias("chasers")
        )
        .withColumn(
            "leader",
            when(first_runs > second_runs, col("setters")).when(
                second_runs > first_runs, col("chasers")
            ),
        )
        .drop("setters", "chasers")
    )
    status = (
        when(any_null("first_runs", "second_runs"), "incomplete")
        .when(col("winner").eqNullSafe(col("leader")), "agrees")
        .otherwise("differs")
    )
    return (
        matches.select("match_id", "winner")
        .join(scores, "match_id", "left")
        .withColumn("status", status)
    )


def count_inconsistent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the `deliveries` and `matches` that violate each cross-column consistency rule.

    A load derives these columns, so it always satisfies the rules. The feed supplies them directly and may not.
    """
    is_wide = col("is_wide") == 1
    is_bowler_wicket = col("is_bowler_wicket") == 1
    batter_runs = col("runs_batter")
    violations = dict(
        phase_fits_over=col("phase") != derive_phase(col("over_no")),
        legal_unless_wide_or_no_ball=is_legal_ball()
        == (is_wide | (col("is_noball") == 1)),
        bowler_wicket_is_wicket=is_bowler_wicket & (col("is_wicket") != 1),
        total_includes_batter_runs=~batter_runs.between(0, col("runs_total")),
        no_batter_runs_off_wide=is_wide & (batter_runs != 0),
    )
    return count_violations(deliveries, violations).toDF(
        "rule", "deliveries", "matches", "passed"
    )


def find_delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Find innings with sequence gaps, e.g. from a lost message: skipped overs or missing balls within an over."""
    gap_counts = dict(
        missing_overs=F.max("over_no").cast("long") + 1 - count("*"),
        missing_balls=F.sum("missing_balls"),
    )
    overs = deliveries.groupBy(*INNINGS_KEY, "over_no")
    overs = overs.agg((F.max("ball_in_over") - count("*")).alias("missing_balls"))
    return (
        overs.groupBy(*INNINGS_KEY)
        .agg(*alias_columns(gap_counts))
        .filter(greatest(*gap_counts) > 0)
    )
