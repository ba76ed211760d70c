"""Data quality checks, and the integrity constraints that a load must satisfy before it is published.

Each check is an aggregate over one of three views of the data. All checks on a view run in a single aggregation, so
the deliveries are scanned once regardless of the number of checks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    size,
    when,
    zeroifnull,
)

from scorebox.functions.measures import alias_columns, build_struct
from scorebox.functions.rules import BALLS_PER_INNINGS, is_regular_innings
from scorebox.operators.aliases import with_stale_texts
from scorebox.operators.totals import union_tables, merge_partial_totals
from scorebox.schemas import INNINGS_KEY, MATCH_KEY

MIN_MATCHES_PER_SEASON = 50
MIN_MATCHES = 200

# Matches whose official score has an over of more than six legal balls.
MISCOUNTED_MATCHES = ("419155",)


class ChecksFailed(RuntimeError):
    """The data was published, but failed one or more quality checks."""


class LoadRefused(RuntimeError):
    """A load violated an integrity constraint and was not published."""


class Check(NamedTuple):
    """A data quality check on a count that must be 0, or at least `minimum` if set.

    `view` selects the input that `measure` aggregates:
      - 'matches': the match rows, with the `stale_texts` found in their venue;
      - 'seasons': one row per season, with its count of `matches`;
      - 'match_ids': one row per id in either table, with its counts of `match_rows`, `deliveries`, `anonymous`
        deliveries and `overlong` innings.
    """

    name: str
    view: Literal["matches", "seasons", "match_ids"]
    measure: Column
    minimum: int | None = None


def any_null(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns))


def differs_from_all(column: str, *others: str) -> Column:
    """Return whether `column` differs from all `others`. Never true if any is null, so nulls are not violations."""
    return reduce(and_, (col(column) != col(other) for other in others))


def compute_innings_quality_metrics(deliveries: DataFrame) -> DataFrame:
    """Count `deliveries`, `anonymous` deliveries (missing a player id) and `legal_balls` per innings."""
    counts = dict(
        deliveries=F.count("*"),
        anonymous=count_if(any_null("batter_id", "bowler_id")),
        legal_balls=F.sum("is_legal"),
    )
    return deliveries.groupBy(*INNINGS_KEY).agg(*alias_columns(counts))


def exceeds_legal_ball_limit() -> Column:
    """Return whether a regular innings has more `legal_balls` than allowed, excluding known miscounted matches."""
    is_exempt = col("match_id").isin(*MISCOUNTED_MATCHES)
    return is_regular_innings() & ~is_exempt & (col("legal_balls") > BALLS_PER_INNINGS)


def build_standard_checks() -> list[Check]:
    """Build the eleven checks that run after every load."""
    return [
        Check("repeated match ids", "match_ids", _count_duplicate_matches()),
        Check("matches without a venue", "matches", count_if(any_null("venue"))),
        Check(
            "venues that carry a former name",
            "matches",
            count_if(size("stale_texts") > 0),
        ),
        Check(
            "toss winners that did not play",
            "matches",
            count_if(differs_from_all("toss_winner", "team1", "team2")),
        ),
        Check(
            "winners that did not play",
            "matches",
            count_if(differs_from_all("winner", "team1", "team2")),
        ),
        Check(
            "deliveries without a match row", "match_ids", _count_orphan_deliveries()
        ),
        Check(
            "matches without deliveries",
            "match_ids",
            F.sum(when(col("deliveries") == 0, col("match_rows"))),
        ),
        Check("deliveries that lack a player id", "match_ids", F.sum("anonymous")),
        Check("overlong innings", "match_ids", F.sum("overlong")),
        Check(
            "thin seasons", "seasons", count_if(col("matches") < MIN_MATCHES_PER_SEASON)
        ),
        Check("matches stored", "matches", F.count("*"), minimum=MIN_MATCHES),
    ]


def run_checks(
    deliveries: DataFrame,
    matches: DataFrame,
    aliases: DataFrame,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Run `checks` (default: the standard set) and report `check_no`, `check_name`, `measured` and `passed` for each."""
    numbered_checks = list(enumerate(checks or build_standard_checks(), start=1))
    per_innings = compute_innings_quality_metrics(deliveries).withColumn(
        "overlong", exceeds_legal_ball_limit().cast("int")
    )
    views = {
        "matches": with_stale_texts(matches, aliases),
        "seasons": matches.groupBy("season").agg(F.count("*").alias("matches")),
        "match_ids": aggregate_by_match_id(
            per_innings, matches, ["deliveries", "anonymous", "overlong"]
        ),
    }

    def build_check_result(number: int, check: Check) -> Column:
        measured = zeroifnull(check.measure).cast("long")
        passed = measured == 0 if check.minimum is None else measured >= check.minimum
        return build_struct(
            check_no=lit(number),
            check_name=lit(check.name),
            measured=measured,
            passed=passed,
        )

    def run_view_checks(view: str) -> DataFrame:
        results = array(
            *(
                build_check_result(number, check)
                for number, check in numbered_checks
                if check.view == view
            )
        )
        return views[view].agg(results.alias("outcomes")).select(inline("outcomes"))

    return union_tables(
        run_view_checks(view)
        for view in sorted({check.view for _, check in numbered_checks})
    )


def require_checks_passed(report: DataFrame) -> None:
    """Raise `ChecksFailed` listing the failed checks in the report, if there are any."""
    failed = sorted(
        report.filter(~col("passed"))
        .select("check_no", "check_name", "measured")
        .collect()
    )
    if failed:
        raise ChecksFailed(
            "; ".join(
                f"check {number}, {name}: {measured}"
                for number, name, measured in failed
            )
        )


def require_integrity(
    deliveries: DataFrame,
    matches: DataFrame,
    expected_matches: int | None = None,
    scope: Sequence[str] = (),
    allow_orphans: bool = False,
) -> None:
    """Raise `LoadRefused` on duplicate keys in either table, orphan deliveries or an unexpected match count.

    Parquet enforces none of these constraints. If match ids are not globally unique, `scope` lists the columns within
    which they are.
    """
    # A 64-bit bitmap of ball positions gives an exact distinct key count while shuffling only one row per over.
    distinct_positions = bit_count(bit_or(expr("shiftleft(1L, ball_in_over & 63)")))
    overs = deliveries.groupBy(
        *scope, *INNINGS_KEY, "over_no", shiftright("ball_in_over", 6)
    )
    overs = overs.agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - distinct_positions).alias("surplus"),
    )
    rules = {
        "repeated match keys": _count_duplicate_matches(),
        "repeated delivery keys": F.sum("surplus"),
    }
    if not allow_orphans:
        rules["deliveries without a match row"] = _count_orphan_deliveries()
    if expected_matches is not None:
        rules["match rows beyond the documents kept"] = (
            zeroifnull(F.sum("match_rows")) - expected_matches
        )
    counts = (
        aggregate_by_match_id(overs, matches, ["deliveries", "surplus"], scope)
        .agg(*alias_columns(rules))
        .first()
    )
    violations = [
        f"{rule}: {count}" for rule, count in counts.asDict().items() if count
    ]
    if violations:
        raise LoadRefused("; ".join(violations))


def aggregate_by_match_id(
    delivery_counts: DataFrame,
    matches: DataFrame,
    count_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per match id in either table, with its number of `match_rows` and the sums of `count_cols`."""
    key = [*scope, *MATCH_KEY]
    combined = union_tables(
        [
            delivery_counts.select(*key, *count_cols),
            matches.select(*key, lit(1).alias("match_rows")),
        ]
    )
    return merge_partial_totals(
        combined.fillna(0, [*count_cols, "match_rows"]),
        key,
        [*count_cols, "match_rows"],
    )


def _count_duplicate_matches() -> Column:
    return F.sum(greatest(col("match_rows") - 1, lit(0)))


def _count_orphan_deliveries() -> Column:
    return F.sum(when(col("match_rows") == 0, col("deliveries")))
