"""Innings progression: running totals, wicket stands and run chases."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from scorebox.functions.measures import alias_columns, runs_per_over, team_totals
from scorebox.functions.rules import BALLS_PER_INNINGS, is_regular_innings
from scorebox.operators import skew
from scorebox.operators.ordering import add_running_totals
from scorebox.operators.tasks import repartition_by_row_count
from scorebox.operators.totals import merge_partial_totals
from scorebox.schemas import INNINGS_KEY, MATCH_KEY
from scorebox.sources.scratch import materialize

PLAYING_ORDER = ["over_no", "ball_in_over"]
SECTIONED_KEY = ["match_id", "section", "innings", *PLAYING_ORDER]

# Delivery keys are unique, so a match's innings within these limits have at most 8 * 64 * 64 deliveries in total.
_POSITION_LIMITS = {"innings": 8, "over_no": 64, "ball_in_over": 64}

Transform = Callable[[DataFrame], DataFrame]


def transform_by_innings_length(
    deliveries: DataFrame, transform_short: Transform, transform_long: Transform
) -> DataFrame:
    """Apply `transform_short` to innings guaranteed to fit in one task, and `transform_long` to the rest.

    Parquet statistics let the scan for potentially long innings skip most of the table.
    """
    conditions = (
        (col(name) < 0) | (col(name) >= limit)
        for name, limit in _POSITION_LIMITS.items()
    )
    out_of_range = deliveries.filter(reduce(or_, conditions))
    if out_of_range.isEmpty():
        return transform_short(deliveries)
    long_innings = materialize(out_of_range.select(*INNINGS_KEY).distinct())
    short_rows, long_rows = (
        deliveries.join(long_innings, INNINGS_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return transform_short(short_rows).unionByName(transform_long(long_rows))


def count_rows_per_match(rows: DataFrame) -> DataFrame:
    """Return the row `count` for each `match_id`."""
    return rows.groupBy("match_id").count()


def partition_by_match_section(
    deliveries: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Repartition by `match_id` and a new salt column, `section`, so a window over `SECTIONED_KEY` needs no shuffle.

    A typical match has one section. Its rows stay colocated and compress far better than when partitioned by the full
    key. Only matches too large for one task are split into several sections.

    Pass `sizes` to avoid a scan of the deliveries. Its counts must sum to at least those of `count_rows_per_match`.
    """
    sizes = (
        count_rows_per_match(deliveries)
        if sizes is None
        else merge_partial_totals(sizes, MATCH_KEY, ["count"])
    )
    total_rows, max_match_rows = sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    sectioned = deliveries.withColumn("pieces", lit(1))
    if max_match_rows > skew.ROWS_PER_PIECE:
        sectioned = deliveries.join(
            broadcast(skew.find_hot_keys(sizes, "match_id", "count")),
            "match_id",
            "left",
        )
    salt = pmod(xxhash64("innings", *PLAYING_ORDER), coalesce("pieces", lit(1))).alias(
        "section"
    )
    return repartition_by_row_count(
        sectioned.select(*deliveries.columns, salt),
        "match_id",
        "section",
        count=total_rows,
    )


def with_preceding_sums(
    deliveries: DataFrame, per_match: DataFrame | None = None, **source_columns: str
) -> DataFrame:
    """For each `name=column`, add `name` as the sum of `column` over the innings' earlier deliveries, starting at 0.

    If given, `per_match` is inner joined to filter the matches and add its columns. The join runs first so that the
    window needs no extra shuffle. Innings that may be too long for a window are summed across range partitions.
    """
    measures = {name: col(column) for name, column in source_columns.items()}
    window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy(*PLAYING_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def join_matches(rows: DataFrame) -> DataFrame:
        return rows if per_match is None else rows.join(per_match, "match_id")

    running_totals = transform_by_innings_length(
        deliveries,
        lambda rows: join_matches(rows).withColumns(
            {name: F.sum(measures[name]).over(window) for name in measures}
        ),
        lambda rows: add_running_totals(
            join_matches(rows), INNINGS_KEY, PLAYING_ORDER, measures
        ),
    )
    return running_totals.withColumns(
        {name: (col(name) - measure).cast("int") for name, measure in measures.items()}
    )


def playing_position() -> Column:
    """Encode `PLAYING_ORDER` as a numeric sort key. Unlike a struct, it does not force a sort-based aggregation."""
    return col("over_no").cast("long") * 2**16 + col("ball_in_over")


def innings_sum(innings_no: int, column: str) -> Column:
    """Sum a column over one innings of a match; null if that innings was not played."""
    return F.sum(when(col("innings") == innings_no, col(column)))


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Return the total runs per innings."""
    return deliveries.groupBy(*INNINGS_KEY).agg(F.sum("runs_total").alias("runs"))


def wicket_stands(deliveries: DataFrame) -> DataFrame:
    """Aggregate each innings into stands (partnerships). A wicket belongs to the stand that it ends."""
    score = col("runs_before").cast("long") + col("runs_total")
    over_range = dict(first_over=F.min("over_no"), last_over=F.max("over_no"))
    return (
        with_preceding_sums(
            deliveries, wickets_down="is_wicket", runs_before="runs_total"
        )
        .groupBy(*INNINGS_KEY, (col("wickets_down") + 1).alias("stand_no"))
        .agg(
            *alias_columns(team_totals()),
            *alias_columns(over_range),
            max_by(score, playing_position()).alias("score_at_end")
        )
        .withColumn("ended_by_wicket", col("wickets") > 0)
        .drop("wickets")
    )


def chase_progress(deliveries: DataFrame) -> DataFrame:
    """Return the score, wickets, runs needed and required rate after each over of a chase, assuming a full innings."""
    # Collapse the first innings to one row with a null over, so one window computes both the target and the progress.
    chase_over = when(col("innings") == 2, col("over_no")).alias("over_no")
    overs = (
        deliveries.filter(is_regular_innings())
        .groupBy(*INNINGS_KEY, chase_over)
        .agg(*alias_columns(team_totals()))
    )
    window = Window.partitionBy("match_id").orderBy("innings", "over_no")
    progress = dict(
        target=innings_sum(1, "runs").over(window) + 1,
        score=innings_sum(2, "runs").over(window),
        wickets_down=innings_sum(2, "wickets").over(window),
        balls_bowled=innings_sum(2, "legal_balls").over(window),
    )
    remaining = dict(
        runs_needed=greatest(col("target") - col("score"), lit(0)),
        balls_left=greatest(BALLS_PER_INNINGS - col("balls_bowled"), lit(0)),
    )
    return (
        overs.select("match_id", "over_no", *alias_columns(progress))
        .dropna(subset=["over_no", "target"])
        .withColumns(remaining)
        .withColumn("required_rate", runs_per_over("runs_needed", "balls_left"))
        .drop("balls_left")
    )
