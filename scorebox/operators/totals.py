"""Delivery aggregation helpers shared by the marts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit

from scorebox.functions.measures import (
    Measures,
    alias_columns,
    build_struct,
    sum_columns,
)
from scorebox.operators.seasons import with_season

ROLES = ("batter", "bowler")


def merge_partial_totals(
    partials: DataFrame,
    group_cols: Sequence[str],
    measures: Iterable[str],
    names: Sequence[str] = (),
) -> DataFrame:
    """Sum partial totals per group, labeling each group with the minimum non-null value of each `names` column."""
    return partials.groupBy(*group_cols).agg(
        *(F.min(name).alias(name) for name in names), *sum_columns(measures)
    )


def aggregate_by_player(
    deliveries: DataFrame,
    group_cols: Sequence[str],
    measures: Measures,
    names: Sequence[str],
) -> DataFrame:
    """Aggregate per group with one name per player id, so that a name change does not split a player's totals.

    Taking the minimum of a string column would force a sort aggregate over all deliveries. Adding the names as grouping
    keys allows a hash aggregate instead, so only the partial totals are sorted.
    """
    return merge_partial_totals(
        deliveries.groupBy(*group_cols, *names).agg(*alias_columns(measures)),
        group_cols,
        measures,
        names,
    )


def aggregate_by_season(
    deliveries: DataFrame,
    matches: DataFrame,
    group_cols: Sequence[str],
    measures: Measures,
    names: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per season and group, excluding deliveries that have no match row.

    The match table grows with the deliveries and may be too large to broadcast, so deliveries are pre-aggregated per
    match before the join.
    """
    per_match = deliveries.groupBy("match_id", *group_cols, *names).agg(
        *alias_columns(measures)
    )
    return merge_partial_totals(
        with_season(per_match, matches), ["season", *group_cols], measures, names
    )


def unpivot_by_role(
    deliveries: DataFrame, *columns: str, **per_role: tuple[str, str]
) -> DataFrame:
    """Unpivot each delivery into a batter row and a bowler row, with `role`, `player_id` and `player`.

    `columns` are passed through. Each keyword argument maps a new column to its (batter, bowler) source columns.
    """

    def build_role_struct(index: int, role: str) -> Column:
        sources = {
            "player_id": f"{role}_id",
            "player": role,
            **{name: pair[index] for name, pair in per_role.items()},
        }
        return build_struct(
            role=lit(role), **{name: col(source) for name, source in sources.items()}
        )

    return deliveries.select(
        *columns,
        inline(
            array(*(build_role_struct(index, role) for index, role in enumerate(ROLES)))
        ),
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def count_rows_by_table(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the `row_count` of each table, with the table name in `label_col`."""
    return union_tables(
        df.agg(lit(name).alias(label_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )
