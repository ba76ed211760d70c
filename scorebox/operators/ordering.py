"""Row numbers and running totals for groups of any size.

A window function processes each group in a single task. That works for a typical innings, but does not scale to a
career, a competition or a global ranking. These functions give the same results without that bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scorebox.functions.measures import Measures, alias_columns
from scorebox.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(rows: DataFrame, order: SortOrder, size: int) -> DataFrame:
    """Return the top `size` rows, numbered in a leading `place` column. The single-task window sees only those rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(size).select(row_number.alias("place"), "*")


def number_seasons(per_season: DataFrame) -> DataFrame:
    """Sort by season and add the row number as `place`. With one row per season, an unpartitioned window is safe."""
    return per_season.withColumn(
        "place", F.row_number().over(Window.orderBy("season"))
    ).orderBy("season")


def add_running_totals(
    rows: DataFrame, by: Sequence[str], order: SortOrder, measures: Measures
) -> DataFrame:
    """Add a running total of each integer measure within its group, including the current row.

    Rows are range partitioned into similarly sized partitions regardless of group skew, then materialized so that all
    later steps see the same boundaries. Each partition is summed independently. A boundary splits at most one group,
    so each partition needs at most one row of offsets from the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_run", struct("_slice", *by))

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *by)
        .agg(
            *alias_columns({name: F.sum(measure) for name, measure in measures.items()})
        )
        .select(
            struct("_slice", *by).alias("_run"),
            count("*").over(offset_window).alias("_earlier"),
            struct(
                *alias_columns(
                    {name: F.sum(name).over(offset_window) for name in measures}
                )
            ).alias("_carried"),
        )
        .filter(col("_earlier") > 0)
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: zeroifnull(F.sum(measure).over(running_window))
        + zeroifnull(col("_carried")[name])
        for name, measure in measures.items()
    }
    return partitioned.join(broadcast(offsets), "_run", "left").select(
        *rows.columns, *alias_columns(totals)
    )


def add_row_number(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as `place`."""
    return add_running_totals(rows, by, order, {"place": lit(1)}).withColumn(
        "place", col("place").cast("int")
    )


def add_rolling_totals(
    rows: DataFrame,
    by: Sequence[str],
    position: str,
    window_size: int,
    measures: Measures,
    rows_per_block: int = 10_000,
) -> DataFrame:
    """Add a rolling sum of each measure over the last `window_size` rows of the group.

    `position` must number each group's rows without gaps. Groups are summed in overlapping blocks, with the trailing
    rows of each block replicated into the next.
    """
    own_block = floor(col(position) / rows_per_block)
    last_overlap_block = floor((col(position) + window_size - 1) / rows_per_block)
    rolling_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(position)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        rows.withColumn("_block", explode(sequence(own_block, last_overlap_block)))
        .withColumns(
            {
                name: F.sum(measure).over(rolling_window)
                for name, measure in measures.items()
            }
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )
