"""Shuffle partition sizing by row count.

Adaptive query execution sizes partitions by compressed bytes. Deliveries compress so well that a partition of the
usual size holds many millions of rows and needs gigabytes of memory to sort or aggregate.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def repartition_by_row_count(
    df: DataFrame, *key_cols: str, count: int | None = None
) -> DataFrame:
    """Repartition by `key_cols`, targeting at most `ROWS_PER_TASK` rows each. Counts `df` first if `count` is None."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = ceil(
        (df.count() if count is None else count) / (cores * ROWS_PER_TASK)
    )
    return (
        df.repartition(cores * tasks_per_core, *key_cols)
        if tasks_per_core > 1
        else df.repartition(*key_cols)
    )
