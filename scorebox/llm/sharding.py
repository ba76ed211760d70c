"""Split documents into contiguous, byte-balanced shards using global prefix sums and only built-in Spark functions.

Rows are range-partitioned. Per-partition totals give each partition's starting byte and row offsets, and a running sum
within the partition gives each row's offsets. No task processes more than one partition's share of a shard.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scorebox.llm.tables import write_down

_SORT_COLUMNS = ("doc_id", "size", "text_crc32")
_ASSIGNMENT_COLUMNS = (*_SORT_COLUMNS, "shard", "slot")


def assign_shards(
    documents: DataFrame, shards: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, zero-based `shard` and `slot`, and the columns in `carry`.

    A row's size is its text length in UTF-8 bytes plus one for a separator; a null text counts as empty. Rows are
    ordered by id, nulls first, and the total is split into equal byte ranges. Each row goes to the shard containing its
    midpoint, so a shard is within one row's size of the mean and may be empty if a text is larger than the mean.
    Duplicate rows each get a slot, and ties on id are broken by size and checksum. Identical texts are not co-located.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = coalesce("text", lit("")).cast("binary")
    passthrough_cols = [
        documents[f"`{name}`"]
        for name in carry
        if name.lower() not in _ASSIGNMENT_COLUMNS
    ]
    sized_df = documents.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *([struct(*passthrough_cols).alias("carried")] if passthrough_cols else []),
    )
    # Range partitioning reads its input twice, which is cheap once the texts are reduced to sizes and checksums.
    partitioned_df = (
        sized_df if passthrough_cols else write_down(sized_df)
    ).repartitionByRange(*_SORT_COLUMNS)
    prefix_sums_df = _with_prefix_sums(
        write_down(partitioned_df.withColumn("part", spark_partition_id()))
    )

    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * shards, 2 * col("total_bytes"))
    sharded_df = prefix_sums_df.withColumn("shard", shard.cast("int"))
    shard_offsets = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = col("rows_before") - col("first_row")
    assignments_df = sharded_df.join(broadcast(shard_offsets), "shard").withColumn(
        "slot", slot
    )
    return assignments_df.select(
        *_ASSIGNMENT_COLUMNS, *(["carried.*"] if passthrough_cols else [])
    )


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write all columns as Parquet to new `<path>/shard=<number>` directories, with each file sorted by slot."""
    sharded_df = assign_shards(documents, shards, carry=documents.columns)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add `bytes_before`, `rows_before` and `total_bytes`. The partition ids in `part` must follow the sort order."""
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = df.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    partition_offsets = partition_totals.select(
        "part",
        zeroifnull(F.sum("bytes").over(preceding_partitions)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_partitions)).alias("rows_before"),
        F.sum("bytes").over(all_partitions).alias("total_bytes"),
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(broadcast(partition_offsets), "part").withColumns(
        {
            "bytes_before": col("bytes_before")
            + zeroifnull(F.sum("size").over(preceding_rows)),
            "rows_before": col("rows_before") + count("*").over(preceding_rows),
        }
    )
