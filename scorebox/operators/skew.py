"""Skew handling for shuffles dominated by a few hot keys, such as the single id shared by all guest players."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

ROWS_PER_PIECE = 250_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000
SALT_COLUMN = "_piece"


def find_hot_keys(rows: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Return the values of `key` that are too frequent for one task, with their number of salt buckets (`pieces`).

    The result is capped at `MAX_HOT_KEYS`, so it can always be broadcast. A value cut off by the cap has less than
    1 / `MAX_HOT_KEYS` of the rows and is joined unsalted. If `rows` is pre-aggregated, `weight` names its count column.
    """
    counts = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(weight or lit(1)).alias("count"))
    )
    hot_keys = counts.filter(col("count") > ROWS_PER_PIECE)
    num_buckets = least(ceil(col("count") / ROWS_PER_PIECE), lit(MAX_SALT_BUCKETS))
    return (
        hot_keys.orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, num_buckets.alias("pieces"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that distributes the rows of each hot key across several tasks.

    Those rows are salted with a hash of `spread_by`, and the matching `lookup` rows are replicated for each salt.
    Null keys never match, so they are salted too, with no replication cost.
    """
    return (
        add_salt(rows, hot_keys, spread_by)
        .join(replicate_for_salts(lookup, hot_keys), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def add_salt(
    rows: DataFrame, hot_keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add `SALT_COLUMN` to the large side of a `salted_join`, assigning each row to one of its key's salt buckets."""
    key = hot_keys.columns[0]
    num_buckets = when(col(key).isNull(), MAX_SALT_BUCKETS).otherwise(
        coalesce("pieces", lit(1))
    )
    salt = pmod(xxhash64(*spread_by), num_buckets)
    return rows.join(broadcast(hot_keys), key, "left").select(
        *rows.columns, salt.alias(SALT_COLUMN)
    )


def replicate_for_salts(lookup: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row on the small side of a `salted_join` once per `SALT_COLUMN` value of its key."""
    salts = explode(sequence(lit(0), coalesce("pieces", lit(1)) - 1))
    return lookup.join(broadcast(hot_keys), hot_keys.columns[0], "left").select(
        *lookup.columns, salts.alias(SALT_COLUMN)
    )


def with_group_total(
    rows: DataFrame, key: str, total: Column, name: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add the aggregate `total` per non-null `key` to each row, as a skew-safe alternative to a window function.

    Totals for hot keys are broadcast. Their rows are then salted so they do not skew the join for the remaining keys.
    """
    totals = rows.groupBy(key).agg(count("*").alias("count"), total.alias(name))
    hot_totals = (
        totals.filter(col("count") > ROWS_PER_PIECE)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    with_hot_totals = rows.join(
        broadcast(hot_totals.select(key, col(name).alias("_served"))), key, "left"
    )
    salt = when(col("_served").isNull(), 0).otherwise(
        1 + pmod(xxhash64(*spread_by), MAX_SALT_BUCKETS)
    )
    totals_lookup = totals.select(
        struct(key, lit(0).cast("long").alias("piece")).alias("_place"), name
    )
    joined = with_hot_totals.withColumn(
        "_place", struct(key, salt.alias("piece"))
    ).join(totals_lookup, "_place", "left")
    return joined.select(*rows.columns, coalesce("_served", name).alias(name))
