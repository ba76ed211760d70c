"""Selective key lookups in large tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    lit,
    pmod,
    rpad,
    width_bucket,
    xxhash64,
)

NUM_KEY_RANGES = 32
KEY_BUCKETS = 1_000_000


def null_safe_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    key_conditions = [col(key).eqNullSafe(col(f"_key_{key}")) for key in on]
    return rows.join(
        keys.withColumnsRenamed({key: f"_key_{key}" for key in on}),
        [*key_conditions, *conditions],
        how,
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, range_filter: Column | None = None
) -> DataFrame:
    """Keep rows matching `keys`. Pass `range_filter` to reuse a `build_key_range_filter` result for the same keys."""
    return null_safe_join(
        rows.filter(
            build_key_range_filter(keys) if range_filter is None else range_filter
        ),
        keys,
        keys.columns,
        "left_semi",
    )


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a range predicate that covers all `keys`.

    The first key column is summarized as a few narrow ranges, regardless of the number of keys, so predicate pushdown
    can skip the Parquet data between them. An outlier key gets its own range.
    """
    name, dtype = keys.dtypes[0]
    key = col(name)
    numeric_key = (
        conv(rpad(F.hex(key), 14, "0"), 16, 10).cast("double")
        if dtype == "string"
        else key.cast("double")
    )
    min_key, max_key = (
        keys.agg(agg_func(numeric_key)).scalar() for agg_func in (F.min, F.max)
    )
    range_id = width_bucket(numeric_key, min_key, max_key, NUM_KEY_RANGES)
    bucketed = keys.filter(key.isNotNull()).select(key, range_id.alias("range"))
    ranges = (
        bucketed.groupBy("range")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .toArrow()
        .to_pylist()
    )
    return reduce(
        or_,
        (key.between(bounds["low"], bounds["high"]) for bounds in ranges),
        key.isNull(),
    )


def key_buckets(keys: DataFrame, key: str) -> DataFrame:
    """Return the distinct hash buckets of `key`: at most `KEY_BUCKETS` rows, regardless of key cardinality."""
    return keys.select(_hash_bucket(key).alias("_bucket")).distinct()


def split_by_buckets(
    rows: DataFrame, buckets: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key hashes into `buckets` (from `key_buckets`) and the rest, without a shuffle.

    The first result contains all rows for the original keys, plus false positives from bucket collisions.
    """
    join_condition = _hash_bucket(key) == col("_bucket")
    matched, unmatched = (
        rows.join(broadcast(buckets), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return matched, unmatched


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(KEY_BUCKETS))
