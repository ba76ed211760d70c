"""Deduplicate and apply the scorers' change feeds.

A message either contains a full match or delivery record, or retracts it. Messages may arrive late, out of order or
more than once; for each key, the message with the highest `message_id` is the latest and takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    desc,
    floor,
    lag,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from scorebox.functions.measures import alias_columns, build_struct, sum_columns
from scorebox.operators.innings import (
    SECTIONED_KEY,
    partition_by_match_section,
    count_rows_per_match,
)
from scorebox.operators.lookup import null_safe_join
from scorebox.operators.skew import MAX_HOT_KEYS
from scorebox.operators.totals import union_tables
from scorebox.schemas import DELIVERY_KEY, MATCH_KEY

LATE_AFTER_SECONDS = 600

# A match has a few hundred deliveries. One with more messages than this would skew its partition.
FLOOD_MESSAGES = 10_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the latest row per key. Partial aggregation drops superseded rows before the shuffle."""
    values = struct(*(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*key)
        .agg(max_by(values, order).alias("_last"))
        .select(*key, "_last.*")
        .select(*rows.columns)
    )


def latest_messages(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest message per key, including retractions."""
    return latest_per_key(messages, key, "message_id")


def latest_messages_by_match(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `latest_messages` partitioned by match and sorted by key, using a single shuffle.

    Skewed matches are shuffled by the full key instead, with superseded messages dropped first.
    """
    parts = [messages]
    if list(key) != MATCH_KEY:
        hot_keys = count_rows_per_match(messages).filter(col("count") > FLOOD_MESSAGES)
        hot_keys = broadcast(
            hot_keys.orderBy(desc("count"), "match_id").limit(MAX_HOT_KEYS)
        )
        regular, skewed = (
            null_safe_join(messages, hot_keys, MATCH_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        # Messages from different matches arrive interleaved. Sorting them greatly improves shuffle compression.
        parts = [regular.sortWithinPartitions(*key).repartition("match_id"), skewed]
    return union_tables(
        latest_messages(part, key).sortWithinPartitions(*key) for part in parts
    )


def in_force(words: DataFrame) -> DataFrame:
    """Filter out retractions from the latest messages in `words`."""
    return words.filter(~col("is_retracted"))


def apply_changes(target: DataFrame, words: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `target` with the latest messages in `words` applied as upserts and deletes."""
    return target.join(words, list(key), "left_anti").unionByName(
        in_force(words).select(*target.columns)
    )


def filter_newer_messages(
    messages: DataFrame, words: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep messages that are newer than their key's latest message in `words`, or whose key is not in `words`."""
    known_ids = words.select(*key, col("message_id").alias("known_id"))
    return null_safe_join(
        messages, known_ids, key, "left_anti", col("message_id") <= col("known_id")
    )


def day_received() -> Column:
    """Return the UTC `day` on which a message arrived, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds("received_at") / 86_400).cast("int")
    ).alias("day")


def status_by_day(
    match_days: DataFrame,
    deliveries: DataFrame,
    matches: DataFrame,
    delivery_feed: DataFrame,
    match_feed: DataFrame,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the match status for each `day` and `match_id` in `match_days`, after applying that day's messages.

    `deliveries` and `runs` are counted while the match `is_published` (has a match row); otherwise its deliveries are
    reported as `held`. Stored rows are treated as messages with a null id and day, so they sort first. Each window
    partition has one row per day. `sizes` optionally gives a precomputed `count` of deliveries and messages per match.
    """

    def as_messages(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"message_id": lit(None).cast("long"), "is_retracted": lit(False)}
        )

    is_upsert = ~col("is_retracted")
    measures = dict(
        deliveries=is_upsert.cast("long"),
        runs=is_upsert.cast("long") * col("runs_total"),
    )
    delivery_message = build_struct(message_id=col("message_id"), **measures)
    stored = as_messages(deliveries).select(
        *DELIVERY_KEY, delivery_message.alias("word")
    )
    incoming = delivery_feed.groupBy(*DELIVERY_KEY, day_received()).agg(
        F.max(delivery_message).alias("word")
    )
    delivery_window = Window.partitionBy(*SECTIONED_KEY).orderBy("day")
    deltas = (
        partition_by_match_section(union_tables([stored, incoming]), sizes)
        .withColumn("word", F.max("word").over(delivery_window))
        .withColumn("previous", lag("word").over(delivery_window))
        .withColumns(
            {
                name: col("word")[name] - zeroifnull(f"previous.{name}")
                for name in measures
            }
        )
        .groupBy("match_id", "day")
        .agg(*sum_columns(measures))
    )
    match_message = build_struct(
        message_id=col("message_id"), row=when(is_upsert, struct("venue", "winner"))
    )
    match_history = union_tables(
        [as_messages(matches), match_feed.select("*", day_received())]
    )
    match_updates = match_history.select("match_id", "day", match_message.alias("word"))

    daily = (
        union_tables([match_days, deltas, match_updates])
        .groupBy("match_id", "day")
        .agg(*sum_columns(measures), F.max("word").alias("word"))
    )
    match_window = Window.partitionBy("match_id").orderBy("day")
    totals = {name: zeroifnull(F.sum(name).over(match_window)) for name in measures}
    status = daily.select(
        "day",
        "match_id",
        F.max("word").over(match_window)["row"].alias("row"),
        *alias_columns(totals),
    )
    is_published = col("row").isNotNull()
    return status.filter(col("day").isNotNull()).select(
        "day",
        "match_id",
        is_published.alias("is_published"),
        "row.venue",
        "row.winner",
        *(when(is_published, col(name)).otherwise(0).alias(name) for name in measures),
        when(is_published, 0).otherwise(col("deliveries")).alias("held"),
    )


def lag_seconds() -> Column:
    """Return seconds from `bowled_at` to `received_at`; negative if the scorer's clock is ahead, null if unknown."""
    return (unix_micros("received_at") - unix_micros("bowled_at")) / 1_000_000


def is_late() -> Column:
    """Return whether a message's lag exceeds `LATE_AFTER_SECONDS`; null if `bowled_at` is unknown."""
    return lag_seconds() > LATE_AFTER_SECONDS
