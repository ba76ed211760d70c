"""Merge the scorers' change feeds into the stored tables.

Deliveries that must not be published, such as those of a withdrawn match, are quarantined in 'held_deliveries'. They
still receive updates there, and are released once their match is published. The merge is therefore idempotent, and
its result does not depend on how messages are batched across runs or across the jobs in this module.

Each job accepts initial tables. They are read only by the first run on a store, which copies them.
A row inserted or updated by a message carries that `message_id`.
"""

from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from scorebox.operators.aliases import apply_aliases
from scorebox.operators.feeds import (
    day_received,
    in_force,
    filter_newer_messages,
    status_by_day,
)
from scorebox.operators.innings import (
    SECTIONED_KEY,
    partition_by_match_section,
    count_rows_per_match,
)
from scorebox.operators.lookup import (
    null_safe_join,
    key_buckets,
    build_key_range_filter,
    filter_by_keys,
    split_by_buckets,
)
from scorebox.operators.quality import any_null, require_integrity
from scorebox.operators.totals import union_tables
from scorebox.plans.incremental import (
    MATCH_MESSAGES,
    filter_new_messages,
    upsert_delivery_messages,
    upsert_match_messages,
)
from scorebox.schemas import (
    DELIVERIES,
    DELIVERY_KEY,
    MATCH_FEED,
    MATCH_KEY,
    MATCHES,
    SCHEMAS,
)
from scorebox.session import run_concurrently
from scorebox.sources.store import Transaction, Snapshot, TableStore

HELD_DELIVERIES = "held_deliveries"
DAILY_STATUS = "daily_status"
_LAST_APPLIED_DAY_KEY = "feeds_applied_through"
_HOLDS_UNANNOUNCED_KEY = "holds_unannounced"

# Broadcast up to this many held match ids to avoid shuffling the deliveries.
MAX_BROADCAST_MATCHES = 500_000


class TablePair(NamedTuple):
    """The deliveries and matches tables, either of which may be None."""

    deliveries: DataFrame | None
    matches: DataFrame | None


def merge_feeds(
    delivery_feed: DataFrame | None,
    match_feed: DataFrame | None,
    store: TableStore,
    aliases: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    matches: DataFrame | None = None,
) -> Snapshot:
    """Apply both feeds in one transaction. Orphan deliveries are allowed, but those of withdrawn matches are held."""
    with store.change() as txn:
        delivery_updates = match_updates = None
        if delivery_feed is not None:
            delivery_updates = filter_new_messages(
                upsert_delivery_messages(txn, delivery_feed)
            )
        if match_feed is not None:
            match_updates = filter_new_messages(
                upsert_match_messages(txn, apply_aliases(match_feed, aliases))
            )
        _apply_feed_updates(
            txn,
            delivery_updates,
            match_updates,
            TablePair(deliveries, matches),
            hold_unannounced=False,
        )
    return store.snapshot(txn.version)


def merge_delivery_feed(
    feed: DataFrame, store: TableStore, deliveries: DataFrame | None = None
) -> Snapshot:
    """Apply new deliveries, corrections and retractions."""
    return merge_feeds(feed, None, store, deliveries=deliveries)


def merge_match_feed(
    feed: DataFrame,
    store: TableStore,
    aliases: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    matches: DataFrame | None = None,
) -> Snapshot:
    """Apply fixture, toss, result and withdrawal messages."""
    return merge_feeds(None, feed, store, aliases, deliveries, matches)


def daily_refresh(
    delivery_feed: DataFrame,
    match_feed: DataFrame,
    store: TableStore,
    aliases: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    matches: DataFrame | None = None,
    through: date | None = None,
) -> Snapshot:
    """Apply both feeds in one transaction, from the last applied day to the UTC day `through` (inclusive), if given.

    All orphan deliveries are held, including those already stored. The 'daily_status' table gets an end-of-day row for
    each day and match with a message; it is the same whether days are applied one at a time or in a batch.
    """
    with store.change() as txn:
        since = (
            date.fromisoformat(txn.notes[_LAST_APPLIED_DAY_KEY])
            if _LAST_APPLIED_DAY_KEY in txn.notes
            else None
        )
        delivery_feed, match_feed = (
            _filter_by_received_date(feed, since, through)
            for feed in (delivery_feed, match_feed)
        )
        match_feed = apply_aliases(match_feed, aliases)
        delivery_revision = upsert_delivery_messages(txn, delivery_feed)
        match_revision = upsert_match_messages(txn, match_feed)
        daily_activity = union_tables(
            feed.select(day_received(), "match_id")
            for feed in (delivery_feed, match_feed)
        )
        daily_activity = txn.workspace.materialize(
            daily_activity.groupBy("day", "match_id").count()
        )
        initial = TablePair(deliveries, matches)
        feed_match_ids = daily_activity.select("match_id")
        updates = filter_new_messages(delivery_revision), filter_new_messages(
            match_revision
        )
        before, row_counts = _apply_feed_updates(
            txn, *updates, initial, hold_unannounced=True, mentioned=feed_match_ids
        )

        range_filter = build_key_range_filter(feed_match_ids)
        status = status_by_day(
            daily_activity.drop("count"),
            *(filter_by_keys(df, feed_match_ids, range_filter) for df in before),
            filter_newer_messages(
                delivery_feed, delivery_revision.before, DELIVERY_KEY
            ),
            filter_newer_messages(match_feed, match_revision.before, MATCH_KEY),
            sizes=union_tables(
                [
                    filter_by_keys(row_counts, feed_match_ids, range_filter),
                    daily_activity.drop("day"),
                ]
            ),
        )
        written = txn.replace(
            DAILY_STATUS, daily_activity.select("match_id", "day"), status
        ).after
        last_day = written.agg(F.max("day")).first()[0]
        if last_day:
            txn.notes[_LAST_APPLIED_DAY_KEY] = last_day.isoformat()
    return store.snapshot(txn.version)


def _apply_feed_updates(
    txn: Transaction,
    delivery_updates: DataFrame | None,
    match_updates: DataFrame | None,
    initial: TablePair,
    hold_unannounced: bool,
    mentioned: DataFrame | None = None,
) -> tuple[TablePair, DataFrame]:
    """Rewrite the matches affected by the updates and validate their integrity.

    Returns the pre-update rows, including held deliveries, and their `count_rows_per_match`. Both cover at least the
    `mentioned` matches: those referenced by any message, new or not.
    """

    def get_table_or_default(
        name: str, default: DataFrame | None, schema_name: str
    ) -> DataFrame:
        if name in txn:
            return txn.table(name)
        return (
            txn.spark.createDataFrame([], SCHEMAS[schema_name]).limit(0)
            if default is None
            else default
        )

    is_first_run = DELIVERIES not in txn
    is_initial_merge = is_first_run and delivery_updates is not None
    published = get_table_or_default(DELIVERIES, initial.deliveries, DELIVERIES)
    current_matches = get_table_or_default(MATCHES, initial.matches, MATCHES)
    before = TablePair(
        union_tables(
            [published, get_table_or_default(HELD_DELIVERIES, None, DELIVERIES)]
        ),
        current_matches,
    )
    stored_counts = count_rows_per_match(before.deliveries)
    if is_initial_merge:
        stored_counts = txn.workspace.materialize(stored_counts)

    affected_dfs = [
        updates for updates in (delivery_updates, match_updates) if updates is not None
    ]
    if hold_unannounced and not txn.notes.get(_HOLDS_UNANNOUNCED_KEY):
        published_counts = (
            stored_counts if is_initial_merge else count_rows_per_match(published)
        )
        affected_dfs.append(
            published_counts.join(current_matches, "match_id", "left_anti")
        )
    txn.notes[_HOLDS_UNANNOUNCED_KEY] = hold_unannounced
    update_counts = txn.workspace.materialize(
        count_rows_per_match(union_tables(df.select("match_id") for df in affected_dfs))
    )
    match_ids = update_counts.select("match_id")

    if match_updates is not None:
        match_upserts = _select_active_records(match_updates, MATCHES)
        txn.replace(
            MATCHES, match_updates.select("match_id"), match_upserts, initial.matches
        )
        current_matches = txn.table(MATCHES)
    known_matches = filter_by_keys(current_matches, match_ids)
    held_ids = match_ids.join(known_matches, "match_id", "left_anti")
    if not hold_unannounced:
        withdrawn = get_table_or_default(MATCH_MESSAGES, None, MATCH_FEED).filter(
            col("is_retracted")
        )
        held_ids = held_ids.join(withdrawn, "match_id", "left_semi")
    held_ids = txn.workspace.materialize(held_ids)
    held_match_count = held_ids.count()

    if is_initial_merge:
        # The first run writes every match, but only updated or held matches need a shuffle. The rest are passed
        # through from the stored table or the latest messages without repartitioning.
        target_ids = match_ids if mentioned is None else mentioned
        rewrite_ids = union_tables(
            [
                null_safe_join(stored_counts, target_ids, MATCH_KEY, "left_semi"),
                held_ids,
            ]
        )
        buckets = txn.workspace.materialize(key_buckets(rewrite_ids, "match_id"))
        to_rewrite, unchanged = split_by_buckets(before.deliveries, buckets, "match_id")
        delivery_updates, inserts = split_by_buckets(
            delivery_updates, buckets, "match_id"
        )
        rewrite_counts, _ = split_by_buckets(stored_counts, buckets, "match_id")
        passthrough_dfs, seed_deliveries = [
            unchanged,
            _select_active_records(inserts, DELIVERIES),
        ], None
        before = before._replace(deliveries=to_rewrite)
    else:
        to_rewrite = filter_by_keys(before.deliveries, match_ids)
        rewrite_counts, passthrough_dfs, seed_deliveries = (
            count_rows_per_match(to_rewrite),
            [],
            initial.deliveries,
        )

    flagged = _merge_delivery_updates(
        to_rewrite, delivery_updates, union_tables([rewrite_counts, update_counts])
    )
    if held_match_count:
        flagged = txn.workspace.materialize(flagged)
        if is_initial_merge:
            before = before._replace(
                deliveries=flagged.filter(col("is_word").isNull()).select(
                    *to_rewrite.columns
                )
            )
    merged = flagged.filter("stays").drop("is_word", "stays")
    publishable, held = _split_held_deliveries(merged, held_ids, held_match_count)
    writes = {
        DELIVERIES: lambda: txn.replace(
            DELIVERIES,
            match_ids,
            union_tables([publishable, *passthrough_dfs]),
            seed_deliveries,
        ).after,
        HELD_DELIVERIES: lambda: txn.replace(HELD_DELIVERIES, match_ids, held).after,
    }
    written = run_concurrently(txn.spark, writes)
    to_validate = (
        (txn.table(DELIVERIES), current_matches)
        if is_first_run
        else (written[DELIVERIES], known_matches)
    )
    require_integrity(*to_validate, allow_orphans=not hold_unannounced)
    return before, stored_counts


def _merge_delivery_updates(
    deliveries: DataFrame, updates: DataFrame | None, row_counts: DataFrame
) -> DataFrame:
    """Union the deliveries with the latest message per key, flagging the rows to keep in `stays`.

    Rows are clustered by match in a single shuffle. The marts pre-aggregate per match before shuffling, which only
    helps if a match's rows are co-located. `row_counts` holds the `count_rows_per_match` of both inputs. `is_word` is
    true for an update and null for a stored row.
    """
    if updates is None:
        clustered = deliveries.hint("rebalance", "match_id").sortWithinPartitions(
            *DELIVERY_KEY
        )
        return clustered.withColumn("stays", lit(True))
    update_rows = updates.select(
        *SCHEMAS[DELIVERIES].names,
        "message_id",
        "is_retracted",
        lit(True).alias("is_word"),
    )
    is_unchanged = F.max("is_word").over(
        Window.partitionBy(*SECTIONED_KEY)
    ).isNull() | any_null(*DELIVERY_KEY)
    should_keep = when(col("is_word"), ~col("is_retracted")).otherwise(is_unchanged)
    combined = partition_by_match_section(
        union_tables([update_rows, deliveries]), row_counts
    )
    return combined.withColumn("stays", should_keep).drop("is_retracted", "section")


def _split_held_deliveries(
    deliveries: DataFrame, held_ids: DataFrame, held_match_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split the deliveries into those to publish and those to hold."""
    if not held_match_count:
        return deliveries, deliveries.limit(0)
    if held_match_count <= MAX_BROADCAST_MATCHES:
        held_ids = broadcast(held_ids)
    publishable, held = (
        null_safe_join(deliveries, held_ids, MATCH_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return publishable, held


def _select_active_records(messages: DataFrame, table_name: str) -> DataFrame:
    return in_force(messages).select(*SCHEMAS[table_name].names, "message_id")


def _filter_by_received_date(
    feed: DataFrame, since: date | None, through: date | None
) -> DataFrame:
    if since:
        feed = feed.filter(
            col("received_at") >= datetime.combine(since, time(), timezone.utc)
        )
    if through:
        feed = feed.filter(
            col("received_at")
            < datetime.combine(through + timedelta(days=1), time(), timezone.utc)
        )
    return feed
