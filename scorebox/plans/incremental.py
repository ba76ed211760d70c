"""Incremental update steps shared by the batch merges and the streaming jobs.

The latest message for every key, including retractions, is committed in the same version as the tables derived from
it. Updates are therefore idempotent: replaying a message has no effect, whether it is a duplicate in the feed or comes
from a job restart, and a late-arriving message can never overwrite a newer one.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from scorebox.functions.measures import Measures, alias_columns
from scorebox.operators.feeds import latest_messages_by_match
from scorebox.operators.totals import merge_partial_totals
from scorebox.schemas import DELIVERY_KEY, MATCH_KEY
from scorebox.session import run_concurrently
from scorebox.sources.store import Transaction, Revision

DELIVERY_MESSAGES = "delivery_messages"
MATCH_MESSAGES = "match_messages"


class FeedRevisions(NamedTuple):
    """The match ids affected by either feed, and all their latest messages before and after the upsert."""

    match_ids: DataFrame
    deliveries: Revision
    matches: Revision


def upsert_delivery_messages(txn: Transaction, messages: DataFrame) -> Revision:
    """Upsert the latest message per delivery. Return all stored messages of the affected matches, before and after."""
    return _upsert_messages(
        txn, DELIVERY_MESSAGES, DELIVERY_KEY, messages, messages.select("match_id")
    )


def upsert_match_messages(txn: Transaction, messages: DataFrame) -> Revision:
    """Upsert the latest message per match. Return the stored messages of the affected matches, before and after."""
    return _upsert_messages(
        txn, MATCH_MESSAGES, MATCH_KEY, messages, messages.select("match_id")
    )


def upsert_both_feeds(
    txn: Transaction, delivery_messages: DataFrame, match_messages: DataFrame
) -> FeedRevisions:
    """Upsert the latest messages of both feeds, for outputs where a message in one feed affects rows of the other."""
    affected_ids = delivery_messages.select("match_id").union(
        match_messages.select("match_id")
    )
    match_ids = txn.workspace.materialize(affected_ids.distinct())
    updates = {
        "deliveries": lambda: _upsert_messages(
            txn, DELIVERY_MESSAGES, DELIVERY_KEY, delivery_messages, match_ids
        ),
        "matches": lambda: _upsert_messages(
            txn, MATCH_MESSAGES, MATCH_KEY, match_messages, match_ids
        ),
    }
    return FeedRevisions(match_ids, **run_concurrently(txn.spark, updates))


def _upsert_messages(
    txn: Transaction,
    table: str,
    key: Sequence[str],
    messages: DataFrame,
    match_ids: DataFrame,
) -> Revision:
    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Messages for the same match are looked up together.
        return latest_messages_by_match(existing.unionByName(incoming), key)

    return txn.merge(table, match_ids, messages, merge_latest)


def filter_new_messages(messages: Revision) -> DataFrame:
    """Return the latest messages that were not stored before this revision."""
    return messages.after.join(
        messages.before.select("message_id"), "message_id", "left_anti"
    )


def map_revisions(
    transform: Callable[..., DataFrame], *revisions: Revision
) -> Revision:
    """Apply `transform` to the `before` DataFrames and, separately, to the `after` DataFrames."""
    return Revision(*(transform(*dfs) for dfs in zip(*revisions)))


def update_totals_incrementally(
    txn: Transaction,
    table: str,
    deliveries: Revision,
    group_cols: Sequence[str],
    measures: Measures,
    rates: Mapping[str, Column],
    scope: Sequence[str] | None = None,
) -> Revision:
    """Update an aggregate table by subtracting the deliveries' previous totals and adding their current totals.

    The table also counts each group's `deliveries`, and groups whose count drops to zero are deleted. `rates` are
    recomputed from the totals. Returns all rows that match a changed row on `scope`, which defaults to `group_cols`.
    """
    totals = {"deliveries": count("*"), **measures}
    before, after = (
        df.groupBy(*group_cols).agg(*alias_columns(totals)) for df in deliveries
    )
    negated = before.withColumns({name: -col(name) for name in totals})
    deltas = merge_partial_totals(after.unionByName(negated), group_cols, totals)
    deltas = txn.workspace.materialize(
        deltas.filter(greatest(*(F.abs(name) for name in totals)) > 0)
    )

    def apply_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        summed = merge_partial_totals(
            existing.select(*incoming.columns).unionByName(incoming), group_cols, totals
        )
        return summed.filter(col("deliveries") > 0).withColumns(dict(rates))

    return txn.merge(table, deltas.select(*(scope or group_cols)), deltas, apply_deltas)
