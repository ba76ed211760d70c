"""A materialized batting mart that is updated incrementally from the delivery and match feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from scorebox.functions.measures import Measures, batting_totals, strike_rate
from scorebox.operators.feeds import apply_changes
from scorebox.operators.seasons import with_season
from scorebox.operators.totals import aggregate_by_season
from scorebox.plans.incremental import (
    update_totals_incrementally,
    map_revisions,
    upsert_both_feeds,
)
from scorebox.schemas import DELIVERY_KEY, MATCH_KEY
from scorebox.sources.store import TableStore

BATTING_MART = "batter_season"
_KEY = ["batter_id", "season"]


def build_batting_mart(
    deliveries: DataFrame, matches: DataFrame, store: TableStore
) -> DataFrame:
    """Build and return the mart from the stored tables only, overwriting everything in the store."""
    totals = aggregate_by_season(
        deliveries,
        matches,
        ["batter_id"],
        {"deliveries": count("*"), **batting_totals()},
    )
    with store.change() as txn:
        txn.clear()
        txn.put({BATTING_MART: totals.withColumns(_rate_measures())})
    return txn.table(BATTING_MART)


def refresh_batting_mart(
    deliveries: DataFrame,
    matches: DataFrame,
    delivery_feed: DataFrame,
    match_feed: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Apply feed messages to the mart that was built from these stored tables, and return it.

    Only matches referenced by the messages are re-aggregated: once as of the previous run, and once in their current
    state. The delta is applied to the mart.
    """
    with store.change() as txn:
        if BATTING_MART not in txn:
            raise KeyError(f"the batting mart has not been built in {store.root}")
        revisions = upsert_both_feeds(txn, delivery_feed, match_feed)
        stored_deliveries = txn.workspace.materialize(
            deliveries.join(revisions.match_ids, "match_id", "left_semi")
        )
        stored_matches = matches.join(revisions.match_ids, "match_id", "left_semi")

        def apply_messages(
            delivery_messages: DataFrame, match_messages: DataFrame
        ) -> DataFrame:
            updated_deliveries = apply_changes(
                stored_deliveries, delivery_messages, DELIVERY_KEY
            )
            return with_season(
                updated_deliveries,
                apply_changes(stored_matches, match_messages, MATCH_KEY),
            )

        affected = map_revisions(
            apply_messages, revisions.deliveries, revisions.matches
        )
        update_totals_incrementally(
            txn, BATTING_MART, affected, _KEY, batting_totals(), _rate_measures()
        )
    return txn.table(BATTING_MART)


def diff_mart(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `after` with their `change` relative to `before`: 'added', 'updated' or 'same'."""
    measures = struct(*batting_totals())
    previous = before.select(
        struct(*_KEY).alias("earlier_key"), measures.alias("earlier")
    )
    change_type = (
        when(col("earlier").isNull(), "added")
        .when(col("earlier") != measures, "updated")
        .otherwise("same")
    )
    joined = after.join(previous, struct(*_KEY) == col("earlier_key"), "left")
    return joined.select(
        *_KEY,
        "runs",
        "balls_faced",
        "strike_rate",
        "sixes",
        "fours",
        change_type.alias("change"),
    )


def _rate_measures() -> Measures:
    return {"strike_rate": strike_rate("runs", "balls_faced", 2)}
