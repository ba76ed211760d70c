"""Feed monitoring: message logging, lag metrics and data quality alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window

from scorebox.functions.measures import alias_columns, sum_columns
from scorebox.operators.feeds import in_force, is_late, lag_seconds, apply_changes
from scorebox.operators.lookup import filter_by_keys
from scorebox.operators.quality import (
    compute_innings_quality_metrics,
    exceeds_legal_ball_limit,
)
from scorebox.plans.incremental import upsert_both_feeds
from scorebox.schemas import INNINGS_KEY, MATCH_KEY
from scorebox.sources.store import Transaction, TableStore
from scorebox.streaming.runner import StreamJob, multiplex_streams, demultiplex_batch

MESSAGE_LOG = "message_log"
FEED_LAG = "feed_lag"
OPEN_ALERTS = "open_alerts"


def message_log(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that logs each message exactly once with an `is_late` flag. Deduplication has no time limit."""

    def apply_batch(txn: Transaction, messages: DataFrame) -> None:
        _append_new_messages(txn, messages.withColumn("is_late", is_late()))

    return StreamJob(feed, store, apply_batch, MESSAGE_LOG)


def feed_lag(
    feed: DataFrame,
    store: TableStore,
    duration: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamJob:
    """Build a job that tracks feed volume and lag in sliding event-time windows. Each timestamped message counts once."""
    counts = dict(
        messages=count("*"),
        retractions=count_if("is_retracted"),
        late_messages=count_if(is_late()),
    )

    def merge_metrics(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        max_lag = F.max("max_lag_seconds").alias("max_lag_seconds")
        return (
            existing_df.unionByName(updates_df)
            .groupBy("window_start")
            .agg(*sum_columns(counts), max_lag)
        )

    def apply_batch(txn: Transaction, messages: DataFrame) -> None:
        timestamped_df = messages.filter(col("bowled_at").isNotNull())
        metrics_df = (
            _append_new_messages(
                txn,
                timestamped_df.select(
                    "message_id", "received_at", "is_retracted", "bowled_at"
                ),
            )
            .groupBy(
                window("bowled_at", duration, slide)["start"].alias("window_start")
            )
            .agg(*alias_columns(counts), F.max(lag_seconds()).alias("max_lag_seconds"))
        )
        txn.merge(
            FEED_LAG, metrics_df.select("window_start"), metrics_df, merge_metrics
        )

    return StreamJob(feed, store, apply_batch, FEED_LAG)


def quality_alerts(
    delivery_feed: DataFrame,
    match_feed: DataFrame,
    matches: DataFrame,
    store: TableStore,
) -> StreamJob:
    """Build a job that tracks open data quality alerts for live innings. A message on either feed can resolve an alert.

    A match is known if its latest match feed message is not a retraction or, with no messages, if it is in `matches`.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        revisions = upsert_both_feeds(
            txn,
            demultiplex_batch(batch_df, "delivery"),
            demultiplex_batch(batch_df, "match"),
        )
        stored_ids = matches.select("match_id").join(
            revisions.match_ids, "match_id", "left_semi"
        )
        known_ids = apply_changes(stored_ids, revisions.matches.after, MATCH_KEY)
        txn.replace(
            OPEN_ALERTS,
            revisions.match_ids,
            find_rule_violations(in_force(revisions.deliveries.after), known_ids),
        )

    return StreamJob(
        multiplex_streams(delivery=delivery_feed, match=match_feed),
        store,
        apply_batch,
        OPEN_ALERTS,
    )


def find_rule_violations(deliveries: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return one row per innings and violated `rule`, with the observed count in `measured`."""
    rules = dict(
        unknown_match=when(col("is_known").isNull(), col("deliveries")),
        missing_player=col("anonymous"),
        overlong_innings=when(exceeds_legal_ball_limit(), col("legal_balls")),
    )
    metrics_df = compute_innings_quality_metrics(deliveries).join(
        known_ids.withColumn("is_known", lit(True)), "match_id", "left"
    )
    return metrics_df.unpivot(
        INNINGS_KEY, alias_columns(rules), "rule", "measured"
    ).filter(col("measured") > 0)


def _append_new_messages(txn: Transaction, messages: DataFrame) -> DataFrame:
    """Deduplicate messages against the log, then append and return the new ones."""
    messages = messages.distinct()
    if MESSAGE_LOG in txn:
        messages = txn.workspace.materialize(messages)
        # IDs increase in send order, so the lookup scans only recent parts of the log and those matching old duplicates.
        logged_ids = filter_by_keys(
            txn.table(MESSAGE_LOG).select("message_id"), messages.select("message_id")
        )
        messages = messages.join(logged_ids, "message_id", "left_anti")
    return txn.append(MESSAGE_LOG, messages)
