"""Incremental queries. Each runs a job against a temporary copy of the stored tables and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from scorebox.operators.inventory import match_inventory
from scorebox.plans import batting_mart, feed_merge, merge
from scorebox.queries.sql import (
    CURRENT_DOCUMENTS_CTE,
    DELIVERY_KEY,
    BALLS_FACED,
    MERGED_FEEDS_CTE,
    resolve_venue_alias,
    ratio,
    total,
)
from scorebox.schemas import DELIVERIES, MATCH_COLUMNS, MATCHES
from scorebox.sources.dataset import Dataset
from scorebox.sources.landing import get_latest_files
from scorebox.sources.store import TableStore


def upsert_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landing files into the stored tables and label each match as 'added', 'replaced' or 'kept'."""
    dataset = Dataset(spark, folder)
    files = get_latest_files(dataset.match_files)
    store = TableStore.temporary(spark)
    tables = merge.upsert_match_files(
        files, store, dataset.aliases, dataset.deliveries, dataset.matches
    )
    inventory_df = match_inventory(tables.table(DELIVERIES), tables.table(MATCHES))
    with_origin_df = inventory_df.join(
        tables.table(merge.LAST_UPSERT), "match_id", "left"
    )
    origin = coalesce("origin", lit("kept")).alias("origin")
    return with_origin_df.select(
        "match_id", origin, "season", "venue", "deliveries", "runs"
    )


UPSERTED_MATCHES_SQL = f"""
WITH {CURRENT_DOCUMENTS_CTE}, merged AS (
    SELECT match_id, if(match_id IN (SELECT match_id FROM raw_matches), 'replaced', 'added') AS origin,
           season, venue, runs_total
    FROM new_matches LEFT JOIN new_deliveries USING (match_id)
    UNION ALL
    SELECT match_id, 'kept', season, venue, runs_total
    FROM (FROM raw_matches ANTI JOIN new_matches USING (match_id)) LEFT JOIN raw_deliveries USING (match_id)
)
SELECT match_id, origin, season, venue, count(runs_total) AS deliveries, coalesce({total("runs_total")}, 0) AS runs
FROM merged GROUP BY ALL
"""


def merge_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery table after merging the feed's new deliveries, corrections and retractions."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    return feed_merge.merge_delivery_feed(
        dataset.delivery_feed, store, dataset.deliveries
    ).table(DELIVERIES)


MERGED_DELIVERIES_SQL = f"WITH {MERGED_FEEDS_CTE} SELECT * FROM merged_deliveries"


def merge_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge fixture, toss, result and withdrawal messages and return the match table with delivery counts."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    tables = feed_merge.merge_match_feed(
        dataset.match_feed, store, dataset.aliases, dataset.deliveries, dataset.matches
    )
    inventory_df = match_inventory(tables.table(DELIVERIES), tables.table(MATCHES))
    return inventory_df.select(*MATCH_COLUMNS, "message_id", "deliveries")


MERGED_MATCHES_SQL = f"""
WITH {MERGED_FEEDS_CTE}
SELECT m.*, (SELECT count(*) FROM raw_deliveries AS d WHERE d.match_id = m.match_id) AS deliveries
FROM merged_matches AS m
"""


def daily_feed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all days of both feeds and return the end-of-day status of each match with a message that day."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    feeds = dataset.delivery_feed, dataset.match_feed
    tables = feed_merge.daily_refresh(
        *feeds, store, dataset.aliases, dataset.deliveries, dataset.matches
    )
    return tables.table(feed_merge.DAILY_STATUS)


DAILY_STATUS_SQL = f"""
WITH days AS (
    SELECT timezone('UTC', received_at)::DATE AS day, match_id FROM delivery_feed
    UNION SELECT timezone('UTC', received_at)::DATE, match_id FROM match_feed
), said_of_matches AS (
    SELECT match_id, NULL AS said_on, NULL AS message_id, false AS is_retracted, venue, winner FROM raw_matches
    UNION ALL
    SELECT match_id, timezone('UTC', received_at)::DATE, message_id, is_retracted, {resolve_venue_alias("venue")}, winner
    FROM match_feed
), said_of_deliveries AS (
    SELECT {DELIVERY_KEY}, NULL AS said_on, NULL AS message_id, false AS is_retracted, runs_total FROM raw_deliveries
    UNION ALL
    SELECT {DELIVERY_KEY}, timezone('UTC', received_at)::DATE, message_id, is_retracted, runs_total FROM delivery_feed
), listed AS (
    SELECT DISTINCT ON (day, match_id) * FROM days JOIN said_of_matches USING (match_id)
    WHERE said_on IS NULL OR said_on <= day ORDER BY message_id DESC NULLS LAST
), played AS (
    SELECT day, match_id, count(*) AS balls, {total("runs_total")} AS scored FROM (
        SELECT DISTINCT ON (day, {DELIVERY_KEY}) * FROM days JOIN said_of_deliveries USING (match_id)
        WHERE said_on IS NULL OR said_on <= day ORDER BY message_id DESC NULLS LAST
    ) WHERE NOT is_retracted GROUP BY ALL
)
SELECT day, match_id, is_retracted IS NOT NULL AS is_published, venue, winner,
       if(is_published, coalesce(balls, 0), 0) AS deliveries, if(is_published, coalesce(scored, 0), 0) AS runs,
       coalesce(balls, 0) - deliveries AS held
FROM days LEFT JOIN (FROM listed WHERE NOT is_retracted) USING (day, match_id) LEFT JOIN played USING (day, match_id)
"""


def refresh_batter_season(spark: SparkSession, folder: str) -> DataFrame:
    """Build the batting mart, refresh it from both feeds and return each row with its change type."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    deliveries = dataset.deliveries
    matches = dataset.matches
    initial_mart = batting_mart.build_batting_mart(deliveries, matches, store)
    refreshed_mart = batting_mart.refresh_batting_mart(
        deliveries, matches, dataset.delivery_feed, dataset.match_feed, store
    )
    return batting_mart.diff_mart(initial_mart, refreshed_mart)


_BATTING_SQL_TEMPLATE = f"""
    SELECT batter_id, season, {total("runs_batter")} AS runs, {BALLS_FACED} AS balls_faced,
           {ratio("100 * runs", "balls_faced", 2)} AS strike_rate,
           {total("runs_batter = 6")} AS sixes, {total("runs_batter = 4")} AS fours
    FROM {{0}}_deliveries JOIN {{0}}_matches USING (match_id) GROUP BY batter_id, season
"""

REFRESHED_BATTING_SQL = f"""
WITH {MERGED_FEEDS_CTE}, built AS ({_BATTING_SQL_TEMPLATE.format("raw")}), rebuilt AS ({_BATTING_SQL_TEMPLATE.format("merged")})
SELECT rebuilt.*,
       CASE WHEN built.season IS NULL THEN 'added' WHEN built IS DISTINCT FROM rebuilt THEN 'updated' ELSE 'same' END
           AS change
FROM rebuilt LEFT JOIN built ON built.batter_id IS NOT DISTINCT FROM rebuilt.batter_id AND built.season = rebuilt.season
"""
