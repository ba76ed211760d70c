"""Streaming queries. Each processes all available input and returns results from the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from scorebox import schemas
from scorebox.operators.inventory import match_inventory
from scorebox.queries.marts import LEAGUE_PHASE_RATES_SQL
from scorebox.queries.sql import (
    DELIVERY_KEY,
    BALLS_FACED,
    LAST_VALID_DOCUMENTS_CTE,
    LATEST_MESSAGES_CTE,
    RUN_RATE,
    ratio,
    stable_round,
    total,
)
from scorebox.schemas import DELIVERY_FEED, MATCH_FEED
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore
from scorebox.streaming import live, match_files, monitoring, running_totals


def stream_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest match files as they arrive and return per-match totals with the source file ID."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    versions = match_files.live_match_tables(
        dataset.stream(schemas.MATCH_FILES), dataset.aliases, store
    ).catch_up()
    inventory_df = match_inventory(
        store.table(schemas.DELIVERIES), store.table(schemas.MATCHES)
    )
    return inventory_df.join(versions, "match_id").select(
        "match_id", "file_id", "season", "venue", "deliveries", "runs"
    )


STREAMED_MATCHES_SQL = f"""
WITH {LAST_VALID_DOCUMENTS_CTE}
SELECT match_id, file_id, season, venue, count(innings) AS deliveries, coalesce({total("runs_total")}, 0) AS runs
FROM new_matches JOIN documents USING (match_id) LEFT JOIN new_deliveries USING (match_id) GROUP BY ALL
"""


def stream_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated delivery feed messages with late arrivals flagged."""
    log_df = monitoring.message_log(
        Dataset(spark, folder).stream(DELIVERY_FEED), TableStore.temporary(spark)
    ).catch_up()
    return log_df.select(
        "message_id", "received_at", "is_retracted", *schemas.DELIVERY_KEY, "is_late"
    )


MESSAGE_LOG_SQL = f"""
SELECT DISTINCT message_id, received_at, is_retracted, {DELIVERY_KEY},
       received_at > bowled_at + INTERVAL 600 SECONDS AS is_late
FROM delivery_feed
"""


def stream_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed volume and lag over one-hour event-time windows that slide every 15 minutes."""
    return monitoring.feed_lag(
        Dataset(spark, folder).stream(DELIVERY_FEED), TableStore.temporary(spark)
    ).catch_up()


FEED_LAG_SQL = """
SELECT to_timestamp(900 * (quarter - back)) AS window_start, count(*) AS messages,
       count(*) FILTER (is_retracted) AS retractions, count(*) FILTER (lag > 600) AS late_messages,
       max(lag) AS max_lag_seconds
FROM (
    SELECT is_retracted, (epoch_us(received_at) - epoch_us(bowled_at)) / 1e6 AS lag,
           floor(epoch(bowled_at) / 900) AS quarter, unnest(range(4)) AS back
    FROM (SELECT DISTINCT * FROM delivery_feed) WHERE bowled_at IS NOT NULL
) GROUP BY ALL
"""


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality alerts for live innings that have not been resolved by a later message."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    feeds = dataset.stream(DELIVERY_FEED), dataset.stream(MATCH_FEED)
    return monitoring.quality_alerts(*feeds, dataset.matches, store).catch_up()


OPEN_ALERTS_SQL = f"""
WITH {LATEST_MESSAGES_CTE}, known AS (
    (SELECT match_id FROM raw_matches UNION SELECT match_id FROM match_words)
    EXCEPT SELECT match_id FROM match_words WHERE is_retracted
)
SELECT match_id, innings, 'unknown_match' AS rule, count(*) AS measured
FROM live_deliveries ANTI JOIN known USING (match_id) GROUP BY ALL
UNION ALL
SELECT match_id, innings, 'missing_player', count(*)
FROM live_deliveries WHERE batter_id || bowler_id IS NULL GROUP BY ALL
UNION ALL
SELECT match_id, innings, 'overlong_innings', count(*)
FROM live_deliveries WHERE is_legal = 1 AND innings BETWEEN 1 AND 2 AND match_id <> '419155'
GROUP BY ALL HAVING count(*) > 120
"""


def stream_live_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live score for each innings after applying corrections and retractions."""
    return live.live_scoreboard(
        Dataset(spark, folder).stream(DELIVERY_FEED), TableStore.temporary(spark)
    ).catch_up()


SCOREBOARD_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT match_id, innings, count(*) AS deliveries, {total("runs_total")} AS runs, {total("is_wicket")} AS wickets,
       {total("is_legal")} AS legal_balls, max(over_no) AS last_over, {RUN_RATE} AS run_rate
FROM live_deliveries GROUP BY ALL
"""


def stream_play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each live match into continuous periods of play separated by breaks and stoppages."""
    return live.live_play_sessions(
        Dataset(spark, folder).stream(DELIVERY_FEED), TableStore.temporary(spark)
    ).catch_up()


PLAY_SESSIONS_SQL = f"""
WITH {LATEST_MESSAGES_CTE}, paused AS (
    SELECT *, bowled_at - lag(bowled_at) OVER (PARTITION BY match_id ORDER BY bowled_at) > to_seconds(600) AS resumes
    FROM live_deliveries WHERE bowled_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY match_id ORDER BY bowled_at) AS session FROM paused
)
SELECT match_id, min(bowled_at) AS first_ball_at, max(bowled_at) AS last_ball_at, count(*) AS deliveries,
       {total("runs_total")} AS runs, {total("is_wicket")} AS wickets
FROM numbered GROUP BY match_id, session
"""


def stream_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Score live deliveries with a saved model trained on the stored deliveries."""
    dataset = Dataset(spark, folder)
    return live.live_expected_runs(
        dataset.stream(DELIVERY_FEED), dataset.deliveries, TableStore.temporary(spark)
    ).catch_up()


def stream_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return live statistics for each batter-bowler pair."""
    job = running_totals.live_matchups(
        Dataset(spark, folder).stream(DELIVERY_FEED), TableStore.temporary(spark)
    )
    return job.catch_up().drop("deliveries")


LIVE_MATCHUPS_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT batter_id, bowler_id, {BALLS_FACED} AS balls, {total("runs_batter")} AS runs,
       {total("is_bowler_wicket")} AS dismissals, {ratio("100 * runs", "balls", 1)} AS strike_rate
FROM live_deliveries GROUP BY batter_id, bowler_id
"""


def stream_venue_phase_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return live run rates by venue and phase from the delivery and match feeds."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    feeds = dataset.stream(DELIVERY_FEED), dataset.stream(MATCH_FEED)
    job = running_totals.live_venue_phase_rates(*feeds, dataset.aliases, store)
    return job.catch_up().drop("deliveries")


VENUE_PHASE_RATES_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT venue, phase, {total("runs_total")} AS runs, {total("is_legal")} AS legal_balls,
       {total("is_wicket")} AS wickets, {RUN_RATE} AS run_rate
FROM live_deliveries JOIN (FROM match_words WHERE NOT is_retracted) USING (match_id) GROUP BY ALL
"""


def stream_runs_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Return live runs saved per bowler relative to the stored league rates."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    return running_totals.live_runs_saved(
        dataset.stream(DELIVERY_FEED), dataset.deliveries, store
    ).catch_up()


LIVE_RUNS_SAVED_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT bowler_id, {total("is_legal")} AS balls, {total("runs_total")} AS runs,
       fsum(is_legal * runs_per_ball) AS expected, {stable_round("expected - runs", 1)} AS runs_saved
FROM live_deliveries JOIN ({LEAGUE_PHASE_RATES_SQL}) USING (phase) WHERE runs_per_ball IS NOT NULL GROUP BY bowler_id
"""
