"""The data quality report for the stored tables, and its drill-down queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from scorebox import schemas
from scorebox.operators import audits, feeds, quality
from scorebox.operators.totals import union_tables
from scorebox.plans import catalog, quarantine, sql_checks
from scorebox.plans.sql_checks import SqlCheck
from scorebox.queries import marts
from scorebox.queries.sql import MERGED_FEEDS_CTE, total
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore

# (table name, key name, key columns)
CANDIDATE_KEYS = [
    (schemas.MATCHES, "match", schemas.MATCH_KEY),
    (schemas.MATCH_FEED, "match", schemas.MATCH_KEY),
    (schemas.MATCH_FEED, "message", ["message_id"]),
    (schemas.DELIVERIES, "delivery", schemas.DELIVERY_KEY),
    (schemas.DELIVERY_FEED, "delivery", schemas.DELIVERY_KEY),
    (schemas.DELIVERY_FEED, "message", ["message_id"]),
    (schemas.MATCH_FILES, "path", ["file_path"]),
]

# Checks beyond the standard ones: delivery-level rules, reconciliation of mart totals, and minimum thresholds.
CUSTOM_CHECKS = [
    SqlCheck(
        "total_below_bat",
        "SELECT count(*) FROM raw_deliveries WHERE runs_total < runs_batter",
    ),
    SqlCheck(
        "long_overs",
        "SELECT count(*) FROM "
        "(SELECT 1 FROM raw_deliveries GROUP BY match_id, innings, over_no HAVING sum(is_legal) > 6)",
    ),
    SqlCheck(
        "batting_runs_gap",
        "SELECT (SELECT sum(runs) FROM batter_season) - (SELECT sum(runs_batter) FROM raw_deliveries)",
    ),
    SqlCheck(
        "matchup_wickets_gap",
        "SELECT (SELECT sum(dismissals) FROM matchups) - (SELECT sum(is_bowler_wicket) FROM raw_deliveries)",
    ),
    SqlCheck(
        "qualified_bowlers", "SELECT count(*) FROM bowler_vs_expected", minimum=25
    ),
    SqlCheck("lowest_run_rate", "SELECT min(run_rate) FROM phase_stats", minimum=6),
    SqlCheck(
        "decided_in_2023",
        "SELECT sum(matches) FROM toss_impact WHERE season = 2023",
        minimum=50,
    ),
]


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eleven standard checks and return the report. Use `quality.require_checks_passed` to raise on failure."""
    dataset = Dataset(spark, folder)
    return quality.run_checks(dataset.deliveries, dataset.matches, dataset.aliases)


def check_report_sql(deliveries: str, matches: str) -> str:
    """Build the SQL that runs the eleven standard checks on the named tables."""
    return f"""
SELECT *, if(check_no = 11, measured >= 200, measured = 0) AS passed FROM (VALUES
    (1, 'repeated match ids',
     (SELECT count(*) FROM (FROM {matches} QUALIFY row_number() OVER (PARTITION BY match_id) > 1))),
    (2, 'matches without a venue', (SELECT count(*) - count(venue) FROM {matches})),
    (3, 'venues that carry a former name',
     (SELECT count(*) FROM {matches} SEMI JOIN venue_aliases ON contains(venue, stale_text))),
    (4, 'toss winners that did not play',
     (SELECT count(*) FROM {matches} WHERE toss_winner <> team1 AND toss_winner <> team2)),
    (5, 'winners that did not play', (SELECT count(*) FROM {matches} WHERE winner <> team1 AND winner <> team2)),
    (6, 'deliveries without a match row', (SELECT count(*) FROM {deliveries} ANTI JOIN {matches} USING (match_id))),
    (7, 'matches without deliveries', (SELECT count(*) FROM {matches} ANTI JOIN {deliveries} USING (match_id))),
    (8, 'deliveries that lack a player id', (SELECT count(*) - count(batter_id || bowler_id) FROM {deliveries})),
    (9, 'overlong innings', (SELECT count(*) FROM ({_overlong_innings_sql(deliveries)}))),
    (10, 'thin seasons', (SELECT count(*) FILTER (n < 50) FROM (SELECT count(*) AS n FROM {matches} GROUP BY season))),
    (11, 'matches stored', (SELECT count(*) FROM {matches}))
) AS report(check_no, check_name, measured)
"""


def _overlong_innings_sql(deliveries: str) -> str:
    return f"""
SELECT match_id, innings, {total("balls")} AS legal_balls, count(*) FILTER (balls > 6) AS long_overs,
       min(over_no) FILTER (balls > 6) AS first_long_over
FROM (SELECT match_id, innings, over_no, sum(is_legal) AS balls FROM {deliveries} GROUP BY ALL)
GROUP BY match_id, innings HAVING legal_balls > 120 AND innings BETWEEN 1 AND 2 AND match_id <> '419155'
"""


CHECK_REPORT_SQL = check_report_sql("raw_deliveries", "raw_matches")


def run_sql_checks(
    spark: SparkSession, folder: str, checks: Sequence[SqlCheck] = CUSTOM_CHECKS
) -> DataFrame:
    """Run SQL checks on the tables and marts, and return the report without raising on failed checks."""
    dataset = Dataset(spark, folder)
    catalog.publish_marts(dataset.deliveries, dataset.matches)
    return sql_checks.run_sql_checks(spark, checks).select(
        "check_name", "measured", "minimum", "passed"
    )


CUSTOM_CHECK_REPORT_SQL = f"""
WITH batter_season AS ({marts.BATTER_SEASON_SQL}), matchups AS ({marts.MATCHUPS_SQL}),
     bowler_vs_expected AS ({marts.BOWLER_VS_EXPECTED_SQL}), phase_stats AS ({marts.PHASE_STATS_SQL}),
     toss_impact AS ({marts.TOSS_IMPACT_SQL})
SELECT *, (measured >= minimum OR minimum IS NULL AND measured = 0) IS TRUE AS passed FROM (VALUES
    {", ".join(f"('{name}', ({sql})::DOUBLE, {minimum or 'NULL'}::DOUBLE)" for name, sql, minimum in CUSTOM_CHECKS)}
) AS report(check_name, measured, minimum)
"""


def quarantine_failed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine matches that fail a check, and return the kept and quarantined delivery counts per match id."""
    dataset = Dataset(spark, folder)
    store = TableStore.temporary(spark)
    snapshot = quarantine.quarantine_failed_matches(
        dataset.deliveries, dataset.matches, dataset.aliases, store
    )
    combined_df = union_tables(
        snapshot.table(name).withColumn("table", lit(name)) for name in snapshot
    )
    return combined_df.groupBy("match_id", "failed_checks").agg(
        count_if(col("table") == schemas.DELIVERIES).alias("kept_deliveries"),
        count_if(
            col("table") == quarantine.QUARANTINE_TABLES[schemas.DELIVERIES]
        ).alias("quarantined_deliveries"),
    )


QUARANTINE_SPLIT_SQL = f"""
WITH failures AS (
    SELECT match_id, 2 AS check_no FROM raw_matches WHERE venue IS NULL
    UNION SELECT match_id, 3 FROM raw_matches JOIN venue_aliases ON contains(venue, stale_text)
    UNION SELECT match_id, 4 FROM raw_matches WHERE toss_winner <> team1 AND toss_winner <> team2
    UNION SELECT match_id, 5 FROM raw_matches WHERE winner <> team1 AND winner <> team2
    UNION SELECT match_id, 6 FROM raw_deliveries ANTI JOIN raw_matches USING (match_id)
    UNION SELECT match_id, 7 FROM raw_matches ANTI JOIN raw_deliveries USING (match_id)
    UNION SELECT match_id, 8 FROM raw_deliveries WHERE batter_id || bowler_id IS NULL
    UNION SELECT match_id, 9 FROM ({_overlong_innings_sql("raw_deliveries")})
)
SELECT match_id, failed_checks, count(innings) FILTER (failed_checks IS NULL) AS kept_deliveries,
       count(innings) - kept_deliveries AS quarantined_deliveries
FROM raw_matches FULL JOIN raw_deliveries USING (match_id)
LEFT JOIN (
    SELECT match_id, string_agg(check_no::VARCHAR, ',' ORDER BY check_no) AS failed_checks FROM failures GROUP BY ALL
) USING (match_id)
GROUP BY match_id, failed_checks
"""


def check_overlong_innings(spark: SparkSession, folder: str) -> DataFrame:
    """Return innings with more than 120 legal balls, along with the first miscounted over."""
    return audits.overlong_innings(Dataset(spark, folder).deliveries)


OVERLONG_INNINGS_SQL = _overlong_innings_sql("raw_deliveries")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates for each candidate key of the incoming and stored tables."""
    dataset = Dataset(spark, folder)

    def count_duplicates(table: str, key_name: str, key_cols: list[str]) -> DataFrame:
        labels = lit(table).alias("table_name"), lit(key_name).alias("key_name")
        return audits.count_duplicate_keys(dataset.table(table), key_cols).select(
            *labels, "*"
        )

    return union_tables(count_duplicates(*candidate) for candidate in CANDIDATE_KEYS)


DUPLICATE_KEYS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{name}' AS key_name, coalesce({total("copies")}, 0) AS row_count,
       row_count - count(*) AS surplus, count(*) FILTER (copies > 1) AS repeated_keys, surplus = 0 AS passed
FROM (SELECT count(*) AS copies FROM {table} GROUP BY {", ".join(key)})
""" for table, name, key in CANDIDATE_KEYS)


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of the stored tables."""
    dataset = Dataset(spark, folder)
    return audits.count_missing_values(dataset.deliveries, dataset.matches)


MISSING_VALUES_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS null_rows,
       count(DISTINCT match_id) AS matches_affected, count(*) = 0 AS passed
FROM {table} WHERE {column} IS NULL
""" for table, columns in audits.EXPECTED_COLUMNS.items() for column in columns)


def check_stale_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored venues that still contain a former name, and whether the alias table has a mapping for them."""
    dataset = Dataset(spark, folder)
    return audits.find_stale_venues(dataset.matches, dataset.aliases)


STALE_VENUES_SQL = """
SELECT venue, stale_text, count(DISTINCT match_id) AS matches, min(season) AS first_season,
       max(season) AS last_season, venue IN (SELECT old_venue FROM venue_aliases) AS has_alias
FROM raw_matches JOIN venue_aliases ON contains(venue, stale_text) GROUP BY venue, stale_text
"""


def check_team_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches whose toss winner or winner is neither of the two teams."""
    return audits.find_invalid_winners(Dataset(spark, folder).matches)


TEAM_MEMBERSHIP_SQL = """
FROM (
    SELECT match_id, 'toss_winner' AS column_name, toss_winner AS found, team1, team2 FROM raw_matches
    UNION ALL
    SELECT match_id, 'winner', winner, team1, team2 FROM raw_matches
) WHERE found <> team1 AND found <> team2
"""


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity: return match ids present in only one of the two stored tables."""
    dataset = Dataset(spark, folder)
    return audits.find_unmatched_ids(dataset.deliveries, dataset.matches)


UNMATCHED_IDS_SQL = """
SELECT match_id, 'orphan_deliveries' AS problem, count(*) AS deliveries, NULL::INT AS season
FROM raw_deliveries ANTI JOIN raw_matches USING (match_id) GROUP BY match_id
UNION ALL
SELECT match_id, 'empty_match', 0, season FROM raw_matches ANTI JOIN raw_deliveries USING (match_id)
"""


def check_season_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per season, and flag seasons that have too few or none."""
    return audits.season_coverage(Dataset(spark, folder).matches)


SEASON_COVERAGE_SQL = """
SELECT season, count(match_id) AS matches,
       CASE WHEN matches >= 50 THEN 'ok' WHEN matches > 0 THEN 'thin' ELSE 'missing' END AS status
FROM (SELECT unnest(generate_series(min(season), max(season)))::INT AS season FROM raw_matches)
LEFT JOIN raw_matches USING (season) GROUP BY season
"""


def reconcile_results(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each recorded winner with the innings totals aggregated from the deliveries."""
    dataset = Dataset(spark, folder)
    return audits.reconcile_results(dataset.deliveries, dataset.matches)


RECONCILED_RESULTS_SQL = f"""
WITH sides AS (
    SELECT match_id, innings, {total("runs_total")} AS runs, min(batting_team) AS team FROM raw_deliveries GROUP BY ALL
)
SELECT m.match_id, winner, a.runs AS first_runs, b.runs AS second_runs,
       CASE sign(a.runs - b.runs) WHEN 1 THEN a.team WHEN -1 THEN b.team END AS leader,
       CASE WHEN a.runs + b.runs IS NULL THEN 'incomplete'
            WHEN winner IS DISTINCT FROM leader THEN 'differs' ELSE 'agrees' END AS status
FROM raw_matches AS m
LEFT JOIN sides AS a ON a.match_id = m.match_id AND a.innings = 1
LEFT JOIN sides AS b ON b.match_id = m.match_id AND b.innings = 2
"""


def check_delivery_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-merge check: count deliveries that would violate each consistency rule once the feed is applied."""
    return audits.count_inconsistent_deliveries(
        _apply_delivery_feed(Dataset(spark, folder))
    )


DELIVERY_RULES_SQL = f"WITH {MERGED_FEEDS_CTE}" + "UNION ALL".join(
    f"""
SELECT '{rule}' AS rule, count(*) AS deliveries, count(DISTINCT match_id) AS matches, count(*) = 0 AS passed
FROM merged_deliveries WHERE NOT ({predicate})
"""
    for rule, predicate in {
        "phase_fits_over": "phase = if(over_no >= 15, 'death', if(over_no >= 6, 'middle', 'powerplay'))",
        "legal_unless_wide_or_no_ball": "(is_legal = 1) = (is_wide <> 1 AND is_noball <> 1)",
        "bowler_wicket_is_wicket": "is_bowler_wicket <> 1 OR is_wicket = 1",
        "total_includes_batter_runs": "runs_batter BETWEEN 0 AND runs_total",
        "no_batter_runs_off_wide": "is_wide <> 1 OR runs_batter = 0",
    }.items()
)


def check_missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-merge check: return innings that would have gaps in their over or ball sequence once the feed is applied."""
    return audits.find_delivery_gaps(_apply_delivery_feed(Dataset(spark, folder)))


MISSING_DELIVERIES_SQL = f"""
WITH {MERGED_FEEDS_CTE}, gaps AS (
    SELECT match_id, innings, over_no, ball_in_over - 1 - lag(ball_in_over, 1, 0) OVER this_over AS skipped
    FROM merged_deliveries WINDOW this_over AS (PARTITION BY match_id, innings, over_no ORDER BY ball_in_over)
)
SELECT match_id, innings, max(over_no) + 1 - count(DISTINCT over_no) AS missing_overs,
       {total("skipped")} AS missing_balls
FROM gaps GROUP BY match_id, innings HAVING missing_overs > 0 OR missing_balls > 0
"""


def _apply_delivery_feed(dataset: Dataset) -> DataFrame:
    latest_changes = feeds.latest_messages(dataset.delivery_feed, schemas.DELIVERY_KEY)
    return feeds.apply_changes(dataset.deliveries, latest_changes, schemas.DELIVERY_KEY)
