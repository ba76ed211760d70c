"""Queries that run a full load into a temporary store and summarize the output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from scorebox.operators import inventory
from scorebox.operators.downloads import get_served_downloads, build_serving_history
from scorebox.operators.skew import find_hot_keys, salted_join
from scorebox.operators.totals import count_rows_by_table, union_tables
from scorebox.plans import catalog, refresh, retention
from scorebox.plans.reload import DOWNLOAD_LOG, reload_archives, reload_files
from scorebox.queries.checks import check_report_sql
from scorebox.queries.sql import CURRENT_DOCUMENTS_CTE, total
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.sources.dataset import Dataset
from scorebox.sources.landing import get_latest_files
from scorebox.sources.store import TableStore

RETAINED_SEASONS = 5


def load_match_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the latest version of each file in the landing folder's arrival log and return totals per match.

    `plans.reload.reload_folder` runs the same load for a folder on a file system.
    """
    data = Dataset(spark, folder)
    tables = reload_files(
        get_latest_files(data.match_files), TableStore.temporary(spark), data.aliases
    )
    match_totals = inventory.match_inventory(
        tables.table(DELIVERIES), tables.table(MATCHES)
    )
    metric_columns = ("deliveries", "legal_balls", "runs", "wickets")
    return match_totals.select(
        "match_id", "match_date", "season", "venue", "winner", *metric_columns
    )


LOADED_MATCHES_SQL = f"""
WITH {CURRENT_DOCUMENTS_CTE}
SELECT match_id, match_date, season, venue, winner, count(innings) AS deliveries,
       count(*) FILTER (is_legal = 1) AS legal_balls, coalesce({total("runs_total")}, 0) AS runs,
       count(*) FILTER (is_wicket = 1) AS wickets
FROM new_matches LEFT JOIN new_deliveries USING (match_id) GROUP BY ALL
"""


def load_recent_seasons(
    spark: SparkSession, folder: str, seasons: int | None = RETAINED_SEASONS
) -> DataFrame:
    """Reload only the most recent seasons from the landing folder and return totals per season."""
    data = Dataset(spark, folder)
    tables = reload_files(
        get_latest_files(data.match_files),
        TableStore.temporary(spark),
        data.aliases,
        seasons,
    )
    return inventory.season_inventory(tables.table(DELIVERIES), tables.table(MATCHES))


LOADED_SEASONS_SQL = f"""
SELECT season, count(*) AS matches, {total("deliveries")} AS deliveries, {total("runs")} AS runs
FROM ({LOADED_MATCHES_SQL}) GROUP BY season QUALIFY season >= max(season) OVER () - 4
"""


def load_match_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load each competition from its latest valid download and return totals per match."""
    data = Dataset(spark, folder)
    tables = reload_archives(data.archives, TableStore.temporary(spark), data.aliases)
    matches = tables.table(MATCHES)
    match_totals = inventory.match_inventory(
        tables.table(DELIVERIES), matches, ["competition", "match_id"]
    )
    source_archives = get_served_downloads(tables.table(DOWNLOAD_LOG)).select(
        "competition", "archive_id"
    )
    joined = salted_join(
        match_totals,
        source_archives,
        ["competition"],
        find_hot_keys(matches, "competition"),
        spread_by=["match_id"],
    )
    return joined.select(
        "competition", "match_id", "archive_id", "season", "venue", "deliveries", "runs"
    )


def reload_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the download history and report each download's validation result and the data served after it."""
    tables = reload_archives(
        Dataset(spark, folder).archives, TableStore.temporary(spark)
    )
    return build_serving_history(tables.table(DOWNLOAD_LOG))


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the landing folder, publish the marts and return the data quality report, even if checks fail."""
    data = Dataset(spark, folder)
    files = get_latest_files(data.match_files)
    store = TableStore.temporary(spark)
    return refresh.weekly_refresh(files, store, data.aliases, strict=False).drop(
        "check_name"
    )


REFRESH_REPORT_SQL = f"""
WITH {CURRENT_DOCUMENTS_CTE}
SELECT check_no, measured, passed FROM ({check_report_sql("new_deliveries", "new_matches")})
"""


def refresh_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh from the archives twice, with all seasons and with the last five, and summarize each run's output.

    An `item` is a table or mart with its row count, or a data quality check with its result.
    """
    data = Dataset(spark, folder)
    store = TableStore.temporary(spark)

    def refresh_and_summarize(season_count: int) -> DataFrame:
        report = refresh.refresh_from_archives(
            data.archives, store, data.aliases, strict=False, seasons=season_count
        )
        row_counts = count_rows_by_table(
            {name: spark.table(name) for name in catalog.PUBLISHED_NAMES}, "item"
        )
        checks = report.select(
            format_string("check_%d", "check_no").alias("item"), "measured", "passed"
        )
        return union_tables([row_counts.toDF("item", "measured"), checks]).select(
            lit(season_count).alias("season_count"), "*"
        )

    return union_tables(map(refresh_and_summarize, (0, RETAINED_SEASONS)))


def keep_last_seasons(
    spark: SparkSession, folder: str, seasons: int | None = RETAINED_SEASONS
) -> DataFrame:
    """Apply season retention to copies of the stored tables and return row counts per season, before and after."""
    data = Dataset(spark, folder)
    return retention.apply_season_retention(
        data.deliveries, data.matches, TableStore.temporary(spark), seasons
    )


RETENTION_SQL = """
SELECT season, matches, deliveries, matches * kept AS kept_matches, deliveries * kept AS kept_deliveries
FROM (
    SELECT season, count(DISTINCT match_id) AS matches, count(innings) AS deliveries,
           (season >= max(season) OVER () - 4)::INT AS kept
    FROM raw_matches LEFT JOIN raw_deliveries USING (match_id) GROUP BY season
)
"""


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts and season range of the stored tables."""
    data = Dataset(spark, folder)
    return inventory.load_summary(data.deliveries, data.matches)


LOAD_SUMMARY_SQL = """
SELECT count(*) AS matches, (SELECT count(*) FROM raw_deliveries) AS deliveries,
       min(season) AS first_season, max(season) AS last_season
FROM raw_matches
"""
