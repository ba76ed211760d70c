"""Dashboard reports with default filters, and an example ad hoc SQL query."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import leaderboards, matchups, phases, seasons, toss, venues
from scorebox.operators.seasons import ALL_SEASONS, SeasonRange
from scorebox.operators.totals import count_rows_by_table
from scorebox.plans.catalog import publish_marts, run_query
from scorebox.plans.dashboard import Selection, extract_dashboard
from scorebox.queries import marts
from scorebox.queries.sql import RUN_RATE, DELIVERIES_JOIN_MATCHES, ratio, total
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore

RECENT_DECADE = SeasonRange(2016, 2025)
_IN_RECENT_DECADE = "season BETWEEN 2016 AND 2025"


def season_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the seasons available for filtering."""
    return seasons.season_list(Dataset(spark, folder).matches)


SEASON_LIST_SQL = "SELECT season, (row_number() OVER (ORDER BY season))::INT AS place FROM raw_matches GROUP BY season"


def phase_by_season(
    spark: SparkSession, folder: str, season_range: SeasonRange = RECENT_DECADE
) -> DataFrame:
    """Return run rates per phase for a range of seasons."""
    data = Dataset(spark, folder)
    return phases.phase_by_season(data.deliveries, data.matches, season_range)


PHASE_BY_SEASON_SQL = f"""
SELECT season, phase, run_rate, * EXCLUDE (season, phase, run_rate)
FROM ({marts.PHASE_STATS_SQL}) WHERE {_IN_RECENT_DECADE}
"""


def phase_run_rate_pivot(
    spark: SparkSession, folder: str, season_range: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Pivot run rates to one row per season and one column per phase."""
    data = Dataset(spark, folder)
    return phases.phase_run_rate_pivot(data.deliveries, data.matches, season_range)


PHASE_RUN_RATE_PIVOT_SQL = f"""
FROM (SELECT season, phase, run_rate FROM ({marts.PHASE_STATS_SQL}))
PIVOT (max(run_rate) FOR phase IN ('death', 'middle', 'powerplay'))
"""


def toss_trend(
    spark: SparkSession, folder: str, season_range: SeasonRange = RECENT_DECADE
) -> DataFrame:
    """Return the toss winner's win percentage per season."""
    return toss.toss_trend(Dataset(spark, folder).matches, season_range)


TOSS_TREND_SQL = f"""
SELECT season, toss_win_pct, (row_number() OVER (ORDER BY season))::INT AS place
FROM ({marts.TOSS_IMPACT_SQL}) WHERE {_IN_RECENT_DECADE}
"""


def toss_by_decision(
    spark: SparkSession, folder: str, season_range: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Return the toss winner's win percentage per toss decision (bat or field)."""
    return toss.toss_by_decision(Dataset(spark, folder).matches, season_range)


TOSS_BY_DECISION_SQL = f"""
SELECT toss_decision, count(winner) AS matches, {total("toss_winner = winner")} AS toss_winner_won,
       {ratio("100 * toss_winner_won", "matches", 1)} AS toss_win_pct
FROM raw_matches GROUP BY toss_decision HAVING matches > 0
"""


def venue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank qualifying venues by average first innings total, with win percentages for batting first and chasing."""
    data = Dataset(spark, folder)
    return venues.venue_report(data.deliveries, data.matches)


VENUE_REPORT_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY avg_1st_inns DESC NULLS FIRST, venue))::INT AS place
FROM ({marts.VENUE_STATS_SQL}) NATURAL JOIN (SELECT * EXCLUDE (matches) FROM ({marts.CHASE_STATS_SQL}))
WHERE matches >= 10
"""


def top_run_scorers(
    spark: SparkSession, folder: str, season_range: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Return the top 25 batters by runs scored."""
    data = Dataset(spark, folder)
    return leaderboards.top_run_scorers(data.deliveries, data.matches, season_range)


TOP_RUN_SCORERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY runs DESC, batter_id, batter))::INT AS place, batter_id, batter, runs,
       balls_faced AS balls, {ratio("100 * runs", "balls_faced", 1)} AS strike_rate, sixes, fours
FROM (
    SELECT batter_id, batter, {total("COLUMNS(['runs', 'balls_faced', 'sixes', 'fours'])")}
    FROM ({marts.BATTER_SEASON_SQL}) GROUP BY ALL
) WHERE balls_faced >= 300 QUALIFY place <= 25
"""


def top_wicket_takers(
    spark: SparkSession, folder: str, season_range: SeasonRange = ALL_SEASONS
) -> DataFrame:
    """Return the top 25 bowlers by wickets taken."""
    data = Dataset(spark, folder)
    return leaderboards.top_wicket_takers(data.deliveries, data.matches, season_range)


TOP_WICKET_TAKERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY wickets DESC, bowler_id, bowler))::INT AS place, bowler_id, bowler, wickets,
       legal_balls AS balls, {ratio("6 * runs_conceded", "legal_balls", 2)} AS economy
FROM (
    SELECT bowler_id, bowler, {total("COLUMNS(['wickets', 'legal_balls', 'runs_conceded'])")}
    FROM ({marts.BOWLER_SEASON_SQL}) GROUP BY ALL
) WHERE legal_balls >= 300 QUALIFY place <= 25
"""


def top_runs_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 bowlers by runs saved relative to the league average for the phases they bowled in."""
    return leaderboards.top_runs_saved(Dataset(spark, folder).deliveries)


TOP_RUNS_SAVED_SQL = f"""
SELECT (row_number() OVER (ORDER BY runs_saved DESC, bowler_id))::INT AS place, *
FROM ({marts.BOWLER_VS_EXPECTED_SQL}) QUALIFY place <= 25
"""


def matchup_search(
    spark: SparkSession, folder: str, pattern: str = "Ö|v[ae]l"
) -> DataFrame:
    """Return the top 200 matchups by balls faced where either player's name matches `pattern`, with baselines."""
    return matchups.matchup_search(Dataset(spark, folder).deliveries, pattern)


MATCHUP_SEARCH_SQL = f"""
SELECT (row_number() OVER (ORDER BY balls DESC, batter_id, bowler_id))::INT AS place, *
FROM ({marts.MATCHUPS_VS_BASELINE_SQL})
WHERE balls >= 20 AND (regexp_matches(batter, 'Ö|v[ae]l', 'i') OR regexp_matches(bowler, 'Ö|v[ae]l', 'i'))
QUALIFY place <= 200
"""


def dashboard_extract(
    spark: SparkSession, folder: str, filters: Selection = Selection(RECENT_DECADE)
) -> DataFrame:
    """Publish all ten reports with the given filters and return their row counts."""
    data = Dataset(spark, folder)
    reports = extract_dashboard(
        data.deliveries, data.matches, TableStore.temporary(spark), filters
    )
    return count_rows_by_table(
        {name: reports.table(name) for name in reports}, "report"
    )


DASHBOARD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({query})"
    for report, query in {
        "phase_by_season": PHASE_BY_SEASON_SQL,
        "toss_trend": TOSS_TREND_SQL,
        "toss_by_decision": f"SELECT DISTINCT toss_decision FROM ({marts.TOSS_STATS_SQL}) WHERE {_IN_RECENT_DECADE}",
        "top_run_scorers": f"""
            SELECT 1 FROM ({marts.BATTER_SEASON_SQL}) WHERE {_IN_RECENT_DECADE}
            GROUP BY batter_id, batter HAVING sum(balls_faced) >= 300 LIMIT 25""",
        "top_wicket_takers": f"""
            SELECT 1 FROM ({marts.BOWLER_SEASON_SQL}) WHERE {_IN_RECENT_DECADE}
            GROUP BY bowler_id, bowler HAVING sum(legal_balls) >= 300 LIMIT 25""",
        "season_list": SEASON_LIST_SQL,
        "phase_innings_stats": marts.PHASE_INNINGS_STATS_SQL,
        "venue_report": VENUE_REPORT_SQL,
        "top_runs_saved": TOP_RUNS_SAVED_SQL,
        "matchup_search": f"FROM ({marts.MATCHUPS_VS_BASELINE_SQL}) WHERE balls >= 20 LIMIT 200",
    }.items()
)

TEAM_RATES_ELSEWHERE_QUERY = """
SELECT d.batting_team, m.season, sum(d.runs_total) AS runs, sum(d.is_legal) AS legal_balls,
       round(try_divide(6.0 * sum(d.runs_total), sum(d.is_legal)), 2) AS run_rate
FROM (
    SELECT match_id, batting_team, sum(runs_total) AS runs_total, sum(is_legal) AS is_legal
    FROM raw_deliveries GROUP BY ALL
) AS d JOIN raw_matches AS m ON d.match_id = m.match_id
WHERE m.venue <> ? AND m.season BETWEEN ? AND ?
GROUP BY ALL
"""


def run_bound_query(
    spark: SparkSession,
    folder: str,
    venue: str = "St. Orrowin's Ground",
    first: int = 2016,
    last: int = 2025,
) -> DataFrame:
    """Return run rate per team and season, excluding `venue`, using parameterized Spark SQL on the published tables."""
    data = Dataset(spark, folder)
    publish_marts(data.deliveries, data.matches)
    return run_query(spark, TEAM_RATES_ELSEWHERE_QUERY, [venue, first, last])


TEAM_RATES_ELSEWHERE_SQL = f"""
SELECT batting_team, season, {total("runs_total")} AS runs, {total("is_legal")} AS legal_balls, {RUN_RATE} AS run_rate
FROM {DELIVERIES_JOIN_MATCHES} WHERE venue <> 'St. Orrowin''s Ground' AND {_IN_RECENT_DECADE} GROUP BY ALL
"""
