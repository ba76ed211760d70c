"""Data marts built from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import batting, bowling, innings, phases, toss, venues
from scorebox.operators import matchups as pairs
from scorebox.operators.totals import count_rows_by_table
from scorebox.plans import catalog
from scorebox.queries.sql import (
    BALLS_FACED,
    RUN_RATE,
    DELIVERIES_JOIN_MATCHES,
    ratio,
    stable_round,
    total,
)
from scorebox.sources.dataset import Dataset


def batter_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs, balls faced, strike rate and boundaries per batter and season."""
    data = Dataset(spark, folder)
    return batting.batter_season(data.deliveries, data.matches)


BATTER_SEASON_SQL = f"""
SELECT batter_id, min(batter) AS batter, season, {total("runs_batter")} AS runs, {BALLS_FACED} AS balls_faced,
       {ratio("100 * runs", "balls_faced", 2)} AS strike_rate,
       {total("(runs_batter = 6)::INT")} AS sixes, {total("(runs_batter = 4)::INT")} AS fours
FROM {DELIVERIES_JOIN_MATCHES} GROUP BY batter_id, season
"""


def batter_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's career strike rate and dismissal rate, used as the baseline for matchups."""
    return batting.batter_overall(Dataset(spark, folder).deliveries)


BATTER_OVERALL_SQL = f"""
SELECT batter_id, 100 * runs / faced AS overall_sr, outs / faced AS dis_per_ball
FROM (
    SELECT batter_id, sum(runs_batter) AS runs, sum(is_bowler_wicket) AS outs, nullif({BALLS_FACED}, 0) AS faced
    FROM raw_deliveries GROUP BY ALL
)
"""


def bowler_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return wickets, legal balls, runs conceded and economy per bowler and season."""
    data = Dataset(spark, folder)
    return bowling.bowler_season(data.deliveries, data.matches)


BOWLER_SEASON_SQL = f"""
SELECT bowler_id, min(bowler) AS bowler, season, {total("is_bowler_wicket")} AS wickets,
       {total("is_legal")} AS legal_balls, {total("runs_total")} AS runs_conceded, {RUN_RATE} AS economy
FROM {DELIVERIES_JOIN_MATCHES} GROUP BY ALL
"""


def bowler_phase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return legal balls, wickets and runs per bowler and innings phase."""
    return bowling.bowler_phase_totals(Dataset(spark, folder).deliveries)


BOWLER_PHASE_TOTALS_SQL = f"""
SELECT bowler_id, min(bowler) AS bowler, phase,
       {total("is_legal")} AS balls, {total("is_bowler_wicket")} AS wkts, {total("runs_total")} AS runs
FROM raw_deliveries GROUP BY ALL
"""


def league_phase_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return league-wide wickets and runs per legal ball in each phase, used as the baseline for bowlers."""
    return bowling.league_phase_rates(Dataset(spark, folder).deliveries)


LEAGUE_PHASE_RATES_SQL = f"""
SELECT phase, sum(wkts) / nullif(sum(balls), 0) AS wk_rate, sum(runs) / nullif(sum(balls), 0) AS runs_per_ball
FROM ({BOWLER_PHASE_TOTALS_SQL}) GROUP BY ALL
"""


def bowler_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Compare qualifying bowlers' wickets and runs with the league average for the phases they bowled in."""
    return bowling.bowler_vs_expected(Dataset(spark, folder).deliveries)


BOWLER_VS_EXPECTED_SQL = f"""
SELECT bowler_id, min(bowler) AS bowler, {total("is_legal")} AS balls, {total("is_bowler_wicket")} AS wickets,
       {stable_round("fsum(is_legal * wk_rate)", 1)} AS expected_wickets,
       {stable_round("wickets - fsum(is_legal * wk_rate)", 1)} AS wickets_above_expected,
       {RUN_RATE} AS economy,
       {stable_round("fsum(is_legal * runs_per_ball) - sum(runs_total)", 1)} AS runs_saved
FROM raw_deliveries NATURAL JOIN ({LEAGUE_PHASE_RATES_SQL}) GROUP BY bowler_id HAVING balls >= 200
"""


def matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return balls, runs, dismissals and strike rate per batter-bowler pair."""
    return pairs.matchups(Dataset(spark, folder).deliveries)


MATCHUPS_SQL = f"""
SELECT batter_id, min(batter) AS batter, bowler_id, min(bowler) AS bowler, {BALLS_FACED} AS balls,
       {total("runs_batter")} AS runs, {total("is_bowler_wicket")} AS dismissals,
       {ratio("100 * runs", "balls", 1)} AS strike_rate
FROM raw_deliveries GROUP BY batter_id, bowler_id
"""


def matchups_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each matchup with the batter's career rates."""
    return pairs.matchups_vs_baseline(Dataset(spark, folder).deliveries)


MATCHUPS_VS_BASELINE_SQL = f"""
SELECT batter_id, bowler_id, batter, bowler, balls, runs, dismissals, strike_rate,
       {ratio("100 * all_runs", "all_balls", 1)} AS batter_overall_sr,
       {ratio("(10 * strike_rate)::BIGINT * all_balls - 1000 * all_runs", "10 * all_balls", 1)} AS sr_diff,
       {ratio("balls * all_outs", "all_balls", 2)} AS expected_dismissals,
       {ratio("dismissals * all_balls - balls * all_outs", "all_balls", 2)} AS dismissals_vs_expected
FROM (
    SELECT *, sum(balls) OVER career AS all_balls, sum(runs) OVER career AS all_runs,
           sum(dismissals) OVER career AS all_outs
    FROM ({MATCHUPS_SQL}) WHERE batter_id IS NOT NULL WINDOW career AS (PARTITION BY batter_id)
)
"""


def phase_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs, wickets and run rate per season and phase."""
    data = Dataset(spark, folder)
    return phases.phase_stats(data.deliveries, data.matches)


PHASE_STATS_SQL = f"""
SELECT season, phase, {total("runs_total")} AS runs, {total("is_legal")} AS legal_balls,
       {total("is_wicket")} AS wickets, {RUN_RATE} AS run_rate
FROM {DELIVERIES_JOIN_MATCHES} GROUP BY ALL
"""


def phase_innings_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare first and second innings by phase, sorted in report order."""
    return phases.phase_by_innings(Dataset(spark, folder).deliveries)


PHASE_INNINGS_STATS_SQL = f"""
SELECT innings, phase, count(DISTINCT match_id) AS matches, {total("runs_total")} AS runs,
       {total("is_legal")} AS legal_balls, {RUN_RATE} AS run_rate, {total("is_wicket")} AS wickets,
       {ratio("legal_balls", "wickets", 1)} AS balls_per_wicket
FROM raw_deliveries GROUP BY innings, phase
"""


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toss winner's win percentage per season."""
    return toss.toss_impact(Dataset(spark, folder).matches)


TOSS_IMPACT_SQL = f"""
SELECT season, count(winner) AS matches, {total("((toss_winner = winner) IS TRUE)::INT")} AS toss_winner_won,
       {ratio("100 * toss_winner_won", "matches", 1)} AS toss_win_pct
FROM raw_matches GROUP BY season HAVING matches > 0
"""


def toss_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toss winner's win percentage per season and toss decision (bat or field)."""
    return toss.toss_stats(Dataset(spark, folder).matches)


TOSS_STATS_SQL = f"""
SELECT season, toss_decision, count(winner) AS matches, {total("toss_winner = winner")} AS toss_winner_won,
       {ratio("100 * toss_winner_won", "matches", 1)} AS toss_win_pct
FROM raw_matches GROUP BY season, toss_decision HAVING matches > 0
"""


def bat_first_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team that batted first in each match with a winner, derived from the toss."""
    return toss.bat_first_team(Dataset(spark, folder).matches)


BAT_FIRST_TEAM_SQL = """
SELECT match_id, venue, season, winner,
       if(toss_decision = 'bat', toss_winner, if(toss_winner = team1, team2, team1)) AS bat_first_team
FROM raw_matches WHERE winner IS NOT NULL
"""


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total runs per match and innings."""
    return innings.innings_totals(Dataset(spark, folder).deliveries)


INNINGS_TOTALS_SQL = f"SELECT match_id, innings, {total('runs_total')} AS runs FROM raw_deliveries GROUP BY ALL"


def venue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count and average first and second innings totals per venue."""
    data = Dataset(spark, folder)
    return venues.venue_stats(data.deliveries, data.matches)


VENUE_STATS_SQL = f"""
SELECT venue, count(DISTINCT match_id) AS matches,
       {ratio("sum(runs_total) FILTER (innings = 1)", "count(DISTINCT match_id) FILTER (innings = 1)", 1)}
           AS avg_1st_inns,
       {ratio("sum(runs_total) FILTER (innings = 2)", "count(DISTINCT match_id) FILTER (innings = 2)", 1)}
           AS avg_2nd_inns
FROM {DELIVERIES_JOIN_MATCHES} GROUP BY ALL
"""


def chase_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return win percentages for batting first and chasing at each venue."""
    return venues.chase_stats(Dataset(spark, folder).matches)


CHASE_STATS_SQL = f"""
SELECT venue, count(*) AS matches,
       {ratio("100 * sum(winner = bat_first_team)", "matches", 1)} AS bat_first_win_pct,
       {ratio("100 * sum(winner <> bat_first_team)", "matches", 1)} AS chase_win_pct
FROM ({BAT_FIRST_TEAM_SQL}) GROUP BY venue
"""


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Register both stored tables and the twelve marts in the catalog and return their row counts."""
    data = Dataset(spark, folder)
    table_names = catalog.publish_marts(data.deliveries, data.matches)
    return count_rows_by_table(
        {name: spark.table(name) for name in table_names}, "name"
    )


PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "raw_matches": "FROM raw_matches",
        "raw_deliveries": "FROM raw_deliveries",
        "batter_season": BATTER_SEASON_SQL,
        "batter_overall": BATTER_OVERALL_SQL,
        "bowler_season": BOWLER_SEASON_SQL,
        "bowler_vs_expected": BOWLER_VS_EXPECTED_SQL,
        "matchups": MATCHUPS_SQL,
        "matchups_vs_baseline": MATCHUPS_VS_BASELINE_SQL,
        "phase_stats": PHASE_STATS_SQL,
        "phase_innings_stats": PHASE_INNINGS_STATS_SQL,
        "toss_impact": TOSS_IMPACT_SQL,
        "toss_stats": TOSS_STATS_SQL,
        "venue_stats": VENUE_STATS_SQL,
        "chase_stats": CHASE_STATS_SQL,
    }.items()
)
