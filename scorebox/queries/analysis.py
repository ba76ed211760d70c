"""Analytical queries on innings, careers, teams and player identities."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import (
    batting,
    bowling,
    innings,
    leaderboards,
    players,
    teams,
    venues,
)
from scorebox.queries.sql import (
    BALLS_FACED,
    RUN_RATE,
    DELIVERIES_JOIN_MATCHES,
    ratio,
    states,
    total,
)
from scorebox.sources.dataset import Dataset


def batting_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return batting.batting_scorecards(Dataset(spark, folder).deliveries)


BATTING_SCORECARDS_SQL = f"""
SELECT match_id, innings, batter_id, min(batter) AS batter,
       (row_number() OVER (PARTITION BY match_id, innings ORDER BY min([over_no, ball_in_over])))::INT AS batting_order,
       {total("runs_batter")} AS runs, {BALLS_FACED} AS balls_faced,
       {total("runs_batter = 4")} AS fours, {total("runs_batter = 6")} AS sixes,
       {total("is_bowler_wicket")} AS dismissals, {ratio("100 * runs", "balls_faced", 2)} AS strike_rate
FROM raw_deliveries WHERE batter_id IS NOT NULL GROUP BY match_id, innings, batter_id
"""


def bowling_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bowling scorecard for each innings: balls, maidens, runs, wickets and economy."""
    return bowling.bowling_scorecards(Dataset(spark, folder).deliveries)


BOWLING_SCORECARDS_SQL = f"""
SELECT match_id, innings, bowler_id, min(bowler) AS bowler, {total("is_legal")} AS balls,
       count(DISTINCT over_no) FILTER (in_maiden) AS maidens, {total("runs_total")} AS runs,
       {total("is_bowler_wicket")} AS wickets, {RUN_RATE} AS economy
FROM (
    SELECT *, sum(is_legal) OVER own_over >= 6 AND sum(runs_total) OVER own_over = 0 AS in_maiden
    FROM raw_deliveries WINDOW own_over AS (PARTITION BY match_id, innings, over_no, bowler_id)
) WHERE bowler_id IS NOT NULL GROUP BY ALL
"""


def wicket_stands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs added by each partnership and the score at each fall of wicket."""
    return innings.wicket_stands(Dataset(spark, folder).deliveries)


WICKET_STANDS_SQL = f"""
WITH {states("raw_deliveries")}
SELECT match_id, innings, wickets_down + 1 AS stand_no, {total("runs_total")} AS runs,
       {total("is_legal")} AS legal_balls, min(over_no) AS first_over, max(over_no) AS last_over,
       last(runs_before + runs_total ORDER BY over_no, ball_in_over)::BIGINT AS score_at_end,
       bool_or(is_wicket = 1) AS ended_by_wicket
FROM states GROUP BY ALL
"""


def chase_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the over-by-over progress of each chase, with the runs needed and the required run rate."""
    return innings.chase_progress(Dataset(spark, folder).deliveries)


CHASE_PROGRESS_SQL = f"""
WITH targets AS (
    SELECT match_id, {total("runs_total")} + 1 AS target FROM raw_deliveries WHERE innings = 1 GROUP BY ALL
), overs AS (
    SELECT DISTINCT match_id, over_no, target, (sum(runs_total) OVER so_far)::BIGINT AS score,
           (sum(is_wicket) OVER so_far)::BIGINT AS wickets_down, (sum(is_legal) OVER so_far)::BIGINT AS balls_bowled
    FROM raw_deliveries JOIN targets USING (match_id) WHERE innings = 2
    WINDOW so_far AS (PARTITION BY match_id ORDER BY over_no)
)
SELECT *, greatest(target - score, 0) AS runs_needed,
       if(balls_bowled < 120, {ratio("6 * runs_needed", "120 - balls_bowled", 2)}, NULL) AS required_rate
FROM overs
"""


def batter_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's cumulative career runs and rolling strike rate after every match."""
    dataset = Dataset(spark, folder)
    return batting.batter_form(dataset.deliveries, dataset.matches)


BATTER_FORM_SQL = f"""
SELECT batter_id, match_id, match_date, row_number() OVER career AS match_no, runs, balls_faced,
       (sum(runs) OVER career)::BIGINT AS career_runs,
       {ratio("100 * sum(runs) OVER lately", "sum(balls_faced) OVER lately", 2)} AS form_strike_rate
FROM (
    SELECT batter_id, match_id, match_date, {total("runs_batter")} AS runs, {BALLS_FACED} AS balls_faced
    FROM {DELIVERIES_JOIN_MATCHES} WHERE batter_id IS NOT NULL GROUP BY ALL
)
WINDOW career AS (PARTITION BY batter_id ORDER BY match_date, match_id),
       lately AS (PARTITION BY batter_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
"""


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three run scorers and wicket takers per season, with their totals for the previous year."""
    dataset = Dataset(spark, folder)
    return leaderboards.season_leaders(dataset.deliveries, dataset.matches)


SEASON_LEADERS_SQL = f"""
WITH totals AS (
    SELECT season, 'batter' AS role, batter_id AS player_id, min(batter) AS player, {total("runs_batter")} AS total
    FROM {DELIVERIES_JOIN_MATCHES} WHERE batter_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT season, 'bowler', bowler_id, min(bowler), {total("is_bowler_wicket")}
    FROM {DELIVERIES_JOIN_MATCHES} WHERE bowler_id IS NOT NULL GROUP BY ALL
)
SELECT now.*, (rank() OVER (PARTITION BY now.season, now.role ORDER BY now.total DESC))::INT AS place,
       earlier.total AS previous_total
FROM totals AS now LEFT JOIN totals AS earlier
    ON earlier.role = now.role AND earlier.player_id = now.player_id AND earlier.season = now.season - 1
QUALIFY place <= 3
"""


def team_season_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team standings for each season."""
    dataset = Dataset(spark, folder)
    return teams.team_season_table(dataset.deliveries, dataset.matches)


_TEAM_RUN_RATE_TEMPLATE = ratio(
    "6 * sum(runs_total) FILTER (batting_team = {0})",
    "sum(is_legal) FILTER (batting_team = {0})",
    2,
)

TEAM_SEASON_TABLE_SQL = f"""
SELECT season, team, count(DISTINCT match_id) AS played, count(DISTINCT match_id) FILTER (winner = team) AS won,
       count(DISTINCT match_id) FILTER (winner = opponent) AS lost, played - won - lost AS undecided,
       {_TEAM_RUN_RATE_TEMPLATE.format("team")} AS run_rate_for, {_TEAM_RUN_RATE_TEMPLATE.format("opponent")} AS run_rate_against
FROM (
    SELECT *, unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent FROM raw_matches WHERE team1 <> team2
)
LEFT JOIN (FROM raw_deliveries WHERE innings BETWEEN 1 AND 2) USING (match_id) GROUP BY season, team
"""


def player_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every name recorded for each player id, with its date range and a current-name flag."""
    dataset = Dataset(spark, folder)
    return players.player_name_history(dataset.deliveries, dataset.matches)


PLAYER_NAME_HISTORY_SQL = f"""
SELECT player_id, name, min(match_date) AS first_date, max(match_date) AS last_date,
       count(DISTINCT match_id) AS matches,
       row_number() OVER (PARTITION BY player_id ORDER BY max(match_date) DESC, name) = 1 AS is_current
FROM (SELECT *, unnest([batter_id, bowler_id]) AS player_id, unnest([batter, bowler]) AS name FROM {DELIVERIES_JOIN_MATCHES})
WHERE player_id IS NOT NULL AND name IS NOT NULL GROUP BY player_id, name
"""


def player_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of ids linked by shared names, such as a registry id and its unregistered fallback."""
    return players.player_identity_groups(Dataset(spark, folder).deliveries)


PLAYER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT batter_id AS id, batter AS name FROM raw_deliveries UNION SELECT bowler_id, bowler FROM raw_deliveries
), reach AS (
    SELECT id AS player_id, id FROM names WHERE id IS NOT NULL
    UNION
    SELECT player_id, other.id FROM reach JOIN names USING (id) JOIN names AS other ON other.name = names.name
)
SELECT player_id, min(id) AS group_id, count(id) AS group_size FROM reach GROUP BY player_id
"""


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of batters, bowlers and matchups, per season and overall."""
    dataset = Dataset(spark, folder)
    return players.estimate_distinct_players(dataset.deliveries, dataset.matches)


def approx_par_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate low, par and high innings totals for each venue."""
    dataset = Dataset(spark, folder)
    return venues.par_scores(dataset.deliveries, dataset.matches)


def approx_busiest_batters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batter ids that account for at least 0.1% of all deliveries."""
    return players.find_hot_batter_ids(Dataset(spark, folder).deliveries)


HOT_BATTER_IDS_SQL = """
SELECT batter_id, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS all_deliveries
FROM raw_deliveries WHERE batter_id IS NOT NULL GROUP BY batter_id QUALIFY 1000 * deliveries >= all_deliveries
"""
