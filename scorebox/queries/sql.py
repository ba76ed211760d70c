"""DuckDB SQL fragments shared across queries."""


def ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build a division in integer arithmetic that rounds half away from zero and yields null for a zero divisor."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**decimals
    return f"((sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / {scale})"


def stable_round(expr: str, decimals: int) -> str:
    """Build SQL that rounds a sum of doubles half away from zero, after a decimal cast removes floating-point error."""
    return f"round(({expr})::DECIMAL(28, 8), {decimals})::DOUBLE"


def total(expr: str) -> str:
    """Build a sum cast to BIGINT to match Spark's result type."""
    return f"sum({expr})::BIGINT"


def resolve_venue_alias(venue: str) -> str:
    """Build a non-recursive venue alias lookup that falls back to the original name."""
    return f"coalesce((SELECT new_venue FROM venue_aliases WHERE old_venue = {venue}), {venue})"


DELIVERY_KEY = "match_id, innings, over_no, ball_in_over"
BALLS_FACED = "count(*) FILTER (is_wide = 0)"
RUN_RATE = ratio("6 * sum(runs_total)", "sum(is_legal)", 2)
DELIVERIES_JOIN_MATCHES = "raw_deliveries JOIN raw_matches USING (match_id)"


def states(deliveries: str) -> str:
    """Build the `states` CTE, which adds the innings' cumulative wickets, legal balls and runs before each delivery."""
    return f"""
states AS (
    SELECT *,
           (sum(is_wicket) OVER so_far - is_wicket)::INT AS wickets_down,
           (sum(is_legal) OVER so_far - is_legal)::INT AS balls_before,
           (sum(runs_total) OVER so_far - runs_total)::INT AS runs_before
    FROM {deliveries}
    WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY over_no, ball_in_over)
)"""


# CTEs `delivery_words` and `match_words` (latest message per key) and `live_deliveries` (excludes retractions).
LATEST_MESSAGES_CTE = f"""
delivery_words AS (
    SELECT DISTINCT ON ({DELIVERY_KEY}) * FROM delivery_feed ORDER BY message_id DESC
), match_words AS (
    SELECT DISTINCT ON (match_id) * REPLACE ({resolve_venue_alias("venue")} AS venue) FROM match_feed ORDER BY message_id DESC
), live_deliveries AS (
    SELECT * FROM delivery_words WHERE NOT is_retracted
)"""

# CTEs `merged_deliveries` and `merged_matches`: the stored tables with the latest upsert or delete applied per key.
MERGED_FEEDS_CTE = f"""{LATEST_MESSAGES_CTE}, merged_deliveries AS (
    SELECT *, NULL::BIGINT AS message_id FROM raw_deliveries ANTI JOIN delivery_words USING ({DELIVERY_KEY})
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at, is_retracted, bowled_at) FROM live_deliveries
), merged_matches AS (
    SELECT *, NULL::BIGINT AS message_id FROM raw_matches ANTI JOIN match_words USING (match_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at, is_retracted) FROM match_words WHERE NOT is_retracted
)"""

# CTEs `screened_files` (every match file with its validation result) and `file_balls` (their deliveries as JSON).
VALIDATED_FILES_CTE = """
candidates AS (
    SELECT file_id, file_path, arrived_at, file_path[:-6] AS match_id,
           CASE WHEN json_valid(file_text) THEN file_text END::JSON AS doc
    FROM match_files WHERE ends_with(file_path, '.json') AND NOT contains(file_path, '/')
), file_innings AS (
    SELECT * FROM (
        SELECT file_id, generate_subscripts(parts, 1) AS innings, unnest(parts) AS body
        FROM (SELECT file_id, json_extract(doc, '$.innings[*]') AS parts FROM candidates)
    ) WHERE json_extract(body, '$.super_over')::VARCHAR IS DISTINCT FROM 'true'
), file_overs AS (
    SELECT file_id, innings, json_extract(body, '$.team') AS team, unnest(json_extract(body, '$.overs[*]')) AS body
    FROM file_innings
), file_balls AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS ball_in_over, unnest(parts) AS ball
    FROM (
        SELECT file_id, innings, team, json_extract_string(body, '$.over') AS over_no,
               json_extract(body, '$.deliveries[*]') AS parts
        FROM file_overs
    )
), incomplete AS (
    SELECT file_id FROM file_innings WHERE json_type(body, '$.overs') IS DISTINCT FROM 'ARRAY'
    UNION
    SELECT file_id FROM file_overs
    WHERE (json_type(body, '$.over') LIKE '%BIGINT' AND json_type(body, '$.deliveries') = 'ARRAY') IS NOT TRUE
    UNION
    SELECT file_id FROM file_balls
    WHERE (json_type(team) = 'VARCHAR'
           AND json_type(ball, '$.batter') = 'VARCHAR' AND json_type(ball, '$.bowler') = 'VARCHAR'
           AND json_type(ball, '$.runs.batter') LIKE '%BIGINT' AND json_type(ball, '$.runs.total') LIKE '%BIGINT'
           AND len(list_filter(json_type(ball, '$.wickets[*].kind'), lambda kind: kind = 'VARCHAR'))
               = len(json_extract(ball, '$.wickets[*]'))) IS NOT TRUE
), screened_files AS (
    SELECT *, json_extract_string(doc, '$.info.dates[0]') AS first_date,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN (try_cast(first_date AS DATE)::VARCHAR = first_date
                      AND json_type(doc, '$.info.teams[0]') = 'VARCHAR'
                      AND json_type(doc, '$.info.teams[1]') = 'VARCHAR') IS NOT TRUE THEN 'bad_info'
                WHEN file_id IN (FROM incomplete) THEN 'bad_innings'
                WHEN file_id IN (
                    SELECT file_id FROM file_overs
                    GROUP BY file_id, innings, json_extract_string(body, '$.over') HAVING count(*) > 1
                ) THEN 'repeated_over'
                ELSE 'valid' END AS verdict
    FROM candidates
)"""

_LATEST_FILES_TEMPLATE = (
    "SELECT DISTINCT ON (file_path) * FROM {} ORDER BY arrived_at DESC, file_id DESC"
)


def _extract_json_string(json_expr: str, path: str) -> str:
    return f"nullif(json_extract_string({json_expr}, '${path}'), '')"


def _resolve_player_id(role: str) -> str:
    name = f"json_extract_string(ball, '$.{role}')"
    return f"nullif(CASE WHEN map_contains(people, {name}) THEN people[{name}] ELSE {name} END, '')"


def _build_flatten_ctes(documents_query: str) -> str:
    return f"""{VALIDATED_FILES_CTE}, documents AS (
    SELECT file_id, match_id, first_date::DATE AS match_date, json_extract(doc, '$.info') AS info,
           json_extract(doc, '$.info.registry.people')::MAP(VARCHAR, VARCHAR) AS people
    FROM ({documents_query})
), new_matches AS (
    SELECT match_id, year(match_date)::INT AS season, match_date, {resolve_venue_alias(_extract_json_string("info", ".venue"))} AS venue,
           {_extract_json_string("info", ".city")} AS city,
           {_extract_json_string("info", ".teams[0]")} AS team1, {_extract_json_string("info", ".teams[1]")} AS team2,
           {_extract_json_string("info", ".toss.winner")} AS toss_winner, {_extract_json_string("info", ".toss.decision")} AS toss_decision,
           {_extract_json_string("info", ".outcome.winner")} AS winner
    FROM documents
), new_deliveries AS (
    SELECT match_id, innings::SMALLINT AS innings, {_extract_json_string("team", "")} AS batting_team,
           over_no::SMALLINT AS over_no, ball_in_over::SMALLINT AS ball_in_over,
           CASE WHEN over_no::INT >= 15 THEN 'death' WHEN over_no::INT >= 6 THEN 'middle' ELSE 'powerplay' END AS phase,
           {_resolve_player_id("batter")} AS batter_id, {_extract_json_string("ball", ".batter")} AS batter,
           {_resolve_player_id("bowler")} AS bowler_id, {_extract_json_string("ball", ".bowler")} AS bowler,
           {_extract_json_string("ball", ".runs.batter")}::SMALLINT AS runs_batter,
           {_extract_json_string("ball", ".runs.total")}::SMALLINT AS runs_total,
           json_exists(ball, '$.extras.wides')::SMALLINT AS is_wide,
           json_exists(ball, '$.extras.noballs')::SMALLINT AS is_noball,
           (is_wide + is_noball = 0)::SMALLINT AS is_legal,
           json_exists(ball, '$.wickets[0]')::SMALLINT AS is_wicket,
           (NOT list_has_all({NON_BOWLER_DISMISSALS}, json_extract_string(ball, '$.wickets[*].kind')))::SMALLINT
               AS is_bowler_wicket
    FROM file_balls JOIN documents USING (file_id)
)"""


# The kinds of dismissal that are not credited to the bowler.
NON_BOWLER_DISMISSALS = (
    "['run out', 'retired hurt', 'retired out', 'obstructing the field']"
)

# CTEs `documents`, `new_matches` and `new_deliveries`. The first variant uses each file's latest version and drops
# the file if that version is invalid; the second uses each file's latest valid version.
CURRENT_DOCUMENTS_CTE = _build_flatten_ctes(
    f"FROM ({_LATEST_FILES_TEMPLATE.format('screened_files')}) WHERE verdict = 'valid'"
)
LAST_VALID_DOCUMENTS_CTE = _build_flatten_ctes(
    _LATEST_FILES_TEMPLATE.format("screened_files WHERE verdict = 'valid'")
)
