"""Map each built-in query to its reference SQL, or to None if it is tested another way."""

from scorebox.queries import (
    analysis,
    checks,
    ingestion,
    loads,
    marts,
    modelling,
    reports,
    streams,
    updates,
)

_SQL_BY_QUERY = {
    loads.load_match_folder: loads.LOADED_MATCHES_SQL,
    loads.load_recent_seasons: loads.LOADED_SEASONS_SQL,
    loads.load_match_archives: None,
    loads.reload_all_or_nothing: None,
    loads.weekly_refresh: loads.REFRESH_REPORT_SQL,
    loads.refresh_from_archives: None,
    loads.keep_last_seasons: loads.RETENTION_SQL,
    loads.load_summary: loads.LOAD_SUMMARY_SQL,
    ingestion.validate_match_documents: ingestion.FILE_VERDICTS_SQL,
    ingestion.flatten_matches: ingestion.FLAT_MATCHES_SQL,
    ingestion.flatten_deliveries: ingestion.FLAT_DELIVERIES_SQL,
    ingestion.unregistered_players: ingestion.UNREGISTERED_PLAYERS_SQL,
    ingestion.extras_and_dismissal_kinds: ingestion.EXTRAS_AND_DISMISSAL_KINDS_SQL,
    ingestion.normalize_venues: ingestion.NORMALIZED_VENUES_SQL,
    ingestion.read_archive_members: None,
    ingestion.validate_archive_members: None,
    ingestion.archive_snapshot_diff: None,
    marts.batter_season: marts.BATTER_SEASON_SQL,
    marts.batter_overall: marts.BATTER_OVERALL_SQL,
    marts.bowler_season: marts.BOWLER_SEASON_SQL,
    marts.bowler_phase_totals: marts.BOWLER_PHASE_TOTALS_SQL,
    marts.league_phase_rates: marts.LEAGUE_PHASE_RATES_SQL,
    marts.bowler_vs_expected: marts.BOWLER_VS_EXPECTED_SQL,
    marts.matchups: marts.MATCHUPS_SQL,
    marts.matchups_vs_baseline: marts.MATCHUPS_VS_BASELINE_SQL,
    marts.phase_stats: marts.PHASE_STATS_SQL,
    marts.phase_innings_stats: marts.PHASE_INNINGS_STATS_SQL,
    marts.toss_impact: marts.TOSS_IMPACT_SQL,
    marts.toss_stats: marts.TOSS_STATS_SQL,
    marts.bat_first_team: marts.BAT_FIRST_TEAM_SQL,
    marts.innings_totals: marts.INNINGS_TOTALS_SQL,
    marts.venue_stats: marts.VENUE_STATS_SQL,
    marts.chase_stats: marts.CHASE_STATS_SQL,
    marts.publish_marts: marts.PUBLISHED_ROW_COUNTS_SQL,
    reports.season_list: reports.SEASON_LIST_SQL,
    reports.phase_by_season: reports.PHASE_BY_SEASON_SQL,
    reports.phase_run_rate_pivot: reports.PHASE_RUN_RATE_PIVOT_SQL,
    reports.toss_trend: reports.TOSS_TREND_SQL,
    reports.toss_by_decision: reports.TOSS_BY_DECISION_SQL,
    reports.venue_report: reports.VENUE_REPORT_SQL,
    reports.top_run_scorers: reports.TOP_RUN_SCORERS_SQL,
    reports.top_wicket_takers: reports.TOP_WICKET_TAKERS_SQL,
    reports.top_runs_saved: reports.TOP_RUNS_SAVED_SQL,
    reports.matchup_search: reports.MATCHUP_SEARCH_SQL,
    reports.dashboard_extract: reports.DASHBOARD_ROW_COUNTS_SQL,
    reports.run_bound_query: reports.TEAM_RATES_ELSEWHERE_SQL,
    checks.run_quality_checks: checks.CHECK_REPORT_SQL,
    checks.run_sql_checks: checks.CUSTOM_CHECK_REPORT_SQL,
    checks.quarantine_failed_matches: checks.QUARANTINE_SPLIT_SQL,
    checks.check_overlong_innings: checks.OVERLONG_INNINGS_SQL,
    checks.check_unique_keys: checks.DUPLICATE_KEYS_SQL,
    checks.check_missing_values: checks.MISSING_VALUES_SQL,
    checks.check_stale_venues: checks.STALE_VENUES_SQL,
    checks.check_team_membership: checks.TEAM_MEMBERSHIP_SQL,
    checks.check_references: checks.UNMATCHED_IDS_SQL,
    checks.check_season_coverage: checks.SEASON_COVERAGE_SQL,
    checks.reconcile_results: checks.RECONCILED_RESULTS_SQL,
    checks.check_delivery_rules: checks.DELIVERY_RULES_SQL,
    checks.check_missing_deliveries: checks.MISSING_DELIVERIES_SQL,
    modelling.ball_features: modelling.BALL_FEATURES_SQL,
    modelling.baseline_predictions: modelling.BASELINE_PREDICTIONS_SQL,
    modelling.backtest_baselines: modelling.BACKTEST_SQL,
    modelling.evaluate_expected_runs: None,
    modelling.expected_runs_holdout: None,
    modelling.score_expected_runs: None,
    modelling.export_player_rankings: None,
    modelling.top_vs_over_baseline: modelling.TOP_VS_OVER_BASELINE_SQL,
    modelling.expected_runs_with_quality: None,
    modelling.chase_win_probability: None,
    modelling.expected_remaining_runs: None,
    modelling.opponent_adjusted_ratings: None,
    modelling.team_strengths: modelling.TEAM_STRENGTHS_SQL,
    modelling.strike_rate_intervals: None,
    updates.upsert_match_files: updates.UPSERTED_MATCHES_SQL,
    updates.merge_delivery_feed: updates.MERGED_DELIVERIES_SQL,
    updates.merge_match_feed: updates.MERGED_MATCHES_SQL,
    updates.daily_feed_refresh: updates.DAILY_STATUS_SQL,
    updates.refresh_batter_season: updates.REFRESHED_BATTING_SQL,
    streams.stream_match_files: streams.STREAMED_MATCHES_SQL,
    streams.stream_message_log: streams.MESSAGE_LOG_SQL,
    streams.stream_feed_lag: streams.FEED_LAG_SQL,
    streams.stream_quality_alerts: streams.OPEN_ALERTS_SQL,
    streams.stream_live_scoreboard: streams.SCOREBOARD_SQL,
    streams.stream_play_sessions: streams.PLAY_SESSIONS_SQL,
    streams.stream_expected_runs: None,
    streams.stream_matchups: streams.LIVE_MATCHUPS_SQL,
    streams.stream_venue_phase_rates: streams.VENUE_PHASE_RATES_SQL,
    streams.stream_runs_saved: streams.LIVE_RUNS_SAVED_SQL,
    analysis.batting_scorecards: analysis.BATTING_SCORECARDS_SQL,
    analysis.bowling_scorecards: analysis.BOWLING_SCORECARDS_SQL,
    analysis.wicket_stands: analysis.WICKET_STANDS_SQL,
    analysis.chase_progress: analysis.CHASE_PROGRESS_SQL,
    analysis.batter_form: analysis.BATTER_FORM_SQL,
    analysis.season_leaders: analysis.SEASON_LEADERS_SQL,
    analysis.team_season_table: analysis.TEAM_SEASON_TABLE_SQL,
    analysis.player_name_history: analysis.PLAYER_NAME_HISTORY_SQL,
    analysis.player_identity_groups: analysis.PLAYER_IDENTITY_GROUPS_SQL,
    analysis.approx_distinct_players: None,
    analysis.approx_par_scores: None,
    analysis.approx_busiest_batters: analysis.HOT_BATTER_IDS_SQL,
}

QUERIES = {query.__name__: query for query in _SQL_BY_QUERY}
STATEMENTS = {
    query.__name__: statement for query, statement in _SQL_BY_QUERY.items() if statement
}
