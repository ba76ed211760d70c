"""Build and publish all dashboard reports for one set of filters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping

from scorebox.functions.measures import batting_totals, alias_columns, sum_columns
from scorebox.operators import leaderboards, matchups, phases, toss, venues
from scorebox.operators.seasons import (
    ALL_SEASONS,
    SeasonRange,
    season_list,
    with_season,
)
from scorebox.operators.totals import merge_partial_totals
from scorebox.sources.scratch import materialize
from scorebox.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class Selection:
    """User-selected dashboard filters. `name` is a regular expression matched against either player in a matchup."""

    seasons: SeasonRange = ALL_SEASONS
    min_player_balls: int = leaderboards.MIN_PLAYER_BALLS
    min_venue_matches: int = venues.MIN_VENUE_MATCHES
    min_matchup_balls: int = matchups.MIN_MATCHUP_BALLS
    name: str | None = None


def build_dashboard_reports(
    deliveries: DataFrame, matches: DataFrame, filters: Selection
) -> dict[str, DataFrame]:
    """Build the ten reports, keyed by name. The season filter applies only to the first five.

    The deliveries are scanned once for the matchups, and once for the totals shared by the other reports.
    """
    seasons = filters.seasons
    min_balls = filters.min_player_balls
    bowler_totals, batter_totals = _compute_shared_totals(deliveries)
    filtered_batter_totals = with_season(batter_totals, seasons.select(matches))
    batting = merge_partial_totals(
        filtered_batter_totals,
        ["season", "batter_id"],
        batting_totals(),
        names=["batter"],
    )
    return {
        "phase_by_season": phases.phase_by_season(bowler_totals, matches, seasons),
        "toss_trend": toss.toss_trend(matches, seasons),
        "toss_by_decision": toss.toss_by_decision(matches, seasons),
        "top_run_scorers": leaderboards.build_run_scorer_leaderboard(
            batting, min_balls
        ),
        "top_wicket_takers": leaderboards.top_wicket_takers(
            bowler_totals, matches, seasons, min_balls
        ),
        "season_list": season_list(matches),
        "phase_innings_stats": phases.phase_by_innings(bowler_totals),
        "venue_report": venues.venue_report(
            bowler_totals, matches, filters.min_venue_matches
        ),
        "top_runs_saved": leaderboards.top_runs_saved(bowler_totals),
        "matchup_search": matchups.matchup_search(
            deliveries, filters.name, filters.min_matchup_balls
        ),
    }


def _compute_shared_totals(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return bowler totals per match, innings and phase, and batter totals per match.

    The bowler totals keep the delivery column names, so reports that only sum those columns can use them in place of
    the deliveries.
    """
    bowler_key = ["match_id", "innings", "phase", "bowler_id", "bowler"]
    batter_key = ["match_id", "batter_id", "batter"]
    sums = sum_columns(["runs_total", "is_legal", "is_wicket", "is_bowler_wicket"])
    is_bowler_row = (grouping("batter_id") == 1).alias("is_spell")
    totals = deliveries.groupingSets(
        [bowler_key, batter_key], *bowler_key, *batter_key[1:]
    ).agg(is_bowler_row, *sums, *alias_columns(batting_totals()))
    totals = materialize(totals)
    return totals.filter(col("is_spell")), totals.filter(~col("is_spell"))


def extract_dashboard(
    deliveries: DataFrame,
    matches: DataFrame,
    store: TableStore,
    filters: Selection = Selection(),
) -> Snapshot:
    """Publish the ten reports in one transaction, each as a table named after the report.

    A DataFrame is pinned to the files it was opened on, so all reports reflect the same snapshot of the stored tables
    even if a load is published concurrently.
    """
    with store.change() as txn:
        txn.put(build_dashboard_reports(deliveries, matches, filters))
    return store.snapshot(txn.version)
