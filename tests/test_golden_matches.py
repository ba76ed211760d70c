"""End-to-end tests from documents to reports, using golden matches small enough to verify by hand."""

from datetime import date

import pytest

from scorebox.models.features import legal_balls
from scorebox.operators import (
    batting,
    bowling,
    leaderboards,
    matchups,
    phases,
    quality,
    toss,
    venues,
)
from scorebox.operators.flatten import flatten_deliveries, flatten_matches
from scorebox.operators.seasons import SeasonRange, filter_recent_seasons
from scorebox.schemas import MATCH_FILES
from scorebox.sources.known_aliases import built_in_aliases
from scorebox.sources.landing import get_current_documents
from scorebox.sources.scratch import materialize
from tests import golden
from tests.builders import arrival, make_df, match, make_matches_df
from tests.compare import rows_of


@pytest.fixture(scope="module")
def documents(spark):
    arrivals = [
        arrival(file_id, *file) for file_id, file in enumerate(golden.FILES.items())
    ]
    return materialize(get_current_documents(make_df(spark, MATCH_FILES, arrivals)))


@pytest.fixture(scope="module")
def matches(spark, documents):
    return materialize(flatten_matches(documents, built_in_aliases(spark)))


@pytest.fixture(scope="module")
def deliveries(documents):
    return materialize(flatten_deliveries(documents))


def test_match_rows(matches):
    assert rows_of(matches) == [
        (
            "9001",
            2025,
            date(2025, 4, 1),
            golden.CURRENT_NAME,
            "Northtown",
            "Reds",
            "Blues",
            "Blues",
            "field",
            "Reds",
        ),
        (
            "9002",
            2026,
            date(2026, 4, 5),
            "East Park",
            None,
            "Reds",
            "Blues",
            "Reds",
            "bat",
            None,
        ),
        (
            "9003",
            2023,
            date(2023, 5, 1),
            None,
            None,
            "Reds",
            "Greens",
            None,
            None,
            None,
        ),
    ]


def test_delivery_rows(deliveries):
    assert rows_of(deliveries.drop("batter", "bowler")) == [
        ("9001", 1, "Reds", 5, 1, "powerplay", "a1", "x1", 4, 4, 0, 0, 1, 0, 0),
        ("9001", 1, "Reds", 5, 2, "powerplay", "a1", "x1", 0, 1, 1, 0, 0, 0, 0),
        ("9001", 1, "Reds", 5, 3, "powerplay", "a1", "x1", 6, 7, 0, 1, 0, 0, 0),
        ("9001", 1, "Reds", 6, 1, "middle", "a1", "x1", 0, 2, 0, 0, 1, 0, 0),
        ("9001", 1, "Reds", 14, 1, "middle", "a1", "x1", 0, 0, 0, 0, 1, 1, 1),
        ("9001", 1, "Reds", 15, 1, "death", "B Two", "x1", 1, 1, 0, 0, 1, 1, 0),
        ("9001", 2, "Blues", 0, 1, "powerplay", "x1", "a1", 0, 1, 1, 0, 0, 1, 1),
        ("9001", 2, "Blues", 0, 2, "powerplay", "y1", "a1", 2, 2, 0, 0, 1, 0, 0),
        ("9002", 1, "Reds", 0, 1, "powerplay", "a1", "x1", 1, 1, 0, 0, 1, 0, 0),
        ("9002", 2, "Blues", 0, 1, "powerplay", "y1", "a1", 1, 1, 0, 0, 1, 0, 0),
    ]


def test_wicket_on_wide_is_counted_at_next_legal_ball(deliveries):
    states = rows_of(
        legal_balls(deliveries).filter("match_id = '9001'"),
        "innings",
        "balls_before",
        "wickets_down",
    )
    assert states == [(1, 0, 0), (1, 1, 0), (1, 2, 0), (1, 3, 1), (2, 0, 1)]


@pytest.mark.parametrize(
    "count, kept", [(1, [2026]), (3, [2025, 2026]), (0, [2023, 2025, 2026])]
)
def test_filter_recent_seasons_uses_calendar_years(matches, count, kept):
    assert rows_of(filter_recent_seasons(matches, count), "season") == [
        (season,) for season in kept
    ]


def test_balls_faced_includes_no_balls_and_excludes_wides(deliveries, matches):
    season_stats = rows_of(batting.batter_season(deliveries, matches))
    assert ("a1", "A One", 2025, 10, 4, 250.0, 1, 1) in season_stats
    assert ("x1", "X Ten", 2025, 0, 0, None, 0, 0) in season_stats


def test_bowler_stats_include_all_extras_and_exclude_run_outs(deliveries, matches):
    assert ("x1", "X Ten", 2025, 1, 4, 15, 22.5) in rows_of(
        bowling.bowler_season(deliveries, matches)
    )


def test_phase_stats_include_all_wickets(deliveries, matches):
    assert rows_of(
        phases.phase_by_season(deliveries, matches, SeasonRange(last=2025))
    ) == [
        (2025, "death", 6.0, 1, 1, 1),
        (2025, "middle", 6.0, 2, 2, 1),
        (2025, "powerplay", 45.0, 15, 2, 1),
    ]


def test_pivot_has_all_phases(deliveries, matches):
    rates = phases.phase_run_rate_pivot(deliveries, matches, SeasonRange(first=2026))
    assert rows_of(rates) == [(2026, None, None, 6.0)]


def test_toss_and_chase_stats_exclude_matches_without_winner(deliveries, matches):
    assert rows_of(toss.toss_impact(matches)) == [(2025, 1, 0, 0.0)]
    assert rows_of(venues.venue_report(deliveries, matches, 1)) == [
        (golden.CURRENT_NAME, 1, 15.0, 3.0, 100.0, 0.0, 1)
    ]


def test_missing_toss_defaults_to_zero_null_or_first_team(spark):
    matches_without_toss = make_matches_df(
        spark, match(toss_winner=None, toss_decision=None, winner="Blues")
    )
    assert rows_of(toss.toss_impact(matches_without_toss)) == [(2025, 1, 0, 0.0)]
    assert rows_of(toss.toss_stats(matches_without_toss)) == [
        (2025, None, 1, None, None)
    ]
    assert rows_of(toss.bat_first_team(matches_without_toss), "bat_first_team") == [
        ("Reds",)
    ]


def test_player_name_change_splits_leaderboard_rows_but_not_matchups(
    deliveries, matches
):
    leaderboard = leaderboards.top_run_scorers(deliveries, matches, min_balls=1)
    entries = rows_of(leaderboard, "place", "batter", "runs")
    assert entries == [
        (1, "A One", 10),
        (2, "Y Six", 3),
        (3, "B Two", 1),
        (4, "A Uno", 1),
    ]
    matchup_rows = rows_of(matchups.matchups_vs_baseline(deliveries))
    assert (
        "a1",
        "x1",
        "A One",
        "X Ten",
        5,
        11,
        1,
        220.0,
        220.0,
        0.0,
        1.0,
        0.0,
    ) in matchup_rows


@pytest.mark.parametrize(
    "pattern, batter",
    [(None, "A One"), ("", "A One"), ("^b t", "B Two"), ("SIX|seven", "Y Six")],
)
def test_name_filter_is_applied_before_limit(deliveries, pattern, batter):
    assert rows_of(
        matchups.matchup_search(deliveries, pattern, min_balls=1, size=1), "batter"
    ) == [(batter,)]


def test_runs_saved_sum_to_zero(deliveries):
    assert rows_of(
        bowling.bowler_vs_expected(deliveries, 0), "bowler_id", "runs_saved"
    ) == [("a1", 4.5), ("x1", -4.5)]


def test_quality_check_report(spark, deliveries, matches):
    report = rows_of(quality.run_checks(deliveries, matches, built_in_aliases(spark)))
    assert [measured for _, _, measured, _ in report] == [
        0,
        1,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        3,
        3,
    ]
    assert [check_no for check_no, _, _, passed in report if not passed] == [
        2,
        7,
        10,
        11,
    ]
