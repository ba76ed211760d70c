"""Test queries on a small synthetic dataset against hand-calculated results, without reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from scorebox.models.rankings import top_against_over_means
from scorebox.operators import audits
from scorebox.operators.leaderboards import top_wicket_takers
from scorebox.sources.dataset import Dataset
from tests import builders as make
from tests.compare import rows_of
from tests.queries import QUERIES

B_TWO = dict(batter_id="b2", batter="B Two")
BLUES_CHASING = dict(
    innings=2,
    batting_team="Blues",
    batter_id="c3",
    batter="C Three",
    bowler_id="y2",
    bowler="Y Six",
)

MATCHES = [
    make.match("m1", 2024, venue="Old Oval"),
    make.match("m2", 2025, venue="Old Annexe", toss_winner="reds", winner="Blues"),
    make.match("m3", 2027, venue=None, winner=None),
]
DELIVERIES = [
    # m1: Reds score 12 for 1 off three legal balls. Blues score 3 for 1 (a run-out) off two.
    make.delivery(0, 1, runs=4),
    make.delivery(0, 2, wide=1),
    make.delivery(0, 3, out=1),
    make.delivery(15, 1, runs=6, noball=1, **B_TWO),
    make.delivery(15, 2, **B_TWO),
    make.delivery(0, 1, runs=2, **BLUES_CHASING),
    make.delivery(1, 1, runs=1, out=1, is_bowler_wicket=0, **BLUES_CHASING),
    # m2: one maiden over, faced by a1 under a new name.
    *make.legal_deliveries(6, match_id="m2", batter="A Uno"),
    make.delivery(runs=1, match_id="lost", batter_id=None),
]
FILES = [
    make.arrival(1, "1.json", make.single_over_document(1)),
    make.arrival(
        2,
        "1.json",
        make.single_over_document(1, 2, 3, registry={"people": {"X Ten": "x1"}}),
    ),
    make.arrival(3, "2.json", make.single_over_document(4)),
]

EXPECTED = {
    "batter_overall": [
        (None, 100, 0),
        ("a1", 400 / 8, 1 / 8),
        ("b2", 300, 0),
        ("c3", 150, 0),
    ],
    "bowler_phase_totals": [
        ("x1", "X Ten", "death", 1, 0, 7),
        ("x1", "X Ten", "powerplay", 9, 1, 6),
        ("y2", "Y Six", "powerplay", 2, 0, 3),
    ],
    "league_phase_rates": [("death", 0, 7), ("powerplay", 1 / 11, 9 / 11)],
    "phase_innings_stats": [
        (1, "death", 1, 7, 1, 42, 0, None),
        (1, "powerplay", 3, 6, 9, 4, 1, 9),
        (2, "powerplay", 1, 3, 2, 9, 1, 2),
    ],
    "check_unique_keys": [
        ("delivery_feed", "delivery", 4, 2, 1, False),
        ("delivery_feed", "message", 4, 1, 1, False),
        ("match_feed", "match", 0, 0, 0, True),
        ("match_feed", "message", 0, 0, 0, True),
        ("match_files", "path", 3, 1, 1, False),
        ("raw_deliveries", "delivery", 14, 0, 0, True),
        ("raw_matches", "match", 3, 0, 0, True),
    ],
    "check_missing_values": [
        ("raw_deliveries", "batter", 0, 0, True),
        ("raw_deliveries", "batter_id", 1, 1, False),
        *(
            ("raw_deliveries", column, 0, 0, True)
            for column in ("batting_team", "bowler", "bowler_id")
        ),
        *(
            ("raw_matches", column, 0, 0, True)
            for column in ("city", "team1", "team2", "toss_decision", "toss_winner")
        ),
        ("raw_matches", "venue", 1, 1, False),
        ("raw_matches", "winner", 1, 1, False),
    ],
    "check_stale_venues": [
        ("Old Annexe", "Old", 1, 2025, 2025, False),
        ("Old Oval", "Old", 1, 2024, 2024, True),
    ],
    "check_team_membership": [("m2", "toss_winner", "reds", "Reds", "Blues")],
    "check_references": [
        ("lost", "orphan_deliveries", 1, None),
        ("m3", "empty_match", 0, 2027),
    ],
    "check_season_coverage": [
        (2024, 1, "thin"),
        (2025, 1, "thin"),
        (2026, 0, "missing"),
        (2027, 1, "thin"),
    ],
    "check_missing_deliveries": [("m1", 1, 14, 0), ("m2", 1, 0, 1)],
    "check_delivery_rules": [
        ("bowler_wicket_is_wicket", 0, 0, True),
        ("legal_unless_wide_or_no_ball", 0, 0, True),
        ("no_batter_runs_off_wide", 1, 1, False),
        ("phase_fits_over", 0, 0, True),
        ("total_includes_batter_runs", 0, 0, True),
    ],
    "quarantine_failed_matches": [
        ("lost", "6,8", 0, 1),
        ("m1", "3", 0, 7),
        ("m2", "3,4", 0, 6),
        ("m3", "2,7", 0, 0),
    ],
    "run_sql_checks": [
        ("batting_runs_gap", -1, None, False),
        ("decided_in_2023", None, 50, False),
        ("long_overs", 0, None, True),
        ("lowest_run_rate", 0, 6, False),
        ("matchup_wickets_gap", 0, None, True),
        ("qualified_bowlers", 0, 25, False),
        ("total_below_bat", 0, None, True),
    ],
    "reconcile_results": [
        ("m1", "Reds", 12, 3, "Reds", "agrees"),
        ("m2", "Blues", 0, None, None, "incomplete"),
        ("m3", None, None, None, None, "incomplete"),
    ],
    "batting_scorecards": [
        ("m1", 1, "a1", "A One", 1, 4, 2, 1, 0, 1, 200),
        ("m1", 1, "b2", "B Two", 2, 6, 2, 0, 1, 0, 300),
        ("m1", 2, "c3", "C Three", 1, 3, 2, 0, 0, 0, 150),
        ("m2", 1, "a1", "A Uno", 1, 0, 6, 0, 0, 0, 0),
    ],
    "bowling_scorecards": [
        ("lost", 1, "x1", "X Ten", 1, 0, 1, 0, 6),
        ("m1", 1, "x1", "X Ten", 3, 0, 12, 1, 24),
        ("m1", 2, "y2", "Y Six", 2, 0, 3, 0, 9),
        ("m2", 1, "x1", "X Ten", 6, 1, 0, 0, 0),
    ],
    "wicket_stands": [
        ("lost", 1, 1, 1, 1, 0, 0, 1, False),
        ("m1", 1, 1, 5, 2, 0, 0, 5, True),
        ("m1", 1, 2, 7, 1, 15, 15, 12, False),
        ("m1", 2, 1, 3, 2, 0, 1, 3, True),
        ("m2", 1, 1, 0, 6, 0, 0, 0, False),
    ],
    # 11 runs required off 119 balls, then 10 off 118.
    "chase_progress": [
        ("m1", 0, 13, 2, 0, 1, 11, 0.55),
        ("m1", 1, 13, 3, 1, 2, 10, 0.51),
    ],
    "batter_form": [
        ("a1", "m1", date(2024, 4, 1), 1, 4, 2, 4, 200),
        ("a1", "m2", date(2025, 4, 1), 2, 0, 6, 4, 50),
        ("b2", "m1", date(2024, 4, 1), 1, 6, 2, 6, 300),
        ("c3", "m1", date(2024, 4, 1), 1, 3, 2, 3, 150),
    ],
    "season_leaders": [
        (2024, "batter", "a1", "A One", 4, 2, None),
        (2024, "batter", "b2", "B Two", 6, 1, None),
        (2024, "batter", "c3", "C Three", 3, 3, None),
        (2024, "bowler", "x1", "X Ten", 1, 1, None),
        (2024, "bowler", "y2", "Y Six", 0, 2, None),
        (2025, "batter", "a1", "A Uno", 0, 1, 4),
        (2025, "bowler", "x1", "X Ten", 0, 1, 1),
    ],
    "team_season_table": [
        (2024, "Blues", 1, 0, 1, 0, 9, 24),
        (2024, "Reds", 1, 1, 0, 0, 24, 9),
        (2025, "Blues", 1, 1, 0, 0, None, 0),
        (2025, "Reds", 1, 0, 1, 0, 0, None),
        (2027, "Blues", 1, 0, 0, 1, None, None),
        (2027, "Reds", 1, 0, 0, 1, None, None),
    ],
    "player_name_history": [
        ("a1", "A One", date(2024, 4, 1), date(2024, 4, 1), 1, False),
        ("a1", "A Uno", date(2025, 4, 1), date(2025, 4, 1), 1, True),
        ("b2", "B Two", date(2024, 4, 1), date(2024, 4, 1), 1, True),
        ("c3", "C Three", date(2024, 4, 1), date(2024, 4, 1), 1, True),
        ("x1", "X Ten", date(2024, 4, 1), date(2025, 4, 1), 2, True),
        ("y2", "Y Six", date(2024, 4, 1), date(2024, 4, 1), 1, True),
    ],
    # Six dot balls in 2025, evaluated against the 2024 baselines: overall mean 7 / 5 and first-over mean 2.
    "backtest_baselines": [(2025, 5, 6, pytest.approx(1.4), pytest.approx(2))],
    "unregistered_players": [("A One", 2, 4, 0, None), ("X Ten", 1, 1, 1, "x1")],
    # With one win each, the update 2 / (2 / 2 + 2 / 2) leaves both strengths at 1.
    "team_strengths": [("Blues", 2, 1, 1), ("Reds", 2, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    dot_ball = make.delivery(0, 3, match_id="m2")
    invalid_wide = make.delivery(0, 7, runs=1, wide=1, match_id="m2")
    feed = [
        *[make.message(1, dot_ball)] * 2,
        make.message(2, dot_ball, retracted=True),
        make.message(3, invalid_wide),
    ]
    aliases = [dict(old_venue="Old Oval", new_venue="New Oval", stale_text="Old")]
    tables = dict(
        raw_matches=MATCHES,
        raw_deliveries=DELIVERIES,
        match_files=FILES,
        venue_aliases=aliases,
    )
    return make.write_dataset(
        tmp_path_factory.mktemp("worked"), delivery_feed=feed, **tables
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name: str) -> list[tuple]:
        return rows_of(QUERIES[name](spark.newSession(), folder))

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


def test_top_wicket_takers(spark, folder):
    dataset = Dataset(spark, folder)
    leaderboard_df = top_wicket_takers(dataset.deliveries, dataset.matches, min_balls=2)
    assert rows_of(leaderboard_df) == [
        (1, "x1", "X Ten", 1, 9, 8),
        (2, "y2", "Y Six", 0, 2, 9),
    ]


def test_ranks_players_against_per_over_means(spark, folder):
    # First-innings opening overs total 5 runs off 9 legal balls. a1 scored 4 off 8 of them: 4 - 4.44 rounds to -0.4.
    ranked_df = top_against_over_means(Dataset(spark, folder).deliveries, min_balls=2)
    assert rows_of(ranked_df) == [
        ("batter", 1, "c3", "C Three", 2, 3, 3, 0, 0),
        ("batter", 2, "a1", "A One", 8, 4, pytest.approx(40 / 9), -0.4, -5),
        ("bowler", 1, "x1", "X Ten", 10, 5, 5, 0, 0),
        ("bowler", 2, "y2", "Y Six", 2, 3, 3, 0, 0),
    ]


def test_overlong_innings(spark):
    deliveries = [*make.legal_deliveries(120), *make.legal_deliveries(120, innings=2)]
    deliveries += [make.delivery(7, 7), make.delivery(3, 7)]
    assert rows_of(
        audits.overlong_innings(make.make_deliveries_df(spark, *deliveries))
    ) == [("m1", 1, 122, 2, 3)]


def test_team_strengths_after_single_win(spark, tmp_path):
    # At convergence the loser's strength is 1 / s, and the update for the winner reduces to s^3 - s^2 - 2 = 0.
    s = (1 + (28 + sqrt(783)) ** (1 / 3) + (28 - sqrt(783)) ** (1 / 3)) / 3
    result_df = QUERIES["team_strengths"](
        spark, make.write_dataset(tmp_path, raw_matches=[make.match()])
    )
    assert rows_of(result_df) == [
        ("Blues", 1, 0, pytest.approx(1 / s, 1e-3)),
        ("Reds", 1, 1, pytest.approx(s, 1e-3)),
    ]
