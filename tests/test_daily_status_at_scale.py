"""Test that the daily status minimizes shuffles and scans of the stored deliveries."""

import pytest

from scorebox.operators import skew
from scorebox.operators.feeds import day_received, status_by_day
from scorebox.plans.feed_merge import DAILY_STATUS, HELD_DELIVERIES, daily_refresh
from scorebox.queries.updates import daily_feed_refresh
from scorebox.schemas import DELIVERIES, DELIVERY_COLUMNS, DELIVERY_FEED, MATCH_FEED
from tests import builders as make
from tests.compare import rows_of
from tests.usage import collect_stage_metrics


def test_daily_status_shuffles_stored_deliveries_once(uncoalesced):
    stored_df = make.make_deliveries_df(
        uncoalesced, *make.legal_deliveries(900, runs=1)
    )
    messages = [
        make.message(1, make.delivery(0, 1, runs=6)),
        make.message(2, make.delivery(100, 2), True),
    ]
    feeds = make.make_df(uncoalesced, DELIVERY_FEED, messages), make.make_df(
        uncoalesced, MATCH_FEED, []
    )
    match_days_df = feeds[0].select(day_received(), "match_id").distinct()
    status_df = status_by_day(
        match_days_df,
        stored_df,
        make.make_matches_df(uncoalesced, make.match()),
        *feeds,
    )
    assert (
        sum(
            stage.shuffleWriteRecords() >= 900
            for stage in collect_stage_metrics(uncoalesced, status_df.collect)
        )
        == 1
    )
    assert rows_of(status_df, "deliveries", "runs", "held") == [(899, 904, 0)]


def test_initial_refresh_scans_unchanged_matches_four_times(uncoalesced, tmp_path):
    stored_rows = [
        *make.legal_deliveries(3000, match_id="quiet"),
        make.delivery(),
        make.delivery(match_id="unannounced"),
    ]
    matches = [make.match(), make.match("quiet")]
    messages = [make.message(1, make.delivery(runs=6))]
    folder = make.write_dataset(
        tmp_path,
        raw_deliveries=stored_rows,
        raw_matches=matches,
        delivery_feed=messages,
    )
    stages = collect_stage_metrics(
        uncoalesced, lambda: daily_feed_refresh(uncoalesced, folder)
    )
    # One scan each to count the rows, select the updated ones, copy the rest, and validate the copy.
    assert sum(stage.inputRecords() for stage in stages) // 3000 == 4


@pytest.mark.parametrize(
    "with_held, rows_per_piece", [(False, 1), (True, skew.ROWS_PER_PIECE)]
)
def test_daily_status_handles_null_and_duplicate_keys(
    spark, store, monkeypatch, with_held, rows_per_piece
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", rows_per_piece)
    stored_rows = [
        make.delivery(runs=1),
        make.delivery(runs=2, innings=None),
        make.delivery(match_id="quiet"),
    ]
    messages = [
        make.message(2, make.delivery(runs=6)),
        make.message(1, make.delivery(), received_at=make.at(86_400)),
    ]
    expected = [("m1", 1, True, 2, 8, 0), ("m1", 2, True, 2, 8, 0)]
    if with_held:
        stored_rows += [
            make.delivery(match_id=match_id)
            for match_id in (None, "lost", "lost", "forgotten")
        ]
        messages += [
            make.message(message_id, make.delivery(1, match_id=match_id))
            for message_id, match_id in [(3, None), (4, "lost")]
        ]
        expected = [(None, 1, False, 0, 0, 2), ("lost", 1, False, 0, 0, 2), *expected]
    feeds = make.make_df(spark, DELIVERY_FEED, messages * 2), make.make_df(
        spark, MATCH_FEED, []
    )
    matches_df = make.make_matches_df(spark, make.match(), make.match("quiet"))
    tables = daily_refresh(
        *feeds, store, None, make.make_deliveries_df(spark, *stored_rows), matches_df
    )
    status_df = tables.table(DAILY_STATUS).selectExpr(
        "match_id", "day(day)", "is_published", "deliveries", "runs", "held"
    )
    assert rows_of(status_df) == expected
    assert rows_of(tables.table(DELIVERIES), "match_id", "runs_total") == [
        ("m1", 2),
        ("m1", 6),
        ("quiet", 0),
    ]
    assert tables.table(HELD_DELIVERIES).count() == 6 * with_held
    for name in (DELIVERIES, HELD_DELIVERIES):
        assert tables.table(name).columns == [*DELIVERY_COLUMNS, "message_id"]
