"""Test that merges shuffle only the necessary rows and handle edge cases the same with or without a shuffle."""

import pytest

from scorebox.operators import feeds, lookup, skew
from scorebox.plans import feed_merge
from scorebox.schemas import DELIVERIES, DELIVERY_FEED
from scorebox.sources.store import TableStore
from tests import builders as make
from tests.compare import to_sorted_tuples, rows_of
from tests.usage import collect_stage_metrics


def test_matches_without_messages_are_not_shuffled(uncoalesced):
    existing = make.make_deliveries_df(
        uncoalesced,
        *make.legal_deliveries(900, match_id="quiet"),
        *make.legal_deliveries(6),
    )
    feed = make.make_df(
        uncoalesced, DELIVERY_FEED, [make.message(1, make.delivery(runs=6))]
    )
    store = TableStore.temporary(uncoalesced)
    stages = collect_stage_metrics(
        uncoalesced, lambda: feed_merge.merge_delivery_feed(feed, store, existing)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 900
    row_counts = store.table(DELIVERIES).groupBy("match_id", "message_id").count()
    assert rows_of(row_counts) == [("m1", None, 5), ("m1", 1, 1), ("quiet", None, 900)]


def test_broadcast_bucket_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(lookup, "KEY_BUCKETS", 64)
    assert lookup.key_buckets(spark.range(10_000), "id").count() == 64
    matched, unmatched = map(
        rows_of,
        lookup.split_by_buckets(
            spark.range(1000), lookup.key_buckets(spark.range(10), "id"), "id"
        ),
    )
    assert matched[:10] == rows_of(spark.range(10)) and len(unmatched) > 700
    assert to_sorted_tuples(matched + unmatched) == rows_of(spark.range(1000))


def test_new_match_messages_are_shuffled_once(uncoalesced):
    messages = [
        make.message(i, row) for i, row in enumerate(make.legal_deliveries(900))
    ]
    feed = make.make_df(uncoalesced, DELIVERY_FEED, messages)
    store = TableStore.temporary(uncoalesced)
    stages = collect_stage_metrics(
        uncoalesced, lambda: feed_merge.merge_delivery_feed(feed, store)
    )
    assert sum(stage.shuffleWriteRecords() >= 900 for stage in stages) == 1
    assert store.table(DELIVERIES).count() == 900


def test_hot_key_messages_are_deduplicated_before_shuffle(uncoalesced):
    messages = [
        make.message(i, make.delivery(match_id="hot" if i else "calm"))
        for i in range(20_000)
    ]
    feed = make.make_df(uncoalesced, DELIVERY_FEED, messages)
    store = TableStore.temporary(uncoalesced)
    stages = collect_stage_metrics(
        uncoalesced, lambda: feed_merge.merge_delivery_feed(feed, store)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 100
    assert rows_of(store.table(DELIVERIES), "match_id", "message_id") == [
        ("calm", 0),
        ("hot", 19_999),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_merge_handles_null_keys_and_duplicate_messages(
    spark, store, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(lookup, "KEY_BUCKETS", 1)
        monkeypatch.setattr(skew, "ROWS_PER_PIECE", 1)
        monkeypatch.setattr(feeds, "FLOOD_MESSAGES", 1)
    existing_rows = [
        make.delivery(runs=1, match_id=match_id) for match_id in ("m1", "quiet", None)
    ]
    existing_rows.append(make.delivery(runs=1, innings=None))
    messages = [
        make.message(1, make.delivery(runs=2, batter=None)),
        make.message(2, make.delivery(0, 2, runs=3, match_id=None)),
        make.message(3, make.delivery(innings=None), retracted=True),
        make.message(4, make.delivery(runs=4, match_id="new")),
        make.message(5, make.delivery(runs=5, match_id="new", innings=None)),
        make.message(6, make.delivery(match_id="new", innings=2), retracted=True),
        make.message(7, make.delivery(match_id="new", innings=3), retracted=None),
    ]
    feed = make.make_df(spark, DELIVERY_FEED, messages * 2)
    merged = feed_merge.merge_delivery_feed(
        feed, store, make.make_deliveries_df(spark, *existing_rows)
    ).table(DELIVERIES)
    assert rows_of(
        merged, "match_id", "innings", "runs_total", "batter", "message_id"
    ) == [
        (None, 1, 1, "A One", None),
        (None, 1, 3, "A One", 2),
        ("m1", None, 1, "A One", None),
        ("m1", 1, 2, None, 1),
        ("new", None, 5, "A One", 5),
        ("new", 1, 4, "A One", 4),
        ("quiet", 1, 1, "A One", None),
    ]
