"""Test that merges are idempotent and produce the same tables regardless of how the input is batched."""

from datetime import date

import pytest

from scorebox.operators.quality import LoadRefused
from scorebox.plans import batting_mart, feed_merge, merge
from scorebox.plans.incremental import DELIVERY_MESSAGES
from scorebox.plans.reload import QUARANTINE
from scorebox.queries import sql, updates
from scorebox.schemas import DELIVERIES, DELIVERY_FEED, MATCH_FEED, MATCH_FILES, MATCHES
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore
from tests import builders as make
from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.usage import collect_stage_metrics


@pytest.fixture
def data(spark, awkward_folder) -> Dataset:
    return Dataset(spark, awkward_folder)


def make_batches_with_replay(data: Dataset, feed_name: str) -> list:
    """Split a randomly ordered feed into two batches, followed by a replay of the first batch."""
    messages = make.read_rows(data.folder, feed_name)
    return [
        make.make_df(data.spark, feed_name, messages[start::2]) for start in (0, 1, 0)
    ]


def test_delivery_feed_merge_matches_reference_sql(data, store):
    for batch in make_batches_with_replay(data, DELIVERY_FEED):
        tables = feed_merge.merge_delivery_feed(batch, store, data.deliveries)
    assert_tables_equal(
        tables.table(DELIVERIES).toArrow(),
        run_sql(updates.MERGED_DELIVERIES_SQL, data.folder),
    )


def test_skewed_match_does_not_split_other_matches_across_files(
    uncoalesced, awkward_folder
):
    data = Dataset(uncoalesced, awkward_folder)
    hot_key_messages = [
        make.message(10**6 + i, row)
        for i, row in enumerate(make.legal_deliveries(9_000, match_id="hot"))
    ]
    feed = data.delivery_feed.union(
        make.make_df(uncoalesced, DELIVERY_FEED, hot_key_messages)
    )
    tables = feed_merge.merge_delivery_feed(
        feed, TableStore.temporary(uncoalesced), data.deliveries
    )
    for name in (DELIVERIES, DELIVERY_MESSAGES):
        files_by_match = (
            tables.table(name)
            .where("match_id <> 'hot'")
            .selectExpr("match_id", "input_file_name() AS file")
        )
        files_by_match = files_by_match.distinct().toPandas()
        assert (
            files_by_match["match_id"].is_unique
            and files_by_match["file"].nunique() > 2
        )


def test_merge_shuffles_existing_deliveries_once(uncoalesced):
    existing = make.make_deliveries_df(uncoalesced, *make.legal_deliveries(900, runs=1))
    messages = [
        make.message(1, make.delivery(0, 1, runs=6)),
        make.message(2, make.delivery(100, 2), True),
    ]
    feed = make.make_df(uncoalesced, DELIVERY_FEED, messages)
    store = TableStore.temporary(uncoalesced)
    stages = collect_stage_metrics(
        uncoalesced, lambda: feed_merge.merge_delivery_feed(feed, store, existing)
    )
    assert sum(stage.shuffleWriteRecords() >= 899 for stage in stages) == 1
    assert rows_of(store.table(DELIVERIES).groupBy("runs_total").count()) == [
        (1, 898),
        (6, 1),
    ]


def test_many_messages_for_one_delivery_deduplicate_to_latest(spark, store):
    feed = make.make_df(
        spark,
        DELIVERY_FEED,
        [make.message(i, make.delivery(runs=i % 7)) for i in range(100)] * 2,
    )
    tables = feed_merge.merge_delivery_feed(feed, store)
    assert rows_of(tables.table(DELIVERIES), "message_id", "runs_total") == [(99, 1)]


def test_match_feed_merge_matches_reference_sql(data, store):
    for batch in make_batches_with_replay(data, MATCH_FEED):
        tables = feed_merge.merge_match_feed(
            batch, store, data.aliases, data.deliveries, data.matches
        )
    expected = run_sql(updates.MERGED_MATCHES_SQL, data.folder).drop_columns(
        "deliveries"
    )
    assert_tables_equal(tables.table(MATCHES).toArrow(), expected)
    active_deliveries_sql = """
        FROM raw_deliveries
        WHERE match_id NOT IN (SELECT match_id FROM match_feed GROUP BY ALL HAVING max_by(is_retracted, message_id))
    """
    assert_tables_equal(
        tables.table(DELIVERIES).toArrow(), run_sql(active_deliveries_sql, data.folder)
    )


def test_restoring_match_restores_its_deliveries(spark, store):
    deliveries = make.make_deliveries_df(spark, *make.legal_deliveries(3))
    matches = make.make_matches_df(spark, make.match())

    def merge_and_count_rows(message_id: int, retracted: bool) -> list[int]:
        feed = make.make_df(
            spark, MATCH_FEED, [make.message(message_id, make.match(), retracted)]
        )
        tables = feed_merge.merge_match_feed(feed, store, None, deliveries, matches)
        return [
            tables.table(name).count()
            for name in (MATCHES, DELIVERIES, feed_merge.HELD_DELIVERIES)
        ]

    assert merge_and_count_rows(2, retracted=True) == [0, 0, 3]
    assert merge_and_count_rows(1, retracted=False) == [0, 0, 3]
    assert merge_and_count_rows(3, retracted=False) == [1, 3, 0]


@pytest.mark.parametrize(
    "runs", [[(1, 2, 3, 4)], [(1,), (2, 3), (4,)], [(1, 2), (3, 4), (1, 2)]], ids=str
)
def test_restored_match_includes_delivery_changes_made_while_retracted(
    spark, store, runs
):
    existing_tables = make.make_deliveries_df(
        spark, *make.legal_deliveries(3, runs=1)
    ), make.make_matches_df(spark, make.match())
    messages_by_feed = {
        DELIVERY_FEED: [
            make.message(2, make.delivery(0, 1, runs=6)),
            make.message(3, make.delivery(0, 2), True),
        ],
        MATCH_FEED: [
            make.message(1, make.match(), retracted=True),
            make.message(4, make.match()),
        ],
    }
    for message_ids in runs:
        feeds = (
            make.make_df(
                spark,
                feed,
                [
                    row
                    for row in messages_by_feed[feed]
                    if row["message_id"] in message_ids
                ],
            )
            for feed in messages_by_feed
        )
        tables = feed_merge.merge_feeds(*feeds, store, None, *existing_tables)
    assert rows_of(
        tables.table(DELIVERIES), "ball_in_over", "runs_total", "message_id"
    ) == [(1, 6, 2), (3, 1, None)]
    assert tables.table(feed_merge.HELD_DELIVERIES).isEmpty() and tables.version == len(
        runs
    )


def test_merge_with_duplicate_delivery_keys_is_not_published(spark, store):
    existing = make.make_deliveries_df(
        spark, make.delivery(match_id="other"), make.delivery(runs=4, match_id="other")
    )
    with pytest.raises(LoadRefused, match="repeated delivery keys: 1"):
        feed_merge.merge_delivery_feed(
            make.make_df(spark, DELIVERY_FEED, []), store, existing
        )
    assert store.snapshot().version == 0


def test_incremental_daily_refresh_matches_full_recompute(data, store):
    for cutoff_date in (date(2026, 9, 1), date(2026, 9, 2), None, date(2026, 9, 1)):
        feeds = data.delivery_feed, data.match_feed
        tables = feed_merge.daily_refresh(
            *feeds, store, data.aliases, data.deliveries, data.matches, cutoff_date
        )
    join_template = f"WITH {sql.MERGED_FEEDS_CTE} FROM merged_deliveries {{}} JOIN merged_matches USING (match_id)"
    reference_queries = {
        feed_merge.DAILY_STATUS: updates.DAILY_STATUS_SQL,
        feed_merge.HELD_DELIVERIES: join_template.format("ANTI"),
        DELIVERIES: join_template.format("SEMI"),
    }
    for name, query in reference_queries.items():
        assert_tables_equal(tables.table(name).toArrow(), run_sql(query, data.folder))


def test_batting_mart_refresh_matches_reference_sql(data, store):
    initial_mart = batting_mart.build_batting_mart(data.deliveries, data.matches, store)
    for feeds in zip(
        make_batches_with_replay(data, DELIVERY_FEED),
        make_batches_with_replay(data, MATCH_FEED),
    ):
        refreshed_mart = batting_mart.refresh_batting_mart(
            data.deliveries, data.matches, *feeds, store
        )
    changes = batting_mart.diff_mart(initial_mart, refreshed_mart)
    assert_tables_equal(
        changes.toArrow(), run_sql(updates.REFRESHED_BATTING_SQL, data.folder)
    )


def test_upsert_replaces_whole_matches_and_is_idempotent(spark, store):
    existing_rows = [
        row
        for match_id in ("rescored", "spoilt")
        for row in make.legal_deliveries(2, match_id=match_id)
    ]
    matches = make.make_matches_df(spark, make.match("rescored"), make.match("spoilt"))
    files = [
        ("rescored.json", make.single_over_document(4)),
        ("new.json", make.single_over_document(6)),
        ("spoilt.json", "{"),
    ]
    arrivals = make.make_df(
        spark,
        MATCH_FILES,
        [make.arrival(file_id, *file) for file_id, file in enumerate(files)],
    )
    for _ in range(2):
        tables = merge.upsert_match_files(
            arrivals,
            store,
            None,
            make.make_deliveries_df(spark, *existing_rows),
            matches,
        )
        runs = rows_of(tables.table(DELIVERIES), "match_id", "runs_total")
        assert runs == [("new", 6), ("rescored", 4), ("spoilt", 0), ("spoilt", 0)]
        venues = rows_of(tables.table(MATCHES), "match_id", "venue")
        assert venues == [("new", None), ("rescored", None), ("spoilt", "East Park")]
        assert rows_of(tables.table(QUARANTINE), "file_path") == [("spoilt.json",)]
