"""Test streaming jobs on out-of-order input across micro-batches, with a failure, a restart and a replayed batch."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorebox.cli import STREAMS
from scorebox.models.expected_runs import GBT_PARAMS
from scorebox.queries import sql, streams
from scorebox.schemas import DELIVERIES, DELIVERY_FEED, MATCH_FEED, MATCH_FILES, MATCHES
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore
from scorebox.streaming import live, runner, running_totals
from tests import builders as make
from tests.awkward import awkward_tables
from tests.compare import assert_tables_equal, rows_of, run_sql

STREAMING_SOURCES = (DELIVERY_FEED, MATCH_FEED, MATCH_FILES)

# (stream name, output table, reference SQL for some or all of that table's columns)
EXPECTED = [
    ("message-log", "message_log", streams.MESSAGE_LOG_SQL),
    ("message-log", "message_log", "SELECT DISTINCT * FROM delivery_feed"),
    ("feed-lag", "feed_lag", streams.FEED_LAG_SQL),
    ("alerts", "open_alerts", streams.OPEN_ALERTS_SQL),
    ("scoreboard", "scoreboard", streams.SCOREBOARD_SQL),
    ("play-sessions", "play_sessions", streams.PLAY_SESSIONS_SQL),
    ("matchups", "matchups", streams.LIVE_MATCHUPS_SQL),
    ("runs-saved", "runs_saved", streams.LIVE_RUNS_SAVED_SQL),
    ("venue-rates", "venue_phase_rates", streams.VENUE_PHASE_RATES_SQL),
    ("match-files", MATCHES, f"WITH {sql.LAST_VALID_DOCUMENTS_CTE} FROM new_matches"),
    (
        "match-files",
        DELIVERIES,
        f"WITH {sql.LAST_VALID_DOCUMENTS_CTE} FROM new_deliveries",
    ),
    (
        "match-files",
        "quarantine",
        f"WITH {sql.VALIDATED_FILES_CTE} SELECT file_id, verdict FROM screened_files WHERE verdict <> 'valid'",
    ),
    (
        "expected-runs",
        "scored_balls",
        f"""WITH {sql.LATEST_MESSAGES_CTE}, {sql.states("live_deliveries")}
        SELECT {sql.DELIVERY_KEY}, wickets_down, balls_before, runs_total FROM states WHERE is_legal = 1""",
    ),
]


def run_with_mishaps(spark, name: str, folder: Path) -> TableStore:
    tables = awkward_tables()
    store = TableStore(spark, str(folder / "store"))
    dataset = Dataset(
        spark,
        make.write_dataset(
            folder,
            **{**tables, **{feed: tables[feed][0::3] for feed in STREAMING_SOURCES}},
        ),
    )
    STREAMS[name](dataset, store).catch_up()

    for feed in STREAMING_SOURCES:
        make.append_parquet_file(folder, feed, tables[feed][1::3])
    job = STREAMS[name](dataset, store)

    def fail_before_commit(txn, batch):
        job.apply_batch(txn, batch)
        raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, apply_batch=fail_before_commit).catch_up()
    job.catch_up()

    # Delete the checkpoint commit file so Spark replays the second batch, which the store has already committed.
    for commit_file in (folder / "store" / "_checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    for feed in STREAMING_SOURCES:
        make.append_parquet_file(folder, feed, tables[feed][2::3])
    version_before = store.snapshot().version
    STREAMS[name](dataset, store).catch_up()
    assert store.snapshot().version == version_before + 2
    return store


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setitem(GBT_PARAMS, "maxIter", 15)
        return {
            name: pool.submit(
                run_with_mishaps, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


@pytest.mark.parametrize(
    "name, table, statement",
    EXPECTED,
    ids=[f"{name}:{table}" for name, table, _ in EXPECTED],
)
def test_streaming_output_matches_batch_query(
    stores, awkward_folder, name, table, statement
):
    expected = run_sql(statement, awkward_folder)
    assert_tables_equal(
        stores[name].result().table(table).select(*expected.column_names).toArrow(),
        expected,
    )


def test_all_batches_are_scored_by_same_saved_model(stores):
    store = stores["expected-runs"].result()
    assert len(list(Path(store.root, "_models").iterdir())) == 1
    scored = store.table("scored_balls").toPandas()
    assert scored["exp_total"].notna().all() and scored["exp_total"].nunique() > 1
    assert (
        scored.groupby(["innings", "over_no", "wickets_down", "balls_before"])[
            "exp_total"
        ]
        .nunique()
        .max()
        == 1
    )


def test_streaming_predictions_beat_historical_mean_baseline(spark, sample_folder):
    scored = streams.stream_expected_runs(spark, sample_folder).toPandas()
    baseline = run_sql(
        "SELECT avg(runs_total) FROM raw_deliveries WHERE is_legal = 1", sample_folder
    )[0][0].as_py()
    runs = scored["runs_total"]
    assert ((runs - scored["exp_total"]) ** 2).mean() < ((runs - baseline) ** 2).mean()


def test_matchup_is_deleted_when_its_only_delivery_is_reassigned(
    spark, tmp_path, store
):
    dataset = Dataset(
        spark,
        make.write_dataset(
            tmp_path, delivery_feed=[make.message(1, make.delivery(runs=4))]
        ),
    )
    job = running_totals.live_matchups(dataset.stream(DELIVERY_FEED), store)
    assert rows_of(job.catch_up(), "batter_id", "runs") == [("a1", 4)]
    make.append_parquet_file(
        tmp_path,
        DELIVERY_FEED,
        [make.message(2, make.delivery(runs=6, batter_id=None))],
    )
    assert rows_of(job.catch_up(), "batter_id", "runs") == [(None, 6)]


def test_running_stream_ingests_new_files_and_compacts_output(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_FOLD", 2)
    dataset = Dataset(
        spark,
        make.write_dataset(
            tmp_path, delivery_feed=[make.message(1, make.delivery(runs=4))]
        ),
    )
    query = live.live_scoreboard(dataset.stream(DELIVERY_FEED), store).start(
        every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        make.append_parquet_file(
            tmp_path,
            DELIVERY_FEED,
            [make.message(2, make.delivery(runs=6, match_id="m2"))],
        )
        deadline = time.monotonic() + 120
        while store.snapshot().version < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(store.table("scoreboard"), "match_id", "runs") == [
        ("m1", 4),
        ("m2", 6),
    ]
    assert len(store.table("scoreboard").inputFiles()) == 1


def test_gap_of_exactly_ten_minutes_does_not_end_session(spark):
    event_times = map(make.at, [0, 600, 600, 1200.000001])
    feed = [
        make.message(ball, make.delivery(0, ball), bowled_at=ts)
        for ball, ts in enumerate(event_times)
    ]
    assert rows_of(
        live.play_sessions(make.make_df(spark, DELIVERY_FEED, feed)), "deliveries"
    ) == [(1,), (3,)]


def test_empty_feed_returns_empty_table_and_binds_store_to_stream(
    spark, tmp_path, store
):
    (tmp_path / f"{DELIVERY_FEED}.parquet").mkdir()
    feed = Dataset(spark, str(tmp_path)).stream(DELIVERY_FEED)
    assert live.live_scoreboard(feed, store).catch_up().isEmpty()
    with pytest.raises(ValueError, match="scoreboard"):
        live.live_play_sessions(feed, store).catch_up()
