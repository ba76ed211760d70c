"""End-to-end tests for the CLI commands, from match file ingestion to exports."""

import json
import os

import pytest

from scorebox.cli import main
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.sources.dataset import Dataset
from scorebox.sources.store import TableStore
from tests import builders as make
from tests import golden
from tests.compare import rows_of


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("cli")
    assert (
        main(
            [
                "load",
                make.write_files(folder / "landing", golden.FILES),
                str(folder / "tables"),
            ]
        )
        == 0
    )
    return str(folder / "tables")


def test_check_reports_failures_and_exits_nonzero(tables, capsys):
    assert main(["check", tables]) == 1
    assert "matches without deliveries: 1" in capsys.readouterr().err


def test_refresh_and_upsert_succeed_with_valid_files(spark, tmp_path, store):
    files = {
        f"{number}.json": make.single_over_document(1, venue=golden.FORMER_NAME)
        for number in range(200)
    }
    assert (
        main(
            [
                "refresh",
                make.write_files(tmp_path / "landing", files),
                store.root,
                "--run-id",
                "monday",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "upsert",
                make.write_files(
                    tmp_path / "more", {"200.json": make.single_over_document(4)}
                ),
                store.root,
            ]
        )
        == 0
    )
    assert rows_of(store.table(MATCHES).groupBy("venue").count()) == [
        (None, 1),
        (golden.CURRENT_NAME, 200),
    ]


def test_corrupt_download_fails_and_preserves_previous_load(spark, tmp_path, store):
    downloads = make.write_files(
        tmp_path / "zips", {"week 1/Cup.zip": make.make_zip(*golden.FILES.items())}
    )
    os.utime(f"{downloads}/week 1/Cup.zip", (1, 1))
    assert main(["load-archives", f"{downloads}/week 1/Cup.zip", store.root]) == 0
    make.write_files(downloads, {"week 2/Cup.zip": b"not a zip"})
    assert main(["load-archives", downloads, store.root]) == 1
    served_matches = rows_of(store.table(MATCHES), "competition", "match_id")
    assert served_matches == [("Cup", "9001"), ("Cup", "9002"), ("Cup", "9003")]


def test_every_empty_download_is_reported(spark, tmp_path, store, capsys):
    downloads = make.write_files(
        tmp_path / "zips", {f"League {number}.zip": b"" for number in range(25)}
    )
    assert main(["load-archives", downloads, store.root]) == 1
    assert capsys.readouterr().out.count("unreadable") == 25


def test_reload_after_retention_with_duplicate_match_id_across_competitions(
    spark, tmp_path, store
):
    cup_zip = make.make_zip(
        ("1.json", make.single_over_document(1)),
        ("2.json", make.single_over_document(2, day="2001-01-01")),
    )
    shield_zip = make.make_zip(("1.json", make.single_over_document(6)))
    downloads = make.write_files(
        tmp_path / "zips", {"Cup.zip": cup_zip, "Shield.zip": shield_zip}
    )
    os.utime(f"{downloads}/Cup.zip", (1, 1))
    assert main(["load-archives", downloads, store.root]) == 0
    assert main(["retain", store.root, store.root, "--seasons", "5"]) == 0
    assert rows_of(Dataset(spark, store.root).deliveries, "match_id", "runs_total") == [
        ("1", 6)
    ]
    make.write_files(
        downloads,
        {"_Plate.zip": make.make_zip(("3.json", make.single_over_document(3)))},
    )
    assert main(["load-archives", downloads, store.root]) == 0
    assert rows_of(store.table(DELIVERIES), "competition", "runs_total") == [
        ("Cup", 1),
        ("Shield", 6),
        ("_Plate", 3),
    ]
    assert rows_of(Dataset(spark, store.root).matches, "match_id") == [("1",), ("3",)]


def test_refresh_archives_with_season_limit_and_custom_sql_check(
    spark, tmp_path, store, capsys
):
    recent_members = [
        (f"{number}.json", make.single_over_document(1, venue="East Park"))
        for number in range(200)
    ]
    old_member = "old.json", make.single_over_document(1, day="2001-01-01")
    downloads = make.write_files(
        tmp_path / "zips", {"Cup.zip": make.make_zip(*recent_members, old_member)}
    )
    custom_check = {
        "name": "grounds",
        "sql": "SELECT count(*) FROM venue_stats",
        "minimum": 2,
    }
    (tmp_path / "checks.json").write_text(json.dumps([custom_check]))
    assert main(["refresh-archives", downloads, store.root, "--seasons", "5"]) == 0
    assert (
        main(["check", store.root, "--sql-checks", str(tmp_path / "checks.json")]) == 1
    )
    assert (
        capsys.readouterr().err.strip().endswith("ChecksFailed: check 12, grounds: 1.0")
    )


def test_quarantine(tables, store):
    assert main(["quarantine", tables, store.root]) == 0
    assert rows_of(store.table(MATCHES), "match_id") == [("9001",), ("9002",)]
    assert rows_of(store.table("quarantined_matches"), "match_id", "failed_checks") == [
        ("9003", "2,7")
    ]


def test_daily_refresh_holds_deliveries_until_match_record_arrives(
    spark, tmp_path, store
):
    match_message = make.message(1, make.match(), received_at=make.at(86_400))
    dataset = make.write_dataset(
        tmp_path / "data",
        raw_deliveries=[make.delivery(runs=4)],
        match_feed=[match_message],
    )
    for day, expected in [("2026-09-01", []), ("2026-09-02", [(4,)])]:
        assert main(["daily-refresh", dataset, store.root, "--through", day]) == 0
        assert rows_of(store.table(DELIVERIES), "runs_total") == expected


def test_load_archives_rejects_tables_loaded_from_folder(tables, tmp_path, capsys):
    downloads = make.write_files(
        tmp_path, {"Cup.zip": make.make_zip(*golden.FILES.items())}
    )
    assert main(["load-archives", downloads, tables]) == 1
    assert "no competition" in capsys.readouterr().err


def test_merges_feed_only_dataset_into_loaded_tables(spark, tmp_path, store):
    assert (
        main(["load", make.write_files(tmp_path / "landing", golden.FILES), store.root])
        == 0
    )
    make.append_parquet_file(
        tmp_path / "data",
        "delivery_feed",
        [make.message(1, make.delivery(runs=6, match_id="9002"))],
    )
    make.append_parquet_file(
        tmp_path / "data",
        "match_feed",
        [make.message(1, make.match("9001"), retracted=True)],
    )
    assert main(["merge-feeds", str(tmp_path / "data"), store.root]) == 0
    assert rows_of(store.table(DELIVERIES), "match_id", "runs_total") == [
        ("9002", 1),
        ("9002", 6),
    ]


def test_sql(spark, tables, tmp_path):
    statement = "SELECT runs FROM batter_season WHERE batter = ? AND season = ?"
    assert (
        main(
            [
                "sql",
                tables,
                statement,
                "A One",
                "2025",
                "--output",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [(10,)]


def test_built_in_queries_run_on_loaded_tables(spark, tables, tmp_path):
    assert (
        main(
            [
                "query",
                tables,
                "loads.load_summary",
                "--output",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [
        (3, 10, 2023, 2026)
    ]
    with pytest.raises(SystemExit):
        main(["query", tables, "loads.tea_break"])


def test_load_from_arrival_log_uses_latest_file_version(spark, tmp_path, store):
    arrivals = [
        make.arrival(year, "1.json", make.single_over_document(1, day=f"{year}-05-01"))
        for year in (2020, 2021)
    ]
    assert (
        main(
            [
                "load",
                make.write_dataset(tmp_path / "data", match_files=arrivals),
                store.root,
                "--from-log",
            ]
        )
        == 0
    )
    assert rows_of(store.table(MATCHES), "match_id", "season") == [("1", 2021)]


def test_dashboard(tables, store):
    assert (
        main(
            [
                "dashboard",
                tables,
                store.root,
                "--first-season",
                "2026",
                "--min-player-balls",
                "1",
            ]
        )
        == 0
    )
    assert rows_of(store.table("top_run_scorers"), "batter") == [("A Uno",), ("Y Six",)]


def test_season_retention_and_old_version_cleanup(tables, store, capsys):
    assert main(["retain", tables, store.root, "--seasons", "2"]) == 0
    assert main(["retain", store.root, store.root, "--seasons", "1"]) == 0
    assert main(["tidy", store.root, "--keep-versions", "1"]) == 0
    assert f"{store.root}/raw_matches/_batch=0000000001-" in capsys.readouterr().out
    assert rows_of(store.table(MATCHES), "match_id") == [("9002",)]


def test_evaluate_and_rankings(tables, tmp_path, capsys, few_trees):
    assert main(["evaluate", tables]) == main(["rankings", tables, str(tmp_path)]) == 0
    assert "rmse_constant | 0.8" in capsys.readouterr().out
    assert sorted(os.listdir(tmp_path)) == [
        "batter_runs_above_expected",
        "bowler_runs_saved",
    ]


def test_processes_feeds_in_batch_and_streaming_modes(spark, tmp_path, store):
    feeds = dict(
        delivery_feed=[make.message(1, make.delivery(runs=4))],
        match_feed=[make.message(1, make.match())],
    )
    dataset = make.write_dataset(tmp_path / "data", **feeds)
    assert main(["merge-feeds", dataset, store.root]) == 0
    assert rows_of(store.table(MATCHES), "match_id", "message_id") == [("m1", 1)]
    assert main(["stream", dataset, str(tmp_path / "live"), "--job", "scoreboard"]) == 0
    assert rows_of(
        TableStore(spark, str(tmp_path / "live")).table("scoreboard"),
        "runs",
        "run_rate",
    ) == [(4, 24.0)]


def test_stream_uses_loaded_tables_as_baseline(tables, tmp_path, store):
    dataset = make.write_dataset(
        tmp_path / "data", delivery_feed=[make.message(1, make.delivery(15, runs=4))]
    )
    assert (
        main(["stream", dataset, store.root, "--job", "runs-saved", "--tables", tables])
        == 0
    )
    assert rows_of(store.table("runs_saved")) == [("x1", 1, 4, 1.0, -3.0)]
