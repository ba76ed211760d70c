"""Tests for full reloads from a folder on disk and the refresh job that runs them."""

import pytest

from scorebox.operators.flatten import flatten_deliveries
from scorebox.operators.quality import ChecksFailed, LoadRefused
from scorebox.plans import refresh, reload
from scorebox.plans.catalog import publish_marts, run_query
from scorebox.plans.dashboard import Selection, extract_dashboard
from scorebox.plans.retention import apply_season_retention
from scorebox.schemas import DELIVERIES, MATCHES, SCHEMAS
from scorebox.sources import files
from scorebox.sources.known_aliases import built_in_aliases
from scorebox.sources.landing import read_match_folder
from tests import golden
from tests.builders import (
    make_deliveries_df,
    delivery,
    match,
    make_matches_df,
    single_over_document,
    write_files,
)
from tests.compare import rows_of


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(tmp_path / "landing 100%", golden.FILES)


def fail(*_, **__):
    raise OSError("stopped")


def test_loads_only_top_level_match_files(spark, source, store):
    extra_files = {
        name: single_over_document(1)
        for name in (
            "drafts/1.json",
            "year=2020/2.json",
            "3.JSON",
            "4.json.tmp",
            "é 5.v2.json",
        )
    }
    # Intentionally corrupt synthetic files: truncated JSON and invalid UTF-8.
    corrupt_files = {
        "cut.json": single_over_document(1)[:-1],
        "latin.json": single_over_document(1).replace("Reds", "Réds").encode("latin-1"),
    }
    write_files(source, {**extra_files, **corrupt_files})
    tables = reload.reload_folder(spark, source, store.root)
    assert rows_of(tables.table(MATCHES), "match_id") == [
        ("9001",),
        ("9002",),
        ("9003",),
        ("é 5.v2",),
    ]
    quarantined = rows_of(tables.table(reload.QUARANTINE), "file_path", "verdict")
    assert quarantined == [("cut.json", "unreadable"), ("latin.json", "unreadable")]
    assert all(
        tables.table(name).schema == SCHEMAS[name] for name in (MATCHES, DELIVERIES)
    )


def test_hidden_and_empty_files_are_validated(spark, source, store, monkeypatch):
    monkeypatch.setattr(files, "FILES_PER_BATCH", 4)
    write_files(
        source,
        {
            "_2.json": single_over_document(2),
            ".3 é%.json": single_over_document(3),
            "_old/6.json": "{}",
        },
    )
    write_files(source, {"4.json": "", "_5.json": ""})
    tables = reload.reload_folder(spark, source, store.root)
    assert rows_of(tables.table(MATCHES), "match_id") == [
        (".3 é%",),
        ("9001",),
        ("9002",),
        ("9003",),
        ("_2",),
    ]
    quarantined = rows_of(tables.table(reload.QUARANTINE), "file_path", "verdict")
    assert quarantined == [("4.json", "unreadable"), ("_5.json", "unreadable")]


def test_distributed_listing_matches_serial_listing(spark, source, monkeypatch):
    write_files(
        source,
        {
            name: "{}"
            for name in ("_a/.b/é 1%.json", "c%20 d/e.json/2.json", "_a/3.txt")
        },
    )
    serial_listing = rows_of(files._list_files_serially(spark, source, ".json"))
    monkeypatch.setattr(files.FileSystem, "walk", fail)
    assert (
        rows_of(files._list_files_distributed(spark, source, ".json")) == serial_listing
        and len(serial_listing) == 5
    )
    assert (
        rows_of(files.read_files(spark, source, ".json").drop("content"))
        == serial_listing
    )


def test_lists_files_on_hadoop_only_filesystem(spark, tmp_path):
    folder = write_files(tmp_path / "plain", {"1.json": "{}", "old/2.json": ""})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./matches", f"file://{folder}"
    )
    assert files.read_files(spark, "viewfs://landing/matches", ".json").count() == 2


def test_reload_overwrites_tables_and_refreshes_marts(spark, source, store):
    reload.reload_folder(spark, source, store.root)
    assert rows_of(spark.sql("SELECT DISTINCT season FROM phase_stats")) == [
        (2025,),
        (2026,),
    ]
    tables = reload.reload_folder(spark, source, store.root, seasons=1)
    assert rows_of(spark.sql("SELECT DISTINCT season FROM phase_stats")) == [(2026,)]
    assert rows_of(tables.table(DELIVERIES), "match_id") == [("9002",)] * 2


def test_load_with_duplicate_keys_is_not_published(spark, source, store, monkeypatch):
    initial_snapshot = reload.reload_folder(spark, source, store.root)
    monkeypatch.setattr(
        reload,
        "flatten_deliveries",
        lambda documents: flatten_deliveries(documents.union(documents)),
    )
    with pytest.raises(LoadRefused, match="repeated delivery keys: 10"):
        reload.reload_folder(spark, source, store.root)
    assert store.snapshot().version == initial_snapshot.version
    assert store.table(DELIVERIES).count() == spark.table(DELIVERIES).count() == 10


def test_reload_without_valid_files_preserves_existing_tables(
    spark, source, store, tmp_path
):
    reload.reload_folder(spark, source, store.root)
    with pytest.raises(LoadRefused, match="no valid match file"):
        reload.reload_folder(
            spark, write_files(tmp_path / "wrong", {"notes.txt": "rain"}), store.root
        )
    assert store.table(MATCHES).count() == 3


def test_refresh_resumes_after_failure_at_either_stage(
    spark, source, store, monkeypatch
):
    def run_refresh(**options):
        arrivals = read_match_folder(spark, source)
        return refresh.weekly_refresh(
            arrivals, store, built_in_aliases(spark), "week 1", **options
        )

    for module, stage in [(reload, "require_integrity"), (refresh, "run_all_checks")]:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(module, stage, fail)
            run_refresh()
    assert store.snapshot().version == 1

    monkeypatch.setattr(refresh, "reload_files", fail)
    spark.catalog.dropTempView("matchups")
    with pytest.raises(ChecksFailed, match="matches without a venue"):
        run_refresh()
    report = rows_of(run_refresh(strict=False), "check_no", "measured")
    assert [measured for _, measured in report] == [0, 1, 0, 0, 0, 0, 1, 0, 0, 3, 3]
    assert (
        store.snapshot().version,
        store.table(MATCHES).count(),
        spark.table("matchups").count(),
    ) == (2, 3, 4)


def test_retention_of_all_seasons_still_drops_orphans(spark, store):
    deliveries = make_deliveries_df(spark, delivery(), delivery(match_id="lost"))
    report = apply_season_retention(
        deliveries,
        make_matches_df(spark, match("m1", 2001), match("m2", 2026)),
        store,
        None,
    )
    assert rows_of(report) == [(2001, 1, 1, 1, 1), (2026, 1, 0, 1, 0)]
    assert rows_of(store.table(DELIVERIES)) == rows_of(
        make_deliveries_df(spark, delivery())
    )


def test_bound_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection attempt.
    injection_payload = "x' OR '1' = '1"
    publish_marts(
        make_deliveries_df(spark),
        make_matches_df(spark, match("m1"), match("m2", venue=injection_payload)),
    )
    assert rows_of(
        run_query(
            spark,
            "SELECT match_id FROM raw_matches WHERE venue = ?",
            [injection_payload],
        )
    ) == [("m2",)]


def test_decimals_are_cast_to_double_regardless_of_column_name(spark):
    result = run_query(spark, "SELECT 1.50, 2.5 AS x, 3 AS x, '?' AS `a.b`")
    assert result.dtypes == [
        ("1.50", "double"),
        ("x", "double"),
        ("x", "int"),
        ("a.b", "string"),
    ]
    assert tuple(result.first()) == (1.5, 2.5, 3, "?")


def test_dashboard_applies_filters(spark, store):
    deliveries = make_deliveries_df(
        spark, delivery(runs=4), delivery(match_id="m2", batter_id="b2", batter="B Two")
    )
    filters = Selection(
        min_player_balls=1, min_venue_matches=2, min_matchup_balls=1, name="two"
    )
    reports = extract_dashboard(
        deliveries, make_matches_df(spark, match("m1"), match("m2")), store, filters
    )
    assert len(list(reports)) == 10
    assert rows_of(reports.table("top_run_scorers"), "place", "batter") == [
        (1, "A One"),
        (2, "B Two"),
    ]
    assert rows_of(reports.table("matchup_search"), "batter") == [("B Two",)]
    assert rows_of(reports.table("venue_report"), "venue", "avg_1st_inns") == [
        ("East Park", 2.0)
    ]
    assert reports.table("top_runs_saved").isEmpty()
