"""Test the archive jobs against a sequential replay of the downloads in plain Python."""

import hashlib
import io
import json
import zipfile
from datetime import date

import pytest

from scorebox.operators.downloads import build_serving_history
from scorebox.plans import refresh, reload
from scorebox.queries import checks, ingestion, loads, marts, sql
from scorebox.schemas import DELIVERIES, MATCH_ARCHIVES, MATCHES, VENUE_ALIASES
from scorebox.sources import unzip
from scorebox.sources.archives import extract_archives
from scorebox.sources.known_aliases import built_in_aliases
from scorebox.sources.store import TableStore
from tests.builders import (
    arrival,
    make_arrow_table,
    download,
    make_df,
    read_rows,
    single_over_document,
    write_dataset,
    make_zip,
)
from tests.compare import to_sorted_tuples, rows_of, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_download_history(folder):
    """Yield (archive_id, competition, members) for each download in fetch order.

    Members are the JSON documents as (position, name, bytes) tuples, or None if the archive is unreadable.
    """
    for row in sorted(
        read_rows(folder, MATCH_ARCHIVES),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            members = [
                (member_no, entry.filename, archive.read(entry))
                for member_no, entry in enumerate(archive.infolist(), 1)
            ]
        except zipfile.BadZipFile:
            yield row["archive_id"], row["competition"], None
        else:
            yield row["archive_id"], row["competition"], [
                member for member in members if member[1].endswith(".json")
            ]


def match_id(member_name: str) -> str:
    return member_name.split("/")[-1].removesuffix(".json")


def summarize_document(content: bytes) -> tuple:
    """Return a document's season, venue, delivery count and total runs. Raise if the document is invalid."""
    document = json.loads(content)
    info, runs = document["info"], []
    assert [type(team) for team in info["teams"][:2]] == [str, str]
    for innings in document.get("innings") or []:
        if not innings.get("super_over"):
            assert len({over["over"] for over in innings["overs"]}) == len(
                innings["overs"]
            )
            for ball in (
                ball for over in innings["overs"] for ball in over["deliveries"]
            ):
                dismissal_kinds = [
                    wicket["kind"] for wicket in ball.get("wickets") or []
                ]
                string_fields = [
                    innings["team"],
                    ball["batter"],
                    ball["bowler"],
                    *dismissal_kinds,
                ]
                assert {type(value) for value in string_fields} == {str}
                assert (
                    type(ball["runs"]["batter"]) is type(ball["runs"]["total"]) is int
                )
                runs.append(ball["runs"]["total"])
    return (
        date.fromisoformat(info["dates"][0]).year,
        info.get("venue") or None,
        len(runs),
        sum(runs),
    )


def validate_archive(members) -> tuple[str, dict]:
    if not members:
        return "unreadable" if members is None else "no_documents", {}
    try:
        matches = {
            match_id(name): summarize_document(content) for _, name, content in members
        }
    except (AssertionError, LookupError, TypeError, ValueError):
        return "invalid_document", {}
    return "loaded" if len(matches) == len(members) else "duplicate_match", matches


def replay_downloads(folder) -> tuple[list, dict]:
    history, served_archives = [], {}
    for archive_id, competition, members in read_download_history(folder):
        status, matches = validate_archive(members)
        if status == "loaded":
            served_archives[competition] = archive_id, matches
        served_id, served_matches = served_archives.get(competition, (None, {}))
        history.append(
            (
                archive_id,
                competition,
                status,
                served_id,
                len(served_matches),
                sum(match[2] for match in served_matches.values()),
            )
        )
    return to_sorted_tuples(history), served_archives


def test_reads_archive_members(spark, folder):
    assert rows_of(ingestion.read_archive_members(spark, folder)) == to_sorted_tuples(
        (
            archive_id,
            member_no,
            competition,
            name,
            match_id(name),
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for archive_id, competition, members in read_download_history(folder)
        for member_no, name, content in members or []
    )


def test_validates_archive_members(spark, folder):
    validation_results = rows_of(
        ingestion.validate_archive_members(spark, folder),
        "archive_id",
        "member_no",
        "verdict",
    )
    assert [
        (archive_id, member_no, status == "valid")
        for archive_id, member_no, status in validation_results
    ] == to_sorted_tuples(
        (archive_id, member[0], validate_archive([member])[0] == "loaded")
        for archive_id, _, members in read_download_history(folder)
        for member in members or []
    )


def test_snapshot_diff(spark, folder):
    expected, latest_snapshots = [], {}
    for archive_id, competition, members in read_download_history(folder):
        if members is not None:
            previous_id, previous_files = latest_snapshots.get(competition, (None, {}))
            current_files = {name: content for _, name, content in members}
            latest_snapshots[competition] = archive_id, current_files
            for name in {
                name for name, _ in current_files.items() ^ previous_files.items()
            }:
                change_type = (
                    "added"
                    if name not in previous_files
                    else "changed" if name in current_files else "removed"
                )
                expected.append(
                    (archive_id, name, competition, previous_id, change_type)
                )
    assert rows_of(ingestion.archive_snapshot_diff(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_serving_history_matches_replay(spark, folder):
    assert (
        rows_of(loads.reload_all_or_nothing(spark, folder))
        == replay_downloads(folder)[0]
    )


def test_loads_matches_from_latest_valid_archives(spark, folder):
    venue_aliases = {
        row["old_venue"]: row["new_venue"] for row in read_rows(folder, VENUE_ALIASES)
    }
    assert rows_of(loads.load_match_archives(spark, folder)) == to_sorted_tuples(
        (
            competition,
            match,
            archive_id,
            season,
            venue_aliases.get(venue, venue),
            deliveries,
            runs,
        )
        for competition, (archive_id, matches) in replay_downloads(folder)[1].items()
        for match, (season, venue, deliveries, runs) in matches.items()
    )


def test_refresh_matches_reference_marts_and_checks_for_served_documents(
    spark, folder, tmp_path
):
    served_ids = {archive_id for archive_id, _ in replay_downloads(folder)[1].values()}
    members = [
        member
        for archive_id, _, members in read_download_history(folder)
        if archive_id in served_ids
        for member in members
    ]
    files = [
        arrival(index, f"{match_id(name)}.json", content.decode())
        for index, (_, name, content) in enumerate(members)
    ]
    aliases = read_rows(folder, VENUE_ALIASES)
    extracted_folder = write_dataset(
        tmp_path / "files", match_files=files, venue_aliases=aliases
    )
    expected = []
    for seasons in (0, 5):
        retention_sql = f"(FROM new_matches QUALIFY {seasons} = 0 OR season > max(season) OVER () - {seasons})"
        statements = {
            MATCHES: f"FROM {retention_sql}",
            DELIVERIES: f"FROM new_deliveries SEMI JOIN {retention_sql} USING (match_id)",
        }
        tables = {
            name: run_sql(
                f"WITH {sql.CURRENT_DOCUMENTS_CTE} {statement}", extracted_folder
            ).to_pylist()
            for name, statement in statements.items()
        }
        loaded_folder = write_dataset(
            tmp_path / str(seasons), venue_aliases=aliases, **tables
        )
        expected += [
            (seasons, *row.values(), None)
            for row in run_sql(
                marts.PUBLISHED_ROW_COUNTS_SQL, loaded_folder
            ).to_pylist()
        ]
        report = run_sql(checks.CHECK_REPORT_SQL, loaded_folder).to_pylist()
        expected += [
            (seasons, f"check_{row['check_no']}", row["measured"], row["passed"])
            for row in report
        ]
    assert rows_of(loads.refresh_from_archives(spark, folder)) == to_sorted_tuples(
        expected
    )


def test_refresh_restores_all_seasons_after_corrupt_download(spark, store):
    valid_archive = download(
        1,
        make_zip(
            ("old.json", single_over_document(1, day="2001-01-01")),
            ("new.json", single_over_document(2)),
        ),
    )
    for archive, seasons, expected in [
        (valid_archive, 1, [(2025,)]),
        (download(2, b""), None, [(2001,), (2025,)]),
    ]:
        archives_df = make_df(spark, MATCH_ARCHIVES, [archive])
        report_df = refresh.refresh_from_archives(
            archives_df, store, built_in_aliases(spark), strict=False, seasons=seasons
        )
        assert rows_of(spark.table("phase_stats"), "season") == expected
        assert rows_of(report_df.filter("check_no = 11"), "measured") == [
            (len(expected),)
        ]
    assert rows_of(store.table(reload.DOWNLOAD_LOG), "archive_id", "verdict") == [
        (1, "loaded"),
        (2, "unreadable"),
    ]


def test_overlapping_incremental_loads_match_full_load(spark, awkward_folder, store):
    downloads = read_rows(awkward_folder, MATCH_ARCHIVES)
    full_load = reload.reload_archives(
        make_df(spark, MATCH_ARCHIVES, downloads), TableStore.temporary(spark)
    )
    for batch in (downloads[:20], downloads[10:]):
        incremental_load = reload.reload_archives(
            make_df(spark, MATCH_ARCHIVES, batch), store
        )
    for name in (MATCHES, DELIVERIES):
        assert rows_of(incremental_load.table(name)) == rows_of(full_load.table(name))
    history = rows_of(
        build_serving_history(incremental_load.table(reload.DOWNLOAD_LOG))
    )
    assert history == replay_downloads(awkward_folder)[0]
    assert len({status for _, _, status, *_ in history}) == 5


def test_interrupted_load_leaves_tables_unchanged_and_can_be_retried(
    spark, store, monkeypatch
):
    first, second = (
        download(runs, make_zip((f"{runs}.json", single_over_document(runs))))
        for runs in (1, 2)
    )
    reload.reload_archives(make_df(spark, MATCH_ARCHIVES, [first]), store)

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reload, "require_integrity", raise_interrupt)
        reload.reload_archives(make_df(spark, MATCH_ARCHIVES, [first, second]), store)
    assert (
        rows_of(store.table(DELIVERIES), "match_id")
        == rows_of(store.table(MATCHES), "match_id")
        == [("1",)]
    )

    reload.reload_archives(make_df(spark, MATCH_ARCHIVES, [first, second]), store)
    assert (
        rows_of(store.table(DELIVERIES), "match_id")
        == rows_of(store.table(MATCHES), "match_id")
        == [("2",)]
    )


def test_large_archive_is_split_into_multiple_output_batches(monkeypatch):
    monkeypatch.setattr(unzip, "_KEPT_BYTES", 12 << 20)
    members = [(f"{number}.json", bytes(5 << 20)) for number in range(9)]
    batches = make_arrow_table(
        MATCH_ARCHIVES, [download(1, make_zip(*members))]
    ).to_batches()
    assert [batch.num_rows for batch in unzip.unzip_batches(batches, ".json")] == [
        4,
        4,
        1,
    ]


def test_output_batch_size_is_bounded_across_many_archives():
    content = make_zip(*((f"{number}.json", bytes(30_000)) for number in range(10)))
    batches = make_arrow_table(
        MATCH_ARCHIVES, [download(archive_id, content) for archive_id in range(40)]
    ).to_batches()
    output_batches = list(unzip.unzip_batches(batches, ".json"))
    assert max(batch.nbytes for batch in output_batches) < 1 << 20
    member_keys = [
        (row["archive_id"], row["member_no"])
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    assert member_keys == [
        (archive_id, member_no)
        for archive_id in range(40)
        for member_no in range(1, 11)
    ]


def test_python_worker_input_batch_size_is_bounded(spark, monkeypatch):
    def unzip_first_row_per_batch(batches, suffix, unzip_batches=unzip.unzip_batches):
        return unzip_batches((batch.slice(0, 1) for batch in batches), suffix)

    monkeypatch.setattr(unzip, "unzip_batches", unzip_first_row_per_batch)
    content = make_zip(("1.json", bytes(1 << 20)))
    archives_df = make_df(
        spark.newSession(),
        MATCH_ARCHIVES,
        [download(archive_id, content) for archive_id in range(12)],
    )
    assert extract_archives(archives_df.coalesce(1)).count() == 4
