"""Full reloads, from a folder of match files or from zip archives."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators.downloads import (
    DOWNLOAD_COLUMNS,
    validate_downloads,
    get_served_downloads,
    shadowed_matches,
)
from scorebox.operators.flatten import flatten_deliveries, flatten_matches
from scorebox.operators.quality import LoadRefused, require_integrity
from scorebox.operators.seasons import filter_recent_seasons
from scorebox.plans.catalog import publish_marts
from scorebox.schemas import DELIVERIES, MATCHES, SHADOWED_MATCHES
from scorebox.sources.archives import parse_members
from scorebox.sources.documents import filter_rejected_documents, filter_valid_documents
from scorebox.sources.landing import parse_files, read_match_folder
from scorebox.sources.store import Transaction, Snapshot, TableStore

QUARANTINE = "quarantine"
DOWNLOAD_LOG = "downloads"
ACTIVE_DOCUMENTS = "served_documents"


def reload_folder(
    spark: SparkSession,
    source: str,
    output: str,
    aliases: DataFrame | None = None,
    seasons: int | None = None,
) -> Snapshot:
    """Reload the tables at `output` from the match files in the folder `source`. See `reload_files`."""
    return reload_files(
        read_match_folder(spark, source), TableStore(spark, output), aliases, seasons
    )


def reload_files(
    files: DataFrame,
    store: TableStore,
    aliases: DataFrame | None = None,
    seasons: int | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Overwrite the entire store with the matches in `files`, and publish the marts on the new tables.

    Invalid files go to the 'quarantine' table. `seasons` limits the load to that many most recent calendar years.
    The new tables are read back and validated before the commit. If they fail integrity checks, or would remove every
    match, `LoadRefused` is raised and the previous tables remain. `run_id` is recorded in the new version's metadata.
    """
    with store.change() as txn:
        parsed = txn.workspace.materialize(parse_files(files))
        _overwrite_tables(txn, filter_valid_documents(parsed), aliases, seasons, run_id)
        txn.put({QUARANTINE: filter_rejected_documents(parsed)})
    return _register_mart_views(store.snapshot(txn.version))


def reload_pooled_archives(
    archives: DataFrame,
    store: TableStore,
    aliases: DataFrame | None = None,
    seasons: int | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Like `reload_files`, but combine each competition's latest valid download into one pair of tables.

    Matches are deduplicated by id, preferring the latest download. The 'downloads' table records each archive's
    validation result. The active documents are also stored, so a later run can restore older seasons, and a competition
    is retained when its zip is overwritten by an invalid one.
    """
    with store.change() as txn:
        if ACTIVE_DOCUMENTS not in txn:
            txn.drop(DOWNLOAD_LOG)
        new_documents = _ingest_new_archives(txn, archives)
        txn.replace(
            ACTIVE_DOCUMENTS, new_documents.select("competition"), new_documents
        )
        active_documents = txn.table(ACTIVE_DOCUMENTS)
        shadowed = txn.workspace.materialize(shadowed_matches(active_documents))
        documents = active_documents.join(shadowed, shadowed.columns, "left_anti")
        _overwrite_tables(
            txn, documents, aliases, seasons, run_id, DOWNLOAD_LOG, ACTIVE_DOCUMENTS
        )
    return _register_mart_views(store.snapshot(txn.version))


def reload_archives(
    archives: DataFrame, store: TableStore, aliases: DataFrame | None = None
) -> Snapshot:
    """Load each competition's latest valid download into tables with a `competition` column.

    The 'downloads' table records each archive's validation result and is committed atomically with the match and
    delivery tables, so each archive is extracted only once and an interrupted run can simply be retried. If a competition
    has several new downloads, only the one that becomes active is flattened. Where competitions share a match id,
    'shadowed_matches' lists all but the latest, and `Dataset` filters those out.
    """
    with store.change() as txn:
        if MATCHES in txn and "competition" not in txn.table(MATCHES).columns:
            raise LoadRefused(
                f"{store.root} holds matches that belong to no competition"
            )
        documents = _ingest_new_archives(txn, archives)
        scope = ["competition"]
        matches = txn.replace(
            MATCHES,
            documents.select(*scope),
            flatten_matches(documents, aliases, scope),
        )
        deliveries = txn.replace(
            DELIVERIES, documents.select(*scope), flatten_deliveries(documents, scope)
        )
        require_integrity(
            deliveries.after,
            matches.after,
            expected_matches=documents.count(),
            scope=scope,
        )
        active_downloads = get_served_downloads(txn.table(DOWNLOAD_LOG)).select(
            *DOWNLOAD_COLUMNS
        )
        txn.put(
            {
                SHADOWED_MATCHES: shadowed_matches(
                    txn.table(MATCHES).join(active_downloads, scope, "left")
                )
            }
        )
    return store.snapshot(txn.version)


def _ingest_new_archives(txn: Transaction, archives: DataFrame) -> DataFrame:
    """Append new archives to the download log, and return the documents of those that become active."""
    if DOWNLOAD_LOG in txn:
        archives = archives.join(txn.table(DOWNLOAD_LOG), "archive_id", "left_anti")
    members = txn.workspace.materialize(parse_members(archives))
    txn.append(DOWNLOAD_LOG, validate_downloads(archives, members))
    active_archive_ids = txn.workspace.materialize(
        get_served_downloads(txn.table(DOWNLOAD_LOG)).select("archive_id")
    )
    return members.join(active_archive_ids, "archive_id", "left_semi")


def _overwrite_tables(
    txn: Transaction,
    documents: DataFrame,
    aliases: DataFrame | None,
    seasons: int | None,
    run_id: str | None,
    *preserved_tables: str,
) -> None:
    documents = filter_recent_seasons(documents, seasons)
    match_count = documents.count()
    if not match_count and MATCHES in txn and not txn.table(MATCHES).isEmpty():
        raise LoadRefused(
            "there is no valid match file to replace the stored matches with"
        )
    txn.clear(*preserved_tables)
    txn.notes["run_id"] = run_id
    txn.put(
        {
            MATCHES: flatten_matches(documents, aliases),
            DELIVERIES: flatten_deliveries(documents),
        }
    )
    require_integrity(
        txn.table(DELIVERIES), txn.table(MATCHES), expected_matches=match_count
    )


def _register_mart_views(snapshot: Snapshot) -> Snapshot:
    publish_marts(snapshot.table(DELIVERIES), snapshot.table(MATCHES))
    return snapshot
