"""Upsert match files into the stored tables without a full reload.

The initial tables are read only by the first run on a store, which copies them; later runs write only the matches they
change. Runs are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scorebox.operators.flatten import flatten_deliveries, flatten_matches
from scorebox.operators.quality import require_integrity
from scorebox.plans.feed_merge import HELD_DELIVERIES
from scorebox.plans.reload import QUARANTINE
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.session import run_concurrently
from scorebox.sources.documents import filter_rejected_documents, filter_valid_documents
from scorebox.sources.landing import parse_files
from scorebox.sources.store import Transaction, Revision, Snapshot, TableStore

LAST_UPSERT = "last_upsert"


def replace_matches(
    txn: Transaction,
    documents: DataFrame,
    aliases: DataFrame | None,
    deliveries: DataFrame | None = None,
    matches: DataFrame | None = None,
) -> Revision:
    """Replace the match row and all deliveries for each document, deleting deliveries it no longer lists.

    Returns the affected match rows, before and after.
    """
    match_ids = documents.select("match_id")
    updates = {
        MATCHES: lambda: txn.replace(
            MATCHES, match_ids, flatten_matches(documents, aliases), matches
        ),
        DELIVERIES: lambda: txn.replace(
            DELIVERIES, match_ids, flatten_deliveries(documents), deliveries
        ),
    }
    if HELD_DELIVERIES in txn:
        txn.replace(HELD_DELIVERIES, match_ids, txn.table(HELD_DELIVERIES).limit(0))
    revisions = run_concurrently(txn.spark, updates)
    require_integrity(
        revisions[DELIVERIES].after,
        revisions[MATCHES].after,
        expected_matches=documents.count(),
    )
    return revisions[MATCHES]


def upsert_match_files(
    files: DataFrame,
    store: TableStore,
    aliases: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    matches: DataFrame | None = None,
) -> Snapshot:
    """Insert new matches and replace rescored ones.

    The table 'last_upsert' lists the matches of this run as 'added' or 'replaced'. Invalid files go to 'quarantine'.
    """
    with store.change() as txn:
        parsed = txn.workspace.materialize(parse_files(files))
        txn.replace(
            QUARANTINE, parsed.select("file_path"), filter_rejected_documents(parsed)
        )
        before, after = replace_matches(
            txn, filter_valid_documents(parsed), aliases, deliveries, matches
        )
        replaced = before.select("match_id", lit("replaced").alias("origin"))
        txn.put(
            {
                LAST_UPSERT: after.select("match_id")
                .join(replaced, "match_id", "left")
                .fillna("added", "origin")
            }
        )
    return store.snapshot(txn.version)
