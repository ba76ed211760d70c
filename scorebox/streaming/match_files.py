"""Streaming ingestion of match files from the landing zone."""

from pyspark.sql import DataFrame

from scorebox.operators.feeds import latest_per_key
from scorebox.plans.merge import replace_matches
from scorebox.plans.reload import QUARANTINE
from scorebox.schemas import MATCH_KEY
from scorebox.sources.documents import filter_rejected_documents, filter_valid_documents
from scorebox.sources.landing import (
    arrival_order,
    is_match_file,
    parse_files,
    ensure_min_partitions,
)
from scorebox.sources.store import Transaction, TableStore
from scorebox.streaming.runner import StreamJob

LOADED_VERSIONS = "loaded_versions"


def live_match_tables(
    arrivals: DataFrame, aliases: DataFrame | None, store: TableStore
) -> StreamJob:
    """Build a job that upserts the latest valid version of each match into the match and delivery tables.

    Files may be read in any order. Invalid files go to the 'quarantine' table and never overwrite a match. The result
    table records the source file of each match.
    """

    def get_latest_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return latest_per_key(
            existing_df.unionByName(updates_df), MATCH_KEY, arrival_order()
        )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed_df = txn.workspace.materialize(
            parse_files(ensure_min_partitions(batch_df.filter(is_match_file())))
        )
        rejected_df = filter_rejected_documents(parsed_df)
        valid_df = filter_valid_documents(parsed_df)
        txn.replace(QUARANTINE, rejected_df.select("file_id"), rejected_df)

        candidates_df = valid_df.select("match_id", "arrived_at", "file_id")
        latest_df = txn.merge(
            LOADED_VERSIONS,
            candidates_df.select("match_id"),
            candidates_df,
            get_latest_versions,
        ).after
        replace_matches(
            txn,
            valid_df.join(latest_df.select("file_id"), "file_id", "left_semi"),
            aliases,
        )

    return StreamJob(arrivals, store, apply_batch, LOADED_VERSIONS)
