"""Store maintenance to keep reads fast after many merges."""

import re

from pyspark.sql import DataFrame

from scorebox.schemas import DELIVERY_KEY
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.store import BATCH_COLUMN, Transaction, TableStore


def compact_batches(txn: Transaction) -> None:
    """Compact each multi-batch table into one batch, sorted by its key or first column. Rows are not modified."""

    def sort_by_key(name: str) -> DataFrame:
        df = txn.table(name)
        key_cols = txn.layouts[name]["key"] or df.columns[:1]
        # Add the delivery key columns as tiebreakers so that a skewed key is still split across tasks.
        sort_cols = [
            *key_cols,
            *(
                column
                for column in DELIVERY_KEY
                if column in df.columns and column not in key_cols
            ),
        ]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    txn.put(
        {
            name: sort_by_key(name)
            for name in txn
            if len(txn.layouts[name]["batches"]) > 1
        }
    )


def find_unreferenced_folders(store: TableStore, versions_kept: int) -> list[str]:
    """List batch folders not referenced by the last `versions_kept` versions, excluding possible in-progress writes."""
    if versions_kept < 1:
        raise ValueError("the newest version must be kept")
    fs = FileSystem(store.spark, store.root)
    latest_version = store.snapshot().version
    retained_snapshots = map(
        store.snapshot,
        range(latest_version, max(latest_version - versions_kept, 0), -1),
    )
    referenced = {
        f"{BATCH_COLUMN}={batch}"
        for snapshot in retained_snapshots
        for layout in snapshot.layouts.values()
        for batch in layout["batches"]
    }
    return sorted(
        f"{store.root}/{table}/{folder}"
        for table in fs.names_in(store.root)
        for folder in fs.names_in(f"{store.root}/{table}")
        if folder not in referenced
        and (version_match := re.match(rf"{BATCH_COLUMN}=(\d+)-", folder))
        and int(version_match[1]) <= latest_version
    )
