"""A versioned store of Parquet tables with atomic multi-table commits.

Each batch of rows is an immutable directory. A batch may have a companion directory of delete keys, which supersede
the matching rows in earlier batches. A transaction commits atomically by renaming into place a small numbered manifest
that lists the batches of every table:

    <root>/<table>/_batch=<name>/*.parquet
    <root>/<table>.keys/_batch=<name>/*.parquet
    <root>/_versions/<number>.json

A failed or interrupted job therefore leaves the previous version visible, and readers get snapshot isolation.
A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scorebox.operators.lookup import null_safe_join, filter_by_keys
from scorebox.session import run_concurrently
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import Workspace, new_scratch_path

BATCH_COLUMN = "_batch"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a version since this transaction began."""


class Revision(NamedTuple):
    """The rows for a set of keys before and after an update. `before` is readable only until the transaction ends."""

    before: DataFrame
    after: DataFrame


class Snapshot:
    """A view of the store's tables at one version. Version 0 is the empty store.

    `layouts` holds each table's `schema`, ordered `batches`, batches with delete keys (`superseding`) and `key` columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, layouts: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.layouts = layouts
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.layouts

    def __iter__(self) -> Iterator[str]:
        return iter(self.layouts)

    def table(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name!r} has been published in {self.root}")
        layout = self.layouts[name]
        df = self._read(name, layout["schema"], layout["batches"])
        if layout["superseding"]:
            keys_df = self._read(
                f"{name}.keys", layout["schema"], layout["superseding"]
            )
            deletes_df = keys_df.select(
                *layout["key"], col(BATCH_COLUMN).alias("_later")
            )
            df = null_safe_join(
                df,
                deletes_df,
                layout["key"],
                "left_anti",
                col(BATCH_COLUMN) < col("_later"),
            )
        return df.drop(BATCH_COLUMN)

    def _read(self, subdir: str, schema: dict, batch_ids: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(schema).add(BATCH_COLUMN, "string")
        )
        base_path = f"{self.root}/{subdir}"
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids)
        )


class Transaction(Snapshot):
    """The uncommitted next version of the store. Reads through `table` include the transaction's own writes."""

    def __init__(self, base: Snapshot, workspace: Workspace):
        super().__init__(
            base.spark, base.root, base.version + 1, base.layouts, base.notes
        )
        self.workspace = workspace
        self.written: list[str] = []
        self._steps = count()

    def clear(self, *tables_to_keep: str) -> None:
        """Drop all notes and all tables except `tables_to_keep` from this version."""
        self.layouts, self.notes = {
            name: self.layouts[name] for name in tables_to_keep
        }, {}

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self.layouts.pop(name, None)

    def put(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or overwrite the given tables."""
        for name in tables:
            self.drop(name)
        run_concurrently(
            self.spark,
            {name: partial(self.append, name, df) for name, df in tables.items()},
        )

    def append(
        self, name: str, df: DataFrame, superseded: DataFrame | None = None
    ) -> DataFrame:
        """Append a batch, logically deleting earlier rows that match the `superseded` keys. Return the written batch."""
        layout = self.layouts.get(name, {"batches": [], "superseding": [], "key": []})
        schema_df = (
            self.table(name).unionByName(df, allowMissingColumns=True)
            if name in self
            else df
        )
        # Batch IDs sort in write order, and the IDs of an interrupted job are never reused.
        batch_id = f"{self.version:010d}-{next(self._steps):04d}-{uuid.uuid4().hex}"
        self._write(name, batch_id, df)
        if superseded is not None:
            self._write(f"{name}.keys", batch_id, superseded)
            layout = {
                **layout,
                "superseding": [*layout["superseding"], batch_id],
                "key": superseded.columns,
            }
        self.layouts[name] = {
            **layout,
            "schema": schema_df.schema.jsonValue(),
            "batches": [*layout["batches"], batch_id],
        }
        return self._read(name, df.schema.jsonValue(), [batch_id]).drop(BATCH_COLUMN)

    def replace(
        self,
        name: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        initial_df: DataFrame | None = None,
    ) -> Revision:
        """Delete the rows that match `keys_df` and insert `updates_df`. See `merge`."""
        return self.merge(
            name, keys_df, updates_df, lambda _, new_df: new_df, initial_df
        )

    def merge(
        self,
        name: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        initial_df: DataFrame | None = None,
    ) -> Revision:
        """Upsert by replacing the existing rows that match `keys_df` with `merge_fn(existing_df, updates_df)`.

        Key matching is null-safe. Only the merged rows and the keys are written, regardless of table size.
        A table that does not exist yet starts as a copy of `initial_df`, or empty if none is given.
        """
        if name not in self and initial_df is None:
            return Revision(
                updates_df.limit(0),
                self.append(name, merge_fn(updates_df.limit(0), updates_df)),
            )
        if name in self and self.layouts[name]["key"] not in ([], keys_df.columns):
            self.put({name: self.table(name)})

        keys_df = self.workspace.materialize(keys_df.distinct())
        if name in self:
            existing_df = filter_by_keys(self.table(name), keys_df)
            return Revision(
                existing_df,
                self.append(
                    name, merge_fn(existing_df, updates_df), superseded=keys_df
                ),
            )
        existing_df = null_safe_join(initial_df, keys_df, keys_df.columns, "left_semi")
        self.append(
            name, null_safe_join(initial_df, keys_df, keys_df.columns, "left_anti")
        )
        return Revision(
            existing_df, self.append(name, merge_fn(existing_df, updates_df))
        )

    def _write(self, subdir: str, batch_id: str, df: DataFrame) -> None:
        path = f"{self.root}/{subdir}/{BATCH_COLUMN}={batch_id}"
        self.written.append(path)
        df.write.parquet(path)


class TableStore:
    """Versioned tables stored under `root`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in scratch storage that is kept until the application ends."""
        return cls(spark, new_scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of a committed version, by default the latest."""
        version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._version_file(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            version,
            manifest.get("tables", {}),
            manifest.get("notes", {}),
        )

    def table(self, name: str) -> DataFrame:
        """Read a table at the latest version. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().table(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        with Workspace(self.spark) as workspace:
            txn = Transaction(self.snapshot(), workspace)
            staging_path = f"{self.root}/_versions/draft-{uuid.uuid4().hex}"
            try:
                yield txn
                self._files.write_text(
                    staging_path,
                    json.dumps({"tables": txn.layouts, "notes": txn.notes}),
                )
            except Exception:
                self._discard([*txn.written, staging_path])
                raise
            try:
                self._files.rename(staging_path, self._version_file(txn.version))
            except FileExistsError as exc:
                self._discard([*txn.written, staging_path])
                raise ConcurrentWriteError(
                    f"another job has published version {txn.version} of {self.root}"
                ) from exc

    def _discard(self, uncommitted_paths: list[str]) -> None:
        for path in uncommitted_paths:
            self._files.remove(path)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
