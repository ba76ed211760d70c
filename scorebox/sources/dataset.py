"""Batch and streaming access to a folder of input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorebox import schemas
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.known_aliases import built_in_aliases
from scorebox.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class Dataset:
    """Tables stored at `<folder>/<name>.parquet` (a file or a folder) and read with their declared schemas.

    Tables published to `store`, which defaults to `folder`, take precedence. All published tables are read from the
    same snapshot.
    """

    spark: SparkSession
    folder: str
    store: str | None = None

    @cached_property
    def _published(self) -> Snapshot:
        return TableStore(self.spark, self.store or self.folder).snapshot()

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns, deduplicating matches that share an ID across competitions."""
        df = self.as_stored(name)
        shadowed_df = self.shadowed_matches
        if shadowed_df is not None and name in (schemas.MATCHES, schemas.DELIVERIES):
            df = df.join(shadowed_df, shadowed_df.columns, "left_anti")
        return df.select(*schemas.SCHEMAS[name].names)

    @cached_property
    def shadowed_matches(self) -> DataFrame | None:
        """Matches superseded by another with the same ID, if the store was loaded per competition."""
        return (
            self._published.table(schemas.SHADOWED_MATCHES)
            if schemas.SHADOWED_MATCHES in self._published
            else None
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read all rows of a table, including any columns added by a job."""
        if name in self._published:
            return self._published.table(name)
        return self.spark.read.schema(schemas.SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_bytes_per_batch: int = 2**30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in micro-batches of the given size."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def matches(self) -> DataFrame:
        return self.table(schemas.MATCHES)

    @property
    def deliveries(self) -> DataFrame:
        return self.table(schemas.DELIVERIES)

    @property
    def match_files(self) -> DataFrame:
        return self.table(schemas.MATCH_FILES)

    @property
    def archives(self) -> DataFrame:
        return self.table(schemas.MATCH_ARCHIVES)

    @property
    def match_feed(self) -> DataFrame:
        return self.table(schemas.MATCH_FEED)

    @property
    def delivery_feed(self) -> DataFrame:
        return self.table(schemas.DELIVERY_FEED)

    @property
    def aliases(self) -> DataFrame:
        """The folder's venue alias table, falling back to the built-in aliases."""
        if FileSystem(self.spark, str(self.folder)).exists(
            f"{self.folder}/{schemas.VENUE_ALIASES}.parquet"
        ):
            return self.table(schemas.VENUE_ALIASES)
        return built_in_aliases(self.spark)
