"""Read all files in a folder, including those that Spark skips.

Spark's reader silently skips empty files and names that start with `_` or `.`. The folder is therefore also listed
independently, and any files that Spark missed are read on the executors.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import materialize, new_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_BATCH = 100_000
_LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modificationTime", pa.timestamp("ms", "UTC")),
        ("length", pa.int64()),
    ]
)
_ENTRY_SCHEMA = pa.schema(
    dict(
        path=pa.string(),
        modificationTime=pa.timestamp("us", "UTC"),
        length=pa.int64(),
        is_folder=pa.bool_(),
    )
)


def read_files(spark: SparkSession, location: str, ending: str) -> DataFrame:
    """Read files with suffix `ending` at or under `location` as `path`, `modificationTime`, `length` and `content`."""
    # Recursive lookup disables partition discovery for subfolders such as 'year=2020'.
    files_df = spark.read.load(
        location, "binaryFile", pathGlobFilter=f"*{ending}", recursiveFileLookup=True
    )
    skipped_df = materialize(
        _list_files_distributed(spark, location, ending).join(
            files_df.select("path"), "path", "left_anti"
        )
    )
    if skipped_df.isEmpty():
        return files_df

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            content = b""
            if file["length"][0].as_py():
                fs, path = _resolve_arrow_path(file["path"][0].as_py())
                with fs.open_input_stream(path, compression=None) as stream:
                    content = stream.read()
            yield file.append_column("content", pa.array([content], pa.binary()))

    return files_df.unionByName(
        skipped_df.repartition("path").mapInArrow(read_contents, files_df.schema)
    )


def _resolve_arrow_path(path: str) -> tuple[ArrowFileSystem, str]:
    return ArrowFileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _is_arrow_folder(location: str) -> bool:
    try:
        fs, path = _resolve_arrow_path(location)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_files_distributed(
    spark: SparkSession, location: str, ending: str
) -> DataFrame:
    """List files breadth-first on the executors, materializing each level in scratch space."""
    root = FileSystem(spark, location).qualified(location)
    if not _is_arrow_folder(root):
        return _list_files_serially(spark, location, ending)

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            dict(zip(_ENTRY_SCHEMA.names, entry))
            for path in paths
            for entry in _list_folder_entries(path, ending)
        )
        while chunk := list(islice(entries, FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    folders = spark.range(0, 1, 1, 1).select(lit(root).alias("path"))
    levels = []
    while True:
        level = materialize(
            folders.mapInArrow(list_folders, from_arrow_schema(_ENTRY_SCHEMA))
        )
        levels.append(level.where(~col("is_folder")).drop("is_folder"))
        folders = level.where("is_folder").select("path")
        if folders.isEmpty():
            return reduce(DataFrame.union, levels)
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")


def _list_folder_entries(
    folder: str, ending: str
) -> Iterator[tuple[str, int | None, int | None, bool]]:
    """Yield subfolders and files with suffix `ending`, matching Spark's path format and millisecond precision."""
    fs, path = _resolve_arrow_path(folder)
    for entry in fs.get_file_info(FileSelector(path)):
        child_path = f"{folder.removesuffix('/')}/{entry.base_name}"
        if entry.type == FileType.Directory:
            yield child_path, None, None, True
        elif entry.is_file and child_path.endswith(ending):
            yield child_path, entry.mtime_ns // 1_000_000 * 1_000, entry.size, False


def _list_files_serially(spark: SparkSession, location: str, ending: str) -> DataFrame:
    """List a single file or a Hadoop-only location on the driver, holding one batch in memory at a time."""
    files = FileSystem(spark, location).walk(location, ending)
    listing_path = new_scratch_path(spark, "listing")
    schema = _LISTING_SCHEMA
    while True:
        batch = pa.Table.from_pylist(
            [dict(zip(schema.names, file)) for file in islice(files, FILES_PER_BATCH)],
            schema,
        )
        spark.createDataFrame(batch).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
        if len(batch) < FILES_PER_BATCH:
            return spark.read.schema(from_arrow_schema(schema)).parquet(listing_path)
