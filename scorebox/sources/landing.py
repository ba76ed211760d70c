"""Read the landing folder, where each match arrives as a `<match_id>.json` file.

Files can be read directly or from an arrival log (`file_id`, `file_path`, `arrived_at`, `file_text`). Prefer the log
for millions of files, since it avoids directory listing and retains overwritten versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    max_by,
    struct,
    substr,
    substring_index,
)

from scorebox.sources.documents import (
    decode_utf8,
    parse_documents,
    filter_valid_documents,
)
from scorebox.sources.files import read_files
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import materialize

DOCUMENT_EXTENSION = ".json"


def extract_match_id(path_column: str) -> Column:
    """Extract the match ID as the file's base name without its extension. Any other dots are part of the ID."""
    base_name = substring_index(path_column, "/", -1)
    return left(base_name, length(base_name) - len(DOCUMENT_EXTENSION))


def is_match_file() -> Column:
    """Check whether a file is at the top level of the folder and has the `.json` extension (case-sensitive)."""
    path = col("file_path")
    return path.endswith(DOCUMENT_EXTENSION) & ~path.contains("/")


def arrival_order() -> Column:
    """Return a sort key that orders a file's versions from oldest to newest."""
    return struct("arrived_at", "file_id")


def read_match_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the match files in a folder as `file_path`, `arrived_at` and `file_text`."""
    root = FileSystem(spark, folder).qualified(folder).rstrip("/") + "/"
    return (
        read_files(spark, folder, DOCUMENT_EXTENSION)
        .select(
            substr("path", lit(len(root) + 1)).alias("file_path"),
            col("modificationTime").alias("arrived_at"),
            decode_utf8(col("content")).alias("file_text"),
        )
        .filter(is_match_file())
    )


def get_latest_files(arrivals: DataFrame) -> DataFrame:
    """Return the latest version of each match file in the arrival log.

    Overwritten versions are identified without reading file contents. Their IDs are materialized so that Spark knows
    the set is small and can broadcast it instead of shuffling the contents.
    """
    versions = arrivals.filter(is_match_file())
    latest_ids = versions.groupBy("file_path").agg(
        max_by("file_id", arrival_order()).alias("file_id")
    )
    overwritten_ids = materialize(
        versions.select("file_id").join(latest_ids, "file_id", "left_anti")
    )
    return ensure_min_partitions(versions).join(overwritten_ids, "file_id", "left_anti")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since JSON compresses well but is slow to parse."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, "file_id")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse match files, adding `match_id`, `verdict` and the parsed document columns."""
    return parse_documents(
        files.withColumn("match_id", extract_match_id("file_path")), "file_text"
    )


def get_current_documents(arrivals: DataFrame) -> DataFrame:
    """Return the latest version of each document if it is valid, without falling back to earlier versions."""
    return filter_valid_documents(parse_files(get_latest_files(arrivals)))
