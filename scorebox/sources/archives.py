"""Read zip archives of match documents, stored as `archive_id`, `competition`, `fetched_at` and `zip_bytes`."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    length,
    regexp_extract,
    sha2,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegerType, StructType

from scorebox.schemas import TEXT, struct
from scorebox.session import limit_arrow_batch_size
from scorebox.sources import unzip
from scorebox.sources.documents import all_deliveries, decode_utf8, parse_documents
from scorebox.sources.files import read_files
from scorebox.sources.landing import DOCUMENT_EXTENSION, extract_match_id

cloudpickle.register_pickle_by_value(unzip)

_MEMBER_SCHEMA = struct(member_no=IntegerType(), member_name=TEXT, content=BinaryType())


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `<competition>.zip` files at or under `path`, using the modification time as `fetched_at`."""
    return read_files(spark, path, ".zip").select(
        xxhash64("path", "modificationTime", "length").alias("archive_id"),
        regexp_extract("path", r"([^/]*)\.zip\z", 1).alias("competition"),
        col("modificationTime").alias("fetched_at"),
        col("content").alias("zip_bytes"),
    )


def extract_archives(archives: DataFrame) -> DataFrame:
    """Extract one row per document, at any depth, from each complete zip. Other archives produce no rows.

    As in an outer join, a complete zip with no documents produces one row with null member columns. `member_no` is
    the member's position among all entries in the archive's directory.
    """
    limit_arrow_batch_size(archives.sparkSession)
    schema = StructType([*archives.drop("zip_bytes").schema, *_MEMBER_SCHEMA])
    members = archives.mapInArrow(
        partial(unzip.unzip_batches, ending=DOCUMENT_EXTENSION), schema
    )
    return members.withColumn("match_id", extract_match_id("member_name"))


def is_member() -> Column:
    """Return a predicate that excludes the placeholder row of an archive with no documents."""
    return col("member_no").isNotNull()


def hash_members(archives: DataFrame) -> DataFrame:
    """Extract archive members and replace their uncompressed content with its size and SHA-256 hash."""
    metadata_columns = {
        "size_bytes": length("content").cast("long"),
        "sha256": sha2("content", 256),
    }
    return extract_archives(archives).withColumns(metadata_columns).drop("content")


def parse_members(archives: DataFrame) -> DataFrame:
    """Extract and parse archive members, adding a `deliveries` count for each document.

    Members are repartitioned first so that a single large archive is parsed in parallel.
    """
    members = extract_archives(archives).repartition("archive_id", "member_no")
    parsed_df = parse_documents(
        members.withColumn("content", decode_utf8(col("content"))), "content"
    ).drop("content")
    return parsed_df.withColumn(
        "deliveries", array_size(all_deliveries(col("innings")))
    )
