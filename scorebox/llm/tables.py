"""Helpers for reading, joining, deduplicating and sampling a corpus, and materializing intermediate results."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from scorebox.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BITMAP_FILTER_WORDS = 1 << 19


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def write_down(df: DataFrame) -> DataFrame:
    """Materialize `df` in the cluster's shared directory, and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> Column:
    """Return a join key that distinguishes different texts even when `doc_id` is null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("checksum"))


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized `findings` on `document` (a `document_key`) if present, otherwise on `doc_id`.

    The ids in `findings` are hashed into a broadcast bitmap filter of `BITMAP_FILTER_WORDS` 64-bit words. Only documents
    that pass it are shuffled for the join. A fuller bitmap gives more false positives, but never changes the result.
    """
    key_col, word_col, bits_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "word", "bits")
    )
    has_document_key = "document" in findings.columns

    def get_bit_position(id_col: str) -> tuple[Column, Column]:
        id_hash = xxhash64(col(id_col).cast("long"))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(id_hash, 64).cast("int")
        )
        return pmod(shiftright(id_hash, 6), BITMAP_FILTER_WORDS), mask

    (probe_word, probe_mask), (build_word, build_mask) = get_bit_position(
        "doc_id"
    ), get_bit_position("document.doc_id" if has_document_key else "doc_id")
    bitmap = broadcast(
        findings.groupBy(build_word.alias(word_col)).agg(
            bit_or(build_mask).alias(bits_col)
        )
    )
    in_bitmap = (probe_word == col(word_col)) & (
        probe_mask.bitwiseAND(col(bits_col)) != 0
    )

    findings = findings.withColumnRenamed(
        "document" if has_document_key else "doc_id", key_col
    )
    documents = documents.drop(*findings.columns)
    join_key = document_key() if has_document_key else col("doc_id")
    candidates = documents.join(bitmap, in_bitmap, "left_semi").withColumn(
        key_col, join_key
    )
    joined = candidates.join(findings.hint("merge"), key_col, how)
    ordered_columns = dict.fromkeys([*documents.columns, *joined.columns])
    joined = joined.select(
        *(f"`{name}`" for name in ordered_columns if name != key_col)
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        documents.join(bitmap, in_bitmap, "left_anti"), allowMissingColumns=True
    )


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest `content_col` for each duplicated id.

    If the ids are already unique, the check reads only the id column.
    """
    df = df.filter(col(key_col).isNotNull())
    duplicate_ids = write_down(
        df.groupBy(key_col).count().filter(col("count") > 1).select(key_col)
    )
    if duplicate_ids.isEmpty():
        return df
    max_row = max_by("row", struct(col("row")[content_col], to_json("row")))
    duplicates = df.join(duplicate_ids, key_col, "left_semi").select(
        key_col, struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy(key_col).agg(max_row.alias("row")).select("row.*")
    return write_down(
        df.join(duplicate_ids, key_col, "left_anti").unionByName(deduplicated)
    )


def bounded_sample(
    df: DataFrame, key_col: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` by a hash of `key_col`, so the result is independent of partitioning."""
    uniform_hash = pmod(xxhash64(key_col), lit(1 << 52)) / (1 << 52)
    return (
        df.filter(uniform_hash < 2 * max_rows / max(total_rows, 1))
        .orderBy(uniform_hash, key_col)
        .limit(max_rows)
    )
