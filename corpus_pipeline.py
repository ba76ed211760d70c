"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the cluster's shared
directory and read back, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from scorebox.llm.credentials import redact_secrets
from scorebox.llm.decontamination import drop_contaminated
from scorebox.llm.near_duplicates import drop_near_duplicates
from scorebox.llm.packing import pack_documents
from scorebox.llm.queries import END_OF_DOCUMENT_ID, toxicity_model
from scorebox.llm.tables import read_table, write_down
from scorebox.llm.tokens import load_tokenizer
from scorebox.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by five-word shingle similarity, with a threshold of 0.8.

    Keeps the smallest id in each cluster and one row per id. Blank texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected documents. No rows are dropped."""
    redacted = redact_secrets(docs.select("doc_id", "text", struct("*").alias("row")))
    updated = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(size("secrets") > 0, updated).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, load_tokenizer(), END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_down(stage(spark, docs, sf_dir))
    return docs
