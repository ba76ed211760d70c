"""Queries that run each operator with its production settings on the full tables of a corpus directory.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations` as `<name>.parquet`. Texts,
spans and token ids are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from scorebox.functions.measures import build_struct
from scorebox.llm.credentials import SECRET_PATTERNS, find_secrets
from scorebox.llm.decontamination import flag_contaminated
from scorebox.llm.licence_notices import MENTIONS
from scorebox.llm.licences import scan_licences
from scorebox.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from scorebox.llm.neighbours import SearchConfig, find_nearest_neighbours
from scorebox.llm.packing import PackingConfig, pack_documents
from scorebox.llm.sharding import assign_shards
from scorebox.llm.substrings import remove_duplicate_substrings
from scorebox.llm.tables import read_table
from scorebox.llm.tokens import load_tokenizer
from scorebox.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity

END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic sentence spans."""
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    spans = transform(
        "toxicity.sentences",
        lambda sentence: concat_ws(":", sentence.start, sentence.end),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending_sentences"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(min_percent=85)
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, returning word counts and a digest of the result."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence secrets, plus the spans of all its secrets.

    A high-confidence secret is reported as the full pattern match, so an assignment includes the variable name.
    """
    ordered_kinds = lit([pattern.kind for pattern in SECRET_PATTERNS])
    base_kinds = [pattern.kind for pattern in SECRET_PATTERNS if not pattern.weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_output_span(span: Column) -> Column:
        start = when(span.kind.isin(base_kinds), span.match_start).otherwise(span.start)
        return build_struct(
            start=start,
            place=array_position(ordered_kinds, span.kind),
            kind=span.kind,
            end=span.end,
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = array_sort(transform(spans, to_output_span))
        return array_join(
            transform(
                sorted_spans,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. `grown_shard` is null, as adding a shard moves every boundary."""
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    flagged_df = flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "max_containment")


def neighbour_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), SearchConfig(k=5)
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's name-only licence family mentions, all its licence labels and its best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    matches = col("licences.matches")
    mentions = F.filter(matches, lambda match: match.notice < len(MENTIONS))
    return scan_licences(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "licences.n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.start).alias("first_word"),
        array_max(mentions.start).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"),
        load_tokenizer(),
        END_OF_DOCUMENT_ID,
        PackingConfig(2048),
    )
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )
