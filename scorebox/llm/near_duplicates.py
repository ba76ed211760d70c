"""Group near-duplicate documents using MinHash LSH with tensored banding, verified on the full shingle sets.

Each LSH table key is a pair of *half keys* rather than an independent band (Andoni and Indyk, "Efficient Algorithms
for Substring Near Neighbor Problem", 2006). 24 half keys of 4 minhashes give 276 tables with 8-minhash keys, using 96
minhashes instead of 2,208. Two documents collide in a table if they share any two half keys.

Candidate pairs are never materialized. Identical sets are deduplicated. Each bucket's leader is its smallest id, and
buckets with the same leader form a *candidate group*. A task verifies a group on the full sets and emits one edge per
document. Oversized groups are verified in blocks, and `_find_cross_block_edges` then recovers the edges between blocks.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorebox.llm.arrays import (
    mix64,
    odd_multipliers,
    build_struct_array,
    make_text_udf,
)
from scorebox.llm.set_similarity import link_blocks
from scorebox.llm.tables import join_findings, deduplicate_by_id, write_down
from scorebox.llm.words import build_shingle_sets
from scorebox.operators.components import connected_components
from scorebox.session import limit_arrow_batch_size


class SimilarityConfig(NamedTuple):
    """Settings for linking texts whose `shingle_words`-word shingle sets reach `min_percent` Jaccard similarity.

    LSH uses `half_keys` half keys of `half_key_hashes` minhashes. Each block verifies about `block_shingles` shingles.
    """

    min_percent: int = 80
    shingle_words: int = 5
    half_key_hashes: int = 4
    max_miss_chance: float = 1e-6
    block_shingles: int = 1 << 18

    @property
    def half_keys(self) -> int:
        """The fewest half keys that keep the false negative rate at the threshold within `max_miss_chance`."""
        match_prob = (self.min_percent / 100) ** self.half_key_hashes
        count = 2
        while (1 - match_prob) ** count + count * match_prob * (1 - match_prob) ** (
            count - 1
        ) > self.max_miss_chance:
            count += 1
        return count


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (the smallest id in its component) and a `kept` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width becomes a single
    shingle; null or blank text has no shingles and never matches. Shingles are compared by their 64-bit hashes.
    Rows with a null id are dropped, and for duplicate ids the row whose text sorts last is used.
    """
    return _assign_components(
        deduplicate_by_id(documents.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group found by `group_near_duplicates`."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _assign_components(documents, similarity).filter(~col("kept")).select("doc_id")
    )
    return join_findings(documents, write_down(duplicate_ids), "left_anti")


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if not 0 < similarity.min_percent <= 100:
        raise ValueError("the similarity threshold is a percentage above zero")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, digest binary, halves array<long>",
    )
    sketches = write_down(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    representatives = write_down(
        by_digest.agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "halves"))
        )
    )

    parents = _find_components(
        texts, _build_candidate_buckets(representatives), similarity
    )
    roots = _with_component(representatives.select("digest", "doc_id"), parents).drop(
        "doc_id"
    )
    component = coalesce("component", "doc_id")
    return sketches.join(roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    n_half_keys = similarity.half_keys
    shingles_u32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]

    half_keys = np.zeros((len(texts), n_half_keys), np.uint64)
    for index, multipliers in enumerate(
        odd_multipliers(n_half_keys * similarity.half_key_hashes).reshape(
            n_half_keys, -1
        )
    ):
        half_key = np.full(len(starts), multipliers[0])
        for multiplier in multipliers.astype(np.uint32):
            half_key = mix64(
                half_key ^ np.minimum.reduceat(shingles_u32 * multiplier, starts)
            )
        half_keys[sizes > 0, index] = half_key

    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:])[:-1]
    ]
    half_key_lists = pa.FixedSizeListArray.from_arrays(
        pa.array(half_keys.ravel().view(np.int64)), n_half_keys
    )
    return build_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        halves=half_key_lists.cast(pa.list_(pa.int64())),
    )


def _build_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the `doc_id` and `n_shingles` of every member of each `leader`'s candidate group.

    Table keys are built only from half keys shared with another document, so most documents produce none. Counts are
    materialized before the join so that Spark can split partitions skewed by a hot key.
    """
    by_half_key = representatives.select(
        "doc_id", posexplode("halves").alias("place", "half")
    ).groupBy("half")
    half_key_counts = by_half_key.agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("place").alias("place"),
    )
    unshared_positions = (
        half_key_counts.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(collect_list("place").alias("unshared"))
    )
    shared_half_keys = F.filter(
        "halves",
        lambda _, position: ~coalesce(array_contains("unshared", position), lit(False)),
    )
    pruned_sketches = representatives.join(unshared_positions, "doc_id", "left").select(
        "doc_id", "n_shingles", shared_half_keys.alias("halves")
    )

    candidates = write_down(pruned_sketches.filter(size("halves") > 1))
    first_halves = candidates.select("*", posexplode("halves").alias("place", "first"))
    pairs = first_halves.select(
        "*",
        explode(F.slice("halves", col("place") + 2, size("halves"))).alias("second"),
    )
    entries = pairs.select(
        "doc_id", "n_shingles", xxhash64("first", "second").alias("key")
    )
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    leaders = write_down(buckets.filter(col("size") > 1).drop("size"))
    return write_down(entries.join(leaders, "key").drop("key").distinct())


def _find_components(
    texts: DataFrame, candidate_groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each linked `node` to its component's root (the smallest id) as `parent`, omitting the roots themselves."""
    block_counts = candidate_groups.groupBy("leader").agg(
        _block_count(col("n_shingles"), similarity).alias("blocks")
    )
    oversized_groups = write_down(block_counts.filter(col("blocks") > 1))
    block_key = array("leader", _block_number(coalesce("blocks", lit(1))))
    assignments = candidate_groups.join(oversized_groups, "leader", "left").select(
        "doc_id", block_key.alias("block")
    )
    parents = connected_components(_verify(texts, assignments, similarity))
    if oversized_groups.isEmpty():
        return parents

    members = write_down(
        _with_component(
            candidate_groups.join(oversized_groups, "leader", "left_semi"), parents
        )
    )
    return connected_components(
        parents.unionByName(_find_cross_block_edges(texts, members, similarity))
    )


def _find_cross_block_edges(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the edges within oversized candidate groups that could still merge two components.

    Documents with too many unique shingles cannot reach the threshold and are pruned, which eliminates groups that only
    share a passage. A group of true duplicates is already one component. That leaves only the outliers outside each
    group's largest component, which are compared with the whole group, one pair of blocks at a time.
    """
    member_texts = join_findings(texts, members.select("doc_id"), "left_semi")
    shingles = make_text_udf(
        partial(_build_shingle_lists, similarity.shingle_words), "array<long>"
    )("text")
    by_shingle = member_texts.select(
        "doc_id", explode_outer(shingles).alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    can_reach_threshold = 100 * (
        col("n_shingles") - zeroifnull("own")
    ) >= similarity.min_percent * col("n_shingles")
    candidates = write_down(
        members.join(unique_counts, "doc_id", "left").filter(can_reach_threshold)
    )

    component_sizes = candidates.groupBy("leader", "component").agg(
        F.sum("n_shingles").alias("weight")
    )
    max_by_size = F.max(struct("weight", "component"))
    largest_components = write_down(
        component_sizes.groupBy("leader").agg(max_by_size.component.alias("largest"))
    )
    is_outlier = col("component") != col("largest")
    block_counts = (
        candidates.join(largest_components, "leader")
        .groupBy("leader", "largest")
        .agg(
            _block_count(col("n_shingles"), similarity).alias("blocks"),
            _block_count(when(is_outlier, col("n_shingles")), similarity).alias(
                "stray_blocks"
            ),
        )
    )
    members_to_verify = candidates.join(
        write_down(block_counts.filter(col("stray_blocks") > 0)), "leader"
    )

    def explode_block_indices(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1)).alias("other")

    member_block_key = array("leader", "other", _block_number(col("blocks"))).alias(
        "block"
    )
    outlier_block_key = array(
        "leader", _block_number(col("stray_blocks")), "other"
    ).alias("block")
    member_assignments = members_to_verify.select(
        "*", explode_block_indices("stray_blocks")
    ).select("doc_id", member_block_key)
    outlier_assignments = (
        members_to_verify.filter(is_outlier)
        .select("*", explode_block_indices("blocks"))
        .select("doc_id", outlier_block_key)
    )
    return _verify(texts, member_assignments.union(outlier_assignments), similarity)


def _verify(
    texts: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle each text to its assigned blocks and return edges between similar texts within each block."""
    blocks = write_down(
        assignments.groupBy("doc_id").agg(
            collect_set(xxhash64("block")).alias("blocks")
        )
    )
    block_texts = join_findings(texts, blocks, "inner").select(
        explode("blocks").alias("block"), "doc_id", "text"
    )
    sorted_texts = block_texts.repartition("block").sortWithinPartitions(
        "block", "doc_id"
    )
    find_edges = partial(link_blocks, similarity.shingle_words, similarity.min_percent)
    return write_down(sorted_texts.mapInArrow(find_edges, "node long, parent long"))


def _block_count(n_shingles: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of blocks needed to bound both shingles (memory) and documents (quadratic time) per block."""
    blocks_for_memory = least(
        ceil(F.sum(n_shingles) / similarity.block_shingles), F.count(n_shingles)
    )
    return greatest(
        blocks_for_memory, ceil(F.count(n_shingles) / similarity.block_shingles**0.5)
    )


def _block_number(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    components = parents.select(
        col("node").alias("doc_id"), col("parent").alias("component")
    )
    return rows.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _build_shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, width)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64))
    )
