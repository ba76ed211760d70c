"""Approximate nearest neighbour search by cosine similarity, using an IVF index with adaptive dimension scanning.

Each vector is assigned to the inverted list of its nearest centroid. A query searches its closest lists first to get a
score threshold, then uses it to prune the remaining probed lists. Lists and their queries are cogrouped in bounded-size
blocks, so even a heavily skewed list is spread over many tasks. `dimension_scan` implements the search within a block.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from scorebox.llm.arrays import counts_to_offsets
from scorebox.llm.dimension_scan import to_scaled_matrix, scan_block, normalize_rows
from scorebox.llm.tables import bounded_sample, deduplicate_by_id, write_down

_ROWS_PER_BATCH = 512
_SAMPLE_PER_LIST = 16
_MAX_CALIBRATION_QUERIES = 512
_BLOCK_KEY = ["list", "query_block", "vector_block"]


class SearchConfig(NamedTuple):
    """Configuration for the `k` nearest neighbour search.

    Centroids are fitted on at most `sample_values` values (rows times dimensions). The number of probed lists is
    calibrated to reach `target_recall` against an exact search for a sample of queries. A higher `significance` prunes
    candidates later, with fewer false negatives. Each block has about `block_rows` queries and `block_rows` vectors.
    """

    k: int = 5
    target_recall: float = 0.97
    significance: float = 2.1
    sample_values: int = 1 << 21
    block_rows: int = 2_048


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id. `score` is the double-precision
    cosine similarity of the original vectors; ties go to the smaller id. Vectors are ignored if they are null, empty or
    zero, contain a null or non-finite value, or do not have the most common dimension in `vectors`. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    dimensions, num_vectors = most_common
    vectors, queries = (
        df.filter(F.size("embedding") == dimensions) for df in (vectors, queries)
    )

    sample_df = bounded_sample(
        vectors, "vec_id", num_vectors, max(search.sample_values // dimensions, 32)
    )
    sample = normalize_rows(to_scaled_matrix(sample_df.toArrow()["embedding"]))
    centroids = _fit_centroids(
        sample,
        max(min(math.isqrt(num_vectors) // 2, len(sample) // _SAMPLE_PER_LIST), 1),
    )
    index_df = write_down(
        vectors.withColumn(
            "list", arrow_udf(partial(_assign_lists, centroids), "int")("embedding")
        )
    )
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in index_df.groupBy("list").count().collect():
        list_sizes[list_id] = size

    select_lists = partial(
        _select_probe_lists,
        centroids,
        list_sizes,
        _estimate_probe_count(index_df, queries, centroids, search),
        search.k,
    )
    probes_df = queries.select(col("vec_id").alias("query_id"), "embedding")
    probes_df = write_down(
        probes_df.withColumn(
            "lists", arrow_udf(select_lists, "array<int>")("embedding")
        )
    )
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )[0].astype(np.float32)
    scan = partial(_scan_lists, index_df, list_sizes, rotation, search)

    initial_probes = ceil(F.size("lists") / 8).cast("int")
    nearest_lists = F.slice("lists", 1, initial_probes)
    remaining_lists = F.slice("lists", initial_probes + 1, F.size("lists"))
    first_pass_df = write_down(
        _select_top_k(
            scan(
                probes_df.withColumn("to_beat", lit(None).cast("double")), nearest_lists
            ),
            search.k,
        )
    )
    thresholds_df = first_pass_df.filter(col("rank") == search.k).select(
        "query_id", col("score").alias("to_beat")
    )
    return _select_top_k(
        scan(
            probes_df.join(thresholds_df, "query_id", "left"), remaining_lists
        ).unionByName(first_pass_df.drop("rank")),
        search.k,
    )


def measure_recall(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> float | None:
    """Return the recall against an exact search, or None if there are no true neighbours.

    The ground truth is computed by brute force, so keep the number of queries small.
    """
    exact_df = find_nearest_neighbours(
        vectors, queries, search._replace(target_recall=1.0, significance=math.inf)
    )
    approx_df = find_nearest_neighbours(vectors, queries, search).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    return (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("found")))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    deduplicated_df = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    return deduplicated_df.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _fit_centroids(sample: np.ndarray, lists: int, iterations: int = 8) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from distinct rows of the sample."""
    centroids = np.random.default_rng(0).permutation(
        np.unique(sample[: 4 * lists], axis=0)
    )[:lists]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroid(sample, centroids), sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids


def _estimate_probe_count(
    index_df: DataFrame, queries: DataFrame, centroids: np.ndarray, search: SearchConfig
) -> int:
    """Estimate how many lists to probe from an exact search of at most `_MAX_CALIBRATION_QUERIES` queries."""
    if search.target_recall >= 1:
        return len(centroids)
    # Salt the hash to sample independently of the centroids' training rows, which would overestimate recall.
    salted_df = queries.withColumn("salted", xxhash64("vec_id", lit("trial")))
    query_sample = bounded_sample(
        salted_df, "salted", queries.count(), _MAX_CALIBRATION_QUERIES
    ).toArrow()
    if not len(query_sample):
        return len(centroids)
    unit_vectors = normalize_rows(to_scaled_matrix(query_sample["embedding"]))
    exact_search = partial(
        _find_exact_neighbours,
        query_sample["vec_id"].to_numpy(),
        unit_vectors,
        search.k,
    )
    candidates = index_df.mapInArrow(
        exact_search, "query_id long, vec_id long, score double, list int"
    )
    neighbours = _select_top_k(candidates, search.k, "list").toArrow()
    # Deduplicate the queries: identical vectors match each other in the first list, which would bias the estimate.
    unique_indices = np.unique(unit_vectors, axis=0, return_index=True)[1]
    list_ranks = []
    for query_id, unit_vector in zip(
        query_sample["vec_id"].to_numpy()[unique_indices], unit_vectors[unique_indices]
    ):
        neighbour_lists = neighbours["list"].to_numpy()[
            neighbours["query_id"].to_numpy() == query_id
        ]
        list_ranks.extend(
            np.argsort(np.argsort(-(centroids @ unit_vector), kind="stable"))[
                neighbour_lists
            ]
        )
    return (
        math.ceil(np.quantile(list_ranks, search.target_recall)) + 1
        if list_ranks
        else len(centroids)
    )


def _find_exact_neighbours(
    query_ids: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top `k` within one partition of the index, reading it a block at a time."""
    top_k = [
        np.empty((len(unit_vectors), 0), dtype)
        for dtype in (np.int64, np.float64, np.int32)
    ]
    for block in (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        ids, scores = (
            block["vec_id"].to_numpy(),
            unit_vectors @ normalize_rows(to_scaled_matrix(block["embedding"])).T,
        )
        scores[query_ids[:, None] == ids] = -np.inf
        ids, scores, lists = map(
            np.hstack,
            zip(top_k, np.broadcast_arrays(ids, scores, block["list"].to_numpy())),
        )
        top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[
            :, :k
        ]
        top_k = [
            np.take_along_axis(column, top_indices, axis=1)
            for column in (ids, scores, lists)
        ]
    rows, positions = np.nonzero(top_k[1] > -np.inf)
    columns = [query_ids[rows], *(column[rows, positions] for column in top_k)]
    yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])


def _find_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.split(
        unit_vectors, range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH)
    )
    return np.concatenate([np.argmax(chunk @ centroids.T, axis=1) for chunk in chunks])


def _assign_lists(centroids: np.ndarray, embeddings):
    return pa.array(
        _find_nearest_centroid(normalize_rows(to_scaled_matrix(embeddings)), centroids),
        pa.int32(),
    )


def _select_probe_lists(
    centroids: np.ndarray, list_sizes: np.ndarray, num_probes: int, k: int, embeddings
):
    """Return each query's `num_probes` nearest lists, adding more if needed to cover `k` vectors besides itself."""
    results = []
    for start in range(0, len(embeddings), _ROWS_PER_BATCH):
        unit_vectors = normalize_rows(
            to_scaled_matrix(embeddings[start : start + _ROWS_PER_BATCH])
        )
        lists = np.argsort(-(unit_vectors @ centroids.T), axis=1, kind="stable")
        sizes = list_sizes[lists]
        is_probed = (np.arange(len(centroids)) < num_probes) | (
            np.cumsum(sizes, axis=1) - sizes <= k
        )
        offsets = pa.array(counts_to_offsets(is_probed.sum(axis=1)), pa.int32())
        results.append(
            pa.ListArray.from_arrays(offsets, pa.array(lists[is_probed], pa.int32()))
        )
    return pa.concat_arrays(results)


def _scan_lists(
    index_df: DataFrame,
    list_sizes: np.ndarray,
    rotation: np.ndarray,
    search: SearchConfig,
    queries: DataFrame,
    lists: Column,
) -> DataFrame:
    """Search the given `lists` for each query and return the top candidates from each block."""

    def hash_to_block(key_col: str, count_col: str) -> Column:
        return pmod(xxhash64(key_col), col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probes_df = queries.select(
        "query_id", "embedding", "to_beat", explode(lists).alias("list")
    )
    block_counts = probes_df.groupBy("list").agg(
        ceil(count("*") / search.block_rows).alias("query_blocks")
    )
    block_counts = block_counts.withColumn(
        "vector_blocks", ceil(lit(list_sizes)[col("list")] / search.block_rows)
    )
    block_counts = write_down(block_counts.filter(col("vector_blocks") > 0))

    query_df = probes_df.join(broadcast(block_counts), "list").withColumn(
        "vector_block", explode_blocks("vector_blocks")
    )
    query_df = query_df.withColumn(
        "query_block", hash_to_block("query_id", "query_blocks")
    )
    vector_df = index_df.join(broadcast(block_counts), "list").withColumn(
        "query_block", explode_blocks("query_blocks")
    )
    vector_df = vector_df.withColumn(
        "vector_block", hash_to_block("vec_id", "vector_blocks")
    )

    def scan(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return scan_block(
            query_rows, vector_rows, rotation, search.k, search.significance
        )

    query_blocks = query_df.select(
        *_BLOCK_KEY, "query_id", "embedding", "to_beat"
    ).groupBy(*_BLOCK_KEY)
    vector_blocks = vector_df.select(*_BLOCK_KEY, "vec_id", "embedding").groupBy(
        *_BLOCK_KEY
    )
    return query_blocks.cogroup(vector_blocks).applyInArrow(
        scan, "query_id long, vec_id long, score double"
    )


def _select_top_k(candidates: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_cols
    ).filter(col("rank") <= k)
