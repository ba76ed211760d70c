"""Nearest-neighbor search over a block of vectors, with early pruning to read as few dimensions as possible.

After a random rotation, any d of D dimensions account for about d / D of a squared distance. Rotated vectors are stored
in column blocks. After each block, a hypothesis test prunes candidates whose partial distance significantly exceeds
the query's current k-th best (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations", 2023). The remaining candidates are scored on the original vectors.
"""

import numpy as np
import pyarrow as pa

COLUMNS_PER_BLOCK = 16
_QUERY_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 256
# Allow for float32 rounding error so that a candidate tied with the k-th best is never pruned.
_ROUNDING_TOLERANCE = 1e-5


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled by a power of two to keep its squares in range."""
    values = (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
    )
    matrix = values.reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def scan_block(
    queries: pa.Table,
    vectors: pa.Table,
    rotation: np.ndarray,
    k: int,
    significance: float,
) -> pa.Table:
    """Return each query's top `k` vectors by cosine similarity, pruning those below its `to_beat` threshold."""
    vectors = vectors.sort_by("vec_id")
    vec_ids = vectors["vec_id"].to_numpy()
    vector_matrix = to_scaled_matrix(vectors["embedding"])
    vector_blocks = rotate_and_split_columns(vector_matrix, rotation)
    vector_norms = np.linalg.norm(vector_matrix, axis=1)

    results = []
    for query_batch in queries.sort_by("query_id").to_batches(_QUERY_BATCH_SIZE):
        query_ids = query_batch["query_id"].to_numpy()
        query_matrix = to_scaled_matrix(query_batch["embedding"])
        query_blocks = rotate_and_split_columns(query_matrix, rotation)
        query_norms = np.linalg.norm(query_matrix, axis=1)
        min_scores = query_batch["to_beat"].fill_null(-np.inf).to_numpy().copy()
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(vec_ids), _VECTOR_BATCH_SIZE):
            vector_batch = [
                block[start : start + _VECTOR_BATCH_SIZE] for block in vector_blocks
            ]
            query_idx, vector_idx = find_candidate_pairs(
                query_blocks,
                vector_batch,
                2 - 2 * min_scores + _ROUNDING_TOLERANCE,
                significance,
            )
            is_not_self = query_ids[query_idx] != vec_ids[start + vector_idx]
            query_idx, vector_idx = (
                query_idx[is_not_self],
                start + vector_idx[is_not_self],
            )
            scores = (query_matrix[query_idx] * vector_matrix[vector_idx]).sum(
                axis=1
            ) / (query_norms[query_idx] * vector_norms[vector_idx])

            query_idx, neighbor_ids, scores = map(
                np.concatenate, zip(top_k, (query_idx, vec_ids[vector_idx], scores))
            )
            order = np.lexsort((neighbor_ids, -scores, query_idx))
            ranks = (
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                + 1
            )
            np.maximum.at(
                min_scores, query_idx[order[ranks == k]], scores[order[ranks == k]]
            )
            top_k = tuple(
                column[order[ranks <= k]]
                for column in (query_idx, neighbor_ids, scores)
            )
        results.append(
            pa.table(
                {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
            )
        )
    return pa.concat_tables(results)


def rotate_and_split_columns(
    matrix: np.ndarray, rotation: np.ndarray
) -> list[np.ndarray]:
    """Normalize and rotate the vectors, then split them into one array per block of dimensions."""
    rotated = normalize_rows(matrix) @ rotation
    return [
        block.copy()
        for block in np.hsplit(
            rotated, range(COLUMNS_PER_BLOCK, len(rotation), COLUMNS_PER_BLOCK)
        )
    ]


def find_candidate_pairs(
    query_blocks: list[np.ndarray],
    vector_blocks: list[np.ndarray],
    thresholds: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs not pruned by the query's squared distance threshold."""
    dims_read = np.cumsum([block.shape[1] for block in query_blocks])
    # Cap at 1, since a partial distance above the full threshold can be pruned without a hypothesis test.
    threshold_ratios = np.minimum(
        dims_read / dims_read[-1] * (1 + significance / np.sqrt(dims_read)) ** 2, 1
    )

    first_query_block = query_blocks[0]
    first_vector_block = vector_blocks[0]
    squared_norm_sums = (first_query_block**2).sum(axis=1)[:, None] + (
        first_vector_block**2
    ).sum(axis=1)
    distances = squared_norm_sums - 2 * first_query_block @ first_vector_block.T
    query_idx, vector_idx = np.nonzero(
        distances <= threshold_ratios[0] * thresholds[:, None]
    )
    distances = distances[query_idx, vector_idx]
    for query_block, vector_block, ratio in zip(
        query_blocks[1:], vector_blocks[1:], threshold_ratios[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - vector_block.take(
            vector_idx, axis=0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        within_threshold = distances <= ratio * thresholds[query_idx]
        query_idx = query_idx[within_threshold]
        vector_idx = vector_idx[within_threshold]
        distances = distances[within_threshold]
    return query_idx, vector_idx
