"""Cluster texts by exact Jaccard similarity within bounded-size blocks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from scorebox.llm.arrays import counts_to_offsets, concat_ranges, split_batches
from scorebox.llm.words import build_shingle_sets

_EDGES_PER_BATCH = 10_000


def link_blocks(
    width: int, min_percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root `node` to its `parent`, the smallest id of its connected component in a block.

    The input must be sorted by `block` and `doc_id`.
    """

    def iter_shingle_sets() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            yield from zip(
                batch["block"].to_pylist(),
                batch["doc_id"].to_pylist(),
                np.split(shingles, offsets[1:-1]),
            )

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        nodes, parents = np.array(sorted(edges), np.int64).reshape(-1, 2).T
        return pa.record_batch({"node": nodes, "parent": parents})

    edges = set()
    for _, block in groupby(iter_shingle_sets(), itemgetter(0)):
        _, ids, sets = zip(*block)
        edges.update(
            (node, ids[root])
            for node, root in zip(ids, cluster_similar_sets(sets, min_percent))
            if node != ids[root]
        )
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    yield to_record_batch(edges)


def cluster_similar_sets(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component of the similarity graph.

    Each set is encoded as its *deviations* from the majority: the rare elements it contains and the common ones it is
    missing. This preserves the symmetric difference between any two sets, and near-duplicates have few deviations, so
    the posting lists stay short.
    """
    sizes = np.array([len(elements) for elements in sets])
    set_ids, deviations = _find_deviations(sets, sizes)
    deviation_counts = np.bincount(set_ids, minlength=len(sets))
    posting_sizes = np.bincount(deviations)
    postings = set_ids[np.argsort(deviations)]
    posting_starts = counts_to_offsets(posting_sizes)
    deviations_by_set = np.split(
        deviations[np.argsort(set_ids, kind="stable")], np.cumsum(deviation_counts)
    )

    roots = np.arange(len(sets))
    for set_id, set_deviations in enumerate(deviations_by_set[: len(sets) - 1]):
        overlap_counts = np.bincount(
            postings[
                concat_ranges(
                    posting_starts[set_deviations], posting_sizes[set_deviations]
                )
            ],
            minlength=len(sets),
        )
        sym_diff_sizes = deviation_counts + len(set_deviations) - 2 * overlap_counts
        size_sums = sizes + sizes[set_id]
        matched_roots = roots[
            100 * (size_sums - sym_diff_sizes)
            >= min_percent * (size_sums + sym_diff_sizes)
        ]
        if matched_roots.min() < matched_roots.max():
            is_matched = np.zeros(len(sets), bool)
            is_matched[matched_roots] = True
            roots[is_matched[roots]] = matched_roots.min()
            if not roots.any():
                break
    return roots


def _find_deviations(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and element index of each deviation as parallel arrays."""
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    is_common = 2 * frequencies > len(sets)
    is_common_entry = is_common[element_ids]
    is_missing = np.ones((len(sets), np.count_nonzero(is_common)), bool)
    is_missing[
        set_ids[is_common_entry], np.cumsum(is_common)[element_ids[is_common_entry]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return (
        np.concatenate((set_ids[~is_common_entry], missing_rows)),
        np.concatenate(
            (element_ids[~is_common_entry], np.flatnonzero(is_common)[missing_cols])
        ),
    )
