"""A per-task partition of a word-level suffix tree, truncated at the window depth.

A suffix is encoded with one symbol per word, so suffixes with the same leading words share a symbol prefix.
Each of the first twelve symbols is three bits of a cumulative hash of the words. The last symbol represents the whole
window and uses the remainder of the 80 bits. The collision probability is therefore 2^-44 for windows that differ only
at the end, and about 2^-80 for unrelated ones.

A tree is stored as its sorted leaves plus each leaf's longest common prefix (LCP) length with the previous one. An
internal node is a contiguous range of leaves that share a prefix up to the node's depth.
"""

import numpy as np
import pyarrow as pa
import zstandard

from scorebox.llm.arrays import mix64, odd_multipliers, concat_ranges
from scorebox.llm.words import NOT_WHITESPACE, TokenizedTexts

SYMBOL_BITS = 3
_SHORT_SYMBOLS = 12
# `path` and `tail` encode the suffix that starts at word index `word` of its document.
SUFFIX_DTYPE = np.dtype(
    [("path", "<u8"), ("tail", "<u2"), ("doc_id", "<i8"), ("word", "<u4")]
)
# The window at `word` is a duplicate, or inherits the status of the one `back` words earlier. `path` hashes the id.
MARK_DTYPE = np.dtype(
    [("path", "<u8"), ("doc_id", "<i8"), ("word", "<u4"), ("back", "<u4")]
)


def extract_suffixes(doc_ids: np.ndarray, texts: pa.Array, window: int) -> np.ndarray:
    """Return all suffixes that have at least `window` words."""
    words = TokenizedTexts(texts, NOT_WHITESPACE, lower=False)
    hashes = words.hashes()
    num_windows = max(len(hashes) - window + 1, 0)
    prefix_hashes = np.zeros(num_windows, np.uint64)
    paths = np.zeros(num_windows, np.uint64)
    shifts = _symbol_shifts(window)
    for depth, multiplier in enumerate(odd_multipliers(window)):
        prefix_hashes += hashes[depth : depth + num_windows] * multiplier
        if depth < len(shifts):
            paths |= prefix_hashes >> np.uint64(64 - SYMBOL_BITS) << shifts[depth]
    last_symbols = mix64(prefix_hashes)
    paths |= last_symbols >> np.uint64(SYMBOL_BITS * len(shifts))

    counts = np.maximum(words.counts - window + 1, 0)
    valid_starts = concat_ranges(words.first[:-1], counts)
    suffixes = np.empty(len(valid_starts), SUFFIX_DTYPE)
    suffixes["path"], suffixes["tail"] = paths[valid_starts], last_symbols[valid_starts]
    suffixes["doc_id"], suffixes["word"] = np.repeat(doc_ids, counts), concat_ranges(
        np.zeros_like(counts), counts
    )
    return suffixes


def settle_repeats(suffixes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree and deduplicate it, keeping the earliest leaf of each internal node of depth `window`.

    Returns the remaining leaves and a mark for each removed duplicate, both sorted by path.
    """
    leaves = suffixes.take(_argsort_leaves(suffixes))
    is_earliest = _common_prefix_lengths(leaves, window) < window
    earliest = leaves.compress(is_earliest)
    duplicates = leaves.compress(~is_earliest)
    originals = earliest.take(np.cumsum(is_earliest)[~is_earliest] - 1)

    marks = np.empty(len(duplicates), MARK_DTYPE)
    marks["path"], marks["doc_id"], marks["word"] = (
        mix64(duplicates["doc_id"].view(np.uint64)),
        duplicates["doc_id"],
        duplicates["word"],
    )
    marks["back"] = np.where(
        originals["doc_id"] == duplicates["doc_id"],
        duplicates["word"] - originals["word"],
        0,
    )
    return earliest, sort_by_text_position(marks)


def sort_by_text_position(marks: np.ndarray) -> np.ndarray:
    return marks.take(np.lexsort((marks["word"], marks["path"])))


def find_maximal_repeats(
    marks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge all marks for a set of documents into spans. Returns document ids and start and end word indices."""
    marks = sort_by_text_position(marks)
    positions = np.searchsorted(marks["path"], marks["path"]) << 32 | marks["word"]
    is_repeat = np.isin(
        positions - marks["back"], positions[marks["back"] == 0], kind="sort"
    )
    repeats = marks.compress(is_repeat)
    positions = positions[is_repeat]
    is_span_start = np.diff(positions, prepend=-window - 1) > window
    word_indices = repeats["word"].astype(np.int64)
    return (
        repeats["doc_id"][is_span_start],
        word_indices[is_span_start],
        word_indices[np.roll(is_span_start, -1)] + window,
    )


def concat_and_clear(chunks: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate arrays of suffixes or marks, and clear the input list to free memory."""
    combined = np.frombuffer(
        b"".join(records.view(np.uint8) for records in chunks), dtype
    )
    chunks.clear()
    return combined


def pack(records: np.ndarray) -> bytes:
    """Compress sorted suffixes or marks with zstd, after delta-encoding the paths and byte-shuffling the records."""
    encoded = records.view(np.uint8).copy()
    encoded.view(records.dtype)["path"][1:] = np.diff(records["path"])
    return zstandard.compress(encoded.reshape(-1, records.itemsize).T.tobytes(), 1)


def unpack(block: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        dtype.itemsize, -1
    )
    records = byte_planes.T.flatten().view(dtype)
    records["path"] = np.cumsum(records["path"])
    return records


def _symbol_shifts(window: int) -> np.ndarray:
    """Return the bit offset within a path of the short symbol at each depth."""
    return (
        64 - SYMBOL_BITS * np.arange(1, min(window - 1, _SHORT_SYMBOLS) + 1)
    ).astype(np.uint64)


def _argsort_leaves(suffixes: np.ndarray) -> np.ndarray:
    """Argsort by encoding, then by document and word. Most paths are unique, so only ties need the secondary keys."""
    paths = suffixes["path"].copy()
    order = np.argsort(paths)
    is_tied = np.zeros(len(order) + 1, bool)
    is_tied[1:-1] = np.diff(paths[order]) == 0
    tie_indices = np.flatnonzero(is_tied[1:] | is_tied[:-1])
    tied = suffixes.take(order[tie_indices])
    order[tie_indices] = order[tie_indices][
        np.lexsort([tied[field] for field in reversed(SUFFIX_DTYPE.names)])
    ]
    return order


def _common_prefix_lengths(leaves: np.ndarray, window: int) -> np.ndarray:
    """Return each leaf's LCP length with the previous leaf, counting the last symbol as the rest of the window."""
    symbol_thresholds = np.uint64(1) << _symbol_shifts(window)
    path_xor = leaves["path"][1:] ^ leaves["path"][:-1]
    lcp = np.zeros(len(leaves), np.min_scalar_type(window))
    for threshold in symbol_thresholds:
        lcp[1:] += path_xor < threshold
    lcp[1:][(path_xor == 0) & (leaves["tail"][1:] == leaves["tail"][:-1])] = window
    return lcp
