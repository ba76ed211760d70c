"""Remove substrings that occur in an earlier document, using a prefix-partitioned, word-level suffix tree.

1. Count suffixes by prefix, extending overly frequent prefixes until they can be packed into groups that each fit in a
   task's memory (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings",
   2011).
2. In each map task, build a local suffix tree, resolve its repeats, and shuffle one leaf per node to its group. This
   limits skew: even a passage shared by a third of all documents costs only one leaf per task.
3. Build each group's subtree. Its deep internal nodes are the repeats.
4. Shuffle the repeats back to their documents, merge overlapping ones into maximal spans, and remove those spans.

Each suffix takes about 12 bytes in the shuffle, and the texts are shuffled once. See `suffix_tree` for the tree format.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scorebox.llm import suffix_tree
from scorebox.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    split_batches,
    build_struct_array,
    make_text_udf,
)
from scorebox.llm.suffix_tree import MARK_DTYPE, SUFFIX_DTYPE
from scorebox.llm.tables import join_findings, deduplicate_by_id, write_down
from scorebox.llm.words import NOT_WHITESPACE, TokenizedTexts, to_binary_array
from scorebox.session import limit_arrow_batch_size

MAX_GROUPS = 1 << 22
# Successive prefix lengths, in bits of a suffix's path. A prefix grows four words at a time, then into the last word.
_PREFIX_BITS = range(4 * suffix_tree.SYMBOL_BITS, 64, 4 * suffix_tree.SYMBOL_BITS)
# Each shuffle row holds a serialized `block` of suffixes or duplicate marks and its destination `group`.
_SHUFFLE_SCHEMA = pa.schema(
    [("group", pa.int32()), ("of_marks", pa.bool_()), ("block", pa.binary())]
)
_SPANS_SCHEMA = "doc_id long, removed array<struct<start: long, end: long>>"
_CLEANED_TEXT_SCHEMA = "text string, n_words long"


class ShuffleRouter(NamedTuple):
    """Multi-hop shuffle routing. `starts` holds each group's first path, and `strides` the groups per range at each hop.

    Suffixes are partitioned by prefix. Marks are distributed evenly over the same partitions by document.
    """

    starts: Broadcast
    strides: list[int]

    def send(
        self, records: np.ndarray, hop: int, batch_index: int = 0
    ) -> pa.RecordBatch:
        """Split sorted records into one block per range of groups, picking each range's destination round-robin."""
        starts = self.starts.value
        stride = self.strides[hop]
        is_marks = records.dtype == MARK_DTYPE
        first_groups = np.arange(0, len(starts), stride)
        bounds = (
            first_groups.astype(np.uint64) * np.uint64((2**64 - 1) // len(starts))
            if is_marks
            else starts[first_groups]
        )
        destinations = first_groups + (
            TaskContext.get().partitionId() + batch_index
        ) % np.minimum(stride, len(starts) - first_groups)
        blocks = zip(
            destinations.tolist(),
            np.split(records, np.searchsorted(records["path"], bounds[1:])),
        )
        rows = [
            (group, is_marks, suffix_tree.pack(block))
            for group, block in blocks
            if len(block)
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_SHUFFLE_SCHEMA.names, row)) for row in rows], _SHUFFLE_SCHEMA
        )


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    group_size: int = 1 << 20,
    fan_out: int = 512,
) -> DataFrame:
    """Remove from `text` every n-gram of `window` words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed`, and the maximal `removed` spans as end-exclusive word offsets. Words
    are split on ASCII whitespace, compared without normalization, and removed with their trailing whitespace. All
    matching uses the original input, and n-grams repeated only within one document are kept. Null, empty and short
    texts are unchanged. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.

    A group holds about `group_size` suffixes, at most twice that, and each suffix uses about 100 bytes of task memory.
    A task sends suffixes to at most `fan_out` partitions; with more groups than that, the shuffle takes multiple hops.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "a window has at least one word, and a hop at least two destinations"
        )
    limit_arrow_batch_size(documents.sparkSession)
    documents = deduplicate_by_id(documents)
    texts = documents.select(col("doc_id").cast("long"), "text")
    group_starts = _compute_group_boundaries(texts, window, group_size)
    spans = write_down(
        _find_duplicate_spans(texts, group_starts, window, group_size, fan_out)
    )

    joined_df = join_findings(documents, spans).withColumn(
        "removed", coalesce("removed", array())
    )
    cleaned = make_text_udf(_remove_spans, _CLEANED_TEXT_SCHEMA)("text", "removed")
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return joined_df.withColumns(
        {"text": cleaned.text, "n_words": cleaned.n_words, "n_removed": n_removed}
    )


def _compute_group_boundaries(
    texts: DataFrame, window: int, group_size: int
) -> np.ndarray:
    """Return each group's first path in ascending order. Each pass over the texts extends overly frequent prefixes."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_starts = [np.zeros(1, np.uint64)]
    frequent_prefixes = np.zeros(1, np.int64)
    for bits in _PREFIX_BITS:
        count_prefixes = partial(
            _count_prefixes, window, group_size, frequent_prefixes, bits
        )
        partial_counts = texts.mapInArrow(count_prefixes, "prefix long, size long")
        prefix_counts = partial_counts.groupBy("prefix").agg(
            F.sum("size").alias("size")
        )
        prefix_counts = prefix_counts.withColumn(
            "parent", shiftright("prefix", _PREFIX_BITS.step)
        )

        parent_window = Window.partitionBy("parent")
        target_size = ceil(
            F.sum("size").over(parent_window)
            / (num_partitions if bits == _PREFIX_BITS.start else 1)
        )
        preceding_size = F.sum("size").over(parent_window.orderBy("prefix")) - col(
            "size"
        )
        assigned_df = prefix_counts.withColumn(
            "group", floor(preceding_size / least(target_size, lit(group_size)))
        )
        # A frequent prefix overflows its group, so it is always the last in it. Its extensions will start new groups.
        frequent_prefix = F.max(when(col("size") > group_size, col("prefix")))
        aggregations = F.min("prefix").alias("first"), frequent_prefix.alias("frequent")
        groups_df = write_down(
            assigned_df.groupBy("parent", "group").agg(*aggregations)
        )
        if sum(map(len, group_starts)) + groups_df.count() > MAX_GROUPS:
            raise ValueError(
                f"the corpus needs more than {MAX_GROUPS} groups of suffixes; raise group_size"
            )

        groups_table = groups_df.select("first", "frequent").toArrow()
        group_starts.append(
            groups_table["first"].to_numpy().astype(np.uint64) << np.uint64(64 - bits)
        )
        frequent_prefixes = groups_table["frequent"].drop_null().to_numpy()
        if not len(frequent_prefixes):
            break
    return np.unique(np.concatenate(group_starts))


def _count_prefixes(
    window: int,
    group_size: int,
    parents: np.ndarray,
    bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for suffixes in _read_suffixes(batches, window, group_size):
        prefixes = (suffixes["path"] >> np.uint64(64 - bits)).view(np.int64)
        prefixes, counts = np.unique(prefixes, return_counts=True)
        matches_parent = np.isin(prefixes >> _PREFIX_BITS.step, parents)
        yield pa.record_batch(
            {"prefix": prefixes[matches_parent], "size": counts[matches_parent]}
        )


def _read_suffixes(
    batches: Iterable[pa.RecordBatch], window: int, group_size: int
) -> Iterator[np.ndarray]:
    """Yield suffixes in batches of about `group_size`, never splitting a document across batches."""
    pending = []
    for batch in split_batches(batches):
        pending.append(
            suffix_tree.extract_suffixes(
                batch["doc_id"].to_numpy(), batch["text"], window
            )
        )
        if sum(map(len, pending)) >= group_size:
            yield suffix_tree.concat_and_clear(pending, SUFFIX_DTYPE)
    yield suffix_tree.concat_and_clear(pending, SUFFIX_DTYPE)


def _find_duplicate_spans(
    texts: DataFrame,
    group_starts: np.ndarray,
    window: int,
    group_size: int,
    fan_out: int,
) -> DataFrame:
    """Return the duplicate spans, in the `removed` column, for each document that has any."""
    strides = [1]
    while strides[0] * fan_out < len(group_starts):
        strides.insert(0, strides[0] * fan_out)
    router = ShuffleRouter(
        texts.sparkSession.sparkContext.broadcast(group_starts), strides
    )
    schema = from_arrow_schema(_SHUFFLE_SCHEMA)

    def repartition_by_group(df: DataFrame) -> DataFrame:
        return df.repartitionById(len(group_starts), col("group"))

    # Sort for determinism, so a retried task resolves and forwards the same suffixes as the lost attempt.
    sorted_df = texts.sortWithinPartitions("doc_id")
    blocks_df = sorted_df.mapInArrow(
        partial(_build_trees_from_texts, router, window, group_size), schema
    )
    for hop in range(1, len(strides) + 1):
        blocks_df = repartition_by_group(blocks_df).mapInArrow(
            partial(_merge_shuffled_trees, router, window, hop), schema
        )
    for hop in range(1, len(strides)):
        blocks_df = repartition_by_group(blocks_df).mapInArrow(
            partial(_forward_marks, router, hop), schema
        )
    return repartition_by_group(blocks_df).mapInArrow(
        partial(_merge_marks_into_spans, window), _SPANS_SCHEMA
    )


def _build_trees_from_texts(
    router: ShuffleRouter,
    window: int,
    group_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trees = map(
        partial(suffix_tree.settle_repeats, window=window),
        _read_suffixes(batches, window, group_size),
    )
    for batch_index, leaves_and_marks in enumerate(trees):
        yield from (
            router.send(records, 0, batch_index) for records in leaves_and_marks
        )


def _merge_shuffled_trees(
    router: ShuffleRouter, window: int, hop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    suffix_blocks = []
    for batch in batches:
        suffix_blocks += _unpack_blocks(
            batch.filter(pc.invert(batch["of_marks"])), SUFFIX_DTYPE
        )
        yield batch.filter(batch["of_marks"])
    leaves, marks = suffix_tree.settle_repeats(
        suffix_tree.concat_and_clear(suffix_blocks, SUFFIX_DTYPE), window
    )
    yield router.send(marks, 0)
    if hop < len(router.strides):
        yield router.send(leaves, hop)


def _forward_marks(
    router: ShuffleRouter, hop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield router.send(suffix_tree.sort_by_text_position(_collect_marks(batches)), hop)


def _merge_marks_into_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, starts, ends = suffix_tree.find_maximal_repeats(
        _collect_marks(batches), window
    )
    order = np.argsort(doc_ids, kind="stable")
    unique_doc_ids, row_indices = np.unique(doc_ids[order], return_inverse=True)
    spans = build_struct_array(start=starts[order], end=ends[order])
    yield pa.record_batch(
        {
            "doc_id": unique_doc_ids,
            "removed": build_list_array(row_indices, len(unique_doc_ids), spans),
        }
    )


def _unpack_blocks(batch: pa.RecordBatch, dtype: np.dtype) -> list[np.ndarray]:
    return [suffix_tree.unpack(block, dtype) for block in batch["block"].to_pylist()]


def _collect_marks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return suffix_tree.concat_and_clear(
        [marks for batch in batches for marks in _unpack_blocks(batch, MARK_DTYPE)],
        MARK_DTYPE,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, NOT_WHITESPACE, lower=False)
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).to_numpy()
    )
    starts, ends = (
        words.first[row_indices] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )

    line_breaks = words.text_starts[1:] - 1
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.content))[ends], line_breaks[row_indices]
    )
    run_lengths = np.diff(
        np.column_stack((start_bytes, end_bytes)).ravel(),
        prepend=0,
        append=len(words.content),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[line_breaks] = False

    sizes = (
        np.diff(words.text_starts)
        - 1
        - np.bincount(row_indices, end_bytes - start_bytes, len(texts)).astype(np.int64)
    )
    cleaned_texts = to_binary_array(
        np.frombuffer(words.content, np.uint8)[keep_mask], counts_to_offsets(sizes)
    ).view(pa.string())
    return build_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None), n_words=words.counts
    )
