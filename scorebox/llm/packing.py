"""Pack documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of bins open. A document goes into the bin it fits most tightly; if it fits none, the
fullest bin is emitted and a new one is opened. Bins still open when the tasks finish are merged in a second, much
smaller stage, so the partition count has almost no effect on padding. Only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from scorebox.llm.arrays import split_batches
from scorebox.llm.tables import write_down
from scorebox.llm.tokens import ID_BYTES, encode_texts
from scorebox.session import limit_arrow_batch_size

TASKS_PER_MERGE = 64
_ENCODE_BATCH_BYTES = 4 << 20
# A sequence id encodes the stage (packing or merging), the partition id and a per-task counter.
_STEP_BIT, _TASK_BIT = 60, 32
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "length", "doc_id", "doc_tokens", "start")
    ]
    + [("ids", pa.binary())]
)


class PackingConfig(NamedTuple):
    """Sequences hold up to `length` tokens. Bins with over `max_padding` free slots are filled before being emitted."""

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )

    def as_row(
        self, sequence_id: int | None = None, offset: int | None = None
    ) -> tuple:
        # Copy to bytes: PyArrow never releases a memoryview, so the worker would leak every packed token id.
        return (
            sequence_id,
            offset,
            self.length,
            self.doc_id,
            self.doc_tokens,
            self.start,
            bytes(self.ids),
        )


class PackingBin(NamedTuple):
    room: int
    pieces: list[Piece]


class BinPacker:
    """Best-fit packer that tracks one task's open bins, fullest first, and buffers the rows of emitted bins."""

    def __init__(self, packing: PackingConfig, first_sequence_id: int):
        self._packing = packing
        self._next_id = first_sequence_id
        self._windows: list[PackingBin] = []
        self._rows: list[tuple] = []

    def place(self, piece: Piece) -> None:
        length, max_open_bins, max_padding = self._packing
        while piece.length > length:
            head, piece = piece.cut(length)
            self._emit([head])
        if self._best_fit(piece) == max_open_bins:
            free_slots, pieces = self._windows.pop(0)
            if free_slots > max_padding:
                head, piece = piece.cut(free_slots)
                pieces.append(head)
            self._emit(pieces)

        bin_index = self._best_fit(piece)
        free_slots, pieces = (
            self._windows.pop(bin_index)
            if bin_index < len(self._windows)
            else PackingBin(length, [])
        )
        pieces.append(piece)
        if free_slots == piece.length:
            self._emit(pieces)
        else:
            insort(
                self._windows,
                PackingBin(free_slots - piece.length, pieces),
                key=attrgetter("room"),
            )

    def hand_over(self) -> None:
        """Emit bins within the padding limit, and output the remaining pieces with a null sequence id for merging."""
        for free_slots, pieces in self._windows:
            if free_slots <= self._packing.max_padding:
                self._emit(pieces)
            else:
                self._rows += [piece.as_row() for piece in pieces]
        self._windows = []

    def finish(self) -> None:
        """Flush all bins by repeatedly repacking the emptiest one. Only the last bin may exceed the padding limit."""
        while len(self._windows) > 1:
            emptiest_bin = self._windows.pop()
            self._packing = self._packing._replace(open_windows=len(self._windows))
            for piece in emptiest_bin.pieces:
                self.place(piece)
        if self._windows:
            self._emit(self._windows.pop().pieces)

    def take_rows(self) -> pa.RecordBatch:
        rows, self._rows = self._rows, []
        return pa.record_batch(
            [[row[i] for row in rows] for i in range(len(_PIECE_SCHEMA))], _PIECE_SCHEMA
        )

    def _best_fit(self, piece: Piece) -> int:
        return bisect_left(self._windows, piece.length, key=attrgetter("room"))

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self._rows.append(piece.as_row(self._next_id, offset))
            offset += piece.length
        self._next_id += 1


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are `sequence_id`, `offset` within the sequence, `length`, `doc_id`, `doc_tokens`, `start` and `ids`
    (little-endian uint32 token ids). `eos_id` is appended to every document, so a null or empty text yields only that
    token. A document is split only if it exceeds the sequence length or is used to fill a bin. All rows are packed,
    including duplicates and null ids. Sequence ids are unique but not consecutive, and which documents share a sequence
    depends on the input partitioning.
    """
    if min(packing.length, packing.open_windows) < 1:
        raise ValueError("packing needs at least one open window with room for one id")
    limit_arrow_batch_size(documents.sparkSession)
    # A broadcast lives as long as its Python worker, so the cache of encoded words is reused across tasks.
    encoder = documents.sparkSession.sparkContext.broadcast((tokenizer, {}))
    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed_df = documents.select("doc_id", "text").mapInArrow(
        partial(_pack_partition, encoder, eos_id, packing), schema
    )
    packed_df = write_down(packed_df.withColumn("task", spark_partition_id()))
    encoder.destroy()

    is_unassigned = col("sequence_id").isNull()
    unassigned_df = packed_df.where(is_unassigned).repartition(
        floor(col("task") / TASKS_PER_MERGE)
    )
    sorted_df = unassigned_df.sortWithinPartitions(
        desc("length"), *Piece._fields
    ).select(*Piece._fields)
    merged_df = sorted_df.mapInArrow(partial(_merge_bins, packing), schema)
    return packed_df.where(~is_unassigned).drop("task").unionByName(merged_df)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `length` and `piece_lengths` giving attention boundaries."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = call_function(
        "rpad",
        token_ids,
        lit(length * ID_BYTES),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _pack_partition(
    encoder: Broadcast,
    eos_id: int,
    packing: PackingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packer = BinPacker(packing, TaskContext.get().partitionId() << _TASK_BIT)
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encode_texts(batch["text"], *encoder.value)
        ):
            ids = text_ids + eos_id.to_bytes(ID_BYTES, "little")
            packer.place(Piece(doc_id, len(ids) // ID_BYTES, 0, memoryview(ids)))
        yield packer.take_rows()
    packer.hand_over()
    yield packer.take_rows()


def _merge_bins(
    packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = BinPacker(
        packing, 1 << _STEP_BIT | TaskContext.get().partitionId() << _TASK_BIT
    )
    for batch in batches:
        for *metadata, ids in zip(*batch.to_pydict().values()):
            packer.place(Piece(*metadata, memoryview(ids)))
        yield packer.take_rows()
    packer.finish()
    yield packer.take_rows()
