"""Round-trip tests for packing documents into token sequences."""

import os
import sys
import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebox.llm import queries
from scorebox.llm.packing import (
    BinPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from scorebox.llm.tokens import load_tokenizer
from tests.compare import to_sorted_tuples, rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@cache
def plain_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_plain_text(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def get_contiguous_lengths(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, int]:
    """Return the total length of each sequence or document, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[key_col]] and piece.length > 0
        lengths[piece[key_col]] += piece.length
    return lengths


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_folder, tmp_path) -> str:
    rows = (
        list(enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", " a" * 2047, " a" * 2048]))
        if request.param == "odd"
        else []
    )
    return (
        sample_folder
        if request.param == "sample"
        else corpus.write_corpus(tmp_path, documents=rows)
    )


def test_every_token_is_packed_exactly_once(spark, folder):
    pieces = queries.sequence_packing(spark, folder).collect()
    tokens_by_doc = {
        doc_id: [*encode_plain_text(text), 1]
        for doc_id, text in corpus.read_rows(folder, "documents")
    }
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(tokens)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(tokens[piece.start : piece.start + piece.length])
        )
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert all(2048 - 16 <= length <= 2048 for length in lengths[1:])


def test_partial_sequences_are_merged_across_partitions(uncoalesced):
    rng = Random(7)
    documents_df = make_documents_df(
        uncoalesced,
        [(doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(300)],
    )
    pieces = pack_documents(
        documents_df.repartition(12), load_tokenizer(), 1, PackingConfig(128, 8, 2)
    ).collect()
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert all(126 <= length <= 128 for length in lengths[1:])
    assert len(get_contiguous_lengths(pieces, "doc_id", "start")) == 300


def test_packer_uses_best_fit_and_evicts_fullest_bin():
    packer = BinPacker(
        PackingConfig(length=10, open_windows=2, max_padding=1), first_sequence_id=0
    )

    def place_and_drain(*lengths: int) -> list[tuple]:
        for length in lengths:
            packer.place(Piece(length, length, 0, memoryview(bytes(4 * length))))
        return [
            (row["doc_id"], row["length"]) for row in packer.take_rows().to_pylist()
        ]

    assert place_and_drain(5, 7, 2) == []
    assert place_and_drain(6) == [(7, 7), (2, 2)]
    assert place_and_drain(8) == [(6, 6), (8, 4)]
    assert place_and_drain(11) == [(11, 10), (5, 5), (8, 4), (11, 1)]


def test_packer_releases_emitted_token_buffers():
    token_buffer = bytes(40)
    packer = BinPacker(PackingConfig(length=10), first_sequence_id=0)
    refcount_before = sys.getrefcount(token_buffer)
    packer.place(Piece(1, 10, 0, memoryview(token_buffer)))
    assert len(packer.take_rows()) == 1
    refcount_after = sys.getrefcount(token_buffer)
    assert refcount_after == refcount_before


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_null_and_duplicate_ids_conflicting_columns_and_padding(spark, name):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = [(None, "a b"), (1, "c  d"), (1, "c  d"), (1, None)]
    pieces_df = pack_documents(
        corpus.with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer,
        9,
        PackingConfig(16, 4, 0),
    )
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in rows
    ]
    expected = [(doc_id, as_bytes([*encoding.ids, 9])) for doc_id, encoding in encoded]
    assert rows_of(pieces_df, "doc_id", "ids") == to_sorted_tuples(expected)

    (sequence,) = assemble_sequences(pieces_df, 16, pad_id=7).collect()
    content = b"".join(ids for _, ids in rows_of(pieces_df, "offset", "ids"))
    assert sequence.ids == content + as_bytes([7] * (16 - sum(sequence.piece_lengths)))
