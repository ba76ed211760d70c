"""Test the vectorized word and token helpers against plain Python reference implementations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebox.llm import tokens
from scorebox.llm.arrays import slice_texts_by_size
from scorebox.llm.words import NOT_WHITESPACE, TokenizedTexts, build_shingle_sets
from tests.llm.corpus import split_words
from tests.llm.test_near_duplicates import shingles
from tests.llm.test_packing import as_bytes, encode_plain_text

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x00\x1caAbé7's.",
    " ",
    "\u0085",
    " ",
    "　",
    "😀",
    "あ",
    "x" * 15,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_sliced_array(texts: list) -> pa.Array:
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@property_test_settings
@given(TEXTS)
def test_tokenization_matches_reference_without_hash_collisions(texts):
    words = TokenizedTexts(make_sliced_array(texts), NOT_WHITESPACE, lower=False)
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.content[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@property_test_settings
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = build_shingle_sets(make_sliced_array(texts), 2)
    hashed_sets = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected_sets = [shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]
    assert len(hashes) == sum(map(len, expected_sets))


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer()


@property_test_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    cache = {}
    for _ in range(2):
        assert tokens.encode_texts(make_sliced_array(texts), tokenizer, cache) == [
            as_bytes(encode_plain_text(text)) for text in texts
        ]


def test_word_cache_size_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 40)
    cache, text = {}, "many more words than two"
    assert tokens.encode_texts(pa.array([text]), tokenizer, cache) == [
        as_bytes(encode_plain_text(text))
    ]
    assert cache["words"].to_pylist() == [b"many", b" more"]


def test_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(["a" * 5, None, "b" * 50, "", "c" * 8, "d"])
    assert [
        text
        for row_slice in slice_texts_by_size(texts, 10)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert len(slice_texts_by_size(texts, 10)) > 2
