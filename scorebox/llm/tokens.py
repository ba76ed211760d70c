"""Tokenizer loading and corpus encoding, with a cache that avoids re-encoding frequent words."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorebox.llm.words import to_binary_array, to_utf8_buffer

ID_BYTES = 4
MAX_REMEMBERED_BYTES = 24 << 20
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2_000
_EMPTY_BINARY_ARRAY = pa.chunked_array([], pa.binary())

# Leading bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer in a JSON file, by default `byte_bpe_50k.json` in the folder that `TOKENIZER_DIR` names."""
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, pa.ChunkedArray]
) -> list[bytes]:
    """Encode each text as little-endian 32-bit token ids. Nulls are treated as empty, and special tokens as plain text.

    A byte-level tokenizer never merges across the space before a word, or a word with a trailing period or comma. Texts
    are split at those points, and `cache`, initially empty, stores the ids of a bounded number of words for later calls.
    Other tokenizers encode whole texts.
    """
    tokenizer.encode_special_tokens = True
    texts = texts.fill_null("")
    if not _encodes_words_separately(tokenizer):
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    content, text_starts = to_utf8_buffer(texts)
    split_points = _find_safe_split_points(
        np.frombuffer(content, np.uint8), text_starts
    )
    words = to_binary_array(content, split_points).dictionary_encode()
    ids, word_starts = to_utf8_buffer(
        _encode_words_cached(words.dictionary, tokenizer, cache).take(words.indices)
    )
    return to_binary_array(
        ids, word_starts[np.searchsorted(split_points, text_starts)]
    ).to_pylist()


def _encodes_words_separately(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )


def _find_safe_split_points(
    byte_values: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    spaces = np.flatnonzero(
        (byte_values[:-1] == ord(" ")) | (byte_values[:-1] == ord("\n"))
    )
    punctuation = (
        np.flatnonzero((byte_values[1:] == ord(".")) | (byte_values[1:] == ord(",")))
        + 1
    )
    is_split = np.zeros(len(byte_values) + 1, bool)
    is_split[text_starts] = True
    is_split[
        spaces[_IS_WORD_START[byte_values[spaces + 1]] & ~is_split[spaces + 1]]
    ] = True
    is_split[punctuation[_IS_ALPHANUMERIC[byte_values[punctuation - 1]]]] = True
    return np.flatnonzero(is_split)


def _encode_words_cached(
    words: pa.Array, tokenizer: Tokenizer, cache: dict[str, pa.ChunkedArray]
) -> pa.Array:
    """Return the token ids for each of the distinct `words`, encoding only the cache misses."""
    cached_words = cache.get("words", _EMPTY_BINARY_ARRAY)
    cached_ids = cache.get("ids", _EMPTY_BINARY_ARRAY)
    positions = pc.index_in(cached_words, words)
    hit_indices = positions.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_words = words.take(miss_indices)
    batches = (
        new_words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(new_words), _WORDS_PER_CALL)
    )
    new_ids = pa.chunked_array(
        [_encode_words(batch, tokenizer) for batch in batches], pa.binary()
    ).combine_chunks()

    word_lengths = pc.binary_length(new_words).to_numpy()
    is_short = word_lengths <= _MAX_CACHED_WORD_LENGTH
    entry_bytes = is_short * (word_lengths + pc.binary_length(new_ids).to_numpy() + 8)
    should_cache = is_short & (
        np.cumsum(entry_bytes)
        <= MAX_REMEMBERED_BYTES - cached_words.nbytes - cached_ids.nbytes
    )
    if should_cache.any():
        cache["words"] = pa.chunked_array(
            [*cached_words.chunks, new_words.filter(should_cache)]
        )
        cache["ids"] = pa.chunked_array(
            [*cached_ids.chunks, new_ids.filter(should_cache)]
        )
    input_order = np.argsort(np.concatenate((hit_indices, miss_indices)))
    return pa.concat_arrays(
        [*cached_ids.filter(positions.is_valid()).chunks, new_ids]
    ).take(input_order)


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    decoded_words = [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]
    encoding = tokenizer.encode(
        decoded_words, is_pretokenized=True, add_special_tokens=False
    )
    offsets = ID_BYTES * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return to_binary_array(np.array(encoding.ids, "<u4"), offsets)
