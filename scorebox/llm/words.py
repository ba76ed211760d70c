"""Vectorized word tokenization for batches of texts, using offsets into a single byte buffer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorebox.llm.arrays import mix64, odd_multipliers, counts_to_offsets, concat_ranges

# Lookup tables of whether each byte value can be part of a word. All non-ASCII characters can.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts, with each text's start offset and the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(content or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying `content`. The inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """Texts split into words, the maximal runs of `alphabet` bytes. Null texts have none, and `lower` affects A-Z only.

    `content` holds the texts, each followed by a newline; text t starts at byte `text_starts[t]`. Word w spans
    `starts[w]:ends[w]`, and text t has `counts[t]` words starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes, lower: bool):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        content, self.text_starts = to_utf8_buffer(lines)
        self.content = content.lower() if lower else content
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(content.translate(alphabet), bool), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self._eight_bytes = np.ndarray(
            len(content), "<u8", self.content + bytes(8), strides=(1,)
        )

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.bytes_at(self.starts, lengths)
            + lengths.view(np.uint64) * odd_multipliers(1)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.bytes_at(
                    self.starts[pending] + offset, lengths[pending] - offset
                )
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[index] : self.ends[index]]
            )
        return hashes


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of lowercased `width`-word shingles, as a flat array with offsets.

    A text with fewer than `width` words has a single shingle of all its words, and a text without words has none.
    """
    words = TokenizedTexts(texts, NOT_WHITESPACE, lower=True)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = counts_to_offsets(words.counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    sums = sum(
        padded_hashes[i : i + padded_offsets[-1]] * multiplier
        for i, multiplier in enumerate(odd_multipliers(width))
    )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(sums[concat_ranges(padded_offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]
