"""Tokenize a batch of texts and hash the words without creating a Python object per word.

Only A-Z are lower-cased and all separators are ASCII, so everything runs directly on UTF-8 bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gridtally.llm.batches import counts_to_offsets

_SPACE_BYTE = 0x20
_LONG_WORD_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(is_separator) -> bytes:
    all_bytes = [bytes([value]) for value in range(256)]
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


# Translation tables for the two tokenization modes: lower-case letters, map separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive values along the first axis."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= _GOLDEN_RATIO
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


@dataclass(frozen=True)
class Words:
    """A flattened batch of tokenized texts. Text `i` spans words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so an 8-byte read at any position within a word stays in bounds.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE_BYTE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
        return cls(data, edges, np.searchsorted(edges, text_starts, side="right") // 2)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.edges[::2].copy()
        lengths = self.edges[1::2] - starts
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - byte_offset
            block = (
                blocks[starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.data[starts[index] : starts[index] + lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def endings(self) -> np.ndarray:
        """Return each word's two-byte suffix as an integer, left-padded with a space if needed."""
        byte_pairs = np.ndarray(len(self.data) - 1, "<u2", self.data, strides=(1,))
        return byte_pairs[self.edges[1::2] - 2]

    def spellings(self, positions: np.ndarray, null_mask: np.ndarray) -> pa.Array:
        """Return the words at `positions` as strings, with nulls where `null_mask` is set."""
        if not len(positions):
            return pa.array([], pa.string())
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self.edges) - 1, pa.py_buffer(self.edges), pa.py_buffer(self.data)
        )
        return words_and_separators.take(pa.array(2 * positions, mask=null_mask)).cast(
            pa.string()
        )
