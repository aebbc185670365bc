"""Vectorized word tokenization and hashing, directly on Arrow buffers.

A word is a lowercased run of letters and digits. Every non-ASCII character is treated as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    mix64,
)

CHUNK_BYTES = 1 << 19

_IS_WORD_BYTE = bytes(code > 127 or chr(code).isalnum() for code in range(256))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each text. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes` bytes to limit memory use. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    boundaries = [0, *np.flatnonzero(np.diff(starts // chunk_bytes)) + 1, len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


class Words:
    """The tokenized words of a batch of texts, in input order. `counts` holds the number of words per text."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        # Insert a zero byte before each text as a separator, and pad the end so 8-byte reads stay in bounds.
        padded = np.insert(data, offsets[:-1], 0).tobytes() + bytes(8)
        boundaries = (
            np.flatnonzero(
                np.diff(np.frombuffer(padded.translate(_IS_WORD_BYTE), np.bool_))
            )
            + 1
        )
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        self.counts = np.diff(
            np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        )
        self.owners = segment_ids(self.counts)

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Return the first `num_bytes` bytes (at most 8) of each word, packed into an integer."""
        return (
            self._eights[self._starts]
            & _PREFIX_MASKS[np.minimum(self.lengths, num_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.prefixes(8)
        long_indices = np.flatnonzero(self.lengths > 8)
        if len(long_indices):
            block_counts = (self.lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, block_counts)
            byte_offsets = 8 * segment_positions(block_counts) + 8
            tail_blocks = (
                self._eights[self._starts[word_indices] + byte_offsets]
                & _PREFIX_MASKS[
                    np.minimum(self.lengths[word_indices] - byte_offsets, 8)
                ]
            )
            hashes[long_indices] += np.add.reduceat(
                mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
                sizes_to_offsets(block_counts)[:-1],
            )
        return mix64(hashes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of `size` consecutive words, and the shingle count per text.

        A text with fewer than `size` words produces one shingle of all its words. A text with no words produces none.
        """
        padded_hashes = np.zeros(
            len(self.owners) + size * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(self.owners)) + size * self.owners] = self.hashes()
        rolling_hashes = padded_hashes[:-size].copy()
        for offset in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[offset : offset - size]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        shingle_starts = np.repeat(
            sizes_to_offsets(self.counts + size)[:-1], counts
        ) + segment_positions(counts)
        return mix64(rolling_hashes[shingle_starts]), counts
