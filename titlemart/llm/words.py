"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute

from titlemart.llm.arrays import random_bits, enumerate_runs, sizes_to_offsets
from titlemart.llm.workers import get_bytes_and_offsets

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Texts split into lowercase words: runs of ASCII letters, digits and non-ASCII characters.

    ``counts`` has one entry per text; ``starts`` and ``lengths``, in bytes, have one per word.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(compute.utf8_lower(texts))
        padded = np.concatenate(
            [np.insert(data, offsets[:-1], 0), np.zeros(8, np.uint8)]
        )
        is_word_byte = _IS_WORD_BYTE.take(padded)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(
            np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        )
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.lengths)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty byte span, processed in 8-byte lanes."""
        hashes = self._hash_lanes(starts, lengths, 0)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_extra_lanes = (lengths[long_spans] - 1) // 8
            span_idx, lane_idx = enumerate_runs(n_extra_lanes)
            lane_hashes = self._hash_lanes(
                starts[long_spans][span_idx],
                lengths[long_spans][span_idx],
                lane_idx + 1,
            )
            hashes[long_spans] += np.add.reduceat(
                lane_hashes, sizes_to_offsets(n_extra_lanes)[:-1]
            )
        return hashes

    def _hash_lanes(
        self, starts: np.ndarray, lengths: np.ndarray, lane_idx: np.ndarray | int
    ) -> np.ndarray:
        masks = _PREFIX_MASKS.take(lengths - 8 * lane_idx, mode="clip")
        return random_bits(
            self._eight_bytes_at[starts + 8 * lane_idx] & masks, lane_idx + 1
        )
