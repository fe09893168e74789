"""Tokenizer file loading, and encoding that caches the token ids of each distinct text chunk."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from titlemart.llm.arrays import to_binary_array, sizes_to_offsets
from titlemart.llm.workers import get_bytes_and_offsets

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

ENCODING_SLICE_BYTES = 8 << 20
REMEMBERED_BYTES, BYTES_PER_ENTRY = 40 << 20, 32
CHUNKS_PER_CALL = 8192


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. It is sent to executors, so they don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class ChunkEncoder:
    """Encodes texts using a size-bounded cache of previously encoded chunks.

    A chunk ends where ASCII whitespace follows non-whitespace. Neither byte-level nor word-level
    BPE tokenizers merge across such a boundary, so a text's token ids are the concatenation of
    its chunks' ids.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        self._chunks = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as bytes."""
        data, text_offsets = get_bytes_and_offsets(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        n_cached = len(self._chunks)
        # Dictionary indices are assigned in first-seen order, so cached chunks keep their indices.
        dict_array = pa.concat_arrays(
            [self._chunks, to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        new_ids = [
            self._encode(dict_array.dictionary.slice(start, CHUNKS_PER_CALL))
            for start in range(n_cached, len(dict_array.dictionary), CHUNKS_PER_CALL)
        ]
        ids_by_chunk = pa.concat_arrays([self._ids, *new_ids])
        self._remember(dict_array.dictionary, ids_by_chunk)

        ids, id_offsets = get_bytes_and_offsets(
            ids_by_chunk.take(dict_array.indices[n_cached:])
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Update the cache. When full, evict the newest quarter, as common chunks appear early."""
        cumulative_bytes = (
            get_bytes_and_offsets(chunks)[1] + get_bytes_and_offsets(ids)[1]
        )
        cumulative_bytes += BYTES_PER_ENTRY * np.arange(len(cumulative_bytes))
        limit = (
            REMEMBERED_BYTES
            if cumulative_bytes[-1] <= REMEMBERED_BYTES
            else REMEMBERED_BYTES * 3 // 4
        )
        n_retained = cumulative_bytes.searchsorted(limit, "right") - 1
        self._chunks, self._ids = chunks[:n_retained], ids[:n_retained]

    def _encode(self, chunks: pa.Array) -> pa.Array:
        ids = list(self._encode_chunks(chunks.cast(pa.string()).to_pylist()))
        sizes = np.fromiter(map(len, ids), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(sizes)
        )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    may_end_whitespace = data <= 0x20
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with E1, E2 or E3.
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ~may_end_whitespace[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
