"""Best-fit packing of documents into training sequences (Ding et al., 2024).

A document is split only if it is longer than a sequence. The pieces are distributed across shards
of bounded size, and each shard is packed best-fit decreasing: longest piece first, into the open
sequence with the least remaining capacity that fits it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from titlemart.functions.base import alias_columns
from titlemart.llm.arrays import to_binary_array, enumerate_runs, sizes_to_offsets
from titlemart.llm.frames import round_robin_bucket, text_or_empty
from titlemart.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    ChunkEncoder,
    read_tokenizer_definition,
)
from titlemart.llm.workers import prepare_workers, iter_slices, get_bytes_and_offsets
from titlemart.storage.scratch import materialize

PIECES_PER_SHARD = 100_000

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


def split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each ``text`` with a byte-level tokenizer, append ``end_id`` and split it into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). All pieces but the first hold ``capacity`` tokens.
    Null or empty text encodes to just ``end_id``. Every row is processed, including rows with null
    or duplicate ids. Other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    prepare_workers(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    capacity,
                    end_id,
                )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are also
    shuffled, so drop ``ids`` first if only the packing plan is needed. Ties on length are broken by
    ``doc_id`` and ``piece``, and duplicate pieces are preserved. Each task packs about
    ``pieces_per_shard`` pieces and leaves at most one sequence half empty.
    """
    prepare_workers(pieces.sparkSession)
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    wrapped = materialize(wrapped, "pieces")
    num_shards = max(1, ceil(wrapped.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = pa.Table.from_struct_array(shard["row"]).sort_by(sort_keys)
        local_ids, offsets = best_fit(rows["length"].to_pylist(), capacity)
        sequence_ids = np.array(local_ids) * num_shards + key[0].as_py()
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = StructType(
        [*wrapped.schema[0].dataType, *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    sharded = wrapped.withColumn("shard", round_robin_bucket(num_shards)).repartition(
        num_shards, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` for each ``sequence_id``, listing each piece's doc id and length."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        *alias_columns(
            doc_ids=col("pieces.doc_id"), lengths=col("pieces.length"), ids=ids
        ),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run best-fit bin packing in input order and return the sequence ids and offsets."""
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {capacity}."
            )
        best_match = open_sequences.take_tightest(length)
        sequence_id, remaining = best_match or (num_sequences, capacity)
        num_sequences += best_match is None
        sequence_ids.append(sequence_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_sequences.put(sequence_id, remaining - length)
    return sequence_ids, offsets


class OpenSequences:
    """A segment tree of open sequences, with one leaf per value of remaining capacity.

    Each node stores the maximum remaining capacity of any sequence in its subtree, so insertion
    and removal take O(log capacity) time regardless of how many sequences are open.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence_id: int, remaining: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(sequence_id, remaining)``, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._first_leaf
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and self._largest[node] != max_remaining:
            self._largest[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._largest[node ^ 1])


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(encoded)
    offsets = offsets // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
    extra_pieces, remainders = np.divmod(np.diff(offsets), capacity)
    doc_indices, piece_indices = enumerate_runs(extra_pieces + 1)
    ends = remainders[doc_indices] + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
        }
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> ChunkEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    # Each task has one core, so extra threads and Arrow's own allocator would only retain memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    pa.set_memory_pool(pa.system_memory_pool())
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        getattr(pre_tokenizer, "use_regex", False)
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not splits_words:
        raise ValueError(
            "Packing needs a byte-level tokenizer that leaves the text as it is."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    return ChunkEncoder(encode)
