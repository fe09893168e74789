"""Shuffle-free BPE encoding (using a contiguous rank array) and decoding.

This module implements merging and decoding. Normalization and pre-tokenization are configured by
the tokenizer file and run by the tokenizers library, whose Unicode tables define what a letter is.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from titlemart.llm.arrays import to_list_array
from titlemart.llm.frames import with_struct_fields
from titlemart.llm.tokenizing import ID_TYPE, ChunkEncoder, read_tokenizer_definition
from titlemart.llm.workers import map_slices, map_texts, get_bytes_and_offsets

NO_MERGE_RANK = sys.maxsize
# Scanning is quadratic in word length, so longer words use a heap of merge ranks instead.
SHORT_WORD_LIMIT = 128
WORD_CACHE_SIZE = 1 << 17
SLICE_BYTES = 4 << 20

MergeRanks = Mapping[tuple[str, str], int]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the ``ids`` and ``n_tokens`` columns.

    ``ids`` is a binary column of little-endian uint32 token ids. No special tokens are added, but
    any that appear in the text are mapped to their ids. Null and empty texts produce no tokens.
    Existing columns with these names are overwritten; other columns and duplicate rows are kept.
    """
    definition = _read_validated_definition(tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(definition).encode(texts)

    ids = map_texts(docs, encode, "binary", slice_bytes=SLICE_BYTES)
    return _with_token_count(docs.withColumn("ids", ids))


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of space-separated tokens, including special tokens.

    Null or empty ``ids`` decode to an empty string. Out-of-vocabulary ids are skipped.
    """
    decode = _get_decoder(_read_validated_definition(tokenizer_file))
    ids = coalesce("ids", lit(b""))
    return df.withColumn("decoded", map_slices(df.sparkSession, decode, "string", ids))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""
    definition = _read_validated_definition(tokenizer_file)
    decode = _get_decoder(definition)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(definition).encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    results = map_texts(
        docs, round_trip, "ids binary, decoded string", slice_bytes=SLICE_BYTES
    )
    return _with_token_count(with_struct_fields(docs, results))


def merge_by_scanning(word: str, length: int, ranks: MergeRanks) -> list[int]:
    """Return BPE token boundaries, treating any suffix past ``length`` as part of the last symbol.

    ``pair_ranks[i]`` is the merge rank of the pair that meets at ``bounds[i + 1]``. Each step merges
    the lowest-ranked pair (leftmost on ties) and recomputes only the two adjacent ranks.
    """
    bounds = [*range(length), len(word)]
    symbols = [*word[: length - 1], word[length - 1 :]]
    pair_ranks = [ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(symbols)]
    while pair_ranks and (min_rank := min(pair_ranks)) != NO_MERGE_RANK:
        i = pair_ranks.index(min_rank)
        del bounds[i + 1], pair_ranks[i]
        start, end = bounds[i], bounds[i + 1]
        if i:
            pair_ranks[i - 1] = ranks.get(
                (word[bounds[i - 1] : start], word[start:end]), NO_MERGE_RANK
            )
        if i < len(pair_ranks):
            pair_ranks[i] = ranks.get(
                (word[start:end], word[end : bounds[i + 2]]), NO_MERGE_RANK
            )
    return bounds


def merge_by_heap(word: str, length: int, ranks: MergeRanks) -> list[int]:
    """Return the same boundaries as ``merge_by_scanning`` in O(n log n) time."""
    bounds = [*range(length), len(word)]
    next_bound = dict(pairwise(bounds))
    prev_bound = dict(pairwise(reversed(bounds)))

    def get_rank(bound: int) -> int:
        if bound not in prev_bound or bound not in next_bound:
            return NO_MERGE_RANK
        return ranks.get(
            (word[prev_bound[bound] : bound], word[bound : next_bound[bound]]),
            NO_MERGE_RANK,
        )

    heap = sorted((get_rank(bound), bound) for bound in bounds)
    while heap[0][0] != NO_MERGE_RANK:
        rank, bound = heapq.heappop(heap)
        if rank == get_rank(bound):
            start = prev_bound.pop(bound)
            end = next_bound.pop(bound)
            next_bound[start], prev_bound[end] = end, start
            heapq.heappush(heap, (get_rank(start), start))
            heapq.heappush(heap, (get_rank(end), end))
    return [0, *sorted(prev_bound)]


class WordEncoder:
    """Encoder for BPE tokenizers that drop whitespace and use an end-of-word suffix."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._vocabulary: dict[str, int] = model["vocab"]
        self._word_end: str = model["end_of_word_suffix"]
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_model_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._short_word_ids = lru_cache(WORD_CACHE_SIZE)(self._word_ids)
        self.encode = ChunkEncoder(
            lambda chunks: [[*self._chunk_ids(chunk)] for chunk in chunks]
        )

    def _chunk_ids(self, chunk: str) -> Iterator[int]:
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                yield self._special[part]
                continue
            for word, _ in self._split(self._normalize(part)):
                is_short = len(word) <= SHORT_WORD_LIMIT
                yield from (
                    self._short_word_ids(word) if is_short else self._word_ids(word)
                )

    def _word_ids(self, word: str) -> Sequence[int]:
        merge = merge_by_scanning if len(word) <= SHORT_WORD_LIMIT else merge_by_heap
        suffixed = word + self._word_end
        bounds = merge(suffixed, len(word), self._ranks)
        return tuple(
            [self._vocabulary[suffixed[start:end]] for start, end in pairwise(bounds)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return one shared encoder per Python worker so its caches are reused across tasks."""
    return WordEncoder(definition)


def _get_decoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(definition)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    # The last entry is a null sentinel for out-of-vocabulary ids.
    lookup_table = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
    )

    def decode(ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(ids)
        tokens = lookup_table.take(data.view(ID_TYPE).clip(max=len(lookup_table) - 1))
        offsets = offsets // ID_TYPE.itemsize
        if tokens.null_count:
            offsets -= (
                compute.indices_nonzero(tokens.is_null())
                .to_numpy()
                .searchsorted(offsets)
            )
        return compute.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    return decode


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def _read_validated_definition(tokenizer_file: str) -> str:
    definition = read_tokenizer_definition(tokenizer_file)
    config = json.loads(definition)
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or not (model.get("end_of_word_suffix") and config["pre_tokenizer"])
        or config["decoder"]
        or any(map(model.get, unsupported_model_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain BPE tokenizer with word ends."
        )
    return definition
