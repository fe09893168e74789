"""Test encoding, decoding and packing against the tokenizers library and brute-force search."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from titlemart.llm import tokenizing
from titlemart.llm.bpe import (
    WordEncoder,
    decode_ids,
    encode_texts,
    merge_by_heap,
    merge_by_scanning,
)
from titlemart.llm.packing import (
    assemble_sequences,
    best_fit,
    split_documents,
    pack_pieces,
)
from titlemart.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER_FILE
from titlemart.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from titlemart.operators.sets import create_literal_df

SEPARATOR_STRATEGY = strategies.sampled_from(
    [" ", "\n", "\t", "\x85", "\u00a0", "\u2028", "\u3000", "'s", "\u0301"]
)
TEXT_STRATEGY = strategies.lists(
    strategies.text(max_size=3) | SEPARATOR_STRATEGY, max_size=12
).map("".join)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_tokenizer_definition(tokenizer_path(WORD_TOKENIZER_FILE)))


@DETERMINISTIC_SETTINGS
@given(texts=strategies.lists(TEXT_STRATEGY, max_size=4))
def test_word_encoder_matches_reference_tokenizer(encoder, word_tokenizer, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [
        ids_to_bytes(reference_token_ids(word_tokenizer, text)) for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(texts=strategies.lists(TEXT_STRATEGY, max_size=4))
def test_byte_level_tokens_do_not_cross_chunk_boundaries(byte_tokenizer, texts):
    encode = ChunkEncoder(
        lambda chunks: [reference_token_ids(byte_tokenizer, chunk) for chunk in chunks]
    )
    actual = encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [
        ids_to_bytes(reference_token_ids(byte_tokenizer, text)) for text in texts
    ]


def test_full_chunk_cache_does_not_affect_encoding(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1000)
    encode = ChunkEncoder(
        lambda chunks: [reference_token_ids(byte_tokenizer, chunk) for chunk in chunks]
    )
    for text in (random_text(seed % 3, 15) for seed in range(9)):
        assert encode(pa.array([text])).to_pylist() == [
            ids_to_bytes(reference_token_ids(byte_tokenizer, text))
        ]


def test_scan_and_heap_bpe_match_and_merge_leftmost_first():
    pairs = [
        ("a", "a"),
        ("a", "b"),
        ("aa", "aa"),
        ("b", "a$"),
        ("ab", "aa"),
        ("aa", "a$"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    assert merge_by_scanning("aaab$", 4, ranks) == [0, 2, 3, 5]
    for length in range(1, 200):
        word = "".join(Random(length).choices("aab", k=length)) + "$"
        assert merge_by_heap(word, length, ranks) == merge_by_scanning(
            word, length, ranks
        )


def test_dataframe_encoding_and_decoding_match_reference_tokenizer(
    spark, word_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 50_000),
        random_text(2, 20_000).replace(" ", ""),
        "!" * 5000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    tokenizer_file = tokenizer_path(WORD_TOKENIZER_FILE)
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "N_TOKENS", "decoded"
    ).coalesce(2)
    result_df = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).select(
        "doc_id", "n_tokens", "ids", "decoded"
    )

    encoded = [
        (doc_id, reference_token_ids(word_tokenizer, text)) for doc_id, text in rows
    ]
    decode = word_tokenizer.decode
    expected = [
        (doc_id, len(ids), ids_to_bytes(ids), decode(ids, False))
        for doc_id, ids in encoded
    ]
    assert_same_rows(result_df.collect(), expected)
    assert (
        decode_ids(
            encode_texts(documents(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_null_and_unknown_ids_decode_to_empty_strings(spark):
    ids_df = create_literal_df(
        spark,
        [(None,), (ids_to_bytes([0, 2**32 - 1, 1]),), (ids_to_bytes([2]),)],
        "ids binary",
    )
    decoded_df = decode_ids(ids_df.coalesce(1), tokenizer_path(WORD_TOKENIZER_FILE))
    assert [row.decoded for row in decoded_df.collect()] == ["", '! "', "#"]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        encode_texts(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_sequence(capacity):
    lengths = Random(capacity).choices(range(1, capacity + 1), k=500)
    free_space: dict[int, int] = {}
    for length, sequence_id, offset in zip(
        lengths, *best_fit(lengths, capacity), strict=True
    ):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert (
            free_space.get(sequence_id, capacity) == best_fit_space == capacity - offset
        )
        free_space[sequence_id] = best_fit_space - length
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit([capacity + 1], capacity)


def test_packed_sequences_preserve_all_tokens_without_gaps(spark, byte_tokenizer):
    capacity, pieces_per_shard = 32, 400
    texts = [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, random_text(0, 5000)]
    rows = [
        *enumerate(texts + [random_text(n, n % 12) for n in range(300)]),
        *[(None, "again")] * 50,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "piece", "ids").coalesce(2)
    pieces_df = split_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), capacity, end_id=2
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "sequence_id"),
        capacity,
        pieces_per_shard,
    )

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(byte_tokenizer, text), 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, ids_to_bytes(ids[start:end]))
            )
    packed_rows = packed_df.sort("offset").collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)

    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert row.offset * ID_TYPE.itemsize == len(sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.03 * sum(row.length for row in packed_rows) / capacity
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_empty_input_returns_no_rows(spark):
    pieces_df = split_documents(
        documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 8, 2
    )
    assert pack_pieces(pieces_df, 8).collect() == []
