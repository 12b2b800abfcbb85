from __future__ import annotations

import tracemalloc
import zlib
from collections import defaultdict
from dataclasses import replace
from random import Random
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelake.llm import queries
from cinelake.llm.packing import (
    AttentionCost,
    Piece,
    pack_balanced_sequences,
    pack_documents,
)
from cinelake.llm.tokens import load_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

QUADRATIC_COST = AttentionCost(0, 1)


@pytest.fixture(scope="module")
def encoder():
    return queries.word_encoder()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    # The lower-cost sequence is already full when the last piece is assigned.
    assert pack_balanced_sequences([6, 4, 3, 3, 2], 10, QUADRATIC_COST) == [
        [Piece(0, 0, 6), Piece(4, 0, 2)],
        [Piece(1, 0, 4), Piece(2, 0, 3), Piece(3, 0, 3)],
    ]
    assert pack_balanced_sequences([7, 7, 6], 10, QUADRATIC_COST) == [
        [Piece(0, 0, 7), Piece(2, 0, 3)],
        [Piece(1, 0, 7), Piece(2, 3, 3)],
    ]


@given(st.lists(st.integers(1, 70)), st.integers(1, 32))
def test_packs_every_token_once_into_the_fewest_sequences(lengths, capacity):
    sequences = pack_balanced_sequences(lengths, capacity, AttentionCost())
    packed_tokens = [
        (p.document, p.start + i)
        for pieces in sequences
        for p in pieces
        for i in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert len(sequences) == -(-sum(lengths) // capacity)
    assert all(
        0 < sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    lengths = Random(1).choices(range(10, 700), k=600)
    balanced_costs = [
        sum(piece.length**2 for piece in pieces)
        for pieces in pack_balanced_sequences(lengths, 2048, QUADRATIC_COST)
    ]
    token_doc_ids = np.repeat(np.arange(600), lengths)
    sequential_costs = [
        int((np.bincount(token_doc_ids[i : i + 2048]) ** 2).sum())
        for i in range(0, len(token_doc_ids) - 2048, 2048)
    ]
    assert pstdev(balanced_costs) < pstdev(sequential_costs) / 4


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from([*"aΣ^'s1 \ń", "<|endoftext|>"])).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_word_cache_has_low_memory_overhead(encoder):
    fresh_encoder = replace(encoder)
    texts = pa.array([f"w{i}" for i in range(20_000)])
    fresh_encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        content_bytes = texts.nbytes + fresh_encoder.encode(texts).nbytes
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 1.5 * content_bytes


def test_cached_words_are_not_retokenized(encoder, monkeypatch):
    fresh_encoder = replace(encoder)
    texts = pa.array([generate_text(Random(3), 2000)])
    expected = fresh_encoder.encode(texts)
    monkeypatch.setattr(fresh_encoder, "_tokenizer", None)
    assert fresh_encoder.encode(texts) == expected


@pytest.mark.parametrize("remembered_words", [0, 50, 1_000_000])
def test_token_ids_are_independent_of_cache_size(encoder, ids_of, remembered_words):
    fresh_encoder = replace(encoder, remembered_words=remembered_words)
    rng = Random(4)
    for text in (generate_text(rng, 6) for _ in range(400)):
        assert np.frombuffer(
            fresh_encoder.encode(pa.array([text]))[0].as_py(), "<u4"
        ).tolist() == ids_of(text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        load_encoder("byte_bpe_50k.json", by_word=True)


def test_packed_pieces_reconstruct_every_document(spark, ids_of):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.choice([3, 50, 400, 3000])) for _ in range(40)),
    ]
    pieces_df = queries.packed_pieces(with_conflicting_columns(documents(spark, texts)))
    assert "Exchange" not in get_physical_plan(pieces_df)
    rows = pieces_df.collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.ids_crc32) == (
            len(tokens_by_doc[row.doc_id]),
            zlib.crc32(row.ids),
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            sequence_lengths[row.sequence_id],
            len(tokens_by_doc[row.doc_id]),
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048


def test_packing_with_small_pools_keeps_duplicate_rows_and_pads_sequences(spark):
    docs_df = table(
        spark, "doc_id long, text string", [(None, None), *[(7, "a b")] * 10]
    ).coalesce(1)
    full_text_encoder = load_encoder("byte_bpe_50k.json")
    packed = pack_documents(
        docs_df, full_text_encoder, end_id=50256, pad_id=9, capacity=4, pool_sequences=2
    ).collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.n_tokens for row in packed) == 31
    for row in packed:
        assert np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            4 - row.n_tokens
        )
