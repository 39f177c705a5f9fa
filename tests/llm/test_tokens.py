"""Test token counts and packed token IDs against the reference tokenizer run on full texts."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridclim.llm import queries
from gridclim.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from gridclim.llm.token_counts import count_tokens
from gridclim.llm.tokenizer import TokenizerParts, resolve_tokenizer_path
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_document_texts,
)

WORDWISE = resolve_tokenizer_path("word_bpe_49k.json")
BYTEWISE = resolve_tokenizer_path("byte_bpe_50k.json")
TEXTS = [*EDGE_CASE_TEXTS, *(prose(5 * seed, seed) for seed in range(40))]

load_reference_tokenizer = cache(Tokenizer.from_file)


@cache
def wordwise_parts():
    return TokenizerParts(Path(WORDWISE).read_text(encoding="utf-8"), wordwise=True)


def ids_of(text, path=WORDWISE):
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aZÉßÿs't.,<|>1 \ń İ") | st.text(), min_size=1, max_size=4))
def test_pre_token_encoding_matches_full_text_encoding(texts):
    pre_tokens = wordwise_parts().split(pa.array(texts))
    encoded = list(wordwise_parts().encode(pre_tokens.distinct.to_pylist()))
    ids_by_text = [
        [token_id for i in indices for token_id in encoded[i]]
        for indices in pre_tokens.of_texts.to_pylist()
    ]
    assert ids_by_text == list(map(ids_of, texts))


@pytest.mark.parametrize(
    ("path", "max_broadcast"),
    [(WORDWISE, 0), (WORDWISE, 50), (BYTEWISE, 999)],
    ids=["none", "some", "byte_level"],
)
def test_token_counts_are_exact_for_any_broadcast_limit(spark, path, max_broadcast):
    counts_df = count_tokens(create_documents_df(spark, TEXTS), path, max_broadcast)
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text, path)))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


@pytest.mark.parametrize("max_broadcast", [0, 9])
def test_rows_with_duplicate_or_null_ids_are_counted_separately(spark, max_broadcast):
    documents_df = create_documents_df(
        spark, ["a b", "a b", "a b c", "a", None], [7, 7, 7, None, None]
    )
    counts = Counter(
        map(tuple, count_tokens(documents_df, WORDWISE, max_broadcast).collect())
    )
    assert counts == {(7, 3, 2): 2, (7, 5, 3): 1, (None, 1, 1): 1, (None, 0, 0): 1}


def test_frequent_pre_token_too_long_to_broadcast_is_salted(spark, capsys):
    texts = [f"{prose(5, seed)} {'-' * 80}" for seed in range(60)]
    counts_df = count_tokens(
        create_documents_df(spark, texts), WORDWISE, rows_per_salt=10
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, map(ids_of, texts)))
    )
    counts_df.explain()
    assert "n_salts" in capsys.readouterr().out


def test_token_counts_match_reference_on_sample_corpus(spark, small_data):
    lengths = {
        doc_id: len(ids_of(text))
        for doc_id, text in read_document_texts(small_data).items()
    }
    counts = collect_sorted(
        queries.token_counts(spark, small_data), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == sorted((doc_id, n, n > 2048) for doc_id, n in lengths.items())


def test_counting_and_packing_handle_empty_input(spark):
    assert count_tokens(create_documents_df(spark, []), WORDWISE).isEmpty()
    assert pack_documents(create_documents_df(spark, []), WORDWISE, 8, 2).isEmpty()


def count_tokens_per_sequence(pieces, texts, capacity):
    """Return token counts per sequence, asserting that pieces cover documents and sequences without gaps or overlaps."""
    tokens_by_sequence = defaultdict(int)
    tokens_by_doc = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == tokens_by_sequence[piece.sequence_id] and piece.length > 0
        )
        tokens_by_sequence[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == tokens_by_doc[piece.doc_id]
        tokens_by_doc[piece.doc_id] += piece.length
    assert tokens_by_doc == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == tokens_by_doc[piece.doc_id] for piece in pieces)
    assert max(tokens_by_sequence.values()) <= capacity
    return tokens_by_sequence


def test_packing_preserves_token_ids_regardless_of_partitioning(spark):
    documents_df = create_documents_df(spark, TEXTS)
    pieces, repartitioned_pieces = (
        pack_documents(df, WORDWISE, 500, 70_000, pool_bytes=200_000).collect()
        for df in (documents_df, documents_df.repartition(5))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    tokens_by_sequence = count_tokens_per_sequence(pieces, dict(enumerate(TEXTS)), 500)
    n_pools = len({sequence_id >> 32 for sequence_id in tokens_by_sequence})
    assert (
        n_pools > 1
        and 500 * len(tokens_by_sequence) - sum(tokens_by_sequence.values())
        < 500 * n_pools
    )
    token_ids = [np.array([*ids_of(text), 70_000], "<u4") for text in TEXTS]
    assert all(
        p.ids == token_ids[p.doc_id][p.start : p.start + p.length].tobytes()
        for p in pieces
    )


def test_duplicate_rows_are_all_packed_and_assembled_into_sequences(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a b"] * 4, [7, 7, 7, None]), WORDWISE, 6, 2
    )
    expected_ids = np.array([*ids_of("a b"), 2] * 2, "<u4").tobytes()
    assert (
        collect_sorted(assemble_sequences(pieces_df), "ids", "lengths")
        == [(expected_ids, [3, 3])] * 2
    )


def test_large_duplicate_groups_are_balanced_across_pools(spark):
    doc_ids = [7] * 5000 + [None] * 5000 + list(range(10, 1010))
    documents_df = create_documents_df(spark, ["a b c"] * len(doc_ids), doc_ids)
    pieces, repartitioned_pieces = (
        pack_documents(df, WORDWISE, 64, 2, pool_bytes=20_000).collect()
        for df in (documents_df, documents_df.repartition(5))
    )
    assert Counter(pieces) == Counter(repartitioned_pieces)
    assert Counter(piece.doc_id for piece in pieces) == Counter(doc_ids)
    assert {piece.ids for piece in pieces} == {
        np.array([*ids_of("a b c"), 2], "<u4").tobytes()
    }
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(pool_sizes) == 12 and max(pool_sizes.values()) < 1.2 * len(doc_ids) / 12


def test_packed_pieces_match_reference_on_sample_corpus(spark, small_data):
    texts = read_document_texts(small_data)
    pieces = queries.packed_pieces(spark, small_data).collect()
    tokens_by_sequence = count_tokens_per_sequence(pieces, texts, 4096)
    assert len(tokens_by_sequence) == -(-sum(tokens_by_sequence.values()) // 4096)
    for piece in pieces:
        token_ids = np.array([*ids_of(texts[piece.doc_id]), 2], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_items_are_assigned_to_lowest_cost_sequence_with_capacity(lengths):
    lengths, cost_fn = sorted(lengths, reverse=True), AttentionCost(1, 0.5)
    n_sequences = -(-sum(lengths) // 20)
    sequence_costs = [0.0] * n_sequences
    free_capacity = [20] * n_sequences
    for item, start, length, sequence_id, offset in assign_to_sequences(
        lengths, 20, cost_fn
    ):
        candidates = [
            i for i in range(n_sequences) if free_capacity[i] >= lengths[item] - start
        ]
        if candidates:
            assert sequence_id == min(candidates, key=sequence_costs.__getitem__)
            assert start + length == lengths[item]
        else:
            assert length == free_capacity[sequence_id] == max(free_capacity)
        assert offset == 20 - free_capacity[sequence_id]
        sequence_costs[sequence_id] += cost_fn(length)
        free_capacity[sequence_id] -= length
    assert 20 * n_sequences - sum(free_capacity) == sum(lengths)
