"""Tests for sequence packing: tokenizer parity, sequence validity and swap search savings."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from spendmap.llm import jobs
from spendmap.llm.packing import assemble_sequences, pack_documents, pack_pieces
from spendmap.llm.swap_search import SwapSearch, best_fit_decreasing
from spendmap.llm.tokenization import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    create_df,
    sort_rows,
    many_examples,
    generate_text,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def generate_expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def compute_bin_fills(pieces, capacity):
    fills = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert max(fills.values()) <= capacity
    return fills


@many_examples
@given(st.lists(st.integers(1, 30), max_size=40))
def test_swap_search_preserves_items_and_never_worsens_packing(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = SwapSearch(initial_bins, sizes, 30).run()
    fills_before, fills_after = (
        [sum(sizes[n] for n in items) for items in packing]
        for packing in (initial_bins, bins)
    )
    assert sorted(n for items in bins for n in items) == list(range(len(sizes)))
    assert max(fills_after, default=0) <= 30 and len(fills_after) <= len(fills_before)
    assert sum(fill**2 for fill in fills_after) >= sum(fill**2 for fill in fills_before)


def test_swap_search_uses_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(sizes, 10)
    assert (len(initial_bins), len(SwapSearch(initial_bins, sizes, 10).run())) == (3, 2)

    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    initial_bins = best_fit_decreasing(sizes, 2048)
    lower_bound = sum(sizes) / 2048
    bins_saved = len(initial_bins) - len(SwapSearch(initial_bins, sizes, 2048).run())
    assert bins_saved > (len(initial_bins) - lower_bound) / 3


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_ids_match_reference_tokenizer_on_edge_cases(spark, file):
    texts = [None, "", " \n", "a " * 63, "a " * 64]
    texts.append("It's 12<|endoftext|> ΟΔΟΣ e\u0301 \u0301\u2003x")
    rows = [
        *enumerate([*texts, generate_text(0, 30_000)]),
        (None, "no id"),
        (3, texts[3]),
    ]
    rows += [(100 + n, generate_text(n, n % 17)) for n in range(300)]
    documents_df = with_clashing_columns(
        create_df(spark, rows), "length", "handle", "ids"
    )
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(file), capacity=64, group_size=500
    )
    pieces = packed_df.collect()
    assert sort_rows((*p[:4], bytes(p.ids)) for p in pieces) == sort_rows(
        generate_expected_pieces(rows, file, 64)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == compute_bin_fills(pieces, 64)
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


@pytest.fixture(scope="module")
def encoders(spark):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    return TextEncoder(spark, path), Tokenizer.from_file(path)


@many_examples
@given(text=st.text(st.sampled_from("aeT .,'\n") | st.characters(max_codepoint=0x3FF)))
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, reference_tokenizer = encoders
    token_ids, _ = encoder.encode(pa.array([text]))
    assert (
        token_ids.tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = jobs.packing_manifest(spark, sample_dir).collect()
    expected = generate_expected_pieces(rows, jobs.PACKING_TOKENIZER, 2048)
    assert sort_rows(p[:5] for p in pieces) == sort_rows(
        (*e[:4], zlib.crc32(e[4])) for e in expected
    )
    fills = compute_bin_fills(pieces, 2048)
    assert len(fills) <= sum(fills.values()) / 2048 + 2


def test_empty_input_produces_no_pieces(spark):
    assert jobs.build_packed_pieces(create_df(spark, [])).collect() == []


def test_packs_pieces_without_token_ids_and_preserves_other_columns(spark):
    rows = [
        (1, 0, 4),
        (1, 0, 4),
        (None, None, 3),
        (2, 0, 3),
        (3, 0, 3),
        (4, 0, 3),
        (5, 0, 10),
    ]
    pieces_df = with_clashing_columns(
        create_df(spark, rows, PIECE_SCHEMA), "key", "row", "group", "offset"
    )
    packed_pieces = pack_pieces(pieces_df, capacity=10).collect()
    assert sort_rows(p[:6] for p in packed_pieces) == sort_rows(
        (*row, *["mine"] * 3) for row in rows
    )
    assert list(compute_bin_fills(packed_pieces, 10).values()) == [10, 10, 10]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_fails_the_job(spark, length):
    with pytest.raises(PythonException, match="1 to 10 tokens"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], PIECE_SCHEMA), capacity=10
        ).collect()
