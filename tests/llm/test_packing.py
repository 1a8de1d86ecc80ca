"""Test that token IDs match the tokenizer and that sequence packing is lossless and efficient."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from traywise.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    plan_packing_patterns,
)
from traywise.llm.tokenizing import tokenize_into_pieces
from traywise.runtime import create_local_dataframe


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(patterns):
    return sum(num_sequences for _, num_sequences in patterns)


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 12)))
@settings(deadline=None)
def test_plan_packs_every_piece_and_is_no_worse_than_best_fit(counts):
    patterns = plan_packing_patterns(counts, 50)
    packed_counts = Counter()
    for lengths, num_sequences in patterns:
        assert 0 < sum(lengths.elements()) <= 50 and num_sequences > 0
        packed_counts.update(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert packed_counts == Counter(counts)

    remaining_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=50,
        )
        if capacity < 50:
            remaining_capacities.remove(capacity)
        remaining_capacities.append(capacity - length)
    assert (
        count_sequences(patterns)
        <= count_sequences(best_fit_decreasing(counts, 50))
        == len(remaining_capacities)
    )


def test_exact_fit_patterns_beat_best_fit_at_scale():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert plan_packing_patterns(counts, 100) == [
        (Counter([51, 26, 23]), 6 * 10**9),
        (Counter([27, 27, 23, 23]), 3 * 10**9),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    fragments = [*"aAJ' .,!\n\x1cÉß×İΣ1|中̌́ ", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(fragments, n % 14)) for n in range(800)]
    rows = [
        *enumerate([*texts, "a " * 15, "a " * 16, generate_text(5000, 1)]),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 16)):
            piece_tokens = token_ids[start : start + 16]
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(name), 16, 1
    )
    assert Counter(map(tuple, pieces_df.collect())) == expected


def test_packed_sequences_are_contiguous_and_preserve_all_pieces(spark):
    rows = [(n, generate_text(n % 41, n)) for n in range(200)] + make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(), 64, 1
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'stale' AS offset", "'extra' AS lane"), 64
    )
    packed_rows = packed_df.collect()
    sequence_bytes = defaultdict(bytes)
    assert Counter(row[:6] for row in packed_rows) == Counter(
        (*row, "extra") for row in pieces_df.collect()
    )
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            len(sequence_bytes[row.sequence_id]) == 4 * row.offset
            and row.offset + row.length <= 64
        )
        sequence_bytes[row.sequence_id] += row.ids
    assert len(sequence_bytes) <= 1.02 * sum(row.length for row in packed_rows) / 64
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequence_bytes
    )


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack(
            tokenize_into_pieces(make_documents_df(spark, []), tokenizer_path(), 8, 1),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
