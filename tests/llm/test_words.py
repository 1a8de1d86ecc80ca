"""Test byte-level word splitting against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split
from traywise.llm.words import (
    CHUNK_BYTES,
    split_at_spaces,
    split_at_symbols,
    iter_chunk_slices,
)

TEXTS = st.lists(
    st.text("ab\0 \n\t\x0b\x1c.!é—😀", max_size=40), min_size=1, max_size=5
)


def words_per_text(words):
    flat_words = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    ends = np.cumsum(words.counts())
    return [flat_words[end - count : end] for end, count in zip(ends, words.counts())]


@given(TEXTS)
@settings(deadline=None)
def test_split_at_spaces_matches_reference_and_hashes_consistently(texts):
    words = split_at_spaces(pa.array(["not part of the slice", *texts])[1:])
    assert words_per_text(words) == [split(text) for text in texts]
    flat_words = sum(words_per_text(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_split_at_symbols_matches_regex(texts):
    for keep_symbols, pattern in ((False, "[abé😀]+"), (True, "[abé😀]+|[\0\x1c.!—]+")):
        words = split_at_symbols(pa.array(texts), keep_symbols=keep_symbols)
        assert words_per_text(words) == [re.findall(pattern, text) for text in texts]


def test_chunks_cover_every_text_exactly_once():
    texts = pa.array(["a" * (3 * CHUNK_BYTES), *["b" * 1000] * 3000, ""])
    chunks = list(iter_chunk_slices(texts))
    assert [i for chunk in chunks for i in range(chunk.start, chunk.stop)] == list(
        range(len(texts))
    )
    assert chunks[0] == slice(0, 1) and len(chunks) > 3
