"""Vectorized word tokenization and hashing directly on Arrow's UTF-8 buffers.

Words are never materialized as Python strings, so a task can process millions of them per second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traywise.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_weight,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    segment_indices,
)
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text that a task processes at a time. Memory usage is roughly 50 times this size.
CHUNK_BYTES = 1 << 20

_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalnum() or byte > b"\x7f" else _SYMBOL
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word spans in a byte buffer of concatenated texts, each with a newline appended."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        prefixes = uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, block_idx = segment_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        byte_offsets = 8 * (block_idx + 1)
        tail_blocks = uint64_windows[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64))
        )
        return hashes


def split_at_spaces(texts: pa.Array) -> WordSpans:
    """Tokenize texts on ASCII whitespace."""
    data, text_offsets = _to_byte_buffer(texts)
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return WordSpans(
        data, text_offsets, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]
    )


def split_at_symbols(texts: pa.Array, keep_symbols: bool) -> WordSpans:
    """Tokenize texts into alphanumeric runs, plus punctuation runs if ``keep_symbols`` is set."""
    data, text_offsets = _to_byte_buffer(texts)
    classes = _BYTE_CLASSES[data]
    # U+2000 to U+203F, the typographic spaces, dashes and quotes, are E2 80 xx in UTF-8.
    lead_byte_idx = np.flatnonzero(data[:-2] == 0xE2)
    classes[lead_byte_idx[data[lead_byte_idx + 1] == 0x80, None] + np.arange(3)] = (
        _SYMBOL
    )
    boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(_SPACE)) != 0)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    token_idx = np.flatnonzero(
        classes[starts] != _SPACE if keep_symbols else classes[starts] == _LETTER
    )
    return WordSpans(data, text_offsets, starts[token_idx], lengths[token_idx])


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about :data:`CHUNK_BYTES` across the given text columns."""
    # Add a fixed per-row memory overhead, which is independent of text length.
    return chunk_by_weight(
        sum(pc.binary_length(texts).to_numpy() for texts in columns) + 256, CHUNK_BYTES
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about :data:`CHUNK_BYTES` in ``columns`` (default ``text``)."""
    for batch in batches:
        for chunk in iter_chunk_slices(*(batch[name] for name in columns or ["text"])):
            yield batch[chunk]


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    data, sizes = from_binary_array(terminated_texts, np.uint8)
    return data, sizes_to_offsets(sizes)
