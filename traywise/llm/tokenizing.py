"""Tokenizes documents and splits the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from traywise.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    segment_indices,
    to_binary_array,
)
from traywise.llm.documents import null_to_empty
from traywise.llm.grouping import Batches
from traywise.llm.words import rechunk_batches
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CharEncoding = dict[int, str]

# Number of words whose token ids each Python worker caches, at about 130 bytes per entry.
_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40

# Used to check whether a tokenizer is case-insensitive and encodes words independently of context.
_PROBE_TEXT = "It's  a TEST,\tof 12.5% (or   \n\nso)... CAFÉ! ×? a.b:c? Straße àí\r\n\x0b\x0c End "

_BYTES = [bytes([value]) for value in range(256)]
_NORMALIZED_BYTES = np.frombuffer(
    b"".join(b" " if b.isspace() else b.lower() for b in _BYTES), np.uint8
)
_IS_LETTER = np.array([byte.isalpha() for byte in _BYTES])
_IS_WORD_DELIMITER = np.array([byte in b" .,;:!?#$%&*" for byte in _BYTES])

# The UTF-8 lead byte of the accented Latin-1 letters, and the continuation bytes of the
# multiplication and division signs, which fall in the same range.
_LATIN_LEAD, _TIMES, _DIVIDE = 0xC3, 0x97, 0xB7

_PLAIN_WORD_PATTERN = re.compile(" ?([a-zß-öø-ÿ]+)")


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based index), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text produces
    one piece containing only ``eos_id``. Rows are not deduplicated, so duplicate rows produce
    duplicate pieces, and a null id stays null. Other columns are dropped.

    ``tokenizer_path`` points to a JSON file in the ``tokenizers`` library format. It only needs to
    exist on the machine that submits the job.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_encoding = _infer_char_encoding(tokenizer)
    # Workers reuse broadcast values across tasks, so the word cache persists with the tokenizer.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            ids, token_counts = _encode_texts(
                batch["text"], *broadcast_state.value, char_encoding
            )
            ids = np.insert(ids, np.cumsum(token_counts), eos_id)
            row_idx, piece_idx = segment_indices(token_counts // max_length + 1)
            lengths = np.minimum(
                token_counts[row_idx] + 1 - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    texts_df = docs_df.select(
        docs_df["doc_id"].cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _infer_char_encoding(tokenizer: Tokenizer) -> CharEncoding | None:
    """Map each plain letter to its pre-tokenized form, or return None if texts must be encoded whole."""
    if tokenizer.pre_tokenizer is None:
        return None
    char_encoding = {
        code_point: "".join(
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chr(code_point))
        )
        for code_point in range(256)
        if _PLAIN_WORD_PATTERN.fullmatch(chr(code_point))
    }
    probe_ids, _ = _encode_texts(pa.array([_PROBE_TEXT]), tokenizer, {}, char_encoding)
    return (
        char_encoding
        if probe_ids.tobytes() == _encode_to_ids(_PROBE_TEXT, tokenizer, None)
        else None
    )


def _encode_texts(
    texts: pa.Array,
    tokenizer: Tokenizer,
    cache: dict[bytes, bytes],
    char_encoding: CharEncoding | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text.

    Words repeat throughout a corpus, so calling the tokenizer once per distinct word is several
    times faster than encoding the full texts.
    """
    data, sizes = from_binary_array(texts, np.uint8)
    text_offsets = sizes_to_offsets(sizes)
    is_boundary = np.zeros(len(data) + 1, bool)
    if char_encoding:
        raw_data, data = data, _normalize_bytes(data)
        is_boundary[_find_word_boundaries(data)] = True
        # Added tokens are case-sensitive, and case determines whether a combining accent composes
        # with its letter, so texts containing either are encoded whole from their original bytes.
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        fallback_pattern = "|".join(
            [r"[\x{300}-\x{36f}]", *(rf"(?i:\Q{token}\E)" for token in added_tokens)]
        )
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, fallback_pattern)
        ):
            text_slice = slice(text_offsets[text_idx], text_offsets[text_idx + 1])
            data[text_slice], is_boundary[text_slice] = raw_data[text_slice], False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded_words = pa.array(
        _encode_words_cached(distinct_words, tokenizer, cache, char_encoding),
        pa.large_binary(),
    )
    ids, token_counts = from_binary_array(encoded_words.take(words.indices), np.uint32)
    return ids, np.diff(
        sizes_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)]
    )


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase the Latin-1 letters in UTF-8 data and replace ASCII whitespace with spaces."""
    normalized = _NORMALIZED_BYTES.take(data)
    continuation_idx = np.flatnonzero(data[:-1] == _LATIN_LEAD) + 1
    normalized[
        continuation_idx[
            (data[continuation_idx] < 0x9F) & (data[continuation_idx] != _TIMES)
        ]
    ] += 0x20
    return normalized


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and of punctuation that follows a letter."""
    positions = np.flatnonzero(_IS_WORD_DELIMITER.take(data[2:])) + 2
    prev_bytes = data[positions - 1]
    follows_accented_letter = (
        (data[positions - 2] == _LATIN_LEAD)
        & (prev_bytes != _TIMES)
        & (prev_bytes != _DIVIDE)
    )
    return positions[
        (data[positions] == ord(" ")) | _IS_LETTER[prev_bytes] | follows_accented_letter
    ]


def _encode_words_cached(
    words: list[bytes],
    tokenizer: Tokenizer,
    cache: dict[bytes, bytes],
    char_encoding: CharEncoding | None,
) -> list[bytes]:
    if len(cache) > _WORD_CACHE_SIZE:
        cache.clear()
    encoded_words = list(map(cache.get, words))
    for i in [i for i, ids in enumerate(encoded_words) if ids is None]:
        word = words[i]
        encoded_words[i] = _encode_to_ids(
            word.decode(errors="replace"), tokenizer, char_encoding
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = encoded_words[i]
    return encoded_words


def _encode_to_ids(
    text: str, tokenizer: Tokenizer, char_encoding: CharEncoding | None
) -> bytes:
    """Encode ``text`` as packed token ids.

    Plain words skip normalization and pre-tokenization, which dominate the tokenizer's runtime.
    """
    if char_encoding and (word_match := _PLAIN_WORD_PATTERN.fullmatch(text)):
        ids = [
            token.id
            for token in tokenizer.model.tokenize(
                word_match[1].translate(char_encoding)
            )
        ]
    else:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
    return array("I", ids).tobytes()
