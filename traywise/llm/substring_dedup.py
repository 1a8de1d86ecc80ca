"""Removes passages that also occur in an earlier document, using prefix-partitioned suffix trees.

The word-level suffix tree of a corpus is too large for one machine, but it can be partitioned by
prefix, as in ERA (Mansour et al., 2011). A prefix is extended until few enough suffixes start with
it, so a frequent word like "the" is split further while a rare word is not. Spark shuffles the
suffixes by prefix, and a task builds each subtree top-down. An internal node at the depth of the
minimum passage length is a repeat, and repeats at consecutive word positions are merged into
maximal spans.

Most suffixes become leaves well before that depth. A first pass filters out those that are
guaranteed to, so their words are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from traywise.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    from_binary_array,
    from_list_array,
    mix64,
    columns_to_numpy,
    sizes_to_offsets,
    segment_ids,
    segment_indices,
    find_runs,
    to_binary_array,
    to_list_array,
)
from traywise.llm.bundles import BUNDLE_SCHEMA, Bundler
from traywise.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    unpack_results,
    join_results,
)
from traywise.llm.grouping import Batches, aggregate_counters
from traywise.llm.scratch import ScratchDirectory
from traywise.llm.words import rechunk_batches, ngram_hashes, split_at_spaces
from traywise.operators.distribution import with_column_no_pushdown
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of hash bits used to index the prefix counters. A collision can only overestimate a
# prefix's frequency, which at worst extends the prefix further than necessary.
_COUNTER_BITS = 20

_ANCHOR_SCHEMA = "anchor long, doc long, windows long, known boolean"
_SEGMENT_SCHEMA = "doc long, variant int, start int, symbols binary"
_SUFFIX_SCHEMA = "prefix int, doc long, variant int, start int, symbols binary"
_REPEAT_SCHEMA = "doc long, variant int, start int"
_SUFFIX_OVERHEAD_BYTES = 24


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = 13, *, subtree_suffixes: int = 50_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 32-bit hash, without normalization.
    Duplicates are detected on the original input. Passages repeated only within a single document
    are kept.

    Returns ``docs_df`` with the updated ``text``, ``removed_spans`` (``start`` and exclusive
    ``end``, as word offsets) and ``n_removed`` (word count). Each word is removed together with its
    trailing whitespace. A text with nothing to remove is unchanged, even if null. See
    ``documents`` for the handling of edge-case rows. ``subtree_suffixes`` is the target maximum
    number of suffixes per prefix group. It does not affect the result.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts_df = select_keyed_texts(docs_df)
    spark = docs_df.sparkSession
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    with ScratchDirectory(spark, "substring-dedup") as scratch:
        segments_df = _find_candidate_segments(texts_df, text_bytes, min_words, scratch)
        prefix_counts = _count_prefixes(segments_df, min_words)
        is_oversized = spark.sparkContext.broadcast(prefix_counts > subtree_suffixes)

        # Build the subtrees in waves so that no single shuffle is much larger than the corpus.
        n_suffixes = float(prefix_counts.sum()) / min_words
        suffix_bytes = n_suffixes * (4 * min_words + _SUFFIX_OVERHEAD_BYTES)
        waves = ceil(min(suffix_bytes / (2 * text_bytes), min_words / 2)) or 1
        prefix_bundler = Bundler(spark, _SUFFIX_SCHEMA, suffix_bytes / waves)
        doc_bundler = Bundler(
            spark, _REPEAT_SCHEMA, n_suffixes * _SUFFIX_OVERHEAD_BYTES
        )

        def find_bucket_repeats(bucket: pa.RecordBatch) -> Batches:
            yield doc_bundler.pack(_find_repeats_in_subtrees(bucket, min_words))

        def find_wave_repeats(wave: int) -> DataFrame:
            partition_fn = partial(
                _partition_suffixes,
                depth=min_words,
                crowded=is_oversized,
                wave=wave,
                waves=waves,
            )
            suffixes_df = segments_df.mapInArrow(
                lambda batches: map(prefix_bundler.pack, partition_fn(batches)),
                BUNDLE_SCHEMA,
            )
            return scratch.write(
                prefix_bundler.map_buckets(
                    suffixes_df, find_bucket_repeats, BUNDLE_SCHEMA
                )
            )

        repeats_df = reduce(DataFrame.union, map(find_wave_repeats, range(waves)))
        spans_schema = (
            "doc long, variant int, spans array<struct<start: int, end: int>>"
        )
        merge_fn = partial(_merge_repeated_spans, depth=min_words)
        spans_df = scratch.keep(
            doc_bundler.map_buckets(repeats_df, merge_fn, spans_schema)
        )
    return _remove_spans(join_results(docs_df, spans_df))


def find_deep_internal_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of ``suffixes`` (one per row) and find the internal nodes at its last level.

    Each column is one level, which splits every node by the next symbol. A child with a single
    suffix is a leaf and is not expanded further. Returns the indices of the rows under the last
    level's internal nodes, and the node id of each.
    """
    rows = np.arange(len(suffixes))
    node_ids = np.zeros(len(suffixes), np.int32)
    for symbols in suffixes.T:
        node_ids, _ = factorize(node_ids.astype(np.int64) << 32 | symbols[rows])
        internal_idx = np.flatnonzero(np.bincount(node_ids)[node_ids] > 1)
        rows = rows[internal_idx]
        node_ids = node_ids[internal_idx]
    return rows, node_ids


def _has_earlier_duplicate(suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share a last-level node with one from an earlier document."""
    rows, node_ids = find_deep_internal_nodes(suffixes)
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, node_ids, doc_ids[rows])
    is_duplicate = np.zeros(len(doc_ids), bool)
    is_duplicate[rows] = doc_ids[rows] > min_doc_ids[node_ids]
    return is_duplicate


def _find_candidate_segments(
    texts_df: DataFrame, text_bytes: int, depth: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the text segments, as word hashes, that cover every suffix that may reach ``depth``.

    A window's anchor is its minimizer: the n-gram of half the window length with the smallest hash.
    Equal windows have equal anchors, so a window with a unique anchor is a leaf. Adjacent windows
    usually share an anchor, which results in about one row per four words.
    """
    anchor_bundler = Bundler(
        texts_df.sparkSession, _ANCHOR_SCHEMA, 16 * text_bytes / depth
    )
    doc_bundler = Bundler(
        texts_df.sparkSession, "doc long, windows long", 4 * text_bytes / depth
    )

    def pack_anchors(batches: Batches) -> Batches:
        return map(anchor_bundler.pack, _extract_anchors(batches, depth))

    def filter_repeated_anchors(bucket: pa.RecordBatch) -> Batches:
        anchors, is_known_repeat = columns_to_numpy(bucket, "anchor", "known")
        codes, _ = factorize(anchors)
        yield doc_bundler.pack(
            bucket.filter(is_known_repeat | (np.bincount(codes)[codes] > 1))
        )

    def group_windows_by_doc(bucket: pa.RecordBatch) -> Batches:
        doc_ids, windows = columns_to_numpy(bucket.sort_by("doc"), "doc", "windows")
        starts, sizes = find_runs(doc_ids)
        yield pa.record_batch(
            {"doc": doc_ids[starts], "windows": to_list_array(windows, sizes)}
        )

    # An anchor's shuffle key depends on its batch, so a retried task must see the same batches.
    anchors_df = texts_df.sortWithinPartitions(DOC_KEY).mapInArrow(
        pack_anchors, BUNDLE_SCHEMA
    )
    candidates_df = anchor_bundler.map_buckets(
        anchors_df, filter_repeated_anchors, BUNDLE_SCHEMA
    )
    candidates_df = doc_bundler.map_buckets(
        candidates_df, group_windows_by_doc, "doc long, windows array<long>"
    )
    candidates_df = scratch.write(
        candidates_df.withColumn("windows", array_distinct("windows"))
    )
    segments_df = texts_df.join(candidates_df, "doc").mapInArrow(
        partial(_build_segments, depth=depth), _SEGMENT_SCHEMA
    )
    return scratch.write(segments_df.distinct(), replacing=candidates_df)


def _extract_anchors(batches: Batches, depth: int) -> Batches:
    """Emit one row per run of windows sharing an anchor. ``windows`` packs the run's start and size."""
    ngram_size = max(depth // 2, 1)
    for batch in rechunk_batches(batches):
        words = split_at_spaces(batch["text"])
        word_counts = words.counts()
        hashes = ngram_hashes(words.hashes(), ngram_size)
        min_hashes = hashes.copy()
        for shift in range(1, depth - ngram_size + 1):
            np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        text_idx, window_idx = segment_indices(np.maximum(word_counts - depth + 1, 0))
        min_hashes = min_hashes[sizes_to_offsets(word_counts)[text_idx] + window_idx]
        starts, sizes = find_runs(text_idx, min_hashes)
        anchors = min_hashes[starts]
        doc_ids = batch["doc"].to_numpy()[text_idx[starts]]

        # An anchor repeated within this batch is already a known repeat. Only its first row needs
        # the real key to match other batches. The rest are salted to avoid skew on common phrases.
        codes, _ = factorize(anchors)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        salted_anchors = mix64(
            anchors + doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + starts.view(np.uint64)
        )
        yield pa.record_batch(
            {
                "anchor": np.where(is_first, anchors, salted_anchors).view(np.int64),
                "doc": doc_ids,
                "windows": window_idx[starts] << 32 | sizes,
                "known": np.bincount(codes)[codes] > 1,
            }
        )


def _build_segments(batches: Batches, depth: int) -> Batches:
    """Merge each text's consecutive candidate windows into segments and emit their word hashes."""
    for batch in rechunk_batches(batches):
        words = split_at_spaces(batch["text"])
        word_counts = words.counts()
        text_offsets = sizes_to_offsets(word_counts)
        packed_runs, runs_per_text = from_list_array(batch["windows"])
        run_idx, offsets = segment_indices(packed_runs & 0xFFFFFFFF)
        text_idx, window_idx = (
            segment_ids(runs_per_text)[run_idx],
            (packed_runs >> 32)[run_idx] + offsets,
        )
        # Texts with the same id share their candidates, so a window may be out of bounds.
        in_bounds = window_idx + depth <= word_counts[text_idx]
        is_candidate = np.zeros(len(words.starts), bool)
        is_candidate[(text_offsets[text_idx] + window_idx)[in_bounds]] = True

        positions = np.flatnonzero(is_candidate)
        text_idx = segment_ids(word_counts)[positions]
        starts, sizes = find_runs(text_idx, positions - np.arange(len(positions)))
        first_word_idx, text_idx, sizes = (
            positions[starts],
            text_idx[starts],
            sizes + depth - 1,
        )
        segment_idx, offsets = segment_indices(sizes)
        word_idx = first_word_idx[segment_idx] + offsets
        hashes = words._replace(
            starts=words.starts[word_idx], lengths=words.lengths[word_idx]
        ).hashes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_idx) for name in DOC_KEY},
                "start": (first_word_idx - text_offsets[text_idx]).astype(np.int32),
                "symbols": to_binary_array(hashes.astype(np.uint32), sizes),
            }
        )


def _extract_suffixes(
    segments: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's segment index, offset within the segment, and first ``depth`` symbols."""
    symbols, sizes = from_binary_array(segments["symbols"], np.uint32)
    segment_idx, offsets = segment_indices(sizes - depth + 1)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, depth)
    return segment_idx, offsets, windows[sizes_to_offsets(sizes)[segment_idx] + offsets]


def _iter_prefix_hashes(
    suffixes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and counter index of each suffix's prefix, for lengths 1, 2 and so on."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for symbols in suffixes.T:
        hashes = mix64(hashes + GOLDEN_RATIO_64 + symbols)
        yield hashes, (hashes >> 64 - _COUNTER_BITS).view(np.int64)


def _count_prefixes(segments_df: DataFrame, depth: int) -> np.ndarray:
    """Count the suffixes' prefixes of every length in an array of hash-indexed counters."""

    def update_counters(counters: np.ndarray, batches: Batches) -> None:
        for batch in rechunk_batches(batches, "symbols"):
            for _, counter_idx in _iter_prefix_hashes(
                _extract_suffixes(batch, depth)[2]
            ):
                np.add.at(counters, counter_idx, 1.0)

    return aggregate_counters(
        segments_df.select("symbols"), update_counters, 1 << _COUNTER_BITS
    )


def _partition_suffixes(
    batches: Batches, depth: int, crowded: Broadcast, wave: int, waves: int
) -> Batches:
    """Emit this wave's suffixes, each keyed by its shortest prefix not flagged in ``crowded``.

    Copies of the same passage share every prefix, so extending the prefix cannot split them. To
    avoid skew, each batch first builds a local tree. Suffixes already identified as duplicates are
    emitted without their symbols and with a salted key that spreads them across all tasks.
    """
    for batch in rechunk_batches(batches, "symbols"):
        segment_idx, offsets, suffixes = _extract_suffixes(batch, depth)
        prefixes = np.zeros(len(offsets), np.uint64)
        needs_extension = np.ones(len(offsets), bool)
        for hashes, counter_idx in _iter_prefix_hashes(suffixes):
            np.copyto(prefixes, hashes, where=needs_extension)
            needs_extension &= crowded.value[counter_idx]
            if not needs_extension.any():
                break
        wave_rows = np.flatnonzero(prefixes % np.uint64(waves) == wave)
        segment_idx, offsets, suffixes, prefixes = (
            segment_idx[wave_rows],
            offsets[wave_rows],
            suffixes[wave_rows],
            prefixes[wave_rows],
        )
        doc_ids, variants, segment_starts = (
            column[segment_idx] for column in columns_to_numpy(batch, *DOC_KEY, "start")
        )
        is_duplicate = _has_earlier_duplicate(suffixes, doc_ids)
        yield pa.record_batch(
            {
                "prefix": np.where(
                    is_duplicate, doc_ids + wave_rows, prefixes.view(np.int64)
                ).astype(np.int32),
                "doc": doc_ids,
                "variant": variants,
                "start": (segment_starts + offsets).astype(np.int32),
                "symbols": to_binary_array(
                    suffixes[~is_duplicate], np.where(is_duplicate, 0, depth)
                ),
            }
        )


def _find_repeats_in_subtrees(suffixes: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    symbols, sizes = from_binary_array(suffixes["symbols"], np.uint32)
    is_duplicate = sizes == 0
    unresolved_rows = np.flatnonzero(sizes)
    doc_ids = suffixes["doc"].to_numpy()[unresolved_rows]
    is_duplicate[unresolved_rows] = _has_earlier_duplicate(
        symbols.reshape(-1, depth), doc_ids
    )
    return suffixes.select([*DOC_KEY, "start"]).filter(is_duplicate)


def _merge_repeated_spans(repeats: pa.RecordBatch, depth: int) -> Batches:
    """Merge each document's overlapping or adjacent repeated windows into spans."""
    sorted_repeats = repeats.sort_by(
        [(name, "ascending") for name in (*DOC_KEY, "start")]
    )
    doc_ids, variants, starts = columns_to_numpy(sorted_repeats, *DOC_KEY, "start")
    first_rows, window_counts = find_runs(
        doc_ids, variants, np.cumsum(np.diff(starts, prepend=0) > depth)
    )
    ends = starts[first_rows + window_counts - 1] + depth
    spans = pa.StructArray.from_arrays([starts[first_rows], ends], ["start", "end"])
    first_spans, span_counts = find_runs(doc_ids[first_rows], variants[first_rows])
    yield sorted_repeats.select(DOC_KEY).take(first_rows[first_spans]).append_column(
        "spans", to_list_array(spans, span_counts)
    )


def _remove_spans(joined_df: DataFrame) -> DataFrame:
    text = col("row.text")
    spans = col("spans")
    words = col("words")
    words_expr = when(spans.isNotNull(), regexp_extract_all(text, lit(r"\S+\s*"), 0))
    retained_parts = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size(words)),
        lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
    )
    deduped_text = concat(
        regexp_extract(text, r"^\s*", 0), array_join(retained_parts, "")
    )
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpack_results(
        with_column_no_pushdown(joined_df, "words", words_expr),
        text=when(spans.isNotNull(), deduped_text).otherwise(text),
        removed_spans=coalesce(spans, array()),
        n_removed=coalesce(n_removed, lit(0)).cast("long"),
    )
