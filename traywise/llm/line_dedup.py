"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

The algorithm is PPJoin (Xiao, Wang, Lin and Yu, 2008). With each line's words sorted from rare to
common, two similar lines must share one of their first few words (prefix filter), be of similar
size (length filter), and have enough words left after the first shared one (positional filter).
A parity bitmap of the words then prunes most false positives before any text is fetched. None of
the filters produces false negatives, and the remaining candidates are verified on the actual words.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from traywise.llm.arrays import (
    count_unique_pairs,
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
    null_to_empty,
    join_texts,
    unpack_results,
    join_results,
)
from traywise.llm.grouping import Batches, split_skewed_groups, aggregate_counters
from traywise.llm.scratch import ScratchDirectory
from traywise.llm.words import rechunk_batches, split_at_spaces
from traywise.operators.distribution import semi_join_skewed, with_column_no_pushdown
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Join and sort key for lines. ``place`` packs the document variant and line number into one long.
_LINE_KEY = ["doc", "place"]
_VARIANT = "int(place >> 32)"
_NUMBER = "int(place & 4294967295)"

# Number of hash bits used to index the word counters. The join is exact under any word order that
# all tasks share, so counter collisions only affect performance.
_COUNTER_HASH_BITS = 22

# A word's frequency is quantized to one byte. The top bit marks words common enough to cause skew.
_COMMON_WORD_THRESHOLD = 128

_MAX_BITMAP_WORDS = 64
_PAIRS_PER_STEP = 1 << 18
_FIRST_QUOTA, _QUOTA_GROWTH = 3, 256

_UNIQUE_LINES_SCHEMA = (
    "doc long, place long, size int, bitmap binary, prefix array<int>"
)
_LINE_SETS_SCHEMA = (
    "set_a long, set_b long, doc long, place long, size int, sketch binary"
)
_POSTINGS_SCHEMA = (
    "cell long, doc long, place long, size int, at int, bitmap binary, "
    "asks boolean, answers boolean, partial boolean"
)
_POSTING_BYTES = 64
_CANDIDATES_SCHEMA = (
    "doc long, place long, other_doc long, other_place long, unfinished boolean"
)


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, *, cell_lines: int = 20_000
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with any
    earlier line, either in the same document or in one with a smaller id.

    Lines are split on line feeds. Words are split on ASCII whitespace and are case-sensitive. Lines
    are compared against the input, so a removed line can still cause later ones to be removed.
    Blank lines are kept.

    Returns ``docs`` with the updated ``text``, ``n_lines`` (excluding blank lines) and ``n_removed``.
    A text with no removed lines is unchanged, even if null. See ``documents`` for null and duplicate
    handling. ``cell_lines`` limits how many lines sharing a word are compared in one task. It does
    not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs)
    with ScratchDirectory(docs.sparkSession, "line-dedup") as scratch:
        word_counts = _count_words(texts)
        unique_lines = scratch.write(
            _deduplicate_word_sets(texts, word_counts, ratio, cell_lines)
        )
        estimated_postings = float(word_counts.sum()) * max(1 - threshold, 0.1)
        cell_bundler = Bundler(
            docs.sparkSession, _POSTINGS_SCHEMA, estimated_postings * _POSTING_BYTES
        )
        duplicates = _find_near_duplicate_lines(
            texts, unique_lines, ratio, cell_lines, cell_bundler, scratch
        )
        retained_lines = unique_lines.select(_LINE_KEY).join(
            duplicates, _LINE_KEY, "left_anti"
        )
        retained_line_numbers = scratch.keep(_collect_line_numbers(retained_lines))
    return _rebuild_texts(join_results(docs, retained_line_numbers))


def _count_words(texts: DataFrame) -> np.ndarray:
    def update_counters(counters: np.ndarray, batches: Batches) -> None:
        for batch in rechunk_batches(batches):
            np.add.at(
                counters, _counter_index(split_at_spaces(batch["text"]).hashes()), 1.0
            )

    return aggregate_counters(
        texts.select("text"), update_counters, 1 << _COUNTER_HASH_BITS
    )


def _deduplicate_word_sets(
    texts: DataFrame, word_counts: np.ndarray, ratio: Fraction, cell_lines: int
) -> DataFrame:
    """Keep the earliest line for each word set, so exact duplicates skip the similarity join."""
    spark = texts.sparkSession
    levels = np.where(word_counts > cell_lines, _COMMON_WORD_THRESHOLD, 0) + np.minimum(
        5 * np.log1p(word_counts), 127
    )
    frequency_levels = spark.sparkContext.broadcast(levels.astype(np.uint8))
    set_bundler = Bundler(spark, _LINE_SETS_SCHEMA, 4 * word_counts.sum())

    def sketch_partition(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            yield set_bundler.pack(
                _keep_first_per_set(_sketch_lines(batch, frequency_levels.value, ratio))
            )

    def deduplicate_bucket(lines: pa.RecordBatch) -> Batches:
        lines = _keep_first_per_set(lines)
        sketches, sizes = from_binary_array(lines["sketch"], np.int32)
        prefix_sizes = _prefix_size(lines["size"].to_numpy().astype(np.int64), ratio)
        in_prefix = _prefix_mask(sizes, prefix_sizes)
        bitmaps = to_binary_array(sketches[~in_prefix], sizes - prefix_sizes)
        lines = lines.select([*_LINE_KEY, "size"]).append_column("bitmap", bitmaps)
        yield lines.append_column(
            "prefix", to_list_array(sketches[in_prefix], prefix_sizes)
        )

    return set_bundler.map_buckets(
        texts.mapInArrow(sketch_partition, BUNDLE_SCHEMA),
        deduplicate_bucket,
        _UNIQUE_LINES_SCHEMA,
    )


def _keep_first_per_set(lines: pa.RecordBatch) -> pa.RecordBatch:
    sorted_lines = lines.sort_by(
        [(name, "ascending") for name in ("set_a", "set_b", *_LINE_KEY)]
    )
    return sorted_lines.take(
        find_runs(*columns_to_numpy(sorted_lines, "set_a", "set_b"))[0]
    )


def _prefix_mask(sizes: np.ndarray, prefix_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the first ``prefix_sizes`` elements of consecutive segments of ``sizes``."""
    segment, position = segment_indices(sizes)
    return position < prefix_sizes[segment]


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _COUNTER_HASH_BITS).view(np.int64)


def _sketch_lines(
    batch: pa.RecordBatch, frequency_levels: np.ndarray, ratio: Fraction
) -> pa.RecordBatch:
    """Compute a 128-bit word-set hash, the set size and a sketch for each non-blank line.

    The sketch is the line's prefix (32 bits per word, negative for common words), then its bitmap.
    """
    words = split_at_spaces(batch["text"])
    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_of_word = segment_ids(
        np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    )
    text_of_line, line_number = segment_indices(
        np.diff(np.searchsorted(line_ends, words.text_offsets))
    )

    codes, vocabulary = factorize(words.hashes())
    frequency_order = np.argsort(
        frequency_levels[_counter_index(vocabulary)].astype(np.uint64) << 56
        | vocabulary >> 8
    )
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    line_of_token, rank, _ = count_unique_pairs(line_of_word, ranks[codes])
    tokens = vocabulary[frequency_order][rank]
    starts, sizes = find_runs(line_of_token)
    line_idx = line_of_token[starts]

    # Use about one bit per word, rounded up to a power of two so wider bitmaps fold onto narrower ones.
    widths = np.clip(2 ** np.ceil(np.log2(sizes / 64)), 1, _MAX_BITMAP_WORDS).astype(
        np.int64
    )
    bits = (tokens >> 32).view(np.int64) & np.repeat(64 * widths - 1, sizes)
    bits += np.repeat(64 * sizes_to_offsets(widths)[:-1], sizes)
    bitmaps = np.packbits(
        np.bincount(bits, minlength=64 * widths.sum()).astype(np.uint8) & 1
    )

    prefix_sizes = _prefix_size(sizes, ratio)
    segment, position = segment_indices(prefix_sizes)
    prefix_tokens = tokens[starts[segment] + position]
    prefixes = (prefix_tokens & 0x7FFFFFFF).astype(np.int32)
    in_prefix = _prefix_mask(prefix_sizes + 2 * widths, prefix_sizes)
    sketches = np.empty(len(in_prefix), np.int32)
    sketches[in_prefix] = np.where(
        frequency_levels[_counter_index(prefix_tokens)] >= _COMMON_WORD_THRESHOLD,
        ~prefixes,
        prefixes,
    )
    sketches[~in_prefix] = bitmaps.view(np.int32)
    doc, variant = (
        column[text_of_line[line_idx]] for column in columns_to_numpy(batch, *DOC_KEY)
    )
    return pa.record_batch(
        {
            "set_a": np.add.reduceat(tokens, starts).view(np.int64),
            "set_b": np.add.reduceat(mix64(tokens), starts).view(np.int64),
            "doc": doc,
            "place": variant.astype(np.int64) << 32 | line_number[line_idx],
            "size": sizes.astype(np.int32),
            "sketch": to_binary_array(sketches, prefix_sizes + 2 * widths),
        }
    )


def _min_match_size(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _prefix_size(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return sizes - _min_match_size(sizes, ratio) + 1


def _find_near_duplicate_lines(
    texts: DataFrame,
    lines: DataFrame,
    ratio: Fraction,
    cell_lines: int,
    cell_bundler: Bundler,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the keys of the lines that are near-duplicates of an earlier line.

    One match is enough to remove a line, so each posting initially generates only a few candidates.
    A cluster of near-duplicates then costs a few pairs per line instead of all pairs. An unmatched
    line that may have more candidates is retried with a larger quota, until every line is resolved.
    """

    def bundle_by_cell(postings: DataFrame, exhaustive: bool) -> DataFrame:
        cells = split_skewed_groups(
            postings, "word", xxhash64(*_LINE_KEY), cell_lines, scratch, exhaustive
        )
        return cell_bundler.pack_table(cells)

    rare_bundles = lines.mapInArrow(
        lambda batches: map(cell_bundler.pack, map(_build_rare_word_postings, batches)),
        BUNDLE_SCHEMA,
    )
    common_postings = _build_postings(lines.filter(array_min("prefix") < 0)).filter(
        "word < 0"
    )
    bundles = rare_bundles.union(
        bundle_by_cell(common_postings.withColumn("asks", lit(True)), exhaustive=False)
    )
    quota, matches = _FIRST_QUOTA, []
    while True:
        generate_candidates = partial(_generate_candidates, ratio=ratio, quota=quota)
        candidates = scratch.write(
            cell_bundler.map_buckets(
                bundles, generate_candidates, _CANDIDATES_SCHEMA
            ).distinct()
        )
        matches.append(
            _verify_candidates(
                texts, candidates.filter("NOT unfinished"), ratio, scratch
            )
        )
        unfinished = candidates.filter("unfinished").select(
            *_LINE_KEY, lit(True).alias("asks")
        )
        unresolved = scratch.write(unfinished.join(matches[-1], _LINE_KEY, "left_anti"))
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches)
        unresolved_words = lines.join(unresolved, _LINE_KEY).select(
            explode("prefix").alias("word")
        )
        retry_postings = semi_join_skewed(
            _build_postings(lines), scratch.write(unresolved_words)
        )
        retry_postings = scratch.write(
            retry_postings.join(unresolved, _LINE_KEY, "left").fillna(False)
        )
        bundles = bundle_by_cell(retry_postings, exhaustive=True)
        quota = quota * _QUOTA_GROWTH


def _build_postings(lines: DataFrame) -> DataFrame:
    """Explode each line into one posting per prefix ``word``, with the word's position in ``at``."""
    return lines.select(
        *_LINE_KEY, "size", "bitmap", posexplode("prefix").alias("at", "word")
    )


def _build_rare_word_postings(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Build postings for words too rare to cause skew (nearly all), with one cell per word."""
    word, sizes = from_list_array(lines["prefix"])
    line_idx, position = (indices[word >= 0] for indices in segment_indices(sizes))
    all_true = np.ones(len(line_idx), bool)
    line_columns = {
        name: lines[name].take(line_idx) for name in (*_LINE_KEY, "size", "bitmap")
    }
    flags = {"asks": all_true, "answers": all_true, "partial": ~all_true}
    return pa.record_batch(
        {"cell": word[word >= 0], "at": position, **line_columns, **flags}
    )


def _generate_candidates(
    postings: pa.RecordBatch, ratio: Fraction, quota: int
) -> Batches:
    """Pair each probe posting (``asks``) with up to ``quota`` earlier lines that pass the filters.

    A posting that may have more candidates also emits a row flagged ``unfinished``.
    """
    cell, doc, place, size, position = columns_to_numpy(
        postings, "cell", *_LINE_KEY, "size", "at"
    )
    is_probe, is_build, is_partial = columns_to_numpy(
        postings, "asks", "answers", "partial"
    )
    size = size.astype(np.int64)
    ratio_sum = ratio.denominator + ratio.numerator
    ratio_diff = ratio.denominator - ratio.numerator
    # The positional filter, solved for the size of the other line.
    max_match_size = (size - position) * ratio_sum // ratio.numerator - size
    bitmaps = _BitmapFilter(postings["bitmap"])

    # Sort each cell's lines by size, so the length filter becomes a range scan.
    cell_key = factorize(cell)[0].astype(np.int64) << 32
    build_idx = np.flatnonzero(is_build)
    # Break ties by bitmap, so a line generates the same candidates for all of its prefix words.
    tiebreaker = (bitmaps.folds >> 56).view(np.int64)
    build_idx = build_idx[np.argsort(((cell_key | size) << 8 | tiebreaker)[build_idx])]
    sorted_keys = (cell_key | size)[build_idx]
    sorted_folds = bitmaps.folds[build_idx]
    cursor = np.searchsorted(sorted_keys, cell_key | _min_match_size(size, ratio))
    stop = np.searchsorted(sorted_keys, cell_key | max_match_size, side="right")
    max_distance = np.minimum(
        (size + max_match_size) * ratio_diff // ratio_sum, 64
    ).astype(np.uint8)

    def make_batch(
        line: np.ndarray, other: np.ndarray, unfinished: bool
    ) -> pa.RecordBatch:
        columns = [
            doc[line],
            place[line],
            doc[other],
            place[other],
            np.full(len(line), unfinished),
        ]
        return pa.record_batch(
            columns, [*_LINE_KEY, "other_doc", "other_place", "unfinished"]
        )

    candidate_counts = np.zeros(len(cell), np.int64)
    active = np.flatnonzero(is_probe & (cursor < stop) & (max_distance > 0))
    while len(active):
        steps = np.minimum(
            stop[active] - cursor[active], max(_PAIRS_PER_STEP // len(active), 8)
        )
        offsets = sizes_to_offsets(steps)
        scan_idx = np.arange(offsets[-1]) + np.repeat(
            cursor[active] - offsets[:-1], steps
        )
        fold_distance = np.bitwise_count(
            sorted_folds[scan_idx] ^ np.repeat(bitmaps.folds[active], steps)
        )
        within_distance = np.flatnonzero(
            fold_distance <= np.repeat(max_distance[active], steps)
        )
        line, other = (
            np.repeat(active, steps)[within_distance],
            build_idx[scan_idx[within_distance]],
        )

        is_earlier = np.where(
            doc[other] == doc[line], place[other] < place[line], doc[other] < doc[line]
        )
        passes_filter = np.flatnonzero(
            is_earlier & (size[line] <= max_match_size[other])
        )
        line, other = line[passes_filter], other[passes_filter]
        # The word sets are deduplicated, so two of the same size differ in at least two words.
        min_distance = np.maximum(
            bitmaps.distance(line, other), 2 * (size[line] == size[other])
        )
        passes_filter = (
            min_distance * ratio_sum <= (size[line] + size[other]) * ratio_diff
        )
        line, other = line[passes_filter], other[passes_filter]

        starts, counts = find_runs(line)
        within_quota = candidate_counts[line] + segment_indices(counts)[1] < quota
        yield make_batch(line[within_quota], other[within_quota], False)
        candidate_counts[line[starts]] += counts
        cursor[active] += steps
        active = active[
            (cursor[active] < stop[active]) & (candidate_counts[active] <= quota)
        ]
    unfinished_idx = np.flatnonzero(is_partial | (candidate_counts > quota))
    yield make_batch(unfinished_idx, unfinished_idx, True)


class _BitmapFilter:
    """Parity bitmaps, where bit i is set if an odd number of a line's words hash to i.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their word sets.
    """

    def __init__(self, column: pa.Array) -> None:
        self.words, self.widths = from_binary_array(column, np.uint64)
        self.starts = sizes_to_offsets(self.widths)[:-1]
        self.folds = np.bitwise_xor.reduceat(self.words, self.starts)

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance, XOR-folding the wider bitmap onto the narrower."""
        distances = np.zeros(len(left), np.int64)
        shape_codes, unique_shapes = factorize(
            self.widths[left] << 32 | self.widths[right]
        )
        for code, shape in enumerate(unique_shapes.tolist()):
            pairs = np.flatnonzero(shape_codes == code)
            widths = divmod(shape, 1 << 32)
            folded = np.zeros((len(pairs), min(widths)), np.uint64)
            for lines, width in zip((left, right), widths):
                for chunk_offsets in np.arange(width).reshape(-1, min(widths)):
                    folded ^= self.words[
                        self.starts[lines[pairs], None] + chunk_offsets
                    ]
            distances[pairs] = np.bitwise_count(folded).sum(axis=1)
        return distances


def _verify_candidates(
    texts: DataFrame, pairs: DataFrame, ratio: Fraction, scratch: ScratchDirectory
) -> DataFrame:
    """Return the keys of the lines that reach the Jaccard threshold with at least one candidate."""
    line_keys = pairs.select(_LINE_KEY).union(pairs.select("other_doc", "other_place"))
    candidate_docs = join_texts(
        texts, _collect_line_numbers(line_keys), 2 * pairs.count()
    )
    lines = with_column_no_pushdown(
        candidate_docs, "lines", split("text", "\n")
    ).selectExpr(
        "doc",
        "inline(transform(numbers, n -> "
        "struct(shiftleft(bigint(variant), 32) | n AS place, lines[n] AS line)))",
    )
    lines = scratch.write(lines.distinct())
    other_lines = lines.toDF("other_doc", "other_place", "other_line")
    line_pairs = pairs.join(other_lines, ["other_doc", "other_place"]).join(
        lines, _LINE_KEY
    )

    def is_similar(line: pa.Scalar, other: pa.Scalar) -> bool:
        words, other_words = (
            set(text.as_buffer().to_pybytes().split()) for text in (line, other)
        )
        overlap = len(words & other_words)
        return (
            overlap * ratio.denominator
            >= (len(words) + len(other_words) - overlap) * ratio.numerator
        )

    def filter_similar(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(_LINE_KEY).filter(
                [*map(is_similar, batch["line"], batch["other_line"])]
            )

    return scratch.write(line_pairs.mapInArrow(filter_similar, "doc long, place long"))


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    by_document = lines.groupBy("doc", expr(_VARIANT).alias("variant"))
    return by_document.agg(collect_set(expr(_NUMBER)).alias("numbers"))


def _rebuild_texts(joined: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the retained lines listed in ``numbers``."""
    joined = with_column_no_pushdown(
        joined, "lines", split(null_to_empty("row.text"), "\n")
    )
    lines = col("lines")
    retained_numbers = coalesce("numbers", array())
    all_numbers = sequence(lit(0), F.size(lines) - 1)
    removed_numbers = F.filter(
        array_except(all_numbers, retained_numbers), lambda n: lines[n].rlike(r"\S")
    )
    joined = joined.withColumn("removed", removed_numbers)
    rebuilt_text = array_join(
        transform(array_except(all_numbers, "removed"), lambda n: lines[n]), "\n"
    )
    return unpack_results(
        joined,
        text=when(F.size("removed") > 0, rebuilt_text).otherwise(col("row.text")),
        n_lines=(F.size(retained_numbers) + F.size("removed")).cast("long"),
        n_removed=F.size("removed").cast("long"),
    )
