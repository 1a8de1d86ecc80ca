"""Tests for SimHash, the Hamming index and benchmark decontamination. All items are synthetic."""

from __future__ import annotations

import io
import math
import random
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    count_result_rows,
    words,
)
from traywise.llm.decontamination import drop_contaminated, find_contamination
from traywise.llm.simhash import (
    MAX_WINDOW_WORDS,
    with_simhash,
    join_within_hamming_radius,
)
from traywise.runtime import create_local_dataframe


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def make_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, [(*item, 0) for item in items], "item_id long, text string, size int"
    )


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(1)
    windows = [
        [rng.getrandbits(64) for _ in range(n + 1)] for n in range(MAX_WINDOW_WORDS)
    ]
    rows = [
        (n, [to_signed_int64(bits) for bits in window])
        for n, window in enumerate(windows)
    ]
    actual = dict(
        with_simhash(
            create_local_dataframe(spark, rows, "n int, w array<long>"), "w"
        ).collect()
    )
    for n, window in enumerate(windows):
        set_bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window) > len(window)
        ]
        assert actual[n] == to_signed_int64(sum(1 << bit for bit in set_bits))


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_hamming_join_returns_exactly_the_rows_within_radius(spark, radius):
    rng = random.Random(radius)
    target = rng.getrandbits(64)
    evenly_spread_masks = [
        sum(1 << (16 * (n % 4) + n // 4) for n in range(count)) for count in range(12)
    ]
    masks = evenly_spread_masks + [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(300)
    ]
    probes = [(n, to_signed_int64(target ^ mask)) for n, mask in enumerate(masks)]
    matches_df = join_within_hamming_radius(
        create_local_dataframe(spark, probes, "n int, fingerprint long"),
        create_local_dataframe(spark, [(to_signed_int64(target),)], "fingerprint long"),
        lit(0),
        radius,
    )
    assert {row.n for row in matches_df.collect()} == {
        n for n, m in enumerate(masks) if m.bit_count() <= radius
    }


def test_hamming_join_deduplicates_fingerprints_and_returns_all_matching_rows(spark):
    rows = [(n, n % 2, 0b111) for n in range(6)]
    indexed_df = create_local_dataframe(
        spark, rows, "item int, size int, fingerprint long"
    )
    probes_df = create_local_dataframe(spark, [(1, 0)], "size int, fingerprint long")
    matches_df = join_within_hamming_radius(probes_df, indexed_df, col("size"), 7)
    assert Counter(matches_df.select("item", "distance").collect()) == {
        (1, 3): 3,
        (3, 3): 3,
        (5, 3): 3,
    }
    with redirect_stdout(io.StringIO()) as plan:
        matches_df.explain()
    assert "collect_set(fingerprint" in plan.getvalue()


def test_detects_exact_truncated_and_edited_items(spark):
    items = {size: generate_text(size, size) for size in (*range(1, 62), 400)}
    rows = [
        (
            size,
            f"{generate_text(size % 9, 500 + size)} {item} {generate_text(size % 4, 600 + size)}",
        )
        for size, item in items.items()
    ]
    expected = {size: ([size], 1.0) for size in items}
    cases = [
        (items[30].upper().replace(" ", ",\n"), [30], 1.0),
        (
            f"{items[20]} {generate_text(30_000, 700, vocabulary=50)} {items[40]}",
            [20, 40],
            1.0,
        ),
        (" ".join(items[54].split()[10:]), [54], 0.8),
        (" ".join(items[54].split()[11:]), [], 0.0),
        (replace_words(items[54], 27), [54], 0.9),
        (replace_words(items[400], 50, 200, 350), [400], 381 / 396),
        (" ".join(reversed(items[50].split())), [], 0.0),
    ]
    for doc_id, (text, *expected_match) in enumerate(cases, start=1000):
        rows.append((doc_id, text))
        expected[doc_id] = tuple(expected_match)

    edge_case_items = [(20, items[20]), (900, None), (901, " ?! ")]
    result_df = find_contamination(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_benchmark_df(spark, [*items.items(), *edge_case_items]),
    )
    assert count_result_rows(result_df, "doc_id", "text") == Counter(
        rows + make_edge_case_rows()
    )
    for row in result_df.collect():
        item_ids, similarity = expected.get(row.doc_id, ([], 0.0))
        assert (row.contaminated, row.item_ids) == (
            bool(item_ids),
            item_ids,
        ), row.doc_id
        assert row.similarity == pytest.approx(similarity)


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def brute_force_similarity(doc_tokens, item_tokens, weights):
    """Return the item's maximum weighted shingle containment over all windows of the document."""
    item_shingles = shingles(item_tokens)
    window_size = len(item_tokens) + 2 * math.ceil(len(item_tokens) / 4)
    overlaps = (
        item_shingles & shingles(doc_tokens[i : i + window_size])
        for i in range(len(doc_tokens))
    )
    return max(sum(map(weights.get, overlap)) for overlap in overlaps) / sum(
        map(weights.get, item_shingles)
    )


@pytest.mark.parametrize("shared_words", [0, 12])
def test_edited_item_detection_matches_brute_force(spark, shared_words):
    items = [words(shared_words, 999) + words(14 + n % 50, n) for n in range(150)]
    doc_freqs = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.log1p(len(items) / count) for shingle, count in doc_freqs.items()
    }
    rows, expected = [], {}
    # Generate synthetic corrupted copies with evenly spaced edits, which alter most windows.
    for item_id, item in enumerate(items):
        for num_edits, num_removed, num_added in [
            (1, 0, 3),
            (1, 1, 1),
            (1, 1, 0),
            (2, 0, 2),
            (2, 1, 1),
        ]:
            edited_item = list(item)
            for edit in range(num_edits, 0, -1):
                pos = len(item) * edit // (num_edits + 1)
                edited_item[pos : pos + num_removed] = [
                    f"x{len(rows)}x{edit}x{n}" for n in range(num_added)
                ]
            doc_tokens = (
                words(len(rows) % 11, 1000 + len(rows))
                + edited_item
                + words(5, 5000 + len(rows))
            )
            if (
                similarity := brute_force_similarity(doc_tokens, item, weights)
            ) >= 0.8 - 1e-9:
                expected[len(rows), item_id] = similarity
            rows.append((len(rows), " ".join(doc_tokens)))

    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_rows = find_contamination(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    actual = {
        (row.doc_id, item_id): row.similarity
        for row in result_rows
        for item_id in row.item_ids
    }
    assert 300 < len(expected) < len(rows)
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)


def test_downweights_shared_instruction_with_sharded_index(spark):
    instruction = generate_text(40, 1)
    items = [(n or None, f"{instruction} {generate_text(6, 10 + n)}") for n in range(8)]
    rows = [(1, instruction), (2, items[3][1].rsplit(" ", 1)[0]), (3, items[0][1])]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        max_index_rows=7000,
    )
    instruction_weight = 36 * math.log(2)
    unique_weight = math.log(9)
    assert sorted(
        result_df.select("doc_id", "contaminated", "item_ids", "similarity").collect()
    ) == [
        (1, False, [], 0.0),
        (
            2,
            True,
            [3],
            pytest.approx(
                (instruction_weight + 5 * unique_weight)
                / (instruction_weight + 6 * unique_weight)
            ),
        ),
        (3, True, [], pytest.approx(1.0)),
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c")]), (make_edge_case_rows(), [])]
)
def test_drops_no_rows_when_either_input_is_empty(spark, rows, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert count_result_rows(clean_df, "doc_id", "text") == Counter(rows)
