"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sorted_distinct_documents,
    make_edge_case_rows,
    generate_text,
    split,
    count_result_rows,
)
from traywise.llm.line_dedup import remove_repeated_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force_line_dedup(rows, threshold):
    min_jaccard = Fraction(str(threshold))
    seen = []
    results = {}
    for doc_id, text in sorted_distinct_documents(rows):
        kept_lines, n_removed, n_lines = [], 0, 0
        for line in (text or "").split("\n"):
            tokens = set(split(line))
            if tokens and any(
                len(tokens & other) >= min_jaccard * len(tokens | other)
                for other in seen
            ):
                n_removed += 1
            else:
                kept_lines.append(line)
            n_lines += bool(tokens)
            seen.append(tokens)
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines) if n_removed else text,
            n_lines,
            n_removed,
        )
    return Counter(results[row] for row in rows)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d\n\nd c b a a\nA B C D"),
        (2, "a b c d e\na b c"),
        (3, "a b c d e f\r\n\r\nlast"),
    ]
    assert count_result_rows(
        remove_repeated_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == Counter(
        [(1, "a b c d\n\nA B C D", 3, 1), (2, "a b c", 2, 1), (3, "\r\nlast", 2, 1)]
    )


@pytest.mark.parametrize("threshold, cell_lines", [(0.8, 20_000), (0.55, 15)])
def test_high_overlap_long_and_edge_case_lines_match_brute_force(
    spark, threshold, cell_lines
):
    rng = random.Random(threshold)
    high_overlap_lines = [
        generate_text(rng.randint(1, 25), rng.random(), vocabulary=22)
        for _ in range(400)
    ]
    variant_lines = [
        replace_words(
            generate_text(20, 1), *rng.sample(range(20), n % 5), mark=f"v{n}_"
        )
        for n in range(80)
    ]
    bitmap_boundary_lines = [
        generate_text(size, 2) for size in (50, 63, 66, 110, 126, 135, 170)
    ]
    lines = high_overlap_lines + variant_lines + bitmap_boundary_lines
    rng.shuffle(lines)
    long_line = generate_text(6000, 3)
    rows = [(n, "\n".join(lines[n::60])) for n in range(60)] + make_edge_case_rows()
    rows += [
        (70, long_line),
        (71, replace_words(long_line, *range(600))),
        (72, replace_words(long_line, *range(4000, 6000))),
    ]

    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), threshold, cell_lines=cell_lines
    )
    expected = brute_force_line_dedup(rows, threshold)
    assert 50 < sum(row[3] for row in expected) < sum(row[2] for row in expected) - 50
    assert count_result_rows(deduped_df, *RESULT_COLUMNS) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert count_result_rows(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        rows, 0.8
    )
