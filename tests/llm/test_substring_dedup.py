"""Test suffix-tree substring deduplication against a brute-force n-gram lookup."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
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
from traywise.llm.substring_dedup import (
    find_deep_internal_nodes,
    remove_repeated_passages,
)


def brute_force_substring_dedup(rows, ngram_size):
    first_doc_by_ngram, results = {}, {}
    for doc_id, text in sorted_distinct_documents(rows):
        words, removed_indices = split(text), set()
        for i in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + ngram_size]), doc_id)
                != doc_id
            ):
                removed_indices.update(range(i, i + ngram_size))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, remaining_words, len(removed_indices))
    return Counter(results[row] for row in rows)


def test_only_identical_suffixes_share_a_deep_internal_node():
    suffixes = np.array(
        [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [1, 9, 3]], np.uint32
    )
    row_indices, nodes = find_deep_internal_nodes(suffixes)
    assert sorted(row_indices[nodes == node].tolist() for node in set(nodes)) == [
        [0, 3],
        [2, 4],
    ]


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [
        (1, "a b c d . a b c . x y z"),
        (2, " keep\tthis\na b\nc d x y z\n\nand a b  B c d a b c"),
    ]
    first, second = sorted(
        remove_repeated_passages(make_documents_df(spark, rows), 3).collect()
    )
    assert (first.text, first.removed_spans) == (rows[0][1], [])
    assert second.text == " keep\tthis\nand a b  B c d "
    assert [tuple(span) for span in second.removed_spans] == [(2, 9), (15, 18)]


def test_repetitive_long_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(40_000, 2)
    texts = [generate_text(rng.randint(5, 60), n, vocabulary=2) for n in range(60)]
    texts += [
        f"{generate_text(9, 100 + n)} {generate_text(55, 1)}\n{generate_text(n, 200 + n)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(size, size)} {generate_text(20, n)}"
        for size in (12, 13)
        for n in (300 + size, 400 + size)
    ]
    texts += [
        long_text,
        replace_words(long_text, 7, 20_000, 39_990),
        "la " * 500,
        "la " * 13,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]

    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), subtree_suffixes=20
    )
    result_rows = count_result_rows(
        deduplicated_df, "doc_id", "text", "n_removed"
    ).elements()
    actual = Counter(
        (doc_id, tuple(split(text)), n_removed)
        for doc_id, text, n_removed in result_rows
    )
    assert actual == brute_force_substring_dedup(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_input_without_ngrams_is_unchanged(spark, rows):
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert count_result_rows(deduplicated_df, "doc_id", "text", "n_removed") == Counter(
        (*row, 0) for row in rows
    )
