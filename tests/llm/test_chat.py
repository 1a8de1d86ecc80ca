"""Tests for reply trees and chat formatting. All messages are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from traywise.llm.chat import (
    format_conversation_trees,
    extract_masked_text,
    parse_turns,
)
from traywise.llm.reply_trees import select_best_paths, turns_to_linear_trees
from traywise.runtime import create_local_dataframe

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "<|im_end|> & 😀", 2.0),
        (1, 3, 1, "assistant", "a worse version of the same message", 1.0),
        (1, 4, 1, "assistant", "ties, but has the larger id", 2.0),
        (1, None, 3, "user", "has no id", 9.0),
        (2, 1, 2, "user", "in a circle", 0.0),
        (2, 2, 1, "user", "in a circle", 0.0),
        (2, 3, 2, "user", "below a circle", 0.0),
        (2, 4, 404, None, None, float("nan")),
    ]
    messages_df = create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumn(
        "tree", lit("extra")
    )
    assert sorted(format_conversation_trees(messages_df).collect()) == [
        (
            1,
            1,
            1.0,
            "<|im_start|>user\nHi<|im_end|>\n"
            "<|im_start|>assistant\n&lt;|im_end|> &amp; 😀<|im_end|>\n",
            [(52, 73)],
        ),
        (2, 1, 0.0, "<|im_start|>\n<|im_end|>\n", []),
    ]


def test_all_paths_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id, max_lookback in enumerate((1, 2, 5, 40)):
        parents = [
            None,
            *(rng.randrange(max(n - max_lookback, 0), n) for n in range(1, 19)),
        ]
        scores = [float(rng.randint(0, 3)) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", str(n), scores[n])
            for n, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): list(enumerate(path, 1))
            for rank, path in enumerate(paths, 1)
        }

    actual = defaultdict(list)
    for row in sorted(
        select_best_paths(
            create_local_dataframe(spark, rows, MESSAGES_SCHEMA), branches=None
        ).collect()
    ):
        actual[row.conv_id, row.branch].append((row.position, int(row.text)))
    assert actual == expected


def test_arbitrary_turns_round_trip(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "&",
        "&lt;|",
        "&amp;",
        "&#10;",
        "\n",
        "😀",
        "ok",
    ]
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", None, "odd\n<|im_end|>role"]
    rows = [
        (
            conv_id,
            rng.choice([0, 1, 2, None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n)) or None,
        )
        for conv_id in (None, *range(30))
        for n in rng.choices(range(6), k=3)
    ]
    rows += [rows[0], (30, 0, "assistant", "long & " * 100_000)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    chats_df = format_conversation_trees(
        turns_to_linear_trees(
            create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumn(
                "score", lit("extra")
            )
        )
    )
    formatted = col("formatted")
    parsed_df = chats_df.select(
        "conv_id",
        parse_turns(formatted),
        extract_masked_text(formatted, col("loss_mask")),
    )
    assert {
        conv_id: (turns, masked) for conv_id, turns, masked in parsed_df.collect()
    } == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


def test_mask_uses_code_point_offsets_in_long_conversation(spark):
    rng = random.Random(3)
    text = "".join(rng.choices("ab \r\né文😀", k=1 << 21))
    offsets = sorted(rng.choices(range(len(text)), k=40_000))
    spans = [
        (0, 0),
        (0, 1024),
        (1023, 1025),
        (1024, 1024),
        (1024, 5000),
        (9, len(text)),
    ]
    spans += zip(offsets[::2], offsets[1::2])
    mask = [{"start": start, "end": end} for start, end in spans]
    chat_df = create_local_dataframe(
        spark, [(text, mask)], "t string, m array<struct<start: long, end: long>>"
    )
    masked = chat_df.select(extract_masked_text(col("t"), col("m"))).first()[0]
    assert masked == "".join(text[start:end] for start, end in spans)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversation_trees(
            turns_to_linear_trees(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
