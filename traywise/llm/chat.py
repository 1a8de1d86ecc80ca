"""Format conversations as ChatML for training, and parse them, using only Spark expressions.

A turn is ``<|im_start|>``, its role, a newline, its text, ``<|im_end|>`` and a newline. Anything
resembling these special tokens in a role or text is escaped, so no message can inject a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from traywise.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (raw, escaped) pairs, applied in order. Escaping the escape character first makes it reversible.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

# Indexing into a UTF-8 string requires a scan from the start. Reading spans from blocks of this
# many code points avoids quadratic time on conversations with many turns.
_BLOCK_CHARS = 1024


def format_conversation_trees(
    messages: DataFrame, max_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format one training example for each of the top ``max_branches`` paths of every reply tree.

    Returns ``conv_id``, ``branch``, ``path_score``, ``formatted`` and ``loss_mask``. The mask lists
    the ``start`` and exclusive ``end``, in code points of ``formatted``, of each text written by
    ``trained_role``. See ``reply_trees.select_best_paths`` for the input schema and handling of
    malformed rows, and ``reply_trees.turns_to_linear_trees`` for flat lists of turns. Empty input
    returns no rows.

    Each path must fit in a single string. This limit does not apply to the tree as a whole.
    """
    path_key = ["conv_id", "branch"]
    turns = select_best_paths(messages, max_branches).select(
        *path_key,
        "path_score",
        "position",
        (col("role") == trained_role).alias("trained"),
        concat(lit(TURN_START), _escape("role", _ROLE_ESCAPES), lit("\n")).alias(
            "head"
        ),
        _escape("text", _TEXT_ESCAPES).alias("body"),
    )
    turn = concat("head", "body", lit(TURN_END))
    cumulative_length = F.sum(F.length(turn)).over(
        Window.partitionBy(*path_key).orderBy("position")
    )
    with_offsets = turns.withColumn("end", cumulative_length - len(TURN_END))
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    span = struct((col("end") - F.length("body")).alias("start"), "end")
    return with_offsets.groupBy(*path_key, "path_score").agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text_length = F.length(turn) - F.length(role) - 1 - len(TURN_END)
        text = substring(turn, F.length(role) + 2, text_length)
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    turns = F.filter(
        split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    return transform(turns, parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""

    def extract_span(blocks: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        length = (span["end"] - span["start"]).cast("int")
        first_block = (start / _BLOCK_CHARS).cast("int")
        offset = start % _BLOCK_CHARS
        span_blocks = F.slice(
            blocks, first_block + 1, ceil((offset + length) / _BLOCK_CHARS).cast("int")
        )
        return _unescape(substring(array_join(span_blocks, ""), offset + 1, length))

    def concat_spans(blocks: Column) -> Column:
        return array_join(
            transform(loss_mask, lambda span: extract_span(blocks, span)), ""
        )

    # Binding the blocks to a lambda argument evaluates the split once instead of once per span.
    blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return transform(array(blocks), concat_spans)[0]


def _escape(text: Column | str, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for raw, escaped in reversed(_ROLE_ESCAPES):
        text = replace(text, lit(escaped), lit(raw))
    return text
