"""Finds the best root-to-leaf paths in reply trees by pointer jumping with self-joins.

Iteration k joins every message to its ancestor 2**k levels up, so a thread of n messages takes
log n iterations and no row ever stores a full path. The upward pass computes the path length and
score of each leaf. The same ancestor pointers, applied from longest to shortest, then enumerate
the messages on the selected paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    row_number,
    struct,
)

from traywise.llm.documents import null_to_empty
from traywise.llm.scratch import ScratchDirectory

# ``tree`` wraps the conversation id in a struct to make the join key null-safe.
_MESSAGE_KEY = ["tree", "message_id"]


def turns_to_linear_trees(turns_df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply trees.

    Each row's parent is the preceding row. Every row becomes a message, including duplicates. Rows
    with a null turn sort last, and rows with the same turn are ordered by role and text.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return normalized_df.withColumn(
        "message_id", row_number().over(turn_window)
    ).selectExpr(
        "conv_id",
        "message_id",
        "message_id - 1 AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages_df: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` paths, or all paths if ``None``.

    ``messages_df`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. A path's score is the mean of its message scores. Ties are broken by longer path,
    then by smaller leaf id. Returns ``conv_id``, ``branch`` (1-based path rank), ``path_score``,
    ``position`` (1 at the root), ``role`` and ``text``. Other columns are ignored.

    A null role or text is treated as empty, a null or NaN score as 0, and a null ``conv_id`` as a
    separate conversation. A message whose parent is null or missing is a root. Rows that share a
    message id are deduplicated, keeping the highest score. Messages with a null id, or with a
    cycle among their ancestors, are excluded.
    """
    with ScratchDirectory(messages_df.sparkSession, "reply-trees") as scratch:
        deduped_df = scratch.write(_deduplicate_messages(messages_df))
        levels = _build_ancestor_levels(deduped_df, scratch)
        leaves_df = _collect_rooted_paths(levels).join(
            deduped_df.select("tree", col("parent_id").alias("message_id")),
            _MESSAGE_KEY,
            "left_anti",
        )
        rank_window = Window.partitionBy("tree").orderBy(
            desc("path_score"), desc("depth"), "message_id"
        )
        ranked_df = leaves_df.withColumn(
            "path_score", col("total") / col("depth")
        ).select(
            *_MESSAGE_KEY,
            row_number().over(rank_window).alias("branch"),
            "path_score",
            col("depth").alias("position"),
        )
        path_nodes_df = scratch.write(
            ranked_df
            if branches is None
            else ranked_df.filter(col("branch") <= branches)
        )
        for level in reversed(range(len(levels) - 1)):
            pointers_df = (
                levels[level].filter("above IS NOT NULL").select(*_MESSAGE_KEY, "above")
            )
            updates = {
                "message_id": col("above"),
                "position": col("position") - 2**level,
            }
            ancestors_df = (
                path_nodes_df.join(pointers_df, _MESSAGE_KEY)
                .withColumns(updates)
                .drop("above")
            )
            path_nodes_df = path_nodes_df.union(scratch.write(ancestors_df))
        return scratch.keep(
            path_nodes_df.join(deduped_df, _MESSAGE_KEY).select(
                "tree.conv_id", "branch", "path_score", "position", "role", "text"
            )
        )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    content = struct(
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        "parent_id",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    valid_df = messages_df.filter("message_id IS NOT NULL")
    grouped = valid_df.groupBy(struct("conv_id").alias("tree"), "message_id")
    return grouped.agg(F.max(content).alias("content")).select(
        *_MESSAGE_KEY, "content.*"
    )


def _build_ancestor_levels(
    messages_df: DataFrame, scratch: ScratchDirectory
) -> list[DataFrame]:
    """Build the ancestor table for each level of pointer jumping.

    Level k holds the ``depth`` and ``total`` score of up to 2**k messages, from each message toward
    the root. ``above`` is the next ancestor beyond that range, or null if the range includes the
    root, in which case the message is omitted from later levels.
    """
    parents_df = messages_df.select("tree", col("message_id").alias("parent_id"))
    base_df = messages_df.join(
        parents_df.withColumn("above", col("parent_id")), parents_df.columns, "left"
    )
    levels = [
        scratch.write(
            base_df.selectExpr(*_MESSAGE_KEY, "above", "1L AS depth", "score AS total")
        )
    ]
    previous_count = None
    while True:
        unresolved_df = levels[-1].filter("above IS NOT NULL")
        unresolved_count = unresolved_df.count()
        # Each iteration resolves at least one message as long as any can still reach a root, so
        # an unchanged count means that all remaining messages lead into cycles.
        if unresolved_count in (0, previous_count):
            return levels
        ancestors_df = _collect_rooted_paths(levels).union(unresolved_df)
        ancestors_df = ancestors_df.toDF(
            "tree", "above", "next_above", "more_depth", "more_total"
        )
        next_level_df = unresolved_df.join(ancestors_df, ["tree", "above"]).selectExpr(
            *_MESSAGE_KEY,
            "next_above AS above",
            "depth + more_depth AS depth",
            "total + more_total AS total",
        )
        levels.append(scratch.write(next_level_df))
        previous_count = unresolved_count


def _collect_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("above IS NULL")
