"""Human-readable per-store summaries: previews, correlations, date coverage and text reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    format_string,
    lag,
    lit,
    min_by,
    reverse,
    row_number,
    struct,
    when,
)

from traywise.functions.numbers import correlation
from traywise.operators.distribution import rebalance_by_keys

PREVIEW_ROWS = 10
CORRELATION_DECIMALS = 3


def top_n_per_group(
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    limit: int = PREVIEW_ROWS,
    per: Sequence[str] = ("store_id",),
) -> DataFrame:
    """Return the first ``limit`` rows of each group, sorted by ``order`` with nulls last.

    Each task applies the limit before the shuffle.
    """
    window = Window.partitionBy(*per).orderBy(*map(asc_nulls_last, order))
    ranked_df = df.withColumn("line_no", row_number().over(window))
    return ranked_df.filter(col("line_no") <= limit).select(*per, "line_no", *columns)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each store's correlation matrix in long format, excluding nulls pairwise."""
    index_pairs = lit(
        [list(pair) for pair in combinations_with_replacement(range(len(columns)), 2)]
    )
    pair, values = col("pair"), col("values")
    x, y = values[pair[0]], values[pair[1]]
    upper_triangle_df = (
        rebalance_by_keys(
            df.select("store_id", array(*columns).alias("values")), "store_id"
        )
        .withColumn("pair", explode(index_pairs))
        .withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy("store_id", "pair")
        .agg(
            count("x").alias("n_pairs"),
            F.round(correlation("x", "y"), CORRELATION_DECIMALS).alias("correlation"),
        )
    )
    column_names = lit(list(columns))
    symmetric_pairs = array_distinct(array(pair, reverse(pair)))
    return upper_triangle_df.withColumn("pair", explode(symmetric_pairs)).select(
        "store_id",
        column_names[pair[0]].alias("column_a"),
        column_names[pair[1]].alias("column_b"),
        "n_pairs",
        "correlation",
    )


def summarize_coverage(daily_df: DataFrame) -> DataFrame:
    """Summarize each store's date range, gaps and non-null counts, given one row per store and day."""
    business_date = col("business_date")
    expected_date = date_add(
        lag(business_date).over(Window.partitionBy("store_id").orderBy(business_date)),
        1,
    )
    gaps_df = daily_df.withColumn("expected", expected_date).withColumn(
        "gap", coalesce(datediff(business_date, "expected"), lit(0)).cast("bigint")
    )
    longest_then_earliest = when(col("gap") > 0, struct(-col("gap"), business_date))
    return gaps_df.groupBy("store_id").agg(
        count("*").alias("n_days"),
        F.min(business_date).alias("first_date"),
        F.max(business_date).alias("last_date"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").alias("longest_gap"),
        min_by("expected", longest_then_earliest).alias("gap_start"),
        count("total_sales").alias("sales_days"),
        count("bread_total_projection").alias("planned_days"),
    )


def format_as_paragraphs(summary: DataFrame) -> DataFrame:
    """Format a summary as one text paragraph per store, showing doubles to two decimal places."""
    lines = [format_string("Store %d", "store_id")]
    for name, data_type in summary.drop("store_id").dtypes:
        formatted_value = format_string("%.2f" if data_type == "double" else "%s", name)
        display_value = when(col(name).isNull(), "n/a").otherwise(formatted_value)
        lines.append(concat(lit(f"  {_format_column_label(name)}: "), display_value))
    return summary.orderBy("store_id").select(
        concat_ws("\n", *lines, lit("")).alias("text")
    )


def _format_column_label(column: str) -> str:
    replacements = {"avg": "average", "usd": "($)"}
    return " ".join(
        replacements.get(word, word) for word in column.split("_")
    ).capitalize()
