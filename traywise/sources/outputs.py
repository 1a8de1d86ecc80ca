"""Write results as Parquet tables, CSV files and text reports, and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

# Standard CSV escapes quotes by doubling and preserves whitespace. Spark's defaults do neither.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark defaults to nulls first."""
    return [F.asc_nulls_last(name) for name in columns]


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``."""
    _overwrite_writer(df).partitionBy(*partition_by).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a scan of that table."""
    write_partitions(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` as CSV files, globally sorted by store and ``order_by`` in file name order.

    The sort is range-partitioned with a row hash as the tiebreaker, so a skewed store is written
    by several tasks even if all of its rows have the same ``order_by`` values.
    """
    sorted_df = df.orderBy("store_id", *asc_nulls_last(order_by), xxhash64(*df.columns))
    _overwrite_writer(sorted_df).options(**CSV_DIALECT).csv(path)


def write_csv_per_store(df: DataFrame, path: str) -> None:
    """Write ``df``, already sorted by store, to ``store_id=<id>`` folders, preserving row order."""
    _overwrite_writer(df).options(**CSV_DIALECT).partitionBy("store_id").csv(path)


def write_report(text_df: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column as plain text files."""
    _overwrite_writer(text_df).text(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, line_breaks: bool
) -> DataFrame:
    """Read CSV files, failing if a header does not match the schema's columns.

    Set ``line_breaks`` if fields may contain newlines. Such files are not splittable, so each is
    read by a single task.
    """
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    return reader.option("multiLine", line_breaks).schema(schema).csv(path)
