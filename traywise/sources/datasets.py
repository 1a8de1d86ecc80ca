"""Read datasets by path: another job's output, a feed, or a single store's well-formed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from traywise.functions.numbers import parse_whole_number
from traywise.functions.text import trimmed
from traywise.sources import paths
from traywise.sources.csv_files import DAILY_SALES_CSV, WEEKLY_USAGE_CSV
from traywise.sources.outputs import CSV_DIALECT, read_csv

_COLUMN_BY_HEADER = {
    header: field.name
    for layout in (DAILY_SALES_CSV, WEEKLY_USAGE_CSV)
    for field in layout.fields
    for header in field.headers
}


def read_dataset(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a "parquet" or "csv" dataset, selecting the ``schema`` columns that are present.

    CSV files must share one header, which may use the stores' aliases such as "date" and "week".
    Malformed lines raise an error; use :mod:`traywise.sources.csv_files` to tolerate them.
    """
    paths.require_path(spark, path)
    target_schema = StructType.fromDDL(schema)
    if file_format == "parquet":
        df = spark.read.parquet(path)
    elif file_format == "csv":
        df = _read_by_header(spark, path, target_schema)
    else:
        raise ValueError(f"Unknown format {file_format!r}; expected 'parquet' or 'csv'")
    return df.to(
        StructType([field for field in target_schema if field.name in df.columns])
    )


def _read_by_header(
    spark: SparkSession, path: str, target_schema: StructType
) -> DataFrame:
    headers = spark.read.options(**CSV_DIALECT).csv(path).columns
    names = [_COLUMN_BY_HEADER.get(header, header) for header in headers]
    types = {
        field.name: field.dataType for field in target_schema if field.name in names
    }
    # Read integer columns as strings first, because some tools write week 7 as "7.0".
    int_cols = [name for name, data_type in types.items() if data_type == IntegerType()]
    fields = [
        StructField(
            header, StringType() if name in int_cols else types.get(name, StringType())
        )
        for header, name in zip(headers, names)
    ]
    # Numbers, dates and sheet names have no line breaks, so only other text needs multiline mode.
    has_text = any(
        types.get(n, StringType()) == StringType() for n in names if n != "sheet"
    )
    df = read_csv(spark, path, StructType(fields), line_breaks=has_text).toDF(*names)
    return df.withColumns(
        {name: parse_whole_number(trimmed(col(name))) for name in int_cols}
    )
