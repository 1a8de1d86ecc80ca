"""Distributed decoding of uploaded workbooks into rows of typed cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traywise.operators.distribution import repartition_small_input
from traywise.runtime import register_pickle_by_value
from traywise.sources import xlsx

register_pickle_by_value(__name__, xlsx.__name__)

# Upload subfolders for the two workbook types, relative to a store's folder.
REPORT_FOLDER = "weekly"
PLANNER_FOLDER = "planning"

_FILE_FIELDS = ("problem", "sheet_names")
_ROW_FIELDS = ("sheet_idx", "sheet", "row_no", "cells")
_DECODED_SCHEMA = (
    "problem string, sheet_names array<string>, sheet_idx int, sheet string, row_no int, "
    "cells map<int, struct<text_value: string, num_value: double, ts_value: timestamp_ntz>>"
)
_CELLS_PER_BATCH = 20_000


def is_workbook_in(*folders: str) -> Column:
    """Return a predicate for uploads directly in one of ``folders`` with a workbook file name."""
    return col("folder").isin(*folders) & col("file_name").contains(".xls")


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode each upload's ``file_bytes``, passing its other columns through.

    The result has one metadata entry per file, readable or not, and one entry per non-empty sheet
    row, so a single pass serves both extraction and auditing. Separate them with
    :func:`select_decoded_files` and :func:`select_decoded_rows`. The format is detected from the
    content, not the file name.
    """
    passthrough_fields = [
        field for field in uploads.schema if field.name != "file_bytes"
    ]
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)
    entry_type = pa.struct(to_arrow_schema(decoded_schema))
    return repartition_small_input(uploads, "store_id", "file_name").mapInArrow(
        lambda batches: _decode_batches(batches, entry_type),
        StructType([*passthrough_fields, *decoded_schema]),
    )


def select_decoded_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file, with its ``sheet_names`` or the decoding error in ``problem``."""
    return decoded_df.where(col("row_no").isNull()).drop(*_ROW_FIELDS)


def select_decoded_rows(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row; ``cells`` maps column numbers to values."""
    return decoded_df.where(col("row_no").isNotNull()).drop(*_FILE_FIELDS)


def explode_decoded_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its ``text_value``, ``num_value`` or ``ts_value``."""
    rows_df = select_decoded_rows(decoded_df)
    passthrough_cols = [name for name in rows_df.columns if name != "cells"]
    cells_df = rows_df.select(
        *passthrough_cols, explode("cells").alias("col_no", "cell")
    )
    return cells_df.select(*passthrough_cols, "col_no", "cell.*")


def _decode_batches(
    batches: Iterable[pa.RecordBatch], entry_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        for file_indices, entries in _iter_entry_chunks(batch["file_bytes"]):
            yield pa.RecordBatch.from_arrays(
                [
                    *file_metadata.take(file_indices).columns,
                    *pa.array(entries, entry_type).flatten(),
                ],
                names=[
                    *file_metadata.schema.names,
                    *(field.name for field in entry_type),
                ],
            )


def _iter_entry_chunks(contents: pa.Array) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield size-bounded chunks of decoded entries, with the index of each entry's source file."""
    file_indices, entries, n_cells = [], [], 0
    for file_idx, content in enumerate(contents):
        for entry in _iter_file_entries(content.as_py()):
            file_indices.append(file_idx)
            entries.append(entry)
            n_cells += len(entry.get("cells", ()))
            if n_cells >= _CELLS_PER_BATCH:
                yield file_indices, entries
                file_indices, entries, n_cells = [], [], 0
    if entries:
        yield file_indices, entries


def _iter_file_entries(content: bytes | None) -> Iterator[dict]:
    if content is None:
        yield {"problem": "The file could not be opened"}
        return
    try:
        sheets = xlsx.read_sheets(content)
    except xlsx.CORRUPT_FILE_ERRORS as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    yield {"sheet_names": [name for name, _ in sheets]}
    for sheet_idx, (name, grid) in enumerate(sheets, start=1):
        for row_no, cells in grid.items():
            yield {
                "sheet_idx": sheet_idx,
                "sheet": name,
                "row_no": row_no,
                "cells": cells,
            }
