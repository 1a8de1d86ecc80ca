"""Read folders of uploaded files into DataFrames with the upload tables' schemas.

Each store has its own folder directly under the input folder, named ``7`` or ``store_id=7``.
Tasks list and read files through Arrow's file systems because Spark's file source skips empty
files and names starting with a dot or an underscore, and fails on names containing a colon.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    regexp_extract,
    substr,
    substring_index,
    timestamp_micros,
    xxhash64,
)

from traywise.runtime import checkpoint, register_pickle_by_value
from traywise.sources import paths

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 32 << 20
_FILES_PER_TASK = 1_000
_LISTING_SCHEMA = "path string, is_folder boolean, modified_us bigint"

# Hadoop creates a .crc checksum file next to each file that it writes to a local disk.
_CHECKSUM_FILE_PATTERN = r"(?s)(^|/)\.[^/]*\.crc\z"


def read_workbook_folder(
    spark: SparkSession, input_dir: str, *folders: str
) -> DataFrame:
    """Read files at ``<input_dir>/<store>/<folder>/<name>`` with the ``workbook_files`` schema.

    If ``folders`` is given, only files directly inside them are read; otherwise all files are. A
    file that cannot be opened has null content, which extraction reports as unreadable.
    """
    root = _resolve_root(spark, input_dir)
    uploads = _parse_upload_paths(_list_files(spark, root), prefix="")
    selected = uploads.filter(col("folder").isin(*folders)) if folders else uploads
    return _load_file_contents(root, selected)


def read_store_workbooks(
    spark: SparkSession, path: str, store_id: int, folder: str
) -> DataFrame:
    """Read a file, or a directory's files, as if ``store_id`` had uploaded them to ``folder``."""
    root = _resolve_root(spark, path)
    return _load_file_contents(
        root,
        _parse_upload_paths(_list_files(spark, root), prefix=f"{store_id}/{folder}/"),
    )


def read_csv_folder(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Read files at ``<input_dir>/<store>/*.csv`` with the ``csv_files`` schema.

    An unreadable file raises an error, since treating it as empty would overwrite its store's data.
    """
    root = _resolve_root(spark, input_dir)
    uploads = _parse_upload_paths(_list_files(spark, root), prefix="")
    files = _load_file_contents(
        root, uploads.filter("folder = '' AND endswith(file_name, '.csv')")
    )
    read_error = raise_error(
        format_string("Cannot open %s of store %d", "file_name", "store_id")
    )
    text = coalesce(make_valid_utf8(col("file_bytes").cast("string")), read_error)
    return files.withColumns({"kind": lit(kind), "csv_text": text}).select(
        "file_id", "store_id", "kind", "file_name", "modified_at", "csv_text"
    )


def _resolve_root(spark: SparkSession, path: str) -> _InputRoot:
    paths.require_path(spark, path)
    fs_uri, absolute_path = paths.split_fs_path(spark, path)
    fs_uri = re.sub("^s3[an]:", "s3:", fs_uri)
    # In an object store, Arrow's paths begin with the bucket.
    _, bucket = FileSystem.from_uri(fs_uri)
    return _InputRoot(fs_uri, (bucket.rstrip("/") + absolute_path).rstrip("/"))


def _list_files(spark: SparkSession, root: _InputRoot) -> DataFrame:
    """Return each file's ``path`` and root-relative ``name``, listing subfolders in parallel."""
    top_level = spark.range(0, 1, numPartitions=1).mapInArrow(
        root.list_top, _LISTING_SCHEMA
    )
    repartitioned = top_level.repartition(spark.sparkContext.defaultParallelism, "path")
    files = repartitioned.mapInArrow(root.list_below, _LISTING_SCHEMA)
    relative_path = substr("path", lit(len(root.path) + 2))
    name = coalesce(nullif(relative_path, lit("")), substring_index("path", "/", -1))
    return files.filter(~col("path").rlike(_CHECKSUM_FILE_PATTERN)).withColumn(
        "name", name
    )


def _load_file_contents(root: _InputRoot, files: DataFrame) -> DataFrame:
    """Replace ``path`` with ``file_bytes``, repartitioning to avoid skew from large stores."""
    files = checkpoint(files)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.repartition(
        max(parallelism, files.count() // _FILES_PER_TASK), "path"
    )
    return repartitioned.mapInArrow(
        root.read, f"{files.drop('path').schema.toDDL()}, file_bytes binary"
    )


class _InputRoot(NamedTuple):
    """A serializable reference to an input folder or file that tasks can list and read."""

    address: str
    path: str

    def _file_system(self) -> FileSystem:
        return FileSystem.from_uri(self.address)[0]

    def list_top(self, _: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = self._file_system(), self.path
        root = file_system.get_file_info(path)
        yield _build_listing_batch(
            [root] if root.is_file else file_system.get_file_info(FileSelector(path))
        )

    def list_below(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = self._file_system()
        for batch in batches:
            yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
            for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
                entries = file_system.get_file_info(
                    FileSelector(folder, recursive=True)
                )
                yield _build_listing_batch(
                    [entry for entry in entries if entry.is_file]
                )

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = self._file_system()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(_read_file_bytes(file_system, path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    files = batch[num_read - len(contents) : num_read].drop_columns(
                        "path"
                    )
                    yield files.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0


def _build_listing_batch(entries: list[FileInfo]) -> pa.RecordBatch:
    columns = [
        pa.array([entry.path for entry in entries], pa.string()),
        pa.array([entry.type == FileType.Directory for entry in entries], pa.bool_()),
        pa.array([(entry.mtime_ns or 0) // 1000 for entry in entries], pa.int64()),
    ]
    return pa.record_batch(columns, ["path", "is_folder", "modified_us"])


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        return None


def _parse_upload_paths(files: DataFrame, prefix: str) -> DataFrame:
    """Parse prefixed paths into store ID, folder and file name, dropping files with no store ID."""
    upload_path = concat(lit(prefix), "name")
    store_id = regexp_extract(upload_path, r"^(?:store_id=)?(-?\d+)/", 1)
    return files.select(
        xxhash64(upload_path).alias("file_id"),
        store_id.try_cast("bigint").alias("store_id"),
        regexp_extract(upload_path, r"(?s)^[^/]+/(.+)/[^/]+\z", 1).alias("folder"),
        substring_index(upload_path, "/", -1).alias("file_name"),
        timestamp_micros("modified_us").cast("timestamp_ntz").alias("modified_at"),
        "path",
    ).filter(col("store_id").isNotNull())
