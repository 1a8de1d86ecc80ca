"""Pack many small records into few rows to reduce shuffle overhead.

Spark has a fixed cost for every row it converts, writes and sorts, however small. Each task
therefore packs the records for the same bucket into one row, called a bundle. A single-record
bundle is no larger than the row it replaces, so there is no penalty when a batch has fewer records
than there are buckets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traywise.llm.arrays import (
    count_unique_pairs,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    find_runs,
    to_binary_array,
)
from traywise.llm.grouping import Batches, map_groups
from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BUNDLE_SCHEMA = "bucket long, records binary, tails binary"

_BUCKET_BYTES = 4 << 20


class Bundler:
    """Hash-partitions records of ``record_schema`` by their first column, an integer key.

    Columns must be non-null numbers or booleans, except for at most one binary column.
    ``total_bytes`` is the estimated size of all records. The caller must avoid key skew.
    """

    def __init__(
        self, spark: SparkSession, record_schema: str, total_bytes: float
    ) -> None:
        self._layout = to_arrow_schema(StructType.fromDDL(record_schema))
        parallelism = spark.sparkContext.defaultParallelism
        self._buckets = max(int(total_bytes) // _BUCKET_BYTES, 4 * parallelism)
        # A record stores only a binary value's length. The values are concatenated in ``tails``.
        field_types = (
            pa.int32() if arrow_type == pa.binary() else arrow_type
            for arrow_type in self._layout.types
        )
        formats = [arrow_type.to_pandas_dtype() for arrow_type in field_types]
        self._record = np.dtype({"names": self._layout.names, "formats": formats})

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Pack a batch of records into rows of :data:`BUNDLE_SCHEMA`. For use inside a task."""
        keys = batch[self._layout[0].name].to_numpy().astype(np.uint64)
        bucket_ids, sort_indices, _ = count_unique_pairs(
            mix64(keys) % self._buckets, np.arange(len(batch))
        )
        starts, counts = find_runs(bucket_ids)
        records = np.empty(len(batch), self._record)
        payloads = np.zeros(0, np.uint8)
        sizes = np.zeros(len(batch), np.int64)
        for field in self._layout:
            column = batch[field.name].take(sort_indices)
            if field.type == pa.binary():
                payloads, sizes = from_binary_array(column, np.uint8)
                records[field.name] = sizes
            else:
                records[field.name] = column.to_numpy(zero_copy_only=False)
        bytes_per_bucket = np.diff(sizes_to_offsets(sizes)[sizes_to_offsets(counts)])
        columns = [
            bucket_ids[starts],
            to_binary_array(records, counts),
            to_binary_array(payloads, bytes_per_bucket),
        ]
        return pa.record_batch(columns, ["bucket", "records", "tails"])

    def pack_table(self, df: DataFrame) -> DataFrame:
        """Pack a DataFrame of records into bundles."""
        records = df.select(self._layout.names)
        return records.mapInArrow(
            lambda batches: map(self.pack, batches), BUNDLE_SCHEMA
        )

    def map_buckets(
        self, bundles: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the records of each bucket. Record order is not guaranteed."""

        def process_batch(batch: pa.RecordBatch) -> Batches:
            for start, size in zip(*find_runs(batch["bucket"].to_numpy())):
                yield from func(self._unpack(batch.slice(start, size)))

        return map_groups(bundles, "bucket", process_batch, schema)

    def _unpack(self, bundles: pa.RecordBatch) -> pa.RecordBatch:
        records, _ = from_binary_array(bundles["records"], self._record)
        payloads, _ = from_binary_array(bundles["tails"], np.uint8)
        columns = [
            (
                to_binary_array(payloads, records[name])
                if arrow_type == pa.binary()
                else records[name].copy()
            )
            for name, arrow_type in zip(self._layout.names, self._layout.types)
        ]
        return pa.record_batch(columns, self._layout.names)
