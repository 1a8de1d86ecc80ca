"""Upserts on plain partitioned Parquet, for tables that are updated incrementally."""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from traywise.operators.distribution import semi_join_skewed
from traywise.operators.feeds import keep_last
from traywise.runtime import create_local_dataframe
from traywise.sources import paths
from traywise.sources.outputs import write_partitions

# SQL partition expressions over the key columns. The calendar or modulus bounds their cardinality.
PARTITION_BY_WEEK = "unix_date(business_date) DIV 7"
PARTITION_BY_PERIOD = "report_year * 100L + week_no"
PARTITION_BY_STORE = "pmod(store_id DIV 256, 1024)"

_CHANGES, _SNAPSHOT = "changes", "snapshot"

# A DataFrame from ``read`` stays valid until one of its partitions is compacted this many times.
_RETAINED_SNAPSHOTS = 3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned, partitioned folders.

    An upsert writes only the changed rows to a new folder, and a read resolves each key from the
    latest committed folder that contains it. An interrupted write therefore leaves the previous
    state readable, and upserts are idempotent. A lookup scans only the partitions of its keys. A
    partition that spans more than ``compact_after`` folders is compacted into a snapshot
    independently of the others.

    A writer deletes only the obsolete folders that it created. Those from earlier runs are left to
    a retention job, which can list them with :meth:`outdated`. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition: str = "0"
    compact_after: int = 8
    _written: dict[str, set[int]] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, during: DataFrame | None = None) -> DataFrame:
        """Return the current rows, pruned to the partitions present in ``during`` if it is given."""
        history = self._history()
        if during is not None and history:
            selected_parts = {
                row[0] for row in during.selectExpr(self.partition).distinct().collect()
            }
            history = {
                part: folders
                for part, folders in history.items()
                if part in selected_parts
            }
        return self._newest(history).filter("NOT _deleted").drop("_deleted")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must determine the partition."""
        return semi_join_skewed(self.read(during=keys_df), keys_df)

    def upsert(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Upsert ``df``, which must be unique by key. Rows matching ``delete_when`` are deleted."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        self._append(df.withColumn("_deleted", is_deleted), _CHANGES)
        history = self._history()
        if parts_to_compact := [
            part
            for part in history
            if len(_folders_since_snapshot(history[part])) > self.compact_after
        ]:
            self._append(
                self._newest({part: history[part] for part in parts_to_compact}),
                _SNAPSHOT,
            )
            self._remove_own_outdated()
        for folder in [folder for folder, parts in self._written.items() if not parts]:
            del self._written[folder]
            paths.remove(self.spark, f"{self.path}/{folder}")

    def outdated(self) -> list[tuple[str, int]]:
        """List the (folder, partition) pairs whose ``<folder>/_part=<number>`` is safe to delete."""
        return [
            (folder, part)
            for part, folders in self._history().items()
            for folder in folders[
                : len(folders)
                - len(_folders_since_snapshot(folders, _RETAINED_SNAPSHOTS))
            ]
        ]

    def _append(self, df: DataFrame, kind: str) -> None:
        committed = paths.list_complete_subfolders(self.spark, self.path)
        version = int(committed[-1].split("-")[0]) + 1 if committed else 1
        typed_cols = (
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        )
        versioned_df = df.select(*typed_cols, "_deleted").selectExpr(
            "*", f"{version}L AS _version", f"bigint({self.partition}) AS _part"
        )
        folder = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        write_partitions(
            versioned_df.hint("rebalance", "_part"), f"{self.path}/{folder}", ["_part"]
        )
        self._written[folder] = {part for _, part in self._partitions(folder)}

    def _remove_own_outdated(self) -> None:
        for folder, part in self.outdated():
            if part in self._written.get(folder, ()):
                self._written[folder].remove(part)
                paths.remove(self.spark, f"{self.path}/{folder}/_part={part}")

    def _newest(self, history: dict[int, list[str]]) -> DataFrame:
        """Return the latest row per key in the given partitions, including tombstones."""
        active_paths = [
            f"{self.path}/{f}/_part={p}"
            for p, folders in history.items()
            for f in _folders_since_snapshot(folders)
        ]
        schema = f"{self.schema}, _deleted boolean"
        if not active_paths:
            return create_local_dataframe(self.spark, [], schema)
        df = self.spark.read.schema(f"{schema}, _version bigint").parquet(*active_paths)
        df = (
            keep_last(df, self.keys, ["_version"])
            if len(active_paths) > len(history)
            else df
        )
        return df.select(*StructType.fromDDL(schema).names)

    def _history(self) -> dict[int, list[str]]:
        """Map each partition to the committed folders that contain it, oldest first."""
        committed = set(paths.list_complete_subfolders(self.spark, self.path))
        history = defaultdict(list)
        for folder, part in self._partitions("*"):
            if folder in committed:
                history[part].append(folder)
        return history

    def _partitions(self, folder_pattern: str) -> list[tuple[str, int]]:
        matches = paths.glob_paths(self.spark, self.path, f"{folder_pattern}/_part=*")
        return [(folder, int(name.removeprefix("_part="))) for folder, name in matches]


def _folders_since_snapshot(folders: list[str], snapshots_back: int = 1) -> list[str]:
    """Return the folders from the ``snapshots_back``-th latest snapshot on, or all if it is absent."""
    snapshot_indices = [
        index for index, name in enumerate(folders) if _SNAPSHOT in name
    ]
    return (
        folders[snapshot_indices[-snapshots_back] :]
        if len(snapshot_indices) >= snapshots_back
        else folders
    )
