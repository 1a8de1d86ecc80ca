"""A ``foreachBatch`` sink that upserts a stream into a keyed table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from traywise.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table. The table may be read at any time."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's current rows."""
        self.query.awaitTermination()
        return self.table.read()


def start_upsert_stream(
    changes_df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    batch_handler: Callable[[DataFrame, int], None] | None = None,
) -> LiveTable:
    """Start a query that upserts each micro-batch into ``table``, or passes it to ``batch_handler``.

    On restart Spark replays the uncommitted micro-batch. Upserting absolute values is idempotent,
    but a handler that applies increments must detect the replay from the batch ID it receives.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        changes_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}_checkpoint")
        .foreachBatch(batch_handler or (lambda batch_df, _: table.upsert(batch_df)))
        .trigger(**trigger)
        .start()
    )
    return LiveTable(query, table)
