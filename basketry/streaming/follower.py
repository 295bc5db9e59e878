"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.plans.warehouse import Warehouse
from basketry.sources.scratch import scratch_scope
from basketry.sources.table import CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and its idempotency key, `stamp`, which stays the same when Spark retries the batch."""

    rows: DataFrame
    stamp: CommitMetadata

    def is_in(self, table: Table) -> bool:
        """Return whether this batch made the table's latest commit. The stamp is committed atomically with the rows."""
        return table.notes() == self.stamp

    def append(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, self.stamp)


@dataclass(frozen=True)
class Follower:
    """Runs streaming queries, storing their tables and checkpoints in a warehouse.

    Without a trigger `interval`, such as "1 minute", a query processes all available data and stops.
    """

    warehouse: Warehouse
    interval: str | None = None
    _tables: dict[tuple, Table] = field(default_factory=dict, init=False, compare=False)

    def table(self, name: str, dated_by: str | None = None) -> Table:
        """Return a cached `Table`. Batches share one instance so that it can track and clean up the folders it wrote."""
        return self._tables.setdefault(
            (name, dated_by), self.warehouse.table_in("live", name, dated_by)
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the named streaming query, or resume it from its checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(batch_df.sparkSession, name):
                batch_handler(
                    MicroBatch(batch_df, {"stream": query_id, "batch": batch_id})
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/_checkpoints/{name}"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
