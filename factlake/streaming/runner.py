"""Run streaming jobs that write to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factlake.errors import ConfigurationError
from factlake.runtime.files import Location
from factlake.sources.tables import empty_table
from factlake.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each micro-batch to the warehouse.

    A batch's writes and its batch ID are committed in one release. If Spark replays a batch after
    a restart, the stored ID shows that it was already applied, and it is skipped.
    ``prepare`` initializes the tables once, before the first batch.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"
    prepare: Callable[[Draft], object] | None = None

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggered every ``interval``, or ``availableNow`` if unset."""
        checkpoint_path = f"{warehouse.root}/_checkpoints/{self.name}"
        has_run = "batch" in warehouse.latest().progress(self.name)
        if has_run and not Location(warehouse.spark, checkpoint_path).exists():
            raise ConfigurationError(
                f"cannot resume {self.name} without {checkpoint_path}"
            )
        if self.prepare:
            self._unless_begun(warehouse, self.prepare)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(
                lambda batch_df, batch_id: self._publish(warehouse, batch_df, batch_id)
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def drain(self, warehouse: Warehouse) -> None:
        """Process all available data, then stop. Output tables are created even without input."""
        self.start(warehouse).awaitTermination()
        empty_df = empty_table(warehouse.spark, self.rows.schema.toNullable().toDDL())
        self._unless_begun(warehouse, lambda draft: self.apply_batch(draft, empty_df))

    def _unless_begun(
        self, warehouse: Warehouse, initialize: Callable[[Draft], object]
    ) -> None:
        with warehouse.publishing() as draft:
            if not draft.progress(self.name):
                initialize(draft)
                draft.remember(self.name, begun=True)

    def _publish(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        with warehouse.publishing() as draft:
            if batch_id > draft.progress(self.name).get("batch", -1):
                self.apply_batch(draft, batch_df)
                draft.remember(self.name, batch=batch_id)
            else:
                # Consume the replayed batch: a stateful query only saves state when it is read.
                batch_df.write.format("noop").mode("append").save()
