"""Exactly-once writes from a stream to warehouse tables.

After a restart, Spark replays the last unfinished micro-batch. To make writes idempotent, each table
records the batch ID in the same commit as the data, and already committed batches are skipped.

The jobs return a configured writer; the caller sets a trigger and starts the query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.plans.erased import apply_erasures
from farehouse.sources.scratch import scratch_scope
from farehouse.sources.warehouse import Table, TableSpec, Warehouse

# Use RocksDB to keep unbounded state on disk instead of on the executor heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    stream_id: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        return table.notes.get(self.stream_id, -1) >= self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, self.note)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch and checkpoints in the warehouse.

    Rider erasures are applied to each batch first, and its scratch data is deleted after processing.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and batch IDs are both tied to the checkpoint, so they reset together.
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark):
            process_batch(
                MicroBatch(apply_erasures(warehouse, batch_df), stream_id, batch_id)
            )

    checkpoint = warehouse.root.path_of(f"checkpoints/{name}")
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )


def append_to_table(
    warehouse: Warehouse, spec: TableSpec, stream_df: DataFrame
) -> DataStreamWriter:
    warehouse.table(spec).create_if_absent(stream_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        table = warehouse.table(spec)
        if batch.is_in(table):
            # A replayed batch must still execute so that stateful operators commit their state.
            batch.rows.write.format("noop").mode("append").save()
        else:
            table.append(batch.rows, batch.note)

    return for_each_batch(warehouse, spec.name, stream_df, process_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, no matter how late duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    for key, value in _ROCKSDB_STATE_STORE_CONFIG.items():
        if stream_df.sparkSession.conf.get(key, None) is None:
            stream_df.sparkSession.conf.set(key, value)
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
