"""Shared streaming utilities: query execution, sinks and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderlake.sources.files import Folder
from tenderlake.sources.tables import KeyedTable
from tenderlake.sources.versions import BatchLog
from tenderlake.sources.workspace import session_defaults, staged

# State is never evicted and would outgrow the heap, so use RocksDB unless the session already
# configures a state store provider.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. `result` reads the output committed so far."""

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]

    def start(self, interval: str) -> StreamingQuery:
        """Run until stopped, with a processing-time trigger interval such as '5 minutes'."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint = Folder(self.spark, self.output).child("checkpoint")
        # A query copies the session config on start, so the config can be restored right after.
        with _START_LOCK, session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return self.writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output: str,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each micro-batch's new or updated rows to `handler`.

    A batch may be replayed after a restart, with the same batch ID.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return StreamJob(stream.sparkSession, writer, output, read_result)


def make_batch_log_handler(
    log: BatchLog, transform: Callable[[DataFrame, int], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a handler that idempotently saves `transform(batch_df, batch_id)` to the log."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch is computed, so stage replayed batches too.
        with staged(batch_df) as staged_df:
            log.save(batch_id, transform(staged_df, batch_id))

    return process_batch


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], output: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate. The first key must be a date or timestamp."""
    table = KeyedTable(
        aggregates.sparkSession, f"{output}/totals", keys, aggregates.schema, keys[0]
    )
    return for_each_batch(
        aggregates,
        lambda df, batch_id: table.upsert(df, f"batch{batch_id}"),
        output,
        table.read,
    )


def deduplicate_locally(
    stream: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, ordered by the `order_by` column.

    Stateful operators shuffle every row, so a hot key would overload a single task. Deduplicating
    map-side reduces that skew before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pc.array_sort_indices(batch[order_by])
            indexed_keys = pa.table(batch.select(keys).take(indices)).append_column(
                "row", indices
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "first")]
            )
            yield batch.take(first_rows["row_first"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key over the lifetime of the stream."""
    return deduplicate_locally(stream, keys, keys[0]).dropDuplicates(list(keys))
