"""Apply each streaming micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.errors import ConcurrentWriteError, LedgerError
from tallyloom.sources.scratch import scratch_scope
from tallyloom.sources.warehouse import WriteTransaction, Warehouse

# Maximum attempts per batch when concurrent writes to the same tables conflict.
MAX_ATTEMPTS = 10


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[WriteTransaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the named stream, storing its checkpoint in the warehouse.

    If `every` sets a trigger interval, such as "5 minutes", the query runs until stopped.
    Otherwise it processes the available data and terminates. If `stream_df` is an aggregation,
    each micro-batch contains only the updated groups.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(
            Warehouse(batch_df.sparkSession, warehouse.root),
            stream_name,
            batch_id,
            batch_df,
            process_batch,
        )

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def apply_batch(
    warehouse: Warehouse,
    stream_name: str,
    batch_id: int,
    batch_df: DataFrame,
    process_batch: Callable[[WriteTransaction, DataFrame], object],
) -> None:
    """Commit a batch's writes and its ID in one transaction, making replays idempotent."""
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        txn = warehouse.draft()
        last_batch_id = txn.stream_batches.get(stream_name, -1)
        if batch_id < last_batch_id:
            raise LedgerError(
                f"The checkpoint of stream {stream_name} is older than its tables."
            )
        if batch_id == last_batch_id:
            # Force evaluation: Spark only saves aggregation state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(txn, batch_df)
        txn.mark_batch(stream_name, batch_id)
        try:
            txn.publish()
            return
        except ConcurrentWriteError:
            if not attempts_left:
                raise
